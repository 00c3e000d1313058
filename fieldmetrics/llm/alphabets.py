"""Alphabets used for character substitution during pseudonymization.

Outside ASCII, an alphabet is a contiguous range of code points of one script and category, such as
lowercase Cyrillic letters or Han ideographs. Uppercase and lowercase letters form parallel ranges, so a
value maps consistently regardless of case. The ranges come from Python's frozen Unicode 3.2 database, so
pseudonyms are stable across Python versions. Characters added later form single-character alphabets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0 as unicode

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import nested_literal
from fieldmetrics.llm.folds import let

_NON_ASCII_CODE_POINTS = range(0x80, 0x30000)
_CHAR_RANGE_TYPE = "struct<first int, size int, stride int>"


@dataclass(frozen=True)
class Alphabets:
    """A set of ASCII alphabets, plus the alphabets of all other scripts if ``with_scripts`` is set."""

    listed: Sequence[str]
    with_scripts: bool = False

    @property
    def pattern(self) -> str:
        """Regex matching a single character to be substituted."""
        escaped_chars = "".join(rf"\x{ord(char):02X}" for char in "".join(self.listed))
        return (
            rf"[{escaped_chars}]|[^\x00-\x7F]"
            if self.with_scripts
            else f"[{escaped_chars}]"
        )

    def place_of(self, char: Column) -> Column:
        """Encode a character as a digit: its index in its alphabet (``value``) and the alphabet size (``radix``)."""
        alphabet = self._listed_with(char)
        ascii_digit = let(
            alphabet,
            lambda chars: mixed_radix_digit(
                F.position(char, chars) - 1, F.length(chars)
            ),
        )
        if not self.with_scripts:
            return ascii_digit
        non_ascii_digit = let(
            _find_char_range(char),
            lambda r: mixed_radix_digit(_index_in_range(r, char), r["size"]),
        )
        return F.when(F.octet_length(char) == 1, ascii_digit).otherwise(non_ascii_digit)

    def exchanged(self, char: Column, index: Column) -> Column:
        """Return the character at ``index`` in the alphabet containing ``char``."""

        def substitute_in_range(char_range: Column) -> Column:
            code = (
                F.ascii(char)
                + (index - _index_in_range(char_range, char)) * char_range["stride"]
            )
            return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")

        ascii_char = F.substring(self._listed_with(char), index + 1, 1)
        if not self.with_scripts:
            return ascii_char
        return F.when(F.octet_length(char) == 1, ascii_char).otherwise(
            let(_find_char_range(char), substitute_in_range)
        )

    def _listed_with(self, char: Column) -> Column:
        return F.filter(
            F.lit(list(self.listed)), lambda alphabet: F.contains(alphabet, char)
        )[0]


def mixed_radix_digit(value: Column, radix: Column | int) -> Column:
    """Build a ``(value, radix)`` struct representing one digit of a mixed-radix number."""
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


@cache
def script_runs() -> list[dict[str, int]]:
    """Return each non-ASCII alphabet's ``first`` code point, ``size`` and ``stride`` (2 where cases alternate)."""
    char_ranges = []
    for key, codes in groupby(_NON_ASCII_CODE_POINTS, _get_alphabet_key):
        if key and len(codes := list(codes)) > (stride := key[0]):
            char_ranges.append(
                {"first": codes[0], "size": len(codes) // stride, "stride": stride}
            )
    return char_ranges


def _get_alphabet_key(code: int) -> tuple | None:
    """Return the key that groups adjacent code points into an alphabet. Its first element is the stride."""
    char = chr(code)
    category = unicode.category(char)
    swapped = char.swapcase()
    if category[0] not in "LM" and category != "Nd":
        return None
    script = unicode.name(char).split()[0]
    case_offset = (
        ord(swapped) - code if len(swapped) == 1 and swapped.swapcase() == char else 0
    )
    return (2, script) if abs(case_offset) == 1 else (1, script, category, case_offset)


def _find_char_range(char: Column) -> Column:
    def lookup_range(code: Column) -> Column:
        matching_ranges = F.filter(
            nested_literal(script_runs(), f"array<{_CHAR_RANGE_TYPE}>"),
            lambda r: (r["first"] <= code)
            & (code < r["first"] + r["size"] * r["stride"]),
        )
        return F.coalesce(
            F.get(matching_ranges, 0),
            F.struct(code, F.lit(1), F.lit(1)).cast(_CHAR_RANGE_TYPE),
        )

    return let(F.ascii(char), lookup_range)


def _index_in_range(char_range: Column, char: Column) -> Column:
    return F.floor((F.ascii(char) - char_range["first"]) / char_range["stride"])
