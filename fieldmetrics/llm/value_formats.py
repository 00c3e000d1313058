"""Patterns for PII and secrets, with conversions to and from mixed-radix digits."""

import datetime as dt
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.llm.alphabets import Alphabets, mixed_radix_digit
from fieldmetrics.llm.folds import let

# Values must not start or end inside a word.
WORD_START = r"(?<![\p{L}\p{M}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
# Maximum length of a value that isn't open-ended, including its pattern's lookaround context.
MAX_NUMBER_LENGTH = 48
# All such values start with this pattern, so it serves as a cheap prefilter for most words.
NUMBER_START_PATTERN = r"[\d+(A-Z]|[\da-f]{1,4}:"

# Secrets use a separate alphabet for a-f, so hex strings remain valid hex.
_HEX_AND_LETTERS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
)
_DIGITS = Alphabets([string.digits])
_CAPITALS = Alphabets([string.digits, string.ascii_uppercase])
_LETTERS = Alphabets(
    [string.digits, string.ascii_lowercase, string.ascii_uppercase], with_scripts=True
)
_KEY_CHARACTERS = Alphabets(_HEX_AND_LETTERS)
_PASSWORD_CHARACTERS = Alphabets([*_HEX_AND_LETTERS, "!#$%&*+?@^|~"], with_scripts=True)

# The 73,049 days from 1900 to 2099 are encoded as two mixed-radix digits.
_FIRST_DAY = dt.date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Regex for each field of a date layout.
_DATE_FIELDS = {
    "yyyy": r"(?:19|20)\d\d",
    "MMMM": "(?:January|February|March|April|May|June|July|August|September|October|November|December)",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"[1-9]\d?",
    "d": r"[1-9]\d?",
    ".": r"\.",
}
# For ambiguous dates, the earlier layout takes precedence.
_DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}"

# Names that secrets are assigned to, and prefixes that identify access keys.
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[=:] ?["']?"""
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abps]-|sk_live_|sk-)"
_COUNTRY_CODE = r"(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d)?"


@dataclass(frozen=True)
class ValueFormat:
    """A text format for one kind of value. Its pattern must not contain capturing groups.

    ``to_places`` parses a match into an array of ``(value, radix)`` digits, or null if it is invalid.
    ``from_places`` takes the match and a digit array, and renders the digits in the match's layout.
    ``is_open_ended`` means the value has no maximum length. ``may_end_early`` means the number of
    groups varies, so a match's trailing groups may not belong to the value. A match that starts with
    the ``usual`` pattern takes precedence over an overlapping match of equal length.
    """

    kind: str
    pattern: str
    to_places: Callable[[Column], Column]
    from_places: Callable[[Column, Column], Column]
    is_open_ended: bool = False
    may_end_early: bool = False
    usual: str = ""


def _character_format(
    kind: str,
    pattern: str,
    alphabets: Alphabets,
    head: str = "",
    tail: str = "",
    with_checksum: Callable[[Column], Column] | None = None,
    **format_options,
) -> ValueFormat:
    """Build a format that substitutes characters within their alphabets, preserving ``head`` and ``tail``.

    ``with_checksum`` recomputes a value's check digits; any value that it changes is invalid.
    """
    parts_pattern = rf"(?s)\A({head})(.*?)({tail})\z"

    def extract_symbols(match: Column) -> Column:
        return F.regexp_extract_all(
            F.regexp_extract(match, parts_pattern, 2), F.lit(alphabets.pattern), 0
        )

    def to_digits(match: Column) -> Column:
        digits = F.transform(
            extract_symbols(match), lambda symbol: alphabets.place_of(symbol)
        )
        return (
            F.when(with_checksum(match) == match, digits) if with_checksum else digits
        )

    def from_digits(match: Column, digits: Column) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(match, parts_pattern, group) for group in (1, 2, 3)
        )
        replaced = F.zip_with(
            extract_symbols(match),
            digits,
            lambda old, d: alphabets.exchanged(old, d["value"]),
        )
        text = F.concat_ws(
            "", prefix, _interleave(F.split(body, alphabets.pattern), replaced), suffix
        )
        return let(text, with_checksum) if with_checksum else text

    return ValueFormat(kind, pattern, to_digits, from_digits, **format_options)


def _interleave(separators: Column, texts: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, texts, lambda sep, text: F.concat_ws("", sep, text)), ""
    )


def _with_luhn_digit(number: Column) -> Column:
    body = F.left(number, F.length(number) - 1)
    digits = F.reverse(F.regexp_extract_all(body, F.lit(r"\d"), 0)).cast("array<int>")
    weighted = F.transform(
        digits, lambda d, i: F.when((i % 2 == 0) & (d < 9), 2 * d % 9).otherwise(d)
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(account: Column) -> Column:
    country = F.left(account, F.lit(2))
    body = F.substr(account, F.lit(5))
    characters = F.regexp_extract_all(
        F.concat(body, country, F.lit("00")), F.lit(r"\w"), 0
    )
    remainder = F.aggregate(
        F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        ),
        F.lit(0),
        lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, body)


def _ipv4_format() -> ValueFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def parse_octets(match: Column) -> Column:
        return F.split(match, r"\.").cast("array<int>")

    def select_by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            F.when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def to_digit(octet: Column) -> Column:
        return mixed_radix_digit(
            octet - select_by_width(octet, 0, 10, 100),
            select_by_width(octet, 10, 90, 156),
        )

    def from_digits(match: Column, digits: Column) -> Column:
        replaced = F.zip_with(
            parse_octets(match),
            digits,
            lambda old, d: select_by_width(old, 0, 10, 100) + d["value"],
        )
        return F.array_join(replaced.cast("array<string>"), ".")

    pattern = _number_pattern(rf"(?:{_OCTET}\.){{3}}{_OCTET}")
    return ValueFormat(
        "ip_address",
        pattern,
        lambda match: F.transform(parse_octets(match), to_digit),
        from_digits,
    )


def _ipv6_format() -> ValueFormat:
    """Build the IPv6 format.

    The first group and all leading zeros are preserved, so an address maps to the same pseudonym
    however it is abbreviated.
    """
    significant_pattern = r"(?<=:0{0,3})[1-9a-fA-F]\p{XDigit}*+"

    def extract_groups(match: Column) -> Column:
        return F.regexp_extract_all(match, F.lit(significant_pattern), 0)

    def min_for_width(group: Column) -> Column:
        return F.pow(F.lit(16), F.length(group) - 1).cast("int")

    def to_digit(group: Column) -> Column:
        return mixed_radix_digit(
            F.conv(group, 16, 10).cast("int") - min_for_width(group),
            15 * min_for_width(group),
        )

    def to_digits(match: Column) -> Column:
        n_groups = F.regexp_count(match, F.lit(f"{_HEX_GROUP}|::"))
        return F.when(n_groups <= 8, F.transform(extract_groups(match), to_digit))

    def from_digits(match: Column, digits: Column) -> Column:
        replaced = F.zip_with(
            extract_groups(match),
            digits,
            lambda old, d: F.hex(min_for_width(old) + d["value"]),
        )
        text = _interleave(F.split(match, significant_pattern), replaced)
        return F.when(match == F.lower(match), F.lower(text)).otherwise(text)

    next_group = f"(?::{_HEX_GROUP})"
    compressed = rf"[23fF]\p{{XDigit}}{{3}}{next_group}{{0,6}}::(?:{_HEX_GROUP}{next_group}{{0,5}})?"
    pattern = rf"(?<!:{_HEX_GROUP}:)(?:{_HEX_GROUP}{next_group}{{7}}|{compressed}){_WORD_END}(?!:[:\p{{XDigit}}])"
    return ValueFormat("ip_address", pattern, to_digits, from_digits)


def _ssn_format() -> ValueFormat:
    """Build the SSN format. Areas are 001 to 899, excluding 666; groups and serials are never all zeros."""

    def to_digits(match: Column) -> Column:
        area, group, serial = (F.split(match, "-")[i].cast("int") for i in range(3))
        area = area - 1 - (area > 666).cast("int")
        return F.array(
            mixed_radix_digit(area, 898),
            mixed_radix_digit(group - 1, 99),
            mixed_radix_digit(serial - 1, 9999),
        )

    def from_digits(match: Column, digits: Column) -> Column:
        area, group, serial = (digits[i]["value"] + 1 for i in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )

    pattern = _number_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "-")
    return ValueFormat("social_security_number", pattern, to_digits, from_digits)


def _date_format(layout: str) -> ValueFormat:
    """Build a date format. The day offset is permuted, so a date has the same pseudonym in every layout."""
    high_radix, low_radix = _DAY_RADICES

    def to_digits(match: Column) -> Column:
        return let(
            F.datediff(F.try_to_date(match, layout), F.lit(_FIRST_DAY)),
            lambda day: F.when(
                day >= 0,
                F.array(
                    mixed_radix_digit(F.floor(day / low_radix), high_radix),
                    mixed_radix_digit(day % low_radix, low_radix),
                ),
            ),
        )

    def from_digits(match: Column, digits: Column) -> Column:
        date = F.date_add(
            F.lit(_FIRST_DAY), digits[0]["value"] * low_radix + digits[1]["value"]
        )
        # Unlike ``date_format``, ``to_csv`` avoids a conversion through the session time zone.
        return F.to_csv(F.struct(date), {"dateFormat": layout, "sep": "|"})

    pattern = re.sub(r"y+|M+|d+|\.", lambda field: _DATE_FIELDS[field[0]], layout)
    separator = "-" if "-" in layout else "."
    return ValueFormat(
        "date",
        _number_pattern(pattern, separator, rf"(?:(?=T\d\d)|{_WORD_END})"),
        to_digits,
        from_digits,
    )


def _number_pattern(layout: str, separator: str = ".", end: str = _WORD_END) -> str:
    """Build a regex for a number not joined to more digits by ``separator``. Other numbers may be adjacent."""
    return rf"(?<!\d[{separator}]){layout}(?![{separator}]\d){end}"


def _digit_lookahead(char_class: str, next_start: str) -> str:
    """Build a lookahead for a digit that stops at the next candidate match, to avoid rescanning text."""
    return rf"(?=(?:(?!\d|{WORD_START}{next_start}){char_class})*+\d)"


_CARD_PATTERNS = (
    _number_pattern(r"\d{13,19}"),
    _number_pattern(r"\d{4} (?:\d{4} \d{4} \d{4}|\d{6} \d{4,5})"),
    _number_pattern(r"\d{4}-(?:\d{4}-\d{4}-\d{4}|\d{6}-\d{4,5})"),
)
_DIALING_PREFIX = r"(?:\+\d{1,3}[ .-]?|1-)?"
_PHONE_PATTERNS = (
    _number_pattern(
        _DIALING_PREFIX
        + r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3} \d{3}[ -]|\d{3}\.\d{3}\.)\d{4}"
    ),
    _number_pattern(_DIALING_PREFIX + r"\d{3}-\d{3}-\d{4}", "-"),
)
# Only numbers with country code 1 have a known length.
_INTERNATIONAL_PHONE = _number_pattern(
    r"\+(?:1(?:[ .-]?\d){7,10}|[02-9]\d{0,2}(?:[ .-]?\d){7,12})", ".-"
)
_IBAN = (
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?=[A-Z\d ]{14})(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    + _WORD_END
)
_EMAIL = r"(?<![._%+-])[\p{L}\p{M}\p{N}._%+-]++@(?!\.)[\p{L}\p{M}\p{N}.-]+\.\p{L}[\p{L}\p{M}]++"
_ACCESS_KEY = (
    r"A[KS]IA[A-Z\d]{16}(?!\w)|"
    + _KEY_PREFIX
    + _digit_lookahead(r"[\w-]", _KEY_PREFIX)
    + r"[\w-]{20,}+"
)
# After a colon, a plain word is more likely prose than a secret.
_SECRET_CHAR = r"""[^\s"',;]"""
_SECRET_LOOKAROUND = (
    rf"""(?:(?<=[="']|= )|{_digit_lookahead(_SECRET_CHAR, _SECRET_NAME)})"""
)
_SECRET_ASSIGNMENT = f"{_SECRET_NAME}{_SECRET_LOOKAROUND}{_SECRET_CHAR}{{6,}}+"
_SECRET_PREFIX = f"{_SECRET_NAME}{_KEY_PREFIX}?"

FORMATS = (
    _character_format("email", _EMAIL, _LETTERS, tail=r"\.[^.]++", is_open_ended=True),
    _character_format(
        "secret",
        _SECRET_ASSIGNMENT,
        _PASSWORD_CHARACTERS,
        _SECRET_PREFIX,
        is_open_ended=True,
    ),
    _character_format(
        "secret", _ACCESS_KEY, _KEY_CHARACTERS, _KEY_PREFIX, is_open_ended=True
    ),
    _character_format(
        "bank_account",
        _IBAN,
        _CAPITALS,
        ".{4}",
        "",
        _with_iban_check_digits,
        may_end_early=True,
    ),
    _character_format(
        "phone", "|".join(_PHONE_PATTERNS), _DIGITS, f"1-|{_COUNTRY_CODE}"
    ),
    _character_format(
        "phone", _INTERNATIONAL_PHONE, _DIGITS, _COUNTRY_CODE, may_end_early=True
    ),
    _character_format(
        "card",
        "|".join(_CARD_PATTERNS),
        _DIGITS,
        r"\d",
        r"\d",
        _with_luhn_digit,
        usual="[3-6]",
    ),
    _ssn_format(),
    _ipv4_format(),
    _ipv6_format(),
    *map(_date_format, _DATE_LAYOUTS),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
