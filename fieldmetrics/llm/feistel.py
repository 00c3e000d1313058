"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

This is an alternating Feistel network with digit-wise addition, as in Bellare, Rogaway and
Spies' FFX mode: each round leaves either the even or the odd positions unchanged, and shifts the
others by a SHA-256 digest of the unchanged digits and the key. It is not a certified cipher.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.llm.folds import let

_PASSES = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed Feistel permutation, or its inverse."""

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.key:
            raise ValueError("the key must not be empty")

    def permute(self, digits: Column, tweak: Column) -> Column:
        """Map an array of ``(value, radix)`` digits, with ``0 <= value < radix``, to another such array.

        Each combination of tweak and radices selects its own permutation.
        """
        key_digest = F.lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds = range(_PASSES)[::-1] if self.inverse else range(_PASSES)

        def apply_round(state: Column, round_num: Column) -> Column:
            def is_shifted(index: Column) -> Column:
                return index % 2 == round_num % 2

            def encode_digit(digit: Column, index: Column) -> Column:
                return F.format_string(
                    "%s/%s", F.when(~is_shifted(index), digit["value"]), digit["radix"]
                )

            def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
                keystream = F.sha2(F.concat_ws("|", digest, index), 256)
                shift = F.conv(F.substring(keystream, 1, 12), 16, 10).cast("bigint")
                value = F.pmod(
                    digit["value"] + (-shift if self.inverse else shift), digit["radix"]
                )
                return F.when(
                    is_shifted(index), digit.withField("value", value.cast("int"))
                ).otherwise(digit)

            hash_input = F.concat_ws(
                "|",
                key_digest,
                tweak,
                round_num,
                F.transform(state, encode_digit),
                key_digest,
            )
            return let(
                F.sha2(hash_input, 256),
                lambda digest: F.transform(
                    state, lambda digit, index: shift_digit(digest, digit, index)
                ),
            )

        return F.aggregate(
            F.lit(list(rounds)),
            digits.cast("array<struct<value int, radix int>>"),
            apply_round,
        )
