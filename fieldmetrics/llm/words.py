"""Vectorized word splitting for text columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fieldmetrics.llm.tasks import as_binary, sizes_to_offsets, from_binary

# Word separators. All are ASCII, so multibyte characters are never split, and both sets include the space.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """A flat array of words from multiple texts; the words of text ``i`` start at ``bounds[i]``."""

    values: pa.BinaryArray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts on ``separators`` and lowercase ASCII letters. Null text yields no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        text_offsets, data = from_binary(terminated)
        raw = data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, separators), np.uint8)
        return cls(
            as_binary(sizes_to_offsets(ends - starts), word_bytes),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))
