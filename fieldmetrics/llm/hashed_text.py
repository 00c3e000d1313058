"""Represent a text as a set of hash buckets (feature hashing).

Features are words, word suffixes, word prefixes of several lengths, an indicator for each of these that
occurs in more than one word form, and indicators of whether a few text ratios meet each threshold.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldmetrics.llm.tasks import from_binary
from fieldmetrics.llm.words import WHITE_SPACE, Words, hash_values

BUCKET_BITS = 22
ENDING_BYTES, BEGINNING_BYTES = 2, (4, 5, 6, 7)
# Character classes used for ratio features, and the thresholds used to binarize every ratio.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    " ",
    "\n",
)
RATIO_THRESHOLDS = (
    0.02,
    0.04,
    0.06,
    0.08,
    0.1,
    0.125,
    0.15,
    0.2,
    0.25,
    0.3,
    0.4,
    0.5,
    0.7,
    0.9,
)
# Feature type ids. Each prefix length is a separate type, with the length as its id.
WORD, ENDING, REPEAT, RATIO = range(4)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, bucket) pairs as two parallel arrays, in ascending order."""
    words = Words.split(texts, WHITE_SPACE)
    vocabulary, codes = words.distinct()
    text_indices, codes = np.divmod(
        _sorted_distinct(words.owners() << 32 | codes), 1 << 32
    )
    trimmed = pc.ascii_trim(vocabulary.view(pa.string()), string.punctuation).view(
        pa.binary()
    )
    sizes = pc.binary_length(trimmed).to_numpy()[codes]

    def build_pairs(feature_type: int, values: pa.Array) -> np.ndarray:
        encoded = values.dictionary_encode()
        buckets = hash_to_buckets(feature_type, hash_values(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        return text_indices << BUCKET_BITS | buckets[codes]

    pairs = [
        build_pairs(WORD, trimmed),
        build_pairs(ENDING, pc.binary_slice(vocabulary, -ENDING_BYTES, 1 << 30)),
    ]
    pairs += [
        build_pairs(size, pc.binary_slice(trimmed, 0, size))[sizes >= size]
        for size in BEGINNING_BYTES
    ]
    word_pairs = np.sort(np.concatenate(pairs))
    repeat_rows, repeat_buckets = np.divmod(
        word_pairs[1:][np.diff(word_pairs) == 0], 1 << BUCKET_BITS
    )
    repeat_pairs = repeat_rows << BUCKET_BITS | hash_to_buckets(
        REPEAT, repeat_buckets.astype(np.uint64) << 8
    )

    type_token_ratio = np.bincount(text_indices, minlength=len(texts)) / np.maximum(
        words.counts, 1
    )
    ratios = np.stack([type_token_ratio, *_character_class_ratios(texts)], axis=1)
    meets_threshold = (ratios[:, :, None] >= RATIO_THRESHOLDS).reshape(len(texts), -1)
    ratio_rows, indicator_ids = np.nonzero(
        np.hstack([meets_threshold, ~meets_threshold]) & (words.counts > 0)[:, None]
    )
    ratio_pairs = ratio_rows << BUCKET_BITS | hash_to_buckets(
        RATIO, indicator_ids.astype(np.uint64) << 8
    )
    return np.divmod(
        _sorted_distinct(np.concatenate([word_pairs, repeat_pairs, ratio_pairs])),
        1 << BUCKET_BITS,
    )


def hash_to_buckets(feature_type: int, values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values to bucket indices, salted by feature type."""
    return (
        (values + np.uint64(feature_type)) * np.uint64(0x9E3779B97F4A7C15)
        >> 64 - BUCKET_BITS
    ).astype(np.int64)


def _character_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    offsets, data = from_binary(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        byte_counts[:, list(char_class.encode())].sum(axis=1) / sizes
        for char_class in CHARACTER_CLASSES
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
