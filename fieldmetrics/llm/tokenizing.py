"""Tokenize text columns with a ``tokenizers`` vocabulary.

The library takes about ten microseconds per word, and most words in a corpus are repeats. Texts are
therefore split into segments at boundaries the tokenizer would use anyway, and each worker caches
the token IDs of each segment. The result is identical to encoding each text in full.
"""

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fieldmetrics.llm.tasks import (
    as_binary,
    sizes_to_offsets,
    from_binary,
    split_by_weight,
    expand_ranges,
)

# A worker evicts half of its cached segments when the segment or token ID count exceeds its limit.
_REMEMBERED_SEGMENTS = 600_000
_MAX_CACHED_IDS = 4_000_000
# The library needs on the order of a hundred bytes of memory per input byte in a call.
_BYTES_PER_CALL = 64 << 10

# The split pattern used by word-level vocabularies that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NORMALIZATION_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


class DocumentEncoder:
    """Encodes texts as token IDs, appending ``end_id`` to each and adding no other special tokens.

    The vocabulary is stored on the instance, so only the process that creates it needs the file.
    When it is broadcast, each worker reuses one copy, including its segment cache, across tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id

    @property
    def id_type(self) -> str:
        """The narrowest little-endian dtype that fits every token ID."""
        max_id = max(self._end_id, *self._tokenizer.get_vocab().values())
        return "<u2" if max_id < 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and concatenated token IDs. Null or empty text yields only ``end_id``."""
        offsets, token_ids = self._memory.encode(*self._cutter.cut(texts))
        return offsets + np.arange(len(offsets)), np.insert(
            token_ids, offsets[1:], self._end_id
        )

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cutter(self) -> "_Cutter":
        return _Cutter(json.loads(self._definition))

    @cached_property
    def _memory(self) -> "SegmentMemory":
        return SegmentMemory(self._encode_segments)


class _Cutter:
    """Splits texts into segments that can be tokenized independently without changing the result.

    Two boundaries are known to be safe for the byte-level and word-level split patterns: before a
    space or newline that precedes a visible character, and between a letter or digit and a punctuation
    mark. Texts are not split for any other kind of tokenizer.
    """

    def __init__(self, definition: dict):
        pre_tokenizers = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
        normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
        added_tokens = definition["added_tokens"]
        drops_whitespace = bool(pre_tokenizers) and pre_tokenizers[0] == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        safe_normalizers = (
            [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
            if drops_whitespace
            else []
        )
        is_splittable = (
            [step["type"] for step in pre_tokenizers[drops_whitespace:]]
            == ["ByteLevel"]
            and not pre_tokenizers[-1]["add_prefix_space"]
            and (drops_whitespace or pre_tokenizers[-1].get("use_regex", True))
            and all(step in safe_normalizers for step in normalizers)
            and not any(token["normalized"] for token in added_tokens)
            and not definition["model"].get("dropout")
        )
        self._added = [token["content"].encode() for token in added_tokens]
        self._ignores_case = is_splittable and {"type": "Lowercase"} in normalizers
        # Two adjacent bytes mark a split point when their lookup table entries share a bit.
        before, after = np.zeros((2, 256), np.uint8)
        if is_splittable:
            before[list(b" \n")] = 1
            after[
                [
                    byte
                    for byte in range(0x21, 256)
                    if byte not in _UNICODE_SPACE_LEAD_BYTES
                ]
            ] = 1
            before[[byte for byte in range(128) if chr(byte).isalnum()]] = 2
            after[list(b'!"#$%&()*+,-./:;?@[]_{|}')] |= 2
        self._before = before.tobytes()
        self._after = after.tobytes()

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Split texts, returning per-text segment offsets and a flat array of segments."""
        text_offsets, data = from_binary(texts)
        raw = data.tobytes()
        before, after = (
            np.frombuffer(raw.translate(t), np.uint8)
            for t in (self._before, self._after)
        )
        pair_flags = before[:-1] & after[1:]
        inner_offsets = text_offsets[(text_offsets > 0) & (text_offsets < len(raw))]
        pair_flags[inner_offsets - 1] = 0
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[:-2] = pair_flags == 1
        is_boundary[1:-1] |= pair_flags == 2
        normalized = np.frombuffer(
            bytearray(
                raw.translate(_NORMALIZATION_TABLE if self._ignores_case else None)
            ),
            "u1",
        )
        for start, end in self._texts_with_added_tokens(raw, text_offsets):
            is_boundary[start:end] = False
            normalized[start:end] = data[start:end]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return np.searchsorted(segment_offsets, text_offsets), as_binary(
            segment_offsets, normalized
        )

    def _texts_with_added_tokens(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the byte spans of texts that contain an added token.

        The library matches added tokens before splitting, so these texts must be passed to it intact.
        """
        found_tokens = [token for token in self._added if token in raw]
        spans = (
            zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
            if found_tokens
            else ()
        )
        return [
            span
            for span in spans
            if any(raw.find(token, *span) >= 0 for token in found_tokens)
        ]


class SegmentMemory:
    """A bounded cache of token IDs per segment, backed by one contiguous array."""

    def __init__(self, encode_fn: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode_unseen = encode_fn
        self._spans: dict[bytes, int] = {}
        self._used = 0
        self._ids = np.zeros(1 << 16, "<u4")

    def encode(
        self, text_offsets: np.ndarray, segments: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token offsets and token IDs, given per-text offsets into ``segments``."""
        dict_encoded = segments.dictionary_encode()
        starts, sizes = self._locate(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts, sizes = starts[codes], sizes[codes]
        return (
            sizes_to_offsets(sizes)[text_offsets],
            self._ids[expand_ranges(starts, sizes)],
        )

    def _locate(self, segments: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct segment's cache offset and token count, encoding any cache misses."""
        while len(self._spans) > _REMEMBERED_SEGMENTS or self._used > _MAX_CACHED_IDS:
            self._forget_later_half()
        keys = segments.to_numpy(zero_copy_only=False)
        spans = np.fromiter(map(self._spans.get, keys, repeat(-1)), np.int64, len(keys))
        misses = np.flatnonzero(spans < 0)
        lengths = np.diff(from_binary(segments)[0])[misses]
        for start, end in split_by_weight(lengths, _BYTES_PER_CALL):
            spans[misses[start:end]] = self._learn(keys[misses[start:end]].tolist())
        return spans >> 32, spans & 0xFFFFFFFF

    def _learn(self, keys: list[bytes]) -> np.ndarray:
        id_lists = self._encode_unseen([key.decode(errors="replace") for key in keys])
        sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        offsets = self._used + sizes_to_offsets(sizes)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] * 3 // 2)
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        )
        self._used = offsets[-1]
        spans = offsets[:-1] << 32 | sizes
        self._spans.update(zip(keys, spans.tolist()))
        return spans

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent segments tend to be cached first."""
        entries = iter(self._spans.items())
        self._spans = dict(islice(entries, len(self._spans) // 2))
        self._used = next(entries)[1] >> 32


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []
