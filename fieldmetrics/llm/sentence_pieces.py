"""Encode and decode documents with a SentencePiece model.

Token IDs are computed by ``prefix_table`` and match the SentencePiece library's output. The library
handles vocabulary loading, normalisation and decoding. No shuffle is needed: each task encodes its
own partition and caches the encoding of each word.
"""

import re
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldmetrics.llm.prefix_table import PrefixTable
from fieldmetrics.llm.tables import select_id_and_text
from fieldmetrics.llm.tasks import (
    Batches,
    as_binary,
    from_binary,
    map_batches,
    text_slices,
)
from fieldmetrics.llm.tokenizing import SegmentMemory

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER = 1, 2
_TYPE, _BYTE_FALLBACK = 3, 35
_BPE_MODEL_TYPE = 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# The symbol SentencePiece uses to represent a space.
_SPACE_SYMBOL = "▁"
_SLICE_BYTES = 1 << 20


class SentencePieceModel:
    """A BPE model with byte fallback and no user-defined pieces. Other models are rejected.

    The serialized model is held in memory, so only the process that loads it needs the file.
    """

    def __init__(self, model_file: str):
        self._stored = Path(model_file).read_bytes()
        model = _parse_protobuf_fields(self._stored)
        trainer_spec = _parse_protobuf_fields(b"".join(model.get(_TRAINER, [])))
        self._types = [
            _parse_protobuf_fields(piece).get(_TYPE, [_NORMAL])[-1]
            for piece in model[_PIECES]
        ]
        if (
            trainer_spec.get(_TYPE, [None])[-1] != _BPE_MODEL_TYPE
            or not trainer_spec.get(_BYTE_FALLBACK, [False])[-1]
            or set(self._types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and only learnt pieces"
            )

    def encode(
        self, texts: pa.Array, add_ends: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and concatenated token IDs. Null text is treated as empty."""
        normalized = [self._library.normalize(text or "") for text in texts.to_pylist()]
        offsets, token_ids = self._memory.encode(
            *self._segments(pa.array(normalized, pa.large_string()))
        )
        if not add_ends:
            return offsets, token_ids
        bos_eos_ids = [self._library.bos_id(), self._library.eos_id()]
        if min(bos_eos_ids) < 0:
            raise ValueError("the model has no begin and end ids")
        token_ids = np.insert(
            token_ids, offsets.repeat(2)[1:-1], np.tile(bos_eos_ids, len(texts))
        )
        return offsets + 2 * np.arange(len(offsets)), token_ids

    def decode(self, offsets: np.ndarray, token_ids: np.ndarray) -> pa.StringArray:
        """Decode the token IDs between each pair of consecutive offsets into text."""
        sequences = (
            token_ids[start:end].astype(np.int32)
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [self._library.decode(seq) if len(seq) else "" for seq in sequences],
            pa.string(),
        )

    def _segments(self, normalized: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Split normalised texts before each run of spaces, unless a piece could span that boundary."""
        text_offsets, data = from_binary(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            first, second, third = _SPACE_SYMBOL.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets] = True
            is_boundary[space_offsets + len(_SPACE_SYMBOL.encode())] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return np.searchsorted(segment_offsets, text_offsets), as_binary(
            segment_offsets, data
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._stored)

    @cached_property
    def _pieces(self) -> dict[str, tuple[int, float]]:
        normal_ids = [
            piece_id
            for piece_id, piece_type in enumerate(self._types)
            if piece_type == _NORMAL
        ]
        return {
            self._library.id_to_piece(i): (i, self._library.get_score(i))
            for i in normal_ids
        }

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return not any(
            re.search(f"[^{_SPACE_SYMBOL}]{_SPACE_SYMBOL}", piece)
            for piece in self._pieces
        )

    @cached_property
    def _memory(self) -> SegmentMemory:
        byte_ids = [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        table = PrefixTable(self._pieces, byte_ids)
        return SegmentMemory(lambda segments: list(map(table.encode, segments)))


def encode_documents(
    docs: DataFrame,
    model: SentencePieceModel,
    add_ends: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``add_ends`` wraps each text in BOS and EOS tokens. ``decode_again`` adds a ``decoded`` column
    with the round-tripped text, which shows what the model's normalisation loses.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Runtime is linear in
    text length, even for text without spaces. Every input row produces an output row, including
    duplicates and rows with null IDs. Empty input gives empty output. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    encode = partial(
        _encode, docs.sparkSession.sparkContext.broadcast(model), add_ends, decode_again
    )
    schema = "doc_id bigint, n_tokens bigint, ids binary"
    return map_batches(
        texts, encode, f"{schema}, decoded string" if decode_again else schema
    )


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null ``ids`` decode to empty text.

    Out-of-vocabulary token IDs raise an error. Other columns are ignored.
    """
    decode = partial(_decode, encoded.sparkSession.sparkContext.broadcast(model))
    return map_batches(
        encoded.select(F.col("doc_id").cast("bigint"), "ids"),
        decode,
        "doc_id bigint, text string",
    )


def _encode(
    model: Broadcast, add_ends: bool, decode_again: bool, batches: Batches
) -> Batches:
    for batch in text_slices(batches, max_bytes=_SLICE_BYTES):
        offsets, token_ids = model.value.encode(batch["text"], add_ends)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": as_binary(offsets, token_ids),
        }
        if decode_again:
            columns["decoded"] = model.value.decode(offsets, token_ids)
        yield pa.record_batch(columns)


def _decode(model: Broadcast, batches: Batches) -> Batches:
    for batch in text_slices(batches, "ids"):
        texts = model.value.decode(*from_binary(batch["ids"], "<u4"))
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})


def _parse_protobuf_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse protobuf values by field number. Needed because SentencePiece doesn't expose the model type."""
    fields: dict[int, list[int | bytes]] = {}
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + size], offset + size
        fields.setdefault(field_number, []).append(value)
    return fields
