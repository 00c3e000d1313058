"""Read and write token files in the Zstandard seekable format.

A file contains independent Zstandard frames of token IDs, a skippable frame with the document
index, and a seek table with each frame's sizes and checksum. Any Zstandard tool can decompress
the whole file to raw little-endian token IDs.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from fieldmetrics.llm.tasks import sizes_to_offsets

# Defined by the Zstandard seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

# Document index layout: bytes per token ID, the index checksum, then one entry per document.
_DOCUMENTS_MAGIC = 0x184D2A50
_DOCUMENTS_HEADER = struct.Struct("<II")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to a stream, buffering at most one frame of tokens."""

    def __init__(
        self, stream: BinaryIO, id_type: str, frame_tokens: int, level: int = 1
    ):
        self._stream = stream
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = np.zeros(0, id_type)
        self._frames: list[tuple[int, int, int]] = []
        self._documents = bytearray()

    def append(
        self, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token IDs."""
        self._documents += np.rec.fromarrays(
            [doc_ids, token_counts], dtype=_DOCUMENT
        ).tobytes()
        pending = np.concatenate([self._pending, token_ids.astype(self._pending.dtype)])
        flush_count = len(pending) - len(pending) % self._frame_tokens
        for frame in pending[:flush_count].reshape(-1, self._frame_tokens):
            self._write_ids(frame.tobytes())
        self._pending = pending[flush_count:]

    def finish(self) -> None:
        """Flush buffered tokens, then write the document index and the seek table."""
        if len(self._pending):
            self._write_ids(self._pending.tobytes())
        header = _DOCUMENTS_HEADER.pack(
            self._pending.itemsize, _checksum(self._documents)
        )
        self._write_frame(
            _pack_skippable_frame(_DOCUMENTS_MAGIC, header + self._documents), b""
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                _SEEK_TABLE_MAGIC, np.array(self._frames, _FRAME).tobytes() + footer
            )
        )

    def _write_ids(self, token_bytes: bytes) -> None:
        self._write_frame(self._compressor.compress(token_bytes), token_bytes)

    def _write_frame(self, frame_bytes: bytes, token_bytes: bytes) -> None:
        self._stream.write(frame_bytes)
        self._frames.append(
            (len(frame_bytes), len(token_bytes), _checksum(token_bytes))
        )


class TokenFileReader:
    """Reads individual documents, fetching and validating only the frames they span."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._stored_bounds = sizes_to_offsets(self._frames["stored"])
        index_bytes = self._read_stored(len(self._frames) - 1)[_SKIPPABLE_HEADER.size :]
        bytes_per_id, checksum = _DOCUMENTS_HEADER.unpack_from(index_bytes)
        entries = index_bytes[_DOCUMENTS_HEADER.size :]
        _require(
            _checksum(entries) == checksum, "the list of documents fails its checksum"
        )
        documents = np.frombuffer(entries, _DOCUMENT)
        self.doc_ids = documents["doc_id"]
        self.bounds = sizes_to_offsets(documents["n_tokens"])
        _require(
            self.bounds[-1] * bytes_per_id == self._frames["plain"].sum(),
            "frames and documents disagree",
        )
        self._id_type = f"<u{bytes_per_id}"
        self._frame_bounds = sizes_to_offsets(self._frames["plain"]) // bytes_per_id
        self._latest = (-1, np.zeros(0, self._id_type))

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token IDs of the document at the given zero-based index."""
        start, end = self.bounds[doc_index : doc_index + 2]
        if start == end:
            return np.zeros(0, self._id_type)
        first_frame, last_frame = (
            np.searchsorted(self._frame_bounds, [start, end - 1], "right") - 1
        )
        parts = []
        for frame_index in range(first_frame, last_frame + 1):
            frame_start = self._frame_bounds[frame_index]
            parts.append(
                self._frame(frame_index)[
                    max(start - frame_start, 0) : end - frame_start
                ]
            )
        return np.concatenate(parts)

    def _frame(self, frame_index: int) -> np.ndarray:
        if self._latest[0] != frame_index:
            _, size, checksum = self._frames[frame_index].item()
            try:
                token_bytes = self._decompressor.decompress(
                    self._read_stored(frame_index), max_output_size=size
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame_index} can't be decompressed"
                ) from error
            _require(
                _checksum(token_bytes) == checksum,
                f"frame {frame_index} fails its checksum",
            )
            self._latest = (frame_index, np.frombuffer(token_bytes, self._id_type))
        return self._latest[1]

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._stream.seek(0, 2) - _FOOTER.size
        _require(footer_offset > 0, "the file is too short")
        frame_count, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        table_offset = footer_offset - frame_count * _FRAME.itemsize
        _require(
            (flags, magic) == (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) and table_offset > 0,
            "no seek table",
        )
        frames = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), _FRAME
        )
        _require(
            frames["stored"].sum() == table_offset - _SKIPPABLE_HEADER.size,
            "the seek table is wrong",
        )
        return frames

    def _read_stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._stored_bounds[frame_index]),
            int(self._frames["stored"][frame_index]),
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptFileError(message)
