"""On-disk storage for a tokenized corpus, with random access to individual documents.

A store is a directory with token files under ``tokens`` (see ``seekable``) and two Parquet tables:
``documents`` maps each document to its file, and ``files`` records each file's order and global
token offset. Every task attempt writes uniquely named files, and the tables only reference files
from the attempt that Spark commits, so executor loss can't corrupt a store.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.llm.seekable import TokenFileReader, TokenFileWriter
from fieldmetrics.llm.tables import select_id_and_text
from fieldmetrics.llm.tasks import (
    Batches,
    as_binary,
    sizes_to_offsets,
    from_binary,
    map_batches,
    split_by_weight,
    text_slices,
)
from fieldmetrics.llm.tokenizing import DocumentEncoder
from fieldmetrics.operators.ordering import running_total
from fieldmetrics.session import get_shuffle_partitions
from fieldmetrics.storage import qualified_path

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, file_order bigint, file_name string"
)
_FILES_SCHEMA = "file_order bigint, file_name string, n_documents bigint, n_tokens bigint, start bigint"
_TOKENS_PER_BATCH = 1 << 20

# An encode function maps row batches to (document IDs, token offsets, concatenated token IDs) tuples.
_EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
_EncodeFn = Callable[[Batches], _EncodedBatches]


@dataclass(frozen=True)
class _Layout:
    id_type: str
    frame_tokens: int = 1 << 15
    file_tokens: int = 1 << 28


@dataclass(frozen=True)
class TokenStore:
    """A handle to an existing token store, in a directory accessible to all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: DocumentEncoder,
        frame_tokens: int = _Layout.frame_tokens,
        file_tokens: int = _Layout.file_tokens,
    ) -> "TokenStore":
        """Tokenize each document in full and write the token IDs in ascending ``doc_id`` order.

        Null text is treated as empty. Rows with duplicate IDs are all stored, ordered by text; rows
        with a null ID can't be looked up and are dropped. Other columns are ignored, and empty input
        produces an empty store. Files roll over at about ``file_tokens`` tokens. An existing
        store is never overwritten.
        """
        # Range partitioning samples its keys, so the text column must not be a partition key.
        partitioned_df = (
            select_id_and_text(docs)
            .dropna(subset="doc_id")
            .repartitionByRange("doc_id")
        )
        encode = partial(
            _encode_texts, docs.sparkSession.sparkContext.broadcast(encoder)
        )
        layout = _Layout(encoder.id_type, frame_tokens, file_tokens)
        return cls._write(
            partitioned_df.sortWithinPartitions("doc_id", "text"),
            encode,
            folder,
            layout,
        )

    @classmethod
    def write_encoded(cls, df: DataFrame, folder: str, id_type: str) -> "TokenStore":
        """Write rows of ``doc_id`` and ``ids`` (packed ``id_type`` values), preserving row order."""
        unpack = partial(_unpack_token_ids, id_type)
        return cls._write(df.select("doc_id", "ids"), unpack, folder, _Layout(id_type))

    @classmethod
    def _write(
        cls, df: DataFrame, encode: _EncodeFn, folder: str, layout: _Layout
    ) -> "TokenStore":
        folder = qualified_path(df.sparkSession, folder)
        write = partial(_write_files, folder, encode, layout)
        map_batches(df, write, _DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents")

        store = cls(df.sparkSession, folder)
        files_df = (
            store.documents()
            .groupBy("file_order", "file_name")
            .agg(F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        )
        offsets_df = running_total(files_df, "n_tokens", [F.asc("file_order")], "start")
        offsets_df.withColumn(
            "start", F.col("start") - F.col("n_tokens")
        ).write.parquet(f"{folder}/files")
        return store

    def documents(self) -> DataFrame:
        """Return each document's token count and file."""
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def files(self) -> DataFrame:
        """Return each file's sort order, size and global token offset."""
        return self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.folder}/files")

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all documents, or only those whose ``doc_id`` is in ``doc_ids_df``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, packed as
        little-endian unsigned 32-bit integers. Only frames containing those documents are decompressed.
        """
        if doc_ids_df is None:
            files_df = self.files().withColumn(
                "doc_ids", F.lit(None).cast("array<bigint>")
            )
        else:
            matched_df = self.documents().join(
                doc_ids_df.select("doc_id"), "doc_id", "left_semi"
            )
            ids_by_file_df = matched_df.groupBy("file_name").agg(
                F.collect_set("doc_id").alias("doc_ids")
            )
            files_df = self.files().join(ids_by_file_df, "file_name")
        return map_batches(
            files_df.repartition(get_shuffle_partitions(self.spark)),
            partial(_read_files, qualified_path(self.spark, self.folder)),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )


def _write_files(
    folder: str, encode: _EncodeFn, layout: _Layout, batches: Batches
) -> Batches:
    file_system, root = _resolve_token_dir(folder)
    for file_index, chunks in groupby(
        _split_by_file(encode(batches), layout.file_tokens), lambda chunk: chunk[0]
    ):
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None
        ) as stream:
            writer = TokenFileWriter(stream, layout.id_type, layout.frame_tokens)
            for _, doc_ids, sizes, token_ids in chunks:
                writer.append(doc_ids, sizes, token_ids)
                file_cols = [
                    pa.repeat(value, len(sizes))
                    for value in (partition_id << 32 | file_index, file_name)
                ]
                yield pa.record_batch(
                    [doc_ids, sizes, *file_cols],
                    ["doc_id", "n_tokens", "file_order", "file_name"],
                )
            writer.finish()


def _encode_texts(encoder: Broadcast, batches: Batches) -> _EncodedBatches:
    for docs in text_slices(batches):
        yield docs["doc_id"].to_numpy(), *encoder.value.encode(docs["text"])


def _unpack_token_ids(id_type: str, batches: Batches) -> _EncodedBatches:
    for docs in text_slices(batches, "ids"):
        yield docs["doc_id"].to_numpy(), *from_binary(docs["ids"], id_type)


def _split_by_file(
    encoded_batches: _EncodedBatches, file_tokens: int
) -> Iterator[tuple]:
    """Yield chunks of encoded documents, each with the task-local index of the file it starts in."""
    tokens_written = 0
    for doc_ids, offsets, token_ids in encoded_batches:
        sizes = np.diff(offsets)
        file_indices, starts = np.unique(
            (tokens_written + offsets[:-1]) // file_tokens, return_index=True
        )
        for file_index, start, end in zip(
            file_indices.tolist(), starts, [*starts[1:], len(sizes)]
        ):
            yield file_index, doc_ids[start:end], sizes[start:end], token_ids[
                offsets[start] : offsets[end]
            ]
        tokens_written += len(token_ids)


def _read_files(folder: str, batches: Batches) -> Batches:
    file_system, root = _resolve_token_dir(folder)
    for batch in batches:
        for file_name, start, doc_ids in zip(
            batch["file_name"], batch["start"], batch["doc_ids"]
        ):
            with file_system.open_input_file(f"{root}/{file_name.as_py()}") as stream:
                yield from _read_documents(
                    TokenFileReader(stream), start.as_py(), doc_ids.values
                )


def _read_documents(
    reader: TokenFileReader, file_start: int, doc_ids: pa.Array | None
) -> Batches:
    indices = np.arange(len(reader.doc_ids))
    if doc_ids is not None:
        indices = indices[np.isin(reader.doc_ids, doc_ids.to_numpy())]
    sizes = np.diff(reader.bounds)
    for start, end in split_by_weight(sizes[indices], _TOKENS_PER_BATCH):
        batch_indices = indices[start:end]
        token_ids = np.concatenate(
            [reader.document(index) for index in batch_indices], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_indices],
                "start": file_start + reader.bounds[batch_indices],
                "n_tokens": sizes[batch_indices],
                "ids": as_binary(sizes_to_offsets(sizes[batch_indices]), token_ids),
            }
        )


def _resolve_token_dir(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/tokens", safe=":/@"))
