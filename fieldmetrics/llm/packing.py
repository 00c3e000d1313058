"""Pack documents into training sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit decreasing. A
partition whose bin count meets its lower bound is provably optimal and is finished. The others
exchange pieces: they keep their full bins, and their remaining bins are repartitioned and repacked.
This repeats until no optimality gap remains or an exchange round saves no bins.
"""

import math
import zlib
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fieldmetrics.llm.bins import best_fit_decreasing, lower_bound
from fieldmetrics.llm.tables import select_id_and_text, with_row_keys
from fieldmetrics.llm.tasks import (
    Batches,
    as_binary,
    map_batches,
    map_groups,
    expand_ranges,
    text_slices,
)
from fieldmetrics.llm.tokenizing import DocumentEncoder
from fieldmetrics.storage import materialize

_PLACEMENT_SCHEMA = (
    "partition bigint, row_key bigint, tie_break bigint, length bigint, sequence_id bigint,"
    " offset bigint, fill bigint, draw bigint, lower_bound bigint, gap bigint, n_saved bigint"
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")


@dataclass(frozen=True)
class Packing:
    """The packed pieces, and one certificate per partition and exchange round.

    A certificate has ``exchange`` (0 for the initial packing), ``partition``, ``n_pieces``,
    ``n_sequences``, ``lower_bound``, and ``n_saved``, the number of sequences the exchange eliminated.
    A partition is optimal when its sequence count equals the lower bound.
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_and_chunk(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int, id_type: str = "<u4"
) -> DataFrame:
    """Tokenize whole texts, and split only those longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (the token offset within the document), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and ``ids``, serialized as
    ``id_type``, which must fit every id. A null or empty text yields one piece with the end token id. Every
    row is a document, even if its id is null or duplicated; other columns are ignored.
    """
    return map_batches(
        select_id_and_text(docs),
        partial(
            _chunk_batches,
            docs.sparkSession.sparkContext.broadcast(encoder),
            capacity,
            id_type,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = 20_000) -> Packing:
    """Assign each piece a ``sequence_id`` and an ``offset``, aiming to minimise the number of sequences.

    ``gap`` is the number of sequences by which the piece's partition exceeds its lower bound.
    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    is an error. Other columns are preserved unless they collide with the three new ones, and empty input gives
    empty output. Only lengths are packed, and a task holds at most about ``2 * partition_pieces`` of them.
    """
    keyed_df = with_row_keys(pieces.select("length", F.struct("*").alias("fields")))
    tie_break = F.xxhash64("fields.doc_id", "fields.piece")
    lengths_df = keyed_df.select(
        "row_key", tie_break.alias("tie_break"), F.col("length").cast("bigint")
    )
    pending_df = _assign_partitions(lengths_df, F.col("tie_break"), partition_pieces)
    packed_dfs, certificates = [], []
    for exchange in count():
        packed_df = map_groups(
            pending_df,
            ["partition"],
            partial(_pack_partition, capacity),
            _PLACEMENT_SCHEMA,
        )
        packed_df = materialize(packed_df.withColumn("exchange", F.lit(exchange)))
        packed_dfs.append(packed_df)
        certificates.append(_build_certificates(packed_df))
        has_gap = F.col("n_sequences") > F.col("lower_bound")
        n_gaps, n_saved = (
            certificates[-1].agg(F.count_if(has_gap), F.sum("n_saved")).first()
        )
        if not n_gaps or exchange and not n_saved:
            break
        in_exchange = (F.col("exchange") == exchange) & (F.col("gap") > 0)
        if n_gaps == 1:
            if not (
                partner := _find_partition_with_most_space(
                    _union(packed_dfs).filter(~in_exchange), capacity
                )
            ):
                break
            in_exchange |= (F.col("exchange") == partner.exchange) & (
                F.col("partition") == partner.partition
            )
        should_repack = in_exchange & (F.col("fill") < capacity)
        bin_hash = F.xxhash64("draw", F.lit(exchange))
        pending_df = _assign_partitions(
            _union(packed_dfs).filter(should_repack), bin_hash, 2 * partition_pieces
        )
        packed_dfs = [df.filter(~should_repack) for df in packed_dfs]

    placements_df = materialize(
        _union(packed_dfs).select("row_key", *_PLACEMENT_COLUMNS)
    )
    columns = [
        F.col("fields")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in _PLACEMENT_COLUMNS
    ]
    return Packing(
        keyed_df.join(placements_df, "row_key").select(*columns, *_PLACEMENT_COLUMNS),
        _union(certificates),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences of ``ids``, with ``doc_ids`` and ``offsets`` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _chunk_batches(
    encoder: Broadcast, capacity: int, id_type: str, batches: Batches
) -> Batches:
    for docs in text_slices(batches):
        doc_offsets, ids = encoder.value.encode(docs["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": [
                    zlib.crc32(token_ids)
                    for token_ids in np.split(ids, piece_offsets[1:-1])
                ],
                "ids": as_binary(piece_offsets, ids.astype(id_type, copy=False)),
            }
        )


def _pack_partition(capacity: int, pieces: pa.Table) -> pa.Table:
    """Pack one partition, keeping any existing placement if it uses fewer bins than the new one."""
    pieces = pieces.sort_by([("tie_break", "ascending"), ("row_key", "ascending")])
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    n_saved = 0
    if "sequence_id" in pieces.column_names:
        previous_bins = np.unique(
            pieces["sequence_id"].to_numpy(), return_inverse=True
        )[1]
        if previous_bins.max() < bins.max():
            bins = previous_bins
            offsets = pieces["offset"].to_numpy()
        n_saved = previous_bins.max() - bins.max()
    # Use the first piece's row key as the sequence id, so ids are unique without coordination.
    first_indices = np.empty(bins.max() + 1, np.int64)
    first_indices[bins[offsets == 0]] = np.flatnonzero(offsets == 0)
    bound = lower_bound(lengths, capacity)
    certificate = {
        "lower_bound": bound,
        "gap": len(first_indices) - bound,
        "n_saved": n_saved,
    }
    return pa.table(
        {
            **{
                name: pieces[name]
                for name in ("partition", "row_key", "tie_break", "length")
            },
            "sequence_id": pieces["row_key"].take(first_indices[bins]),
            "offset": offsets,
            "fill": np.bincount(bins, lengths).astype(np.int64)[bins],
            "draw": pieces["tie_break"].take(first_indices[bins]),
            **{
                name: np.full(len(lengths), value)
                for name, value in certificate.items()
            },
        }
    )


def _assign_partitions(
    pieces: DataFrame, hash_key: Column, partition_pieces: int
) -> DataFrame:
    n_partitions = max(1, math.ceil(pieces.count() / partition_pieces))
    return pieces.withColumn("partition", F.pmod(hash_key, F.lit(n_partitions)))


def _find_partition_with_most_space(packed_df: DataFrame, capacity: int) -> Row | None:
    """Return the partition with the most free space, the best exchange partner when only one has a gap."""
    bins_df = packed_df.filter((F.col("offset") == 0) & (F.col("fill") < capacity))
    free_space_df = bins_df.groupBy("exchange", "partition").agg(
        F.sum(capacity - F.col("fill")).alias("room")
    )
    return free_space_df.orderBy(F.desc("room"), "exchange", "partition").first()


def _build_certificates(packed_df: DataFrame) -> DataFrame:
    return packed_df.groupBy("exchange", "partition").agg(
        F.count("*").alias("n_pieces"),
        F.count_if(F.col("offset") == 0).alias("n_sequences"),
        F.max("lower_bound").alias("lower_bound"),
        F.max("n_saved").alias("n_saved"),
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
