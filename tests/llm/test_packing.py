"""Test that bin packings are valid and near the lower bound, and that the bound never exceeds the optimum."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldmetrics.llm import packing, queries
from fieldmetrics.llm.bins import best_fit_decreasing, lower_bound
from fieldmetrics.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, read_stored_rows, table


def reference_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def count_valid_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_optimum_lies_between_lower_bound_and_best_fit_bin_count():
    rng = random.Random(0)
    for _ in range(400):
        capacity = rng.choice([1, 2, 3, 7, 12, 30])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        loads = []
        for length in sorted(lengths, reverse=True):
            best_load = max(
                (load for load in loads if load + length <= capacity), default=0
            )
            loads.append(
                (loads.pop(loads.index(best_load)) if best_load else 0) + length
            )
        bins, _ = best_fit_decreasing(np.array(lengths), capacity)
        assert sorted(np.bincount(bins, lengths)) == sorted(loads)
        volume_bound = math.ceil(sum(lengths) / capacity)
        optimum = optimal_bin_count(lengths, capacity)
        assert (
            volume_bound
            <= lower_bound(np.array(lengths), capacity)
            <= optimum
            <= len(loads)
        )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 12, 6), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > math.ceil(sum(lengths) / 100)


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, sample_dir):
    pieces = reference_pieces(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_valid_sequences(packed_rows, 4096)
        <= sum(piece[3] for piece in pieces) // 4096 + 2
    )


def test_exchange_rounds_improve_partitions_with_optimality_gap(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.randint(15, 60), "kept", "replaced") for n in range(1500)]
    pieces = spark.createDataFrame(
        rows, "doc_id bigint, piece int, length int, row_key string, offset string"
    )
    result = packing.pack(pieces, 100, 40)
    packed_rows = result.pieces.collect()
    certificates = result.certificates.collect()
    assert_rows_equal([row[:4] for row in packed_rows], [row[:4] for row in rows])
    assert all(
        row.lower_bound <= row.n_sequences and row.n_pieces < 4 * 40
        for row in certificates
    )

    exchanges = range(1, max(row.exchange for row in certificates) + 1)
    *gains, last_gain = [
        sum(row.n_saved for row in certificates if row.exchange == n) for n in exchanges
    ]
    assert len(exchanges) > 2 and all(gains) and not last_gain
    initial_count = sum(row.n_sequences for row in certificates if row.exchange == 0)
    assert count_valid_sequences(packed_rows, 100) == initial_count - sum(gains)


@pytest.mark.parametrize(("others", "n_sequences", "gap"), [([], 3, 1), ([50], 3, 0)])
def test_single_gap_is_closed_using_spare_capacity_of_optimal_partition(
    spark, others, n_sequences, gap
):
    partition = F.pmod(F.xxhash64("id", F.lit(0)), F.lit(2))
    first_ids, second_ids = (
        [row.id for row in spark.range(40).filter(partition == n).collect()]
        for n in (0, 1)
    )
    # These six pieces fit in two sequences, but best-fit decreasing uses three.
    rows = [*zip(first_ids, [40, 40, 30, 30, 30, 30]), *zip(second_ids, others)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, length int").withColumn(
        "piece", F.lit(0)
    )
    packed_rows = packing.pack(pieces, 100, partition_pieces=4).pieces.collect()
    assert (
        count_valid_sequences(packed_rows, 100),
        {row.gap for row in packed_rows},
    ) == (n_sequences, {gap})


def test_edge_case_pieces_round_trip_through_packed_sequences(spark):
    encoder = DocumentEncoder(tokenizer_path("word_bpe_49k.json"), end_id=1)
    docs = [*make_edge_case_documents(), (100, "a " * 63), (101, "a " * 64)]
    pieces = packing.tokenize_and_chunk(table(spark, "documents", docs), encoder, 64)
    sequences = packing.assemble_sequences(packing.pack(pieces, 64).pieces).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        )
    ]
    assert_rows_equal(
        actual, [(piece[0], piece[4]) for piece in reference_pieces(docs, 64)]
    )


def test_piece_exceeding_capacity_raises(spark):
    pieces = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(9).alias("length")
    )
    with pytest.raises(PythonException, match="from 1 to 8"):
        packing.pack(pieces, 8)
