"""Test SimHash fingerprints and connected components against brute-force Python references."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fieldmetrics.llm import queries, simhash
from fieldmetrics.llm.bit_planes import find_pairs_within_radius
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, prose, read_stored_rows, table
from tests.sessions import settings


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(
    ids: list[int], fingerprints: np.ndarray, radius: int
) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprint chains, each value a few bits from an earlier one, and a cluster sharing 48 bits."""
    rng = np.random.default_rng(1)
    fingerprints = [
        0,
        2**64 - 1,
        *(int(low) | 0xABC << 52 for low in rng.integers(1 << 16, size=count // 3)),
    ]
    while len(fingerprints) < count:
        bits_to_flip = rng.choice(64, rng.integers(7), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.array(fingerprints, np.uint64)


def test_components_query_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_connected_components(
        list(ids), np.array(fingerprints, np.uint64), 3
    )
    assert len(set(components)) < len(ids)
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), components
    )
    assert_rows_equal(queries.simhash_components(spark, sample_dir), expected)


def test_edge_case_fingerprints_match_reference(spark):
    docs = make_edge_case_documents()
    actual = simhash.compute_fingerprints(table(spark, "documents", docs)).collect()
    assert_rows_equal(
        [(n, bits % 2**64) for n, bits in actual],
        [(n, reference_fingerprint(text)) for n, text in docs],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force_within_each_range(radius):
    fingerprints = make_clustered_fingerprints(700)
    ends = np.repeat([1, 64, 65, 130, 700], [1, 63, 1, 65, 570])
    actual = [
        pair
        for left, right in find_pairs_within_radius(fingerprints, ends, radius)
        for pair in zip(left, right)
    ]
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert sorted(actual) == [
        (left, right) for left, right in close_pairs if left < right < ends[left]
    ]


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_near_duplicates_share_blocking_key_at_any_corpus_size(count):
    masks = np.array(simhash.blocking_key_masks(count, 3)).view(np.uint64)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    differences = (bits[:, None, None] | bits[:, None] | bits).ravel()
    assert (differences[:, None] & masks == 0).any(axis=1).all()


def test_skewed_buckets_and_long_chains_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", 200)
    fingerprints = make_clustered_fingerprints(900)
    ids = np.random.default_rng(2).permutation(900).tolist()
    fingerprints_df = spark.createDataFrame(
        zip(ids, fingerprints.view(np.int64).tolist()),
        "doc_id bigint, fingerprint bigint",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual_df = simhash.group_fingerprints(
            fingerprints_df, tile_fingerprints=80
        ).select("doc_id", "component_id")
        assert_rows_equal(
            actual_df, zip(ids, reference_connected_components(ids, fingerprints, 3))
        )


def test_deduplication_keeps_one_row_per_component(spark):
    text = prose(3, 3000)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (9, text.upper()),
        (7, None),
        (8, " "),
    ]
    docs_df = table(spark, "documents", [*rows, (None, prose(4, 50))])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (7,), (None,)])


def test_deduplication_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    text1, text2, text3, text4, text5, text6 = (prose(seed, 50) for seed in range(6))
    unique_rows = [
        (1, text1),
        (2, text2),
        (2, None),
        (3, text3),
        (3, text4),
        (None, text5),
        (None, text6),
    ]
    duplicate_rows = [(2, text1), (2, None), (None, text2), (None, text5)]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, "documents", unique_rows + duplicate_rows)
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), unique_rows)
