"""Test approximate nearest neighbour search against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from fieldmetrics.llm import queries
from fieldmetrics.llm.kmeans_tree import KMeansTree
from fieldmetrics.llm.neighbours import (
    ProbeLimits,
    TreeShape,
    VectorIndex,
    nearest_neighbours,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import read_stored_rows, table


def exact_neighbours(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id][0]).sum(axis=1)
        nearest = [
            row for row in np.lexsort((ids, -scores))[: k + 2] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(nearest, 1)
        ]
    return neighbours


def recall(actual: list, exact: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def make_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    return list(
        enumerate(
            (
                rng.normal(size=(60, 12))[rng.integers(60, size=count)]
                + 0.4 * rng.normal(size=(count, 12))
            ).tolist()
        )
    )


def test_query_meets_recall_target_with_exact_scores(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    exact = exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5
    )
    actual = sorted(queries.embedding_neighbours(spark, sample_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert recall(actual, exact) >= 0.9
    vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    assert [row.score for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-12
    )


def test_leaf_size_is_bounded_and_scan_fraction_shrinks_as_table_grows(spark):
    shape = TreeShape(branching=8, leaf_rows=16, sample_values=12 * 1000)
    scan_fractions = []
    for count in (2000, 20_000):
        rows = make_clustered_vectors(count)
        step = count // 200
        vectors = table(spark, "embeddings", rows)
        index = VectorIndex.build(vectors, 12, shape)
        leaf_sizes = [
            row["count"]
            for row in index.rows.groupBy("shard", "leaf").count().collect()
        ]
        assert sum(leaf_sizes) == count and max(leaf_sizes) <= shape.leaf_rows

        calibration = index.calibrate(vectors.filter(f"vec_id % {step} = 0"), 5)
        actual = index.search(
            vectors.filter(f"vec_id % {step} = 1"), 5, calibration.reach
        ).collect()
        assert calibration.recall >= 0.95
        assert recall(actual, exact_neighbours(rows, range(1, count, step), 5)) >= 0.9
        n_probes = sum(
            math.ceil(calibration.reach.leaves / n)
            for n in range(1, calibration.reach.cells + 1)
        )
        scan_fractions.append(n_probes / len(leaf_sizes))
    assert (
        scan_fractions[1] < scan_fractions[0] / 2 and scan_fractions[0] < 1 / 5
    ), scan_fractions


@pytest.mark.parametrize(
    "top_values", [12 * 1000, 12], ids=["room for the top", "a full top"]
)
def test_hot_vector_is_spread_across_shards_and_ties_break_by_lowest_id(
    spark, top_values
):
    rows = [
        (n, [1.0, 2.0, *[0.5] * 10] if n % 3 == 0 else vector)
        for n, vector in make_clustered_vectors(600)
    ]
    vectors = table(spark, "embeddings", rows)
    index = VectorIndex.build(
        vectors, 12, TreeShape(shard_values=12 * 30, top_values=top_values)
    )
    assert (
        np.diff(index.top.value.shard_bounds).max() > 3
        and index.top.value.tree.centres.size <= top_values
    )
    actual = index.search(
        vectors.filter("vec_id < 40"), 5, ProbeLimits(), block_queries=16
    )
    assert_rows_equal(actual, exact_neighbours(rows, range(40), 5))


def test_search_keeps_probing_until_it_has_k_candidates(spark):
    vectors = table(spark, "embeddings", make_clustered_vectors(100))
    actual = (
        VectorIndex.build(vectors, 12, TreeShape(leaf_rows=2))
        .search(vectors, 7, ProbeLimits(1, 1))
        .collect()
    )
    ranks = defaultdict(list)
    for row in actual:
        ranks[row.query_id].append(row.rank)
    assert [sorted(ranks[query_id]) for query_id in range(100)] == [
        list(range(1, 8))
    ] * 100


def test_invalid_vectors_are_excluded(spark):
    valid = [(1, [1.0, 0.0]), (2, [3e38, 3e38]), (3, [-1e-40, 0.0]), (3, [-1e-40, 0.0])]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    vectors = table(
        spark, "embeddings", [*valid, *enumerate(invalid, 10), (None, [1.0, 0.0])]
    )
    assert_rows_equal(
        nearest_neighbours(vectors, vectors, 5),
        exact_neighbours(valid, [1, 2, 3, 3], 5),
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    high_dim = make_clustered_vectors(8)
    low_dim = [(20, [1.0, 0.0]), (21, [1.0, 1.0]), (22, [-1.0, 3.0])]
    vectors = table(spark, "embeddings", [*high_dim, *low_dim, (30, [1.0])])
    expected = exact_neighbours(high_dim, range(8), 5) + exact_neighbours(
        low_dim, [20, 21, 22], 5
    )
    assert_rows_equal(nearest_neighbours(vectors, vectors, 5), expected)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.array([vector for _, vector in make_clustered_vectors(500)])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=4, leaf_rows=10)
    for point, leaf in zip(points[:50], tree.descend(points)):
        visited = list(tree.best_bins(point))
        assert visited[0] == leaf and sorted(visited) == sorted(tree.leaves())
