"""Per-shard vector search: fit a shard's k-means subtree and search it for a batch of queries."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldmetrics.llm.kmeans_tree import KMeansTree
from fieldmetrics.llm.tasks import split_by_weight

# Each neighbour includes the probe ranks of the cell and of the leaf within it where it was found.
RESULT_SCHEMA = pa.schema(
    {
        "row_key": "i8",
        "query_id": "i8",
        "cell_visit": "i4",
        "vec_id": "i8",
        "leaf_visit": "i4",
        "score": "f8",
    }
)

_MAX_SCORES_PER_BATCH = 1 << 21
# Rounding in matrix products varies by position, so candidates within this tolerance of the
# top-k threshold are also rescored pairwise.
_ROUNDING_TOLERANCE = 1e-9


def normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Return the embeddings scaled to unit L2 norm."""
    vectors, norms = _rescale_vectors(embeddings, dimension)
    return vectors / norms[:, None]


def fit_shard(branching: int, leaf_rows: int, rows: pa.Table) -> pa.Table:
    """Fit the shard's subtree, adding ``leaf`` to every row and the serialized ``subtree`` to the first."""
    rows = rows.sort_by("vec_id")
    unit_vectors = normalize_embeddings(rows["embedding"], len(rows["embedding"][0]))
    subtree = KMeansTree.fit(unit_vectors, branching, leaf_rows)
    subtree_col = pa.array([subtree.to_bytes()] + [None] * (len(rows) - 1), pa.binary())
    return rows.append_column(
        "leaf", pa.array(subtree.descend(unit_vectors))
    ).append_column("subtree", subtree_col)


def select_top_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray, n_probes: int, k: int
) -> list[int]:
    """Select a query's top ``n_probes`` non-empty leaves, adding more until they hold over ``k`` rows."""
    leaves, row_count = [], 0
    for leaf in tree.best_bins(query):
        if leaf_sizes[leaf]:
            leaves.append(leaf)
            row_count += leaf_sizes[leaf]
            if len(leaves) >= n_probes and row_count > k:
                break
    return leaves


def search_shard(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` neighbours in this shard, using ``visits`` as its leaf probe count."""
    if not len(rows) or not len(probes):
        return RESULT_SCHEMA.empty_table()
    dimension = len(rows["embedding"][0])
    subtree = KMeansTree.from_bytes(rows["subtree"].drop_null()[0].as_py(), dimension)
    rows = _drop_excess_duplicates(
        rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")]), k
    )
    vec_ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    offsets = np.searchsorted(leaves, np.arange(len(subtree.children) + 1))
    vectors, norms = _rescale_vectors(rows["embedding"], dimension)
    queries, query_norms = _rescale_vectors(probes["embedding"], dimension)
    unit_vectors = vectors / norms[:, None]
    unit_queries = queries / query_norms[:, None]
    query_ids = probes["vec_id"].to_numpy()

    # Track each query's top k approximate scores. Only rows near or above the k-th become candidates.
    top_scores = np.full((len(probes), k), -np.inf)
    candidates = [np.zeros((3, 0), np.int64)]
    for leaf, probe_idx, ranks in _group_probes_by_leaf(
        subtree, np.diff(offsets), unit_queries, probes["visits"], k
    ):
        leaf_slice = slice(offsets[leaf], offsets[leaf + 1])
        approx_scores = unit_queries[probe_idx] @ unit_vectors[leaf_slice].T
        approx_scores[query_ids[probe_idx, None] == vec_ids[leaf_slice]] = -np.inf
        top_scores[probe_idx] = np.partition(
            np.hstack([top_scores[probe_idx], approx_scores]), -k
        )[:, -k:]
        local_probe_idx, row_idx = np.nonzero(
            approx_scores > top_scores[probe_idx, :1] - _ROUNDING_TOLERANCE
        )
        candidates.append(
            np.stack(
                [
                    probe_idx[local_probe_idx],
                    leaf_slice.start + row_idx,
                    ranks[local_probe_idx],
                ]
            )
        )
    query_idx, row_idx, leaf_ranks = np.hstack(candidates)

    scores = np.empty(len(query_idx))
    for start, end in split_by_weight(
        np.full(len(query_idx), dimension), _MAX_SCORES_PER_BATCH
    ):
        scores[start:end] = (
            queries[query_idx[start:end]] * vectors[row_idx[start:end]]
        ).sum(axis=1)
    scores /= query_norms[query_idx] * norms[row_idx]
    order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    query_columns = (
        probes.select(["row_key", "vec_id", "cell_visit"])
        .take(query_idx[top_k])
        .columns
    )
    return pa.table(
        [*query_columns, vec_ids[row_idx[top_k]], leaf_ranks[top_k], scores[top_k]],
        schema=RESULT_SCHEMA,
    )


def _group_probes_by_leaf(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    queries: np.ndarray,
    probe_counts: pa.ChunkedArray,
    k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probed leaf, the indices of the queries that probe it, and its 1-based rank for each."""
    top_leaves = [
        select_top_leaves(tree, leaf_sizes, *probe, k)
        for probe in zip(queries, probe_counts.to_pylist())
    ]
    leaves = np.fromiter(chain.from_iterable(top_leaves), np.int64)
    probe_idx = np.repeat(np.arange(len(top_leaves)), list(map(len, top_leaves)))
    ranks = np.arange(len(leaves)) - np.searchsorted(probe_idx, probe_idx) + 1
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return (
        (leaf, probe_idx[group], ranks[group])
        for leaf, group in zip(unique_leaves, np.split(order, starts[1:]))
    )


def _drop_excess_duplicates(rows: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest IDs among identical vectors, since no others can appear in results."""
    vectors, _ = _rescale_vectors(rows["embedding"], len(rows["embedding"][0]))
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    vec_ids = rows["vec_id"].to_numpy()
    order = np.lexsort((vec_ids, group_ids))
    running_id_count = np.cumsum(
        np.append(False, vec_ids[order][1:] != vec_ids[order][:-1])
    )
    dense_ranks = (
        running_id_count
        - running_id_count[np.searchsorted(group_ids[order], group_ids[order])]
    )
    return rows.take(np.sort(order[dense_ranks <= k]))


def _rescale_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, rescaled losslessly by powers of two to prevent overflow."""
    vectors = (
        pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dimension)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))
