"""Approximate nearest neighbour search by cosine similarity, using a two-tier k-means tree (see ``kmeans_tree``).

The coarse tree is broadcast, and its leaves are *cells*. Executors split each oversized cell using a
bounded sample of its rows. A cell's vectors are stored together as a *shard*, along with a subtree
fitted on all of them, so leaves stay small regardless of table size. A cell that can't be split, such
as one made up of duplicate vectors, is spread over several shards.

Each query traverses the coarse tree in best-bin-first order and is routed only to its closest cells,
where the search continues in their subtrees. Probe limits are calibrated against an exhaustive search.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldmetrics.llm.kmeans_tree import KMeansTree
from fieldmetrics.llm.shard_search import (
    RESULT_SCHEMA,
    select_top_leaves,
    normalize_embeddings,
    fit_shard,
    search_shard,
)
from fieldmetrics.llm.tables import with_row_keys
from fieldmetrics.llm.tasks import (
    Batches,
    sizes_to_offsets,
    map_batches,
    map_groups,
    split_by_weight,
    expand_ranges,
)
from fieldmetrics.storage import materialize

# Maximum embedding values per output batch, counted across all replicated queries.
_MAX_VALUES_PER_BATCH = 1 << 21
# Rows to sample for each cell that a split should produce.
_SAMPLE_PER_CELL = 64
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class TreeShape:
    """Limits on children per node, rows per leaf and embedding values per process.

    ``sample_values`` bounds each sample used to fit coarse tree nodes, ``top_values`` the coarse tree's
    centroids, and ``shard_values`` a shard. Once the coarse tree is full, cells grow and span more shards.
    """

    branching: int = 32
    leaf_rows: int = 96
    sample_values: int = 1 << 22
    shard_values: int = 1 << 22
    top_values: int = 1 << 24


@dataclass(frozen=True)
class ProbeLimits:
    """A query probes its closest ``cells`` cells, and ``ceil(leaves / n)`` leaves in the n-th of them."""

    cells: int = _UNLIMITED
    leaves: int = _UNLIMITED


@dataclass(frozen=True)
class Calibration:
    """Calibrated probe limits and the recall measured with them."""

    reach: ProbeLimits
    recall: float


@dataclass(frozen=True)
class _CoarseIndex:
    """The coarse tree, with each cell's row count and shard id range."""

    tree: KMeansTree
    rows: np.ndarray
    shard_bounds: np.ndarray


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Build an index, calibrate it for the target recall and search it; see :class:`VectorIndex`.

    Cosine similarity is undefined for vectors of different dimensions, so each dimension is searched separately.
    """
    dimensions = (
        _filter_valid_vectors(queries).select(F.size("embedding")).distinct().collect()
    )
    results = []
    for (dimension,) in dimensions or [(1,)]:
        index = VectorIndex.build(vectors, dimension)
        results.append(
            index.search(queries, k, index.calibrate(queries, k, recall).reach)
        )
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class VectorIndex:
    """An index over ``vec_id`` and ``embedding`` for vectors of a single dimension.

    A row is skipped, as a candidate or a query, if its id is null, or if its vector is null, zero or has
    a null or non-finite component. Duplicate rows are treated as separate candidates and queries. Other
    columns are ignored, and an empty table yields no neighbours.
    """

    rows: DataFrame
    dimension: int
    top: Broadcast

    @classmethod
    def build(
        cls, vectors: DataFrame, dimension: int, shape: TreeShape = TreeShape()
    ) -> "VectorIndex":
        """Build the coarse tree and assign every row to a leaf of its shard's subtree."""
        valid_df = materialize(
            _filter_valid_vectors(vectors, dimension).withColumn(
                "draw", _deterministic_uniform()
            )
        )
        n_rows = valid_df.count()
        shard_rows = max(shape.shard_values // dimension, 1)
        # This cell size balances the work between the two tiers.
        cell_rows = min(
            max(math.isqrt(n_rows * shape.leaf_rows), shape.leaf_rows),
            -(-shard_rows // 2),
        )
        tree, cell_sizes = _build_coarse_tree(
            valid_df, n_rows, dimension, cell_rows, shape
        )
        shard_bounds = sizes_to_offsets(-(-cell_sizes // shard_rows))
        coarse_index = valid_df.sparkSession.sparkContext.broadcast(
            _CoarseIndex(tree, cell_sizes, shard_bounds)
        )

        schema = f"{valid_df.drop('draw').schema.toDDL()}, shard bigint"
        sharded_df = map_batches(
            valid_df, partial(_assign_shards, coarse_index), schema
        )
        fit_fn = partial(fit_shard, shape.branching, shape.leaf_rows)
        indexed_df = map_groups(
            sharded_df, ["shard"], fit_fn, f"{schema}, leaf int, subtree binary"
        )
        return cls(materialize(indexed_df), dimension, coarse_index)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, trials: int = 512
    ) -> Calibration:
        """Increase the probe limits until a sample of up to ``trials`` queries meets the target recall.

        Ground truth comes from comparing those queries with every row. The cell limit may account for half
        of the allowed misses. The mean recall minus two standard errors must still meet the target.
        """
        valid_df = _filter_valid_vectors(queries, self.dimension)
        sample_df = with_row_keys(_sample(valid_df, valid_df.count(), trials))
        ground_truth = (
            self._search(sample_df, k, ProbeLimits())
            .select("row_key", "cell_visit", "leaf_visit")
            .toArrow()
        )
        if not len(ground_truth):
            return Calibration(ProbeLimits(), 1.0)
        row_keys, cell_ranks, leaf_ranks = (
            column.to_numpy() for column in ground_truth.columns
        )
        query_indices = np.unique(row_keys, return_inverse=True)[1]

        def tune_limits(
            make_limits: Callable[[int], ProbeLimits], target_recall: float
        ) -> Calibration:
            n_probes = 1
            while True:
                limits = make_limits(n_probes)
                is_found = (cell_ranks <= limits.cells) & (
                    leaf_ranks <= -(-limits.leaves // cell_ranks)
                )
                recalls = np.bincount(query_indices, is_found) / np.bincount(
                    query_indices
                )
                if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                    target_recall, 1
                ):
                    return Calibration(limits, float(recalls.mean()))
                n_probes = math.ceil(n_probes * 1.1)

        return tune_limits(
            partial(
                ProbeLimits, tune_limits(ProbeLimits, (1 + recall) / 2).reach.cells
            ),
            recall,
        )

    def search(
        self, queries: DataFrame, k: int, reach: ProbeLimits, block_queries: int = 8192
    ) -> DataFrame:
        """Find each query's ``k`` nearest rows within the probe limits ``reach``, excluding its own id.

        Returns ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and ``score``,
        the cosine similarity in double precision. A query exceeds the limits if needed to find ``k``
        rows. Each task compares one shard with at most about ``block_queries`` queries.
        """
        keyed_df = with_row_keys(_filter_valid_vectors(queries, self.dimension))
        return self._search(keyed_df, k, reach, block_queries).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _search(
        self, queries: DataFrame, k: int, reach: ProbeLimits, block_queries: int = 8192
    ) -> DataFrame:
        schema = f"{queries.schema.toDDL()}, shard bigint, cell_visit int, visits int"
        probes_df = materialize(
            map_batches(queries, partial(_route_queries, self.top, k, reach), schema)
        )
        # Handle skew by replicating a hot shard once per block of queries.
        blocks_df = probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
        replicated_df = self.rows.join(
            blocks_df.toDF("shard", "copies"), "shard"
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        probes_df = probes_df.join(blocks_df, "shard").withColumn(
            "block", F.pmod(F.xxhash64("row_key"), "blocks")
        )
        candidates_df = (
            replicated_df.groupBy("shard", "block")
            .cogroup(probes_df.groupBy("shard", "block"))
            .applyInArrow(
                lambda rows, probes: search_shard(rows, probes, k),
                from_arrow_schema(RESULT_SCHEMA),
            )
        )
        rank_window = Window.partitionBy("row_key").orderBy(F.desc("score"), "vec_id")
        return candidates_df.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    embedding = F.col("embedding")
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), embedding).where(
        F.col("vec_id").isNotNull()
        & F.forall(embedding, lambda value: F.abs(value) < math.inf)
        & F.exists(embedding, lambda value: value != 0)
    )
    return (
        valid_df
        if dimension is None
        else valid_df.where(F.size(embedding) == dimension)
    )


def _deterministic_uniform() -> Column:
    """Hash ``vec_id`` to a uniform value in [0, 1] that is independent of partitioning."""
    return F.xxhash64(F.lit("sample"), "vec_id") / 2.0**64 + 0.5


def _sample(df: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` of the ``n_rows`` rows."""
    return (
        df.where(_deterministic_uniform() <= 1.25 * size / max(n_rows, 1))
        .orderBy(_deterministic_uniform(), "embedding")
        .limit(size)
    )


def _build_coarse_tree(
    df: DataFrame, n_rows: int, dimension: int, cell_rows: int, shape: TreeShape
) -> tuple[KMeansTree, np.ndarray]:
    """Split oversized cells from the root down, and return the coarse tree and each cell's row count."""
    sc = df.sparkSession.sparkContext
    tree = KMeansTree(np.zeros((1, dimension)), [range(0)])
    cell_sizes = np.array([n_rows])
    n_tried = 0
    while True:
        # Compute the sampling rate used to fit each cell's split. A split is attempted only once per cell.
        should_split = (cell_sizes > 2 * cell_rows) & (
            np.arange(len(cell_sizes)) >= n_tried
        )
        max_rates = shape.sample_values / dimension / (cell_sizes + 1)
        sample_rates = should_split * np.minimum(
            _SAMPLE_PER_CELL / cell_rows, max_rates
        )
        if not should_split.any():
            return tree, cell_sizes
        sample_fn = partial(_sample_cells, sc.broadcast((tree, sample_rates)))
        samples_df = map_batches(df, sample_fn, f"{df.schema.toDDL()}, cell int")
        split_fn = partial(_split_cell, shape.branching, cell_rows)
        subtrees_df = materialize(
            map_groups(
                samples_df, ["cell"], split_fn, "cell int, size bigint, subtree binary"
            )
        )
        if (
            tree.centres.size + (subtrees_df.agg(F.sum("size")).first()[0] or 0)
            > shape.top_values
        ):
            return tree, cell_sizes
        n_tried = len(cell_sizes)
        subtrees = {
            row.cell: KMeansTree.from_bytes(row.subtree, dimension)
            for row in subtrees_df.collect()
        }
        tree = tree.grafted(subtrees)
        counts_df = map_batches(
            df, partial(_count_cells, sc.broadcast(tree)), "cell int, rows bigint"
        )
        cells, totals = counts_df.groupBy("cell").sum("rows").toArrow().columns
        cell_sizes = np.bincount(cells, totals, len(tree.children)).astype(np.int64)


def _assign_cells(tree: KMeansTree, batch: pa.RecordBatch) -> np.ndarray:
    return tree.descend(normalize_embeddings(batch["embedding"], tree.centres.shape[1]))


def _sample_cells(shared: Broadcast, batches: Batches) -> Batches:
    tree, sample_rates = shared.value
    for batch in batches:
        cells = _assign_cells(tree, batch)
        yield batch.append_column("cell", pa.array(cells)).filter(
            batch["draw"].to_numpy() < sample_rates[cells]
        )


def _split_cell(branching: int, cell_rows: int, sample: pa.Table) -> pa.Table:
    """Fit a subtree on a cell's sample. Too small a sample yields oversized cells, which are split again."""
    points = normalize_embeddings(
        sample.sort_by("vec_id")["embedding"], len(sample["embedding"][0])
    )
    subtree = KMeansTree.fit(points, branching, min(cell_rows, _SAMPLE_PER_CELL))
    subtree_columns = {"size": [subtree.centres.size], "subtree": [subtree.to_bytes()]}
    return pa.table({"cell": sample["cell"][:1], **subtree_columns})


def _count_cells(tree: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        cells, counts = np.unique(_assign_cells(tree.value, batch), return_counts=True)
        yield pa.record_batch({"cell": cells, "rows": counts})


def _assign_shards(shared: Broadcast, batches: Batches) -> Batches:
    index: _CoarseIndex = shared.value
    for batch in batches:
        cells = _assign_cells(index.tree, batch)
        start = index.shard_bounds[cells]
        end = index.shard_bounds[cells + 1]
        shards = np.minimum(
            start + (batch["draw"].to_numpy() * (end - start)).astype(np.int64), end - 1
        )
        yield batch.drop_columns("draw").append_column("shard", pa.array(shards))


def _route_queries(
    shared: Broadcast, k: int, reach: ProbeLimits, batches: Batches
) -> Batches:
    """Emit one row per query and shard to search, with the number of leaves it may probe there."""
    index: _CoarseIndex = shared.value
    dimension = index.tree.centres.shape[1]
    shard_counts = np.diff(index.shard_bounds)
    max_fanout = min(reach.cells * int(shard_counts.max()), int(index.shard_bounds[-1]))
    for batch in batches:
        for start, end in split_by_weight(
            np.full(len(batch), max_fanout * dimension), _MAX_VALUES_PER_BATCH
        ):
            queries = batch.slice(start, end - start)
            vectors = normalize_embeddings(queries["embedding"], dimension)
            query_cells = [
                select_top_leaves(index.tree, index.rows, vector, reach.cells, k)
                for vector in vectors
            ]
            cells = np.concatenate(query_cells).astype(np.int64)
            cell_counts = np.array(list(map(len, query_cells)))
            fanout = shard_counts[cells]
            cell_ranks = (
                expand_ranges(np.ones_like(cell_counts), cell_counts)
                .repeat(fanout)
                .astype(np.int32)
            )
            probes = queries.take(
                np.arange(len(query_cells)).repeat(cell_counts).repeat(fanout)
            )
            new_columns = [
                expand_ranges(index.shard_bounds[cells], fanout),
                cell_ranks,
                -(-reach.leaves // cell_ranks),
            ]
            names = [*probes.column_names, "shard", "cell_visit", "visits"]
            yield pa.record_batch([*probes.columns, *new_columns], names)
