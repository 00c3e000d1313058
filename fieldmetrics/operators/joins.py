"""Join operators that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.session import get_shuffle_partitions
from fieldmetrics.storage import materialize

# Broadcast limit for ``filter_by_ids``: 32 MB of 64-bit integers.
_MAX_BROADCAST_IDS = 4_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE)
    splits a hot key across tasks, unless the operator before or after the join shares its partitioning
    (e.g. an aggregate on the same key). Recomputing the keys before and after the join prevents that.
    """
    key_exprs = {key: F.coalesce(key, key) for key in keys}
    return df.join(lookup_df.withColumns(key_exprs), list(keys), how).withColumns(
        key_exprs
    )


def filter_by_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) rows that match the single integer column of ``ids_df``.

    The IDs are materialized and counted first, then broadcast if they are within the limit. This avoids
    shuffling wide rows, which Spark would otherwise do before it knew the number of IDs.
    """
    unique_ids = materialize(ids_df.distinct())
    return df.join(
        (
            F.broadcast(unique_ids)
            if unique_ids.count() <= _MAX_BROADCAST_IDS
            else unique_ids
        ),
        ids_df.columns,
        how,
    )


def with_group_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    keys: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Add the group's ``agg_func(value)`` to each row, using salting to split groups across tasks.

    ``agg_func`` must be able to merge its own partial results, like ``F.min``, ``F.max`` and ``F.sum``.
    The salt is a hash of ``spread_by``, a column that varies within each group, so the final merge
    reads only one partial aggregate per salt. Rows with a null key are dropped.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    partials = salted.groupBy(*keys, "_salt").agg(agg_func(value).alias(output_col))
    totals = partials.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*keys))
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def align_by_key(
    base_df: DataFrame,
    other_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    fill: Mapping[str, int] | None = None,
) -> DataFrame:
    """Left join DataFrames with one row per key onto ``base_df``.

    Join keys use null-safe equality. ``fill`` maps columns to defaults for nulls, such as those
    in unmatched rows.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    for other_df in other_dfs:
        base_df = base_df.join(
            other_df.withColumnsRenamed(key_aliases), join_condition, "left"
        ).drop(*key_aliases.values())
    return base_df.fillna(dict(fill)) if fill else base_df
