"""Row numbers, running totals, ranks and lag/lead over tables too large for one task.

Spark processes each window partition in a single task. These operators instead split the sorted rows
into ranges (slices), process them in parallel, and exchange only one summary per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ascending_nulls_last
from fieldmetrics.operators.joins import align_by_key, lookup_join
from fieldmetrics.storage import checkpoint, materialize

# Pages that end within this many rows use a top-k scan instead of a full sort.
TOP_K_ROWS = 10_000
# Key bits consumed by each level of ``with_previous``; the top level uses the remaining 24.
_BLOCK_BITS = (16, 24)


def with_row_number(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Sort the rows and add a consecutive, 1-based row number as the first column."""
    sorted_df = _checkpoint_sorted_partitions(rows, order)
    slice_stats = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("_size"), F.min("_position").alias("_first")
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")
    offsets = slice_stats.select(
        "_slice", (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    # There is only one offset per partition, and a broadcast join preserves the row order.
    return sorted_df.join(F.broadcast(offsets), "_slice").select(
        (F.col("_position") + F.col("_shift")).alias(name), *rows.columns
    )


def running_total(
    rows: DataFrame,
    value: str,
    order: Sequence[Column],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each partition, including the current row."""
    sorted_df = _checkpoint_sorted_partitions(
        rows, [*ascending_nulls_last(*partition_by), *order]
    )
    keys = [*partition_by, "_slice"]
    preceding_slices = (
        Window.partitionBy(*partition_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(*keys, F.sum("_subtotal").over(preceding_slices).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    slice_running_sum = F.sum(value).over(_cumulative_window(keys, "_position"))
    # Only a slice's first window partition can start in an earlier slice, so each has at most one offset.
    return align_by_key(sorted_df, [F.broadcast(offsets)], keys).select(
        *rows.columns,
        (F.zeroifnull("_carried") + F.zeroifnull(slice_running_sum)).alias(name),
    )


def sum_to_date(
    value: str | Column, date: str, partition_by: Sequence[str | Column] = ()
) -> Column:
    """Return a running sum by date. Assumes one row per date and partition, which bounds the window size."""
    return F.sum(value).over(_cumulative_window(partition_by, date))


def date_ordinal(date: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the 1-based dense rank of each date within its partition of a daily table."""
    return F.dense_rank().over(
        Window.partitionBy(*partition_by).orderBy(*ascending_nulls_last(date))
    )


def rank_descending(
    rows: DataFrame, value: str, partition_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank by descending ``value`` within its partition; ties share a rank and leave gaps.

    Ranks are computed over each partition's distinct values. Counts have low cardinality, since k
    distinct counts sum to at least k(k - 1) / 2. The value and partition columns must not be null.
    """
    rows = checkpoint(rows)
    keys = [*partition_by, value]
    cumulative_count = F.sum("count").over(
        _cumulative_window(partition_by, F.desc(value))
    )
    ranks = (
        rows.groupBy(*keys)
        .count()
        .select(*keys, (cumulative_count - F.col("count") + 1).alias(name))
    )
    return lookup_join(rows, ranks, keys).select(*rows.columns, name)


def with_previous(
    rows: DataFrame, key: str, columns: Sequence[str], name: str
) -> DataFrame:
    """Add a struct of ``columns`` from the previous row in ``key`` order, or null for the first row.

    ``key`` must be a unique integer and may have gaps. Rows are grouped into blocks of bounded size by
    the key's high bits, and each block's first row takes its value from the previous block's last row.
    """
    # A non-nullable key stops Spark from inferring extra null filters, so the levels share one scan.
    keyed_df = rows.withColumns(
        {"_key": F.zeroifnull(key).cast("bigint"), "_value": F.struct(*columns)}
    )
    return _lag_in_blocks(keyed_df, _BLOCK_BITS).select(
        *rows.columns, F.col("_previous").alias(name)
    )


def with_lag_lead_columns(
    rows: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int,
    partition_by: Sequence[str],
    block: str,
    order: Sequence[str],
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns with offsets of up to ``reach`` rows within a partition.

    ``block`` splits the sorted rows into contiguous ranges, such as hours, that are processed independently.
    Only rows near block boundaries are then sorted across the partition. ``order`` must have no ties or nulls.
    The result is materialized to avoid recomputation.
    """
    block_window = Window.partitionBy(*partition_by, block).orderBy(*order)

    def is_near_boundary(distance: int) -> Column:
        lag_value, lead_value = (
            F.lag(order[0], offset).over(block_window)
            for offset in (distance, -distance)
        )
        return lag_value.isNull() | lead_value.isNull()

    boundary_flags = {
        "_is_cut_off": is_near_boundary(reach),
        "_is_seen_across": is_near_boundary(2 * reach),
    }
    windowed_df = materialize(
        rows.withColumns({**build_columns(block_window), **boundary_flags})
    )
    partition_window = Window.partitionBy(*partition_by).orderBy(*order)
    recomputed_df = windowed_df.filter("_is_seen_across").withColumns(
        dict(build_columns(partition_window))
    )
    boundary_df = materialize(recomputed_df.filter("_is_cut_off"))
    return (
        windowed_df.filter("NOT _is_cut_off").union(boundary_df).drop(*boundary_flags)
    )


def page(
    rows: DataFrame, order: Sequence[Column], page_number: int, size: int, name: str
) -> DataFrame:
    """Return one page of the sorted rows with their row numbers. ``order`` must have no ties."""
    if page_number < 1 or size < 1:
        raise ValueError("page numbers and sizes start at 1")
    page_end = page_number * size
    if page_end <= TOP_K_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_df = (
            rows.orderBy(*order).limit(page_end).select(row_number.alias(name), "*")
        )
    else:
        numbered_df = with_row_number(rows, order, name)
    return numbered_df.filter(F.col(name).between(page_end - size + 1, page_end))


def _cumulative_window(partition_by: Sequence[str | Column], order: str | Column):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _checkpoint_sorted_partitions(
    rows: DataFrame, order: Sequence[Column]
) -> DataFrame:
    # Range partition bounds are sampled, so checkpoint to keep them stable across both reads.
    return checkpoint(
        rows.orderBy(*order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def _lag_in_blocks(rows: DataFrame, block_bits: Sequence[int]) -> DataFrame:
    if not block_bits:
        return rows.withColumn(
            "_previous", F.lag("_value").over(Window.orderBy("_key"))
        )
    blocks_df = rows.withColumn("_block", F.shiftright("_key", block_bits[0]))
    last_rows = (
        blocks_df.groupBy("_block")
        .agg(F.max_by("_value", "_key"))
        .toDF("_key", "_value")
    )
    previous_block_df = _lag_in_blocks(last_rows, block_bits[1:]).select(
        F.col("_key").alias("_block"), F.col("_previous").alias("_carried")
    )
    lag_within_block = F.lag("_value").over(
        Window.partitionBy("_block").orderBy("_key")
    )
    return blocks_df.join(previous_block_df, "_block").withColumn(
        "_previous", F.coalesce(lag_within_block, "_carried")
    )
