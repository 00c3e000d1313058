"""Descriptive statistics over whole tables."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import pearson_corr
from fieldmetrics.functions.columns import nested_literal
from fieldmetrics.operators.reshape import union_by_name


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and distinct count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, using rows where both are non-null."""
    pairs = list(combinations(columns, 2))
    values_df = df.select(*by, *[F.col(name).cast("double") for name in columns])
    if not by:
        # An all-null row does not affect the statistics, but ensures every pair is returned for empty input.
        values_df = union_by_name(
            [values_df, df.sparkSession.range(0, 1, numPartitions=1).drop("id")]
        )
    pair_structs = [
        F.struct(
            F.lit(index).alias("_pair"),
            F.col(col_a).alias("_a"),
            F.col(col_b).alias("_b"),
        )
        for index, (col_a, col_b) in enumerate(pairs)
    ]
    pair_names = F.get(nested_literal(pairs, "array<array<string>>"), F.col("_pair"))
    return (
        values_df.select(*by, F.inline(F.array(*pair_structs)))
        .groupBy(*by, "_pair")
        .agg(
            F.regr_count("_a", "_b").alias("pair_rows"),
            pearson_corr("_a", "_b").alias("correlation"),
        )
        .select(
            *by,
            pair_names[0].alias("column_a"),
            pair_names[1].alias("column_b"),
            "pair_rows",
            "correlation"
        )
    )


def value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's distinct values with their total weight and an ``is_middle`` median flag.

    This frequency table gives exact order statistics without sorting the raw rows, and needs only
    one row per distinct value in each group.
    """
    frequencies = df.groupBy(*keys, value_col).agg(F.sum(weight_col).alias(weight_col))
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    cumulative_weight = F.sum(non_null_weight).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum(non_null_weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return frequencies.withColumn(
        "is_middle",
        (2 * cumulative_weight >= total_weight)
        & (2 * (cumulative_weight - non_null_weight) <= total_weight),
    )


def exact_median(value_col: str) -> Column:
    """Return an aggregate expression for the median over the output of :func:`value_frequencies`."""
    return F.avg(F.when(F.col("is_middle"), F.col(value_col)))
