"""Totals, shares, pivots and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import sum_or_zero, sum_columns
from fieldmetrics.functions.columns import ColumnOrName

# Maps each grain (aggregation level) of a report to its grouping keys.
Grains = Mapping[str, Sequence[str]]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def totals_above(
    df: DataFrame,
    key: str,
    measures: Sequence[ColumnOrName],
    threshold: float,
    output_col: str,
    skip_nulls: bool = False,
) -> DataFrame:
    """Sum all measures per key and keep the non-null totals strictly above ``threshold``."""
    totals = df.groupBy(key).agg(
        sum_columns(*measures, skip_nulls=skip_nulls).alias(output_col)
    )
    return totals.filter(F.col(output_col) > threshold)


def share_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the column total, or null if the total is 0."""
    return df.withColumn(
        output_col, F.try_divide(value_col, df.agg(F.sum(value_col)).scalar())
    )


def with_total_row(
    df: DataFrame, measures: Sequence[str], label_column: str, label: str = "Total"
) -> DataFrame:
    """Append a row that sums each measure, flagged by a leading ``is_total`` column."""
    total_df = df.agg(
        F.lit(True).alias("is_total"),
        F.lit(label).alias(label_column),
        *[sum_or_zero(measure).alias(measure) for measure in measures],
    )
    return union_by_name([df.select(F.lit(False).alias("is_total"), "*"), total_df])


def expand_to_grains(df: DataFrame, grains: Grains) -> DataFrame:
    """Replicate each row once per grain, setting the grain's rolled-up keys to null.

    Grouping the result by ``grain`` and the keys computes all aggregation levels at once. Unlike
    ``rollup`` or ``cube``, this also yields a grand total for empty input: a grain without keys gets
    an extra all-null placeholder row, which aggregates ignore as long as they reference a column.
    """
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )
    grain_structs = [
        F.struct(
            F.lit(name).alias("grain"),
            *[F.when(F.lit(key in grain_keys), F.col(key)).alias(key) for key in keys],
        )
        for name, grain_keys in grains.items()
    ]
    expanded_df = df.select(F.inline(F.array(*grain_structs)), *df.drop(*keys).columns)
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    placeholder_dfs = [
        single_row_df.select(F.lit(name).alias("grain"))
        for name in grains
        if not grains[name]
    ]
    return union_by_name([expanded_df, *placeholder_dfs])


def crosstab(
    df: DataFrame,
    row_keys: Sequence[str],
    column_key: str,
    measure: Column,
    column_values: Sequence[Any] | None = None,
) -> DataFrame:
    """Aggregate a measure for each combination of row and column keys in the data.

    The result is in long format (one row per cell), so neither axis has a cardinality limit. Passing
    ``column_values`` pivots those values into columns instead, with null for empty cells.
    """
    if column_values is None:
        return df.groupBy(*row_keys, column_key).agg(measure)
    return df.groupBy(*row_keys).pivot(column_key, list(column_values)).agg(measure)
