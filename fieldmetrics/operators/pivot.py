"""Long-format pivot tables, with no cardinality limit on either axis."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import distinct_count, sum_or_zero, sample_stddev
from fieldmetrics.operators.joins import align_by_key
from fieldmetrics.operators.reshape import Grains, expand_to_grains
from fieldmetrics.operators.statistics import exact_median, value_frequencies
from fieldmetrics.storage import materialize

# Each aggregator takes a value and its frequency weight (the number of rows it represents).
AGGREGATORS: Mapping[str, Callable[[Column, Column], Column]] = {
    "count": lambda value, weight: sum_or_zero(weight),
    "distinct": lambda value, weight: distinct_count(value, where=weight.isNotNull()),
    "sum": lambda value, weight: F.sum(value * weight),
    "mean": lambda value, weight: F.sum(value * weight)
    / F.sum(F.when(value.isNotNull(), weight)),
    "median": lambda value, weight: exact_median("_value"),
    "min": lambda value, weight: F.min(value),
    "max": lambda value, weight: F.max(value),
    "deviation": lambda value, weight: sample_stddev(value),
    "variance": lambda value, weight: sample_stddev(value) ** 2,
}
# Spark's numerically stable algorithm for these does not support weights, so they skip pre-aggregation.
_UNWEIGHTED = ("deviation", "variance")
_TOTALS = ("row", "column", "all")


@dataclass(frozen=True)
class Measure:
    """A pivot measure: one of ``AGGREGATORS`` applied to a ``value`` column, or the row count.

    ``distinct`` counts null as a value; the other aggregators ignore nulls. If ``share_of`` is ``row``,
    ``column`` or ``all``, each result is divided by that total. A total that spans several rows or
    columns is divided by the grand total instead.
    """

    aggregator: str = "count"
    value: str | None = None
    share_of: str | None = None

    def __post_init__(self) -> None:
        if self.aggregator not in AGGREGATORS or self.share_of not in (None, *_TOTALS):
            raise ValueError(
                f"aggregators are {list(AGGREGATORS)}, and shares are of {_TOTALS}"
            )
        if self.value is None and self.aggregator != "count":
            raise ValueError(f"{self.aggregator} needs a value column")


def pivot_table(
    df: DataFrame,
    row_axes: Sequence[str],
    column_axes: Sequence[str],
    measures: Mapping[str, Measure] | None = None,
    totals: bool = True,
) -> DataFrame:
    """Return one row per non-empty cell, with its ``grain``, axis values, ``row_count`` and measures.

    With ``totals``, the result includes the ``row``, ``column`` and ``all`` grains as well as ``cell``.
    Totals are computed from the input rows rather than from cells, and their rolled-up axes are null.
    Null is also a valid axis value. The grand total is returned even for empty input.
    """
    measures = measures or {}
    axes = list(dict.fromkeys([*row_axes, *column_axes]))
    keys = ["grain", *axes]
    grains = {"cell": axes}
    if totals or any(measure.share_of for measure in measures.values()):
        grains |= {"row": row_axes, "column": column_axes, "all": []}

    measure_groups: dict[tuple[str | None, bool], dict[str, Measure]] = (
        {} if measures else {(None, True): {}}
    )
    for name, measure in measures.items():
        measure_groups.setdefault(
            (measure.value, measure.aggregator not in _UNWEIGHTED), {}
        )[name] = measure
    base_df, *other_dfs = (
        _aggregate_measures(df, grains, *spec, group)
        for spec, group in measure_groups.items()
    )
    pivot_df = align_by_key(
        base_df, [other_df.drop("row_count") for other_df in other_dfs], keys
    )
    for name, measure in measures.items():
        if measure.share_of:
            pivot_df = _as_share(
                pivot_df, name, measure.share_of, grains[measure.share_of]
            )
    result_df = pivot_df if totals else pivot_df.filter(F.col("grain") == "cell")
    return result_df.select(*keys, "row_count", *measures)


def _aggregate_measures(
    df: DataFrame,
    grains: Grains,
    value_col: str | None,
    weighted: bool,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate one column at every grain. If ``weighted``, pre-aggregate duplicates before expanding."""
    axes = grains["cell"]
    values_df = df.select(
        *axes, (F.col(value_col) if value_col else F.lit(0)).alias("_value")
    )
    if weighted and len(grains) > 1:
        values_df = values_df.groupBy(*axes, "_value").agg(F.count("*").alias("_rows"))
    else:
        values_df = values_df.withColumn("_rows", F.lit(1))
    expanded_df = expand_to_grains(values_df, grains)
    if any(measure.aggregator == "median" for measure in measures.values()):
        expanded_df = value_frequencies(
            expanded_df, ["grain", *axes], "_value", "_rows"
        )
    agg_exprs = [
        AGGREGATORS[measure.aggregator](F.col("_value"), F.col("_rows")).alias(name)
        for name, measure in {"row_count": Measure(), **measures}.items()
    ]
    return expanded_df.groupBy("grain", *axes).agg(*agg_exprs)


def _as_share(
    df: DataFrame, measure_col: str, total_grain: str, total_axes: Sequence[str]
) -> DataFrame:
    df = materialize(df)
    grain = F.col("grain")
    denominator = df.filter(grain == "all").select(measure_col).scalar()
    if total_axes:
        subtotals = df.filter(grain == total_grain).select(
            *total_axes, F.col(measure_col).alias("_total")
        )
        df = align_by_key(df, [subtotals], total_axes)
        denominator = F.when(
            grain.isin("cell", total_grain), F.col("_total")
        ).otherwise(denominator)
    return df.withColumn(
        measure_col, F.try_divide(measure_col, denominator) + 0.0
    ).drop("_total")
