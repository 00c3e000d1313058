"""Pivot tables and SKU correlations for the dashboard export."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import sum_or_zero, sum_columns
from fieldmetrics.operators.pivot import Measure, pivot_table
from fieldmetrics.operators.statistics import correlations
from fieldmetrics.plans.dashboard.export import SKUS


@dataclass(frozen=True)
class PivotView:
    """A user-configured pivot table: its row and column axes and its measure (see ``Measure``)."""

    rows: Sequence[str] = ()
    columns: Sequence[str] = ()
    value: str | None = None
    aggregator: str = "count"
    share_of: str | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the pivot cells and totals, each with its ``row_count`` and ``cell_value``."""
        measure = Measure(self.aggregator, self.value, self.share_of)
        return pivot_table(df, self.rows, self.columns, {"cell_value": measure})


def area_heatmap(df: DataFrame) -> DataFrame:
    """Count rows by sales area and reported total, returning one row per non-empty cell."""
    return pivot_table(df, ["sales_area_name"], ["total_sales"], totals=False).drop(
        "grain"
    )


def area_vehicle_pivot(df: DataFrame) -> DataFrame:
    """Compute row counts, customer counts and ``total_sales`` statistics by area and vehicle, with totals."""
    measures = {"customers": Measure("distinct", "customer_code")}
    measures |= {
        f"{name}_sales": Measure(name, "total_sales")
        for name in ("sum", "min", "max", "mean", "median")
    }
    pivot_df = pivot_table(df, ["sales_area_name"], ["vehicle_reg"], measures)
    return pivot_df.replace({"row": "area", "column": "vehicle"}, subset="grain")


def area_sku_mix(df: DataFrame) -> DataFrame:
    """Return units sold (skipping nulls), share of area units and null count for each area and SKU."""
    area_units = sum_columns(*SKUS, skip_nulls=True)
    sku_stats = [
        F.struct(
            F.lit(sku).alias("sku"),
            sum_or_zero(sku).alias("units"),
            (F.count("*") - F.count(sku)).alias("missing_rows"),
            F.try_divide(sum_or_zero(sku), area_units).alias("share"),
        )
        for sku in SKUS
    ]
    areas = df.groupBy("sales_area_name").agg(F.array(*sku_stats).alias("skus"))
    return areas.select("sales_area_name", F.inline("skus"))


def sku_correlation(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the SKU quantities and the reported total."""
    return correlations(df, [*SKUS, "total_sales"])
