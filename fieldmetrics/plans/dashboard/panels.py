"""Dashboard KPIs and the four threshold panels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import distinct_count, sum_columns
from fieldmetrics.functions.numbers import band, two_decimal_ratio
from fieldmetrics.functions.text import MISSING_TEXT, text_or_default
from fieldmetrics.operators.reshape import share_of_total, totals_above
from fieldmetrics.plans.dashboard.export import OUTRIGHTS, REFILLS, SKUS

# Colour bands of the drop-size gauge, in cylinders per row. The gaps between bands are intentional.
GAUGE_BANDS = {"success": (40, 50), "warning": (25, 30), "danger": (10, 20)}


@dataclass(frozen=True)
class Thresholds:
    """Cylinder counts that an area, vehicle or customer must exceed to appear in its panel."""

    area: int = 3000
    top_area: int = 5000
    truck: int = 3000
    customer: int = 280


def dashboard_kpis(df: DataFrame) -> DataFrame:
    """Return one row of KPIs: row and customer counts, drop size and its band, refills and outrights.

    ``known_refills`` and ``known_outrights`` skip null quantities, so they are never null.
    """
    drop_size = two_decimal_ratio(sum_columns("total_sales"), F.count("*"))
    return df.agg(
        F.count("*").alias("customer_rows"),
        distinct_count("customer_code").alias("distinct_customers"),
        drop_size.alias("drop_size"),
        band(drop_size, GAUGE_BANDS, otherwise="unbanded").alias("band"),
        sum_columns(*REFILLS).alias("refills"),
        sum_columns(*OUTRIGHTS).alias("outrights"),
        sum_columns(*REFILLS, skip_nulls=True).alias("known_refills"),
        sum_columns(*OUTRIGHTS, skip_nulls=True).alias("known_outrights"),
    )


def area_performance(df: DataFrame, threshold: int = Thresholds.area) -> DataFrame:
    """Sum the six SKU columns per sales area and keep the areas above the threshold."""
    return totals_above(df, "sales_area_name", SKUS, threshold, "total_sales")


def top_area_share(df: DataFrame, threshold: int = Thresholds.top_area) -> DataFrame:
    """Return the areas above the threshold, each with its share of their combined sales."""
    return share_of_total(area_performance(df, threshold), "total_sales", "share")


def truck_sales(df: DataFrame, threshold: int = Thresholds.truck) -> DataFrame:
    """Sum the export's reported ``total_sales`` per vehicle and keep the vehicles above the threshold."""
    totals = totals_above(df, "vehicle_reg", ["total_sales"], threshold, "total_sales")
    return _with_label(totals, "VRegNo", "vehicle_reg")


def customer_performance(
    df: DataFrame, threshold: int = Thresholds.customer
) -> DataFrame:
    """Sum the six SKU columns per customer and keep the customers above the threshold."""
    totals = totals_above(df, "customer_code", SKUS, threshold, "total_sales")
    return _with_label(totals, "CustomerCode", "customer_code")


def _with_label(totals: DataFrame, prefix: str, key: str) -> DataFrame:
    parts = (
        F.lit(prefix),
        text_or_default(key, MISSING_TEXT),
        F.lit("TotalSales:"),
        "total_sales",
    )
    return totals.withColumn("label", F.concat_ws(" ", *parts))
