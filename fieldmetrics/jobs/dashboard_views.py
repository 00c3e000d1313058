"""Jobs that publish the dashboard's user-defined pivots and paginated table views."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.plans.dashboard.pivots import PivotView
from fieldmetrics.plans.dashboard.table import TableView
from fieldmetrics.sources.datasets import write_named_partitions
from fieldmetrics.sources.tables import read_table

# Default views, published unless the caller provides others.
SAVED_PIVOTS = {
    "share": PivotView(
        ["sales_area_name", "vehicle_reg"],
        ["refill_50kg", "outright_50kg"],
        "total_sales",
        "sum",
        share_of="row",
    ),
    "spread": PivotView(["vehicle_reg"], ["outright_13kg"], "refill_6kg", "deviation"),
    "reach": PivotView(
        ["customer_code"], ["sales_area_name"], "vehicle_reg", "distinct"
    ),
}
SAVED_TABLE_VIEWS = {
    "browse": TableView(),
    "large": TableView(
        "market x", {"refill_13kg": (5, None)}, ["-vehicle_reg", "total_sales"], 50
    ),
    "returns": TableView(
        "", {"outright_6kg": (None, -1), "customer_code": "c0"}, ["sales_area_name"], 10
    ),
}


def dashboard_pivot_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pivots: Mapping[str, PivotView] = SAVED_PIVOTS,
) -> DataFrame:
    """Write the pivots and their totals, partitioned by view name, overwriting the previous output."""
    sales_df = read_table(spark, data_dir, "dashboard_rows")
    depth = max(
        [
            2,
            *(
                len(axes)
                for view in pivots.values()
                for axes in (view.rows, view.columns)
            ),
        ]
    )
    with storage.scratch(spark):
        pivot_dfs = {
            name: view.of(sales_df).select(
                "grain",
                *_build_axis_columns("row", view.rows, depth),
                *_build_axis_columns("column", view.columns, depth),
                "row_count",
                F.col("cell_value").cast("double"),
            )
            for name, view in pivots.items()
        }
        return write_named_partitions(
            pivot_dfs, storage.output_path(spark, output_dir, "pivots"), "view_name"
        )


def dashboard_table_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    views: Mapping[str, TableView] = SAVED_TABLE_VIEWS,
) -> DataFrame:
    """Write all pages of the table views, partitioned by view name, overwriting the previous output."""
    sales_df = read_table(spark, data_dir, "dashboard_rows")
    with storage.scratch(spark):
        pages = {name: view.all_pages(sales_df) for name, view in views.items()}
        return write_named_partitions(
            pages, storage.output_path(spark, output_dir, "table_pages"), "view_name"
        )


def _build_axis_columns(prefix: str, axes: Sequence[str], depth: int) -> list[Column]:
    """Return axis values as numbered string columns, null-padded so all pivots share one schema."""
    values = [*map(F.col, axes), *[F.lit(None)] * (depth - len(axes))]
    return [
        value.cast("string").alias(f"{prefix}_{level}")
        for level, value in enumerate(values, 1)
    ]
