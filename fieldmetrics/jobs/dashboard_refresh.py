"""Dashboard refresh job: builds one dataset per panel from the CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.operators.reshape import union_by_name
from fieldmetrics.plans.dashboard import panels, pivots
from fieldmetrics.plans.dashboard.export import load_export
from fieldmetrics.plans.dashboard.panels import Thresholds
from fieldmetrics.sources.datasets import write_dataset, write_datasets

_HEADLINE_METRICS = ["customer_rows", "drop_size", "refills", "outrights"]
# Maps each chart to the column that labels its bars or slices.
_CHART_LABEL_COLUMNS = {
    "area_performance": "sales_area_name",
    "top_area_share": "sales_area_name",
    "truck_sales": "vehicle_reg",
    "customer_performance": "customer_code",
}


def run_dashboard_refresh(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    multiline: bool = True,
) -> DataFrame:
    """Write the sales table and all panels, and return the displayed metrics as ``panel, item, amount``.

    The CSV is parsed once into ``sales_table/``, and the panels read their columns from there.
    """
    with storage.scratch(spark):
        sales_df = write_dataset(
            load_export(spark, export_path, multiline), f"{output_dir}/sales_table"
        )
    panel_dfs = write_datasets(
        {
            "dashboard_kpis": panels.dashboard_kpis(sales_df),
            "area_performance": panels.area_performance(sales_df, thresholds.area),
            "top_area_share": panels.top_area_share(sales_df, thresholds.top_area),
            "truck_sales": panels.truck_sales(sales_df, thresholds.truck),
            "customer_performance": panels.customer_performance(
                sales_df, thresholds.customer
            ),
            "area_heatmap": pivots.area_heatmap(sales_df),
        },
        output_dir,
    )
    metric_dfs = {
        name: panel_dfs[name].select(
            F.col(label_col).alias("item"), F.col("total_sales").alias("amount")
        )
        for name, label_col in _CHART_LABEL_COLUMNS.items()
    }
    metric_dfs["dashboard_kpis"] = panel_dfs["dashboard_kpis"].unpivot(
        [], _HEADLINE_METRICS, "item", "amount"
    )
    return union_by_name(
        df.select(F.lit(name).alias("panel"), "*") for name, df in metric_dfs.items()
    )
