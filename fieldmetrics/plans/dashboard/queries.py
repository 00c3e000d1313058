"""Entry points that run the dashboard reports on a directory of Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.operators.filters import ColumnFilter
from fieldmetrics.plans.dashboard import panels, pivots, table
from fieldmetrics.sources.tables import read_table

# The data table's saved view: mid-sized sales in market areas, largest first.
MARKET_FILTERS = {"sales_area_name": "market", "total_sales": (10, 50)}
MARKET_SORT = ("-total_sales", "customer_code")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: customers, drop size and its band, refills and outrights."""
    return panels.dashboard_kpis(_rows(spark, data_dir))


def area_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cylinders sold per sales area, for areas above the chart threshold."""
    return panels.area_performance(_rows(spark, data_dir))


def top_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top area's share of the top areas' combined sales."""
    return panels.top_area_share(_rows(spark, data_dir))


def truck_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported sales for the top-selling vehicles, with chart labels."""
    return panels.truck_sales(_rows(spark, data_dir))


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cylinders sold to the top customers, with chart labels."""
    return panels.customer_performance(_rows(spark, data_dir))


def sales_table_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 3,
    search: str = "",
    filters: Mapping[str, ColumnFilter] = MARKET_FILTERS,
    sort_by: Sequence[str] = MARKET_SORT,
    page_size: int = table.PAGE_SIZE,
) -> DataFrame:
    """Return one page of the data table, filtered by default to mid-sized sales in market areas."""
    return table.TableView(search, filters, sort_by, page_size).page(
        _rows(spark, data_dir), page
    )


def sales_table_search(
    spark: SparkSession, data_dir: str, search: str = "East 13"
) -> DataFrame:
    """Return the data table rows that contain every search term."""
    return table.sales_table_search(_rows(spark, data_dir), search)


def dashboard_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that are incomplete, inconsistent or consecutive duplicates."""
    return table.dashboard_total_check(_rows(spark, data_dir))


def area_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by area and sale size."""
    return pivots.area_heatmap(_rows(spark, data_dir))


def area_vehicle_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot several measures by area and vehicle, with row, column and grand totals."""
    return pivots.area_vehicle_pivot(_rows(spark, data_dir))


def area_sku_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cylinders sold by area and SKU, with each SKU's share of the area total."""
    return pivots.area_sku_mix(_rows(spark, data_dir))


def sku_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the SKU quantities and the reported total."""
    return pivots.sku_correlation(_rows(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_rows")
