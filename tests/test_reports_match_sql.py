"""Test that every report expressible in SQL returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldmetrics.jobs import (
    dashboard_views,
    restatement,
    sales_exports,
    sales_report,
    sensor_archive,
    temperature_charts,
)
from fieldmetrics.jobs import sql as jobs_sql
from fieldmetrics.plans.dashboard import queries as dashboard
from fieldmetrics.plans.dashboard import sql as dashboard_sql
from fieldmetrics.plans.sales import queries as sales
from fieldmetrics.plans.sales import sql as sales_sql
from fieldmetrics.plans.sensors import queries as sensors
from fieldmetrics.plans.sensors import sql as sensors_sql
from tests.comparing import assert_matches_sql, get_executed_plan
from tests.sessions import settings

SQL_BY_REPORT = {
    sales.sales_fact: sales_sql.SALES_FACT_SQL,
    sales.terminal_monthly: sales_sql.TERMINAL_MONTHLY_SQL,
    sales.terminal_daily: sales_sql.TERMINAL_DAILY_SQL,
    sales.terminal_yesterday: sales_sql.TERMINAL_YESTERDAY_SQL,
    sales.weekday_hour_heatmap: sales_sql.WEEKDAY_HOUR_HEATMAP_SQL,
    sales.daily_totals: sales_sql.DAILY_TOTALS_SQL,
    sales.sales_daily: sales_sql.SALES_DAILY_SQL,
    sales.daily_run_rate: sales_sql.DAILY_RUN_RATE_SQL,
    sales.daily_scorecard: sales_sql.DAILY_SCORECARD_SQL,
    sales.credited_daily_scorecard: sales_sql.CREDITED_DAILY_SCORECARD_SQL,
    sales.fleet_utilisation: sales_sql.FLEET_UTILISATION_SQL,
    sales.active_assets_daily: sales_sql.ACTIVE_ASSETS_DAILY_SQL,
    sales.long_day_asset_count: sales_sql.LONG_DAY_ASSET_COUNT_SQL,
    sales.asset_daily: sales_sql.ASSET_DAILY_SQL,
    sales.asset_daily_all: sales_sql.ASSET_DAILY_ALL_SQL,
    sales.asset_report_with_totals: sales_sql.ASSET_REPORT_WITH_TOTALS_SQL,
    sales.asset_period: sales_sql.ASSET_PERIOD_SQL,
    sales.asset_current_month: sales_sql.ASSET_CURRENT_MONTH_SQL,
    sales.asset_month_to_date: sales_sql.ASSET_MONTH_TO_DATE_SQL,
    sales.asset_yesterday: sales_sql.ASSET_YESTERDAY_SQL,
    sales.asset_terminal_yesterday: sales_sql.ASSET_TERMINAL_YESTERDAY_SQL,
    sales.asset_count_yesterday: sales_sql.ASSET_COUNT_YESTERDAY_SQL,
    sales.long_day_assets: sales_sql.LONG_DAY_ASSETS_SQL,
    sales.long_day_running_sales: sales_sql.LONG_DAY_RUNNING_SALES_SQL,
    sales.customer_terminal_daily: sales_sql.CUSTOMER_TERMINAL_DAILY_SQL,
    sales.customer_visit_frequency: sales_sql.CUSTOMER_VISIT_FREQUENCY_SQL,
    sales.customer_terminal_distance: sales_sql.CUSTOMER_TERMINAL_DISTANCE_SQL,
    sales.duplicate_outlet_groups: sales_sql.DUPLICATE_OUTLET_GROUPS_SQL,
    sales.region_route_rollup: sales_sql.REGION_ROUTE_ROLLUP_SQL,
    sales.weekly_sku_sales: sales_sql.WEEKLY_SKU_SALES_SQL,
    sales.driver_monthly: sales_sql.DRIVER_MONTHLY_SQL,
    sales.source_table_profile: sales_sql.SOURCE_TABLE_PROFILE_SQL,
    sales.terminal_fanout_audit: sales_sql.TERMINAL_FANOUT_AUDIT_SQL,
    sales.exclusion_rule_audit: sales_sql.EXCLUSION_RULE_AUDIT_SQL,
    sales.sale_amount_reconciliation: sales_sql.SALE_AMOUNT_RECONCILIATION_SQL,
    sales.trip_route_report: sales_sql.TRIP_ROUTE_REPORT_SQL,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS_SQL,
    dashboard.area_performance: dashboard_sql.AREA_PERFORMANCE_SQL,
    dashboard.top_area_share: dashboard_sql.TOP_AREA_SHARE_SQL,
    dashboard.truck_sales: dashboard_sql.TRUCK_SALES_SQL,
    dashboard.customer_performance: dashboard_sql.CUSTOMER_PERFORMANCE_SQL,
    dashboard.sales_table_page: dashboard_sql.SALES_TABLE_PAGE_SQL,
    dashboard.sales_table_search: dashboard_sql.SALES_TABLE_SEARCH_SQL,
    dashboard.dashboard_total_check: dashboard_sql.DASHBOARD_TOTAL_CHECK_SQL,
    dashboard.area_heatmap: dashboard_sql.AREA_HEATMAP_SQL,
    dashboard.area_vehicle_pivot: dashboard_sql.AREA_VEHICLE_PIVOT_SQL,
    dashboard.area_sku_mix: dashboard_sql.AREA_SKU_MIX_SQL,
    dashboard.sku_correlation: dashboard_sql.SKU_CORRELATION_SQL,
    sensors.sensor_inventory: sensors_sql.SENSOR_INVENTORY_SQL,
    sensors.sensor_stats: sensors_sql.SENSOR_STATS_SQL,
    sensors.sensor_stats_long: sensors_sql.SENSOR_STATS_LONG_SQL,
    sensors.sensor_daily_mean: sensors_sql.SENSOR_DAILY_MEAN_SQL,
    sensors.sensor_complete_daily_mean: sensors_sql.SENSOR_COMPLETE_DAILY_MEAN_SQL,
    sensors.sensor_hourly_profile: sensors_sql.SENSOR_HOURLY_PROFILE_SQL,
    sensors.sensor_series: sensors_sql.SENSOR_SERIES_SQL,
    sensors.sensor_date_axis: sensors_sql.SENSOR_DATE_AXIS_SQL,
    sensors.sensor_wide: sensors_sql.SENSOR_WIDE_SQL,
    sensors.sensor_wide_by_position: sensors_sql.SENSOR_WIDE_BY_POSITION_SQL,
    sensors.sensor_series_correlation: sensors_sql.SENSOR_SERIES_CORRELATION_SQL,
    sensors.sensor_gaps: sensors_sql.SENSOR_GAPS_SQL,
    sensors.sensor_channel_fill: sensors_sql.SENSOR_CHANNEL_FILL_SQL,
    sensors.sensor_file_columns: sensors_sql.SENSOR_FILE_COLUMNS_SQL,
    sales_report.sales_report_job: jobs_sql.SALES_REPORT_TOTALS_SQL,
    sales_exports.sales_calendar: sales_sql.SALES_CALENDAR_SQL,
    sales_exports.customer_csv_export: jobs_sql.CUSTOMER_CSV_EXPORT_SQL,
    sales_exports.dropped_sales_audit: sales_sql.DROPPED_SALES_SQL,
    restatement.daily_totals_restatement: jobs_sql.DAILY_TOTALS_RESTATEMENT_SQL,
    sensor_archive.sensor_archive_upsert: jobs_sql.SENSOR_ARCHIVE_SQL,
    sensor_archive.sensor_reading_validation: sensors_sql.FILE_FAULTS_SQL,
    dashboard_views.dashboard_pivot_job: dashboard_sql.SAVED_PIVOTS_SQL,
    dashboard_views.dashboard_table_job: dashboard_sql.SAVED_TABLE_PAGES_SQL,
    temperature_charts.temperature_chart_job: sensors_sql.CHART_POINTS_SQL,
}
# Disable AQE for the small edge-case dataset, which it would otherwise coalesce into one partition.
SPARK_CONF_BY_DATASET = {
    "sample": {},
    "awkward": {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    },
}
# These reports must return rows, such as a grand total, even for empty input.
NON_EMPTY_REPORTS = [
    sales.asset_count_yesterday,
    sales.asset_report_with_totals,
    sales.region_route_rollup,
    sales.source_table_profile,
    dashboard.dashboard_kpis,
    dashboard.area_vehicle_pivot,
    dashboard.sku_correlation,
    sensors.sensor_wide_by_position,
    sales_report.sales_report_job,
    dashboard_views.dashboard_pivot_job,
]


def compare(spark, data_dir, report) -> tuple[int, str]:
    result = report(spark, data_dir)
    return assert_matches_sql(
        result, data_dir, SQL_BY_REPORT[report]
    ), get_executed_plan(result)


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark):
    """Run the selected report comparisons concurrently, since a single report leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_reports = dict.fromkeys(test.callspec.params["report"] for test in tests)
    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            report: pool.submit(compare, spark, data_dir, report)
            for report in selected_reports
        }


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql_without_cross_joins_or_python_udfs(
    comparisons, report
):
    row_count, plan = comparisons[report].result()
    assert row_count > 0
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
    )


@pytest.mark.parametrize("report", NON_EMPTY_REPORTS)
def test_report_returns_fixed_rows_for_empty_input(spark, empty_dir, report):
    assert (
        assert_matches_sql(report(spark, empty_dir), empty_dir, SQL_BY_REPORT[report])
        > 0
    )
