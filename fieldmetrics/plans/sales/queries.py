"""Entry points that run the sales reports on a directory of Parquet tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.functions.dates import ONE_DAY, Period
from fieldmetrics.plans.sales import (
    assets,
    audits,
    customers,
    daily,
    extract,
    forecast,
    outlets,
    regions,
    reorder,
    terminals,
    trips,
)
from fieldmetrics.sources.tables import SalesTables, read_table

# Default reporting period and run date (the day after the period ends).
HALF_YEAR = Period(dt.date(2021, 1, 1), dt.date(2021, 6, 30))
RUN_DATE = dt.date(2021, 7, 1)


def sales_fact(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return one denormalised row per sale and loading, with vehicle, crew, customer and quantities."""
    return extract.flatten(_load_fact(spark, data_dir, period))


def terminal_monthly(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return monthly fleet sales per terminal."""
    return terminals.terminal_monthly(_load_fact(spark, data_dir, period))


def terminal_daily(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return fleet cylinder sales and time in market per terminal and day."""
    return terminals.terminal_daily(_load_fact(spark, data_dir, period))


def terminal_yesterday(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return fleet activity per terminal for the day before ``run_date``."""
    return terminals.terminal_yesterday(
        _load_yesterday_fact(spark, data_dir, run_date), run_date
    )


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Count each terminal's fleet visits by hour of day and weekday."""
    return terminals.weekday_hour_heatmap(_load_fact(spark, data_dir, period))


def approx_customers_served(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return approximate distinct customer counts per terminal and month, with totals."""
    return terminals.approx_customers_served(_load_fact(spark, data_dir, period))


def daily_totals(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return total cylinder sales, outright sales and visits per day."""
    return daily.daily_totals(_sales(spark, data_dir, period))


def sales_daily(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return company-wide daily sales by cylinder size, with averages and trading hours."""
    return daily.sales_daily(_sales(spark, data_dir, period))


def daily_run_rate(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return daily totals and run rate, with selling and long-day vehicle counts."""
    return daily.daily_run_rate(_sales(spark, data_dir, period))


def daily_scorecard(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Build the main daily report: totals, run rate, vehicle and long-day counts, and averages."""
    return daily.daily_scorecard(_sales(spark, data_dir, period))


def credited_daily_scorecard(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Build the daily scorecard from sales deduplicated across each trip's loadings."""
    return daily.daily_scorecard(
        extract.deduplicate_sales(_sales(spark, data_dir, period))
    )


def fleet_utilisation(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Count selling vehicles and those meeting the long-day threshold, per day."""
    return daily.fleet_utilisation(_sales(spark, data_dir, period))


def active_assets_daily(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Count selling vehicles per day."""
    return daily.active_assets_daily(_sales(spark, data_dir, period))


def long_day_asset_count(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Count road vehicles meeting the long-day threshold, per day."""
    return daily.long_day_asset_count(_sales(spark, data_dir, period))


def asset_daily(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return daily activity per fleet vehicle."""
    return assets.asset_daily(_sales(spark, data_dir, period))


def asset_daily_all(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return daily activity for every vehicle with sales, including placeholder vehicles."""
    return assets.asset_daily_all(_sales(spark, data_dir, period))


def asset_report_with_totals(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Build the daily fleet vehicle report with a Total row."""
    return assets.asset_report_with_totals(asset_daily(spark, data_dir, period))


def asset_period(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return daily non-retail activity per vehicle registration over the whole period."""
    return assets.asset_period(_sales(spark, data_dir, period))


def asset_current_month(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return daily non-retail activity per registration, month to date as of the day before ``run_date``."""
    month = Period.month_to(run_date - ONE_DAY)
    sales = extract.extract_sales(
        _load_tables_for_period(spark, data_dir, month), month
    )
    return assets.asset_period(sales, month_to_date=month.end)


def asset_month_to_date(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return month-to-date metrics per vehicle registration as of each sale date."""
    return assets.asset_month_to_date(_sales(spark, data_dir, period))


def asset_yesterday(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return non-retail activity per vehicle for the day before ``run_date``."""
    return assets.asset_yesterday(
        _load_yesterday_sales(spark, data_dir, run_date), run_date
    )


def asset_terminal_yesterday(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return activity per fleet vehicle, customer region and terminal for the day before ``run_date``."""
    return assets.asset_terminal_yesterday(
        _load_yesterday_fact(spark, data_dir, run_date), run_date
    )


def asset_count_yesterday(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Count vehicles with non-retail sales on the day before ``run_date``."""
    return assets.asset_count_yesterday(
        _load_yesterday_sales(spark, data_dir, run_date), run_date
    )


def long_day_assets(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return vehicles with at least six hours in market on the day before ``run_date``."""
    return assets.long_day_assets(asset_yesterday(spark, data_dir, run_date))


def long_day_running_sales(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return a running total of cylinder sales across long-day vehicles for the day before ``run_date``."""
    return assets.long_day_running_sales(asset_yesterday(spark, data_dir, run_date))


def customer_terminal_daily(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return daily cylinder sales per customer, vehicle and terminal, with coordinates for mapping."""
    return customers.customer_terminal_daily(_load_fact(spark, data_dir, period))


def customer_visit_frequency(
    spark: SparkSession,
    data_dir: str,
    period: Period = HALF_YEAR,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Return each customer's visit frequency and days since last purchase."""
    return customers.customer_visit_frequency(_sales(spark, data_dir, period), run_date)


def customer_terminal_distance(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return each customer's distance to its supplying terminals and to the nearest terminal."""
    tables = SalesTables.read(spark, data_dir)
    return customers.customer_terminal_distance(
        extract.extract_fact(tables, period), tables.terminals
    )


def duplicate_outlet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records that refer to the same outlet."""
    return outlets.duplicate_outlet_groups(read_table(spark, data_dir, "outlets"))


def terminal_catchment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of demand in each terminal's catchment area."""
    table_names = ("outlets", "terminals", "sale_orders")
    return outlets.terminal_catchment_centres(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def region_route_rollup(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Aggregate sales by route, with region subtotals and a grand total."""
    return regions.region_route_rollup(_sales(spark, data_dir, period))


def weekly_sku_sales(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return weekly and cumulative units sold per region and SKU."""
    return regions.weekly_sku_sales(_sales(spark, data_dir, period))


def approx_drop_size_quantiles(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return approximate drop size quantiles per region and month."""
    return regions.approx_drop_size_quantiles(_sales(spark, data_dir, period))


def driver_monthly(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Rank drivers by cylinders sold within each month."""
    return regions.driver_monthly(_sales(spark, data_dir, period))


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the sales tables."""
    return audits.source_table_profile(SalesTables.read(spark, data_dir))


def terminal_fanout_audit(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Measure how much join fan-out from trips with multiple loadings inflates daily terminal sales."""
    return audits.terminal_fanout_audit(_load_fact(spark, data_dir, period))


def exclusion_rule_audit(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Summarise which sales pass each exclusion rule, by vehicle model."""
    return audits.exclusion_rule_audit(_sales(spark, data_dir, period))


def sale_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose charged amount differs from their line item total, and orphaned line items."""
    return audits.sale_amount_reconciliation(
        read_table(spark, data_dir, "sale_orders"),
        read_table(spark, data_dir, "sale_details"),
    )


def terminal_sales_forecast(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Forecast daily cylinder sales per terminal for the period's last month, training on earlier months."""
    horizon = Period.month_to(period.end)
    training_period = Period(period.start, horizon.start - ONE_DAY)
    return forecast.terminal_sales_forecast(
        _load_fact(spark, data_dir, period), training_period, horizon
    )


def terminal_forecast_accuracy(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Measure each terminal's forecast error against actual sales."""
    return forecast.forecast_accuracy(terminal_sales_forecast(spark, data_dir, period))


def customer_reorder_quality(
    spark: SparkSession,
    data_dir: str,
    period: Period = HALF_YEAR,
    training_periods: int = reorder.TRAINING_PERIODS,
) -> DataFrame:
    """Evaluate the reorder model on the period's last month against a visit-count baseline."""
    month = Period.month_to(period.end)
    scores = reorder.score_customers(
        _sales(spark, data_dir, period), month, training_periods
    )
    return reorder.evaluate_scores(scores)


def trip_route_report(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Return each trip's route distance, longest gap between sales and vehicle load factor."""
    return trips.trip_route_report(_sales(spark, data_dir, period))


def _sales(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return extract.extract_sales(SalesTables.read(spark, data_dir), period)


def _load_fact(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return extract.extract_fact(SalesTables.read(spark, data_dir), period)


def _load_yesterday_sales(
    spark: SparkSession, data_dir: str, run_date: dt.date
) -> DataFrame:
    yesterday = Period.day_before(run_date)
    return extract.extract_sales(
        _load_tables_for_period(spark, data_dir, yesterday), yesterday
    )


def _load_yesterday_fact(
    spark: SparkSession, data_dir: str, run_date: dt.date
) -> DataFrame:
    yesterday = Period.day_before(run_date)
    return extract.extract_fact(
        _load_tables_for_period(spark, data_dir, yesterday), yesterday
    )


def _load_tables_for_period(
    spark: SparkSession, data_dir: str, short_period: Period
) -> SalesTables:
    tables = SalesTables.read(spark, data_dir)
    return tables.narrowed_to(
        tables.sale_orders.filter(short_period.holds_time("trans_time"))
    )
