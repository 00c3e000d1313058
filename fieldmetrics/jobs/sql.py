"""DuckDB reference queries that the tests use to verify job outputs."""

from fieldmetrics.plans.sales import sql as sales
from fieldmetrics.plans.sensors import sql as sensors

SALES_REPORT_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count,
           coalesce(sum(total_sales), 0)::BIGINT AS total_sales,
           {"coalesce(sum(visits), 0)" if has_visits else "NULL"}::BIGINT AS visits
    FROM ({report_sql})"""
    for name, report_sql, has_visits in (
        ("terminal_monthly", sales.TERMINAL_MONTHLY_SQL, True),
        ("customer_terminal_daily", sales.CUSTOMER_TERMINAL_DAILY_SQL, False),
        ("terminal_yesterday", sales.TERMINAL_YESTERDAY_SQL, True),
        ("daily_scorecard", sales.DAILY_SCORECARD_SQL, True),
        ("asset_period", sales.ASSET_PERIOD_SQL, True),
        ("asset_yesterday", sales.ASSET_YESTERDAY_SQL, True),
    )
)


def csv_round_trip_sql(*columns: str) -> str:
    """Build a ``*`` select list that nulls ``''`` and ``'NA'`` in ``columns``, as a CSV round trip does."""
    replacements = ", ".join(
        f"nullif(nullif({name}, ''), 'NA') AS {name}" for name in columns
    )
    return f"* REPLACE ({replacements})"


CUSTOMER_CSV_EXPORT_SQL = f"""
SELECT {csv_round_trip_sql("customer_name", "vehicle_reg", "terminal_name")}
FROM (
    SELECT row_number() OVER (ORDER BY customer_name, vehicle_reg, terminal_name, cust_lat,
                                       cust_lon, con_lat, con_lon, sale_date) AS row_no, *
    FROM ({sales.CUSTOMER_TERMINAL_DAILY_SQL})
)
"""

TERMINAL_MESSAGE_ROWS_SQL = f"""
SELECT terminal_name, 'Daily Sales Report' AS subject, count(*) AS report_rows,
       string_agg('<tr>' || array_to_string(cells, '') || '</tr>', ''
                  ORDER BY vehicle_reg, vehicle_model, load_capacity, region_name) AS table_rows
FROM (
    SELECT *, [
        concat('<td>', value.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
               '</td>')
        FOR value IN [vehicle_reg, vehicle_model, region_name, visits::VARCHAR,
                      total_sales::VARCHAR, (TIME '00:00:00' + to_seconds(time_in_market))::VARCHAR]
    ] AS cells
    FROM ({sales.ASSET_TERMINAL_YESTERDAY_SQL})
)
GROUP BY terminal_name
"""


def _daily_run_rate_sql(condition: str) -> str:
    return f"""
    SELECT *, (sum(total_sales) OVER (ORDER BY sale_date))::BIGINT AS run_rate
    FROM (
        SELECT sale_date, count(DISTINCT sale_id) AS visits,
               sum(list_sum([*COLUMNS('^(refill|outright)_')]))::BIGINT AS total_sales
        FROM flat WHERE {condition} GROUP BY sale_date
    )"""


_SYNCED_BEFORE_JUNE_FILTER = (
    "sale_id IN (SELECT sale_id FROM sale_orders WHERE synced_at < '2021-06-01')"
)
DAILY_TOTALS_RESTATEMENT_SQL = f"""
WITH flat AS ({sales.SALES_CALENDAR_SQL}),
     latest AS ({_daily_run_rate_sql("true")}),
     published AS ({_daily_run_rate_sql(_SYNCED_BEFORE_JUNE_FILTER)})
SELECT latest.*, published.visits AS previous_visits,
       published.total_sales AS previous_total_sales, published.run_rate AS previous_run_rate,
       CASE WHEN published.visits IS NULL THEN 'inserted'
            WHEN latest = published THEN 'unchanged' ELSE 'updated' END AS outcome
FROM latest LEFT JOIN published ON latest.sale_date = published.sale_date
"""

SENSOR_ARCHIVE_SQL = f"""
WITH candidate AS (
    SELECT *, false AS is_new, NULL::TIMESTAMP AS uploaded_at FROM sensor_readings
    UNION ALL
    SELECT line.*, true, uploaded_at
    FROM ({sensors.MERGED_LOGGER_FILES_SQL}) line JOIN logger_files ON file_path = source_file
)
SELECT site, reading_time, temperature1, temperature2, source_file,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN bool_and(is_new) OVER (PARTITION BY site, reading_time) THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM ({sensors.parsed_readings_sql("candidate")})
WHERE reading_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, reading_time
    ORDER BY is_new DESC, uploaded_at DESC, source_file DESC,
             temperature1 DESC NULLS LAST, temperature2 DESC NULLS LAST
) = 1
"""
