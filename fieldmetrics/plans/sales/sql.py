"""DuckDB reference queries for the sales reports, over views named after the input tables.

These queries implement the report definitions directly on the denormalised fact table and are not
optimised for scale. The tests compare the Spark results against them.
"""

_SIZES = ("6kg", "13kg", "50kg")
_CYLINDER_SKUS = [
    f"{sale_type}_{size}" for sale_type in ("refill", "outright") for size in _SIZES
]
_ACCESSORY_SKUS = ["sold_burner", "sold_grill", "sold_hose_pipe", "sold_regulator"]
_REFILLS = " + ".join(_CYLINDER_SKUS[:3])
_OUTRIGHT = " + ".join(_CYLINDER_SKUS[3:])
_CYLINDERS = " + ".join(_CYLINDER_SKUS)

_HALF_YEAR_FILTER = "trans_time::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'"
_YESTERDAY_FILTER = "sale_date = DATE '2021-06-30'"
_FLEET_FILTER = """vehicle_reg <> 'Home Delivery'
    AND vehicle_model NOT IN ('Virtual', 'virtual', 'RetailShop', 'RetailSHop', 'STAFF')"""
_NON_RETAIL_FILTER = """vehicle_reg <> 'Home Delivery'
    AND vehicle_model NOT IN ('Virtual', 'virtual', 'STAFF') AND region_name <> 'Retail Shops'"""
_SELLING_FILTER = (
    "vehicle_model NOT IN ('Virtual', 'virtual', 'Retailshop', 'RetailSHop', 'STAFF')"
)
_VEHICLE_KEYS = "vehicle_reg, vehicle_model, load_capacity"


def _sums_sql(columns: list[str]) -> str:
    return ", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in columns)


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"round_even({numerator} / nullif({denominator}, 0), 0)::BIGINT"


def _count_distinct_with_null_sql(column: str) -> str:
    return f"count(DISTINCT [{column}])"


def _valid_coordinates_sql(latitude: str, longitude: str) -> str:
    return f"""({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180
        AND NOT isnan({latitude} + {longitude}) AND NOT ({latitude} = 0 AND {longitude} = 0))"""


def _haversine_km_sql(latitude: str, longitude: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({latitude} - cust_lat) / 2) ^ 2
        + cos(radians(cust_lat)) * cos(radians({latitude}))
        * sin(radians({longitude} - cust_lon) / 2) ^ 2)))"""


SALES_FACT_SQL = f"""
WITH line AS (
    SELECT sale_id, list_name, size_code, quantity
    FROM (
        SELECT sale_id, material_code, quantity, 'product' AS list_name FROM sale_details
        UNION ALL
        SELECT sale_id, material_code, quantity, 'pool' FROM refill_exchanges
    )
    JOIN materials USING (material_code, list_name)
), units AS (
    SELECT sale_id, map(list(item), list(quantity)) AS units
    FROM (
        SELECT sale_id, list_name, list_name || ':' || coalesce(size_code, '') AS item,
               sum(quantity)::BIGINT AS quantity
        FROM line GROUP BY ALL
    )
    GROUP BY sale_id
    HAVING bool_or(list_name = 'product')
), loading AS (
    SELECT trip_id, terminal_id, terminal_name, latitude AS con_lat, longitude AS con_lon
    FROM stock_movements JOIN terminals ON from_terminal_id = terminal_id
    WHERE movement_type = 1
)
SELECT trip_id, sale_id, vehicle_reg, trim(vehicle_model, ' ') AS vehicle_model, load_capacity,
       usage_type, concat(first_name, ' ', middle_name, ' ', last_name) AS driver_name,
       payroll_number, phone_number, customer_id, customer_name, contact_person, contact_number,
       route_name, region_name, latitude AS cust_lat, longitude AS cust_lon,
       ifnull(units['product:6KG'], 0) - ifnull(units['pool:6KG'], 0) AS outright_6kg,
       ifnull(units['product:13KG'], 0) - ifnull(units['pool:13KG'], 0) AS outright_13kg,
       ifnull(units['product:50KG'], 0) - ifnull(units['pool:50KG'], 0) AS outright_50kg,
       ifnull(units['pool:6KG'], 0) AS refill_6kg,
       ifnull(units['pool:13KG'], 0) AS refill_13kg,
       ifnull(units['pool:50KG'], 0) AS refill_50kg,
       ifnull(units['product:BRN'], 0) AS sold_burner,
       ifnull(units['product:GRL'], 0) AS sold_grill,
       ifnull(units['product:LoP'], 0) AS sold_hose_pipe,
       ifnull(units['product:RGT'], 0) AS sold_regulator,
       trans_amount, terminal_name, trans_time, con_lat, con_lon, terminal_id
FROM sale_orders
JOIN units USING (sale_id)
JOIN trip_plans USING (trip_id)
JOIN vehicles USING (vehicle_id)
JOIN outlets USING (customer_id)
LEFT JOIN loading USING (trip_id)
WHERE {_HALF_YEAR_FILTER} AND driver_id IS NOT NULL AND route_id IS NOT NULL
"""

SALES_CALENDAR_SQL = f"""
SELECT *, trans_time::DATE AS sale_date,
       floor(epoch(trans_time::TIME))::INTEGER AS time_of_day,
       month(trans_time)::INTEGER AS month_number, monthname(trans_time) AS month_name,
       dayname(trans_time) AS weekday_name, weekofyear(trans_time)::INTEGER AS week_number
FROM ({SALES_FACT_SQL})
"""

# CTE grains: ``flat`` has one row per sale and loading; ``sale`` has one row per sale.
_WITH_EXTRACT = f"""
WITH flat AS (
    SELECT *, {_CYLINDERS} AS cylinders, date_trunc('month', sale_date)::DATE AS month_start
    FROM ({SALES_CALENDAR_SQL})
), sale AS (
    SELECT DISTINCT * EXCLUDE (terminal_id, terminal_name, con_lat, con_lon) FROM flat
)"""
_TOTAL_SALES = "sum(cylinders)::BIGINT AS total_sales"
_VISITS = "count(DISTINCT sale_id) AS visits"
_SOLD_OUTRIGHT = f"sum({_OUTRIGHT})::BIGINT AS sold_outright"
_SALES_BREAKDOWN = f"sum({_REFILLS})::BIGINT AS refills, sum({_OUTRIGHT})::BIGINT AS outright, {_TOTAL_SALES}"
_MARKET_HOURS = """min(time_of_day) AS time_start, max(time_of_day) AS time_end,
    max(time_of_day) - min(time_of_day) AS time_in_market"""
_ACTIVITY_METRICS = f"""{_count_distinct_with_null_sql("route_name")} AS routes_served,
    count(DISTINCT trip_id) AS trips, {_VISITS}, {_sums_sql(_CYLINDER_SKUS)}, {_TOTAL_SALES}"""
_REVENUE = "coalesce(sum(trans_amount), 0)::DECIMAL(28, 2) AS revenue"

TERMINAL_MONTHLY_SQL = f"""{_WITH_EXTRACT}
SELECT terminal_name, month_name, count(DISTINCT sale_date) AS days_active, {_VISITS},
       count(DISTINCT customer_id) AS customers_served, {_SALES_BREAKDOWN},
       {_ratio_sql("total_sales", "days_active")} AS drop_size_per_day,
       {_ratio_sql("total_sales", "visits")} AS drop_size_per_visit
FROM flat WHERE {_FLEET_FILTER} GROUP BY terminal_name, month_name
"""

TERMINAL_DAILY_SQL = f"""{_WITH_EXTRACT}
SELECT terminal_name, sale_date, {_TOTAL_SALES}, {_MARKET_HOURS} FROM flat WHERE {_FLEET_FILTER} GROUP BY ALL
"""

TERMINAL_YESTERDAY_SQL = f"""{_WITH_EXTRACT}
SELECT terminal_name, sale_date, {_ACTIVITY_METRICS}, {_MARKET_HOURS}
FROM flat WHERE {_FLEET_FILTER} AND {_YESTERDAY_FILTER} GROUP BY ALL
"""

_WEEKDAY_PIVOT_COLUMNS = ", ".join(
    f"nullif(count(DISTINCT sale_id) FILTER (weekday_name = '{day}'), 0) AS {day.lower()}"
    for day in (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    )
)
WEEKDAY_HOUR_HEATMAP_SQL = f"""{_WITH_EXTRACT}
SELECT terminal_name, hour(trans_time)::INTEGER AS hour_of_day, {_WEEKDAY_PIVOT_COLUMNS},
       count(DISTINCT sale_id) AS all_days
FROM flat WHERE {_FLEET_FILTER} GROUP BY ALL
"""

EXACT_CUSTOMERS_SERVED_SQL = f"""{_WITH_EXTRACT}
SELECT ['cell', 'terminal', 'month', 'all'][grouping(terminal_name, month_start) + 1] AS grain,
       terminal_name, month_start, count(*) AS fact_rows,
       count(DISTINCT customer_id) AS customers_served
FROM flat WHERE {_FLEET_FILTER} GROUP BY CUBE (terminal_name, month_start)
"""

DAILY_TOTALS_SQL = f"""{_WITH_EXTRACT}
SELECT sale_date, {_TOTAL_SALES}, {_SOLD_OUTRIGHT}, {_VISITS} FROM flat GROUP BY ALL
"""


def _averages_sql(asset_count_column: str) -> str:
    return f"""{_ratio_sql("total_sales", asset_count_column)} AS avg_sales_per_asset,
       {_ratio_sql("visits", asset_count_column)} AS avg_visits_per_asset,
       {_ratio_sql("total_sales", "visits")} AS drop_size"""


def _scorecard(source_cte: str) -> str:
    return f"""{_WITH_EXTRACT}, day AS (
    SELECT sale_date, {_VISITS}, {_TOTAL_SALES}, {_SOLD_OUTRIGHT} FROM {source_cte} GROUP BY ALL
)
SELECT sale_date, visits, 0::BIGINT AS normalised_forecast, total_sales,
       (sum(total_sales) OVER (ORDER BY sale_date))::BIGINT AS run_rate, sold_outright,
       coalesce(total_assets, 0) AS total_assets, coalesce(more_than_6hrs, 0) AS more_than_6hrs,
       {_averages_sql("total_assets")}
FROM day LEFT JOIN ({_UTILISATION}) USING (sale_date)
"""


SALES_DAILY_SQL = f"""{_WITH_EXTRACT}
SELECT sale_date, {_VISITS}, {_count_distinct_with_null_sql("vehicle_reg")} AS assets,
       {_sums_sql(_CYLINDER_SKUS)}, {_TOTAL_SALES}, {_averages_sql("assets")}, {_MARKET_HOURS}
FROM flat GROUP BY sale_date
"""

_SELLING_DAYS = f"SELECT {_VEHICLE_KEYS}, sale_date, {_MARKET_HOURS} FROM flat WHERE {_SELLING_FILTER} GROUP BY ALL"
_UTILISATION = f"""
SELECT sale_date, {_count_distinct_with_null_sql("vehicle_reg")} AS total_assets,
       count(*) FILTER (time_in_market >= 21600) AS more_than_6hrs
FROM ({_SELLING_DAYS}) GROUP BY ALL
"""

FLEET_UTILISATION_SQL = _WITH_EXTRACT + _UTILISATION

ACTIVE_ASSETS_DAILY_SQL = (
    f"SELECT sale_date, total_assets FROM ({FLEET_UTILISATION_SQL})"
)

LONG_DAY_ASSET_COUNT_SQL = f"""{_WITH_EXTRACT}
SELECT sale_date, count(DISTINCT vehicle_reg) AS total_assets
FROM ({_SELLING_DAYS}) WHERE time_in_market >= 21600 AND vehicle_reg <> 'Home Delivery'
GROUP BY ALL
"""

DAILY_SCORECARD_SQL = _scorecard("flat")

CREDITED_DAILY_SCORECARD_SQL = _scorecard("sale")

DAILY_RUN_RATE_SQL = f"""
SELECT sale_date, visits, total_sales, run_rate, sold_outright, total_assets, more_than_6hrs
FROM ({DAILY_SCORECARD_SQL})
"""

ASSET_DAILY_ALL_SQL = f"""{_WITH_EXTRACT}
SELECT {_VEHICLE_KEYS}, month_name, sale_date, weekday_name, {_ACTIVITY_METRICS}, {_MARKET_HOURS}
FROM flat GROUP BY ALL
"""

ASSET_DAILY_SQL = f"SELECT * FROM ({ASSET_DAILY_ALL_SQL}) WHERE {_FLEET_FILTER}"

_SUM_COLUMNS = ["routes_served", "trips", "visits", *_CYLINDER_SKUS, "total_sales"]
ASSET_REPORT_WITH_TOTALS_SQL = f"""
WITH report AS ({ASSET_DAILY_SQL})
SELECT false AS is_total, {_VEHICLE_KEYS}, sale_date, {", ".join(_SUM_COLUMNS)} FROM report
UNION ALL
SELECT true, 'Total', NULL, {_sums_sql(["load_capacity"])}, NULL, {_sums_sql(_SUM_COLUMNS)} FROM report
"""

ASSET_PERIOD_SQL = f"""{_WITH_EXTRACT}
SELECT sale_date, vehicle_reg, {_ACTIVITY_METRICS}, {_SOLD_OUTRIGHT}, {_MARKET_HOURS}
FROM flat WHERE {_NON_RETAIL_FILTER} GROUP BY ALL
"""

ASSET_CURRENT_MONTH_SQL = (
    f"SELECT * FROM ({ASSET_PERIOD_SQL}) WHERE month(sale_date) = 6"
)

ASSET_MONTH_TO_DATE_SQL = f"""{_WITH_EXTRACT}, kept AS (
    SELECT * FROM flat WHERE {_NON_RETAIL_FILTER}
), day AS (
    SELECT vehicle_reg, month_start, sale_date, {_TOTAL_SALES} FROM kept GROUP BY ALL
)
SELECT vehicle_reg, day.sale_date, total_sales, sum(cylinders)::BIGINT AS mtd_sales,
       count(DISTINCT kept.sale_date) AS mtd_days, count(DISTINCT sale_id) AS mtd_visits,
       count(DISTINCT customer_id) AS mtd_customers,
       {_ratio_sql("mtd_sales", "mtd_visits")} AS mtd_drop_size
FROM day JOIN kept USING (vehicle_reg, month_start)
WHERE kept.sale_date <= day.sale_date
GROUP BY vehicle_reg, day.sale_date, total_sales
"""

NON_RETAIL_VEHICLE_DAYS_SQL = f"""{_WITH_EXTRACT}
SELECT {_VEHICLE_KEYS}, sale_date, weekday_name, {_ACTIVITY_METRICS}, {_MARKET_HOURS}
FROM flat WHERE {_NON_RETAIL_FILTER} GROUP BY ALL
"""

ASSET_YESTERDAY_SQL = (
    f"SELECT * FROM ({NON_RETAIL_VEHICLE_DAYS_SQL}) WHERE {_YESTERDAY_FILTER}"
)

ASSET_TERMINAL_YESTERDAY_SQL = f"""{_WITH_EXTRACT}
SELECT {_VEHICLE_KEYS}, region_name, terminal_name, month_name, sale_date, weekday_name,
       {_ACTIVITY_METRICS}, {_MARKET_HOURS}
FROM flat WHERE {_FLEET_FILTER} AND {_YESTERDAY_FILTER} GROUP BY ALL
"""

ASSET_COUNT_YESTERDAY_SQL = f"""
SELECT count(DISTINCT vehicle_reg) AS asset_count FROM ({ASSET_YESTERDAY_SQL})
"""

LONG_DAY_ASSETS_SQL = f"""
SELECT *, (TIME '00:00:00' + to_seconds(time_in_market))::VARCHAR AS time_in_market_text
FROM ({ASSET_YESTERDAY_SQL}) WHERE time_in_market >= 21600
"""

LONG_DAY_RUNNING_SALES_SQL = f"""
SELECT *, (sum(total_sales) OVER (PARTITION BY sale_date ORDER BY {_VEHICLE_KEYS}))::BIGINT
          AS cumulative_sales
FROM ({ASSET_YESTERDAY_SQL}) WHERE time_in_market >= 21600
"""

CUSTOMER_TERMINAL_DAILY_SQL = f"""{_WITH_EXTRACT}
SELECT customer_name, vehicle_reg, terminal_name, cust_lat, cust_lon, con_lat, con_lon,
       sale_date, {_SALES_BREAKDOWN}
FROM flat GROUP BY ALL HAVING total_sales <> 0
"""

CUSTOMER_VISIT_FREQUENCY_SQL = f"""{_WITH_EXTRACT}, spaced AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM sale
)
SELECT customer_id, {_VISITS}, count(DISTINCT sale_date) AS days_active,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       (last_date - first_date) / nullif(days_active - 1, 0) AS mean_gap_days,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days,
       (DATE '2021-07-01' - last_date)::INTEGER AS days_since_last, {_TOTAL_SALES},
       {_ratio_sql("total_sales", "visits")} AS drop_size
FROM spaced GROUP BY customer_id
"""

CUSTOMER_TERMINAL_DISTANCE_SQL = f"""{_WITH_EXTRACT}, pair AS (
    SELECT customer_id, terminal_id, {_VISITS},
           any_value(CASE WHEN {_valid_coordinates_sql("cust_lat", "cust_lon")} AND {_valid_coordinates_sql("con_lat", "con_lon")}
                          THEN {_haversine_km_sql("con_lat", "con_lon")} END) AS distance_km
    FROM flat WHERE terminal_id IS NOT NULL GROUP BY ALL
), nearest AS (
    SELECT customer_id, (
        SELECT min({{'km': {_haversine_km_sql("latitude", "longitude")}, 'id': terminal_id}})
        FROM terminals WHERE {_valid_coordinates_sql("latitude", "longitude")}
    ) AS best
    FROM (SELECT DISTINCT customer_id, cust_lat, cust_lon FROM flat)
    WHERE {_valid_coordinates_sql("cust_lat", "cust_lon")}
)
SELECT pair.*, best.id AS nearest_terminal_id, best.km AS nearest_km
FROM pair LEFT JOIN nearest USING (customer_id)
"""

CUSTOMER_HISTORY_BEFORE_JUNE_SQL = f"""{_WITH_EXTRACT}
SELECT customer_id, count(*) FILTER (month_number < 6) AS visits,
       (DATE '2021-06-01' - max(sale_date) FILTER (month_number < 6))::INTEGER AS days_since_last,
       bool_or(month_number = 6) AS bought_in_june
FROM sale GROUP BY ALL HAVING visits > 0
"""

DUPLICATE_OUTLET_GROUPS_SQL = """
WITH RECURSIVE shop AS (
    SELECT customer_id, latitude, longitude,
           regexp_replace(contact_number, '[^0-9]', '', 'g') AS digits,
           translate(trim(customer_name, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM outlets
), link AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM shop a JOIN shop b USING (digits) WHERE trim(digits, '0') <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM shop a JOIN shop b USING (name, latitude, longitude)
    WHERE name <> '' AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND NOT (latitude = 0 AND longitude = 0)
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM outlets
    UNION
    SELECT customer_id, there FROM reach JOIN link ON here = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

REGION_ROUTE_ROLLUP_SQL = f"""{_WITH_EXTRACT}
SELECT CASE grouping(region_name, route_name) WHEN 0 THEN 'route' WHEN 1 THEN 'region'
       ELSE 'all' END AS grain,
       region_name, route_name, {_VISITS}, count(DISTINCT customer_id) AS customers,
       {_count_distinct_with_null_sql("vehicle_reg")} AS assets,
       {_sums_sql(["refills", "outright", "total_sales", *_ACCESSORY_SKUS])}, {_REVENUE}
FROM (SELECT *, {_REFILLS} AS refills, {_OUTRIGHT} AS outright, cylinders AS total_sales FROM sale)
GROUP BY ROLLUP (region_name, route_name)
"""

WEEKLY_SKU_SALES_SQL = f"""{_WITH_EXTRACT}, weekly AS (
    SELECT region_name, date_trunc('week', sale_date)::DATE AS week_start, sku, week_number,
           sum(quantity)::BIGINT AS units
    FROM sale UNPIVOT (quantity FOR sku IN ({", ".join(_CYLINDER_SKUS + _ACCESSORY_SKUS)}))
    GROUP BY ALL
)
SELECT *, (sum(units) OVER (PARTITION BY region_name, sku ORDER BY week_start))::BIGINT
          AS cumulative_units
FROM weekly
"""

SORTED_DROP_SIZES_SQL = f"""{_WITH_EXTRACT}
SELECT region_name, month_start, list(cylinders ORDER BY cylinders) AS drop_sizes
FROM sale GROUP BY ALL
"""

DRIVER_MONTHLY_SQL = f"""{_WITH_EXTRACT}, monthly AS (
    SELECT month_start, payroll_number, driver_name, count(DISTINCT sale_date) AS days_active,
           count(DISTINCT trip_id) AS trips, {_VISITS}, {_TOTAL_SALES},
           sum({" + ".join(_ACCESSORY_SKUS)})::BIGINT AS accessories, {_REVENUE}
    FROM sale GROUP BY ALL
)
SELECT *, {_ratio_sql("total_sales", "visits")} AS drop_size,
       rank() OVER (PARTITION BY month_start ORDER BY total_sales DESC) AS sales_rank
FROM monthly
"""

SOURCE_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INTEGER AS column_no, row_count,
           row_count - unnest(filled) AS null_count, unnest(different) AS distinct_count
    FROM (
        SELECT (SELECT list(column_name) FROM (DESCRIBE {table})) AS names,
               (SELECT count(*) FROM {table}) AS row_count,
               (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM {table})) AS filled,
               (SELECT [*COLUMNS(*)] FROM (SELECT count(DISTINCT COLUMNS(*)) FROM {table}))
                   AS different
    )"""
    for table in (
        "sale_orders",
        "sale_details",
        "refill_exchanges",
        "materials",
        "stock_movements",
        "terminals",
        "trip_plans",
        "vehicles",
        "outlets",
    )
)

DROPPED_SALES_SQL = f"""
SELECT sale_id,
       CASE WHEN trans_time IS NULL THEN 'no_time'
            WHEN NOT EXISTS (FROM sale_details d WHERE d.sale_id = o.sale_id) THEN 'no_lines'
            WHEN NOT EXISTS (FROM sale_details d JOIN materials USING (material_code)
                             WHERE d.sale_id = o.sale_id AND list_name = 'product')
                THEN 'no_product'
            WHEN t.trip_id IS NULL THEN 'no_trip'
            WHEN driver_id IS NULL THEN 'no_driver'
            WHEN v.vehicle_id IS NULL THEN 'no_vehicle'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN route_id IS NULL THEN 'no_route' END AS reason,
       o.trip_id, o.customer_id, trans_time, trans_amount
FROM sale_orders o
LEFT JOIN trip_plans t ON t.trip_id = o.trip_id
LEFT JOIN vehicles v ON v.vehicle_id = t.vehicle_id
LEFT JOIN outlets c ON c.customer_id = o.customer_id
WHERE (trans_time IS NULL OR {_HALF_YEAR_FILTER}) AND reason IS NOT NULL
"""

TERMINAL_FANOUT_AUDIT_SQL = f"""{_WITH_EXTRACT}, placed AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY terminal_id) AS place FROM flat
)
SELECT sale_date, terminal_id, count(*) AS fact_rows, sum(cylinders)::BIGINT AS reported_sales,
       count(*) FILTER (place = 1) AS credited_visits,
       coalesce(sum(cylinders) FILTER (place = 1), 0)::BIGINT AS credited_sales,
       reported_sales - credited_sales AS inflation
FROM placed GROUP BY sale_date, terminal_id
"""

EXCLUSION_RULE_AUDIT_SQL = f"""{_WITH_EXTRACT}
SELECT vehicle_model, ({_FLEET_FILTER}) IS TRUE AS in_fleet, ({_NON_RETAIL_FILTER}) IS TRUE AS in_non_retail,
       ({_SELLING_FILTER}) IS TRUE AS in_selling, count(*) AS fact_rows,
       {_count_distinct_with_null_sql("vehicle_reg")} AS assets, {_TOTAL_SALES}
FROM flat GROUP BY 1, 2, 3, 4
"""

SALE_AMOUNT_RECONCILIATION_SQL = """
WITH line AS (
    SELECT sale_id, count(*) AS lines,
           (CASE WHEN count(sku_trans_amount) = count(*) THEN sum(sku_trans_amount) END)
               ::DECIMAL(28, 2) AS line_amount
    FROM sale_details WHERE sale_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.sale_id, line.sale_id) AS sale_id,
       CASE WHEN o.sale_id IS NULL THEN 'no_order'
            WHEN lines IS NULL THEN 'no_lines'
            WHEN trans_amount IS NULL OR line_amount IS NULL THEN 'missing_amount'
            WHEN trans_amount <> line_amount THEN 'mismatch' END AS problem,
       coalesce(lines, 0) AS line_count, trans_amount, line_amount,
       (trans_amount - line_amount)::DECIMAL(28, 2) AS difference
FROM sale_orders o FULL JOIN line ON o.sale_id = line.sale_id
WHERE problem IS NOT NULL
"""

TERMINAL_DAILY_TOTALS_SQL = f"""{_WITH_EXTRACT}
SELECT terminal_id, sale_date, {_TOTAL_SALES} FROM flat WHERE terminal_id IS NOT NULL GROUP BY ALL
"""

TRIP_ROUTE_REPORT_SQL = f"""
WITH visit AS (SELECT DISTINCT ON (sale_id) * FROM ({SALES_FACT_SQL})), paused AS (
    SELECT *, date_diff('second', lag(trans_time) OVER route, trans_time) AS pause
    FROM visit WINDOW route AS (PARTITION BY trip_id ORDER BY trans_time, sale_id)
), located AS (
    SELECT sale_id, lag(cust_lat) OVER route AS from_lat, lag(cust_lon) OVER route AS from_lon
    FROM visit WHERE {_valid_coordinates_sql("cust_lat", "cust_lon")}
    WINDOW route AS (PARTITION BY trip_id ORDER BY trans_time, sale_id)
)
SELECT trip_id, vehicle_reg, load_capacity, count(*) AS visits, sum({_CYLINDERS})::BIGINT AS total_sales,
       CASE WHEN load_capacity > 0 THEN total_sales / load_capacity END AS load_factor,
       min(trans_time) AS first_time, max(trans_time) AS last_time, max(pause) AS longest_pause,
       count(located.sale_id) AS located_visits,
       coalesce(sum({_haversine_km_sql("from_lat", "from_lon")}) FILTER (from_lat IS NOT NULL), 0) AS route_km
FROM paused LEFT JOIN located USING (sale_id)
GROUP BY trip_id, vehicle_reg, load_capacity
"""
