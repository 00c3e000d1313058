"""Reference DuckDB queries for the dashboard reports, used by the tests to validate the Spark results."""

from itertools import combinations

_SKUS = [
    f"{sale_type}_{size}"
    for sale_type in ("refill", "outright")
    for size in ("6kg", "13kg", "50kg")
]
_CONTENT = ["customer_code", "sales_area_name", "vehicle_reg", *_SKUS, "total_sales"]


def _strict_sum_sql(columns: list[str]) -> str:
    sum_expr = " + ".join(columns)
    return f"(CASE WHEN count({sum_expr}) = count(*) THEN coalesce(sum({sum_expr}), 0) END)::BIGINT"


def _sum_or_zero_sql(columns: list[str]) -> str:
    return f"coalesce(sum(list_sum([{', '.join(columns)}])), 0)::BIGINT"


def _totals_above_sql(key: str, columns: list[str], threshold: int) -> str:
    return f"""
    SELECT * FROM (SELECT {key}, {_strict_sum_sql(columns)} AS total_sales
                   FROM dashboard_rows GROUP BY {key})
    WHERE total_sales > {threshold}"""


def _any_column_matches_sql(pattern: str) -> str:
    return " OR ".join(
        f"regexp_matches({name}::VARCHAR, '{pattern}')" for name in _CONTENT
    )


DASHBOARD_KPIS_SQL = f"""
SELECT count(*) AS customer_rows, count(DISTINCT [customer_code]) AS distinct_customers,
       round_even(100 * {_strict_sum_sql(["total_sales"])} / nullif(count(*), 0), 0) / 100 AS drop_size,
       CASE WHEN drop_size BETWEEN 40 AND 50 THEN 'success'
            WHEN drop_size BETWEEN 25 AND 30 THEN 'warning'
            WHEN drop_size BETWEEN 10 AND 20 THEN 'danger'
            ELSE 'unbanded' END AS band,
       {_strict_sum_sql(_SKUS[:3])} AS refills, {_strict_sum_sql(_SKUS[3:])} AS outrights,
       {_sum_or_zero_sql(_SKUS[:3])} AS known_refills, {_sum_or_zero_sql(_SKUS[3:])} AS known_outrights
FROM dashboard_rows
"""

AREA_PERFORMANCE_SQL = _totals_above_sql("sales_area_name", _SKUS, 3000)

TOP_AREA_SHARE_SQL = f"""
SELECT *, total_sales / sum(total_sales) OVER () AS share
FROM ({_totals_above_sql("sales_area_name", _SKUS, 5000)})
"""

TRUCK_SALES_SQL = f"""
SELECT *, printf('VRegNo %s TotalSales: %d', ifnull(vehicle_reg, 'NA'), total_sales) AS label
FROM ({_totals_above_sql("vehicle_reg", ["total_sales"], 3000)})
"""

CUSTOMER_PERFORMANCE_SQL = f"""
SELECT *,
       printf('CustomerCode %s TotalSales: %d', ifnull(customer_code, 'NA'), total_sales) AS label
FROM ({_totals_above_sql("customer_code", _SKUS, 280)})
"""

SALES_TABLE_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY total_sales DESC, customer_code NULLS LAST, row_no) AS place,
       *, count(*) OVER () AS matching_rows
FROM dashboard_rows
WHERE regexp_matches(sales_area_name, '[Mm][Aa][Rr][Kk][Ee][Tt]') AND total_sales BETWEEN 10 AND 50
QUALIFY place BETWEEN 51 AND 75
"""

SALES_TABLE_SEARCH_SQL = f"""
SELECT * FROM dashboard_rows
WHERE ({_any_column_matches_sql("[Ee][Aa][Ss][Tt]")}) AND ({_any_column_matches_sql("13")})
"""

_ROW_CONTENT_SQL = f"[{', '.join(f'{name}::VARCHAR' for name in _CONTENT)}]"
DASHBOARD_TOTAL_CHECK_SQL = f"""
SELECT row_no, customer_code, total_sales, {" + ".join(_SKUS)} AS sku_total,
       sku_total IS NULL OR total_sales IS NULL AS is_incomplete,
       (sku_total <> total_sales) IS TRUE AS is_mismatch,
       {_ROW_CONTENT_SQL} IS NOT DISTINCT FROM lag({_ROW_CONTENT_SQL}) OVER (ORDER BY row_no) AS is_repeat
FROM dashboard_rows
QUALIFY is_incomplete OR is_mismatch OR is_repeat
"""

AREA_HEATMAP_SQL = """
SELECT sales_area_name, total_sales, count(*) AS row_count FROM dashboard_rows GROUP BY ALL
"""

AREA_VEHICLE_PIVOT_SQL = """
SELECT ['cell', 'area', 'vehicle', 'all'][grouping(sales_area_name, vehicle_reg) + 1] AS grain,
       sales_area_name, vehicle_reg, count(*) AS row_count,
       count(DISTINCT [customer_code]) AS customers, sum(total_sales)::BIGINT AS sum_sales,
       min(total_sales) AS min_sales, max(total_sales) AS max_sales,
       avg(total_sales) AS mean_sales, median(total_sales) AS median_sales
FROM dashboard_rows GROUP BY CUBE (sales_area_name, vehicle_reg)
"""

AREA_SKU_MIX_SQL = f"""
SELECT *, units / nullif(sum(units) OVER (PARTITION BY sales_area_name), 0) AS share
FROM (
    SELECT sales_area_name, sku, coalesce(sum(quantity), 0)::BIGINT AS units,
           count(*) - count(quantity) AS missing_rows
    FROM dashboard_rows UNPIVOT INCLUDE NULLS (quantity FOR sku IN ({", ".join(_SKUS)}))
    GROUP BY ALL
)
"""

SKU_CORRELATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM dashboard_rows WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations([*_SKUS, "total_sales"], 2)
)


def _pivot_view_sql(
    view_name: str, row_axes: list[str], column_axes: list[str], agg_expr: str
) -> str:
    axis_exprs = [*row_axes, "NULL"][:2] + [*column_axes, "NULL"][:2]
    aliases = ["row_1", "row_2", "column_1", "column_2"]
    return f"""
    SELECT '{view_name}' AS view_name,
           ['cell', 'row', 'column', 'all'][grouping({row_axes[0]}, {column_axes[0]}) + 1] AS grain,
           {", ".join(f"{axis}::VARCHAR AS {alias}" for axis, alias in zip(axis_exprs, aliases))},
           count(*) AS row_count, ({agg_expr})::DOUBLE AS cell_value
    FROM dashboard_rows GROUP BY CUBE (({", ".join(row_axes)}), ({", ".join(column_axes)}))"""


_SUMS = _pivot_view_sql(
    "share",
    ["sales_area_name", "vehicle_reg"],
    ["refill_50kg", "outright_50kg"],
    "sum(total_sales)",
)
SAVED_PIVOTS_SQL = f"""
SELECT * REPLACE (
    cell_value / nullif(max(cell_value) FILTER (grain IN ('row', 'all'))
        OVER (PARTITION BY grain IN ('cell', 'row'), row_1, row_2), 0) AS cell_value
) FROM ({_SUMS})
UNION ALL {_pivot_view_sql("spread", ["vehicle_reg"], ["outright_13kg"], "stddev_samp(refill_6kg)")}
UNION ALL {_pivot_view_sql("reach", ["customer_code"], ["sales_area_name"], "count(DISTINCT [vehicle_reg])")}
"""


def _table_view_sql(view_name: str, condition: str, order: str, page_size: int) -> str:
    return f"""
    SELECT '{view_name}' AS view_name, row_number() OVER (ORDER BY {order} row_no) AS place,
           (place - 1) // {page_size} + 1 AS page_no, *, count(*) OVER () AS matching_rows
    FROM dashboard_rows WHERE {condition}"""


_IS_LARGE = f"""({_any_column_matches_sql("[Mm][Aa][Rr][Kk][Ee][Tt]")}) AND ({_any_column_matches_sql("[Xx]")})
    AND refill_13kg >= 5"""
_IS_RETURN = "outright_6kg <= -1 AND regexp_matches(customer_code, '[Cc]0')"
SAVED_TABLE_PAGES_SQL = f"""{_table_view_sql("browse", "true", "", 25)}
UNION ALL {_table_view_sql("large", _IS_LARGE, "vehicle_reg DESC NULLS LAST, total_sales NULLS LAST,", 50)}
UNION ALL {_table_view_sql("returns", _IS_RETURN, "sales_area_name NULLS LAST,", 10)}
"""
