"""The base extract for all sales reports.

It is available at three grains:

* ``sales`` (:func:`extract_sales`) has one row per sale.
* ``fact`` (:func:`extract_fact`) has one row per sale and terminal that its trip loaded from.
* The flat table (:func:`flatten`) has one row per sale and loading.

The business counts a sale's cylinders once per loading, as in the flat table. The other two grains
give the same totals without duplicating rows: each row is weighted by its ``loadings``, and
``is_credited`` flags exactly one row per sale. Visits are then plain counts, whereas the flat
table would need a distinct count over all sale ids. A report that takes ``sales`` also accepts a
``fact``, so all reports can share one extract.

No join hints are used: Spark broadcasts a side only if it is small, and otherwise splits skewed
partitions. It also prunes the joins to exchanges and loadings from reports that don't use them.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import row_sum
from fieldmetrics.functions.dates import Period, month_name, time_of_day, weekday_name
from fieldmetrics.functions.text import full_name
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.sources.stored_tables import collect_distinct_dates
from fieldmetrics.sources.tables import SalesTables

# Map each output column name or suffix to its size code in the material lists.
CYLINDER_CODES = {"6kg": "6KG", "13kg": "13KG", "50kg": "50KG"}
ACCESSORY_CODES = {
    "sold_burner": "BRN",
    "sold_grill": "GRL",
    "sold_hose_pipe": "LoP",
    "sold_regulator": "RGT",
}
# The movement type for loading stock from a terminal onto a vehicle.
LOADING_MOVEMENT_TYPE = 1

REFILLS = tuple(f"refill_{size}" for size in CYLINDER_CODES)
OUTRIGHTS = tuple(f"outright_{size}" for size in CYLINDER_CODES)
ACCESSORIES = tuple(ACCESSORY_CODES)

FLAT_COLUMNS = (
    "trip_id",
    "sale_id",
    "vehicle_reg",
    "vehicle_model",
    "load_capacity",
    "usage_type",
    "driver_name",
    "payroll_number",
    "phone_number",
    "customer_id",
    "customer_name",
    "contact_person",
    "contact_number",
    "route_name",
    "region_name",
    "cust_lat",
    "cust_lon",
    *OUTRIGHTS,
    *REFILLS,
    *ACCESSORIES,
    "trans_amount",
    "terminal_name",
    "trans_time",
    "con_lat",
    "con_lon",
    "terminal_id",
)


def extract_sales(
    tables: SalesTables, period: Period, ignore_case: bool = False
) -> DataFrame:
    """Extract the period's sales with their quantities, customer, route, vehicle and driver.

    A sale is included only if it has a line item for a listed product, a staffed trip on a known
    vehicle, and a customer on a route. ``loadings`` counts the trip's loadings from known terminals,
    defaulting to 1 if there are none. ``ignore_case`` ignores case and trailing spaces in size codes.
    """
    loadings = _loadings(tables).groupBy("trip_id").agg(F.expr("count(*) AS loadings"))
    return _extract(tables, period, ignore_case, loadings).withColumn(
        "is_credited", F.lit(True)
    )


def extract_fact(
    tables: SalesTables, period: Period, ignore_case: bool = False
) -> DataFrame:
    """Extract the same sales as :func:`extract_sales`, with ``loadings`` split by terminal.

    A sale without a loading has one row with a null terminal. ``is_credited`` flags the row with the
    lowest terminal id per sale, and ``is_first_of_name`` the lowest per sale and terminal name.
    """
    loadings = (
        _loadings(tables)
        .groupBy("trip_id", "terminal_id", "terminal_name", "con_lat", "con_lon")
        .agg(F.expr("count(*) AS loadings"))
    )
    flags = _terminal_flags("trip_id")
    return _extract(tables, period, ignore_case, loadings.withColumns(flags)).fillna(
        True, list(flags)
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the row with the lowest terminal id per sale and reset ``loadings`` to 1 so it counts once."""
    return sales.filter("is_credited").withColumn("loadings", F.lit(1).cast("bigint"))


def flatten(fact: DataFrame) -> DataFrame:
    """Build the flat table by exploding each fact row into one row per loading."""
    loading_index = F.explode(F.sequence(F.lit(1), "loadings")).alias("repeat")
    return fact.select(*FLAT_COLUMNS, loading_index).drop("repeat")


def flat_to_fact(flat: DataFrame) -> DataFrame:
    """Convert a stored flat table to a fact table so reports can run without the source tables.

    Rows stay at one per loading, so column pruning still applies to each report.
    """
    fact = flat.select(*FLAT_COLUMNS, F.lit(1).cast("bigint").alias("loadings"))
    return fact.withColumns(
        {
            **_terminal_flags("sale_id"),
            **_sale_time_columns(),
            "cylinders": row_sum(REFILLS + OUTRIGHTS),
        }
    )


def with_calendar(flat: DataFrame) -> DataFrame:
    """Add the date, time of day, month, weekday and ISO week of each sale."""
    date = F.col("trans_time").cast("date")
    return flat.withColumns(
        {
            **_sale_time_columns(),
            "month_number": F.month(date),
            "month_name": month_name(F.month(date)),
            "weekday_name": weekday_name(date),
            "week_number": F.weekofyear(date),
        }
    )


def collect_sale_dates(orders: DataFrame, period: Period) -> set[dt.date]:
    """Collect the distinct sale dates of the orders within the period."""
    period_orders = orders.filter(period.holds_time("trans_time")).withColumns(
        _sale_time_columns()
    )
    return collect_distinct_dates(period_orders, "sale_date")


def get_staffed_trips(trip_plans: DataFrame) -> DataFrame:
    """Return the trips whose driver is in the staff register, with the driver's details."""
    return trip_plans.filter("driver_id IS NOT NULL").select(
        "trip_id",
        "vehicle_id",
        full_name("first_name", "middle_name", "last_name").alias("driver_name"),
        "payroll_number",
        "phone_number",
    )


def get_material_list(materials: DataFrame, list_name: str) -> DataFrame:
    """Filter materials to one list: ``product`` for sale line items or ``pool`` for exchanges."""
    return materials.filter(F.col("list_name") == list_name)


def pivot_quantities(
    line_items: DataFrame,
    materials: DataFrame,
    size_codes: Mapping[str, str],
    ignore_case: bool = False,
) -> DataFrame:
    """Pivot line items matching ``materials`` to one row per sale and one quantity column per size code.

    Materials are not deduplicated, so a line item counts once per matching material row.
    """
    size_expr = "size_code COLLATE UTF8_LCASE_RTRIM" if ignore_case else "size_code"
    quantities = [
        F.expr(
            f"coalesce(sum(quantity) FILTER (WHERE {size_expr} = '{code}'), 0) AS {name}"
        )
        for name, code in size_codes.items()
    ]
    return (
        line_items.join(materials, "material_code").groupBy("sale_id").agg(*quantities)
    )


def _extract(
    tables: SalesTables, period: Period, ignore_case: bool, loadings: DataFrame
) -> DataFrame:
    """Enrich sales with customer and trip data, pre-joining trip-level tables so sales join them once."""
    customers = tables.outlets.filter("route_id IS NOT NULL").withColumnsRenamed(
        {"latitude": "cust_lat", "longitude": "cust_lon"}
    )
    trips = (
        get_staffed_trips(tables.trip_plans)
        .join(tables.vehicles, "vehicle_id")
        .join(loadings, "trip_id", "left")
        .withColumns(
            {
                "vehicle_model": F.trim("vehicle_model"),
                "loadings": F.expr("coalesce(loadings, 1)"),
            }
        )
    )
    sales = lookup_join(
        _orders_with_quantities(tables, period, ignore_case), customers, ["customer_id"]
    )
    return lookup_join(sales, trips, ["trip_id"])


def _orders_with_quantities(
    tables: SalesTables, period: Period, ignore_case: bool
) -> DataFrame:
    sold_codes = {f"sold_{size}": code for size, code in CYLINDER_CODES.items()}
    returned_codes = {f"taken_{size}": code for size, code in CYLINDER_CODES.items()}
    products, pool = (
        get_material_list(tables.materials, name) for name in ("product", "pool")
    )
    sold_quantities = pivot_quantities(
        tables.sale_details, products, sold_codes | ACCESSORY_CODES, ignore_case
    )
    returned_quantities = pivot_quantities(
        tables.refill_exchanges, pool, returned_codes, ignore_case
    )
    return (
        tables.sale_orders.filter(period.holds_time("trans_time"))
        .join(sold_quantities, "sale_id")
        .join(returned_quantities, "sale_id", "left")
        .selectExpr(
            f"* EXCEPT ({', '.join(sold_codes | returned_codes)})",
            *[f"coalesce(taken_{size}, 0) AS refill_{size}" for size in CYLINDER_CODES],
            *[
                f"sold_{size} - coalesce(taken_{size}, 0) AS outright_{size}"
                for size in CYLINDER_CODES
            ],
            f"{' + '.join(sold_codes)} AS cylinders",
        )
        .withColumns(_sale_time_columns())
    )


def _loadings(tables: SalesTables) -> DataFrame:
    terminals = tables.terminals.withColumnsRenamed(
        {"latitude": "con_lat", "longitude": "con_lon"}
    )
    movements = tables.stock_movements.filter(
        F.col("movement_type") == LOADING_MOVEMENT_TYPE
    )
    return movements.join(terminals, F.expr("from_terminal_id = terminal_id"))


def _terminal_flags(partition_key: str) -> dict[str, Column]:
    """Build the lowest-terminal-id flags. Window partitions are small: one row per key and terminal."""

    def is_first_in_partition(keys: str) -> Column:
        return F.expr(
            f"row_number() OVER (PARTITION BY {keys} ORDER BY terminal_id) = 1"
        )

    return {
        "is_credited": is_first_in_partition(partition_key),
        "is_first_of_name": is_first_in_partition(f"{partition_key}, terminal_name"),
    }


def _sale_time_columns() -> dict[str, Column]:
    timestamp = F.col("trans_time")
    return {"sale_date": timestamp.cast("date"), "time_of_day": time_of_day(timestamp)}
