"""Trip routes reconstructed from sales records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import time_slot
from fieldmetrics.functions.geo import great_circle_km, is_valid_position
from fieldmetrics.plans.sales.extract import deduplicate_sales

_TRIP_KEYS = ("trip_id", "vehicle_reg", "load_capacity")
# Sort sales within time buckets (legs) of this length to spread large trips across tasks and limit skew.
_LEG_SECONDS = 3600


def trip_route_report(sales: DataFrame) -> DataFrame:
    """Compute each trip's visits, load, longest pause and distance from deduplicated sales.

    ``route_km`` sums the distances between consecutive customers with valid coordinates, ordered by
    time and then sale id. ``load_factor`` is null unless the vehicle has a positive capacity.
    """
    position = F.when(
        is_valid_position("cust_lat", "cust_lon"), F.struct("cust_lat", "cust_lon")
    )
    trans_time = F.col("trans_time")
    stops = deduplicate_sales(sales).withColumns(
        {
            "leg": time_slot(trans_time, _LEG_SECONDS),
            "visits": F.lit(1),
            "total_sales": F.col("cylinders"),
            "first_time": trans_time,
            "last_time": trans_time,
            "longest_pause": F.lit(None).cast("bigint"),
            "located_visits": position.isNotNull().cast("int"),
            "route_km": F.lit(0.0),
            "first_place": position,
            "last_place": position,
        }
    )
    trips = _merge_route_segments(
        _merge_route_segments(stops, [*_TRIP_KEYS, "leg"], ["trans_time", "sale_id"]),
        _TRIP_KEYS,
        ["leg"],
    )
    load_factor = F.when(
        F.col("load_capacity") > 0, F.col("total_sales") / F.col("load_capacity")
    )
    return trips.select(
        *_TRIP_KEYS,
        "visits",
        "total_sales",
        load_factor.alias("load_factor"),
        "first_time",
        "last_time",
        "longest_pause",
        "located_visits",
        "route_km",
    )


def _merge_route_segments(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge route segments per key, including the pause and distance between consecutive segments."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    previous_position = F.lag("last_place").over(window)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_previous = (
        segments.withColumn(
            "pause",
            time_slot("first_time", 1) - F.lag(time_slot("last_time", 1)).over(window),
        )
        .withColumns(
            {"came_from": previous_position, "step": F.row_number().over(window)}
        )
        .withColumn(
            "came_from", F.last("came_from", ignorenulls=True).over(cumulative_window)
        )
    )
    distance = great_circle_km(
        "came_from.cust_lat",
        "came_from.cust_lon",
        "first_place.cust_lat",
        "first_place.cust_lon",
    )
    step_with_position = F.when(F.col("located_visits") > 0, F.col("step"))
    return with_previous.groupBy(*keys).agg(
        *[
            F.sum(name).alias(name)
            for name in ("visits", "total_sales", "located_visits")
        ],
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max(F.greatest("longest_pause", "pause")).alias("longest_pause"),
        F.sum(F.col("route_km") + F.zeroifnull(distance)).alias("route_km"),
        F.min_by("first_place", step_with_position).alias("first_place"),
        F.max_by("last_place", step_with_position).alias("last_place"),
    )
