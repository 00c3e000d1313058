"""Duplicate detection and geographic demand clustering for customer outlets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import sum_or_zero
from fieldmetrics.functions.geo import is_valid_position
from fieldmetrics.functions.text import ascii_lower
from fieldmetrics.operators.components import (
    find_connected_components,
    link_by_shared_key,
)
from fieldmetrics.operators.joins import with_group_aggregate
from fieldmetrics.operators.nearest import with_nearest_site
from fieldmetrics.operators.reshape import union_by_name
from fieldmetrics.session import get_shuffle_partitions
from fieldmetrics.storage import checkpoint, materialize_with_cleanup

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def duplicate_outlet_groups(outlets: DataFrame) -> DataFrame:
    """Group duplicate outlet records, using each group's lowest ``customer_id`` as its id.

    Two records match if they share a phone number with a non-zero digit, or both name and coordinates.
    Matches are transitive, so each group is a connected component.
    """
    edges = link_by_shared_key(_build_match_keys(outlets), "customer_id", "identity")
    components = find_connected_components(edges).toDF("customer_id", "group_id")
    members = components.union(components.select("group_id", "group_id").distinct())
    members_with_size = with_group_aggregate(
        members, "group_size", F.sum, F.lit(1), ["group_id"], spread_by="customer_id"
    )
    return outlets.join(members_with_size, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def terminal_catchment_centres(
    outlets: DataFrame,
    terminals: DataFrame,
    sale_orders: DataFrame,
    iterations: int = 10,
) -> DataFrame:
    """Compute the demand-weighted centroid of each terminal's catchment area.

    Runs k-means on coordinates in degrees, initialised at the actual terminal locations, with each
    customer weighted by its number of sales. The centroid of an empty cluster is left unchanged.
    """
    if iterations < 1:
        raise ValueError("the centres must move at least once")
    weights = sale_orders.groupBy("customer_id").agg(F.count("*").alias("weight"))
    points = outlets.filter(is_valid_position(*_COORDINATE_COLUMNS)).join(
        weights, "customer_id"
    )
    initial_centroids = terminals.filter(is_valid_position(*_COORDINATE_COLUMNS))
    return materialize_with_cleanup(
        outlets.sparkSession, lambda: _k_means(points, initial_centroids, iterations)
    )


def _k_means(points: DataFrame, centroids: DataFrame, iterations: int) -> DataFrame:
    # The data is small but the work is CPU-bound, so use more partitions than its size alone requires.
    num_partitions = get_shuffle_partitions(points.sparkSession)
    demand_points = checkpoint(
        points.select(*_COORDINATE_COLUMNS, "weight").repartition(num_partitions)
    )
    for _ in range(iterations):
        centroids = checkpoint(
            _update_centroids(
                centroids.select("terminal_id", *_COORDINATE_COLUMNS), demand_points
            )
        )
    return centroids


def _build_match_keys(outlets: DataFrame) -> DataFrame:
    """Return up to two match key rows per outlet: one for phone number, one for coordinates and name."""
    digits = F.regexp_replace("contact_number", "[^0-9]", "")
    name = ascii_lower(F.trim("customer_name"))
    # Adding 0.0 normalises -0.0 to 0.0, so both produce the same key.
    latitude, longitude = (F.col(axis) + 0.0 for axis in _COORDINATE_COLUMNS)
    has_location = (
        F.nanvl(latitude, F.lit(None)).isNotNull()
        & F.nanvl(longitude, F.lit(None)).isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    phone_key = F.when(digits.rlike("[1-9]"), digits)
    location_key = F.when(
        has_location & (name != ""), F.concat_ws(" ", latitude, longitude, name)
    )
    match_keys = outlets.select(
        "customer_id", F.explode(F.array(phone_key, location_key)).alias("identity")
    )
    return match_keys.filter(F.col("identity").isNotNull())


def _update_centroids(centroids: DataFrame, demand_points: DataFrame) -> DataFrame:
    weight = F.col("weight")
    weighted_points = with_nearest_site(
        demand_points, centroids, _COORDINATE_COLUMNS, "centre"
    ).select(
        "centre.terminal_id",
        weight,
        *[(weight * F.col(axis)).alias(f"pull_{axis}") for axis in _COORDINATE_COLUMNS],
    )
    updated_coords = [
        F.coalesce(F.sum(f"pull_{axis}") / F.sum(weight), F.max(axis)).alias(axis)
        for axis in _COORDINATE_COLUMNS
    ]
    return (
        union_by_name([centroids, weighted_points])
        .groupBy("terminal_id")
        .agg(
            *updated_coords,
            F.count(weight).alias("customers"),
            sum_or_zero(weight).alias("visits"),
        )
    )
