"""Exact nearest-neighbour search from points to sites, by Euclidean distance."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import nested_literal, row_sum
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.operators.reshape import union_by_name
from fieldmetrics.storage import checkpoint

# Up to this many sites are inlined in the plan as a literal; larger sets use a spatial grid index.
MAX_INLINE_SITES = 256
_GRID_GROWTH = 4


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    coord_cols: Sequence[str],
    output_col: str,
    max_inline_sites: int = MAX_INLINE_SITES,
) -> DataFrame:
    """Add each point's nearest site as a struct, breaking ties by the lowest first column of ``sites``.

    Both DataFrames must contain ``coord_cols``, with finite values. The struct is null if the point's
    coordinates are null or there are no sites.
    """
    site_rows = sites.take(max_inline_sites + 1)
    if len(site_rows) > max_inline_sites:
        nearest_df = _search_grids(
            points.select(*coord_cols).dropna().distinct(),
            checkpoint(sites),
            coord_cols,
        )
        joined_df = lookup_join(points, nearest_df, coord_cols, "left")
        return joined_df.select(*points.columns, F.col("_best.site").alias(output_col))
    site_array = nested_literal(
        [site.asDict() for site in sorted(site_rows)],
        f"array<{sites.schema.simpleString()}>",
    )
    distances = F.col("_distances")
    nearest_site = F.get(
        site_array, F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    distances_df = points.withColumn(
        "_distances",
        F.transform(site_array, lambda site: _squared_distance(site, coord_cols)),
    )
    return distances_df.select(*points.columns, nearest_site.alias(output_col))


def _squared_distance(site: Column, coord_cols: Sequence[str]) -> Column:
    deltas = [F.col(coord) - site[coord] for coord in coord_cols]
    return row_sum(delta * delta for delta in deltas)


def _search_grids(
    points: DataFrame, sites: DataFrame, coord_cols: Sequence[str]
) -> DataFrame:
    """Search the grid cells around each point, retrying unresolved points on a coarser grid.

    These cells contain every site within one cell width, so a match within that distance is
    guaranteed to be the nearest.
    """
    cell_width = _estimate_site_spacing(sites, coord_cols)
    resolved_dfs = []
    while True:
        candidates = checkpoint(
            _nearest_in_adjacent_cells(points, sites, coord_cols, cell_width)
        )
        is_resolved = F.coalesce(
            F.col("_best.squared") < 0.99 * cell_width * cell_width, F.lit(False)
        )
        resolved_dfs.append(candidates.filter(is_resolved))
        points = candidates.filter(~is_resolved).select(*coord_cols)
        if points.isEmpty():
            return union_by_name(resolved_dfs)
        cell_width *= _GRID_GROWTH


def _estimate_site_spacing(sites: DataFrame, coord_cols: Sequence[str]) -> float:
    """Estimate the spacing of sites on a surface, using interquartile ranges to ignore outliers."""
    quartiles = [F.percentile_approx(coord, [0.25, 0.75]) for coord in coord_cols]
    extent = row_sum(pair[1] - pair[0] for pair in quartiles)
    return max(sites.agg(extent / F.sqrt(F.count("*"))).first()[0], 1e-6)


def _nearest_in_adjacent_cells(
    points: DataFrame, sites: DataFrame, coord_cols: Sequence[str], cell_width: float
) -> DataFrame:
    cell = F.array(*[F.floor(F.col(coord) / cell_width) for coord in coord_cols])
    offsets = nested_literal(
        list(product((-1, 0, 1), repeat=len(coord_cols))), "array<array<bigint>>"
    )
    adjacent_cells = F.transform(
        offsets,
        lambda offset: F.zip_with(cell, offset, lambda index, delta: index + delta),
    )
    # Deduplicate sites by coordinates: only the one that wins the tie-break can be selected.
    sites_by_cell = (
        sites.groupBy(*coord_cols)
        .agg(F.min(F.struct(*sites.columns)).alias("site"))
        .select("site", F.explode(adjacent_cells).alias("_cell"))
    )
    site = F.col("site")
    candidate = F.struct(_squared_distance(site, coord_cols).alias("squared"), site)
    return (
        points.withColumn("_cell", cell)
        .join(sites_by_cell, "_cell", "left")
        .groupBy(*coord_cols)
        .agg(F.min(candidate).alias("_best"))
    )
