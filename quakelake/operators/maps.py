"""Spatial aggregations: grids, hotspots and footprints. The input has one flattened row per event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.cells import norm
from quakelake.algorithms.graphs import connected_components, with_component
from quakelake.algorithms.groups import with_group_aggregates
from quakelake.algorithms.ordering import float_chunks, median, with_running_total
from quakelake.functions import geo
from quakelake.functions.geo import GRID_CELL, XYZ
from quakelake.scratch import materialize

# Below this norm, a mean of unit vectors has no well-defined direction.
_MIN_MEAN_NORM = 1e-6


def grid_density(events: DataFrame) -> DataFrame:
    """Compute event count, max magnitude, exact median depth and 3 x 3 total per one-degree cell."""
    depth_histogram = materialize(
        events.filter(geo.has_valid_location())
        .groupBy(*geo.grid_cell(1), F.col("geometry.depth").alias("depth"))
        .agg(F.count("*").alias("n"), F.max("mag").alias("max_mag"))
    )
    cells = depth_histogram.groupBy(*GRID_CELL).agg(
        F.sum("n").alias("events"), F.max("max_mag").alias("max_mag")
    )
    medians = (
        with_running_total(
            depth_histogram.dropna(subset="depth"),
            GRID_CELL,
            "depth",
            "n",
            [float_chunks],
        )
        .groupBy(*GRID_CELL)
        .agg(median("depth").alias("median_depth"))
    )
    neighbourhood_counts = (
        cells.select("events", geo.grid_neighbourhood(1))
        .groupBy(F.col("near_y").alias("cell_y"), F.col("near_x").alias("cell_x"))
        .agg(F.sum("events").alias("nearby_events"))
    )
    joined = cells.join(medians, GRID_CELL, "left").join(
        neighbourhood_counts, GRID_CELL
    )
    return joined.withColumnsRenamed({"cell_y": "cell_lat", "cell_x": "cell_lon"})


def find_hotspots(
    events: DataFrame, cells_per_degree: int = 4, min_events: int = 5
) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots, returning one row per dense cell.

    A hotspot is identified by its southernmost, then westernmost cell.
    """
    dense_cells = materialize(
        events.filter(geo.has_valid_location())
        .groupBy(*geo.grid_cell(cells_per_degree))
        .agg(F.count("*").alias("events"))
        .filter(F.col("events") >= min_events)
        .withColumn("cell", F.concat_ws(",", *GRID_CELL))
    )
    edges = (
        dense_cells.select(
            F.col("cell").alias("a"), geo.grid_neighbourhood(cells_per_degree)
        )
        .select("a", F.concat_ws(",", "near_y", "near_x").alias("b"))
        .join(dense_cells.select(F.col("cell").alias("b")), "b")
    )
    totals = with_group_aggregates(
        with_component(dense_cells, "cell", connected_components(edges), "hotspot"),
        ["hotspot"],
        spread_by=["cell"],
        corner=(F.min, F.struct(*GRID_CELL)),
        hotspot_cells=(F.sum, F.lit(1)),
        hotspot_events=(F.sum, F.col("events")),
    )
    return totals.select(
        *GRID_CELL,
        "events",
        F.col("corner.cell_y").alias("hotspot_y"),
        F.col("corner.cell_x").alias("hotspot_x"),
        "hotspot_cells",
        "hotspot_events",
    )


def area_footprints(events: DataFrame) -> DataFrame:
    """Compute the spherical centroid of each `area` and the distance to its farthest event.

    The centroid is the direction of the events' mean unit vector, which handles areas that cross
    the antimeridian. Centroid and radius are null if the vectors cancel out.
    """
    vectors = events.filter(
        F.col("area").isNotNull() & geo.has_valid_location()
    ).select(
        "area",
        "net",
        "code",
        *geo.to_cartesian(geo.latitude(), geo.longitude(), radius=1.0),
    )
    sums = {f"sum_{axis}": (F.sum, F.col(axis)) for axis in XYZ}
    sum_norm = norm([F.col(name) for name in sums])
    chord_to_centre = norm(
        [F.col(axis) - F.try_divide(f"sum_{axis}", sum_norm) for axis in XYZ]
    )
    areas = (
        with_group_aggregates(
            materialize(vectors), ["area"], spread_by=["net", "code"], **sums
        )
        .groupBy("area")
        .agg(
            F.count("*").alias("events"),
            *[F.first(name).alias(name) for name in sums],
            geo.chord_to_arc_km(F.max(chord_to_centre) * geo.EARTH_RADIUS_KM).alias(
                "radius"
            ),
        )
    )
    has_centre = sum_norm / F.col("events") >= _MIN_MEAN_NORM
    latitude, longitude = geo.to_lat_lon(*[F.col(name) for name in sums])
    return areas.select(
        "area",
        "events",
        F.when(has_centre, latitude).alias("centre_lat"),
        F.when(has_centre, longitude).alias("centre_lon"),
        F.when(has_centre, F.round("radius").cast("int")).alias("radius_km"),
    )
