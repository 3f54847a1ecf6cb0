"""Cluster epicentres into geographic zones with spherical k-means.

Several initialisations are run on a coarse world grid, whose size does not depend on the catalog.
The best one is then refined by Lloyd's algorithm over all positions, which takes only a few passes.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import geo
from quakelake.functions.geo import XYZ
from quakelake.schema import EVENT_KEY

# Cubes with this side length divide the unit sphere into about 20,000 cells, roughly 200 km wide.
_SEED_CELL = 1 / 32
_STARTS = 8
_MAX_PASSES = 1_000

# Convergence tolerance: the maximum distance between a centre and the mean of its events.
_SETTLED_KM = 40.0


def get_epicentre_vectors(events: DataFrame) -> DataFrame:
    """Return the key and unit vector of every event with a valid location."""
    lat, lon = geo.latitude(), geo.longitude()
    # Normalise longitude so each location has one vector: it is arbitrary at a pole, and 180 = -180.
    lon = F.when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon)
    return events.where(geo.has_valid_location()).select(
        *EVENT_KEY, *geo.to_cartesian(lat, lon, radius=1.0)
    )


def fit_zones(vectors: DataFrame, n_zones: int = 32, seed: int = 0) -> DataFrame:
    """Fit one centre (`zone`, `x`, `y`, `z`) per zone, or per distinct position if there are fewer.

    `vectors` is scanned once per pass, so materialize it first. Raises if the centres do not
    converge.
    """
    _, cell_sums = _sum_vectors(
        vectors, *[F.floor(F.col(axis) / _SEED_CELL) for axis in XYZ]
    )
    if (
        len(cell_sums) <= n_zones
        and len(positions := _collect_distinct_positions(vectors, n_zones + 1))
        <= n_zones
    ):
        centres = positions
    else:
        initial_centres = _init_centres(cell_sums, n_zones, np.random.default_rng(seed))
        centres = _refine_centres(vectors, initial_centres, n_zones)
    columns = {"zone": np.arange(len(centres), dtype=np.int32)} | dict(
        zip(XYZ, centres.T)
    )
    return vectors.sparkSession.createDataFrame(pa.table(columns))


def assign_zones(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each event to the nearest `zone`, with that zone's `centre_lat` and `centre_lon`."""
    points = np.array(
        [row[1:] for row in sorted(centres.select("zone", *XYZ).collect())]
    )
    centres_sql = ", ".join(
        f"array({x!r}D, {y!r}D, {z!r}D)" for x, y, z in points.tolist()
    )
    centre = F.get(F.expr(f"array({centres_sql})").cast("array<array<double>>"), "zone")
    lat, lon = geo.to_lat_lon(centre[0], centre[1], centre[2])
    return _with_nearest_centre(vectors, points).select(
        *EVENT_KEY, "zone", lat.alias("centre_lat"), lon.alias("centre_lon")
    )


def _refine_centres(
    vectors: DataFrame, centres: np.ndarray, n_zones: int
) -> np.ndarray:
    """Run Lloyd's algorithm, reseeding missing or empty zones at the farthest positions."""
    for _ in range(_MAX_PASSES):
        if n_missing := n_zones - len(centres):
            distances = _with_nearest_centre(vectors.select(*XYZ).distinct(), centres)
            farthest = (
                distances.orderBy(F.desc("distance"), *XYZ).select(*XYZ).take(n_missing)
            )
            centres = np.vstack([centres, *farthest])
        non_empty, sums = _sum_vectors(
            _with_nearest_centre(vectors, centres), F.col("zone")
        )
        means = _normalise(sums)
        shift_km = (
            np.linalg.norm(means - centres[non_empty], axis=1).max()
            * geo.EARTH_RADIUS_KM
        )
        if len(non_empty) == n_zones and shift_km <= _SETTLED_KM:
            return centres
        centres = means
    raise RuntimeError(f"The zones had not settled after {_MAX_PASSES} passes")


def _with_nearest_centre(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index `zone` of the nearest centre and the squared Euclidean `distance` to it."""

    # Use a UDF: a column expression for 32 distances generates a method too large for the JVM
    # to compile.
    @F.pandas_udf("zone int, distance double")
    def find_nearest(positions: pd.DataFrame) -> pd.DataFrame:
        sq_dist = ((positions.to_numpy()[:, None] - centres) ** 2).sum(axis=2)
        return pd.DataFrame(
            {"zone": sq_dist.argmin(axis=1), "distance": sq_dist.min(axis=1)}
        )

    assigned = vectors.withColumn("nearest", find_nearest(F.struct(*XYZ)))
    return assigned.select(*vectors.columns, "nearest.*")


def _sum_vectors(vectors: DataFrame, *keys: Column) -> tuple[list, np.ndarray]:
    """Return the first key and the vector sum of each group, sorted by key.

    Results are collected to the driver, so the number of groups must be small.
    """
    rows = sorted(vectors.groupBy(*keys).agg(*[F.sum(axis) for axis in XYZ]).collect())
    sums = np.array([row[len(keys) :] for row in rows]).reshape(-1, len(XYZ))
    return [row[0] for row in rows], sums


def _collect_distinct_positions(vectors: DataFrame, limit: int) -> np.ndarray:
    return np.array(sorted(vectors.select(*XYZ).distinct().take(limit))).reshape(
        -1, len(XYZ)
    )


def _init_centres(
    cell_sums: np.ndarray, n_zones: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centres from several k-means++ runs on the vector sums of the grid cells."""
    points = _normalise(cell_sums)
    weights = np.linalg.norm(cell_sums, axis=1)
    if len(points) <= n_zones:
        return points

    def run_kmeans() -> np.ndarray:
        seeds, sq_dist = [], np.full(len(points), 4.0)
        for _ in range(n_zones):
            seeds.append(rng.choice(points, p=weights * sq_dist / (weights @ sq_dist)))
            sq_dist = np.minimum(sq_dist, ((points - seeds[-1]) ** 2).sum(axis=1))
        centres, labels = np.array(seeds), None
        for _ in range(_MAX_PASSES):
            previous_labels, labels = labels, (points @ centres.T).argmax(axis=1)
            if np.array_equal(labels, previous_labels):
                break
            totals = np.stack(
                [np.bincount(labels, component) for component in cell_sums.T], axis=1
            )
            centres = _normalise(totals[np.unique(labels)])
        return centres

    def total_similarity(centres: np.ndarray) -> float:
        return (cell_sums @ centres.T).max(axis=1).sum()

    return max((run_kmeans() for _ in range(_STARTS)), key=total_similarity)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
