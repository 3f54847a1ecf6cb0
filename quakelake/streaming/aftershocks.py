"""Streaming detection of mainshock-aftershock pairs.

Either event may arrive first, with unbounded delay, so every observation must be retained. State
is stored in tables clustered by grid cell because a stream-stream join would need a state store
lookup for every candidate pair. Each micro-batch reads only the cells it overlaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from quakelake.algorithms import cells
from quakelake.algorithms.cells import Grid, lag
from quakelake.algorithms.groups import salted_join
from quakelake.functions import geo
from quakelake.functions.events import STRONG_MAG
from quakelake.functions.geo import XYZ
from quakelake.functions.times import SECONDS_PER_DAY
from quakelake.schema import COORDINATES, build_struct
from quakelake.scratch import materialize
from quakelake.sources.keyed_table import KeyedTable
from quakelake.streaming.runner import StreamingResult, StreamRunner

AFTERSHOCK_WINDOW_MS = SECONDS_PER_DAY * 1000
AFTERSHOCK_RADIUS_KM = 50.0

_PAIR_SCHEMA = build_struct(main_id=StringType(), follower_id=StringType())
_GRID = Grid(t=AFTERSHOCK_WINDOW_MS, **dict.fromkeys(XYZ, 4 * AFTERSHOCK_RADIUS_KM))


def detect_aftershocks(features: DataFrame, runner: StreamRunner) -> StreamingResult:
    """Append each mainshock-aftershock pair to `pairs` exactly once, after both events arrive."""

    def open_cell_table(name: str, template_df: DataFrame) -> KeyedTable:
        return runner.table(name, template_df.schema, template_df.columns, ["cell"])

    observations = _extract_observations(features)
    mainshock_table = open_cell_table("mains", _mainshock_candidates(observations))
    aftershock_table = open_cell_table(
        "followers", _aftershock_candidates(observations)
    )
    emitted_table = runner.table(
        "emitted", build_struct(_PAIR_SCHEMA, batch_id=LongType()), _PAIR_SCHEMA.names
    )
    pair_log = runner.log("pairs", _PAIR_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df = materialize(batch_df.distinct())
        new_mainshocks = _mainshock_candidates(distinct_df)
        new_aftershocks = _aftershock_candidates(distinct_df)
        pairs = _join_aftershocks(
            new_mainshocks,
            new_aftershocks.unionByName(aftershock_table.lookup(new_mainshocks)),
        )
        if mainshock_table.exists():
            pairs = pairs.union(
                _join_aftershocks(
                    mainshock_table.lookup(new_aftershocks), new_aftershocks
                )
            )
        pairs = materialize(pairs.distinct())
        emitted_pairs = emitted_table.lookup(pairs).filter(F.col("batch_id") < batch_id)
        new_pairs = pairs.join(emitted_pairs, _PAIR_SCHEMA.names, "left_anti")
        pair_log.write(new_pairs, batch_id)
        emitted_table.merge(
            new_pairs.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        mainshock_table.merge(new_mainshocks)
        aftershock_table.merge(new_aftershocks)

    return StreamingResult(
        runner.for_each_batch(observations, process_batch), pair_log.read
    )


def _extract_observations(features: DataFrame) -> DataFrame:
    """Select the `id`, `strong` flag, time `t` and Cartesian position of each valid feature."""
    longitude, latitude = (F.get("geometry.coordinates", index) for index in (0, 1))
    return features.filter(
        F.col("properties.time").isNotNull()
        & (F.array_size("geometry.coordinates") >= len(COORDINATES))
        & geo.has_valid_coordinates(latitude, longitude)
    ).select(
        "id",
        (F.col("properties.mag") > STRONG_MAG).alias("strong"),
        F.col("properties.time").alias("t"),
        *geo.to_cartesian(latitude, longitude),
    )


def _mainshock_candidates(observations: DataFrame) -> DataFrame:
    """Replicate each strong observation to every `cell` that could contain an aftershock."""
    time_range = (F.col("probe_t") + 1, F.col("probe_t") + AFTERSHOCK_WINDOW_MS)
    probes = observations.filter("strong").select(
        *cells.alias_as_probe("id", "t", *XYZ)
    )
    return _GRID.with_cells_between(
        probes, cells.probe_ranges(AFTERSHOCK_RADIUS_KM) | {"t": time_range}
    )


def _aftershock_candidates(observations: DataFrame) -> DataFrame:
    return observations.drop("strong").distinct().withColumn("cell", _GRID.cell())


def _join_aftershocks(mainshocks: DataFrame, aftershocks: DataFrame) -> DataFrame:
    """Return the mainshock and aftershock IDs of pairs within the time window and radius."""
    return (
        salted_join(aftershocks, mainshocks, "cell")
        .filter(
            (lag("t") > 0)
            & (lag("t") <= AFTERSHOCK_WINDOW_MS)
            & (F.col("id") != F.col("probe_id"))
        )
        .filter(cells.distance_to_point() <= geo.arc_to_chord_km(AFTERSHOCK_RADIUS_KM))
        .select(F.col("probe_id").alias("main_id"), F.col("id").alias("follower_id"))
    )
