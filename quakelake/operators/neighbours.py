"""Spatial and temporal neighbour queries. The input has one flattened row per event.

All results are exact. The queries use `algorithms.cells`, which handles dense swarms through
per-cell aggregates instead of pairwise event comparisons.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from quakelake.algorithms import cells
from quakelake.algorithms.cells import SearchConfig, Grid, lag
from quakelake.algorithms.groups import BLOCK_ROWS, cogroup_in_blocks
from quakelake.functions import geo
from quakelake.functions.events import (
    MAG_RANGE,
    STRONG_MAG,
    is_earthquake,
    list_entries,
    mag_bin,
)
from quakelake.functions.geo import XYZ
from quakelake.functions.times import SECONDS_PER_DAY, SECONDS_PER_WEEK, text_seconds
from quakelake.schema import EVENT_KEY, build_struct
from quakelake.scratch import (
    materialize_lookup_table,
    materialize,
    materialize_partitioned,
)

SPACE_TIME = (*XYZ, "t")

# Declustering excludes earthquakes below this magnitude, which few networks record completely.
DECLUSTER_FROM_MAG = 3

# Distances that differ by less than this tolerance are treated as equal.
_TIE_KM = 1e-9

# Counting points is cheap, so cells can stay large. Selecting the best point is more expensive.
_COUNTING = SearchConfig(cell_points=1_024, comparisons=50_000_000)
_CHOOSING = SearchConfig(cell_points=32, comparisons=1_000_000)
# A sweep prunes most pairs and never materializes them as rows, so it needs the fewest cell splits.
_SWEEPING = SearchConfig(
    cell_points=BLOCK_ROWS, comparisons=10_000_000_000, broadcast_cells=100_000
)

# Number of pairs that a sweep tests per batch.
_STEP_PAIRS = 16_384
# Maximum number of main shocks (one per cell) to broadcast.
_BROADCAST_MAINS = 100_000
# A cell is dense if more than this many windows overlap it. Its top windows are the strongest,
# capped at this fraction of its window count or of the block size, whichever is smaller.
_BUSY_WINDOWS, _LEADING_SHARE = 2_048, 0.125


def to_space_time_points(events: DataFrame, *keep: Column | str) -> DataFrame:
    """Project events with a location and time to their key, `x`, `y`, `z` and epoch seconds `t`."""
    return events.filter(geo.has_valid_location() & F.col("time").isNotNull()).select(
        *EVENT_KEY,
        *geo.to_cartesian(geo.latitude(), geo.longitude()),
        text_seconds("time").alias("t"),
        *keep,
    )


def fill_areas(
    events: DataFrame, within_km: float = 100.0, effort: SearchConfig = _CHOOSING
) -> DataFrame:
    """Impute the missing `area` of each located event from the nearest event that has one.

    Both `filled_area` and `distance_km` are null if there is no such event within `within_km`.
    """
    location_cols = ["lat", "lon", *XYZ]
    located = events.filter(geo.has_valid_location()).select(
        *EVENT_KEY, "area", geo.latitude().alias("lat"), geo.longitude().alias("lon")
    )
    located = materialize_partitioned(
        located.withColumn("named", F.col("area").isNotNull()), "named"
    )
    located = located.select("*", *geo.to_cartesian(F.col("lat"), F.col("lon")))
    missing_area = located.filter(~F.col("named")).select(
        *EVENT_KEY, *cells.alias_as_probe(*location_cols)
    )
    radius = geo.arc_to_chord_km(within_km) + _TIE_KM
    grid = Grid(**dict.fromkeys(XYZ, radius))
    known_areas = (
        located.filter("named").groupBy(*location_cols).agg(F.min("area").alias("area"))
    )
    probes = missing_area.drop(*EVENT_KEY).distinct().withColumn("reach", F.lit(radius))

    def prune_cells(pairs: DataFrame) -> DataFrame:
        # No cell is empty, so the nearest event is no farther than any cell's farthest corner.
        # Each window partition holds only the few remaining candidate cells for one location.
        probe_window = Window.partitionBy("probe_lat", "probe_lon")
        upper_bound = (
            F.min(cells.max_distance_to_box()).over(probe_window) + 2 * _TIE_KM
        )
        in_radius = cells.min_distance_to_box() <= F.col("reach")
        narrowed = pairs.filter(in_radius).withColumn(
            "reach", F.least("reach", upper_bound)
        )
        return narrowed.filter(in_radius).withColumn("whole", F.lit(False))

    search_result = cells.search(
        grid.with_cells_between(probes, cells.probe_ranges(radius)),
        materialize(known_areas.withColumn("cell", grid.cell())),
        XYZ,
        prune_cells,
        effort,
        mostly_cut=True,
    )
    distance = geo.distance_km(
        F.col("probe_lat"), F.col("probe_lon"), F.col("lat"), F.col("lon")
    )
    sort_key = F.struct(F.floor(F.col("km") / _TIE_KM + 0.5), "area", "km")
    nearest = (
        search_result.candidates()
        .filter(cells.distance_to_point() <= F.col("reach"))
        .withColumn("km", distance)
        .groupBy("probe_lat", "probe_lon")
        .agg(F.min(sort_key).alias("nearest"))
        .filter(F.col("nearest.km") <= within_km)
    )
    return missing_area.join(nearest, ["probe_lat", "probe_lon"], "left").select(
        *EVENT_KEY,
        F.col("nearest.area").alias("filled_area"),
        F.round("nearest.km", 3).alias("distance_km"),
    )


def cross_network_pairs(
    events: DataFrame,
    within_s: int = 16,
    within_km: float = 100.0,
    effort: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find pairs of events from different networks that are close enough to be the same shock.

    `linked` indicates whether their `ids` lists already overlap.
    """
    radius = geo.arc_to_chord_km(within_km)
    # Cells are much larger than the search range, so most events only probe a few of them.
    grid = Grid(t=4 * max(within_s, 1), **dict.fromkeys(XYZ, 8 * radius))
    located = to_space_time_points(events, list_entries("ids").alias("ids"))
    points = materialize(
        located.withColumns({"cell": grid.cell("net"), "block": grid.cell()})
    )
    # Cells are keyed by network, so events from the same network are never compared.
    probes = (
        grid.with_cells_between(
            points.select(*cells.alias_as_probe(*located.columns)),
            cells.probe_ranges(radius) | cells.probe_ranges(within_s, ["t"]),
        )
        .withColumnRenamed("cell", "block")
        .join(points.select("block", "cell", "net").distinct(), "block")
        .filter(F.col("probe_net") < F.col("net"))
        .drop("block", "net")
    )

    def prune_cells(pairs: DataFrame) -> DataFrame:
        min_lag, max_lag = lag("t_lo"), lag("t_hi")
        may_match = (
            (max_lag >= -within_s)
            & (min_lag <= within_s)
            & (cells.min_distance_to_box() <= radius)
        )
        all_match = (
            (min_lag >= -within_s)
            & (max_lag <= within_s)
            & (cells.max_distance_to_box() <= radius)
        )
        return pairs.filter(may_match).withColumn("whole", all_match)

    return (
        cells.search(probes, points.drop("block"), SPACE_TIME, prune_cells, effort)
        .candidates(including_whole=True)
        .filter((F.abs(lag("t")) <= within_s) & (cells.distance_to_point() <= radius))
        .select(
            F.col("probe_net").alias("net_a"),
            F.col("probe_code").alias("code_a"),
            F.col("net").alias("net_b"),
            F.col("code").alias("code_b"),
            F.abs(lag("t")).cast("int").alias("seconds_apart"),
            F.round(geo.chord_to_arc_km(cells.distance_to_point()), 3).alias(
                "distance_km"
            ),
            F.arrays_overlap("probe_ids", "ids").alias("linked"),
        )
    )


def aftershock_counts(
    events: DataFrame,
    within_s: int = SECONDS_PER_WEEK,
    within_km: float = 50.0,
    effort: SearchConfig = _COUNTING,
) -> DataFrame:
    """Count the foreshocks and aftershocks (smaller nearby events) of each strong event.

    Also returns the largest aftershock magnitude and the seconds until the first aftershock.
    """
    radius = geo.arc_to_chord_km(within_km)
    grid = Grid(t=within_s, **dict.fromkeys(XYZ, 2 * radius))
    is_strong = F.col("mag") > STRONG_MAG
    # Strong events go in separate cells. All others are smaller than any probe, so they share
    # one `size` and their cells are never split by magnitude.
    size = F.greatest(F.col("mag").cast("double"), F.lit(STRONG_MAG)).alias("size")
    points_with_mag = to_space_time_points(
        events.filter(F.col("mag").isNotNull()), "mag", size
    )
    points = materialize(points_with_mag.withColumn("cell", grid.cell(is_strong)))
    main_shocks = points.filter(is_strong).select(
        *cells.alias_as_probe(*EVENT_KEY, "mag", *SPACE_TIME)
    )
    probes = grid.with_cells_between(
        main_shocks.withColumn("among_strong", F.explode(F.lit([False, True]))),
        cells.probe_ranges(radius) | cells.probe_ranges(within_s, ["t"]),
        "among_strong",
    )

    def prune_cells(pairs: DataFrame) -> DataFrame:
        min_lag, max_lag = lag("t_lo"), lag("t_hi")
        overlaps = (
            (max_lag >= -within_s)
            & (min_lag <= within_s)
            & ((min_lag != 0) | (max_lag != 0))
        )
        all_before_or_after = ((min_lag > 0) & (max_lag <= within_s)) | (
            (min_lag >= -within_s) & (max_lag < 0)
        )
        may_match = (F.col("size_lo") < F.col("probe_mag")) & (
            cells.min_distance_to_box() <= radius
        )
        all_match = (F.col("size_hi") < F.col("probe_mag")) & (
            cells.max_distance_to_box() <= radius
        )
        flags = {"whole": all_before_or_after & all_match, "by_time": all_match}
        return pairs.filter(overlaps & may_match).withColumns(flags)

    max_mag = F.max("mag").alias("top_mag")
    search_result = cells.search(
        probes, points, (*SPACE_TIME, "size"), prune_cells, effort, [max_mag]
    )
    point_matches = search_result.candidates().filter(
        (F.abs(lag("t")) <= within_s)
        & (F.col("mag") < F.col("probe_mag"))
        & (cells.distance_to_point() <= radius)
    )
    main_shock_cols = [
        F.col(f"probe_{name}").alias(name) for name in (*EVENT_KEY, "mag")
    ]
    # The last union adds zero-count rows to retain strong events that have no neighbours.
    neighbours = (
        search_result.whole()
        .select(*main_shock_cols, "points", lag("t_lo").alias("lag"), "top_mag")
        .union(point_matches.select(*main_shock_cols, F.lit(1), lag("t"), "mag"))
        .union(main_shocks.select(*main_shock_cols, F.lit(0), F.lit(0), F.lit(None)))
    )
    is_after = F.col("lag") > 0
    is_before = F.col("lag") < 0
    return neighbours.groupBy(*EVENT_KEY, "mag").agg(
        F.sum(F.when(is_after, F.col("points")).otherwise(0)).alias("aftershocks"),
        F.sum(F.when(is_before, F.col("points")).otherwise(0)).alias("foreshocks"),
        F.max(F.when(is_after, F.col("top_mag"))).alias("largest_aftershock"),
        F.min(F.when(is_after, F.col("lag"))).alias("first_after_s"),
    )


def window_km(mag: Column) -> Column:
    """Return the aftershock window radius in km, following Gardner and Knopoff (1974)."""
    return F.pow(F.lit(10.0), mag * 0.1238 + 0.983)


def window_days(mag: Column) -> Column:
    """Return the aftershock window duration in days, following Gardner and Knopoff (1974)."""
    exponent = F.when(mag >= 6.5, mag * 0.032 + 2.7389).otherwise(mag * 0.5409 - 0.547)
    return F.pow(F.lit(10.0), exponent)


def decluster(
    events: DataFrame, *keep: str, effort: SearchConfig = _SWEEPING
) -> DataFrame:
    """Flag each earthquake as `independent` or assign it the main shock whose window covers it.

    An earthquake covers all smaller ones in its aftershock window. If several qualify, the main
    shock is the strongest, then the earliest. The `keep` columns are passed through.
    """
    eligible = events.filter(
        is_earthquake() & F.col("mag").between(DECLUSTER_FROM_MAG, MAG_RANGE[1])
    )
    # Cells are much larger than most windows, so each main shock is replicated to only a few.
    grid = Grid(t=256 * SECONDS_PER_DAY, **dict.fromkeys(XYZ, 512.0))
    size = F.col("mag").cast("double").alias("size")
    points = materialize(
        to_space_time_points(eligible, size, *keep).withColumn("cell", grid.cell())
    )
    first_pass = _sweep_top_windows(points.drop(*keep), grid)
    windows = _explode_windows_to_cells(first_pass.filter(~F.col("nested")), grid)
    unassigned = first_pass.filter(F.col("main").isNull()).drop("main", "nested")
    radius, duration = F.col("reach"), F.col("lasts")

    def prune_cells(pairs: DataFrame) -> DataFrame:
        min_lag, max_lag = lag("t_lo"), lag("t_hi")
        overlaps = (
            (max_lag >= 0)
            & (min_lag <= duration)
            & (cells.min_distance_to_box() <= radius)
        )
        all_in_radius = cells.max_distance_to_box() <= radius
        contains_cell = (min_lag >= 0) & (max_lag <= duration) & all_in_radius
        candidates = pairs.filter(
            overlaps & (F.col("least_size") < F.col("probe_size"))
        )
        # A window containing a cell covers every event in it that a lower-ranked window could.
        best_per_cell = (
            candidates.filter(contains_cell)
            .groupBy("cell")
            .agg(F.min("main").alias("best"))
        )
        flagged = candidates.withColumns(
            {"whole": contains_cell, "by_time": all_in_radius}
        )
        joined = flagged.join(
            materialize_lookup_table(best_per_cell, _BROADCAST_MAINS), "cell", "left"
        )
        return joined.filter(
            F.col("best").isNull() | (F.col("main") <= F.col("best"))
        ).drop("best")

    min_size = F.min("size").alias("least_size")
    search_result = cells.search(
        windows, unassigned, SPACE_TIME, prune_cells, effort, [min_size]
    )
    assignments = (
        _sweep_windows(search_result.cells, search_result.members)
        .unionByName(first_pass.drop("nested"))
        .filter(F.col("main").isNotNull())
        .groupBy(*EVENT_KEY)
        .agg(F.min("main").alias("main"))
    )
    return points.join(assignments, list(EVENT_KEY), "left").select(
        *EVENT_KEY,
        F.col("main").isNull().alias("independent"),
        F.col("main.net").alias("main_net"),
        F.col("main.code").alias("main_code"),
        *keep,
    )


def _window_columns() -> list[Column]:
    """Return the aftershock window's chord radius (`reach`) and duration in seconds (`lasts`)."""
    return [
        geo.arc_to_chord_km(window_km(F.col("size"))).alias("reach"),
        (window_days(F.col("size")) * SECONDS_PER_DAY).alias("lasts"),
    ]


def _explode_windows_to_cells(quakes: DataFrame, grid: Grid) -> DataFrame:
    """Explode each earthquake to one candidate `main` shock row per cell its window may overlap."""
    rank_key = F.struct((-F.col("size")).alias("weakness"), "t", *EVENT_KEY).alias(
        "main"
    )
    main_shocks = quakes.select(
        *cells.alias_as_probe("size", *SPACE_TIME), rank_key, *_window_columns()
    )
    time_range = (F.col("probe_t"), F.col("probe_t") + F.col("lasts"))
    return grid.with_cells_between(
        main_shocks, cells.probe_ranges(F.col("reach")) | {"t": time_range}
    )


def _sweep_top_windows(quakes: DataFrame, grid: Grid) -> DataFrame:
    """Add `main` and `nested` to all earthquakes using only the top windows of each dense cell.

    These outrank the cell's other windows, so an assigned `main` shock is final; null means
    unresolved. An earthquake is `nested` if a top window contains its entire window, in which case
    it cannot be a main shock. The denser the catalog, the more of it this pass resolves.
    """
    windows = _explode_windows_to_cells(quakes, grid)
    by_cell = Window.partitionBy("cell")
    total = F.col("total")
    cumulative_count = F.col("as_strong")
    dense_cells = materialize_lookup_table(
        windows.select("cell", F.col("probe_size").alias("mag"))
        .groupBy("cell", mag_bin())
        .agg(F.count("*").alias("windows"), F.min("mag").alias("leading_size"))
        .withColumn("total", F.sum("windows").over(by_cell))
        .withColumn(
            "as_strong", F.sum("windows").over(by_cell.orderBy(F.desc("leading_size")))
        )
        .filter(total > _BUSY_WINDOWS)
        .filter(cumulative_count <= F.least(total, F.lit(BLOCK_ROWS)) * _LEADING_SHARE)
        .groupBy("cell")
        .agg(F.min("leading_size").alias("leading_size"))
    )
    null_main = F.lit(None).cast(windows.schema["main"].dataType)
    unassigned = quakes.withColumns({"main": null_main, "nested": F.lit(False)})
    if dense_cells.isEmpty():
        return unassigned
    top_windows = windows.join(dense_cells, "cell").filter(
        F.col("probe_size") >= F.col("leading_size")
    )
    assignments = materialize(_sweep_windows(top_windows, quakes, find_nested=True))
    return assignments.unionByName(unassigned.join(dense_cells, "cell", "left_anti"))


def _sweep_windows(
    windows: DataFrame, members: DataFrame, find_nested: bool = False
) -> DataFrame:
    """Assign each earthquake its highest-ranked `main` shock, if any, within each block of a cell.

    Main shocks are tested in rank order. An earthquake is resolved once it is covered or no
    stronger shock remains. The rest are split in half, and each half is tested only against the
    windows that overlap it, which prunes most pairs in a dense cell.
    With `find_nested`, `nested` indicates whether a main shock covers the earthquake's whole window.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def take(columns, indices):
        return {name: values[indices] for name, values in columns.items()}

    def covers(main_shock, quake):
        delta = {name: quake[name] - main_shock[f"probe_{name}"] for name in dimensions}
        in_radius = (
            np.sqrt(sum(delta[axis] ** 2 for axis in XYZ)) + quake["reach"]
            <= main_shock["reach"]
        )
        in_time_range = (delta["t"] >= 0) & (
            delta["t"] + quake["lasts"] <= main_shock["lasts"]
        )
        return (delta["size"] < 0) & in_radius & in_time_range

    def may_cover(main_shock, quake):
        best_case = {name: values.min() for name, values in quake.items()}
        for axis in SPACE_TIME:
            best_case[axis] = main_shock[f"probe_{axis}"].clip(
                best_case[axis], quake[axis].max()
            )
        return covers(main_shock, best_case)

    def find_first_covering(main_shocks, quakes, pending_idx):
        best_idx = np.full(len(quakes["t"]), -1)
        stack = [(np.arange(len(main_shocks["reach"])), pending_idx)]
        while stack:
            candidate_idx, pending_idx = stack.pop()
            if not len(pending_idx):
                continue
            pending = take(quakes, pending_idx)
            candidate_idx = candidate_idx[
                may_cover(take(main_shocks, candidate_idx), pending)
            ]
            if not len(candidate_idx):
                continue
            batch_idx, remaining_idx = np.split(
                candidate_idx, [_STEP_PAIRS // len(pending_idx) + 1]
            )
            hits = covers(take(main_shocks, batch_idx[:, None]), pending)
            is_covered = hits.any(axis=0)
            best_idx[pending_idx[is_covered]] = batch_idx[
                hits[:, is_covered].argmax(axis=0)
            ]
            if len(remaining_idx):
                is_unresolved = ~is_covered & (
                    pending["size"] < main_shocks["probe_size"][remaining_idx[0]]
                )
                # Compare days with km: most windows last about as many days as they are km wide.
                split_values = max(
                    *[pending[axis] for axis in XYZ],
                    pending["t"] / SECONDS_PER_DAY,
                    key=np.ptp,
                )
                halves = np.array_split(
                    pending_idx[is_unresolved][split_values[is_unresolved].argsort()], 2
                )
                stack += [(remaining_idx, half) for half in halves]
        return best_idx

    def assign_main_shocks(main_shocks, quakes):
        ranks = pa.Table.from_struct_array(main_shocks["main"])
        sort_keys = [(name, "ascending") for name in ranks.column_names]
        main_shocks = main_shocks.take(
            pc.sort_indices(ranks, sort_keys, null_placement="at_start")
        )
        main_arrays = {
            name: main_shocks[name].to_numpy()
            for name in (*probe_cols, "reach", "lasts")
        }
        quake_arrays = {name: quakes[name].to_numpy() for name in dimensions}
        quake_arrays["reach"] = quake_arrays["lasts"] = np.zeros(len(quakes))
        best_idx = find_first_covering(
            main_arrays, quake_arrays, np.arange(len(quakes))
        )
        assigned_main = main_shocks["main"].take(pa.array(best_idx, mask=best_idx < 0))
        assignments = quakes.select(member_cols).append_column("main", assigned_main)
        if not find_nested:
            return assignments
        # Pad each window slightly so that rounding errors never mark it as nested.
        quake_arrays["reach"] = quakes["reach"].to_numpy() + _TIE_KM
        quake_arrays["lasts"] = quakes["lasts"].to_numpy() + 1
        enclosing_idx = find_first_covering(
            main_arrays, quake_arrays, np.flatnonzero(best_idx >= 0)
        )
        return assignments.append_column("nested", pa.array(enclosing_idx >= 0))

    dimensions = ("size", *SPACE_TIME)
    member_cols = ["cell", *EVENT_KEY, *dimensions]
    probe_cols = [f"probe_{name}" for name in dimensions]
    windows = windows.select("cell", "main", "reach", "lasts", *probe_cols)
    members = members.select(*member_cols)
    schema = build_struct(members.schema, main=windows.schema["main"].dataType)
    if find_nested:
        members = members.select("*", *_window_columns())
        schema = build_struct(schema, nested=BooleanType())
    return cogroup_in_blocks(windows, members, "cell").applyInArrow(
        assign_main_shocks, schema
    )
