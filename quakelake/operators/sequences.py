"""Spatiotemporal clustering of events into sequences and swarms.

Enumerating all linked pairs would be quadratic within a swarm. Events are instead bucketed into
*cliques*, grid cells small enough that all their events are linked, so one edge per pair of cliques
is sufficient. This is the grid method for exact single-linkage clustering (Gan and Tao, 2015).
"""

import math
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms import cells
from quakelake.algorithms.cells import SearchConfig, Grid, lag
from quakelake.algorithms.graphs import connected_components, with_component
from quakelake.algorithms.groups import with_group_aggregates
from quakelake.functions import geo
from quakelake.functions.geo import XYZ
from quakelake.functions.times import SECONDS_PER_HOUR
from quakelake.operators.neighbours import SPACE_TIME, to_space_time_points
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize, materialize_measured

_ENDS = ("first", "last")


def find_sequences(
    events: DataFrame,
    within_s: int = 6 * SECONDS_PER_HOUR,
    within_km: float = 10.0,
    effort: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Label each event with its sequence's first event, size and duration.

    Events without a location or time are excluded.
    """
    radius = geo.arc_to_chord_km(within_km)
    # Size the cells so that a clique's diagonal is just under the search radius.
    grid = Grid(t=within_s, **dict.fromkeys(XYZ, 0.999 * radius / math.sqrt(3)))
    points = materialize(to_space_time_points(events).withColumn("cell", grid.cell()))
    event = F.struct("t", *EVENT_KEY, *XYZ)
    # Give each clique a numeric ID, which is a cheaper join key than its cell key.
    cliques = materialize(
        points.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            *cells.bounding_box(SPACE_TIME),
        )
        .withColumn("clique", F.monotonically_increasing_id())
    )

    # Comparing the cliques' first and last events finds nearly all edges. The remaining events
    # are only compared for neighbouring cliques that are still in different components.
    neighbours = materialize(_find_neighbouring_cliques(cliques, within_s, radius))
    components = connected_components(neighbours.filter("linked"))
    labelled = with_component(cliques, "clique", components, "sequence")
    unresolved_pairs = neighbours.filter(~F.col("linked"))
    for side in ("a", "b"):
        unresolved_pairs = with_component(
            unresolved_pairs, side, components, f"group_{side}"
        )
    unresolved_pairs, metrics = materialize_measured(
        unresolved_pairs.filter(F.col("group_a") != F.col("group_b")),
        pairs=F.count("*"),
    )
    if metrics["pairs"]:
        edges = _find_group_links(
            unresolved_pairs, points, cliques, within_s, radius, effort
        )
        labelled = with_component(
            labelled, "sequence", connected_components(edges), "sequence"
        )

    sequences = with_group_aggregates(
        labelled.select(
            "cell", "sequence", "size", "first", F.col("last.t").alias("until")
        ),
        ["sequence"],
        spread_by=["cell"],
        start=(F.min, F.col("first")),
        end=(F.max, F.col("until")),
        events=(F.sum, F.col("size")),
    ).select(
        "cell",
        F.col("start.net").alias("first_net"),
        F.col("start.code").alias("first_code"),
        "events",
        (F.col("end") - F.col("start.t")).alias("duration_s"),
    )
    return points.select(*EVENT_KEY, "cell").join(sequences, "cell").drop("cell")


def _find_neighbouring_cliques(
    cliques: DataFrame, within_s: int, radius: float
) -> DataFrame:
    """Find candidate clique pairs (`a`, `b`), marked `linked` if their first or last events link.

    The join key is a cell of a coarser grid, which holds a bounded number of cliques.
    """
    coarse_grid = Grid(t=4 * within_s, **dict.fromkeys(XYZ, 8 * radius))
    corners = {axis: F.col(f"{axis}_lo") for axis in SPACE_TIME}
    endpoint_cols = [
        F.col(f"{end}.{axis}").alias(f"{axis}_{end}")
        for end in _ENDS
        for axis in SPACE_TIME
    ]
    bbox_cols = [f"{axis}_{bound}" for axis in SPACE_TIME for bound in ("lo", "hi")]
    summaries = cliques.select("clique", "size", *endpoint_cols, *bbox_cols)
    indexed = summaries.withColumns(corners).withColumn("cell", coarse_grid.cell())
    # Cliques are narrower than the limit, so the corners of neighbours are within twice the limit.
    limits = {"t": within_s, **dict.fromkeys(XYZ, radius)}
    search_ranges = {
        axis: (F.col(f"probe_{axis}_lo") - 2 * limit, F.col(f"probe_{axis}_hi") + limit)
        for axis, limit in limits.items()
    }
    probes = coarse_grid.with_cells_between(
        summaries.select(cells.alias_as_probe(*summaries.columns)), search_ranges
    )

    def is_within_range(distances: dict[str, Column]) -> Column:
        return (distances["t"] <= within_s) & (
            cells.norm([distances[axis] for axis in XYZ]) <= radius
        )

    def bbox_distance(axis: str) -> Column:
        gap_below = F.col(f"probe_{axis}_lo") - F.col(f"{axis}_hi")
        return F.greatest(
            gap_below, F.col(f"{axis}_lo") - F.col(f"probe_{axis}_hi"), F.lit(0)
        )

    endpoints_linked = [
        is_within_range(
            {axis: F.expr(f"abs(probe_{axis}_{i} - {axis}_{j})") for axis in SPACE_TIME}
        )
        for i, j in product(_ENDS, repeat=2)
    ]
    has_more_events = F.greatest("probe_size", "size") > 2
    return (
        probes.join(indexed, "cell")
        .filter(is_within_range({axis: bbox_distance(axis) for axis in SPACE_TIME}))
        .filter(F.col("probe_clique") < F.col("clique"))
        .withColumn("linked", reduce(or_, endpoints_linked))
        .filter(F.col("linked") | has_more_events)
        .select(F.col("probe_clique").alias("a"), F.col("clique").alias("b"), "linked")
    )


def _find_group_links(
    unresolved_pairs: DataFrame,
    points: DataFrame,
    cliques: DataFrame,
    within_s: int,
    radius: float,
    search_config: SearchConfig,
) -> DataFrame:
    """Find edges (`a`, `b`) between components by comparing events in unresolved clique pairs."""
    group_cols = ["group_a", "group_b"]
    candidate_cliques = unresolved_pairs.select(
        F.explode(F.array("a", "b")).alias("clique")
    )
    candidate_cliques = cliques.select("clique", "cell").join(
        candidate_cliques, "clique", "left_semi"
    )
    members = materialize(
        points.select("cell", *SPACE_TIME).join(candidate_cliques, "cell")
    )
    probes = (
        members.select(F.col("clique").alias("a"), *cells.alias_as_probe(*SPACE_TIME))
        .join(
            unresolved_pairs.join(
                candidate_cliques.withColumnRenamed("clique", "b"), "b"
            ),
            "a",
        )
        .drop("a", "b", "linked")
    )

    def prune_pairs(pairs: DataFrame) -> DataFrame:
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
        candidates = pairs.filter(may_match).withColumn("whole", all_match)
        confirmed = candidates.filter("whole").dropDuplicates(group_cols)
        return candidates.join(confirmed, group_cols, "left_anti").unionByName(
            confirmed
        )

    result = cells.search(probes, members, SPACE_TIME, prune_pairs, search_config)
    linked = result.candidates().filter(
        (F.abs(lag("t")) <= within_s) & (cells.distance_to_point() <= radius)
    )
    return (
        result.whole()
        .select(*group_cols)
        .union(linked.select(*group_cols))
        .toDF("a", "b")
    )
