"""Adaptive grid search for points near each probe, avoiding all-pairs comparisons in dense regions.

Points are bucketed into grid cells, and each probe (query point) is joined to the summaries of the
cells in its search range: their bounding boxes and point counts. A summary is often enough for the
caller to prune a cell or accept it in full. Dense cells that remain unresolved are split and
evaluated again, so probes are compared with individual points only in small cells.

Probe coordinates are in the `probe_<axis>` columns, and a bounding box spans `<axis>_lo` to
`<axis>_hi`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import salted_join, repartition_by_keys
from quakelake.functions.geo import XYZ
from quakelake.scratch import (
    materialize_lookup_table,
    materialize,
    materialize_measured,
    materialize_partitioned,
    observe_metrics,
)

# Subdivisions of a dense cell: per axis, or along the time axis for a time-only split.
_PARTS = 4
_TIME_PARTS = 64


@dataclass(frozen=True)
class SearchConfig:
    """Cell splitting and broadcast thresholds. These affect search cost, never the result."""

    # Cells with at most this many points are scanned point by point instead of being split.
    cell_points: int = 64
    # Stop splitting once scanning all remaining dense cells takes at most this many comparisons.
    comparisons: int = 5_000_000
    # Broadcast the summaries of up to this many top-level cells to avoid shuffling the probes.
    broadcast_cells: int = 0


class Grid:
    """A regular grid defined by its cell width along each named axis."""

    def __init__(self, **widths: float):
        self._widths = widths

    def cell(self, *labels: Column | str) -> Column:
        """Return a point's cell key. Points with different labels get different keys."""
        indexes = [F.floor(F.col(axis) / width) for axis, width in self._widths.items()]
        return F.concat_ws(",", *indexes, *labels)

    def with_cells_between(
        self,
        probes: DataFrame,
        ranges: Mapping[str, tuple[Column, Column]],
        *labels: Column | str,
    ) -> DataFrame:
        """Explode each probe into one row per `cell` that overlaps its range on all axes."""
        index_cols = [f"_{axis}_index" for axis in self._widths]
        for index_col, (axis, width) in zip(index_cols, self._widths.items()):
            low, high = (F.floor(bound / width) for bound in ranges[axis])
            probes = probes.withColumn(index_col, F.explode(F.sequence(low, high)))
        return probes.withColumn("cell", F.concat_ws(",", *index_cols, *labels)).drop(
            *index_cols
        )


class SearchResult(NamedTuple):
    """Cells and points remaining after pruning. Each probe-point pair occurs in at most one cell."""

    # One row per probe and relevant cell, with the cell's summary and the `whole` flag.
    cells: DataFrame
    # The points in those cells. May also include points from other cells.
    members: DataFrame
    # Whether there are enough probe-point pairs to require a salted join.
    is_heavy: bool

    def whole(self) -> DataFrame:
        """Return the probe-cell pairs whose cell was accepted in full."""
        return self.cells.filter("whole")

    def candidates(self, *, including_whole: bool = False) -> DataFrame:
        """Return the candidate probe-point pairs that still need to be tested."""
        cells = self.cells if including_whole else self.cells.filter(~F.col("whole"))
        if self.is_heavy:
            return salted_join(cells, self.members, "cell", partner_count="points")
        return cells.join(self.members, "cell")


def search(
    probes: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    prune: Callable[[DataFrame], DataFrame],
    effort: SearchConfig,
    extra_aggs: Sequence[Column] = (),
    *,
    mostly_cut: bool = False,
) -> SearchResult:
    """Find candidate `points` for each probe by iteratively pruning and splitting cells.

    Both inputs need a `cell` column. `prune` receives probes joined to cell summaries: the `points`
    count, the bounding box over `axes`, and any `extra_aggs`. It drops irrelevant rows and sets
    `whole` where no refinement is needed. It may set `by_time` where only the `t` axis is
    unresolved. The `points` DataFrame is read several times, so materialize it first.

    Set `mostly_cut` if most points are in cells that will be split. Resolved pairs and points are
    then stored in separate partitions from unresolved ones, so no later step scans both.
    """
    cell_aggs = [F.count("*").alias("points"), *bounding_box(axes), *extra_aggs]
    bound_cols = [f"{axis}_{bound}" for axis in axes for bound in ("lo", "hi")]
    is_splittable = reduce(or_, [box_extent(axis) > 0 for axis in axes])
    needs_split = (
        ~F.col("whole") & (F.col("points") > effort.cell_points) & is_splittable
    )
    metric_exprs = {
        "work": F.coalesce(F.sum(F.when(needs_split, F.col("points"))), F.lit(0)),
        "meetings": F.coalesce(F.sum("points"), F.lit(0)),
        "whole": F.count_if("whole"),
    }

    # Initially, every cell has a single child.
    child_points = _assign_child_cells(points, F.lit(0))
    resolved = []
    members = []
    resolved_comparisons = 0
    while True:
        members.append(child_points.drop("parent"))
        cell_stats = child_points.groupBy("parent", "cell").agg(*cell_aggs)
        if resolved:
            # Each probe fans out to many child cells, so input size understates the join's cost.
            probes = repartition_by_keys(probes, *probes.columns)
            cell_stats = repartition_by_keys(cell_stats, "cell")
        elif effort.broadcast_cells:
            cell_stats = materialize_lookup_table(cell_stats, effort.broadcast_cells)
        pairs = (
            probes.withColumnRenamed("cell", "parent")
            .join(cell_stats, "parent")
            .drop("parent")
        )
        if mostly_cut:
            pairs, observation = observe_metrics(
                prune(pairs).withColumn("crowded", needs_split), **metric_exprs
            )
            pairs = materialize_partitioned(pairs, "crowded")
            metrics = observation.get
        else:
            pairs, metrics = materialize_measured(prune(pairs), **metric_exprs)
            pairs = pairs.withColumn("crowded", needs_split)
        if metrics["work"] <= effort.comparisons:
            is_heavy = resolved_comparisons + metrics["meetings"] > effort.comparisons
            return SearchResult(
                _union_levels([*resolved, pairs]).drop("crowded"),
                _union_levels(members),
                is_heavy,
            )
        resolved.append(pairs.filter(~F.col("crowded")))
        resolved_comparisons += metrics["meetings"] - metrics["work"]
        # A cell can be split both on all axes and on time only. Each probe follows one split.
        by_time = (
            F.col("by_time") & (box_extent("t") > 0)
            if "by_time" in pairs.columns
            else False
        )
        split_key = F.concat(F.when(F.lit(by_time), "t").otherwise(""), "cell")
        unresolved = pairs.filter("crowded").withColumn("cut", split_key)
        boxes = materialize(unresolved.select("cell", "cut", *bound_cols).distinct())
        # A cell split for one probe must retain its points if another probe accepts it in full.
        if mostly_cut and not metrics["whole"]:
            members[-1], child_points = _split_and_separate_leaves(
                members[-1], boxes, axes
            )
        else:
            child_points = materialize(
                _split_cells(members[-1].join(boxes, "cell"), axes).drop(
                    "cut", *bound_cols
                )
            )
        probes = unresolved.withColumn("cell", F.col("cut")).select(*probes.columns)


def alias_as_probe(*names: str) -> list[Column]:
    """Alias each named column as `probe_<name>`."""
    return [F.col(name).alias(f"probe_{name}") for name in names]


def probe_ranges(
    reach: Column | float, axes: Sequence[str] = XYZ
) -> dict[str, tuple[Column, Column]]:
    """Return the search range on each axis: the probe's coordinate plus or minus `reach`."""
    return {
        axis: (F.col(f"probe_{axis}") - reach, F.col(f"probe_{axis}") + reach)
        for axis in axes
    }


def bounding_box(axes: Sequence[str]) -> list[Column]:
    """Return the min and max aggregates `<axis>_lo` and `<axis>_hi` for each axis."""
    bounds = (("lo", F.min), ("hi", F.max))
    return [
        agg_fn(axis).alias(f"{axis}_{bound}")
        for axis in axes
        for bound, agg_fn in bounds
    ]


def box_extent(axis: str) -> Column:
    """Return the length of the bounding box along an axis."""
    return F.col(f"{axis}_hi") - F.col(f"{axis}_lo")


def lag(time: str) -> Column:
    """Return the time offset from the probe to a point's `t` or a box's `t_lo` or `t_hi`."""
    return F.col(time) - F.col("probe_t")


def distance_to_point() -> Column:
    """Return the Euclidean distance from the probe to a point."""
    return norm([F.col(axis) - F.col(f"probe_{axis}") for axis in XYZ])


def min_distance_to_box() -> Column:
    """Return a lower bound on the Euclidean distance from the probe to any point in the box."""
    return norm([F.greatest(low, -high, F.lit(0.0)) for low, high in _box_offsets()])


def max_distance_to_box() -> Column:
    """Return an upper bound on the Euclidean distance from the probe to any point in the box."""
    return norm([F.greatest(-low, high) for low, high in _box_offsets()])


def norm(components: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(reduce(add, [component * component for component in components]))


def _box_offsets() -> list[tuple[Column, ...]]:
    """Return the box's lower and upper bounds relative to the probe on each spatial axis."""
    return [
        tuple(
            F.col(f"{axis}_{bound}") - F.col(f"probe_{axis}") for bound in ("lo", "hi")
        )
        for axis in XYZ
    ]


def _split_cells(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Assign points to child cells. Bounding boxes are tight, so a split always makes progress."""

    def bin_index(axis: str, num_bins: int) -> Column:
        fraction = F.coalesce(
            F.try_divide(F.col(axis) - F.col(f"{axis}_lo"), box_extent(axis)), F.lit(0)
        )
        return F.least(F.floor(fraction * num_bins), F.lit(num_bins - 1))

    child_index = reduce(
        lambda acc, axis: acc * _PARTS + bin_index(axis, _PARTS), axes, F.lit(0)
    )
    if "t" in axes:
        child_index = F.when(F.col("cut") == F.col("cell"), child_index).otherwise(
            bin_index("t", _TIME_PARTS)
        )
    assigned = points.withColumn("part", child_index).withColumn("cell", F.col("cut"))
    return _assign_child_cells(assigned, F.col("part")).drop("part")


def _split_and_separate_leaves(
    points: DataFrame, boxes: DataFrame, axes: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the cells in `boxes`. Return leaf points and child points, materialized in one pass."""
    is_split = F.col("moved")
    joined = points.join(boxes, "cell", "left")
    assigned = _split_cells(
        joined.withColumns({"moved": F.col("cut").isNotNull(), "home": joined.cell}),
        axes,
    )
    assigned = assigned.withColumn(
        "cell", F.when(is_split, F.col("cell")).otherwise(F.col("home"))
    )
    materialized = materialize_partitioned(
        assigned.select(*points.columns, "parent", "moved"), "moved"
    )
    return materialized.filter(~is_split).select(*points.columns), materialized.filter(
        is_split
    ).drop("moved")


def _assign_child_cells(points: DataFrame, part: Column) -> DataFrame:
    return points.withColumns(
        {"parent": F.col("cell"), "cell": F.concat_ws("/", part, "cell")}
    )


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels)
