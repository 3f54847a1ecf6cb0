"""Build trees in which each event's parent is the most recent stronger event in its area."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType

from quakelake.algorithms.graphs import find_roots
from quakelake.algorithms.groups import first_per_key
from quakelake.functions.times import SECONDS_PER_WEEK, text_seconds
from quakelake.schema import EVENT_KEY, build_struct
from quakelake.scratch import materialize

# To limit skew, an (area, period) group with more events than this is salted into slices.
EVENTS_PER_SLICE = 20_000

_EVENT_KEY_SCHEMA = build_struct(net=StringType(), code=StringType())
_LINK_SCHEMA = build_struct(
    node=_EVENT_KEY_SCHEMA,
    parent=_EVENT_KEY_SCHEMA,
    ancestor=_EVENT_KEY_SCHEMA,
    steps=IntegerType(),
    rooted=BooleanType(),
)


def trace_chains(
    events: DataFrame,
    within_s: int = SECONDS_PER_WEEK,
    events_per_slice: int = EVENTS_PER_SLICE,
) -> DataFrame:
    """Return the parent, root and generation of every event with a time, magnitude and `area`.

    The parent is the most recent stronger event in the area, at most `within_s` seconds earlier.
    A sweep over each period of that length assigns parents and follows each chain until it leaves
    the period. Only the few ancestors at those boundaries are then resolved across periods.
    """
    projected = events.select(
        "area", text_seconds("time").alias("t"), "mag", *EVENT_KEY
    )
    valid_events = materialize(projected.dropna(subset=["area", "t", "mag"]))
    links = materialize(
        _assign_parents(
            _partition_for_sweep(valid_events, within_s, events_per_slice), within_s
        )
    )

    unresolved = links.filter(~F.col("rooted"))
    boundary_nodes = unresolved.select(F.col("ancestor").alias("node")).distinct()
    roots = find_roots(links.drop("parent").join(boundary_nodes, "node"))
    cross_period = unresolved.join(
        roots.select("node", "ancestor", "steps").toDF("ancestor", "root", "further"),
        "ancestor",
    )
    same_period = links.filter("rooted").withColumns(
        {"root": F.col("ancestor"), "further": F.lit(0)}
    )
    roles = ("parent", "root")
    return same_period.unionByName(cross_period).select(
        "node.*",
        *[
            F.col(f"{role}.{key}").alias(f"{role}_{key}")
            for role in roles
            for key in EVENT_KEY
        ],
        (F.col("steps") + F.col("further")).alias("generation"),
    )


def _partition_for_sweep(
    events: DataFrame, period_s: int, events_per_slice: int
) -> DataFrame:
    """Partition events into slices sorted by time, each including its candidate parents.

    Only the strongest event in each second is a candidate (flagged by `leads`). Regardless of event
    volume, a slice thus needs at most one candidate per second of its own and the previous period.
    """
    period = F.floor(F.col("t") / period_s)
    events = events.withColumn("period", period)
    # Candidates are replicated to every slice, so a slice should be no smaller than that set.
    slice_size = F.greatest(F.approx_count_distinct("t", 0.2), F.lit(events_per_slice))
    skewed_groups = materialize(
        events.groupBy("area", "period")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .filter(F.col("slices") > 1)
    )
    n_slices = F.coalesce("slices", F.lit(1))
    salted_events = events.join(skewed_groups, ["area", "period"], "left").withColumns(
        {"slice": F.pmod(F.xxhash64(*EVENT_KEY), n_slices), "leads": F.lit(False)}
    )
    candidates = (
        first_per_key(
            events, ["area", "t"], [-F.col("mag"), *EVENT_KEY], ["mag", *EVENT_KEY]
        )
        .withColumn("period", F.explode(F.array(period, period + 1)))
        .join(skewed_groups, ["area", "period"], "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumn("leads", F.lit(True))
    )
    partition_keys = ["area", "period", "slice"]
    return (
        salted_events.unionByName(candidates)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "t", "leads")
        .select(
            *partition_keys, "t", "leads", "mag", F.struct(*EVENT_KEY).alias("node")
        )
    )


def _assign_parents(sorted_events: DataFrame, within_s: int) -> DataFrame:
    """Assign each event its parent, and either its root or its first ancestor before its period."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_latest_stronger(candidate_mags, latest_idx, mags):
        """Find the last stronger candidate at or before `latest_idx`, or -1 if there is none.

        Uses a sparse table of range maxima to skip blocks of 2 ** k with no stronger candidate.
        """
        maxima = [np.append(np.float32("inf"), candidate_mags)]
        while (width := 1 << len(maxima) - 1) < len(maxima[0]):
            next_level = np.maximum(maxima[-1][width:], maxima[-1][:-width])
            maxima.append(np.append(maxima[-1][:width], next_level))
        idx = latest_idx + 1
        for level in reversed(range(len(maxima))):
            idx -= (maxima[level][idx] <= mags) << level
        return idx - 1

    def build_links(rows, slice_ids):
        t, mag, period = (rows[name].to_numpy() for name in ("t", "mag", "period"))
        is_candidate = rows["leads"].to_numpy()
        row_idx = np.arange(len(rows))
        match_idx = find_latest_stronger(
            mag[is_candidate], np.cumsum(is_candidate) - is_candidate - 1, mag
        )
        parent = row_idx[is_candidate][match_idx]
        # Parents of candidates from the previous period cannot be resolved within this slice.
        in_period = t // within_s == period
        has_parent = (
            (match_idx >= 0)
            & (slice_ids[parent] == slice_ids)
            & (t - t[parent] <= within_s)
            & in_period
        )
        ancestor = np.where(has_parent, parent, row_idx)
        steps = has_parent.astype(np.int32)
        while (ancestor[ancestor] != ancestor).any():
            ancestor, steps = ancestor[ancestor], steps + steps[ancestor]
        node = rows["node"].combine_chunks()
        is_output = ~is_candidate
        link_indices = [
            row_idx[is_output],
            pa.array(parent[is_output], mask=~has_parent[is_output]),
            ancestor[is_output],
        ]
        columns = [
            *map(node.take, link_indices),
            steps[is_output],
            in_period[ancestor[is_output]],
        ]
        return pa.record_batch(columns, column_names)

    def process_batches(batches):
        """Link all complete slices in each batch, buffering the last slice until it is complete."""
        buffered = []
        for batch in chain(batches, [None]):
            buffered += [batch] if batch else []
            if not buffered:
                continue
            rows = pa.Table.from_batches(buffered)
            keys = rows.select(["area", "period", "slice"])
            if batch and keys.slice(0, 1) == keys.slice(len(rows) - 1):
                continue
            key_changes = [
                pc.not_equal(key[1:], key[:-1]).to_numpy() for key in keys.columns
            ]
            slice_ids = np.append(0, np.cumsum(np.any(key_changes, axis=0)))
            split_idx = (
                np.searchsorted(slice_ids, slice_ids[-1]) if batch else len(rows)
            )
            yield build_links(rows.slice(0, split_idx), slice_ids[:split_idx])
            buffered = rows.slice(split_idx).to_batches()

    column_names = _LINK_SCHEMA.names
    return sorted_events.mapInArrow(process_batches, _LINK_SCHEMA)
