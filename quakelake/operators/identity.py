"""Entity resolution for network event ids that refer to the same shock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.graphs import connected_components, with_component
from quakelake.algorithms.groups import first_per_key, last_per_key
from quakelake.functions.events import has_plausible_mag, list_entries, network_event_id
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize

# The speed of P waves in the crust.
_WAVE_KM_PER_S = 6.0


def resolve_shocks(history: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Assign each event to a shock using connected components over all `ids` lists in its history.

    `shock_id` is the shock's smallest id, `id_count` its number of ids, including those that only
    appear in lists, and `stored_events` its number of events in the table. `matches` supplies
    additional id pairs `(a, b)` that refer to the same shock.
    """
    id_lists = materialize(history.select(*EVENT_KEY, "ids").distinct())
    edges = id_lists.select(
        network_event_id().alias("a"), F.explode(list_entries("ids")).alias("b")
    )
    labels = connected_components(edges if matches is None else edges.union(matches))
    events = id_lists.select(*EVENT_KEY, network_event_id().alias("id")).distinct()
    events = materialize(with_component(events, "id", labels, "shock"))

    # Two events can share an id, and an id may have no stored event.
    ids = (
        events.select("shock", "id", F.lit(1).alias("events"))
        .union(labels.select("component", "node", F.lit(0)))
        .groupBy("shock", "id")
        .agg(F.sum("events").alias("events"))
    )
    shocks = ids.groupBy("shock").agg(
        F.min("id").alias("shock_id"),
        F.count("*").alias("id_count"),
        F.sum("events").alias("stored_events"),
    )
    return events.join(materialize(shocks), "shock").drop("shock", "id")


def find_mutual_best_matches(pairs: DataFrame) -> DataFrame:
    """Return the ids `(a, b)` of the `cross_network_pairs` that are mutual best matches.

    Each event has one best match per other network. Events already linked by `ids` rank first,
    then the nearest, with time differences converted to distance at P-wave speed. This matches the
    events of a dense swarm one-to-one instead of merging them into a single shock.
    """
    a, b = (
        F.struct(F.col(f"net_{side}").alias("net"), F.col(f"code_{side}").alias("code"))
        for side in "ab"
    )
    distance = (F.col("distance_km") + _WAVE_KM_PER_S * F.col("seconds_apart")).alias(
        "apart"
    )
    directed_pairs = F.array(
        *[F.struct(x.alias("own"), y.alias("other")) for x, y in ((a, b), (b, a))]
    )
    candidates = pairs.select(F.inline(directed_pairs), distance, "linked").withColumn(
        "net", F.col("other.net")
    )
    best_matches = first_per_key(
        candidates, ["own", "net"], [~F.col("linked"), "apart", "other"], ["other"]
    )
    by_pair = best_matches.groupBy(
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    )
    mutual_matches = by_pair.count().filter(F.col("count") == 2)
    return mutual_matches.select(
        *[F.concat(f"{side}.net", f"{side}.code").alias(side) for side in "ab"]
    )


def merge_reports(
    events: DataFrame, shocks: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Deduplicate events to one row per shock, keeping the most recently updated event.

    `unified_mag` is the mean of the shock's plausible magnitudes after subtracting each network's
    `mag_offset`, so it does not depend on which networks reported the shock.
    """
    corrected_mag = F.when(has_plausible_mag(), F.col("mag") - F.col("mag_offset"))
    reports = events.join(shocks, list(EVENT_KEY)).join(offsets, "net", "left")
    return last_per_key(
        reports,
        ["shock_id"],
        ["updated", *EVENT_KEY],
        [*EVENT_KEY, "time", "place", "mag"],
        F.count("*").alias("reports"),
        F.avg(corrected_mag).alias("unified_mag"),
    )
