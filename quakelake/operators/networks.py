"""Publication latency and product coverage metrics for the reporting networks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import first_per_key, with_group_aggregates
from quakelake.algorithms.ordering import (
    integer_chunks,
    value_at_rank,
    with_running_total,
)
from quakelake.functions.events import list_entries
from quakelake.functions.times import SECONDS_PER_DAY
from quakelake.operators.revisions import ARRIVAL_ORDER_COLUMNS
from quakelake.scratch import materialize
from quakelake.scratch import materialize

_MICROS_PER_SECOND = 1_000_000


def publication_delay(features: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to first delivery, per network.

    `over_one_day` counts the events that a past-day feed would have missed, and `negative` counts
    those delivered before their reported event time.
    """
    delay = F.unix_micros("received_at") - F.col("properties.time") * 1000
    deliveries = features.select(
        "id", *ARRIVAL_ORDER_COLUMNS, "properties.net", delay.alias("delay")
    )
    first_deliveries = first_per_key(
        deliveries.dropna(subset="delay"),
        ["id"],
        ARRIVAL_ORDER_COLUMNS,
        ["net", "delay"],
    )
    histogram = materialize(
        first_deliveries.groupBy("net", "delay").agg(F.count("*").alias("n"))
    )
    ranked = with_running_total(
        histogram, ["net"], "delay", "n", [integer_chunks(18)] * 2
    )

    def percentile(percent: int) -> Column:
        rank = F.ceil(F.col("total") * percent / 100)
        return value_at_rank("delay", rank) / _MICROS_PER_SECOND

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return ranked.groupBy("net").agg(
        F.sum("n").alias("events"),
        percentile(50).alias("median_s"),
        percentile(95).alias("p95_s"),
        count_events_if(F.col("delay") > SECONDS_PER_DAY * _MICROS_PER_SECOND).alias(
            "over_one_day"
        ),
        count_events_if(F.col("delay") < 0).alias("negative"),
    )


def product_coverage(events: DataFrame) -> DataFrame:
    """Compute each product's event count, share of events and minimum magnitude per network."""
    # Append an empty-string sentinel product to every event; its count is the network total.
    products = F.explode(F.array_append(list_entries("types"), ""))
    is_total = F.col("product") == ""
    counts = materialize(
        events.select("net", "mag", products.alias("product"))
        .groupBy("net", "product")
        .agg(F.count("*").alias("events"), F.min("mag").alias("least_mag"))
    )
    network_total = (F.max, F.when(is_total, F.col("events")))
    share = F.col("events") / F.col("all_events")
    return (
        with_group_aggregates(counts, ["net"], ["product"], all_events=network_total)
        .filter(~is_total)
        .select("net", "product", "events", share.alias("share"), "least_mag")
    )
