"""Jobs that modify existing rows in the warehouse table. An interrupted job loses no data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from quakelake.algorithms.groups import null_safe_join_condition
from quakelake.functions.places import AreaRule
from quakelake.operators.flatten import LoadTime, with_area, with_load_time
from quakelake.operators.quality import check_table
from quakelake.schema import EVENT_KEY, EVENT_SCHEMA, build_struct
from quakelake.scratch import materialize_lookup_table, materialize
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

_REVISION_KEY = [*EVENT_KEY, "updated"]


def load_with_area_rule(
    events: DataFrame, table: WarehouseTable, load_time: LoadTime, area_rule: AreaRule
) -> DataFrame:
    """Append flattened events and derive `area` with `area_rule` for all existing and new rows.

    Both happen in one commit, so the table never mixes two rules. Data quality checks then run on
    the stored table, and their results are logged and returned.
    """
    new_rows = with_load_time(events, load_time).select(
        *EVENT_SCHEMA.names, "insert_dt"
    )
    expected_rows = table.read().count() + new_rows.count()
    table.rewrite(
        lambda existing: with_area(
            existing.unionByName(new_rows, allowMissingColumns=True), area_rule
        )
    )
    checks = materialize(check_table(table.read(), row_count=expected_rows))
    for check in checks.collect():
        log.log(
            logging.INFO if check.passed else logging.WARNING,
            "Checked %s",
            check.asDict(),
        )
    return checks


def roll_back_replays(table: WarehouseTable, backup_folder: str) -> DataFrame:
    """Move duplicate loads (replays) from the table to a backup folder.

    A load is the set of rows sharing an `insert_dt`. It is a replay if an earlier load has exactly
    the same set of revisions. Returns one row per load, computed from the stored data: `replay_of`
    (the earliest such load, or null), `rows_kept` and `rows_removed`. The job is idempotent.
    """
    history = table.read()
    schema = build_struct(history.schema, replay_of=TimestampType(), load=LongType())
    backup = PartitionedDataset(history.sparkSession, backup_folder, schema, ["load"])
    replays = materialize_lookup_table(_find_duplicate_loads(history))
    if not replays.isEmpty():
        # Back up the rows before deleting them from the table.
        removed = history.join(replays, "insert_dt").withColumn(
            "load", F.unix_micros("insert_dt")
        )
        log.info(
            "Set %d replayed rows aside in %s", backup.replace(removed), backup_folder
        )
        table.rewrite(
            lambda existing: existing.join(replays, "insert_dt", "left_anti").select(
                *existing.columns
            )
        )

    retained = table.read().select(
        "insert_dt", F.lit(None).cast("timestamp").alias("replay_of")
    )
    return (
        retained.union(backup.read().select(*retained.columns))
        .groupBy("insert_dt")
        .agg(
            F.max("replay_of").alias("replay_of"),
            F.count_if(F.col("replay_of").isNull()).alias("rows_kept"),
            F.count("replay_of").alias("rows_removed"),
        )
    )


def _find_duplicate_loads(history: DataFrame) -> DataFrame:
    """Return each duplicate load's `insert_dt`, with that of the original load as `replay_of`.

    Candidates are matched on revision count and a sum of hashes, which avoids collecting a whole
    load on one node. Each candidate is then verified revision by revision.
    """
    revisions = history.select("insert_dt", *_REVISION_KEY).distinct()
    revision_hash = F.xxhash64(*_REVISION_KEY).cast("decimal(28, 0)")
    digest = F.struct(F.count("*"), F.sum(revision_hash)).alias("digest")
    loads = materialize(revisions.groupBy("insert_dt").agg(digest))
    earliest_loads = loads.groupBy("digest").agg(F.min("insert_dt").alias("replay_of"))
    candidates = loads.join(earliest_loads, "digest").filter(
        F.col("replay_of") < F.col("insert_dt")
    )
    candidates = materialize_lookup_table(candidates.drop("digest"))

    later = history.join(candidates, "insert_dt").alias("later")
    earlier = history.withColumnRenamed("insert_dt", "replay_of")
    earlier = earlier.join(
        candidates.select("replay_of"), "replay_of", "left_semi"
    ).alias("earlier")
    same_revision = null_safe_join_condition(
        "later", "earlier", ["replay_of", *_REVISION_KEY]
    )
    false_positives = (
        later.join(earlier, same_revision, "left_anti").select("insert_dt").distinct()
    )
    return candidates.join(false_positives, "insert_dt", "left_anti")
