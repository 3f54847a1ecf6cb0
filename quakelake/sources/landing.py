"""The landing layer: raw feed documents, partitioned by feed and run date.

    <root>/feed=all_day/run_date=2024-08-17/kind=documents/*.json
    <root>/feed=all_day/run_date=2024-08-17/kind=failures/*.json

The files are JSON Lines. Each line holds one request and its document text, so a run of any size
produces a few large, splittable files instead of one small file per URL.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from quakelake.functions.feed_json import single_line
from quakelake.schema import build_struct
from quakelake.scratch import observe_metrics
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.json_lines import STRICT_READ_OPTIONS

# Names of the past-day and past-month feeds.
DAILY_FEED = "all_day"
MONTHLY_FEED = "all_month"

RUN_SCHEMA = build_struct(feed=StringType(), run_date=DateType())

_DOCUMENTS, _FAILURES = "documents", "failures"
_LINE_SCHEMA = build_struct(
    RUN_SCHEMA,
    kind=StringType(),
    request_id=LongType(),
    url=StringType(),
    response_id=LongType(),
    attempts=IntegerType(),
    status=IntegerType(),
    outcome=StringType(),
    document=StringType(),
)


class Run(NamedTuple):
    """One ingestion run of a feed. `run_date` identifies the run and is not the event date."""

    feed: str
    run_date: dt.date


class Landed(NamedTuple):
    """Counts of landed documents and failed requests."""

    documents: int
    failures: int


def list_runs(requests_df: DataFrame, feed: str | None = None) -> list[Run]:
    """List the runs that have requests, oldest first. There is at most one per feed and day."""
    if feed is not None:
        requests_df = requests_df.filter(F.col("feed") == feed)
    rows = requests_df.select("run_date", "feed").distinct().collect()
    return [Run(row.feed, row.run_date) for row in sorted(rows)]


def in_runs(runs: Sequence[Run]) -> Column:
    """Build a predicate matching rows whose `feed` and `run_date` belong to one of the runs."""
    condition = F.lit(False)
    for feed in sorted({run.feed for run in runs}):
        run_dates = [run.run_date for run in runs if run.feed == feed]
        condition |= (F.col("feed") == feed) & F.col("run_date").isin(run_dates)
    return condition


class Landing:
    """Reads and writes raw documents and failed requests in a landing directory."""

    # Only valid JSON is written to the landing zone.
    only_json = True

    def __init__(self, spark: SparkSession, root: str):
        partition_cols = (*Run._fields, "kind")
        self._folder = PartitionedDataset(
            spark, root, _LINE_SCHEMA, partition_cols, "json", STRICT_READ_OPTIONS
        )

    def has(self, run: Run) -> bool:
        """Return whether the run has been landed, even if all of its requests failed."""
        return self._folder.has(run)

    def write(self, responses_df: DataFrame, runs: Sequence[Run]) -> Landed:
        """Overwrite the runs' partitions. Rows with a null `document` are recorded as failures."""
        if len(runs) > 1:
            # Rebalance by run; otherwise every task would write a small file to every run.
            responses_df = responses_df.hint("rebalance", *Run._fields)
        document = F.col("document")
        kind = F.when(document.isNotNull(), _DOCUMENTS).otherwise(_FAILURES)
        records_df, observation = observe_metrics(
            responses_df.withColumns({"kind": kind, "document": single_line(document)}),
            documents=F.count(document),
            failures=F.count_if(document.isNull()),
        )
        self._folder.replace(
            records_df, [(*run, k) for run in runs for k in (_DOCUMENTS, _FAILURES)]
        )
        return Landed(**observation.get)

    def documents(self, runs: Sequence[Run]) -> DataFrame:
        """Read the runs' successful requests, each with its JSON text in `document`."""
        return self._read(runs, _DOCUMENTS)

    def failures(self, runs: Sequence[Run]) -> DataFrame:
        """Read the runs' failed requests, each with its `outcome`."""
        return self._read(runs, _FAILURES).drop("document")

    def _read(self, runs: Sequence[Run], kind: str) -> DataFrame:
        for run in runs:
            if not self.has(run):
                raise FileNotFoundError(
                    f"The run was not landed: {self._folder.path(run)}"
                )
        records_df = self._folder.read([(*run, kind) for run in runs]).drop("kind")
        # Empty partition values are read back as null. Feed names are never null, so restore "".
        return records_df.fillna({"feed": ""})
