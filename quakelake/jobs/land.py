"""Jobs that fetch feeds and write the raw documents to the landing zone."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import last_per_key
from quakelake.sources.fetch import FeedSource, fetch
from quakelake.sources.files import exists
from quakelake.sources.landing import Landing, Run, in_runs

log = logging.getLogger(__name__)


def fetch_with_cache(requests: DataFrame, source: FeedSource, folder: str) -> DataFrame:
    """Return each request's response, fetched on the first call and then cached in `folder`."""
    spark = requests.sparkSession
    responses = fetch(requests, source)
    if not exists(spark, f"{folder}/_SUCCESS"):
        responses.write.parquet(folder, mode="overwrite")
    return spark.read.schema(responses.schema).parquet(folder)


def land_feed(
    requests: DataFrame, source: FeedSource, feed: str, run_date: dt.date, folder: str
) -> DataFrame:
    """Land a single run of one feed and return the failed requests."""
    return land_runs(requests, source, [Run(feed, run_date)], folder)


def land_runs(
    requests: DataFrame,
    source: FeedSource,
    runs: Sequence[Run],
    folder: str,
    *,
    retries: int = 0,
    retry_delay_s: float = 0.0,
    resume: bool = False,
) -> DataFrame:
    """Land multiple runs in one job and return the requests that have no landed document.

    A rerun overwrites only the partitions of its own runs, and a failed request keeps any
    previously landed document. With `resume`, requests that already have a document are skipped,
    so a restarted run reuses the documents from its earlier attempts.
    """
    landing = Landing(requests.sparkSession, folder)
    requests = requests.filter(in_runs(runs))
    existing_runs = [run for run in runs if landing.has(run)]
    existing_docs = landing.documents(existing_runs).join(
        requests, "request_id", "left_semi"
    )
    if existing_runs and resume:
        requests = requests.join(
            existing_docs.select("request_id"), "request_id", "left_anti"
        )
        if requests.isEmpty():
            return landing.failures(runs)

    responses = fetch(requests, source, retries=retries, retry_delay_s=retry_delay_s)
    responses = responses.withColumnRenamed("body", "document")
    if existing_runs:
        combined = responses.withColumn("fresh", F.lit(True)).unionByName(
            existing_docs, allowMissingColumns=True
        )
        order_by = [F.col("document").isNotNull(), "fresh"]
        responses = last_per_key(
            combined, ["request_id"], order_by, existing_docs.columns
        )

    counts = landing.write(responses, runs)
    log.info(
        "Landed %d documents of %d runs in %s", counts.documents, len(runs), folder
    )
    if counts.failures:
        log.warning(
            "%d requests landed nothing; they are listed in %s", counts.failures, folder
        )
    return landing.failures(runs)
