"""Fetch a table of feed URLs on the executors, over HTTP or from recorded responses."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from quakelake.algorithms.groups import last_per_key
from quakelake.functions.feed_json import NOT_JSON, with_pushdown_barrier, is_json
from quakelake.schema import build_struct
from quakelake.scratch import materialize, materialize_measured

OK = "ok"
NO_RESPONSE = "no_answer"
HTTP_ERROR = "http_error"

_RESPONSE_SCHEMA = build_struct(
    response_id=LongType(), status=IntegerType(), body=StringType()
)


def status_failure_reason() -> Column:
    """Return the failure reason for a response's `status`, or null for HTTP 200."""
    return F.when(F.col("status").isNull(), NO_RESPONSE).when(
        F.col("status") != 200, HTTP_ERROR
    )


class FeedSource(Protocol):
    """A source of responses for request rows, each with a unique `request_id` and a `url`."""

    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Return every request with its `response_id`, `status`, `body` and `outcome`."""


@dataclass(frozen=True)
class ReplaySource:
    """Replays recorded responses in order: the nth attempt gets the nth response."""

    responses: DataFrame

    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        attempt_window = Window.partitionBy("request_id").orderBy(
            F.asc_nulls_last("fetched_at"), "response_id"
        )
        # Spark also applies the window group limit before the shuffle, so each task emits at most
        # `attempt` responses per request.
        selected_df = (
            _join_recorded_responses(requests_df, self.responses)
            .withColumn("turn", F.row_number().over(attempt_window))
            .filter(F.col("turn") <= attempt)
            .filter((F.col("turn") == attempt) | F.col("response_id").isNull())
        )
        return _with_outcome(selected_df.drop("turn", "fetched_at"))


@dataclass(frozen=True)
class ArchiveSource:
    """Serves the final recorded response for each request, after all retries and reruns.

    Each request gets its latest successful response, or its latest response if none succeeded.
    """

    responses: DataFrame

    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        candidates_df = _with_outcome(
            _join_recorded_responses(requests_df, self.responses)
        )
        order_by = [F.col("outcome") == OK, "fetched_at", "response_id"]
        # Deduplicate without the bodies, then read and shuffle only those of the selected responses.
        columns = candidates_df.drop("fetched_at", "body").columns
        selected_df = materialize(
            last_per_key(candidates_df, ["request_id"], order_by, columns)
        )
        is_success = F.col("outcome") == OK
        bodies_df = self.responses.select("response_id", "body")
        successful_df = bodies_df.join(selected_df.filter(is_success), "response_id")
        return selected_df.filter(~is_success).unionByName(
            successful_df, allowMissingColumns=True
        )


@dataclass(frozen=True)
class WebSource:
    """Sends live GET requests. `connections` limits concurrent requests across the cluster.

    To send headers or use a proxy, pass a `urlopen`-compatible callable as `open_url`.
    """

    timeout_s: float = 60.0
    connections: int | None = None
    schemes: tuple[str, ...] = ("https", "http")
    open_url: Callable = urllib.request.urlopen

    def answer(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        open_url = self.open_url
        timeout_s = self.timeout_s
        schemes = self.schemes
        arrow_schema = pa.schema(
            {"response_id": pa.int64(), "status": pa.int32(), "body": pa.string()}
        )

        # Nested functions are pickled by value, so executors don't need this package installed.
        def download(url: str) -> dict:
            status = None
            try:
                if urllib.parse.urlsplit(url).scheme in schemes:
                    with open_url(url, timeout=timeout_s) as response:
                        content, status = response.read(), response.status or 200
                    return {"status": status, "body": content.decode("utf-8-sig")}
            except urllib.error.HTTPError as error:
                return {"status": error.code}
            except (OSError, ValueError, http.client.HTTPException):
                return {"status": status}
            return {}

        def download_batches(batches):
            for batch in batches:
                for index, url in enumerate(batch["url"].to_pylist()):
                    request = batch.slice(index, 1)
                    response = pa.RecordBatch.from_pylist([download(url)], arrow_schema)
                    column_names = request.schema.names + arrow_schema.names
                    yield pa.record_batch(
                        request.columns + response.columns, column_names
                    )

        num_partitions = (
            self.connections or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        repartitioned_df = requests_df.repartition(num_partitions, "request_id")
        return _with_outcome(
            repartitioned_df.mapInArrow(
                download_batches, build_struct(requests_df.schema, _RESPONSE_SCHEMA)
            )
        )


def fetch(
    requests_df: DataFrame,
    source: FeedSource,
    *,
    retries: int = 0,
    retry_delay_s: float = 0.0
) -> DataFrame:
    """Return one row per request, with `response_id`, `status`, `body`, `outcome` and `attempts`.

    A failed request yields a row with a null body instead of raising, and is retried up to
    `retries` times. The final attempt is evaluated lazily, so write the result once and read it
    back to avoid fetching again.
    """
    is_success = F.col("outcome") == OK
    successful_dfs = []
    for attempt in range(1, retries + 2):
        responses_df = source.answer(requests_df, attempt).withColumns(
            {"body": F.when(is_success, F.col("body")), "attempts": F.lit(attempt)}
        )
        if attempt > retries:
            break
        responses_df, metrics = materialize_measured(
            responses_df, failed=F.count_if(~is_success)
        )
        if not metrics["failed"]:
            break
        successful_dfs.append(responses_df.filter(is_success))
        requests_df = responses_df.filter(~is_success).select(*requests_df.columns)
        time.sleep(retry_delay_s)
    return reduce(DataFrame.unionByName, successful_dfs, responses_df)


def fetch_documents(requests_df: DataFrame, source: FeedSource) -> DataFrame:
    """Fetch without retries and return the successful requests, with the body as `document`."""
    successful_df = fetch(requests_df, source).filter(F.col("outcome") == OK)
    return successful_df.withColumnRenamed("body", "document")


def count_attempt_outcomes(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Count each run's requests, requests that never succeeded, and responses by outcome."""
    outcomes = (OK, NO_RESPONSE, HTTP_ERROR, NOT_JSON)
    outcome_counts_df = (
        _with_outcome(responses_df)
        .groupBy("request_id")
        .agg(
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ]
        )
    )
    return (
        requests_df.join(outcome_counts_df, "request_id", "left")
        .fillna(0, outcomes)
        .groupBy("feed", "run_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col(OK) == 0).alias("never_served"),
            *[F.sum(outcome).alias(outcome) for outcome in outcomes],
        )
    )


def _with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add an `outcome` column. Only an HTTP 200 response with a JSON body is `ok`."""
    outcome = F.coalesce(
        status_failure_reason(), F.when(is_json(F.col("body")), OK).otherwise(NOT_JSON)
    )
    return responses_df.withColumn("outcome", with_pushdown_barrier(outcome))


def _join_recorded_responses(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Join requests to their responses, adding a fallback row with a null response per request."""
    recorded_df = responses_df.select(
        "request_id", "fetched_at", *_RESPONSE_SCHEMA.names
    )
    return requests_df.join(recorded_df, "request_id").unionByName(
        requests_df, allowMissingColumns=True
    )
