"""Tests for the physical plan properties that determine performance at scale."""

import contextlib
import io
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quakelake import scratch
from quakelake.algorithms import cells
from quakelake.algorithms.groups import with_group_aggregates
from quakelake.operators.neighbours import decluster
from quakelake.plans import catalog, common, feeds, reports, trends
from quakelake.sources.fetch import ReplaySource, fetch
from quakelake.sources.inputs import FEED_REQUESTS, FEED_RESPONSES
from tests.builders import make_clustered_events, make_events_df, write_tables


@pytest.fixture
def explain(settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df):
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain()
        return output.getvalue()

    return get_physical_plan


@pytest.mark.parametrize(
    "plan, columns, pushed",
    [
        (reports.count_by_day, "time:string", ""),
        (reports.count_by_area, "place:string,type:string", "EqualTo(type,earthquake)"),
        (reports.strong_events, "place:string,mag:float", "GreaterThan(mag,5.0)"),
        (
            reports.strongest_recent_area,
            "place:string,mag:float,time:string",
            "LessThan(time,",
        ),
    ],
)
def test_reports_prune_columns_and_push_down_filters(
    spark, sample_dir, explain, plan, columns, pushed
):
    physical_plan = explain(plan(spark, sample_dir))
    assert f"ReadSchema: struct<{columns}>" in physical_plan
    assert pushed in physical_plan.split("PushedFilters")[1]
    assert physical_plan.count("Exchange") <= 1


def test_rank_limits_are_applied_before_shuffle(spark, sample_dir, explain):
    source = ReplaySource(FEED_RESPONSES.read(spark, sample_dir))
    fetched_df = fetch(FEED_REQUESTS.read(spark, sample_dir), source)
    for df in (fetched_df, trends.top_events_by_region(spark, sample_dir)):
        assert re.search(r"WindowGroupLimit .* Partial", explain(df))
    assert "TakeOrderedAndProject" in explain(
        reports.most_active_area(spark, sample_dir)
    )


def test_documents_are_parsed_once_without_python_udf_or_shuffle(
    spark, sample_dir, explain
):
    physical_plan = explain(feeds.feature_unnest(spark, sample_dir))
    assert sum("from_json" in line for line in physical_plan.splitlines()) == 1
    assert not re.search("Exchange|Python|Arrow", physical_plan)


def test_reconcile_applies_semi_join_before_aggregation(spark, sample_dir, explain):
    physical_plan = explain(catalog.table_feed_reconcile(spark, sample_dir))
    assert (
        physical_plan.index("partial_max(updated")
        < physical_plan.index("LeftSemi")
        < physical_plan.index("quake_history")
    )


def test_minor_events_are_filtered_before_shuffle(spark, tmp_path, settings, explain):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = write_tables(tmp_path, quake_history=make_clustered_events(10))
    plan_above_scan = explain(
        common.read_declustering_candidates(spark, data_dir)
    ).split("FileScan")[0]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.split("Exchange")[-1]
    )


def test_aftershock_windows_join_cells_without_shuffle(spark, settings, explain):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialize_spy = mock.Mock(wraps=scratch.materialize_measured)
    with mock.patch.object(cells, "materialize_measured", materialize_spy):
        decluster(make_events_df(spark, make_clustered_events(10)))
    assert "Exchange hashpartitioning" not in explain(materialize_spy.call_args.args[0])


def test_group_aggregates_distribute_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(20_000).withColumn("key", F.least("id", F.lit(5)))
    totals_df = with_group_aggregates(
        skewed_df, ["key"], ["id"], size=(F.sum, F.lit(1))
    )
    partition_stats = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 4_000
    assert {row[2] for row in partition_stats} == {19_995}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock(
        **{"sparkContext.master": master, "conf.get.return_value": None}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session)
    session.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert scratch.get_scratch_dir(session) == "hdfs://shared/checkpoints"
