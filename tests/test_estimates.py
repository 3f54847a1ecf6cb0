"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
import os

import pytest

from quakelake.operators.sketches import build_revision_bloom_filter
from quakelake.plans import estimates, sql
from quakelake.sources.inputs import QUAKE_HISTORY
from tests.builders import list_data_files, collect_sorted_rows
from tests.compare import run_sql


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, awkward_dir, samples):
    if request.param == "awkward":
        return awkward_dir
    return os.path.join(samples, "sf0.1")


def query_rows_by_key(query, data_dir, keys):
    """Run a SQL query and map each row's first `keys` columns to its remaining columns."""
    rows = [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]
    return {row[:keys]: row[keys:] for row in rows}


def test_approx_distinct_events_within_error_bound(spark, data_dir):
    exact = query_rows_by_key(
        f"""SELECT net, strftime(loaded_at, '%Y-%m') AS month, count(*), count(DISTINCT (net, code))
        FROM {sql.ROWS} GROUP BY ROLLUP (net, month)""",
        data_dir,
        keys=2,
    )
    rows = collect_sorted_rows(estimates.approx_distinct_events(spark, data_dir))
    assert len(rows) == len(exact)
    for level, net, month, row_count, event_count in rows:
        assert level == ("net_month" if month else "all" if net is None else "net")
        assert (row_count, event_count) == (
            exact[net, month][0],
            pytest.approx(exact[net, month][1], rel=0.03),
        )


def test_approx_region_quantiles_within_rank_error_bound(spark, data_dir):
    exact = query_rows_by_key(
        f"""SELECT region, name, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT region, mag, depth FROM {sql.ROWS}) ON mag, depth) GROUP BY ALL""",
        data_dir,
        keys=2,
    )
    rows = collect_sorted_rows(estimates.approx_region_quantiles(spark, data_dir))
    assert len(rows) == len(exact)
    for region, measure, n, *quantiles in rows:
        (values,) = exact[region, measure]
        assert n == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def test_approx_frequent_areas_within_error_bound(spark, data_dir):
    query = f"SELECT area, count(*) FROM {sql.ROWS} WHERE area NOT NULL GROUP BY area"
    exact = query_rows_by_key(query, data_dir, keys=1)
    counts = {area: count for (area,), (count,) in exact.items()}
    total = sum(counts.values())
    rows = collect_sorted_rows(estimates.approx_frequent_areas(spark, data_dir))
    assert {row[0] for row in rows} >= {
        area for area in counts if counts[area] >= 0.005 * total
    }
    for area, estimate, reported_total in rows:
        assert counts[area] >= 0.004 * total
        assert (estimate, reported_total) == (
            pytest.approx(counts[area], abs=0.001 * total),
            total,
        )


def test_approx_seen_revisions_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    query_template = "SELECT net, code, updated, count(*) FROM {} GROUP BY ALL"
    history = query_rows_by_key(
        query_template.format("quake_history"), data_dir, keys=3
    )
    batch = query_rows_by_key(query_template.format("quake_batch"), data_dir, keys=3)
    rows = collect_sorted_rows(estimates.approx_seen_revisions(spark, data_dir))
    assert {row[:3]: row[3:4] for row in rows} == batch
    flagged_keys = {row[:3] for row in rows if row[4]}
    new_keys = batch.keys() - history.keys()
    assert flagged_keys >= batch.keys() & history.keys()
    assert len(flagged_keys & new_keys) <= 0.02 * len(new_keys) + 3


def test_bloom_filter_uses_under_four_bytes_per_revision(spark, sample_dir, tmp_path):
    history_df = QUAKE_HISTORY.read(spark, sample_dir)
    build_revision_bloom_filter(history_df.union(history_df)).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in list_data_files(tmp_path))
        < 4 * history_df.count()
    )
