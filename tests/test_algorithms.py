"""Tests for the core algorithms. Low thresholds make small inputs hit large-scale code paths."""

import random
import statistics
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quakelake.algorithms.cells import SearchConfig, SearchResult
from quakelake.algorithms.graphs import connected_components, find_roots
from quakelake.algorithms.groups import (
    cogroup_in_blocks,
    salted_join,
    prefiltered_semi_join,
)
from quakelake.algorithms.ordering import (
    descending_ranks,
    float_chunks,
    integer_chunks,
    median,
    with_running_total,
)
from quakelake.operators import chains, neighbours, sequences
from quakelake.plans import clusters, spatial
from quakelake.scratch import materialize_partitioned, reusing
from tests.builders import (
    DAY,
    HOUR,
    make_clustered_events,
    make_event,
    make_events_df,
    collect_sorted_rows,
    count_stored_rows,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.costs import costs

THOROUGH = SearchConfig(cell_points=4, comparisons=0)


def test_connected_components_of_path_star_and_isolated_edges(spark):
    path = [(f"p{i}", f"p{i + 1}") for i in range(150)]
    star = [("s", f"s{i}") for i in range(100)] * 2
    edges_df = spark.createDataFrame(
        [*path, *star, ("a1", "a2"), ("x", "x")], "a string, b string"
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, small_graph=20)
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(len, nodes_by_component.values())) == [2, 101, 151]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_find_roots_handles_deep_tree(spark):
    parent_links = [
        (node, max(node - 1, 0), min(node, 1), node == 0) for node in range(20)
    ]
    schema = "node int, ancestor int, steps int, rooted boolean"
    roots_df = find_roots(spark.createDataFrame(parent_links, schema))
    assert collect_sorted_rows(roots_df) == [
        (node, 0, node, True) for node in range(20)
    ]


@pytest.mark.parametrize(
    "sql_type, chunkings, pool",
    [
        ("bigint", [integer_chunks(2)] * 2, range(-70, 70)),
        (
            "float",
            [float_chunks],
            [-3e38, -1.5, -1.25, -1e-45, 0.0, 1e-45, 0.5, 0.51, 3e38],
        ),
    ],
)
def test_median_is_independent_of_chunking(spark, sql_type, chunkings, pool):
    rng = random.Random(0)
    counts = Counter(
        (rng.choice([None, *range(20)]), rng.choice(pool)) for _ in range(150)
    )
    histogram_df = spark.createDataFrame(
        [(*key, n) for key, n in counts.items()], f"key int, value {sql_type}, n bigint"
    )
    values_by_key = defaultdict(list)
    for key, value, n in histogram_df.collect():
        values_by_key[key] += [value] * n
    cumulative_df = with_running_total(histogram_df, ["key"], "value", "n", chunkings)
    medians = dict(cumulative_df.groupBy("key").agg(median("value")).collect())
    assert medians == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }


def test_descending_ranks_are_correct_across_bigint_range(spark):
    values = [
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (0, 16, 62)
        for offset in (-1, 1)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    expected = {value: 1 + sum(other > value for other in values) for value in values}
    assert dict(collect_sorted_rows(descending_ranks(df, "value", "rank"))) == expected


@pytest.fixture(scope="module")
def swarms(spark, tmp_path_factory):
    """Build dense antimeridian and polar swarms, compact clusters and coincident events."""
    rng = random.Random(3)
    points = [
        (rng.gauss(-5, 0.3), (rng.gauss(0, 0.3) % 360) - 180, None) for _ in range(500)
    ]
    points += [
        (90 - abs(rng.gauss(0, 0.2)), rng.uniform(-180, 180), None) for _ in range(200)
    ]
    points += [(10.0, 20.0, DAY)] * 100
    for cluster_index in range(30):
        points += [
            (
                rng.gauss(30 + 0.108 * cluster_index, 0.006),
                rng.gauss(40, 0.006),
                rng.randrange(HOUR),
            )
            for _ in range(15)
        ]
    rows = [
        make_event(
            code,
            at=event_time or rng.randrange(24 * 20) * HOUR,
            net=("aa", "bb", "cc")[code % 3],
            lat=lat,
            lon=lon,
            mag=round(2.5 + rng.expovariate(1), 1),
            place=rng.choice([None, "of A", "of A", f"of {code}"]),
        )
        for code, (lat, lon, event_time) in enumerate(points)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("swarms"), quake_history=rows)
    return make_events_df(spark, rows), data_dir


@pytest.mark.parametrize(
    "operator, statement",
    [
        (neighbours.fill_areas, spatial.AREA_FILL_NEAREST_SQL),
        (neighbours.aftershock_counts, spatial.AFTERSHOCK_COUNTS_SQL),
        (neighbours.decluster, spatial.DECLUSTER_CATALOG_SQL),
        (neighbours.cross_network_pairs, spatial.CROSS_NETWORK_DUPLICATES_SQL),
        (sequences.find_sequences, clusters.EARTHQUAKE_SEQUENCES_SQL),
    ],
    ids=[
        "fill_areas",
        "aftershock_counts",
        "decluster",
        "cross_network_pairs",
        "find_sequences",
    ],
)
def test_cell_splitting_matches_brute_force(swarms, operator, statement):
    events_df, data_dir = swarms
    assert_matches_sql(operator(events_df, effort=THOROUGH), statement, data_dir)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of probe-to-point comparisons required by each search."""
    counts = []
    original_candidates = SearchResult.candidates

    def candidates_spy(search_result, **kwargs):
        counts.append(original_candidates(search_result, **kwargs).count())
        return original_candidates(search_result, **kwargs)

    monkeypatch.setattr(SearchResult, "candidates", candidates_spy)
    return counts


def test_fill_areas_final_stage_reads_each_labeled_location_once(
    spark, swarms, monkeypatch
):
    events_df, _ = swarms
    search_results = []
    original_candidates = SearchResult.candidates

    def candidates_spy(search_result):
        search_results.append(search_result)
        return original_candidates(search_result)

    monkeypatch.setattr(SearchResult, "candidates", candidates_spy)
    neighbours.fill_areas(events_df, effort=THOROUGH)
    (search_result,) = search_results
    with costs(spark) as metrics:
        original_candidates(search_result).count()
    labeled_df = events_df.dropna(subset="area").select(
        "geometry.latitude", "geometry.longitude"
    )
    assert (
        metrics["rows_read"]
        == labeled_df.distinct().count() + 2 * search_result.cells.count()
    )


@pytest.mark.parametrize("named", [0, 40], ids=["no areas", "cut cells"])
def test_fill_areas_preserves_duplicate_and_null_keys(spark, named):
    rows = [make_event(n, lat=10.0 + n / 128, place=f"of {n}") for n in range(named)]
    rows += [make_event("twice", place=None)] * 2 + [
        make_event("no net", net=None, lat=10.25, place="")
    ]
    rows += [
        make_event("far", lat=50.0, place="Sea"),
        make_event("nowhere", lat=None, place=None),
    ]
    duplicate_key_area, null_key_area, distance_km = (
        (" 0", " 32", 0.0) if named else (None, None, None)
    )
    assert collect_sorted_rows(
        neighbours.fill_areas(make_events_df(spark, rows), effort=THOROUGH)
    ) == [
        (None, "no net", null_key_area, distance_km),
        ("aa", "far", None, None),
        *[("aa", "twice", duplicate_key_area, distance_km)] * 2,
    ]


def test_materialize_partitioned_supports_partition_pruning(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    df = spark.range(1_000).withColumn("rare", F.nullif("id", F.lit(0)) % 100 == 1)
    with reusing(str(tmp_path)):
        materialized_df = materialize_partitioned(df, "rare")
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(df)
    with costs(spark) as metrics:
        assert collect_sorted_rows(materialized_df.filter("rare"), "id") == list(
            range(1, 1_000, 100)
        )
    assert metrics["rows_read"] == 10
    with reusing(str(tmp_path)):
        assert (
            materialize_partitioned(df.filter("id < 0"), "rare")
            .filter("rare")
            .isEmpty()
        )


def test_clusters_beyond_search_radius_are_not_compared(spark, comparisons):
    rng = random.Random(4)
    centers = [("bb", 8.83), ("aa", 10.0), ("bb", 11.17)] * 1_000
    rows = [
        make_event(n, net=net, lat=rng.gauss(lat, 0.01))
        for n, (net, lat) in enumerate(centers)
    ]
    events_df = make_events_df(spark, [*rows, make_event("near", net="bb", lat=10.5)])
    pairs_df = neighbours.cross_network_pairs(
        events_df, effort=SearchConfig(comparisons=0)
    )
    assert collect_sorted_rows(pairs_df, "code_b") == ["near"] * 1_000
    assert comparisons == [1_000]


def test_aftershock_counts_splits_compact_swarm_by_time_only(spark, comparisons):
    jitter = partial(random.Random(5).gauss, sigma=0.02)
    rows = [
        make_event(
            n, at=n * 300, mag=2.0 if n % 50 else 6.0, lat=jitter(10), lon=jitter(20)
        )
        for n in range(5_000)
    ]
    counts_df = neighbours.aftershock_counts(
        make_events_df(spark, rows), effort=SearchConfig(64, 0)
    )
    assert (
        dict(collect_sorted_rows(counts_df, "code", "aftershocks"))["0"] == 2_016 - 40
    )
    assert comparisons[0] < 100 * 3 * 64


def test_decluster_materializes_bounded_rows_per_event_in_dense_region(spark, tmp_path):
    rows = make_clustered_events(6_000)
    data_dir = write_tables(tmp_path / "tables", quake_history=rows)
    with reusing(str(tmp_path / "scratch")):
        declustered_df = neighbours.decluster(make_events_df(spark, rows))
    assert_matches_sql(declustered_df, spatial.DECLUSTER_CATALOG_SQL, data_dir)
    assert count_stored_rows(tmp_path / "scratch") < 5 * len(rows)


def test_aftershock_remains_mainshock_for_events_outside_parent_window(spark, tmp_path):
    # The window of the magnitude 7.0 mainshock has a 71 km radius and lasts 918 days.
    rows = [
        make_event("great", mag=7.0),
        *[
            make_event(code, at=code * 60, mag=3.0 + code % 10 / 10)
            for code in range(2_500)
        ],
        make_event("at the rim", at=DAY, lat=10.6, mag=3.5),
        make_event("beyond", at=2 * DAY, lat=10.7, mag=3.0),
        make_event("at the end", at=910 * DAY, mag=3.5),
        make_event("after", at=925 * DAY, mag=3.0),
        *[make_event(f"late {code}", at=905 * DAY, mag=3.0) for code in range(2_500)],
    ]
    declustered_df = neighbours.decluster(make_events_df(spark, rows))
    mainshock_by_code = dict(collect_sorted_rows(declustered_df, "code", "main_code"))
    overrides = {"great": None, "beyond": "at the rim", "after": "at the end"}
    assert mainshock_by_code == {row["code"]: "great" for row in rows} | overrides


@pytest.mark.parametrize(
    "options", [{}, {"effort": THOROUGH}], ids=["whole cells", "cut cells"]
)
def test_decluster_with_window_pruning_matches_brute_force(
    swarms, monkeypatch, options
):
    monkeypatch.setattr(neighbours, "_BUSY_WINDOWS", 20)
    events_df, data_dir = swarms
    declustered_df = neighbours.decluster(events_df, **options)
    assert_matches_sql(declustered_df, spatial.DECLUSTER_CATALOG_SQL, data_dir)


@pytest.mark.parametrize(
    "screen_rows", [1, 1_000], ids=["full filter", "sparse filter"]
)
def test_prefilter_preserves_semi_join_result(spark, screen_rows):
    df = spark.range(4_000).withColumn("key", F.nullif(F.col("id") % 2_000, F.lit(0)))
    keys_df = df.filter(F.col("id") % 4 == 0).select("key")
    matched_df = prefiltered_semi_join(df, keys_df, screen_rows)
    assert collect_sorted_rows(matched_df, "id") == [
        n for n in range(0, 4_000, 4) if n % 2_000
    ]


def test_cogroup_emits_each_hot_key_pair_once_in_bounded_blocks(spark):
    def make_skewed_df(value_col, start):
        return (
            spark.range(start, 210)
            .select(F.least("id", F.lit(10)), "id")
            .toDF("key", value_col)
        )

    def join_blocks(left, right):
        pairs = left.select(["key", "a"]).join(right.select(["key", "b"]), "key")
        return pairs.append_column(
            "size", pa.repeat(max(len(left), len(right)), len(pairs))
        )

    blocks = cogroup_in_blocks(
        make_skewed_df("a", 0), make_skewed_df("b", 5), "key", block_rows=40
    )
    pairs = blocks.applyInArrow(
        join_blocks, "key long, a long, b long, size long"
    ).collect()
    assert len(pairs) == len({(pair.a, pair.b) for pair in pairs}) == 200**2 + 5
    assert max(pair.size for pair in pairs) < 60


def test_salted_join_distributes_hot_key_across_tasks(spark):
    def make_skewed_df(value_col):
        return (
            spark.range(600)
            .select(F.least("id", F.lit(10)), "id")
            .toDF("key", value_col)
        )

    pairs_df = salted_join(
        make_skewed_df("a"), make_skewed_df("b"), "key", slice_pairs=2_000
    )
    rows_per_task = collect_sorted_rows(
        pairs_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_task) == pairs_df.distinct().count() == 590**2 + 10
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_salted_join_with_known_match_counts_distributes_hot_key_without_rescan(spark):
    df = spark.range(600).select(F.least("id", F.lit(10)).alias("key"), "id")
    with_counts_df = df.withColumn(
        "partners", F.when(F.col("key") == 10, 590).otherwise(1)
    )
    with costs(spark) as metrics:
        pairs_df = salted_join(
            with_counts_df, df.toDF("key", "b"), "key", 2_000, partner_count="partners"
        )
        rows_per_task = collect_sorted_rows(
            pairs_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_task) == 590**2 + 10
    assert max(rows_per_task) < sum(rows_per_task) / 4
    assert metrics["rows_read"] < 4 * 600


def test_slicing_dense_area_preserves_trigger_chains(swarms, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    events_df, data_dir = swarms
    chains_df = chains.trace_chains(events_df, events_per_slice=20)
    assert_matches_sql(chains_df, clusters.TRIGGER_CHAINS_SQL, data_dir)


def test_trigger_chain_can_span_many_time_periods(spark):
    decaying_events = [
        make_event(f"{step:02}", at=step * 5 * DAY, mag=9 - step / 10)
        for step in range(16)
    ]
    chains_df = chains.trace_chains(make_events_df(spark, decaying_events))
    assert collect_sorted_rows(chains_df, "generation", "root_code") == [
        (step, "00") for step in range(16)
    ]
