"""Tests for reading documents and flattening features. All malformed JSON is synthetic."""

import json
import math
import random
import re

import pytest
from pyspark.errors import PySparkException

from quakelake.operators.documents import (
    explode_all_features,
    describe_documents,
    parse_documents,
    explode_valid_features,
)
from quakelake.operators.flatten import get_invalid_features, flatten
from quakelake.schema import EVENT_SCHEMA
from quakelake.sources.document_files import read_document_files
from quakelake.sources.inputs import FEED_FEATURES
from tests.builders import (
    make_delivery,
    document,
    feature,
    make_input_df,
    collect_sorted_rows,
)


def documents(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, document string")


def test_flatten_produces_27_typed_columns(spark):
    edge_case_feature = feature(
        "007", mag="1.5", gap=90, rms=-0.0, extra=[1], coordinates=[1, "2", None, "x"]
    )
    events_df = flatten(
        explode_valid_features(
            parse_documents(documents(spark, document(edge_case_feature)))
        )
    )
    assert events_df.schema.simpleString() == EVENT_SCHEMA.simpleString()
    assert len(events_df.columns) == 27
    (row,) = events_df.collect()
    assert (row.code, row.mag, row.gap, row.felt) == ("007", 1.5, 90.0, None)
    assert math.copysign(1, row.rms) == -1
    assert (row.time, row.updated) == ("2024-07-01 00:00:00", "2024-07-01 00:01:00")
    assert tuple(row.geometry) == (1.0, 2.0, None)


INVALID_FEATURE_CASES = [
    (None, "no_properties"),
    (json.dumps(feature(1)), "no_properties"),
    (feature(1) | {"properties": [], "geometry": None}, "no_properties"),
    (feature(1, felt="many") | {"geometry": ""}, "no_geometry"),
    (feature(1, mag="x", coordinates=[1, 2]), "few_coordinates"),
    (feature(1, coordinates="1,2,3"), "few_coordinates"),
    (feature(1, coordinates=[1, [2], 3]), "bad_number"),
    (feature(1, mag="NaN"), "bad_number"),
    (feature(1, mag="1.5\n"), "bad_number"),
    (feature(1, mag=".5"), "bad_number"),
    (feature(1, mag=True), "bad_number"),
    (feature(1, nst="12"), "bad_number"),
    (feature(1, nst=12.0), "bad_number"),
    (feature(1, nst=2**31), "bad_number"),
    (feature(1, time={"ms": 1}), "bad_number"),
]


def test_single_invalid_feature_invalidates_document(spark):
    parsed_df = parse_documents(
        documents(
            spark,
            *[document(feature(2), invalid) for invalid, _ in INVALID_FEATURE_CASES],
        )
    )
    assert collect_sorted_rows(parsed_df, "number", "reason") == list(
        enumerate(reason for _, reason in INVALID_FEATURE_CASES)
    )
    assert explode_valid_features(parsed_df).isEmpty()


def test_invalid_feature_does_not_affect_adjacent_features(spark):
    mixed_features = [
        entry
        for invalid, _ in INVALID_FEATURE_CASES
        for entry in (invalid, feature(2, nst=3))
    ]
    features_df = explode_all_features(
        parse_documents(documents(spark, document(*mixed_features)))
    )
    rows = features_df.orderBy("position").collect()
    assert [(json.loads(row.raw), row.reason) for row in rows[0::2]] == [
        (json.loads(json.dumps(invalid)), reason)
        for invalid, reason in INVALID_FEATURE_CASES
    ]
    assert {
        (row.reason, row.raw, row.id, row.properties.nst) for row in rows[1::2]
    } == {(None, None, "aa2", 3)}


def test_validates_top_level_document_structure(spark):
    valid_docs = [
        "{}",
        '{"features": []}',
        '{"metadata": 7, "other": {"features": null}}',
    ]
    invalid_docs = ['{"features": null}', '{"features": {}}', '{"features": ""}']
    invalid_docs += ["[]", "[{}]", "null", '""']
    parsed_df = parse_documents(documents(spark, *valid_docs, *invalid_docs))
    first_invalid = len(valid_docs)
    assert collect_sorted_rows(
        explode_all_features(parsed_df, "number"), "number", "position", "reason"
    ) == [
        (number, -1, "bad_document")
        for number in range(first_invalid, first_invalid + len(invalid_docs))
    ]


def expected_reasons(text: str) -> list[str | None] | None:
    """Return each feature's rejection reason using Python's parser, or None for invalid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_double(value):
        if isinstance(value, str):
            return re.fullmatch(
                r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
            )
        return value is None or (type(value) in (int, float) and math.isfinite(value))

    def get_rejection_reason(item):
        if not isinstance(item, dict) or not isinstance(item.get("properties"), dict):
            return "no_properties"
        if not isinstance(item.get("geometry"), dict):
            return "no_geometry"
        coordinates = item["geometry"].get("coordinates")
        felt = item["properties"].get("felt")
        if not isinstance(coordinates, list) or len(coordinates) < 3:
            return "few_coordinates"
        is_valid_count = felt is None or (type(felt) is int and abs(felt) < 2**31)
        doubles = [item["properties"].get("mag"), *coordinates[:3]]
        return None if is_valid_count and all(map(is_double, doubles)) else "bad_number"

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    features = value.get("features", []) if isinstance(value, dict) else None
    return (
        list(map(get_rejection_reason, features))
        if isinstance(features, list)
        else ["bad_document"]
    )


def test_fuzzed_documents_match_python_reference_parser(spark):
    rng = random.Random(0)
    replacements = [None, True, 0, -7, 2**40, 1.0, 1e-9, "", "3", "0x1", "{}"]
    replacements += [[], [[]], [{}], {}, {"a": []}]

    def corrupt(value):
        if rng.random() < 0.04:
            return rng.choice(replacements)
        if isinstance(value, dict):
            return {
                key: corrupt(item) for key, item in value.items() if rng.random() > 0.02
            }
        return [corrupt(item) for item in value] if isinstance(value, list) else value

    valid_feature = {
        "properties": {"felt": 1, "mag": 2.5},
        "geometry": {"coordinates": [1, 2.5, "3", 4]},
    }
    texts = [
        json.dumps(corrupt({"features": [valid_feature] * 3, "bbox": [1]}))
        for _ in range(3_000)
    ]
    for text in texts[:1_500]:
        offset = rng.randrange(len(text) + 1)
        texts.append(
            text[:offset]
            + rng.choice('{}[]",:\\0e.- \n')
            + text[offset + rng.randrange(2) :]
        )

    parsed_df = parse_documents(documents(spark, *texts), known_json=False)
    for number, reasons in parsed_df.select("number", "entries.fault").collect():
        assert reasons == expected_reasons(texts[number]), texts[number]


def test_reads_whole_files_and_validates_against_metadata(spark, tmp_path):
    metadata = {"generated": 1999, "api": "1.0", "count": 204}
    texts = [
        json.dumps({"metadata": metadata, "features": [feature(1)] * 2}, indent=4),
        document(metadata={"generated": 1.0, "api": 1, "count": "0"}),
        document(None, metadata=metadata),
        document(feature(1))[:-1],
    ]
    (tmp_path / "20240817").mkdir()
    for number, content in enumerate(texts):
        (tmp_path / "20240817" / f"{number}.json").write_text(content)
    summary_df = describe_documents(read_document_files(spark, str(tmp_path)), "path")
    assert [row[1:] for row in collect_sorted_rows(summary_df)] == [
        ("sound", "1970-01-01 00:00:01", "1.0", 204, 2, False),
        ("sound", None, None, None, 0, None),
        ("unsound", None, None, None, None, None),
        ("not_json", None, None, None, None, None),
    ]


def test_small_files_are_listed_on_executors_and_read_by_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    texts = sorted(map(str, range(200 * parallelism)))
    for content in texts:
        (tmp_path / f"{content}.json").write_text(content)
    files_df = read_document_files(spark, str(tmp_path))
    assert collect_sorted_rows(files_df, "document") == texts
    assert files_df.rdd.getNumPartitions() <= parallelism
    assert not any(name.endswith(".json") for name in files_df.inputFiles())


def test_directory_and_glob_return_same_files_and_paths(spark, tmp_path):
    visible = ["a b#?%41[1]{2}+=&'", "é 地", "deep/er/file.gz", "_day=1/file"]
    hidden = [
        "_SUCCESS",
        ".draft",
        "_temporary/file",
        "deep/.old/file",
        "file._COPYING_",
    ]
    contents = {name: name.encode() for name in visible + hidden}
    contents |= {"empty": b"", "latin": b"\xe9", "large": b" " * 3_000_000}
    for name, content in contents.items():
        (tmp_path / "the 100% run" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "the 100% run" / name).write_bytes(content)
    files = collect_sorted_rows(read_document_files(spark, f"{tmp_path}/the 100% run"))
    assert len(files) == len(contents) - len(hidden)
    # Glob patterns are only handled by Spark's built-in reader.
    assert files == collect_sorted_rows(read_document_files(spark, f"{tmp_path}/the*"))
    (tmp_path / "no files").mkdir()
    assert collect_sorted_rows(read_document_files(spark, f"{tmp_path}/no files")) == []


def test_invalid_features_are_reported_and_fail_strict_flatten(spark):
    rows = [make_delivery(1, 1), make_delivery(2, 2, coordinates=[1, 2])]
    rows.append(make_delivery(3, 3) | {"properties": None})
    features_df = make_input_df(spark, FEED_FEATURES, rows)
    assert collect_sorted_rows(flatten(features_df, "receipt_id"), "receipt_id") == [1]
    assert collect_sorted_rows(
        get_invalid_features(features_df), "receipt_id", "reason"
    ) == [
        (2, "few_coordinates"),
        (3, "no_properties"),
    ]
    assert (
        flatten(make_input_df(spark, FEED_FEATURES, rows[:1]), strict=True).count() == 1
    )
    with pytest.raises(PySparkException, match="Broken feature"):
        flatten(features_df, strict=True).count()
