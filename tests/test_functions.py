"""Tests for column expressions against hand-computed expected values."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quakelake.functions import feed_json, geo, places, times
from quakelake.functions.events import ascii_lower, list_entries
from tests.builders import make_event, make_events_df, collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(request, spark, settings):
    """Return a helper that evaluates an expression on each value, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def evaluate(expression, values, sql_type="string"):
        value_col = F.explode(F.lit(list(values)).cast(f"array<{sql_type}>")).alias(
            "value"
        )
        result_df = spark.range(1).select(value_col).select(expression(F.col("value")))
        return [row[0] for row in result_df.collect()]

    return evaluate


# Each case is (place, expected area, expected region_or_place, expected region).
AREA_CASES = [
    ("3 km N of Alpha, XX", " Alpha, XX", "XX", "XX"),
    ("Mid Ridge", None, "Mid Ridge", "Unknown"),
    (" Mid Ridge ", None, " Mid Ridge ", "Unknown"),
    ("off the coast of Beta", "f the coast ", "off the coast of Beta", "Unknown"),
    ("9 km S of Gulf of Gamma", " Gulf ", "9 km S of Gulf of Gamma", "Unknown"),
    ("4 km E of Hofn, Iceland", " H", "Iceland", "Iceland"),
    ("Gulf Of Delta", None, "Gulf Of Delta", "Unknown"),
    ("2 km W of Ōtaki, NZ", " Ōtaki, NZ", "NZ", "NZ"),
    ("a, b,\tc d\N{NO-BREAK SPACE}\n\N{IDEOGRAPHIC SPACE}", None, "c d", "c d"),
    ("tail,", None, "", ""),
    ("ends of", "", "ends of", "Unknown"),
    ("ofof", "", "ofof", "Unknown"),
    ("", None, "", "Unknown"),
    (None, None, None, "Unknown"),
]


def test_extracts_area_and_region(apply):
    inputs, *expected = map(list, zip(*AREA_CASES))
    extractors = (places.area, places.region_or_place, places.region)
    assert [apply(extractor, inputs) for extractor in extractors] == expected


def test_only_load_region_extractors_strip_ascii_separators(apply):
    extractors = (places.region_or_place, places.region_or_unknown, places.region)
    assert [apply(extractor, ["a,\x1c b\x1f "]) for extractor in extractors] == [
        ["b"],
        ["b"],
        ["\x1c b\x1f"],
    ]


def test_parses_place_components(apply):
    cases = {
        "4 km E of Isle of Kofra, XX": (4, "E", "Isle of Kofra", "XX"),
        "007km NNW of a, b , ": (7, "NNW", "a, b", None),
        "4  km E of Town": (None, None, "4  km E of Town", None),
        "4 km e of Town": (None, None, "4 km e of Town", None),
        "x\n4 km E of Town": (None, None, "x\n4 km E of Town", None),
        "1 km N of ,XX": (1, "N", None, "XX"),
        "": (None, None, None, None),
    }
    assert apply(lambda place: F.struct(*places.parse_place(place)), cases) == list(
        cases.values()
    )


def test_formats_epoch_milliseconds_as_utc_string(apply):
    cases = {
        0: "1970-01-01 00:00:00",
        999: "1970-01-01 00:00:00",
        -1: "1969-12-31 23:59:59",
        1700000000999: "2023-11-14 22:13:20",
        1710037800000: "2024-03-10 02:30:00",
        -2208988800000: "1900-01-01 00:00:00",
        None: None,
    }
    assert apply(times.utc_text, cases, "bigint") == list(cases.values())


def test_parses_timestamp_strings_as_utc(apply):
    inputs = ["2024-03-10 02:30:00", "1969-12-31 23:59:59", "pending", None]
    expected_dates = [dt.date(2024, 3, 10), dt.date(1969, 12, 31), None, None]
    assert apply(times.text_seconds, inputs) == [1710037800, -1, None, None]
    assert apply(times.text_date, inputs) == expected_dates
    assert (
        apply(lambda text: times.utc_date(times.parse_utc_timestamp(text)), inputs)
        == expected_dates
    )


def test_is_json_requires_exactly_one_complete_value(apply):
    valid = ["{}", " [1, 2]\n", "null", '"a"', "-1.5e3", '{"a": {"a": 1}}']
    invalid = [
        None,
        "",
        " ",
        "{",
        "[1",
        "{} x",
        "{}{}",
        "1,2",
        "1] x",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
    ]
    invalid += ["01", '"a\nb"', "<html>", '1, "a": 2']
    assert apply(feed_json.is_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_single_line_preserves_json_value(apply):
    value = {"text": "a\nb\N{LINE SEPARATOR}c\\\N{NEXT LINE}", "big": 10**30}
    pretty_json = json.dumps(value, indent=2, ensure_ascii=False).replace("\n", "\r\n")
    (line,) = apply(feed_json.single_line, [pretty_json])
    assert line.splitlines() == [line]
    assert json.loads(line) == value


def test_list_entries_and_ascii_lower(apply):
    assert apply(list_entries, [",a,,b, a,a,", "a", "", None]) == [
        ["a", "b", " a"],
        ["a"],
        [],
        [],
    ]
    assert apply(ascii_lower, ["ML ", "Öb"]) == ["ml ", "Öb"]


def test_boundary_coordinates_map_to_valid_grid_cells(spark):
    boundary_events = [
        make_event(1, lat=90, lon=180),
        make_event(2, lat=-90, lon=-180),
        make_event(3, lat=-0.1, lon=179.9),
    ]
    cells_df = make_events_df(spark, boundary_events).select("code", *geo.grid_cell(4))
    assert collect_sorted_rows(cells_df) == [
        ("1", 359, -720),
        ("2", -360, -720),
        ("3", -1, 719),
    ]


def test_distance_handles_antimeridian_crossing(apply):
    def distance_to(lon):
        return geo.distance_km(F.lit(0), F.lit(179.5), F.lit(0), lon)

    assert apply(distance_to, [-179.5, -0.5], "double") == pytest.approx(
        [111.19493, 20015.087]
    )
