"""Small random input tables, sampled from a few values to make ties and edge cases frequent.

All data is synthetic, and some documents are intentionally malformed.
"""

import datetime as dt
import json
import random
from itertools import count

from tests.builders import (
    DAY,
    HOUR,
    START_MS,
    make_event,
    feature,
    timestamp_at,
    make_request,
    response,
    text,
)

PLACES = [
    *["3 km N of Alpha, XX"] * 6,
    "12km SSW of Alpha, XX",
    "5 km E of Beta,\N{NO-BREAK SPACE}Ōtaki\t",
    "5 km E of Beta, O\N{COMBINING MACRON}taki",
    "123456 km N of Isle of Kofra, a, b",
    'off the "coast"\nof Gamma\N{LINE SEPARATOR},',
    "1 km N of \N{VOLCANO}",
    "1 km N of \N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "ends of",
    "Gulf Of Delta",
    "",
    None,
]
MAGNITUDES = [
    None,
    -9.99,
    -3.0,
    -0.0,
    0,
    1.25,
    2.5,
    2.5,
    3,
    3,
    4.4,
    5,
    5.1,
    5.1,
    6.5,
    7.2,
    10,
    3e38,
]

# Event cluster centers: an ordinary location, both sides of the antimeridian, and both poles.
LOCATIONS = [(10, 20)] * 3 + [(-5, 180), (-5, -180), (90, 0), (89.95, 170), (-90, 33)]
INVALID_LOCATIONS = [
    (None, None),
    (10.0, None),
    (95.0, 20.0),
    (10.0, -181.0),
    (-3e38, 3e38),
    (0.0, 0.0),
]

# Offsets in seconds around the boundaries of the analysis windows.
TIME_OFFSETS = [0, 0, 1, 16, 17, 6 * HOUR, 6 * HOUR + 1, DAY, 7 * DAY, 7 * DAY + 1]
EDGE_CASE_TIMES = [
    None,
    "1969-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "2025-07-01 00:00:00",
]
EDGE_CASE_TIMES += ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
EDGE_CASE_EPOCH_MS = [None, -1, -2_208_988_800_000, 4_133_980_799_999]

MONTHLY_RUNS = [dt.date(2024, 8, day) for day in (1, 10, 20, 29)]
DAILY_RUNS = [dt.date(2024, 8, day) for day in (1, 2, 4)]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    load_times = [
        timestamp_at(day * DAY + second)
        for day in (2, 3, 6, 7, 20, 37)
        for second in (0, 1e-6)
    ]
    run_dates = [dt.date(2024, 7, 4), dt.date(2024, 7, 5), dt.date(2024, 8, 9)]
    return {
        "quake_history": _random_flat_events(rng, 700, "insert_dt", load_times),
        "quake_batch": _random_flat_events(rng, 200, "run_date", run_dates),
        "feed_features": _random_deliveries(rng, 400),
        **_random_recorded_feed(rng),
    }


def _random_position(rng: random.Random) -> tuple:
    if rng.random() < 0.08:
        return rng.choice(INVALID_LOCATIONS)
    center = rng.choice(LOCATIONS)
    lat, lon = (
        value + rng.choice([0, 0.03125, 0.25]) * rng.randint(-3, 3) for value in center
    )
    return max(-90, min(90, lat)), max(-180, min(180, lon))


def _random_offset_seconds(rng: random.Random) -> int:
    return (
        rng.choice([-35, -5, 0, 1, 29, 36]) * DAY
        + rng.choice(TIME_OFFSETS)
        + rng.choice(TIME_OFFSETS)
    )


def _random_properties(rng: random.Random, num_codes: int) -> dict:
    # Network "a" with code "a1" has the same ID as network "aa" with code "1".
    def random_key():
        net = rng.choice(["aa", "aa", "bb", "Bb", "a", ""])
        return (
            net,
            f"{'a' if net == 'a' else rng.choice(['', '0'])}{rng.randrange(num_codes)}",
        )

    net, code = random_key()
    return {
        "net": net,
        "code": code,
        "place": rng.choice(PLACES),
        "mag": rng.choice(MAGNITUDES),
        "type": rng.choice(
            [*["earthquake"] * 6, "Earthquake", "quarry blast", "explosion", None]
        ),
        "status": rng.choice(["automatic", "AUTOMATIC", "reviewed", "reviewed ", None]),
        "magType": rng.choice(["ml", "ML", "mb ", None]),
        "ids": rng.choice(
            [None, "", f",{net}{code},", f"{net}{code},,{''.join(random_key())}"]
        ),
        "types": rng.choice([None, "", ",origin,", ",origin,origin, phase,", "phase"]),
        "alert": rng.choice([None, None, "green", "orange", "RED"]),
        "felt": rng.choice([None, -1, 0, 2**31 - 1]),
        "sig": rng.choice([None, 0, 0, 7]),
        "tsunami": rng.choice([None, 0, 1, 2]),
        "cdi": rng.choice([None, 1.0, 3.3, 9.0]),
        "mmi": rng.choice([None, None, 4.5]),
    }


def _random_flat_events(
    rng: random.Random, size: int, load_column: str, load_values: list
) -> list[dict]:
    """Generate flat events where rows with the same load, key and `updated` are exact duplicates."""
    rows_by_key = {}
    for _ in range(size):
        lat, lon = _random_position(rng)
        depth = rng.choice(
            [None, -3e38, -11.0, -0.0, 0.0, 0.1, 5.0, 33.3, 800.0, 801.0]
        )
        row = make_event(
            at=_random_offset_seconds(rng),
            lat=lat,
            lon=lon,
            depth=depth,
            **_random_properties(rng, 70),
        )
        row["updated"] = rng.choice([None, text(0), text(DAY), text(50 * DAY)])
        row[load_column] = rng.choice(
            load_values[:2] + load_values[-1:] if row["net"] == "bb" else load_values
        )
        if rng.random() < 0.08:
            row["time"] = rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.02:
            row["geometry"] = None
        rows_by_key[row["net"], row["code"], row["updated"], row[load_column]] = row
    return _with_copies(rng, list(rows_by_key.values()))


def _random_feature(rng: random.Random, num_codes: int) -> dict:
    lat, lon = _random_position(rng)
    time_ms = START_MS + _random_offset_seconds(rng) * 1000 + rng.choice([0, 0, 1])
    record = feature(
        coordinates=[lon, lat, rng.choice([None, 7, 12.3])],
        time=rng.choice([time_ms] * 20 + EDGE_CASE_EPOCH_MS),
        updated=rng.choice(
            [None, -1, *[START_MS + ms for ms in (0, 999, 1000, 60 * DAY * 1000)]]
        ),
        **_random_properties(rng, num_codes),
    )
    record["id"] = record["properties"]["net"] + record["properties"]["code"]
    if rng.random() < 0.05:
        record["properties"][rng.choice(["net", "code"])] = None
    return record


def _random_deliveries(rng: random.Random, size: int) -> list[dict]:
    malformed_overrides = [
        {"properties": None},
        {"geometry": None},
        *[
            {"geometry": {"coordinates": c}}
            for c in (None, [], [20, 10], [20, 10, 5, 1])
        ],
    ]
    rows = [
        _random_feature(rng, 12)
        | {
            "receipt_id": size - index,
            "received_at": timestamp_at(_random_offset_seconds(rng)),
        }
        | rng.choice(malformed_overrides + [{}] * 50)
        for index in range(size)
    ]
    return _with_copies(rng, rows)


def _random_response_body(rng: random.Random) -> str | None:
    features = [_random_feature(rng, 4) for _ in range(rng.randrange(12))]
    if rng.random() < 0.2:
        edge_case_properties = {"mag": "1.5e0", "gap": 90, "extra": {"a": []}}
        features.append(
            feature(1, coordinates=[1, "2", 3, "x"], **edge_case_properties)
        )
    if rng.random() < 0.2:
        invalid_features = [
            None,
            7,
            {"id": "x", "properties": []},
            {"properties": {}, "geometry": "here"},
        ]
        invalid_features += [
            feature(2, coordinates=c) for c in (None, {}, [1, 2], [1, True, 3])
        ]
        invalid_features += [
            feature(3, **overrides)
            for overrides in ({"felt": "1"}, {"nst": 1.0}, {"mag": " 1"})
        ]
        features.insert(rng.randint(0, len(features)), rng.choice(invalid_features))
    well_formed_metadata = {"generated": -1, "api": "1.0", "count": len(features)}
    metadata = rng.choice([None, "", well_formed_metadata, {"api": 1, "count": "2"}])
    body = json.dumps(
        {"metadata": metadata, "features": features + features[:1]},
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_bodies = [
        None,
        "",
        " \n",
        "<html>",
        body[:-1],
        body + "}",
        f"[{body}]",
        "null",
        "{}",
    ]
    malformed_bodies += ['{"features": null}', '{"features": {}}']
    return rng.choice(malformed_bodies) if rng.random() < 0.25 else body


def _random_recorded_feed(rng: random.Random) -> dict[str, list[dict]]:
    runs = [("all_month", day) for day in MONTHLY_RUNS] + [
        ("all_day", day) for day in DAILY_RUNS
    ]
    runs += [("4.5/week: *", DAILY_RUNS[0]), ("", DAILY_RUNS[0])]
    ids = count(1)
    requests = [
        make_request(next(ids), run_date, feed, f"https://feeds.example/{shard}")
        for feed, run_date in runs
        for shard in (1, 1, 2, 3, 4, 5)
    ]
    responses = [
        response(
            next(ids),
            request_id,
            _random_response_body(rng),
            status,
            at=rng.randrange(3),
        )
        for request_id in range(len(requests) + 1)
        for status in rng.choices(
            [*[200] * 12, 203, 500, None], k=rng.choice([0, 1, 2, 2, 3, 4])
        )
    ]
    return {"feed_requests": requests, "feed_responses": responses}


def _with_copies(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add duplicates and shuffle, skewing the data so one row makes up about a third of it."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows
