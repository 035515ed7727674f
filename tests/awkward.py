"""Small edge-case input tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the error pages and the corrupted documents.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    document,
    feature,
    make_legacy_row,
    message,
    ms,
    make_raw_row,
    response,
)
from tremorlake.functions.times import DAY_MS, EPOCH, HOUR_MS

LOAD_SCHEDULES = [
    ("monthly", [1], date(2019, 6, 1), date(2019, 12, 1)),
    ("fine", [15, 1, 7], date(2019, 6, 20), date(2019, 7, 8)),
    ("with space/and=signs", [7], date(2019, 7, 7), date(2019, 7, 7)),
    ("007", [28], date(2019, 12, 1), date(2020, 2, 28)),
    ("", [9, 10], date(2019, 7, 9), date(2019, 7, 10)),
    ("backwards", [1], date(2020, 1, 1), date(2019, 1, 1)),
]
WINDOWS = [
    ("monthly", date(2019, 6, 1), date(2019, 7, 1)),
    ("monthly", date(2019, 7, 1), date(2019, 8, 1)),
    ("monthly", date(2019, 7, 1), date(2019, 7, 10)),
    ("monthly", date(2019, 12, 1), date(2020, 1, 1)),
    ("Monthly", date(2019, 7, 1), date(2019, 8, 1)),
    ("fine", date(2019, 7, 1), date(2019, 7, 7)),
    ("fine", date(2019, 7, 7), date(2019, 7, 15)),
    ("with space/and=signs", date(2019, 7, 7), date(2019, 8, 7)),
    ("007", date(2019, 12, 28), date(2020, 1, 28)),
    ("", date(2019, 7, 9), date(2019, 7, 10)),
]

# The second timestamp falls in a daylight saving gap if read as Los Angeles local time.
TIMESTAMPS_MS = [
    *map(
        ms, ("1970-01-01", "2019-03-10T02:30", "2019-07-01", "2019-07-15", "2020-01-01")
    ),
    *[ms("2019-07-09T12:00")] * 4,
]
OFFSETS_MS = [0, 0, 0, 16_000, 6 * HOUR_MS, DAY_MS, -DAY_MS, 7 * DAY_MS, 30 * DAY_MS]
PLACES = [
    *["3 km N of Alpha, Rimevorra"] * 6,
    "Isle of 9 km of Beta,\tRIMEVORRA\N{NO-BREAK SPACE}",
    "a, b, Z\N{LATIN SMALL LETTER I WITH ACUTE}la",
    "Zi\N{COMBINING ACUTE ACCENT}la\n",
    "x, \N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "x, \N{VOLCANO}",
    "trailing,",
    "",
    None,
]
COORDINATES = [
    *[(10.0, 20.0)] * 3,
    (10.3, 20.2),
    (10.7, 20.6),
    (-0.0005, 0.00002),
    (5.0, 180.0),
    (5.1, -180.0),
    (5.2, 179.9),
    (90.0, 12.0),
    (89.9, -170.0),
    (120.0, 10.0),
    (None, 200.0),
    (None, None),
]
MALFORMED_BODIES = [
    None,
    "",
    " \n\N{EM SPACE}",
    "{}",
    "[]",
    "null",
    "<html>Service resting</html>",
    '{"features": null}',
    '{"features": {}}',
    '{"features": [5, {"properties": {"mag": 1}}]}',
    '{"features": []} trailing',
    '{"features": []}, {"features": []}',
    "{'features': []}",
    '{"features": [{"id": 7}]}',
    '{"features": [{"properties": {"code": 12, "Mag": [1], "extra": {"a": true}, "b": false}}]}',
    '{"features": [{"properties": {"tsunami": "yes"}}]}',
    '{"features": [{"properties": {"time": 1.5}}]}',
    '{"features": [], "metadata": {"status": true}}',
    '{"features": [{"id": "cut off"',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    schedule_columns = ("schedule_name", "cut_days", "first_start", "last_start")
    return {
        "load_schedules": [
            dict(zip(schedule_columns, schedule)) for schedule in LOAD_SCHEDULES
        ],
        "feed_responses": _random_responses(rng),
        "raw_quakes": _add_duplicates(rng, _random_raw_rows(rng)),
        "quake_updates": _add_duplicates(
            rng, [_random_message(rng, n) for n in range(400)]
        ),
        "legacy_warehouse": _add_duplicates(
            rng, [_random_legacy_row(rng) for _ in range(150)]
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Add duplicates and shuffle. The result is skewed: one row makes up about a third of it."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_event_id(rng: Random, ids: int = 400) -> str:
    return "hot" if rng.random() < 0.1 else f"e{rng.randrange(ids)}"


def _random_timestamp_ms(rng: Random) -> int:
    return (
        rng.choice(TIMESTAMPS_MS) + rng.choice(OFFSETS_MS) + rng.choice([0, 0, 1, -1])
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.08 else value


def _random_properties(rng: Random) -> dict:
    choice = rng.choice
    linked_ids = [
        f" {_random_event_id(rng)} ",
        f"unknown{rng.randrange(40)}",
        "",
        "",
        "",
        "",
    ]
    return {
        "mag": choice(
            [
                None,
                -9.99,
                -2.0,
                -0.3,
                0.0,
                1.25,
                1.25,
                1.3,
                4.0,
                4.5,
                5.0,
                6.0,
                6.5,
                10.0,
            ]
        ),
        "place": choice(PLACES),
        "time": _maybe_null(rng, _random_timestamp_ms(rng)),
        "updated": _maybe_null(rng, ms("2019-07-10") + choice([0, 1, 2, DAY_MS])),
        "tz": choice([None, 0, -480, 345, 1500]),
        "felt": choice([None, 0, -1, 3, 40]),
        "nst": choice([None, 0, 12, 13]),
        "cdi": choice([None, 2.5, 6.0]),
        "mmi": choice([None, 3.1]),
        "gap": choice([None, 0.0, 45.5, 360.0, 999.0]),
        "alert": choice([None, "green", "orange", "red", "RED"]),
        "status": choice(
            [None, "automatic", "AUTOMATIC", "reviewed", "Reviewed", "deleted"]
        ),
        "tsunami": choice([None, 0, 0, 1, -1]),
        "net": choice([None, "aa", "aa", "AA", "bb", ""]),
        "ids": _maybe_null(rng, f",{choice(linked_ids)},"),
        "sources": choice([None, "", ",aa,", ",bb, AA ,aa,", "cc,bb,aa,,"]),
        "types": choice([None, ",", ",origin,", "Origin, origin,\tmap"]),
        "type": choice(
            [
                None,
                "earthquake",
                "earthquake",
                "Earthquake",
                "quarry blast",
                " explosion",
            ]
        ),
    }


def _random_nested_values(rng: Random, felt_counts: list) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    point = [longitude, latitude, rng.choice([10.0, 0.0005, -1.25])]
    coordinates = rng.choice([point, point, point, point[:2], [*point, 1.0], [], None])
    return {
        **_random_properties(rng),
        "coordinates": coordinates,
        "felt": rng.choice(felt_counts),
    }


def _random_raw_rows(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(700):
        batch_id = rng.randrange(30)
        event_id = _random_event_id(rng)
        window = WINDOWS[batch_id % len(WINDOWS)][1:]
        position = (
            *rng.choice(COORDINATES),
            rng.choice([None, -1.0, 70.0, 300.0, 9999.0]),
        )
        rows[batch_id, event_id] = make_raw_row(
            event_id, batch_id, window, *position, **_random_properties(rng)
        )
    return list(rows.values())


def _random_message(rng: Random, update_id: int) -> dict:
    received_at = EPOCH + timedelta(
        milliseconds=_random_timestamp_ms(rng), microseconds=rng.choice([0, 700])
    )
    event_id = _maybe_null(rng, _random_event_id(rng, ids=80))
    values = _random_nested_values(rng, [None, 3.0, 3.0, math.nan, 2.5])
    row = message(update_id, event_id, received_at.isoformat(), **values)
    return {**row, "properties": _maybe_null(rng, row["properties"])}


def _random_responses(rng: Random) -> list[dict]:
    bodies = [(body, 200) for body in MALFORMED_BODIES]
    bodies += [
        (_random_document(rng), rng.choice([200] * 6 + [None, 503])) for _ in range(70)
    ]
    rows = []
    for response_id, (body, status) in enumerate(rng.sample(bodies, len(bodies))):
        request_id = rng.randrange(60)
        schedule, *window = WINDOWS[request_id % len(WINDOWS)]
        rows.append(response(response_id, body, request_id, status, window, schedule))
    return rows


def _random_document(rng: Random) -> str:
    features = [
        feature(
            _maybe_null(rng, _random_event_id(rng)),
            **_random_nested_values(rng, [None, 3, 3.0, 3, 2.5]),
        )
        for _ in range(rng.choice([0, 1, 8, 15]))
    ]
    features += rng.choice([[], features[:1], [None], [{}], [{"properties": None}]])
    top_level_fields = rng.choice(
        [
            {},
            {"metadata": None, "unknown": {"features": 1}},
            {"metadata": {"status": "200", "title": 'a "quoted"\r\nline \\'}},
            {"bbox": [20.0, 10.0, 10.0] * 2},
            {"bbox": [1]},
        ]
    )
    payload = json.loads(document(*features, **top_level_fields))
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_legacy_row(rng: Random) -> dict:
    raw_values = [
        None,
        "",
        "nan",
        "None",
        "10",
        "10.0",
        "-480.0",
        "-4.25",
        "1e3",
        "+5",
        " 5",
        "5.",
        "5\n",
    ]
    return make_legacy_row(
        _maybe_null(rng, _random_event_id(rng, ids=60)),
        stored=[rng.choice(raw_values + ["10.0"] * 12) for _ in range(3)],
        tz=rng.choice(raw_values),
        time=_maybe_null(
            rng, EPOCH + timedelta(milliseconds=_random_timestamp_ms(rng))
        ),
        updated=_maybe_null(rng, datetime(2019, 7, rng.choice([10, 11]))),
        status=rng.choice([None, "automatic", "reviewed"]),
        region=rng.choice([None, "", "Beta", " Beta"]),
    )
