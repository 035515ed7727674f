"""Check box-based neighbor searches against brute force, with low limits to force box splits."""

import math
from random import Random

import pytest

from tests.builders import make_events_df, ms, make_raw_row
from tremorlake.operators import boxes
from tremorlake.operators.boxes import PartnerRange, as_points
from tremorlake.operators.neighbors import (
    count_partners,
    latest_partners,
    nearest_partners,
)

GRADE_PREDICATES = {
    "lower": lambda probe_grade, candidate_grade: candidate_grade < probe_grade,
    "higher": lambda probe_grade, candidate_grade: candidate_grade > probe_grade,
    "other": lambda probe_grade, candidate_grade: candidate_grade != probe_grade,
}


@pytest.fixture(scope="module")
def events():
    """Generate dense clusters at the antimeridian, the pole, and one exact time and location."""
    rng, start_ms = Random(3), ms("2019-07-09")

    def sample_time_and_position():
        cluster = rng.randrange(3)
        time_ms = start_ms + rng.randrange(40) * 500
        if cluster == 0:
            return start_ms + 10_000, 0.1, 179.9
        if cluster == 1:
            return (
                time_ms,
                rng.uniform(-0.5, 0.5),
                (rng.uniform(179.5, 180.5) + 180) % 360 - 180,
            )
        return time_ms, rng.uniform(89.5, 90), rng.uniform(-180, 180)

    columns = ("id", "time", "latitude", "longitude", "mag", "net")
    return [
        dict(
            zip(
                columns,
                (
                    f"e{n}",
                    *sample_time_and_position(),
                    float(rng.randrange(5)),
                    rng.choice("aabc"),
                ),
            )
        )
        for n in range(600)
    ]


@pytest.fixture
def cuts(monkeypatch):
    """Spy on `boxes.cut` and return a list that records one entry per call."""
    calls, original_cut = [], boxes.cut
    monkeypatch.setattr(
        boxes, "cut", lambda *args: calls.append(1) or original_cut(*args)
    )
    return calls


def make_points_df(spark, events, grade_col):
    rows = (
        make_raw_row(event["id"], **{k: v for k, v in event.items() if k != "id"})
        for event in events
    )
    return as_points(make_events_df(spark, *rows), grade_col)


def haversine_km(a, b) -> float:
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    delta_lon = math.radians(b["longitude"] - a["longitude"])
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def brute_force_neighbors(events, search_range, grade_col):
    """Yield (event, neighbors) for events with neighbors, sorting neighbors by time gap, then ID."""
    for probe in events:
        neighbors = [
            candidate
            for candidate in events
            if search_range.edges_ms[0]
            <= candidate["time"] - probe["time"]
            < search_range.edges_ms[-1]
            and GRADE_PREDICATES[search_range.grade](
                probe[grade_col], candidate[grade_col]
            )
            and haversine_km(probe, candidate) <= search_range.radius_km
        ]
        if neighbors:
            yield probe, sorted(
                neighbors, key=lambda e: (abs(e["time"] - probe["time"]), e["id"])
            )


def test_counts_neighbors_per_time_band(spark, events, cuts):
    search_range = PartnerRange(60, (1, 2001, 15_001), "lower")
    points_df = make_points_df(spark, events, "mag")
    expected = {}
    for probe, neighbors in brute_force_neighbors(events, search_range, "mag"):
        first_band_count = sum(
            neighbor["time"] - probe["time"] <= 2000 for neighbor in neighbors
        )
        expected[probe["id"]] = (
            [first_band_count, len(neighbors) - first_band_count],
            max(e["mag"] for e in neighbors),
        )

    count_rows = count_partners(points_df, points_df, search_range, limit=3).collect()
    assert {row.id: (row.partners, row.top_grade) for row in count_rows} == expected
    assert len(cuts) >= 2


def test_finds_nearest_neighbor_in_time_from_another_network(spark, events, cuts):
    search_range = PartnerRange(50, (-4000, 0, 4001), "other")
    points_df = make_points_df(spark, events, "net")
    expected = {
        probe["id"]: (
            nearest["id"],
            nearest["time"] - probe["time"],
            pytest.approx(haversine_km(probe, nearest), abs=1e-9),
            1 + len(others),
        )
        for probe, (nearest, *others) in brute_force_neighbors(
            events, search_range, "net"
        )
    }
    nearest_rows = nearest_partners(
        points_df, points_df, search_range, limit=4
    ).collect()
    assert {row.id: tuple(row)[1:] for row in nearest_rows} == expected
    assert len(cuts) >= 2


def test_finds_latest_preceding_neighbor_with_higher_magnitude(spark, events):
    search_range = PartnerRange(40, (-16_000, 0), "higher")
    points_df = make_points_df(spark, events, "mag")
    expected = dict.fromkeys(event["id"] for event in events)
    expected |= {
        probe["id"]: neighbors[0]["id"]
        for probe, neighbors in brute_force_neighbors(events, search_range, "mag")
    }
    latest_rows = latest_partners(
        points_df, points_df, search_range, limit=10
    ).collect()
    assert len(latest_rows) == len(events)
    assert {row.id: row.partner_id for row in latest_rows} == expected


def test_rejects_time_band_spanning_probe_time():
    with pytest.raises(ValueError, match="one side"):
        PartnerRange(10, (-5, 5), "other")
