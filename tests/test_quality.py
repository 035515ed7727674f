from tests.builders import (
    JULY,
    document,
    make_events_df,
    feature,
    make_raw_df,
    make_raw_row,
    response,
    make_responses_df,
    values,
)
from tremorlake.quality import documents, places, validation
from tremorlake.schemas import RAW_BATCH_SCHEMA


def test_unusable_responses_are_quarantined_with_body_and_window(spark, lake):
    # The error response body is synthetic.
    responses_df = make_responses_df(
        spark,
        response(1, "Resting", request_id=9),
        response(2, document(feature()), request_id=9),
    )
    audit_df = documents.audit_responses(responses_df, lake.unusable_responses)

    assert values(audit_df) == [(1, 9, "malformed", None, False), (2, 9, "ok", 1, True)]
    quarantined = values(
        lake.unusable_responses.read(), "window_start", "verdict", "body"
    )
    assert quarantined == [(JULY[0], "malformed", "Resting")]


def test_bounding_box_check_ignores_incomplete_coordinates(spark):
    features = feature("a", (1, 5, 9)), feature("a", (3, 2, 8)), feature("b", (99, 99))
    bodies = [
        document(*features, bbox=[1, 2, 8, 3, 5, 9]),
        document(*features, bbox=[1, 2, 8, 99, 99, 9], metadata={"count": 2}),
        document(features[2], bbox=[0] * 6, metadata={}),
    ]
    checks_df = documents.check_envelopes(
        make_responses_df(spark, *map(response, range(3), bodies))
    )
    assert values(checks_df, "response_id", "count_ok", "bbox_ok", "repeated_ids") == [
        (0, True, True, 1),
        (1, False, False, 1),
        (2, None, None, 0),
    ]


def test_quarantine_preserves_columns_and_rerun_clears_corrected_rows(spark, tmp_path):
    paths = str(tmp_path / "passed"), str(tmp_path / "quarantine")
    raw_df = make_raw_df(
        spark,
        make_raw_row("good", status=None),
        make_raw_row("bad", latitude=None, longitude=181.0),
    )

    valid_table, quarantine_table = validation.quarantine_invalid_rows(raw_df, *paths)

    assert valid_table.read().columns == RAW_BATCH_SCHEMA.names
    assert quarantine_table.read().columns == [*RAW_BATCH_SCHEMA.names, "reasons"]
    assert values(valid_table.read(), "id") == ["good"]
    assert values(quarantine_table.read(), "id", "reasons") == [
        ("bad", "no_position,bad_position")
    ]

    validation.quarantine_invalid_rows(
        make_raw_df(spark, make_raw_row("good"), make_raw_row("bad")), *paths
    )
    assert (valid_table.read().count(), quarantine_table.read().count()) == (2, 0)


def test_flags_coordinates_that_match_their_region_only_when_swapped(spark):
    events_df = make_events_df(
        spark,
        *(make_raw_row(f"usual {n}", latitude=10.0, longitude=60.0) for n in range(10)),
        make_raw_row("swapped", latitude=60.0, longitude=10.0),
        make_raw_row("merely far", latitude=-40.0, longitude=10.0),
        make_raw_row("another region", place="Gamma", latitude=60.0, longitude=10.0),
    )
    swapped_df = places.find_swapped_coordinates(events_df)
    assert values(swapped_df, "id", "events_here", "events_there") == [
        ("swapped", 1, 10)
    ]


def test_region_aliases_match_on_shared_towns_and_exclude_neighboring_regions(spark):
    place_names = ["Alpha, Beta"] * 3 + ["Alpha, BET", "Alpha, Gamma", "Delta, Gamma"]
    raw_df = make_raw_df(
        spark,
        *(
            make_raw_row(place=f"{n} km N of {name}")
            for n, name in enumerate(place_names)
        ),
    )
    assert values(places.find_region_aliases(raw_df)) == [("BET", "Beta", 1, 1.0)]
