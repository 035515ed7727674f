"""Test feed fetching and parsing. All response bodies, including corrupt ones, are synthetic."""

import re
import uuid
from datetime import date
from io import BytesIO
from urllib.error import HTTPError

import pytest

from tests.builders import JULY, document, feature, response, make_responses_df, values
from tests.comparison import get_physical_plan
from tremorlake.plans.windows import plan_windows, schedule, window_requests
from tremorlake.quality.documents import profile_schema_drift
from tremorlake.reports.regions import top_regions
from tremorlake.schemas import FLAT_SCHEMA, POSITION_SCHEMA, RESPONSE_SCHEMA
from tremorlake.sources import features, feed, fetch
from tremorlake.sources.inputs import read_input


def test_with_verdict_classifies_responses(spark):
    cases = [
        (None, document(feature()), "no_answer"),
        (503, document(feature()), "http_error"),
        (200, None, "empty_body"),
        (200, " \N{EM SPACE}\n", "empty_body"),
        (200, "<html>Resting</html>", "malformed"),
        (200, document(feature())[:-9], "malformed"),
        (200, document(feature()) + " and more", "malformed"),
        (200, document(feature()) + '],"seal":0} and more', "malformed"),
        (200, f"[{document(feature())}]", "malformed"),
        (200, document(feature(tsunami="yes")), "malformed"),
        (200, document(feature(code=12)), "malformed"),
        (200, document(feature(place={"town": "Alpha"})), "malformed"),
        (200, document(feature(mag=float("nan"))), "malformed"),
        (200, "{}", "no_features"),
        (200, '{"features": null}', "no_features"),
        (200, document(), "no_events"),
        (
            200,
            "\n" + document(feature(felt=3.0, surprise=[1]), corrupt="no") + "\n",
            "ok",
        ),
    ]
    rows = (
        response(n, body, status=status) for n, (status, body, _) in enumerate(cases)
    )
    verdicts = values(
        feed.with_verdict(make_responses_df(spark, *rows)), "response_id", "verdict"
    )
    assert verdicts == [(n, verdict) for n, (_, _, verdict) in enumerate(cases)]


def test_metadata_status_accepts_string_or_number(spark):
    statuses = [200, 200.0, "200", "true", None, True, [200]]
    rows = (
        response(n, document(metadata={"status": status}))
        for n, status in enumerate(statuses)
    )
    valid_df = feed.parse_documents(make_responses_df(spark, *rows)).filter("fits")
    parsed_statuses = values(valid_df, "response_id", "document.metadata.status")
    assert parsed_statuses == list(enumerate(["200", "200.0", "200", "true", None]))


def test_later_failure_does_not_replace_usable_response(spark):
    responses_df = make_responses_df(
        spark,
        response(1, document(feature()), request_id=10),
        response(2, document(), request_id=10),
        response(3, "Resting", request_id=10),
        response(4, None, request_id=20, status=None),
        response(5, "Busy", request_id=20, status=429),
    )
    final_df = feed.select_final_responses(responses_df)
    assert values(final_df, "request_id", "response_id", "usable") == [
        (10, 2, True),
        (20, 5, False),
    ]


def test_flattened_features_include_coordinates_and_document_metadata(spark):
    body = document(
        feature("a", (-150.5, 61.25, 10)), feature("b", (1, 2)), feature("c", None)
    )
    documents_df = feed.get_usable_documents(
        make_responses_df(spark, response(1, body))
    )
    flat_df = features.flatten_features(features.explode_features(documents_df, []))

    assert set(flat_df.columns) == {"feature_no", *FLAT_SCHEMA.names}
    assert values(flat_df, "feature_no", *POSITION_SCHEMA.names, "metadata_status") == [
        (1, 61.25, -150.5, 10.0, "200"),
        (2, 2.0, 1.0, None, "200"),
        (3, None, None, None, "200"),
    ]


def test_parses_body_once_and_prunes_columns_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        top_regions(read_input(spark, sample_dir, "feed_responses"))
    )
    assert plan.count("from_json(") == 1
    assert "EqualTo(http_status,200)" in plan
    assert re.search(
        r"Exchange\nInput \[3\]: \[request_id#\w+, response_id#\w+, places#\w+\]", plan
    )


@pytest.fixture
def requests(spark):
    return window_requests(
        plan_windows(schedule(spark, "monthly", [1], JULY[0], date(2019, 9, 1)))
    )


def test_retries_only_missing_responses_and_transient_errors(requests):
    responses_by_month = {
        "07": [(503, "Busy"), (200, "{}")],
        "08": [(400, "Too many")],
        "09": [(None, None)] * 3,
    }

    def fake_transport(url):
        return responses_by_month[url.partition("starttime=2019-")[2][:2]].pop(0)

    responses_df = fetch.FeedClient(fake_transport, attempts=3, pause_seconds=0).fetch(
        requests
    )

    assert responses_df.schema == RESPONSE_SCHEMA
    assert len(set(values(responses_df, "response_id"))) == 6
    sorted_responses = values(
        responses_df, "window_start", "response_id", "http_status"
    )
    statuses = [(start.month, status) for start, _, status in sorted_responses]
    assert statuses == [(7, 503), (7, 200), (8, 400), (9, None), (9, None), (9, None)]


def test_rereading_responses_does_not_refetch(requests):
    responses_df = fetch.FeedClient(lambda url: (200, uuid.uuid4().hex)).fetch(requests)
    assert values(responses_df, "body") == values(responses_df, "body")


def test_http_get_returns_status_and_body(tmp_path, monkeypatch):
    (tmp_path / "feed.json").write_text("{}")
    assert fetch.http_get((tmp_path / "feed.json").as_uri()) == (200, "{}")
    assert fetch.http_get((tmp_path / "absent.json").as_uri()) == (None, None)

    def raise_rate_limit_error(url, timeout):
        raise HTTPError(url, 429, "Busy", {}, BytesIO(b"Wait"))

    monkeypatch.setattr(fetch, "urlopen", raise_rate_limit_error)
    assert fetch.http_get("https://quakes.example/query") == (429, "Wait")


def test_metadata_status_is_validated_independently_of_feature_status(spark):
    bodies = [
        '{"metadata":{"status":true},"features":[{"properties":{"status":"true"}}]}',
        '{"metadata":{"status":{"a":1,"a":2}},"features":[{"properties":{"status":"{"}}]}',
        '{"metadata":{"status":"true"},"features":[{}]}',
    ]
    classified_df = feed.with_verdict(
        make_responses_df(spark, *map(response, range(3), bodies))
    )
    assert values(classified_df, "response_id", "verdict") == [
        (0, "malformed"),
        (1, "malformed"),
        (2, "ok"),
    ]


def test_schema_drift_handles_duplicate_keys_and_ignores_stringified_json(spark):
    bodies = [
        '{"features":[{"properties":{"keep":1,"o":{"a":1,"a":2},"text":"{}"}},7,null]}',
        r'{"features":["{\"properties\":{\"hidden\":1}}",[{"properties":{"listed":1}}]]}',
    ]
    drift_df = profile_schema_drift(
        make_responses_df(spark, *map(response, range(2), bodies))
    )
    assert values(drift_df, "key_name", "value_kind", "features") == [
        ("keep", "number", 1),
        ("o", "object", 1),
        ("text", "string", 1),
    ]


def test_http_get_flags_non_utf8_body(tmp_path):
    # Synthetic corruption: the body contains an invalid UTF-8 byte.
    (tmp_path / "answer").write_bytes(b'{"features":[{"id":"\xe9"}]}')
    _, body = fetch.http_get((tmp_path / "answer").as_uri())
    assert body == r'Not UTF-8: {"features":[{"id":"\xe9"}]}'
