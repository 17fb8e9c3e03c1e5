"""Tests for parsing and validating JSON documents. The malformed documents are synthetic test data."""

from dockside.operators import documents
from tests.support import (
    T0,
    make_payload_row,
    make_df,
    stations_body,
    station,
    status,
    collect_tuples,
    weather_body,
)


def make_payloads_df(spark, feed, bodies):
    return make_df(
        spark,
        "feed_payloads",
        [
            make_payload_row(batch_id, feed, body)
            for batch_id, body in enumerate(bodies)
        ],
    )


def collect_in_batch_order(df, column):
    return [row[0] for row in collect_tuples(df.orderBy("batch_id"), column)]


def test_parsing_requires_strict_and_complete_json(spark):
    valid_bodies = ['{"a": 1}', ' {"a": 1}\n', '{"a": 0, "a": 1}']
    invalid_bodies = [
        None,
        "",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": 1}{"a": 1}',
    ]
    invalid_bodies += ['{"a": 1,}', "{'a': 1}", '{"a": NaN}']
    parsed_df = documents.with_parsed_document(
        make_df(
            spark, "payload string", [(body,) for body in valid_bodies + invalid_bodies]
        )
    )
    actual = dict(collect_tuples(parsed_df.selectExpr("payload", "to_json(document)")))
    assert actual == dict.fromkeys(valid_bodies, '{"a":1}') | dict.fromkeys(
        invalid_bodies
    )


def test_station_rules_check_json_types(spark):
    cases = [
        (station("0"), None),
        (station(7, lat=" 40.7 ", capacity=0), None),
        (station(0), "station_id"),
        (station(7.0), "station_id"),
        (station(2**63), "station_id"),
        (station(None, name=""), "station_id"),
        (station("a", name=5), "name"),
        (station("a", lat=True), "coordinates"),
        (station("a", lon="nan"), "coordinates"),
        (station("a", capacity=5.0), "capacity"),
        (station("a", capacity="5"), "capacity"),
        ({"station_id": 0}, "missing_key"),
        (None, "missing_key"),
    ]
    validated_df = documents.validate_information(
        make_payloads_df(
            spark, "station_information", [stations_body(case[0]) for case in cases]
        )
    )
    assert collect_in_batch_order(validated_df, "error") == [case[1] for case in cases]


def test_reports_first_invalid_record_per_document(spark):
    bodies = [
        stations_body(station("a"), station("b", capacity=-1), station("")),
        None,
        "{",
        stations_body(),
    ]
    validated_df = documents.validate_information(
        make_payloads_df(spark, "station_information", bodies)
    )
    assert collect_in_batch_order(validated_df, "error") == [
        "capacity",
        "not_fetched",
        "unreadable",
        "empty",
    ]
    assert collect_in_batch_order(validated_df, "error_pos") == [1, None, None, None]


def test_status_requires_last_reported_key_in_at_least_one_record(spark):
    without_last_reported = {
        key: value for key, value in status("b").items() if key != "last_reported"
    }
    mixed_body = stations_body(status("a", last_reported=None), without_last_reported)
    payloads_df = make_payloads_df(
        spark, "station_status", [mixed_body, stations_body(without_last_reported)]
    )
    assert collect_in_batch_order(documents.validate_status(payloads_df), "error") == [
        None,
        "no_last_reported",
    ]
    assert collect_in_batch_order(
        documents.validate_status(payloads_df, with_last_reported=False), "error"
    ) == [None, None]


def test_missing_rain_defaults_to_zero_but_null_rain_is_invalid(spark):
    overrides = [
        {},
        {"rain": {}},
        {"snow": {"1h": 2}},
        {"rain": {"1h": 2}},
        {"rain": None},
        {"rain": {"1h": None}},
    ]
    validated_df = documents.validate_weather(
        make_payloads_df(
            spark, "weather", [weather_body(**override) for override in overrides]
        )
    )
    assert collect_in_batch_order(validated_df, "precipitation") == [
        0,
        0,
        0,
        2,
        None,
        None,
    ]
    assert collect_in_batch_order(validated_df, "error") == [
        None,
        None,
        None,
        None,
        "unreadable",
        "precipitation_missing",
    ]


def test_freshness_bounds_are_inclusive(spark):
    delays = [3600, -3600, 3600.25, -3600.25]
    rows = [
        make_payload_row(batch_id, "weather", weather_body(), received_at=T0 + delay)
        for batch_id, delay in enumerate(delays)
    ]
    validated_df = documents.validate_weather(make_df(spark, "feed_payloads", rows))
    assert collect_in_batch_order(validated_df, "error") == [
        None,
        None,
        "timestamp_range",
        "timestamp_range",
    ]
