"""Tests for message contents, checked against a sequential reference implementation, and broker delivery."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockside.operators import messages
from dockside.plans import publish, streams
from dockside.sources.broker import FolderBroker, KafkaBroker, to_kafka_format
from dockside.sources.store import Store
from dockside.sources.tables import STATION_COLUMNS, STATUS_COLUMNS
from tests.support import (
    T0,
    assert_same_rows,
    discovery_body,
    read_distinct_records,
    make_payload_row,
    make_df,
    make_poll_rows,
    settings,
    measure_shuffle_bytes,
    station,
    status,
    collect_tuples,
    write_tables,
)

EXPECTED_KEYS = {
    "station_information": STATION_COLUMNS,
    "station_status": STATUS_COLUMNS,
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_json_path(payload, *path):
    try:
        value = json.loads(payload)
        for key in path:
            value = value[key]
        return value
    except (TypeError, KeyError, ValueError):
        return None


def expected_station_messages(payloads):
    feed_urls = {}
    for row in payloads:
        for entry in filter(
            None,
            row["feed"] == "discovery"
            and get_json_path(row["payload"], "data", "en", "feeds")
            or [],
        ):
            feed_urls.setdefault((row["batch_id"], entry.get("name")), entry.get("url"))
    for row in payloads:
        records, keys = get_json_path(
            row["payload"], "data", "stations"
        ), EXPECTED_KEYS.get(row["feed"])
        if (
            not keys
            or feed_urls.get((row["batch_id"], row["feed"])) != row["url"]
            or not isinstance(records, list)
        ):
            continue
        if all(isinstance(record, dict) for record in records) and set(
            keys
        ) <= set().union(*records):
            for pos, record in enumerate(records):
                station_id = (
                    str(record["station_id"])
                    if type(record.get("station_id")) in (str, int)
                    else None
                )
                yield row["feed"], row["batch_id"], pos, station_id, canonical_json(
                    {key: record.get(key) for key in keys}
                )


def expected_weather_messages(calls):
    cache = {}
    for call in sorted(calls, key=lambda call: (call["called_at"], call["call_id"])):
        point, now = (call["req_lat"], call["req_lon"]), call["called_at"]
        from_cache = point in cache and now - cache[point]["timestamp"] < 300
        try:
            list(map(float, point))
            if not from_cache:
                body = json.loads(call["payload"])
                cache[point] = {
                    "temperature": body["main"]["temp"],
                    "precipitation": body["rain"].get("1h", 0) if "rain" in body else 0,
                    "wind_speed": body["wind"]["speed"],
                    "clouds": body["clouds"]["all"],
                    "timestamp": now,
                }
        except (TypeError, KeyError, ValueError, AttributeError):
            continue
        numeric_values = [
            float(value) if type(value) in (int, float) else None
            for value in cache[point].values()
        ]
        yield call[
            "call_id"
        ], "weather_data", from_cache, *numeric_values, canonical_json(cache[point])


def canonical_json(record):
    """Serialize a record to JSON with sorted keys, preserving the distinction between 5 and 5.0."""
    return json.dumps(record, sort_keys=True)


def with_canonical_value(df):
    return [
        (*row[:-1], canonical_json(json.loads(row[-1]))) for row in collect_tuples(df)
    ]


def test_station_feed_messages_match_reference(spark, folder, out):
    payloads = read_distinct_records(folder, "feed_payloads")
    expected = list(expected_station_messages(payloads))
    published_df = publish.publish_station_feeds(spark, folder, out)
    assert_same_rows(with_canonical_value(published_df), expected)
    assert_same_rows(
        FolderBroker(f"{out}/topics").read_like(published_df), published_df
    )
    unpublished_keys = {
        (row["feed"], row["batch_id"])
        for row in payloads
        if row["feed"] in EXPECTED_KEYS
    }
    unpublished_keys -= {message[:2] for message in expected}
    assert_same_rows(
        Store(spark, out).read("unpublished_documents").select("feed", "batch_id"),
        unpublished_keys,
    )


def test_weather_messages_match_reference(spark, folder, any_limits, out):
    calls = read_distinct_records(folder, "weather_calls")
    expected = list(expected_weather_messages(calls))
    assert Counter(message[2] for message in expected).keys() == {True, False}
    assert_same_rows(
        with_canonical_value(publish.publish_weather(spark, folder, out)), expected
    )
    assert spark.read.parquet(f"{out}/topics/topic=weather_data").count() == len(
        expected
    )
    assert Store(spark, out).read("unanswered_calls").count() == len(calls) - len(
        expected
    )


def test_json_numeric_types_are_preserved(spark):
    record = '{"station_id": 7.0, "name": 1e400, "lat": -1e400, "lon": 1e2, "capacity": 9223372036854775808}'
    body = '{"data": {"stations": [%s]}}' % record
    payloads = [
        make_payload_row(1, "discovery", discovery_body()),
        make_payload_row(1, "station_information", body),
    ]
    [message] = messages.build_station_feed_messages(
        make_df(spark, "feed_payloads", payloads)
    ).messages.collect()
    assert canonical_json(json.loads(message.value)) == canonical_json(
        json.loads(record)
    )


def test_station_messages_round_trip(spark, folder):
    def as_json_value(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    expected = {
        (row["batch_id"], row["pos"]): {
            key: as_json_value(row[key]) for key in STATION_COLUMNS
        }
        for row in read_distinct_records(folder, "station_info_log")
    }
    published_rows = streams.stream_publish_station_information(spark, folder).collect()
    assert len(published_rows) == len(expected) and {
        row.topic for row in published_rows
    } == {"station_information"}
    assert {
        (row.batch_id, row.pos): json.loads(row.value) for row in published_rows
    } == expected
    assert {
        (row.batch_id, row.pos): {key: row[key] for key in STATION_COLUMNS}
        for row in published_rows
    } == expected
    assert_same_rows(
        publish.publish_station_information(spark, folder),
        [row[:4] for row in published_rows],
    )


@pytest.mark.parametrize(
    ("job", "table", "record"),
    [
        (publish.publish_station_status, "status_log", status),
        (publish.publish_station_information, "station_info_log", station),
    ],
)
@pytest.mark.parametrize("size", [1000, 4000])
def test_publish_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, out, job, table, record, size
):
    log_rows = make_poll_rows(1, *(record(f"stop-{i}") for i in range(size)))
    with settings(spark, {"spark.dockside.recordsPerTask": 200}):
        published_df = job(
            spark,
            write_tables(tmp_path / "in", **{table: log_rows + log_rows[::10]}),
            out,
        )
    partition_sizes = Counter(collect_tuples(published_df, F.spark_partition_id()))
    assert partition_sizes.total() == size and max(partition_sizes.values()) < 300
    assert_same_rows(
        FolderBroker(f"{out}/topics").read_like(published_df), published_df
    )
    pre_shuffle_plan = (
        published_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("Exchange")[2]
    )
    assert "Aggregate" not in pre_shuffle_plan


def test_failed_delivery_raises(spark, sample_dir, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="file"):
        publish.publish_station_feeds(
            spark, sample_dir, broker=FolderBroker(f"{tmp_path}/file/topics")
        )


def test_kafka_sink_uses_keyless_utf8_messages_and_custom_options(spark):
    messages_df = make_df(
        spark, "batch_id bigint, topic string, value string", [(1, "t", '{"name":"é"}')]
    )
    assert collect_tuples(to_kafka_format(messages_df)) == [
        ("t", '{"name":"é"}'.encode())
    ]
    assert KafkaBroker("broker.example:9092", {"retries": "9"}).options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.request.timeout.ms": "10000",
        "kafka.retries": "9",
    }


def test_export_writes_json_lines_and_overwrites_on_rerun(
    spark, sample_dir, odd_dir, out
):
    publish.export_json_records(spark, sample_dir, out)
    publish.export_json_records(spark, odd_dir, out)
    files = Path(out, "status_polls_json").rglob("part-*.json")
    polls = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    exported = [
        record
        for poll in sorted(polls, key=lambda poll: poll["batch_id"])
        for record in poll["body"]
    ]
    log_rows = sorted(
        read_distinct_records(odd_dir, "status_log"),
        key=lambda row: (row["batch_id"], row["pos"]),
    )
    assert exported == [{key: row[key] for key in STATUS_COLUMNS} for row in log_rows]


def test_large_poll_is_exported_in_order(spark):
    rows = [
        {"batch_id": 1, "pos": pos, "last_reported": pos} for pos in range(9999, -5, -1)
    ]
    [poll] = messages.collect_status_polls(
        make_df(spark, "status_log", rows + rows[:7])
    ).collect()
    assert [record["last_reported"] for record in poll.body] == list(range(-4, 10000))


def test_export_shuffles_under_ten_bytes_per_record(spark):
    rng = random.Random(0)

    def make_reading(index):
        bikes = rng.randrange(30)
        docks = rng.randrange(30)
        age = rng.randrange(900)
        return status(f"stop-{index}", bikes, docks, last_reported=T0 - age)

    log_rows = [
        row
        for batch_id in range(200)
        for row in make_poll_rows(batch_id, *map(make_reading, range(100)))
    ]
    assert (
        0
        < measure_shuffle_bytes(
            messages.collect_status_polls(make_df(spark, "status_log", log_rows))
        )
        < 10 * len(log_rows)
    )


@pytest.mark.parametrize("records_per_task", [7, 100, 100_000])
def test_export_reassembles_polls_split_across_partitions(spark, records_per_task):
    rng = random.Random(1)
    columns = ("pos", *STATUS_COLUMNS)
    poll_sizes = {
        None: 2,
        -(2**63): 3,
        2**63 - 2: 1,
        2**63 - 1: 4,
        99: 300,
    } | dict.fromkeys(range(-5, 25), 6)
    log_rows = [
        {"batch_id": batch_id, "pos": rng.choice([None, 0, pos, pos, pos])}
        | status(rng.choice([None, "", "a", "é"]), rng.choice([None, 0, 2**62 + 1]))
        for batch_id, size in poll_sizes.items()
        for pos in range(size)
    ]

    def expected_body(batch_id):
        rows = {
            tuple(row[column] for column in columns)
            for row in log_rows
            if row["batch_id"] == batch_id
        }
        return [
            row[1:]
            for row in sorted(
                rows, key=lambda row: [(value is not None, value) for value in row]
            )
        ]

    shuffled_df = make_df(
        spark, "status_log", rng.sample(log_rows * 2, 2 * len(log_rows))
    ).repartition(3)
    conf = {
        "spark.dockside.recordsPerTask": records_per_task,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 40,
    }
    with settings(spark, conf):
        polls = messages.collect_status_polls(shuffled_df).collect()
    assert len(polls) == len(poll_sizes)
    assert {poll.batch_id: list(map(tuple, poll.body)) for poll in polls} == {
        batch_id: expected_body(batch_id) for batch_id in poll_sizes
    }
