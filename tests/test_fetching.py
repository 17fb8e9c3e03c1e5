"""Tests for fetching and polling with stubbed transports. The API key is a dummy value."""

import io
import json
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark import TaskContext

from dockside.plans import feeds
from dockside.sources.broker import FolderBroker
from dockside.sources.store import Store
from dockside.streaming.poller import PAYLOADS_TABLE, LiveFetcher, Poller
from tests.support import (
    assert_same_rows,
    discovery_body,
    make_payload_row,
    make_df,
    stations_body,
    station,
    status,
    collect_tuples,
    weather_body,
    write_tables,
)

FAKE_API_KEY = "made-up-key"


def test_failures_are_classified_and_do_not_block_other_requests(spark, tmp_path, out):
    cases = [
        ((200, None, "é"), (None, 2)),
        ((204, None, None), (None, 0)),
        ((600, None, ""), (None, 0)),
        ((200, "timeout", "late"), ("timeout", None)),
        ((None, "connection", None), ("connection", None)),
        ((None, "Timeout", None), ("request", None)),
        ((None, None, "no status"), ("request", None)),
        ((401, None, "denied"), ("unauthorized", None)),
        ((404, None, None), ("not_found", None)),
        ((599, None, "oops"), ("http", None)),
    ]
    rows = [
        make_payload_row(batch_id, "discovery", body, http_status=code, failure=failure)
        for batch_id, ((code, failure, body), _) in enumerate(cases)
    ]
    start_time = time.time()
    fetched_df = feeds.fetch_payloads(
        spark, write_tables(tmp_path, feed_payloads=rows + rows[:2]), out
    )
    assert collect_tuples(
        fetched_df.orderBy("batch_id"), "error_kind", "body_bytes"
    ) == [expected for _, expected in cases]
    stored_rows = (
        Store(spark, out).read("fetched_documents").orderBy("batch_id").collect()
    )
    assert stored_rows[0].payload == "é"
    assert all(
        row.fetched_at >= start_time and row.elapsed_s >= 0 for row in stored_rows
    )


def test_each_request_is_attempted_once_and_api_key_is_never_stored(
    spark, tmp_path, out
):
    attempts_path = tmp_path / "attempts"
    api_key = FAKE_API_KEY

    def transport(request, timeout):
        with open(attempts_path, "a") as log:
            log.write(f"{request['batch_id']} {timeout}\n")
        raise RuntimeError(f"{request['url']}?key={api_key} is down")

    folder = write_tables(
        tmp_path,
        feed_payloads=[make_payload_row(i % 3, "weather", None) for i in range(5)],
    )
    fetched_df = feeds.fetch_payloads(spark, folder, out, transport, connections=2)
    assert fetched_df.count() == len(fetched_df.collect()) == 3
    assert sorted(attempts_path.read_text().splitlines()) == [
        "0 10.0",
        "1 10.0",
        "2 10.0",
    ]
    assert FAKE_API_KEY not in str(
        Store(spark, out).read("fetched_documents").collect()
    )


def test_requests_are_distributed_across_tasks_and_fetched_once(spark, tmp_path, out):
    def transport(request, timeout):
        with open(tmp_path / f"task-{TaskContext.get().partitionId()}", "a") as log:
            log.write(f"{request['batch_id']}\n")
        return 200, ""

    folder = write_tables(
        tmp_path,
        feed_payloads=[make_payload_row(i, "discovery", None) for i in range(10_000)],
    )
    feeds.fetch_payloads(spark, folder, out, transport)
    ids_by_task = [log.read_text().split() for log in tmp_path.glob("task-*")]
    assert max(map(len, ids_by_task)) < 400 and sorted(
        map(int, sum(ids_by_task, []))
    ) == list(range(10_000))


def make_two_system_poller(spark, out, broker=None):
    """Create a poller for one healthy system and one whose host is down."""
    responses = {
        "https://feeds.example/discovery": discovery_body(),
        "https://feeds.example/station_information": stations_body(
            station("a", 10, 20), station("b", 12, 20)
        ),
        "https://feeds.example/station_status": stations_body(status("a")),
        "https://weather.example/current?lat=11.0&lon=20.0&units=metric": weather_body(
            21
        ),
    }

    def transport(request, timeout):
        with open(f"{out}.requests", "a") as log:
            log.write(request["url"] + "\n")
        if request["url"] not in responses:
            raise ConnectionError
        return 200, responses[request["url"]]

    systems = [
        (7, "Up", None, "https://feeds.example/discovery"),
        (-(2**40), "Down", None, "https://down.example"),
    ]
    broker = broker or FolderBroker(f"{out}/topics")
    return Poller(
        make_df(spark, "bike_systems", systems), LiveFetcher(transport, 2), broker, out
    )


def test_poll_stores_payloads_and_publishes_records(spark, out):
    make_two_system_poller(spark, out).poll()
    assert_same_rows(
        Store(spark, out).read(PAYLOADS_TABLE).select("batch_id", "feed", "failure"),
        [(1, "discovery", "connection")]
        + [
            (2, feed, None)
            for feed in (
                "discovery",
                "station_information",
                "station_status",
                "weather",
            )
        ],
    )
    assert len(Path(f"{out}.requests").read_text().splitlines()) == 5
    published_df = spark.read.parquet(f"{out}/topics")
    expected_counts = [
        ("station_information", 2),
        ("station_status", 1),
        ("weather_data", 1),
    ]
    assert_same_rows(published_df.groupBy("topic").count(), expected_counts)
    assert (
        json.loads(published_df.where("topic = 'weather_data'").first().value)[
            "temperature"
        ]
        == 21
    )


def test_next_poll_publishes_pending_records_after_broker_outage(spark, tmp_path, out):
    Path(tmp_path, "file").write_text("not a folder")
    with pytest.raises(Exception, match="file"):
        make_two_system_poller(
            spark, out, FolderBroker(f"{tmp_path}/file/topics")
        ).poll()
    make_two_system_poller(spark, out).poll()
    assert_same_rows(
        spark.read.parquet(f"{out}/topics").groupBy("batch_id").count(),
        [(2, 4), (2**32 + 2, 4)],
    )


def test_poller_runs_until_stopped(spark, out):
    query = make_two_system_poller(spark, out).start("1 second")
    deadline = time.monotonic() + 180
    try:
        while Store(spark, out).version < 4 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert Store(spark, out).read(PAYLOADS_TABLE).where("feed = 'weather'").count() >= 2
