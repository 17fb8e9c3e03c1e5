"""Helpers for building small test tables and comparing results."""

import itertools
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockside import session
from dockside.session import overriding as settings
from dockside.sources.tables import SCHEMAS

# 2024-03-31 00:00 UTC, the Sunday on which daylight saving time starts in Europe.
T0 = 1711843200

# Thresholds low enough that a few hundred rows exercise the code paths for large and skewed tables.
SMALL_TASK_SETTINGS = {
    session.HOT_KEY_ROWS.setting: 5,
    session.SITES_PER_TASK.setting: 30,
    session.POINTS_PER_TASK.setting: 25,
    session.LINKS_PER_TASK.setting: 30,
    session.KEYS_PER_BUCKET.setting: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, which may omit columns. ``schema`` is a table name or DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet and return the path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_distinct_records(folder, table_name):
    records = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return list({repr(record): record for record in records}.values())


def connect_database(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return connection


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = collect_tuples(actual) if hasattr(actual, "collect") else list(actual)
    expected = (
        collect_tuples(expected) if hasattr(expected, "collect") else list(expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == [
            _approx_if_float(value) for value in expected_row
        ], f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def plans_run_by(spark):
    """Yield a list that is filled on exit with the physical plans executed in the block, including checkpoints and writes."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        yield plans
    new_executions = itertools.takewhile(
        lambda execution: execution.executionId() > last_execution_id, iter_executions()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def measure_shuffle_bytes(df):
    """Execute ``df`` and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def distance_km(a, b):
    """Return the haversine distance in kilometers between two (lat, lon) pairs."""
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.sqrt(
                    math.sin(delta_lat / 2) ** 2
                    + cos_lat_product * math.sin(delta_lon / 2) ** 2
                ),
            )
        )
    )


def station(station_id, lat=48.2, lon=16.4, capacity=10, **more):
    return {
        "station_id": station_id,
        "name": f"Stop {station_id}",
        "lat": lat,
        "lon": lon,
        "capacity": capacity,
    } | more


def status(station_id, bikes=3, docks=7, **more):
    counts = {"num_bikes_available": bikes, "num_docks_available": docks}
    return {"station_id": station_id, **counts, "last_reported": T0} | more


def make_poll_rows(batch_id, *records, fetched_at=T0):
    """Build the log rows for a single poll."""
    poll = {"batch_id": batch_id, "system_id": 1, "fetched_at": fetched_at}
    return [poll | record | {"pos": pos} for pos, record in enumerate(records)]


def stations_body(*records):
    return json.dumps({"data": {"stations": list(records)}})


def weather_body(temperature=15, **more):
    return json.dumps(
        {"main": {"temp": temperature}, "wind": {"speed": 4}, "clouds": {"all": 50}}
        | more
    )


def discovery_body(host="feeds.example"):
    feeds = [
        {"name": name, "url": f"https://{host}/{name}"}
        for name in ("station_information", "station_status")
    ]
    return json.dumps({"data": {"en": {"feeds": feeds}}})


def make_payload_row(batch_id, feed, payload, **more):
    """Build a ``feed_payloads`` row that defaults to a successful fetch."""
    coordinates = {"req_lat": "48.2", "req_lon": "16.4"} if feed == "weather" else {}
    fetch_fields = {
        "fetched_at": T0,
        "received_at": T0 + 1,
        "elapsed_s": 0.1,
        "http_status": 200,
    }
    source_fields = {
        "batch_id": batch_id,
        "feed": feed,
        "system_id": 1,
        "url": f"https://feeds.example/{feed}",
    }
    return source_fields | fetch_fields | coordinates | {"payload": payload} | more


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row):
    exact_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
        for value in row
        if type(value) is float
    ]
    return [value is None for value in row], exact_keys, float_keys
