"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockside.operators import traffic
from dockside.plans import feeds, history, sql
from tests.support import T0, assert_same_rows, connect_database

FETCH_DAY_SQL = "DATE '1970-01-01' + floor(fetched_at / 86400)::INTEGER"


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates, error):
    values = np.array(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert (values < estimate).mean() <= quantile + error and (
            values <= estimate
        ).mean() >= quantile - error


def test_utilization_quantiles(spark, folder):
    query = "-- uses: placed_status\nSELECT system_id, list(rate) FROM placed_status WHERE capacity > 0 GROUP BY 1"
    rates = dict(
        connect_database(folder).sql(sql.build_standalone_statement(query)).fetchall()
    )
    rows = history.approx_utilization_quantiles(spark, folder).collect()
    assert {row.system_id: row.readings for row in rows} == {
        system: len(values) for system, values in rates.items()
    }
    for row in rows:
        assert_quantiles(
            rates[row.system_id], {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, error=0.01
        )


def test_latency_percentiles(spark, folder):
    query = f"""SELECT feed, {FETCH_DAY_SQL}, list(elapsed_s) FROM (SELECT DISTINCT * FROM feed_payloads)
                WHERE isfinite(elapsed_s) AND elapsed_s >= 0 GROUP BY ALL"""
    latencies = {
        (feed, day): values
        for feed, day, values in connect_database(folder).sql(query).fetchall()
    }
    rows = feeds.fetch_latency_percentiles(spark, folder).collect()
    assert {(row.feed, row.day): (row.fetches, row.max_s) for row in rows} == {
        group: (len(values), max(values)) for group, values in latencies.items()
    }
    for row in rows:
        assert_quantiles(
            latencies[row.feed, row.day],
            {0.5: row.p50_s, 0.95: row.p95_s, 0.99: row.p99_s},
            error=0.005,
        )


def test_distinct_counts(spark, folder):
    connection = connect_database(folder)
    connection.sql(
        f"CREATE TABLE log AS SELECT *, {FETCH_DAY_SQL} AS day FROM status_log "
        "WHERE station_id <> '' AND last_reported IS NOT NULL"
    )
    count_query = "SELECT count(*), count(DISTINCT station_id), count(DISTINCT (station_id, last_reported)) FROM log"
    rows = history.approx_distinct_reports(spark, folder).collect()
    assert_same_rows(
        [(row.day,) for row in rows],
        connection.sql("SELECT DISTINCT day FROM log").fetchall(),
    )
    for day, delivered_rows, *estimates in rows:
        [(daily_rows, *daily_counts)] = connection.sql(
            f"{count_query} WHERE day = '{day}'"
        ).fetchall()
        [(_, *cumulative_counts)] = connection.sql(
            f"{count_query} WHERE day <= '{day}'"
        ).fetchall()
        assert delivered_rows == daily_rows
        assert estimates == pytest.approx(daily_counts + cumulative_counts, rel=0.05)


def test_duplicates_and_partitioning_do_not_change_distinct_counts(spark):
    log_df = spark.range(150_000, numPartitions=1).select(
        (F.col("id") % 40_000).cast("string").alias("station_id"),
        F.col("id").alias("last_reported"),
        (F.col("id") + float(T0)).alias("fetched_at"),
    )
    duplicated_df = log_df.union(log_df.where("last_reported % 3 = 0")).repartition(5)
    assert_same_rows(
        *(
            traffic.estimate_distinct_reports(df).drop("delivered_rows")
            for df in (log_df, duplicated_df)
        )
    )
