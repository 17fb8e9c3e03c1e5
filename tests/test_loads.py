"""Tests for incremental loads: idempotency, table creation and quarantining of invalid rows."""

import pytest
from dockside.operators.utilization import compute_daily_utilization
from dockside.plans import maintenance, quality
from dockside.sources.store import Store
from dockside.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_payload_row,
    stations_body,
    station,
    status,
    collect_tuples,
    weather_body,
)


def make_colocated_poll(batch_id):
    """Build a poll with two stations at the same location, so that merging it twice is detectable."""
    return [
        make_payload_row(
            batch_id, "station_information", stations_body(station("x"), station("y"))
        ),
        make_payload_row(
            batch_id, "station_status", stations_body(status("x", docks=batch_id))
        ),
        make_payload_row(batch_id, "weather", weather_body(batch_id)),
    ]


def summary(store):
    columns = {
        "stations_info": "station_id",
        "stations_status": "num_docks_available",
        "weather_data": "temperature",
    }
    return [
        value
        for table, column in columns.items()
        for (value,) in collect_tuples(store.read(table), column)
    ]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_station_information,
        maintenance.insert_new_status,
        maintenance.refresh_station_status,
        maintenance.upsert_weather_by_location,
        maintenance.incremental_daily_utilization,
    ],
)
def test_job_is_idempotent(spark, odd_dir, out, job):
    first_run_rows = collect_tuples(job(spark, odd_dir, out))
    store_before = Store(spark, out)
    assert_same_rows(job(spark, odd_dir, out), first_run_rows)
    store_after = Store(spark, out)
    for table in store_after.tables:
        assert store_after.read(table).count() == store_before.read(table).count()


def test_upsert_creates_weather_table_if_missing(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "weather_readings").write.parquet(
        f"{tmp_path}/weather_readings.parquet"
    )
    weather_df = maintenance.upsert_weather_by_location(spark, str(tmp_path))
    assert_same_rows(
        weather_df,
        maintenance.latest_per_location(spark, odd_dir).select(*weather_df.columns),
    )


@pytest.mark.parametrize(
    ("job", "log_name", "name"),
    [
        (quality.validate_weather, "weather_readings", "readings"),
        (quality.reject_invalid_batches, "status_log", "status"),
        (quality.quarantine_station_rows, "station_info_log", "stations"),
    ],
)
def test_each_row_is_either_clean_or_quarantined(
    spark, odd_dir, out, job, log_name, name
):
    job(spark, odd_dir, out)
    store = Store(spark, out)
    log_df = read_table(spark, odd_dir, log_name)
    clean_df = store.read(f"clean_{name}")
    quarantine_df = store.read(f"quarantined_{name}")
    assert (
        not clean_df.isEmpty()
        and not quarantine_df.isEmpty()
        and quarantine_df.where("error IS NULL").isEmpty()
    )
    assert_same_rows(
        clean_df.select(*log_df.columns).union(quarantine_df.select(*log_df.columns)),
        log_df.distinct(),
    )
