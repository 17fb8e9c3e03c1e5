"""Tests for the reports, using a small dataset with hand-calculated expected values."""

import csv
import json
from pathlib import Path

import pytest

from dockside.functions.measures import (
    COLD,
    DRY,
    HEAVY,
    HOT,
    LIGHT,
    MILD,
    MODERATE,
    WARM,
)
from dockside.plans import reports
from dockside.sources.store import Store
from tests.support import (
    T0,
    assert_same_rows,
    read_distinct_records,
    plans_run_by,
    station,
    status,
    collect_tuples,
    write_tables,
)

# (station ID, capacity, available docks, (temperature, precipitation, wind speed, clouds, seconds after midnight))
SAMPLE_STATIONS = [
    ("A", 20, 5, (9.5, 0, 2, 10, 28800)),
    ("B", 40, 20, (10, 2.5, 4, 50, 32399.75)),
    ("C", 10, 12, (20, 7.6, 9, 90, 32400)),
    ("D", 10, 0, (30, 0, 1, 0, 32460)),
    ("E", 0, 0, (15, 1, 3, 40, 61200)),
    ("F", 20, 15, (30.5, 7.7, 6, 100, 147600)),
    ("G", 30, None, None),
    ("H", 50, 30, None),
]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    indexed_stations = list(enumerate(SAMPLE_STATIONS))
    return write_tables(
        tmp_path_factory.mktemp("town"),
        stations_info=[
            station(name, i, 0, capacity, row_id=i, system_id=1)
            for i, (name, capacity, _, _) in indexed_stations
        ],
        stations_status=[
            status(name, docks=docks)
            for name, _, docks, _ in SAMPLE_STATIONS
            if docks is not None
        ]
        + [status("Z")],
        weather_data=[
            (*weather[:4], T0 + weather[4], i, 0)
            for i, (*_, weather) in indexed_stations
            if weather
        ],
    )


def assert_rows_in_order(df, expected):
    assert collect_tuples(df) == [pytest.approx(row, abs=1e-6) for row in expected]


def test_city_utilization_is_ratio_of_sums(spark, town):
    assert_rows_in_order(reports.city_utilization(spark, town), [(68, 150, 0.453333)])


def test_temperature_bands_are_sorted_by_label(spark, town):
    assert_rows_in_order(
        reports.utilization_by_temperature(spark, town),
        [(COLD, 0.75, 1, 1), (HOT, 0.25, 1, 2), (MILD, 0.15, 3, 3), (WARM, 1, 1, 4)],
    )


def test_precipitation_bands_are_sorted_by_utilization_descending(spark, town):
    expected = [(DRY, 0.875, 2), (LIGHT, 0.5, 2), (HEAVY, 0.25, 1), (MODERATE, -0.2, 1)]
    assert_rows_in_order(
        reports.utilization_by_precipitation(spark, town).drop("row_no"), expected
    )


def test_weather_correlations(spark, town):
    assert_rows_in_order(
        reports.weather_correlations(spark, town),
        [(-0.013169, -0.911576, -0.996283, -0.900637)],
    )


def test_hourly_csv_is_sorted_by_hour_and_overwritten_on_rerun(spark, town, out):
    utc_df = reports.hourly_weather_profile(spark, town, out).orderBy("hour")
    assert_rows_in_order(
        utc_df,
        [
            (8, 0.625, 9.75, 1.25, 3, 30, 2),
            (9, 0.4, 25, 3.8, 5, 45, 2),
            (17, 0.25, 22.75, 4.35, 4.5, 70, 2),
        ],
    )
    reports.hourly_weather_profile(spark, town, out, zone="Asia/Tokyo")
    assert spark.read.csv(f"{out}/{reports.HOURLY_CSV}", header=True).count() == 3
    parts = sorted(Path(out, reports.HOURLY_CSV).rglob("part-*.csv"))
    assert [
        row["hour"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ] == ["2", "17", "18"]


def test_report_job_writes_all_reports_and_previews(spark, larger_sample_dir, out):
    with plans_run_by(spark) as plans:
        reports.weather_utilization_report(spark, larger_sample_dir, out)
    assert [
        sum(aggregate in plan for plan in plans)
        for aggregate in ("covar_pop(", "avg(clouds")
    ] == [1, 1]
    store = Store(spark, out)
    preview_counts = dict(
        collect_tuples(store.read("previews").groupBy("table_name").count())
    )
    report_counts = {
        table: store.read(table).count()
        for table in store.tables
        if table != "previews"
    }
    input_preview_counts = dict.fromkeys(
        ["stations_info", "stations_status", "weather_data", "station_pairs"], 20
    )
    assert len(report_counts) == 7
    assert preview_counts == input_preview_counts | {
        table: min(count, 20) for table, count in report_counts.items()
    }
    hourly_df = store.read("hourly_weather_profile")
    assert_same_rows(
        spark.read.csv(f"{out}/{reports.HOURLY_CSV}", hourly_df.schema, header=True),
        hourly_df,
    )


def test_preview_contains_first_rows_as_json(spark, larger_sample_dir):
    preview_df = (
        reports.preview_tables(spark, larger_sample_dir)
        .where("table_name = 'stations_info'")
        .orderBy("row_no")
    )
    source_rows = sorted(
        read_distinct_records(larger_sample_dir, "stations_info"),
        key=lambda row: row["row_id"],
    )
    assert [json.loads(row.record) for row in preview_df.collect()] == source_rows[:20]
