"""Jobs that update the stored tables from the logs. Merges run on a copy and never modify the input directory."""

from pyspark.sql import DataFrame, SparkSession

from dockside.loads import logs
from dockside.loads.increments import split_by_arrival
from dockside.operators import keyed, station_history, status_history, utilization
from dockside.operators.cleaning import filter_valid_readings
from dockside.sources.store import Store
from dockside.sources.tables import (
    ARRIVAL_ORDER,
    LOCATION_COLUMNS,
    has_table,
    read_table,
    read_tables,
)


def merge_station_information(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a backlog of station polls into the station table, inserting new stations deduplicated by location."""
    existing_df, log_df = read_tables(
        spark, data_dir, "stations_info", "station_info_log"
    )
    seed_df = keyed.union_evolving(
        existing_df, log_df.select("region_id", "batch_id").limit(0)
    )
    store = _seed_store(Store(spark, output_dir), logs.STATIONS, seed_df)
    store.commit(logs.merge_station_polls(log_df, store))
    return store.read(logs.STATIONS).drop("row_id")


def insert_new_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the first status of each new station into the status table, leaving existing stations unchanged."""
    existing_df, log_df = read_tables(spark, data_dir, "stations_status", "status_log")
    store = _seed_store(
        Store(spark, output_dir),
        logs.STATUS,
        keyed.union_evolving(existing_df, log_df.select(*ARRIVAL_ORDER).limit(0)),
    )
    store.commit(logs.insert_status(log_df, store))
    return store.read(logs.STATUS)


def refresh_station_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each station's latest status, by arrival order, into the status table."""
    existing_df, log_df = read_tables(spark, data_dir, "stations_status", "status_log")
    store = _seed_store(Store(spark, output_dir), logs.STATUS, existing_df)
    store.commit(logs.refresh_status(log_df, store))
    return store.read(logs.STATUS)


def upsert_weather_by_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each location's latest valid reading, by arrival order, into the weather table."""
    store = Store(spark, output_dir)
    if has_table(spark, data_dir, "weather_data"):
        _seed_store(store, logs.WEATHER, read_table(spark, data_dir, "weather_data"))
    store.commit(
        logs.upsert_weather(read_table(spark, data_dir, "weather_readings"), store)
    )
    return store.read(logs.WEATHER)


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest valid weather reading, by arrival order, without writing to any table."""
    valid_df = filter_valid_readings(read_table(spark, data_dir, "weather_readings"))
    return keyed.last_per_key(valid_df, LOCATION_COLUMNS, ["reading_id"])


def new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station IDs that appear in polls but are missing from the stored table."""
    return station_history.find_new_stations(
        *read_tables(spark, data_dir, "station_info_log", "stations_info")
    )


def union_evolving(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the stored and polled station records and save the result, filling missing columns with nulls."""
    combined_df = keyed.union_evolving(
        *read_tables(spark, data_dir, "stations_info", "station_info_log")
    )
    return Store(spark, output_dir).save("station_records", combined_df)


def station_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each station's name, location and capacity changes as SCD Type 2 versions with validity periods."""
    versions_df = station_history.build_version_history(
        read_table(spark, data_dir, "station_info_log")
    )
    return Store(spark, output_dir).save("station_versions", versions_df)


def station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations whose location, name or capacity has changed since they were stored."""
    return station_history.detect_station_drift(
        *read_tables(spark, data_dir, "stations_info", "station_info_log")
    )


def compact_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save only the readings where a station's counts change, partitioned by day."""
    changes_df = status_history.compact_unchanged_counts(
        read_table(spark, data_dir, "status_log")
    )
    return Store(spark, output_dir).save("status_changes", changes_df, by_day=True)


def incremental_daily_utilization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Update daily utilization per station, ingesting the log in ``loads`` separately committed increments."""
    log_df, stations_df = read_tables(spark, data_dir, "status_log", "stations_info")
    store = Store(spark, output_dir)
    for increment_df in split_by_arrival(log_df, "batch_id", loads):
        store.commit(logs.add_daily_utilization(increment_df, stations_df, store))
    return utilization.compute_daily_utilization(store.read(logs.DAILY_TOTALS))


def _seed_store(store: Store, table_name: str, rows: DataFrame) -> Store:
    if table_name not in store:
        store.save(table_name, rows)
    return store
