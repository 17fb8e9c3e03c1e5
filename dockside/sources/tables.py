"""The input tables and their declared schemas.

Times are epoch seconds unless typed otherwise, and coordinates are degrees. Logs are delivered at least
once: rows with the same :data:`LOG_KEYS` values are duplicates, and those columns define the arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from dockside.session import apply_required_settings
from dockside.sources.folder import Folder
from dockside.sources.store import Store

SCHEMAS = {
    "bike_systems": "system_id bigint, system_name string, time_zone string, discovery_url string",
    "feed_payloads": (
        "batch_id bigint, feed string, system_id bigint, url string, fetched_at double, received_at double, "
        "elapsed_s double, http_status int, failure string, req_lat string, req_lon string, payload string, "
        "poll_id bigint"
    ),
    "weather_calls": "call_id bigint, called_at double, req_lat string, req_lon string, payload string",
    "station_info_log": (
        "batch_id bigint, pos int, system_id bigint, fetched_at double, station_id string, name string, "
        "lat double, lon double, capacity bigint, region_id string"
    ),
    "status_log": (
        "batch_id bigint, pos int, system_id bigint, fetched_at double, station_id string, "
        "num_bikes_available bigint, num_docks_available bigint, last_reported bigint"
    ),
    "weather_readings": (
        "reading_id bigint, system_id bigint, received_at double, temperature double, precipitation double, "
        "wind_speed double, clouds double, timestamp double, lat double, lon double"
    ),
    "topic_messages": "message_id bigint, topic string, sent_at timestamp, value string",
    "stations_info": (
        "row_id bigint, system_id bigint, station_id string, name string, lat double, lon double, "
        "capacity bigint"
    ),
    "stations_status": (
        "station_id string, num_bikes_available bigint, num_docks_available bigint, last_reported bigint"
    ),
    "weather_data": (
        "temperature double, precipitation double, wind_speed double, clouds double, timestamp double, "
        "lat double, lon double"
    ),
}

LOG_KEYS = {
    "feed_payloads": ("batch_id", "feed"),
    "weather_calls": ("call_id",),
    "station_info_log": ("batch_id", "pos"),
    "status_log": ("batch_id", "pos"),
    "weather_readings": ("reading_id",),
    "topic_messages": ("message_id",),
}

# Column groups shared by several tables.
ARRIVAL_ORDER = ("batch_id", "pos")
LOCATION_COLUMNS = ("lat", "lon")
POINT_COLUMNS = ("req_lat", "req_lon")
COUNT_COLUMNS = ("num_bikes_available", "num_docks_available")
STATION_COLUMNS = ("station_id", "name", "lat", "lon", "capacity")
STATUS_COLUMNS = ("station_id", *COUNT_COLUMNS, "last_reported")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table."""
    return Folder(spark, data_dir).exists(f"{name}.parquet") or name in Store(
        spark, data_dir
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema.

    ``data_dir`` may instead be the output folder of an upstream job that stored a table of that name. Every job
    starts here or at :func:`read_table_stream`, so both apply the required settings to the caller's session.
    """
    apply_required_settings(spark)
    store = Store(spark, data_dir)
    return (
        store.read(name)
        if name in store
        else spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``input_dir``.

    ``max_bytes`` limits the micro-batch size by splitting at file boundaries. If the stream depends on arrival
    order, set it only when the files land in that order and each contains complete polls.
    """
    apply_required_settings(spark)
    rate_limit_options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(input_dir)
    )
