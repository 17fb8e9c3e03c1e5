"""Event-time streaming queries that tolerate out-of-order, duplicate and arbitrarily late rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockside.functions import rules
from dockside.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to,
    utc_day,
)
from dockside.functions.measures import docks_in_use, utilization_rate
from dockside.functions.rules import CACHE_TTL_SECONDS, METRICS
from dockside.loads.increments import (
    key_range_aggregates,
    read_overlapping_rows,
    filter_new_rows,
)
from dockside.operators import cleaning
from dockside.operators.keyed import union_evolving
from dockside.operators.quality import quarantine_invalid_rows
from dockside.operators.skew import (
    MaterializedRows,
    sample_filter,
    lookup,
    measure,
    materialize_with_metrics,
)
from dockside.session import materialize
from dockside.sources.store import (
    TableChange,
    Store,
    append,
    collect_days,
    overwrite_days,
)
from dockside.sources.tables import ARRIVAL_ORDER, LOCATION_COLUMNS
from dockside.streaming.runner import start_load_stream

UTILIZATION_WINDOWS_TABLE = "utilization_windows"
WEATHER_WINDOWS_TABLE = "weather_windows"
WEATHER_QUARANTINE_TABLE = "weather_windows_quarantine"
STATUS_WEATHER_PAIRS_TABLE = "status_weather_pairs"
SESSIONS_TABLE = "reporting_sessions"

_WINDOW_KEYS = ("system_id", "window_start", "day")


def start_system_utilization(
    status_log: DataFrame,
    stations: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each system's overall utilization in hourly tumbling windows on ``last_reported``."""
    processed_table = f"{UTILIZATION_WINDOWS_TABLE}_counted"

    def process_batch(batch_df: DataFrame, store: Store) -> list[TableChange]:
        # Every action rescans the whole micro-batch, so collect the sample and key range in one pass before the joins.
        sample, key_range = materialize_with_metrics(
            batch_df,
            sample_filter(batch_df),
            *key_range_aggregates(batch_df, ARRIVAL_ORDER),
        )
        new_df = filter_new_rows(
            batch_df,
            store,
            processed_table,
            ARRIVAL_ORDER,
            extent=key_range,
            sample=sample,
        )
        enriched_df = materialize(
            cleaning.with_capacity(new_df, stations, sample).drop("station_id")
        )
        updates_df = enriched_df.select(
            *_WINDOW_KEYS,
            F.lit(1).cast("long").alias("readings"),
            docks_in_use().alias("total_bikes_used"),
            F.col("capacity").alias("total_capacity"),
        )
        totals = [
            F.sum(name).alias(name)
            for name in ("readings", "total_bikes_used", "total_capacity")
        ]
        rate = F.try_divide(F.sum("total_bikes_used"), F.sum("total_capacity")).alias(
            "utilization_rate"
        )
        return [
            _merge_into_windows(
                UTILIZATION_WINDOWS_TABLE, updates_df, [*totals, rate], store
            ),
            append(
                processed_table, enriched_df.select(*ARRIVAL_ORDER, "day"), by_day=True
            ),
        ]

    fresh_df = cleaning.valid_status(status_log).where(cleaning.has_fresh_report())
    windowed_df = fresh_df.withColumns(
        {
            "window_start": floor_to("last_reported", SECONDS_PER_HOUR),
            "day": utc_day("last_reported"),
        }
    )
    stream_df = windowed_df.select(
        *ARRIVAL_ORDER, *_WINDOW_KEYS, "station_id", "num_docks_available"
    )
    return start_load_stream(
        stream_df, process_batch, output_dir, UTILIZATION_WINDOWS_TABLE, every
    )


def start_weather_windows(
    readings: DataFrame, output_dir: str, every: str | None = None, hours: int = 3
) -> StreamingQuery:
    """Start a query that aggregates each system's weather over ``hours``-long windows that slide by one hour.

    Invalid readings are quarantined.
    """
    processed_table = f"{WEATHER_WINDOWS_TABLE}_counted"

    def process_batch(batch_df: DataFrame, store: Store) -> list[TableChange]:
        new_df = materialize(
            filter_new_rows(
                batch_df, store, processed_table, ["reading_id"], distinct=True
            )
        )
        validated = quarantine_invalid_rows(new_df, rules.reading_rules())
        last_start = floor_to("timestamp", SECONDS_PER_HOUR)
        window_starts = F.sequence(
            last_start - (hours - 1) * SECONDS_PER_HOUR,
            last_start,
            F.lit(SECONDS_PER_HOUR),
        )
        updates_df = validated.clean.withColumn(
            "window_start", F.explode(window_starts)
        ).select(
            "system_id",
            "window_start",
            utc_day("window_start").alias("day"),
            F.lit(1).cast("long").alias("readings"),
            F.col("temperature").alias("avg_temperature"),
            F.col("precipitation").alias("max_precipitation"),
            F.col("wind_speed").alias("max_wind_speed"),
            F.col("clouds").alias("avg_clouds"),
        )
        aggregates = [
            F.sum("readings").alias("readings"),
            _weighted_mean("avg_temperature"),
            F.max("max_precipitation").alias("max_precipitation"),
            F.max("max_wind_speed").alias("max_wind_speed"),
            _weighted_mean("avg_clouds"),
        ]
        return [
            _merge_into_windows(WEATHER_WINDOWS_TABLE, updates_df, aggregates, store),
            append(WEATHER_QUARANTINE_TABLE, validated.quarantine.drop("day")),
            append(processed_table, new_df.select("reading_id", "day"), by_day=True),
        ]

    return start_load_stream(
        readings.withColumn("day", utc_day("received_at")),
        process_batch,
        output_dir,
        WEATHER_WINDOWS_TABLE,
        every,
    )


def start_status_weather_join(
    status_log: DataFrame,
    readings: DataFrame,
    stations: DataFrame,
    output_dir: str,
    every: str | None = None,
    lifetime: int = CACHE_TTL_SECONDS,
) -> StreamingQuery:
    """Start a query that joins each status to the readings taken at its station less than ``lifetime`` seconds earlier.

    Both sides are stored as join state, so a pair is emitted by the micro-batch in which its second row arrives.
    The join output is deduplicated rather than the status rows, because it is much smaller.
    """
    status_state_table = f"{STATUS_WEATHER_PAIRS_TABLE}_status"
    weather_state_table = f"{STATUS_WEATHER_PAIRS_TABLE}_weather"

    # Bucket time into slots of one lifetime and assign each reading to both slots that its validity interval overlaps.
    # This turns the range join into an equi-join on the slot, which also spreads a hot station over many tasks.
    status_df = cleaning.valid_status(status_log).select(
        *ARRIVAL_ORDER,
        "station_id",
        "num_docks_available",
        "fetched_at",
        floor_to("fetched_at", lifetime).alias("slot"),
    )
    weather_df = cleaning.filter_valid_readings(readings).select(
        "reading_id", *LOCATION_COLUMNS, "timestamp", *METRICS
    )
    reading_slot = floor_to("timestamp", lifetime)
    overlapping_slots = F.explode(F.array(reading_slot, reading_slot + lifetime))
    is_status = F.col("batch_id").isNotNull()
    is_reading = F.col("reading_id").isNotNull()

    def process_batch(batch_df: DataFrame, store: Store) -> list[TableChange]:
        # Every action on the micro-batch rescans both logs in full, so collect the readings, the status sample
        # and the status slots in one pass before the join.
        status_slots = F.collect_set(F.when(is_status, F.col("slot")))
        readings_and_sample_df, (slots,) = materialize_with_metrics(
            batch_df, is_reading | sample_filter(batch_df), status_slots
        )
        new_status_df = batch_df.where(is_status).select(*status_df.columns, "day")
        readings_df = readings_and_sample_df.where(is_reading).select(
            *weather_df.columns
        )
        station_lookup_df = cleaning.station_lookup(
            stations, *LOCATION_COLUMNS, "capacity"
        ).drop("row_id")
        station_readings_df = lookup(
            readings_df, station_lookup_df, LOCATION_COLUMNS, distinct=True
        ).drop(*LOCATION_COLUMNS)
        bucketed_df = station_readings_df.withColumn(
            "slot", overlapping_slots
        ).withColumn("day", utc_day("slot"))

        stored_weather_df = read_overlapping_rows(
            new_status_df, "slot", store, weather_state_table, bucketed_df, times=slots
        )
        all_weather = measure(
            union_evolving(
                bucketed_df.withColumn("is_new", F.lit(True)), stored_weather_df
            )
        )
        new_weather_df = all_weather.rows.where("is_new").drop("is_new")
        stored_status_df = read_overlapping_rows(
            new_weather_df, "slot", store, status_state_table, new_status_df
        )
        late_weather_df = new_weather_df.where(
            F.col("day").isin(store.days(status_state_table))
        )
        new_status_pairs_df = _join_status_weather(
            new_status_df,
            all_weather,
            lifetime,
            sample=readings_and_sample_df.where(is_status),
        )
        pairs_df = new_status_pairs_df.unionByName(
            _join_status_weather(
                stored_status_df, late_weather_df.drop("day"), lifetime
            )
        )
        return [
            append(
                STATUS_WEATHER_PAIRS_TABLE,
                filter_new_rows(
                    materialize(pairs_df.distinct()),
                    store,
                    STATUS_WEATHER_PAIRS_TABLE,
                    [*ARRIVAL_ORDER, "reading_id"],
                ),
            ),
            append(status_state_table, new_status_df, by_day=True),
            append(weather_state_table, new_weather_df, by_day=True),
        ]

    stream_df = union_evolving(status_df, weather_df).withColumn("day", utc_day("slot"))
    return start_load_stream(
        stream_df, process_batch, output_dir, STATUS_WEATHER_PAIRS_TABLE, every
    )


def start_reporting_sessions(
    status_log: DataFrame,
    output_dir: str,
    every: str | None = None,
    longest_gap: int = 3 * SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Start a query that groups each station's reports into sessions with gaps of at most ``longest_gap`` seconds.

    Sessions are partitioned by their end day, so those that ended well before a micro-batch's earliest report
    are neither read nor rewritten.
    """
    processed_table = f"{SESSIONS_TABLE}_counted"

    def process_batch(batch_df: DataFrame, store: Store) -> list[TableChange]:
        reports_df = materialize(
            filter_new_rows(
                batch_df,
                store,
                processed_table,
                ["last_reported", "station_id"],
                distinct=True,
            )
        )
        # Reports in the same gap-sized time bucket share a session, so pre-aggregating reduces even a hot station to a few rows.
        buckets_df = reports_df.groupBy(
            "station_id", floor_to("last_reported", longest_gap)
        ).agg(
            F.min("last_reported").alias("first_report"),
            F.max("last_reported").alias("last_report"),
            F.count("*").alias("reports"),
        )
        intervals_df = buckets_df.select(
            "station_id", "first_report", "last_report", "reports"
        )
        earliest = collect_days(reports_df)[:1]
        lookback = timedelta(days=-(-longest_gap // SECONDS_PER_DAY))
        affected_days = [
            day
            for day in store.days(SESSIONS_TABLE)
            if earliest and day >= earliest[0] - lookback
        ]
        stored_sessions_df = store.read_like(
            SESSIONS_TABLE, intervals_df, affected_days
        ).select(*intervals_df.columns)
        sessions_df = _merge_intervals(
            stored_sessions_df.union(intervals_df), longest_gap
        ).withColumn("day", utc_day("last_report"))
        return [
            overwrite_days(SESSIONS_TABLE, sessions_df, affected_days),
            append(processed_table, reports_df, by_day=True),
        ]

    fresh_df = status_log.where(cleaning.has_station_id() & cleaning.has_fresh_report())
    stream_df = fresh_df.select(
        "station_id", "last_reported", utc_day("last_reported").alias("day")
    )
    return start_load_stream(
        stream_df, process_batch, output_dir, SESSIONS_TABLE, every
    )


def _merge_into_windows(
    table: str, updates_df: DataFrame, aggregates: list[Column], store: Store
) -> TableChange:
    """Re-aggregate new single-reading rows with the stored windows in the same day partitions."""
    days = collect_days(updates_df)
    stored_df = store.read_like(table, updates_df, days).select(*updates_df.columns)
    return overwrite_days(
        table, stored_df.union(updates_df).groupBy(*_WINDOW_KEYS).agg(*aggregates), days
    )


def _weighted_mean(name: str) -> Column:
    return (F.sum(F.col(name) * F.col("readings")) / F.sum("readings")).alias(name)


def _join_status_weather(
    status_df: DataFrame,
    weather: DataFrame | MaterializedRows,
    lifetime: int,
    sample: DataFrame | None = None,
) -> DataFrame:
    within_lifetime = (F.col("timestamp") <= F.col("fetched_at")) & (
        F.col("fetched_at") < F.col("timestamp") + lifetime
    )
    joined_df = lookup(
        status_df.drop("day"), weather, ["station_id", "slot"], sample=sample
    ).where(within_lifetime)
    return joined_df.select(
        *ARRIVAL_ORDER,
        "reading_id",
        "station_id",
        utilization_rate().alias("utilization_rate"),
        *METRICS,
    )


def _merge_intervals(intervals_df: DataFrame, longest_gap: int) -> DataFrame:
    """Merge each station's intervals that overlap or are at most ``longest_gap`` seconds apart."""
    station_window = Window.partitionBy("station_id").orderBy("first_report")
    previous_max_end = F.max("last_report").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "breaks", F.col("first_report") - previous_max_end > longest_gap
        )
        .withColumn("session", F.count_if("breaks").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_report").alias("first_report"),
            F.max("last_report").alias("last_report"),
            F.sum("reports").alias("reports"),
        )
        .drop("session")
    )
