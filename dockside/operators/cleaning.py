"""Validated and deduplicated views of the logs, used as the input to most analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockside.functions import evaluate_once, rules
from dockside.functions.measures import utilization_rate
from dockside.functions.text import parse_request_point
from dockside.operators.keyed import first_per_key
from dockside.operators.skew import deduplicate_by_key, lookup
from dockside.sources.tables import ARRIVAL_ORDER


def has_station_id() -> Column:
    """Return a predicate matching rows whose station id is neither null nor empty."""
    return F.col("station_id") != ""


def has_fresh_report() -> Column:
    """Return a predicate matching status rows whose ``last_reported`` is fresh relative to the poll time."""
    return rules.is_fresh(F.col("last_reported"), F.col("fetched_at"))


def valid_status(status_log: DataFrame) -> DataFrame:
    """Keep status rows with a valid id, bike count and dock count. Does not deduplicate."""
    return status_log.where(rules.passes_rules(rules.status_rules()))


def filter_valid_stations(station_log: DataFrame) -> DataFrame:
    """Keep station records with a valid id, name, location and capacity. Does not deduplicate."""
    return station_log.where(rules.passes_rules(rules.station_rules()))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep weather readings that are in range and were fresh on arrival. Does not deduplicate."""
    return readings.where(rules.passes_rules(rules.reading_rules()))


def filter_valid_calls(calls: DataFrame) -> DataFrame:
    """Keep calls with valid coordinates, adding numeric ``lat`` and ``lon`` columns. Does not deduplicate."""
    parsed = calls.withColumn("point", evaluate_once(parse_request_point())).select(
        *calls.columns, "point.*"
    )
    return parsed.where(rules.is_valid_coordinate(F.col("lat"), F.col("lon")))


def deduplicate_station_rows(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select and deduplicate the given columns of a poll log, partitioned for cheap aggregation by station."""
    return deduplicate_by_key(
        log.select(*ARRIVAL_ORDER, "station_id", *columns), ["station_id"]
    )


def station_lookup(stations: DataFrame, *columns: str) -> DataFrame:
    """Build a lookup table of the given columns, keeping the first row for each station id."""
    return first_per_key(
        stations.select("station_id", "row_id", *columns), ["station_id"], ["row_id"]
    )


def with_capacity(
    readings: DataFrame, stations: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the readings and add each station's ``capacity``, dropping readings of unknown stations.

    ``sample`` is an optional sample of the readings, passed to :func:`lookup`.
    """
    capacities = station_lookup(stations, "capacity").drop("row_id")
    return lookup(readings, capacities, ["station_id"], distinct=True, sample=sample)


def status_with_capacity(
    status_log: DataFrame, stations: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the distinct valid readings of known stations with free docks, ``capacity`` and the given columns."""
    readings = valid_status(status_log).select(
        *ARRIVAL_ORDER, "station_id", "num_docks_available", *columns
    )
    return with_capacity(readings, stations)


def status_with_utilization(
    status_log: DataFrame, stations: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like :func:`status_with_capacity`, but drop zero-capacity stations and add the utilization ``rate``."""
    readings = status_with_capacity(status_log, stations, *columns).where(
        F.col("capacity") != 0
    )
    return readings.withColumn("rate", utilization_rate())
