"""Validation rules for request points, stations, station statuses and weather readings.

A rule set maps each error code to a predicate that valid records satisfy, in evaluation order.
A null predicate counts as a failure. Rule sets access fields through ``field``, so the same rules
apply to both top-level columns and struct fields.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockside.functions.text import decimal_number, is_numeric

ValidationRules = dict[str, Column]
FieldAccessor = Callable[[str], Column]

# Inclusive bounds for the weather metrics, in degrees Celsius, mm/h, m/s and percent respectively.
METRIC_LIMITS = {
    "temperature": (-100, 100),
    "precipitation": (0, 1000),
    "wind_speed": (0, 200),
    "clouds": (0, 100),
}
METRICS = tuple(METRIC_LIMITS)

FRESHNESS_TOLERANCE_SECONDS = 3600
CACHE_TTL_SECONDS = 300


def passes_rules(rules: ValidationRules) -> Column:
    """Return a filter for records that pass all rules. It is a plain conjunction to allow predicate pushdown."""
    return reduce(operator.and_, rules.values())


def first_error(rules: Mapping[str | int, Column]) -> Column:
    """Return the error code of the first failing rule, or null if all rules pass."""
    return F.coalesce(
        *(
            F.when(~predicate.eqNullSafe(True), code)
            for code, predicate in rules.items()
        )
    )


def is_fresh(
    timestamp: Column, now: Column, tolerance: float = FRESHNESS_TOLERANCE_SECONDS
) -> Column:
    """Check that ``timestamp`` is within ``tolerance`` of ``now``, which is a column to keep reruns deterministic."""
    return F.abs(now.cast("double") - timestamp) <= tolerance


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are in range. NaN is treated as out of range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def point_format_rules(field: FieldAccessor = F.col) -> ValidationRules:
    """Return rules requiring the raw request coordinates (``req_lat``, ``req_lon``) to be present and numeric."""
    lat, lon = field("req_lat"), field("req_lon")
    return {
        "missing": (lat != "") & (lon != ""),
        "not_numeric": is_numeric(lat) & is_numeric(lon),
    }


def point_rules(field: FieldAccessor = F.col) -> ValidationRules:
    """Return rules requiring the raw request coordinates to be present, numeric and in range."""
    return point_format_rules(field) | {
        "latitude": decimal_number(field("req_lat")).between(-90, 90),
        "longitude": decimal_number(field("req_lon")).between(-180, 180),
    }


def station_rules(field: FieldAccessor = F.col) -> ValidationRules:
    """Return rules requiring an id, a name, valid coordinates and a non-negative capacity. Strings are not trimmed."""
    return {
        "station_id": field("station_id") != "",
        "name": field("name") != "",
        "coordinates": is_valid_coordinate(field("lat"), field("lon")),
        "capacity": field("capacity") >= 0,
    }


def status_rules(field: FieldAccessor = F.col) -> ValidationRules:
    """Return rules requiring an id and non-negative counts. The station-reported timestamp is not validated."""
    return {
        "station_id": field("station_id") != "",
        "num_bikes_available": field("num_bikes_available") >= 0,
        "num_docks_available": field("num_docks_available") >= 0,
    }


def metric_rules(
    field: FieldAccessor = F.col,
    limits: Mapping[str, tuple[float, float]] = METRIC_LIMITS,
) -> ValidationRules:
    """Return a not-null rule followed by a range rule for each weather metric."""
    rules = {}
    for metric, (low, high) in limits.items():
        rules[f"{metric}_missing"] = field(metric).isNotNull()
        rules[f"{metric}_range"] = field(metric).between(low, high)
    return rules


def reading_rules(field: FieldAccessor = F.col) -> ValidationRules:
    """Return rules requiring a weather reading to have valid metrics and be fresh as of ``received_at``."""
    return metric_rules(field) | {
        "timestamp_range": is_fresh(field("timestamp"), field("received_at"))
    }
