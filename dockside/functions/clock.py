"""Date and time arithmetic on epoch seconds."""

import zoneinfo
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def floor_to(seconds: Column | str, step: int) -> Column:
    """Round ``seconds`` down to a multiple of ``step``."""
    whole_seconds = F.floor(seconds)
    return whole_seconds - F.pmod(whole_seconds, F.lit(step))


def ceil_to(seconds: Column | str, step: int) -> Column:
    """Round ``seconds`` up to a multiple of ``step``."""
    whole_seconds = F.ceil(seconds)
    return whole_seconds + F.pmod(-whole_seconds, F.lit(step))


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.floor(seconds) / SECONDS_PER_DAY).cast("int")
    )


def hour_of_day(seconds: Column | str) -> Column:
    """Return the hour (0-23) in UTC, or in local time if ``seconds`` comes from :func:`to_local_seconds`."""
    return (F.pmod(F.floor(seconds), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


def weekday(seconds: Column | str) -> Column:
    """Return the ISO day of the week (1 = Monday, 7 = Sunday)."""
    return F.weekday(utc_day(seconds)) + 1


def to_local_seconds(seconds: Column | str, zone: Column | str) -> Column:
    """Floor to whole epoch seconds and add the UTC offset of ``zone`` at that instant."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(F.floor(seconds)), zone)
    )


def zone_or_utc(zone: Column) -> Column:
    """Return ``zone`` if it exactly matches an IANA time zone name supported by Spark, otherwise UTC.

    Without this check, Spark would accept offsets and abbreviations such as ``+02:00`` and ``PST``, and raise on
    unrecognized values.
    """
    return F.when(
        F.array_contains(F.split(F.lit(_supported_timezones()), " "), zone), zone
    ).otherwise("UTC")


@cache
def _supported_timezones() -> str:
    java = SparkSession.active()._jvm.java
    jvm_timezones = java.util.TimeZone.getAvailableIDs()
    return " ".join(sorted(zoneinfo.available_timezones().intersection(jvm_timezones)))
