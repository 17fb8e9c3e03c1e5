"""Parse numeric strings and build weather requests from raw coordinate strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WEATHER_ENDPOINT = "https://weather.example/current"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DECIMAL_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){_WHITESPACE_PATTERN}\z"
_NON_FINITE_PATTERN = rf"\A{_WHITESPACE_PATTERN}(?i:[+-]?(nan)|([+-]?inf)(?:inity)?){_WHITESPACE_PATTERN}\z"


def decimal_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, ignoring surrounding whitespace. Return null if invalid.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``NaN``.
    """
    return F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def any_number(text: Column) -> Column:
    """Parse any string accepted by :func:`is_numeric`, including NaN and infinities. Return null if invalid."""
    non_finite_text = F.concat(
        *(F.regexp_extract(text, _NON_FINITE_PATTERN, group) for group in (1, 2))
    )
    return F.coalesce(decimal_number(text), non_finite_text.try_cast("double"))


def parse_request_point(
    parse_number: Callable[[Column], Column] = decimal_number,
) -> Column:
    """Parse ``req_lat`` and ``req_lon`` into a struct of ``lat`` and ``lon``."""
    return F.struct(
        parse_number(F.col("req_lat")).alias("lat"),
        parse_number(F.col("req_lon")).alias("lon"),
    )


def is_numeric(text: Column) -> Column:
    """Check whether ``text`` is a decimal number or one of ``nan``, ``inf`` and ``infinity``."""
    return text.rlike(_DECIMAL_PATTERN) | text.rlike(_NON_FINITE_PATTERN)


def cache_key(lat_text: Column, lon_text: Column) -> Column:
    """Build the weather cache key for a point. The strings are not normalized, so 40.7 and 40.70 are different keys."""
    return F.concat(lat_text, F.lit(","), lon_text)


def weather_url(
    lat_text: Column, lon_text: Column, endpoint: str = WEATHER_ENDPOINT
) -> Column:
    """Build the weather request URL for a point, using metric units. The API key is added by the transport."""
    return F.format_string(
        "%s?lat=%s&lon=%s&units=metric",
        F.lit(endpoint),
        F.url_encode(lat_text),
        F.url_encode(lon_text),
    )
