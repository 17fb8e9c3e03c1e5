"""Strictly typed accessors for JSON stored as VARIANT, and JSON serialization of typed columns.

``from_json`` cannot distinguish between ``5``, ``5.0`` and ``"5"``, or between a missing key and a null, but feed
validation depends on these differences. Here a missing key is SQL null, a JSON null is a non-null variant,
and each ``as_*`` accessor returns null on a JSON type mismatch.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockside.functions.text import decimal_number

_INFINITY = float("inf")


def get_json_field(
    value: Column | str, path: str, target_type: str = "variant"
) -> Column:
    """Extract the field at a JSON path, or null if it is missing or cannot be cast to ``target_type``."""
    return F.try_variant_get(value, path, target_type)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return get_json_field(value, "$", "struct<_:variant>").isNotNull()


def as_string(value: Column) -> Column:
    """Read a JSON string, decoding escape sequences."""
    return F.when(_type_prefix(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Read a JSON number that has no decimal point or exponent and fits in 64 bits."""
    return F.when(_type_prefix(value) == "BIGINT", value.try_cast("long"))


def as_number(value: Column) -> Column:
    """Read any JSON number as a double."""
    return F.when(
        _type_prefix(value).isin("BIGINT", "DECIMAL", "DOUBLE"),
        value.try_cast("double"),
    )


def as_identifier(value: Column) -> Column:
    """Read a JSON string or integer as a string."""
    return F.when(
        _type_prefix(value).isin("STRING", "BIGINT"), value.try_cast("string")
    )


def as_coordinate(value: Column) -> Column:
    """Read a JSON number, or a string containing a decimal number, as a double."""
    return F.coalesce(as_number(value), decimal_number(as_string(value)))


def to_json_text(value: Column) -> Column:
    """Serialize a variant to JSON, preserving its JSON type. A missing value is written as ``null``.

    Spark would write ``5.0`` as the integer ``5`` and an overflowing number as a string, which would change
    the validation result for downstream consumers.
    """
    json_text = F.to_json(value)
    return (
        F.when(
            _type_prefix(value) == "DECIMAL",
            F.regexp_replace(json_text, r"\A-?[0-9]{1,18}\z", "$0.0"),
        )
        .when(
            _type_prefix(value) == "DOUBLE",
            F.regexp_replace(json_text, '"(?<sign>-?)Infinity"', "${sign}1e999"),
        )
        .otherwise(F.coalesce(json_text, F.lit("null")))
    )


def json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize variant columns as a JSON object, writing ``null`` for missing values."""
    members = [
        F.concat(F.lit(f'"{key}":'), to_json_text(value))
        for key, value in fields.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def encode_json(*columns: Column | str) -> Column:
    """Serialize typed columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return F.when(F.abs(number) < _INFINITY, number)


def _type_prefix(value: Column) -> Column:
    """Return a prefix of the variant's type name that distinguishes scalar types but omits decimal precision."""
    return F.substring(F.schema_of_variant(value), 1, len("DECIMAL"))
