"""JSON canonicalization and JSON Schema validation, implemented as column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^-?\d"
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": _NUMBER_PATTERN,
}
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "properties",
    "required",
    "additionalProperties",
    "items",
    "anyOf",
    *_BOUNDS,
}


def parse_canonical(text: Column) -> Column:
    """Parse JSON into a variant that ``to_json`` serializes in canonical form. Invalid JSON yields null.

    Keys are sorted, whitespace and redundant escapes are removed, and ``1.50``, ``15e-1`` and ``1.5`` are equivalent.
    The second parse normalizes numbers in scientific notation; those below 0.001 or from 1e7 up keep their exponent.
    """
    return F.try_parse_json(F.to_json(F.try_parse_json(text)))


def schema_violations(
    value: Column,
    schema: Mapping | bool,
    is_exempt: Callable[[Column], Column] | None = None,
    path: str = "$",
) -> Column:
    """Validate a variant against a JSON Schema and return the violations as an array of ``"<path>: <keyword>"``.

    The schema may use :data:`SUPPORTED_KEYWORDS`; any other constraint raises ``ValueError`` instead of being ignored.
    Validation skips missing values, and values at any depth for whose JSON text ``is_exempt`` is true.
    """
    if not isinstance(schema, bool) and (
        unsupported := schema.keys() - SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    text = F.to_json(value)
    no_violations = F.array().cast("array<string>")
    should_validate = value.isNotNull() & (
        ~is_exempt(text) if is_exempt else F.lit(True)
    )
    if isinstance(schema, bool):
        return F.when(
            should_validate & F.lit(not schema), F.array(F.lit(f"{path}: not allowed"))
        ).otherwise(no_violations)
    members, items = (
        F.try_variant_get(value, "$", spark_type)
        for spark_type in ("map<string, variant>", "array<variant>")
    )
    number = text.try_cast("double")
    string = F.try_variant_get(value, "$", "string")

    def has_type(json_type: str) -> Column:
        return (
            text.rlike(_NUMBER_PATTERN) & (number % 1 == 0)
            if json_type == "integer"
            else text.rlike(_TYPE_PATTERNS[json_type])
        )

    def validate_elements(
        values: Column, subschema: Mapping | bool, path_suffix: str
    ) -> Column:
        violations = F.flatten(
            F.transform(
                values,
                lambda element: schema_violations(
                    element, subschema, is_exempt, path + path_suffix
                ),
            )
        )
        return F.coalesce(F.array_distinct(violations), no_violations)

    checks = {}
    if allowed_types := schema.get("type"):
        checks["type"] = reduce(
            operator.or_,
            map(
                has_type,
                [allowed_types] if isinstance(allowed_types, str) else allowed_types,
            ),
        )
    if "enum" in schema:
        checks["enum"] = text.isin(
            [
                F.to_json(parse_canonical(F.lit(json.dumps(option))))
                for option in schema["enum"]
            ]
        )
    if "pattern" in schema:
        checks["pattern"] = ~has_type("string") | string.rlike(schema["pattern"])
    if "anyOf" in schema:
        checks["anyOf"] = reduce(
            operator.or_,
            (
                F.size(schema_violations(value, subschema, is_exempt)) == 0
                for subschema in schema["anyOf"]
            ),
        )
    bound_operands = {
        "number": number,
        "string": F.length(string),
        "array": F.size(items),
    }
    for keyword, (json_type, compare) in _BOUNDS.items():
        if keyword in schema:
            checks[keyword] = ~has_type(json_type) | compare(
                bound_operands[json_type], schema[keyword]
            )
    direct_violations = [
        F.when(~check, f"{path}: {keyword}") for keyword, check in checks.items()
    ]
    direct_violations += [
        F.when(~F.map_contains_key(members, key), f"{path}.{key}: required")
        for key in schema.get("required", ())
    ]

    properties = schema.get("properties", {})
    nested_violations = [
        schema_violations(members[key], subschema, is_exempt, f"{path}.{key}")
        for key, subschema in properties.items()
    ]
    if "additionalProperties" in schema:
        additional_values = F.map_values(
            F.map_filter(members, lambda key, _: ~key.isin(list(properties)))
        )
        nested_violations.append(
            validate_elements(additional_values, schema["additionalProperties"], ".*")
        )
    if "items" in schema:
        nested_violations.append(validate_elements(items, schema["items"], "[*]"))
    return F.when(
        should_validate,
        F.concat(
            F.array_compact(F.array(*direct_violations).cast("array<string>")),
            *nested_violations,
        ),
    ).otherwise(no_violations)
