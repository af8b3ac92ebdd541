"""Strict parsing of string fields into typed values.

A plain cast is too lenient for validation: it trims whitespace and accepts "1d" as a number, "y" as
true and "2025" as a timestamp. A field is therefore cast only if it matches its type's pattern.
"""

from tablewright.functions.literals import string_at

_INTEGER = "[+-]?[0-9]+"

# The regex for each type, in order of precedence for type inference.
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    "timestamp": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": "(?i:true|false)",
}
TYPES = (*TYPE_PATTERNS, "string")

# Timestamp fields have no time zone.
_SPARK_TYPES = {"timestamp": "timestamp_ntz"}


def matches_pattern(value: str, pattern: str) -> str:
    """Check that the entire value matches a regular expression."""
    return rf"{value} RLIKE r'\A(?:{pattern})\z'"


def parse_field(field: str, field_type: str) -> str:
    """Parse a string field as one of ``TYPES``, returning null if it is invalid for that type."""
    if field_type == "string":
        return field
    if field_type not in TYPE_PATTERNS:
        raise ValueError(f"unknown field type {field_type!r}; use one of {TYPES}")
    spark_type = _SPARK_TYPES.get(field_type, field_type)
    return f"if({matches_pattern(field, TYPE_PATTERNS[field_type])}, try_cast({field} AS {spark_type}), NULL)"


def narrowest_type(field: str) -> str:
    """Return the index in ``TYPES`` of the first type the field parses as; null for null input."""
    rank = {name: i for i, name in enumerate(TYPES)}
    # The checks are ordered so that a typical field needs only one regex evaluation.
    return f"""CASE
        WHEN {field} IS NULL THEN NULL
        WHEN NOT contains({field}, '.') AND {matches_pattern(field, _INTEGER)} THEN CASE
            WHEN octet_length({field}) < 10 THEN {rank["int"]}
            WHEN try_cast({field} AS bigint) BETWEEN -2147483648 AND 2147483647 THEN {rank["int"]}
            WHEN try_cast({field} AS bigint) IS NOT NULL THEN {rank["bigint"]}
            ELSE {rank["double"]} END
        WHEN {matches_pattern(field, TYPE_PATTERNS["double"])} THEN {rank["double"]}
        WHEN {parse_field(field, "timestamp")} IS NOT NULL THEN {rank["timestamp"]}
        WHEN {matches_pattern(field, TYPE_PATTERNS["boolean"])} THEN {rank["boolean"]}
        ELSE {rank["string"]} END"""


def common_type(min_rank: str, max_rank: str) -> str:
    """Infer a column's type name from the minimum and maximum of its ``narrowest_type`` values.

    Numeric types widen to the widest one. Other mixed types and empty columns fall back to string.
    """
    compatible = f"{min_rank} = {max_rank} OR {max_rank} <= {TYPES.index('double')}"
    return f"if({compatible}, {string_at(TYPES, max_rank)}, 'string')"
