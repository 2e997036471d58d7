"""Engine-agnostic helpers for comparing results regardless of row order."""

import datetime
import json
import math

import pyarrow as pa
from pyspark.sql import DataFrame

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def to_epoch_micros(timestamp: datetime.datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive values as UTC."""
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or datetime.UTC) - EPOCH
    ) // datetime.timedelta(microseconds=1)


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as a list of dicts, with timestamp columns cast to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def assert_same_columns(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and normalized types match, even for empty tables."""

    def normalize_type(field: pa.Field) -> str:
        is_integral = pa.types.is_integer(field.type) or (
            pa.types.is_decimal(field.type) and not field.type.scale
        )
        return "integer" if is_integral else str(field.type).partition("[")[0]

    assert [(field.name, normalize_type(field)) for field in actual.schema] == [
        (f.name, normalize_type(f)) for f in expected.schema
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Where a dict is expected, the actual value is parsed as JSON."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    json_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, dict)
    }

    def normalize_row(row: dict) -> tuple:
        return tuple(
            _try_parse_json(value) if name in json_columns else _normalize_value(value)
            for name, value in row.items()
        )

    pairs = zip(
        *(
            sorted(map(normalize_row, rows), key=_sort_key)
            for rows in (actual, expected)
        )
    )
    for got, wanted in pairs:
        assert all(
            map(_values_match, got, wanted)
        ), f"\n     got {got!r}\n  wanted {wanted!r}"


def _try_parse_json(value):
    try:
        return json.loads(value) if isinstance(value, str) else value
    except ValueError:
        return value


def _normalize_value(value):
    return to_epoch_micros(value) if isinstance(value, datetime.datetime) else value


def _sort_key(row: tuple) -> list:
    def value_key(value):
        if value is None or isinstance(value, dict) or value != value:
            return (0, 0)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
