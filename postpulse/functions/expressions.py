"""General-purpose column expression helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(col_name: str) -> Column:
    """Return true where a string column is neither null nor empty."""
    return F.col(col_name) != ""


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter that references it. It does not
    inline through a generator, so the value is wrapped in a single-element ``explode``.
    """
    return F.explode(F.array(value))


def most_frequent(col_name: str) -> Column:
    """Return the non-null mode, breaking ties by smallest value. Expects one row per value with a ``count`` column."""
    return F.expr(
        f"min_by({col_name}, struct(-count, {col_name})) FILTER (WHERE {col_name} IS NOT NULL)"
    )


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, hex-encoded to avoid escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in values) or "NULL"
