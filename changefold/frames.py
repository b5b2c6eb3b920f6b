"""Helpers for DataFrame transformations whose columns are written as SQL expressions.

The library uses SQL strings because they read like the rules they implement, and because passing
a whole expression to Spark in one call keeps planning overhead low for small batches.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _named(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` unchanged, followed by one column per named expression."""
    return rows.selectExpr(*columns, *_named(expressions))


def aggregate(rows: DataFrame, keys: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single row."""
    return rows.groupBy(*keys).agg(*map(F.expr, _named(expressions)))


def sum_expressions(*columns: str) -> dict[str, str]:
    """Map each column name to its sum expression, which is 0 if there are no non-null values."""
    return {column: f"coalesce(sum({column}), 0)" for column in columns}


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies the top-1 filter both before and after the shuffle, so even a skewed key shuffles
    at most one row per input partition.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return project(rows, "*", _place=row_number).filter("_place = 1").drop("_place")
