"""Helpers for converting and comparing small tables across Python, Spark and DuckDB."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "DECIMAL(10,2)": pa.decimal128(10, 2),
}


def to_arrow_table(rows, schema):
    """Convert tuples to an Arrow table using a Spark DDL schema string."""
    fields = [field.split() for field in re.split(r",\s+", schema)]
    columns = list(zip(*rows)) or [[] for _ in fields]
    arrays = [
        pa.array(values, _ARROW_TYPES[dtype])
        for (_, dtype), values in zip(fields, columns)
    ]
    return pa.table(arrays, names=[name for name, _ in fields])


def frame(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_rows(data_dir, table_name):
    """Read a Parquet table from `data_dir` as tuples."""
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def bag(rows):
    """Convert a DataFrame or tuples to a multiset, rounding doubles to nine decimal places."""
    rows = to_tuples(rows.toArrow()) if hasattr(rows, "toArrow") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert bag(to_tuples(actual)) == bag(to_tuples(expected))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
