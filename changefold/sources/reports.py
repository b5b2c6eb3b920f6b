"""Parallel writers for ordered CSV and JSON reports, for users and downstream services.

A report is a directory of part files. Each CSV part includes the header, and parts are ordered by
part number.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.frames import aggregate, project

# UTF-8 with LF line endings and doubled quotes. Nulls are empty fields; whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each file), so keep part files small.
ROWS_PER_PART = 2_000_000


def part_order_sql(file_name: str) -> str:
    """Return a SQL sort key for part files: first number in the name, name length, then name."""
    part_number = (
        f"try_cast(nullif(regexp_extract({file_name}, '[0-9]+', 0), '') AS BIGINT)"
    )
    return f"struct({part_number} AS number, length({file_name}) AS length, {file_name} AS name)"


def write_report(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    rows_per_part: int = ROWS_PER_PART,
    compression: str | None = None,
) -> DataFrame:
    """Write a CSV report to a new directory and read it back."""
    sorted_df = rows.orderBy(*order_by) if order_by else rows
    writer = sorted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_part)
    writer.csv(path, compression=compression)
    return read_report(rows.sparkSession, path, rows.schema)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_report`` output, parsing empty fields as null and ``""`` as an empty string."""
    # Spark also parses ``nullValue`` as null, so use a sentinel that never occurs in the data.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def number_records(report_df: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` to a DataFrame returned directly by ``read_report``.

    Rows are numbered in read order within each part file, then offset by the row counts of the
    preceding parts. Each window covers only a single part, or one row count per part.
    """
    df = project(report_df, "*", _part="_metadata.file_name")
    part_counts = aggregate(df, ["_part"], size="count(*)")
    offset_sql = f"sum(size) OVER (ORDER BY {part_order_sql('_part')}) - size"
    numbered_df = project(
        project(df, "*", _read="monotonically_increasing_id()"),
        "*",
        _place="row_number() OVER (PARTITION BY _part ORDER BY _read)",
    )
    joined_df = numbered_df.join(
        project(part_counts, "_part", _earlier=offset_sql), "_part"
    )
    return project(joined_df, *report_df.columns, record_no="_earlier + _place")


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON Lines to a new directory and read them back."""
    rows.write.json(path, ignoreNullFields=False)
    reader = rows.sparkSession.read.schema(rows.schema).option(
        "maxStringLen", 2**31 - 1
    )
    return reader.json(path, mode="FAILFAST")
