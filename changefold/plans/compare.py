"""Diff two deliveries, such as a rerun against the original run or against approved reports."""

from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project, union
from changefold.functions.text import string_array_literal
from changefold.operators.dedup import LOAD_COLUMNS
from changefold.plans import run
from changefold.session import run_concurrently
from changefold.sources.csv_records import read_records
from changefold.sources.csv_splits import MalformedCsv
from changefold.sources.filesystem import FileSystem
from changefold.spec import CATALOG, RECEIPT_COUNTS

_STATE_HEADER = [*CATALOG.key, *CATALOG.state_values]
# Each CSV report's header, and the SQL expression for the key used to match its records.
_CSV_REPORTS = {
    run.STATE_REPORT: (_STATE_HEADER, "product_id"),
    run.ACTIVE_REPORT: (_STATE_HEADER, "product_id"),
    run.LEDGER_REPORT: (CATALOG.ledger_columns, "event_id"),
    run.RECEIPTS_REPORT: (["batch_id", *RECEIPT_COUNTS], "batch_id"),
    run.LOAD_REPORT: (LOAD_COLUMNS, "''"),
}
_REPORTS = {
    name: PurePosixPath(name).stem for name in (*_CSV_REPORTS, run.SUMMARY_REPORT)
}
_DIFFERENCE_SCHEMA = pa.schema(
    dict.fromkeys(("report", "row_key", "problem", "differing_fields"), pa.string())
)


def compare_deliveries(
    spark: SparkSession, expected_dir: str, actual_dir: str
) -> DataFrame:
    """Return one row per difference between two report directories; empty if they match.

    For each ``report`` and ``row_key``, ``problem`` is MISSING or UNEXPECTED if the row counts
    differ, or CHANGED with the ``differing_fields``. The key is empty for a report or other file
    present on only one side, and for a report that is UNREADABLE or has a different header. Fields
    are compared as strings, so line endings and part-file boundaries are ignored. Neither
    directory is modified.
    """
    expected_files, actual_files = (
        {entry.name for entry in FileSystem(spark, folder).entries(folder)}
        for folder in (expected_dir, actual_dir)
    )

    def compare_report(name: str) -> DataFrame:
        paths = f"{expected_dir}/{name}", f"{actual_dir}/{name}"
        try:
            if name in _CSV_REPORTS:
                diff_df = _csv_differences(spark, paths, *_CSV_REPORTS[name])
            else:
                diff_df = _summary_differences(spark, paths)
        except MalformedCsv:
            return _file_differences(spark, {name}, "UNREADABLE")
        return project(diff_df, f"'{_REPORTS[name]}' AS report", "*")

    return union(
        *run_concurrently(
            spark,
            lambda: _file_differences(
                spark, expected_files - actual_files - {run.GUIDE}, "MISSING"
            ),
            lambda: _file_differences(
                spark, actual_files - expected_files - {run.GUIDE}, "UNEXPECTED"
            ),
            *(
                partial(compare_report, name)
                for name in _REPORTS
                if name in expected_files & actual_files
            ),
        )
    )


def _file_differences(
    spark: SparkSession, file_names: set[str], problem: str
) -> DataFrame:
    rows = [
        {"report": _REPORTS.get(n, n), "row_key": "", "problem": problem}
        for n in file_names
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _DIFFERENCE_SCHEMA))


def _joined(fields: list[str]) -> str:
    """Build SQL that concatenates fields into a string that compares and sorts like their array.

    The string is smaller to shuffle. NUL is the delimiter, and is escaped within values.
    """
    escaped = (
        f"replace(replace({name}, chr(1), chr(1) || chr(2)), chr(0), chr(1) || chr(1))"
        for name in fields
    )
    return f"concat_ws(chr(0), {', '.join(escaped)})"


def _csv_differences(
    spark: SparkSession, paths: tuple[str, str], header: list[str], key_sql: str
) -> DataFrame:
    """Diff two CSV reports by key. Malformed records are grouped under a null key."""
    fields = sorted(header)
    is_readable = f"header_matches AND intact AND width = {len(header)}"
    report_dfs = (
        project(
            read_records(spark, path, header, header),
            row_key=f"IF({is_readable}, {key_sql}, NULL)",
            **{side: _joined(fields)},
        )
        for side, path in zip(("old", "new"), paths)
    )
    min_max_exprs = {
        f"{f}_{side}": f"{f}({side})" for f in ("min", "max") for side in ("old", "new")
    }
    per_key_df = aggregate(
        union(*report_dfs),
        ["row_key"],
        surplus="count(new) - count(old)",
        **min_max_exprs,
    )
    field_differs = (
        "(name, at) -> {min_old} <> {min_new} OR {max_old} <> {max_new}".format(
            **{column: f"split({column}, chr(0))[at]" for column in min_max_exprs}
        )
    )
    problem_sql = """CASE
        WHEN row_key IS NULL THEN 'UNREADABLE'
        WHEN surplus < 0 THEN 'MISSING'
        WHEN surplus > 0 THEN 'UNEXPECTED'
        WHEN min_old <> min_new OR max_old <> max_new THEN 'CHANGED'
    END"""
    return _format_differences(
        per_key_df,
        problem_sql,
        f"filter({string_array_literal(fields)}, {field_differs})",
    )


def _summary_differences(spark: SparkSession, paths: tuple[str, str]) -> DataFrame:
    """Diff two JSON summaries on all keys, known or not. A non-object file yields a null name."""

    def json_map_sql(column: str) -> str:
        return f"from_json({column}, 'MAP<STRING, STRING>', map('maxStringLen', '{2**31 - 1}'))"

    def read_flattened_fields(side: str, path: str) -> DataFrame:
        raw_df = spark.read.text(path, wholetext=True)
        top_level_df = project(
            raw_df, f"explode_outer({json_map_sql('value')}) AS (name, text)"
        )
        nested_df = project(
            top_level_df,
            "*",
            f"explode_outer({json_map_sql('text')}) AS (member, value)",
        )
        name_sql = "IF(member IS NULL, name, concat(name, '.', member))"
        return project(
            nested_df, name=name_sql, **{side: "array(IF(member IS NULL, text, value))"}
        )

    per_field_df = aggregate(
        union(*map(read_flattened_fields, ("old", "new"), paths)),
        ["name"],
        olds="count(old)",
        news="count(new)",
        differs="count(old) <> count(new) OR max(old) <> max(new)",
    )
    overall_df = aggregate(
        per_field_df,
        [],
        is_readable="bool_and(name IS NOT NULL) AND max(olds) = 1 AND max(news) = 1",
        names="sort_array(collect_list(IF(differs, name, NULL)))",
    )
    problem_sql = "IF(is_readable, IF(size(names) > 0, 'CHANGED', NULL), 'UNREADABLE')"
    return _format_differences(
        project(overall_df, "*", row_key="''"), problem_sql, "names"
    )


def _format_differences(df: DataFrame, problem_sql: str, fields_sql: str) -> DataFrame:
    return project(
        project(df, "*", problem=problem_sql).filter("problem IS NOT NULL"),
        "coalesce(row_key, '') AS row_key",
        "problem",
        differing_fields=f"IF(problem = 'CHANGED', array_join({fields_sql}, ';'), NULL)",
    )
