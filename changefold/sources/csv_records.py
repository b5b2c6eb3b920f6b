"""Order-preserving CSV readers for files held in a DataFrame or on a file system.

Both readers use the dialect in ``changefold.functions.csv_text`` and do not infer types. A record
is flagged ``intact`` if it is valid UTF-8, correctly quoted and has no fewer fields than the header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import project
from changefold.functions.csv_text import (
    decode_file_content,
    has_valid_quoting,
    parse_header,
    fields_equal,
    split_fields,
    split_records,
    unquote,
)
from changefold.sources.csv_splits import read_ordered_records


def _is_well_formed_sql(min_fields: str) -> str:
    return f"is_utf8 AND size(fields) >= {min_fields} AND {has_valid_quoting('record')}"


def explode_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row's CSV ``content`` into one row per record, preserving the other columns.

    Adds ``header``, a 1-based ``record_no``, ``intact``, and ``columns`` resolved by header name
    (null if missing from the header or record). A file with no records yields one row with a null
    ``record_no``.
    """
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    split_df = project(
        files_df,
        *passthrough_columns,
        is_utf8="is_valid_utf8(string(content))",
        records=split_records(decode_file_content("content")),
    )
    with_header_df = project(split_df, "*", header=parse_header("get(records, 0)"))
    index_exprs = {
        f"_at_{name}": f"int(array_position(header, '{name}')) - 1" for name in columns
    }
    records_df = project(
        project(with_header_df, "*", **index_exprs),
        "* EXCEPT (records)",
        "posexplode_outer(slice(records, 2, size(records))) AS (_index, record)",
    )
    return project(
        project(records_df, "*", fields=split_fields("record")),
        *passthrough_columns,
        "header",
        record_no="_index + 1L",
        **{name: unquote(f"get(fields, _at_{name})") for name in columns},
        intact=_is_well_formed_sql("size(header)"),
    )


def read_records(
    spark: SparkSession, path: str, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read records from a CSV file or a directory of part files that each start with the header.

    Returns ``arrival_ord`` (file order), the ``columns`` selected from the expected ``header``,
    ``intact`` and ``width`` (field count). A header with mismatched names, case or order is returned
    as an extra row; only these rows have ``header_matches`` set to false.
    """
    records_df = read_ordered_records(spark, path).filter(
        f"NOT (is_header AND {fields_equal('record', header)})"
    )
    return project(
        project(
            records_df,
            "*",
            is_utf8="is_valid_utf8(record)",
            fields=split_fields("record"),
        ),
        "arrival_ord",
        **{
            name: unquote(f"get(fields, {list(header).index(name)})")
            for name in columns
        },
        intact=_is_well_formed_sql(str(len(header))),
        header_matches="NOT is_header",
        width="size(fields)",
    )
