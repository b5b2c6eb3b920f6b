"""Parallel record splitting for CSV files of any size, with support for multiline fields.

Spark's text source divides files into splits and lines, but a split may start inside a quoted
field. The first pass aggregates each split to one row to resolve its starting quote state. The
second assembles lines into records within each split. Only records that span splits are shuffled.
"""

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.frames import aggregate, project, union
from changefold.functions.csv_text import ends_in_quotes
from changefold.functions.text import is_one_of
from changefold.sources.filesystem import FileSystem
from changefold.sources.reports import part_order_sql

# Marker files that Hadoop writes alongside part files, and file names that its readers skip.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)
_IGNORED_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)
_SPLIT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "first_ord": pa.int64(),
        "has_header": pa.bool_(),
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
    }
)


class MalformedCsv(ValueError):
    """Raised when an input cannot be split into records without data loss."""


def read_ordered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` of a CSV file or directory, with its ``arrival_ord`` and ``is_header``.

    Raises:
        MalformedCsv: If a quote is never closed or a part file would be skipped.
    """
    _require_readable_parts(FileSystem(spark, path), path)
    lines_df = project(
        spark.read.text(path, lineSep="\n"),
        "value",
        file="_metadata.file_name",
        split="_metadata.file_block_start",
        opens=ends_in_quotes("value", starts_in_quotes=False),
        stays=ends_in_quotes("value", starts_in_quotes=True),
    )
    splits = _resolve_split_quote_states(lines_df)
    splits_df = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(splits, _SPLIT_SCHEMA))
    )
    annotated_df = lines_df.join(splits_df, ["file", "split"])
    records_df = _build_record_fragments(annotated_df).filter(
        "NOT (continues OR is_open)"
    )
    if fragmented_files := {split["file"] for split in splits if split["ends_inside"]}:
        boundary_df = annotated_df.filter(is_one_of("file", fragmented_files)).filter(
            "starts_inside OR ends_inside"
        )
        records_df = union(
            records_df,
            _merge_boundary_fragments(
                _build_record_fragments(boundary_df).filter("continues OR is_open")
            ),
        )
    trailing_cr_length = "int(endswith(value, X'0D'))"
    record_expr = f"string(substring(value, 1, length(value) - {trailing_cr_length}))"
    return project(records_df, "arrival_ord", "is_header", record=record_expr)


def _require_readable_parts(filesystem: FileSystem, path: str) -> None:
    for name, is_folder, size in filesystem.entries(path):
        if is_folder:
            raise MalformedCsv(
                f"{name} is a subfolder, whose records would have no order"
            )
        if _MARKER_FILE_PATTERN.fullmatch(name):
            continue
        if _IGNORED_FILE_PATTERN.fullmatch(name):
            raise MalformedCsv(f"{name} is hidden or still being copied")
        if size == 0:
            raise MalformedCsv(f"{name} is empty")


def _resolve_split_quote_states(lines_df: DataFrame) -> list[dict]:
    """Determine whether each split starts and ends inside a quoted field.

    Collecting one row per split is safe because Spark has already listed all splits on the driver.
    A line whose end state is independent of its start state resets the quote state. Any other line
    preserves or toggles it.
    """
    summaries_df = aggregate(
        project(lines_df, "*", id="monotonically_increasing_id()"),
        ["file", "split"],
        is_filled=r"bool_or(value NOT IN ('', '\r'))",
        settled="max(IF(opens = stays, 2 * id + int(opens), -1))",
        swaps="collect_list(IF(opens AND NOT stays, 2 * id, NULL))",
    )
    toggled_expr = "size(filter(swaps, swap -> swap > settled)) % 2 = 1"
    summaries_df = project(
        summaries_df,
        "* EXCEPT (swaps)",
        swapped=toggled_expr,
        part=part_order_sql("file"),
    )
    sorted_summaries = (
        summaries_df.repartition(1).sortWithinPartitions("part", "split").collect()
    )
    splits = []
    for file, rows in groupby(sorted_summaries, lambda row: row.file):
        in_quotes = header_seen = False
        for row in rows:
            ends_inside = (
                in_quotes if row.settled < 0 else row.settled % 2 == 1
            ) != row.swapped
            flags = row.is_filled and not header_seen, in_quotes, ends_inside
            splits.append(
                dict(
                    zip(
                        _SPLIT_SCHEMA.names,
                        (file, row.split, len(splits) << 36, *flags),
                    )
                )
            )
            in_quotes = ends_inside
            header_seen = header_seen or row.is_filled
        if in_quotes:
            raise MalformedCsv(f"{file} has a quote that is not closed")
        if not header_seen:
            raise MalformedCsv(f"{file} is empty")
    return splits


def _build_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Assemble each split's lines into records, flagging partial records at split boundaries.

    ``continues`` marks a record started in an earlier split; ``is_open`` marks one that ends in a
    later split. The helpers are nested so they are serialized by value with the tasks.
    """

    def chunk_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            bounds = np.flatnonzero(
                np.diff(batch["first_ord"].to_numpy(), prepend=-1, append=-1)
            )
            splits = batch.select(["first_ord", "has_header", "starts_inside"])
            for start, end in pairwise(bounds.tolist()):
                yield splits.slice(start, 1).to_pylist()[0], batch[start:end]

    def find_record_ends(chunk: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
        opens_quote, stays_quoted = (
            np.append(in_quotes, chunk[name]) for name in ("opens", "stays")
        )
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), 0)
        )
        toggles = np.cumsum(opens_quote & ~stays_quoted)
        return (
            np.flatnonzero(
                (opens_quote[last_reset] + toggles - toggles[last_reset])[1:] % 2 == 0
            )
            + 1
        )

    def build_batch(
        values: pa.Array, offset: int, split: dict, is_open: bool
    ) -> pa.RecordBatch:
        indices = offset + np.arange(len(values))
        return pa.record_batch(
            {
                "arrival_ord": split["first_ord"] + indices,
                "is_header": (indices == 0) & split["has_header"],
                "continues": (indices == 0) & split["starts_inside"],
                "is_open": np.full(len(values), is_open),
                "value": values,
            }
        )

    def concat_lines(lines: pa.Array, end_offsets: np.ndarray | int) -> pa.Array:
        groups = pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), lines
        )
        return pc.binary_join(groups, b"\n")

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in groupby(chunk_by_split(batches), lambda pair: pair[0]):
            in_quotes = split["starts_inside"]
            buffer = []
            emitted_count = 0
            for _, chunk in chunks:
                end_offsets = find_record_ends(chunk, in_quotes) + sum(map(len, buffer))
                buffer.append(chunk["value"])
                if len(end_offsets):
                    lines = pa.concat_arrays(buffer)
                    records = concat_lines(lines, end_offsets)
                    buffer = [lines[end_offsets[-1] :]]
                    non_empty = records.filter(
                        pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
                    )
                    yield build_batch(non_empty, emitted_count, split, is_open=False)
                    emitted_count += len(non_empty)
                in_quotes = any(map(len, buffer))
            if in_quotes:
                remainder = pa.concat_arrays(buffer)
                yield build_batch(
                    concat_lines(remainder, len(remainder)),
                    emitted_count,
                    split,
                    is_open=True,
                )

    projected_df = project(
        lines_df, "* EXCEPT (file, split, ends_inside, value)", value="binary(value)"
    )
    schema = "arrival_ord LONG, is_header BOOLEAN, continues BOOLEAN, is_open BOOLEAN, value BINARY"
    return projected_df.mapInArrow(assemble_records, schema)


def _merge_boundary_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits. Each split contributes at most two fragments."""
    start_expr = "max(IF(continues, NULL, arrival_ord)) OVER (ORDER BY arrival_ord)"
    keyed_df = fragments_df.join(
        project(fragments_df, "arrival_ord", start=start_expr), "arrival_ord"
    )
    sorted_expr = (
        "sort_array(collect_list(struct(arrival_ord, string(value) AS text))).text"
    )
    record_expr = rf"binary(array_join({sorted_expr}, '\n'))"
    records_df = aggregate(
        keyed_df, ["start"], is_header="bool_or(is_header)", value=record_expr
    )
    return records_df.withColumnRenamed("start", "arrival_ord")
