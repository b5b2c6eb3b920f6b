"""Tests for CSV parsing, with and without input splits, and for report round trips."""

import csv
import io
import random

import pytest

from changefold.sources.csv_records import explode_records, read_records
from changefold.sources.csv_splits import MalformedCsv
from changefold.sources.reports import number_records, write_json, write_report
from tests import model
from tests.support import bag, frame

HEADER = ["a", "b", "c"]
TEXT_FRAGMENTS = [
    "x",
    "台",
    "🧺",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    '\\"',
    "#",
    "\t",
    "NULL",
]


def generate_edge_case_text(rng, fragments=TEXT_FRAGMENTS):
    return "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 2, 5])))


def generate_edge_case_csv(rng, num_records):
    """Return edge-case records and their valid CSV bytes, varying quoting, newlines and BOM."""
    records = [
        tuple(generate_edge_case_text(rng) for _ in HEADER) for _ in range(num_records)
    ]
    lines = []
    for record in [HEADER, *records]:
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines += [
            line.getvalue().removesuffix("\r\n"),
            rng.choice(["\n", "\r\n", "\n\r\n\n"]),
        ]
    text = rng.choice(["", "\ufeff"]) + "".join(lines[: rng.choice([-1, None])])
    return records, text.encode()


@pytest.fixture(params=["whole", "split"])
def read(request, spark):
    """Yield a file-order reader that uses one task per file or small splits and Arrow batches."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    for setting in split_conf if request.param == "split" else ():
        spark.conf.set(setting, split_conf[setting])

    def read_in_order(path, header=HEADER):
        records_df = read_records(spark, str(path), header, HEADER).drop("width")
        return [tuple(row)[1:] for row in sorted(records_df.collect())]

    yield read_in_order
    for setting in split_conf:
        spark.conf.unset(setting)


def test_explode_records_preserves_record_order(spark):
    rng = random.Random(3)
    files = [generate_edge_case_csv(rng, rng.randrange(1, 8)) for _ in range(150)]
    assert all(
        model.parse_csv(content, HEADER)[1] == records for records, content in files
    )
    df = frame(
        spark, list(enumerate(content for _, content in files)), "n INT, content BINARY"
    )
    expected = [
        (file_index, row_number, *record, True)
        for file_index, (records, _) in enumerate(files)
        for row_number, record in enumerate(records, 1)
    ]
    assert bag(explode_records(df, HEADER).drop("header")) == bag(expected)


def test_long_field_is_not_truncated(spark):
    field = 'a""b,\n' * 200_000
    df = frame(spark, [(f'a,b,c\n1,"{field}",3'.encode(),)], "content BINARY")
    assert explode_records(df, HEADER).first().b == field.replace('""', '"')


def test_read_records_preserves_record_order(read, tmp_path):
    records, content = generate_edge_case_csv(random.Random(5), 400)
    (tmp_path / "in.csv").write_bytes(
        b"\xef\xbb\xbf" + content.removeprefix(b"\xef\xbb\xbf")
    )
    assert read(tmp_path / "in.csv") == [(*record, True, True) for record in records]


def test_part_files_are_read_in_numeric_order(read, tmp_path):
    for number in (10, 2, 1):
        (tmp_path / f"part-{number}.csv").write_text(
            f"a,b,c\n{number},x,\n{number},y,\n"
        )
    assert [row[:2] for row in read(tmp_path)] == [
        (n, x) for n in ("1", "2", "10") for x in "xy"
    ]


def test_task_file_counter_sorts_numerically_past_999(read, tmp_path):
    for counter in ("1000", "999", "000"):
        (tmp_path / f"part-00001-c{counter}.csv").write_text(f"a,b,c\n{counter},,\n")
    assert [row[0] for row in read(tmp_path)] == ["000", "999", "1000"]


def test_flags_short_and_malformed_records_but_allows_extra_fields(read, tmp_path):
    # The malformed records are synthetic.
    (tmp_path / "in.csv").write_text('a,b,c\n1,2\n1,2,\n1,2,3,4\n"1"x,2,3\n \n')
    assert [row[3] for row in read(tmp_path / "in.csv")] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_invalid_utf8_is_flagged_as_malformed(read, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"a,b,c\n1,\xff,3\n")
    assert not read(tmp_path / "in.csv")[0][3]


def test_only_leading_quote_starts_quoted_field(read, tmp_path):
    (tmp_path / "in.csv").write_text(
        "a,b,c\n" + '1,27" monitor,3\n5",",\n""",6"\n' * 50
    )
    expected = [("1", '27" monitor', "3", True, True), ('5"', ',\n"', '6"', True, True)]
    assert read(tmp_path / "in.csv") == expected * 50


def test_multiline_record_and_leading_blank_lines_can_span_splits(read, tmp_path):
    field = "4,5,6\n\n" * 200
    (tmp_path / "in.csv").write_text("\n" * 700 + f'a,b,c\n1,"{field}",3\n7,8,9')
    assert read(tmp_path / "in.csv") == [
        ("1", field, "3", True, True),
        ("7", "8", "9", True, True),
    ]


@pytest.mark.parametrize("header", ["a,c,b", "A,b,c", "a,b,c,", "a,b"])
def test_header_mismatch_is_flagged(read, tmp_path, header):
    (tmp_path / "in.csv").write_text(f"{header}\n1,2,3\n")
    assert [row[4] for row in read(tmp_path / "in.csv")] == [False, True]


def test_columns_are_resolved_by_header_name(read, tmp_path):
    (tmp_path / "in.csv").write_text('c,"it\'s, ""x""",a,b\n3,0,1,2\n')
    assert read(tmp_path / "in.csv", ["c", 'it\'s, "x"', "a", "b"]) == [
        ("1", "2", "3", True, True)
    ]


def test_unclosed_quote_is_rejected_before_record_assembly(read, tmp_path):
    (tmp_path / "in.csv").write_text('a,b,c\n1,2,"open\n' + "4,5,6\n" * 200)
    with pytest.raises(MalformedCsv, match="in.csv has a quote"):
        read(tmp_path / "in.csv")


def test_report_round_trips_with_row_numbers_across_part_files(spark, tmp_path):
    rng = random.Random(7)
    fragments = [*TEXT_FRAGMENTS, "\r", "\0", "\ufeff", "'"]
    texts = {
        generate_edge_case_text(rng, fragments)
        + generate_edge_case_text(rng, fragments)
        for _ in range(3000)
    }
    keys = sorted(texts - {""})
    rows = [(key, generate_edge_case_text(rng, fragments) or None) for key in keys]
    unsorted_df = frame(spark, rng.sample(rows, len(rows)), "key STRING, name STRING")
    report_df = write_report(
        unsorted_df, str(tmp_path / "report"), ["key"], rows_per_part=90
    )
    assert len(report_df.inputFiles()) > 8
    assert bag(number_records(report_df)) == bag(
        (*row, index) for index, row in enumerate(rows, 1)
    )


def test_report_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [("", None, 1), (None, "", None), (None, None, None)]
    report_df = write_report(
        frame(spark, rows, "a STRING, b STRING, c INT"), str(tmp_path / "out")
    )
    assert bag(report_df) == bag(rows)


@pytest.mark.parametrize("write", [write_report, write_json])
def test_large_field_round_trips_without_truncation(spark, tmp_path, write):
    df = spark.range(0, 1, 1, 1).selectExpr("repeat('E1234567;', 3000000) AS ids")
    assert (
        write(df, str(tmp_path / "out")).selectExpr("length(ids)").first()[0]
        == 27_000_000
    )


def test_write_report_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_report(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"
