"""End-to-end delivery tests, from input validation to atomic publishing of the reports."""

import json
from collections import Counter
from pathlib import Path

import pytest

from changefold import CATALOG, cli
from changefold.operators import dedup
from changefold.plans import run
from changefold.plans.compare import compare_deliveries
from changefold.plans.delivery import (
    continue_delivery,
    deliver_folder,
    get_published_reports_dir,
    publishing,
    get_draft_reports_dir,
)
from changefold.plans.gate import DeliveryRefused
from changefold.queries.loading import delivery_gate, load_receipt
from changefold.queries.replay import run_summary
from changefold.sources.store import Store
from tests import model, odd_data, sample
from tests.support import bag, frame, physical_plan

BASE, LOG = sample.BASELINE, sample.LOG


def read_report_text(folder):
    """Concatenate a CSV report's part files under a single header."""
    parts = [part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))]
    header = parts[0].partition("\n")[0]
    return f"{header}\n" + "".join(part.removeprefix(f"{header}\n") for part in parts)


def read_files_recursively(folder):
    files = filter(Path.is_file, folder.rglob("*"))
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}


@pytest.fixture
def sample_tables(tmp_path):
    tables = {
        "base_catalog": sample.parse_records(BASE),
        "cdc_events": [
            (arrival, *record)
            for arrival, record in enumerate(sample.parse_records(LOG))
        ],
        "batch_plan": [("B1", 1), ("B2", 2), ("B3", 3)],
    }
    return odd_data.write_folder(tmp_path, tables)


@pytest.mark.parametrize("partitions", [1, 8])
def test_reports_match_expected_regardless_of_shuffle_partitions(
    spark, tmp_path, partitions
):
    input_dir = sample.write_files(tmp_path / "in", sample.files())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        reports_dir = Path(deliver_folder(spark, input_dir, str(tmp_path / "out")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    names = {*sample.REPORTS, "cdc_summary.json"}
    assert {path.name for path in reports_dir.iterdir() if path.suffix != ".crc"} == {
        *names,
        "README.md",
    }
    assert all(name in (reports_dir / "README.md").read_text() for name in names)
    assert {
        name: read_report_text(reports_dir / name) for name in sample.REPORTS
    } == sample.REPORTS
    (summary_path,) = (reports_dir / "cdc_summary.json").glob("part-*")
    assert json.loads(summary_path.read_text()) == {
        "contract_id": "sample-1",
        "engine": f"Apache Spark {spark.version}",
        "base_rows": 5,
        "source_rows": 18,
        "unique_events": 15,
        "duplicate_event_ids": 3,
        "duplicate_identity": "E02;E03",
        "decisions": {"APPLY": 8, "STALE": 4, "SUPERSEDED_IN_BATCH": 3},
        "state_rows": 8,
        "active_rows": 7,
        "deleted_rows": 1,
        "repeat_zero_drift": True,
    }
    assert get_published_reports_dir(spark, str(tmp_path / "out")) == str(reports_dir)
    last_commit = json.loads(max(tmp_path.glob("out/_commits/*.json")).read_text())
    assert tmp_path / "out" / last_commit["notes"]["delivery"] == reports_dir
    assert read_files_recursively(tmp_path / "in") == sample.files()


def test_new_delivery_replaces_previous_and_rejection_unpublishes_it(
    spark, tmp_path, capsys
):
    output_dir = str(tmp_path / "repriced" / "inside the input")
    with publishing(spark, output_dir) as draft:
        previous_dir = sample.write_files(
            Path(get_draft_reports_dir(draft)), {"report": b"earlier"}
        )

    repriced = sample.files(
        log=LOG.replace("Kettle,13.00", "Kettle,14.00"), stale_rule="anything"
    )
    arguments = ["deliver", "--output", output_dir, "--input"]
    assert (
        cli.main([*arguments, sample.write_files(tmp_path / "repriced", repriced)]) == 0
    )
    current_dir = get_published_reports_dir(spark, output_dir)
    assert capsys.readouterr().out.strip() == current_dir != previous_dir
    assert read_report_text(f"{current_dir}/catalog_state.csv") == sample.STATE.replace(
        "13.00", "14.00"
    )

    approved_dir = sample.write_files(tmp_path / "approved", sample.report_files())
    assert cli.main(["compare", approved_dir, current_dir]) == 1
    assert "catalog_state P100 CHANGED price" in capsys.readouterr().out

    incomplete = sample.files(position_order=["source_lsn", "event_seq"])
    assert (
        cli.main([*arguments, sample.write_files(tmp_path / "incomplete", incomplete)])
        == 1
    )
    assert "position order" in capsys.readouterr().err
    assert get_published_reports_dir(spark, output_dir) is None


def sample_with_log_parts(*part_names):
    """Return the sample files with a copy of the event log in each named part file."""
    files = sample.files()
    log = files.pop("cdc_events.csv")
    return {**files, **{f"cdc_events.csv/{name}": log for name in part_names}}


# All invalid inputs are synthetic.
INVALID_INPUT_CASES = {
    "stray hidden file": ({**sample.files(), "old/.tmp": b""}, "old/.tmp"),
    "no events file": ({"cdc_contract.json": b"{}", "base_catalog.csv": b""}, "lacks"),
    "parts in a subfolder": (
        sample_with_log_parts("part-1.csv", "late/part-2.csv"),
        "subfolder",
    ),
    "underscored part": (
        sample_with_log_parts("part-1.csv", "_part-2.csv"),
        "_part-2.csv is hidden",
    ),
    "dotted part": (
        sample_with_log_parts("part-1.csv", ".part-2.csv"),
        ".part-2.csv is hidden",
    ),
    "part in transit": (
        sample_with_log_parts("part-1.csv", "part-2.csv._COPYING_"),
        "being copied",
    ),
    "empty part": (
        {**sample_with_log_parts("part-1.csv"), "cdc_events.csv/part-2.csv": b""},
        "2.csv is empty",
    ),
    "empty contract": ({**sample.files(), "cdc_contract.json": b""}, "usable"),
    "cut-off contract": (
        {**sample.files(), "cdc_contract.json": b'{"contract_id"'},
        "usable",
    ),
    "column not declared": (
        sample.files(base_headers=["product_id", "name"]),
        "must name",
    ),
    "headers swapped": (
        sample.files(BASE.replace("name,price", "price,name")),
        "header of base",
    ),
    "header only": (sample.files(log=LOG.splitlines()[0]), "cdc_events has no rows"),
    "repeated product": (
        sample.files(BASE + "P100,Kettle,10.00,100\n"),
        "2 of 6 .* DUPLICATE_KEY",
    ),
    "blank name": (sample.files(BASE.replace("Lamp", "")), "NAME"),
    "negative baseline price": (sample.files(BASE.replace("20.00", "-1")), "PRICE"),
    "invalid redelivery": (
        sample.files(log=LOG + "E01,B3,P100,X,1,0,Kettle,1.00\n"),
        "OP",
    ),
    "half a payload": (
        sample.files(log=LOG.replace("Kettle,11.00", "Kettle,")),
        "UPSERT_PAYLOAD",
    ),
    "named delete": (
        sample.files(log=LOG.replace("130,0,,", "130,0,Rug,")),
        "DELETE_PAYLOAD",
    ),
    "signed position": (sample.files(log=LOG.replace(",130,", ",+5,")), "SOURCE_LSN"),
    "huge sequence": (
        sample.files(log=LOG.replace("130,0", "130,2147483648")),
        "EVENT_SEQ",
    ),
    "undeclared batch": (sample.files(log=LOG.replace("E13,B3", "E13,B4")), "BATCH"),
    "short delete": (
        sample.files(log=LOG.replace("130,0,,", "130,0,")),
        "RECORD_SHAPE",
    ),
}


@pytest.mark.parametrize("fault", INVALID_INPUT_CASES)
def test_invalid_input_is_rejected_without_writing_reports(spark, tmp_path, fault):
    files, error_pattern = INVALID_INPUT_CASES[fault]
    with pytest.raises(DeliveryRefused, match=error_pattern):
        deliver_folder(
            spark, sample.write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["_commits"]
    assert get_published_reports_dir(spark, str(tmp_path / "out")) is None


def test_write_failure_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(run, "write_json", raise_disk_full)
    input_dir = sample.write_files(tmp_path / "in", sample.files())
    with pytest.raises(OSError, match="no space"):
        deliver_folder(spark, input_dir, str(tmp_path / "out"))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["_commits"]


def test_delivery_gate_publishes_reports_for_valid_tables(
    spark, tmp_path, sample_tables
):
    result_df = delivery_gate(spark, sample_tables, str(tmp_path / "out"))
    assert bag(result_df) == bag(
        [("base_catalog", 5, 0, True), ("cdc_events", 18, 0, True)]
    )
    reports_dir = get_published_reports_dir(spark, str(tmp_path / "out"))
    assert read_report_text(f"{reports_dir}/decision_ledger.csv") == sample.LEDGER


def test_run_summary_flattens_decision_counts(spark, sample_tables):
    summary_df = run_summary(spark, sample_tables).drop("contract_id", "engine")
    assert bag(summary_df) == bag([(5, 18, 15, 3, "E02;E03", 8, 4, 3, 8, 7, 1, True)])


def test_run_summary_matches_reference_model_on_edge_cases(
    spark, odd_folder, odd_tables
):
    seed = model.seed_state(odd_tables["base_catalog"])
    deliveries = model.valid_deliveries(odd_tables["cdc_events"], odd_data.BATCH_ORDER)
    receipts = model.replay(
        seed, model.deduplicate_deliveries(deliveries), odd_data.BATCH_ORDER
    ).receipts
    id_counts = Counter(event.event_id for event in deliveries)
    duplicate_ids = ";".join(
        sorted(event_id for event_id, count in id_counts.items() if count > 1)
    )
    load_stats = (
        len(seed),
        len(deliveries),
        len(id_counts),
        len(deliveries) - len(id_counts),
        duplicate_ids,
    )
    decision_counts = (
        sum(receipt[index] for receipt in receipts) for index in (2, 3, 4)
    )
    summary_df = run_summary(spark, odd_folder).drop("contract_id", "engine")
    assert bag(summary_df) == bag(
        [(*load_stats, *decision_counts, *receipts[-1][5:], True)]
    )


def test_load_receipt_lists_no_ids_without_duplicates(spark, tmp_path):
    log = [(1, *sample.parse_records(LOG)[0])]
    tables = {"base_catalog": [], "cdc_events": log, "batch_plan": [("B1", 1)]}
    receipt_df = load_receipt(
        spark, odd_data.write_folder(tmp_path, tables), str(tmp_path / "out")
    )
    assert bag(receipt_df) == bag([(1, 1, 0, "")])
    assert read_report_text(tmp_path / "out/raw_load_receipt.csv").endswith(
        "\n1,1,0,\n"
    )


def test_load_receipt_sorts_duplicate_ids_per_scope_with_range_partitioning(spark):
    counts = [(1, f"E{number}", 2) for number in range(3000)] + [
        (2, "E1", 3),
        (3, "E1", 1),
    ]
    counts_df = frame(spark, counts, "folder INT, event_id STRING, deliveries BIGINT")
    receipts_df = dedup.build_load_receipt(counts_df, CATALOG.within("folder"))
    duplicate_ids = ";".join(sorted(f"E{number}" for number in range(3000)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert "rangepartitioning" in physical_plan(receipts_df)
        expected = [
            (1, 6000, 3000, 3000, duplicate_ids),
            (2, 3, 1, 2, "E1"),
            (3, 1, 1, 0, ""),
        ]
        assert bag(receipts_df) == bag(expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_load_receipt_fails_when_duplicate_ids_exceed_size_limit(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(dedup, "LARGEST_VALUE_BYTES", 5)
    with pytest.raises(Exception, match="too many for one value"):
        load_receipt(spark, sample_tables)


def test_delivery_handles_over_ten_thousand_batches(spark, tmp_path):
    batch_order = ["B1", *(f"idle {number}" for number in range(9998)), "B2", "B3"]
    input_dir = sample.write_files(
        tmp_path / "in", sample.files(batch_order=batch_order)
    )
    reports_dir = deliver_folder(spark, input_dir, str(tmp_path / "out"))
    receipts = read_report_text(f"{reports_dir}/batch_receipts.csv")
    assert (
        receipts.startswith(sample.RECEIPTS)
        and receipts.count(",0,0,0,0,7,5,2\n") == 9998
    )


def test_validation_failure_exits_nonzero_and_preserves_unrelated_files(
    spark, tmp_path, odd_folder, capsys
):
    (tmp_path / "notes.txt").write_text("kept")
    assert (
        cli.main(
            ["run", "delivery_gate", "--data", odd_folder, "--output", str(tmp_path)]
        )
        == 1
    )
    assert "rows of cdc_events" in capsys.readouterr().err
    assert {path.name for path in tmp_path.iterdir()} == {"_commits", "notes.txt"}


def test_incremental_delivery_matches_full_run(spark, tmp_path):
    header, *records = LOG.splitlines(keepends=True)
    initial_log = header + "".join(records[:12])
    next_log = header + "".join(records[12:])
    input_files = sample.files(log=initial_log, batch_order=["B1", "B2"])
    output_dir = str(tmp_path / "out")
    deliver_folder(spark, sample.write_files(tmp_path / "in", input_files), output_dir)

    log_path = tmp_path / "next.csv"
    committed_tables = Store(spark, output_dir).head().tables
    for batch_id, log_text, error_pattern in (
        ("B2", next_log, "delivered already"),
        ("B3", next_log.replace("Sample,0", "Sample,-1"), "PRICE"),
        ("B3", next_log.replace("E14,B3", "E14,B2"), "has closed"),
    ):
        log_path.write_text(log_text)
        with pytest.raises(DeliveryRefused, match=error_pattern):
            continue_delivery(spark, output_dir, batch_id, str(log_path))
        assert Store(spark, output_dir).head().tables == committed_tables

    log_path.write_text(next_log)
    assert (
        cli.main(
            [
                "continue",
                "--output",
                output_dir,
                "--batch",
                "B3",
                "--log",
                str(log_path),
            ]
        )
        == 0
    )
    reports_dir = Path(get_published_reports_dir(spark, output_dir))
    assert {
        name: read_report_text(reports_dir / name) for name in sample.REPORTS
    } == sample.REPORTS
    summary = spark.read.json(str(reports_dir / "cdc_summary.json")).first()
    assert (summary.base_rows, summary.source_rows, summary.repeat_zero_drift) == (
        5,
        18,
        True,
    )


def test_compare_ignores_file_layout_and_formatting(spark, tmp_path, capsys):
    summary = {"base_rows": 5, "decisions": {"APPLY": 8}}
    expected = {
        **sample.report_files(),
        "cdc_summary.json": json.dumps(summary, indent=1).encode(),
    }
    actual = {"cdc_summary.json/part-0.json": json.dumps(summary).encode()}
    for name, text in sample.REPORTS.items():
        header, first, *rest = (
            text.replace("\n", "\r\n").encode().splitlines(keepends=True)
        )
        actual |= {
            f"{name}/part-0": header + first,
            f"{name}/part-1": header + b"".join(rest),
        }
    folders = map(
        sample.write_files, (tmp_path / "a", tmp_path / "b"), (expected, actual)
    )
    assert cli.main(["compare", *folders]) == 0
    assert capsys.readouterr().out == "0 differences\n"


def test_compare_detects_all_difference_types(spark, tmp_path):
    # The corrupted reports are synthetic.
    expected = {
        **sample.report_files(),
        "cdc_summary.json": b'{"a": 1, "decisions": {"APPLY": 8}}',
    }
    modified_state = sample.STATE.replace("Kettle,13.00", "kettle,").replace(
        "P500,", "P501,"
    )
    actual = {
        "catalog_state.csv": modified_state.encode(),
        "decision_ledger.csv": (sample.LEDGER + "E06,B1,P600,APPLY,E06,,,\n").encode(),
        "batch_receipts.csv": sample.RECEIPTS.replace("stale", "Stale").encode(),
        "raw_load_receipt.csv": sample.LOAD_RECEIPT.replace("E02", '"E02').encode(),
        "cdc_summary.json": b'{"a": 1, "b": null, "decisions": {"APPLY": 7}}',
        ".old": b"",
    }
    folders = map(
        sample.write_files, (tmp_path / "a", tmp_path / "b"), (expected, actual)
    )
    assert bag(compare_deliveries(spark, *folders)) == bag(
        [
            ("catalog_state", "P100", "CHANGED", "name;price"),
            ("catalog_state", "P500", "MISSING", None),
            ("catalog_state", "P501", "UNEXPECTED", None),
            ("active_catalog", "", "MISSING", None),
            ("decision_ledger", "E06", "UNEXPECTED", None),
            ("batch_receipts", "", "UNREADABLE", None),
            ("raw_load_receipt", "", "UNREADABLE", None),
            ("cdc_summary", "", "CHANGED", "b;decisions.APPLY"),
            (".old", "", "UNEXPECTED", None),
        ]
    )


def test_cli_lists_and_runs_jobs(spark, tmp_path, sample_tables, capsys):
    assert cli.main(["list"]) == 0
    assert "catalog_state: The full state" in capsys.readouterr().out
    for job in ("catalog_state", "batch_receipts"):
        assert (
            cli.main(
                ["run", job, "--data", sample_tables, "--output", str(tmp_path / job)]
            )
            == 0
        )
    state_df = spark.read.parquet(str(tmp_path / "catalog_state"))
    assert sample.to_report_rows(state_df) == sample.parse_records(sample.STATE)
    assert (
        read_report_text(tmp_path / "batch_receipts/batch_receipts.csv")
        == sample.RECEIPTS
    )
