"""Check bulk processing of input folders against a reference model that handles one at a time."""

from collections import Counter, defaultdict

import pytest

from changefold import cli
from changefold.operators.handover import parse_folder_contracts, validate_folders
from changefold.plans.delivery import get_published_reports_dir
from changefold.queries import handovers
from changefold.sources.contract import BASELINE_FILE, EVENTS_FILE
from changefold.sources.folders import read_folders
from changefold.sources.reports import read_report
from changefold.sources.tables import LEDGER_SCHEMA, STATE_SCHEMA
from tests import model, odd_data, sample
from tests.support import bag, read_rows


@pytest.fixture
def folders(data_dir):
    files = defaultdict(dict)
    for handover, path, content in read_rows(data_dir, "handover_files"):
        files[handover][path] = content
    return {
        handover: model.InputFolder(contents) for handover, contents in files.items()
    }


def test_model_returns_expected_verdict_for_each_case():
    cases = odd_data.input_folders()
    assert [model.InputFolder(files).verdict() for files, _ in cases] == [
        v for _, v in cases
    ]


def test_validation_verdicts_match_model(spark, data_dir, folders):
    expected = [(handover, folder.verdict()) for handover, folder in folders.items()]
    assert bag(handovers.handover_gate(spark, data_dir)) == bag(expected)


def test_reports_all_contract_violations(spark, data_dir, folders):
    expected = [
        (handover, rule)
        for handover, folder in folders.items()
        if folder.contract
        for rule in folder.broken_rules()
    ]
    assert bag(handovers.contract_conformance(spark, data_dir)) == bag(expected)


def test_contract_scan_matches_model(spark, data_dir, folders):
    def summarize_contract(contract):
        if contract is None:
            return (False, *[None] * 5)
        batches = contract["batch_order"]
        position_order = ";".join(contract["position_order"])
        last = batches[-1] if batches else None
        return (
            True,
            contract["contract_id"],
            len(batches),
            ";".join(batches),
            last,
            position_order,
        )

    expected = [
        (handover, *summarize_contract(folder.contract))
        for handover, folder in folders.items()
        if "cdc_contract.json" in folder.files
    ]
    assert bag(handovers.contract_scan(spark, data_dir)) == bag(expected)


def test_file_set_check_matches_model(spark, data_dir, folders):
    expected = []
    for handover, folder in folders.items():
        if folder.contract:
            listed = Counter(folder.contract["exact_input_files"])
            expected += [
                (handover, path, "MISSING")
                for path in listed
                if path not in folder.files
            ]
            expected += [
                (handover, path, "LISTED_TWICE" if listed[path] else "UNEXPECTED")
                for path in folder.files
                if listed[path] != 1
            ]
    assert bag(handovers.file_set_check(spark, data_dir)) == bag(expected)


def test_baseline_records_match_model(spark, data_dir, folders):
    expected = [
        (
            handover,
            index,
            product or None,
            name or None,
            model.price(price),
            model.number(lsn, 64),
        )
        for handover, folder in folders.items()
        for index, (product, name, price, lsn) in enumerate(folder.baseline, 1)
    ]
    assert bag(handovers.baseline_csv_scan(spark, data_dir)) == bag(expected)


def test_change_log_records_match_model(spark, data_dir, folders):
    expected = []
    for handover, folder in folders.items():
        seen_ids = {None}
        for index, *text_fields, lsn, seq, name, price in folder.log:
            text_fields = [field or None for field in text_fields]
            parsed = (
                model.number(lsn, 64),
                model.number(seq, 32),
                name or None,
                model.price(price),
            )
            expected.append(
                (handover, index, *text_fields, *parsed, text_fields[0] not in seen_ids)
            )
            seen_ids.add(text_fields[0])
    assert bag(handovers.change_log_csv_scan(spark, data_dir)) == bag(expected)


def test_record_violations_match_model_rejections(spark, data_dir, folders):
    invalid, malformed_files = set(), set()
    for key, folder in folders.items():
        if folder.contract:
            seed_ids, valid = {row[0] for row in folder.seed}, {
                e.arrival for e in folder.deliveries()
            }
            baseline = enumerate(folder.baseline, 1)
            invalid |= {
                (key, BASELINE_FILE, n) for n, row in baseline if row[0] not in seed_ids
            }
            invalid |= {
                (key, EVENTS_FILE, row[0]) for row in folder.log if row[0] not in valid
            }
            well_formed = {
                BASELINE_FILE: folder.baseline_is_whole,
                EVENTS_FILE: folder.log_is_whole,
            }
            malformed_files |= {
                (key, path) for path in well_formed if not well_formed[path]
            }
    violations = bag(handovers.handover_record_violations(spark, data_dir))
    assert {row[:3] for row in violations if row[3] != "RECORD_SHAPE"} == invalid
    assert {
        row[:2] for row in violations if row[3] == "RECORD_SHAPE"
    } == malformed_files
    assert set(violations.values()) <= {1}


def test_accepted_folders_are_delivered_independently(
    spark, data_dir, folders, tmp_path
):
    accepted = {
        key: folder for key, folder in folders.items() if folder.verdict() == "ACCEPTED"
    }
    expected = {key: folder.replayed() for key, folder in accepted.items()}
    receipts = handovers.handover_deliveries(spark, data_dir, str(tmp_path))
    assert bag(receipts) == bag(
        (key, accepted[key].contract["contract_id"], *row)
        for key in accepted
        for row in expected[key].receipts
    )

    reports_dir = get_published_reports_dir(spark, str(tmp_path))

    def load_report(name, schema):
        return bag(
            read_report(
                spark, f"{reports_dir}/{name}.csv", f"handover_id BIGINT, {schema}"
            )
        )

    state = [(key, *row) for key in accepted for row in expected[key].state]
    ledger = [(key, *row) for key in accepted for row in expected[key].ledger]
    assert load_report("catalog_state", STATE_SCHEMA) == bag(state)
    assert load_report("active_catalog", STATE_SCHEMA) == bag(
        row for row in state if not row[4]
    )
    assert load_report("decision_ledger", LEDGER_SCHEMA) == bag(ledger)
    assert len(load_report("handover_verdicts", "verdict STRING")) == len(folders)

    def build_expected_summary(key):
        id_counts = Counter(event.event_id for event in accepted[key].deliveries())
        duplicate_ids = ";".join(
            sorted(event_id for event_id, n in id_counts.items() if n > 1)
        )
        return key, len(accepted[key].baseline), id_counts.total(), duplicate_ids, True

    columns = [
        "handover_id",
        "base_rows",
        "source_rows",
        "duplicate_identity",
        "repeat_zero_drift",
    ]
    summaries = spark.read.json(f"{reports_dir}/cdc_summary.json").select(*columns)
    assert bag(summaries) == bag(map(build_expected_summary, accepted))


def test_read_folders_includes_hidden_and_empty_files(spark, tmp_path):
    inputs = {
        "clean": sample.files(),
        "strays": {**sample.files(), "_DONE": b"", "old/.tmp": b"x"},
    }
    for name, contents in inputs.items():
        sample.write_files(tmp_path / name, contents)
    files = read_folders(spark, str(tmp_path))
    assert bag(files) == bag(
        (name, *file) for name in inputs for file in inputs[name].items()
    )
    verdicts = validate_folders(files, parse_folder_contracts(files))
    assert bag(verdicts) == bag([("clean", "ACCEPTED"), ("strays", "FILE_SET")])


def test_cli_deliver_many_processes_landing_zone(spark, tmp_path, capsys):
    sample.write_files(tmp_path / "in" / "clean", sample.files())
    sample.write_files(tmp_path / "in" / "no batches", sample.files(batch_order=[]))
    output_args = ["--output", str(tmp_path / "out")]
    assert cli.main(["current", *output_args]) == 1
    assert (
        cli.main(["deliver-many", "--input", str(tmp_path / "in"), *output_args]) == 0
    )
    assert cli.main(["current", *output_args]) == 0
    published_dir, current_dir = capsys.readouterr().out.splitlines()
    assert published_dir == current_dir

    def load_report(name, schema):
        return read_report(
            spark, f"{current_dir}/{name}.csv", f"handover_id STRING, {schema}"
        )

    state = sample.to_report_rows(load_report("catalog_state", STATE_SCHEMA))
    assert state == [
        ("clean", *record) for record in sample.parse_records(sample.STATE)
    ]
    verdicts = load_report("handover_verdicts", "verdict STRING")
    assert bag(verdicts) == bag([("clean", "ACCEPTED"), ("no batches", "BATCHES")])
