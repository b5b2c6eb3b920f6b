"""Tests that streams match the reference model across micro-batch splits, restarts and crashes."""

import hashlib
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changefold import BatchPlan, TableSpec, cli
from changefold.operators.merge import empty_state
from changefold.plans.stored import read_state, read_tables, overwrite_state
from changefold.sources import store as store_module
from changefold.sources.store import Store
from changefold.sources.tables import SCHEMAS, STATE_SCHEMA, read_table_stream
from changefold.streaming import apply, closing, intake, readiness
from changefold.streaming.runner import start_stream
from tests import model
from tests.odd_data import BATCH_ORDER
from tests.support import to_arrow_table, bag, frame

PLAN = BatchPlan(tuple(BATCH_ORDER))


def crash(_):
    raise ConnectionError("made-up crash before progress is saved")


class StreamHarness:
    """Stream files from a landing directory into a store, starting a new query for each run."""

    def __init__(self, spark, folder, table="cdc_events"):
        self.spark = spark
        self.table = table
        self.landed = folder / "landed"
        self.store = Store(spark, str(folder / "store"))
        self.landed.mkdir()

    def run(self, batch_handler, on_commit=None):
        df = read_table_stream(self.spark, str(self.landed), self.table)
        start_stream(
            df, self.store, batch_handler, {"availableNow": True}, on_commit
        ).awaitTermination()
        return self.store.head()

    def land(self, rows):
        file_name = f"{len(list(self.landed.iterdir()))}.parquet"
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[self.table]), self.landed / file_name
        )

    def play(self, batch_handler, micro_batches):
        """Run each row list as a micro-batch, crashing and restarting after the second commit."""
        for index, rows in enumerate(micro_batches):
            self.land(rows)
            if index == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    self.run(batch_handler, crash)
                committed_version = self.store.head()
                assert self.run(batch_handler) == committed_version
            else:
                self.run(batch_handler)
        return self.store.head()


@pytest.fixture
def stream(spark, tmp_path, narrow_lanes, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def seed(spark, stream, odd_tables):
    rows = model.seed_state(odd_tables["base_catalog"])
    with stream.store.draft() as draft:
        overwrite_state(draft, frame(spark, rows, STATE_SCHEMA))
    return rows


@pytest.fixture
def log(odd_tables):
    return sorted(odd_tables["cdc_events"])


@pytest.fixture
def events(log):
    return model.deduplicate_deliveries(model.valid_deliveries(log, BATCH_ORDER))


def cut(rows, *split_indices):
    return [rows[start:end] for start, end in pairwise([0, *split_indices, None])]


def test_events_are_deduplicated_by_first_arrival(stream, log, events):
    head = stream.play(intake.store_events(PLAN), cut(log, 13, 300))
    assert bag(head.table("events")) == bag(events)


def test_intake_counts_reconcile_and_invalid_rows_are_quarantined_once(
    stream, log, events
):
    head = stream.play(intake.count_intake(PLAN), cut(log, 200, 201))
    valid = {event.arrival for event in model.valid_deliveries(log, BATCH_ORDER)}
    first_arrivals = {event.arrival for event in events}
    labels = {row[0]: row[2] if row[2] in BATCH_ORDER else "" for row in log}
    categories = (
        labels.keys(),
        labels.keys() - valid,
        first_arrivals,
        valid - first_arrivals,
    )
    counts = [
        Counter(labels[arrival] for arrival in arrivals) for arrivals in categories
    ]
    assert bag(head.table("intake_counts")) == bag(
        (label, *(count[label] for count in counts)) for label in set(labels.values())
    )
    assert bag(head.table("quarantine")) == bag(
        row for row in log if row[0] not in valid
    )


def test_late_events_are_detected_across_micro_batches(stream, log, events):
    head = stream.play(intake.alert_late_events(PLAN), cut(log, 100, 250, 400))
    assert bag(head.table("alerts")) == bag(
        (
            event.event_id,
            event.product_id,
            event.arrival,
            watermark[2],
            watermark[0] - event.lsn,
        )
        for event, watermark in model.late_events(events)
    )


def test_state_is_independent_of_micro_batch_boundaries(stream, seed, log, events):
    head = stream.play(apply.merge_changes(PLAN), cut(log, 1, 170, 350))
    assert bag(read_state(head)) == bag(model.replay(seed, events, BATCH_ORDER).state)
    valid = {event.arrival for event in model.valid_deliveries(log, BATCH_ORDER)}
    assert bag(head.table("quarantine")) == bag(
        row for row in log if row[0] not in valid
    )


def test_streaming_complete_batches_matches_replay(stream, seed, log):
    order = [*BATCH_ORDER, "never sent"]
    plan = BatchPlan(tuple(order))
    groups = cut(order, 2, 3)
    undeclared = [row for row in log if row[2] not in order]
    micro_batches = [
        undeclared,
        *([row for row in log if row[2] in group] for group in groups),
    ]
    stream.play(apply.apply_declared_batches(plan), micro_batches)
    closing.close_batches(stream.store, plan)
    deliveries = model.valid_deliveries(log, order)
    sorted_deliveries = sorted(
        deliveries, key=lambda event: order.index(event.batch_id)
    )
    expected = model.replay(
        seed, model.deduplicate_deliveries(sorted_deliveries), order
    )
    assert list(map(bag, read_tables(stream.store.head()))) == list(map(bag, expected))


def test_batches_spanning_micro_batches_are_applied_as_a_unit(
    stream, seed, log, odd_folder
):
    declared = (row for row in log if row[2] in BATCH_ORDER)
    sorted_rows = sorted(declared, key=lambda row: BATCH_ORDER.index(row[2]))
    input_rows = [(index, *row[1:]) for index, row in enumerate(sorted_rows)]
    stream.play(apply.apply_declared_batches(PLAN), cut(input_rows, 20, 40, 300))
    assert "ledger" not in stream.store.version(3).tables
    assert cli.main(["close", "--data", odd_folder, "--store", stream.store.root]) == 0
    events = model.deduplicate_deliveries(
        model.valid_deliveries(input_rows, BATCH_ORDER)
    )
    expected = model.replay(seed, events, BATCH_ORDER)
    assert list(map(bag, read_tables(stream.store.head()))) == list(map(bag, expected))


@pytest.mark.parametrize("cuts", [(), (150, 310)])
def test_late_events_are_processed_in_arrival_order_for_any_split(
    stream, seed, log, cuts
):
    def jittered_order(row):
        return (BATCH_ORDER.index(row[2]) if row[2] in BATCH_ORDER else 0) + (
            row[0] % 10
        ) ** 2 / 30

    input_rows = [
        (index, *row[1:]) for index, row in enumerate(sorted(log, key=jittered_order))
    ]
    stream.play(
        apply.apply_declared_batches(PLAN, by_arrival=True), cut(input_rows, *cuts)
    )
    closing.close_batches(stream.store, PLAN)
    events = model.deduplicate_deliveries(
        model.valid_deliveries(input_rows, BATCH_ORDER)
    )
    expected = model.replay_streaming(seed, events, BATCH_ORDER)
    head = stream.store.head()
    assert 20 < sum(row[-1] for row in expected.ledger) < len(events) - 20
    actual = read_state(head), head.table("ledger"), head.table("receipts")
    assert list(map(bag, actual)) == list(map(bag, expected))


def test_late_event_for_closed_batch_updates_ledger_and_receipt(spark, stream):
    with stream.store.draft() as draft:
        overwrite_state(draft, frame(spark, [], STATE_SCHEMA))
    on_time_events = [
        (1, "E1", "B1", "P1", "U", "5", "0", "Mug", "1"),
        (2, "E2", "B2", "P1", "D", "9", "0", "", ""),
    ]
    late_events = [
        (4, "E3", "B1", "P1", "U", "7", "0", "Mug", "2"),
        (5, "E4", "B1", "P2", "I", "1", "0", "Cup", "3"),
    ]
    next_batch = [(3, "E5", "B3", "P3", "I", "1", "0", "Pan", "4")]
    plan = BatchPlan(("B1", "B2", "B3"))
    stream.play(
        apply.apply_declared_batches(plan), [on_time_events, next_batch, late_events]
    )
    closing.close_batches(stream.store, plan)
    _, ledger_df, receipts_df = read_tables(stream.store.head())
    assert ("E3", "B1", "P1", "STALE", "E3", 9, 0, "E2") in bag(ledger_df)
    assert bag(receipts_df) == bag(
        [
            ("B1", 3, 2, 1, 0, 2, 1, 1),
            ("B2", 1, 1, 0, 0, 1, 0, 1),
            ("B3", 1, 1, 0, 0, 3, 2, 1),
        ]
    )


def test_each_trigger_is_applied_as_a_separate_batch(stream, seed, log, events):
    micro_batches = [*cut(log, 150), [(10**6, *log[0][1:])]]
    head = stream.play(apply.apply_each_trigger(PLAN), micro_batches)
    batch_by_arrival = {
        row[0]: f"T00000{i}" for i, rows in enumerate(micro_batches) for row in rows
    }
    relabelled = [
        event._replace(batch_id=batch_by_arrival[event.arrival]) for event in events
    ]
    expected = model.replay(seed, relabelled, ["T000000", "T000001", "T000002"])
    assert list(map(bag, read_tables(head))) == list(map(bag, expected))


@pytest.mark.parametrize(
    "job", [apply.merge_changes, apply.apply_declared_batches, apply.apply_each_trigger]
)
def test_stream_supports_custom_table_spec(spark, stream, monkeypatch, job):
    spec = TableSpec(
        key=("shop", "item"), payload=("units",), position=("day", "change_no")
    )
    schema = """arrival_ord BIGINT, batch_id STRING, op STRING, shop INT, item STRING, units INT,
        day INT, change_no BIGINT"""
    monkeypatch.setitem(SCHEMAS, "stock", schema)
    stream.table, plan = "stock", BatchPlan(("mon", "tue", "wed"))
    with stream.store.draft() as draft:
        overwrite_state(draft, empty_state(frame(spark, [], schema), spec), spec)
    monday = [
        (1, "mon", "U", 7, "mug", 12, 20, 101),
        (2, "mon", "I", 7, "", 3, 20, 102),
    ]
    tuesday = [
        (3, "tue", "U", 7, "mug", 15, 19, 100),
        (4, "tue", "U", 8, "mug", 99, 30, 101),
        (5, "tue", "D", 7, "", None, 21, 103),
    ]
    noop_validator = apply.MicroBatchValidator(
        accept=lambda df, _: df, reject=lambda df, _: df.limit(0)
    )
    stream.play(job(plan, spec, noop_validator), [monday, tuesday])
    if job is apply.apply_declared_batches:
        closing.close_batches(stream.store, plan, spec)
        assert ("wed", 0, 0, 0, 0, 2, 1, 1) in bag(
            stream.store.head().table("receipts")
        )
    expected = [(7, "mug", 12, False, 20, 101), (7, "", None, True, 21, 103)]
    assert bag(read_state(stream.store.head(), spec)) == bag(expected)


def test_cli_initializes_store_and_resumes_stream(stream, odd_folder, odd_tables, log):
    cli_args = [
        "--data",
        odd_folder,
        "--landing",
        str(stream.landed),
        "--store",
        stream.store.root,
    ]
    for rows in cut(log, 250):
        stream.land(rows)
        assert cli.main(["stream", "state", *cli_args]) == 0
    events = model.deduplicate_deliveries(model.valid_deliveries(log, BATCH_ORDER))
    expected = model.replay(
        model.seed_state(odd_tables["base_catalog"]), events, BATCH_ORDER
    )
    assert bag(read_state(stream.store.head())) == bag(expected.state)


def test_stream_rejects_store_written_by_another_stream(stream, log):
    with stream.store.draft() as draft:
        draft.notes.update(stream="another", trigger=8)
    stream.land(log)
    with pytest.raises(StreamingQueryException, match="saved progress"):
        stream.run(intake.store_events(PLAN))


def test_folder_status_updates_as_files_arrive(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "handover_files")
    digest = hashlib.sha256(b"").hexdigest()
    manifest_rows = [
        (1, "a", digest),
        (1, "b", None),
        (2, "a", digest),
        (3, "a", digest),
    ]
    manifest_df = frame(spark, manifest_rows, SCHEMAS["handover_manifest"])
    with stream.store.draft() as draft:
        readiness.register_manifest(draft, manifest_df)
    micro_batches = [
        [(1, "a", b""), (4, "stray", b"")],
        [(2, "a", b"changed")],
        [(1, "b", b"any")],
    ]
    head = stream.play(readiness.track_landings, micro_batches)
    assert (1, 2, 1, 1, 0, "WAITING") in bag(
        readiness.read_status(stream.store.version(2))
    )
    assert bag(readiness.read_status(head)) == bag(
        [
            (1, 2, 2, 0, 0, "READY"),
            (2, 1, 1, 0, 1, "BLOCKED"),
            (3, 1, 0, 1, 0, "WAITING"),
            (4, 0, 1, 0, 1, "BLOCKED"),
        ]
    )


def test_redelivered_file_is_counted_once_and_blocks_on_checksum_mismatch(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, "handover_files")
    digest = hashlib.sha256(b"").hexdigest()
    manifest_rows = [(1, "a", digest), (1, "b", digest), (2, "a", digest)]
    manifest_df = frame(spark, manifest_rows, SCHEMAS["handover_manifest"])
    with stream.store.draft() as draft:
        readiness.register_manifest(draft, manifest_df)
    micro_batches = [
        [(1, "a", b""), (1, "a", b""), (2, "a", b"")],
        [(1, "a", b""), (2, "a", b"changed")],
        [(2, "a", b"changed again"), (2, "a", b"")],
    ]
    head = stream.play(readiness.track_landings, micro_batches)
    expected = [(1, 2, 1, 1, 0, "WAITING"), (2, 1, 1, 0, 1, "BLOCKED")]
    assert bag(readiness.read_status(head)) == bag(expected)
