"""Tests for loading and applying batches to stored tables, and for recovering stored runs."""

from collections import defaultdict

import pytest

from changefold.plans import stored
from changefold.plans.commits import commit_history
from changefold.plans.feed import Feed
from changefold.plans.run_store import commit_runs
from changefold.plans.stored_runs import StoredRuns
from changefold.sources import store as store_module
from changefold.sources.store import ConstraintViolation, Store
from changefold.sources.tables import LEDGER_SCHEMA, SCHEMAS, STATE_SCHEMA
from changefold.sources.workspace import Workspace
from tests import model
from tests.odd_data import BATCH_ORDER
from tests.support import bag, frame


@pytest.fixture
def feed(spark, odd_folder):
    return Feed.read(spark, odd_folder)


@pytest.fixture
def store(spark, tmp_path, feed):
    return stored.init_catalog(Store(spark, str(tmp_path)), feed)


def expected_tables(odd_tables, num_batches):
    events = model.deduplicate_deliveries(
        model.valid_deliveries(odd_tables["cdc_events"], BATCH_ORDER)
    )
    seed = model.seed_state(odd_tables["base_catalog"])
    return list(map(bag, model.replay(seed, events, BATCH_ORDER[:num_batches])))


def committed_tables(store):
    return list(map(bag, stored.read_tables(store.head())))


def test_invalid_rows_are_quarantined_with_raw_values(store, odd_tables):
    baseline = odd_tables["base_catalog"]
    log = odd_tables["cdc_events"]
    accepted_ids = {row[0] for row in model.seed_state(baseline)}
    valid = {event.arrival for event in model.valid_deliveries(log, BATCH_ORDER)}
    head = store.head()
    rejected_rows = [row for row in baseline if row[0] not in accepted_ids]
    assert bag(head.table("rejected_baseline")) == bag(rejected_rows)
    assert bag(head.table("rejected_events")) == bag(
        row for row in log if row[0] not in valid
    )


def test_loading_a_log_is_idempotent(store, feed):
    before = store.head()
    with store.draft() as draft:
        stored.load_events(draft, feed.log, feed.plan)
    for table in ("events", "rejected_events"):
        assert bag(store.head().table(table)) == bag(before.table(table))
    with pytest.raises(ValueError, match="already holds"):
        stored.init_catalog(store, feed)


def test_second_load_quarantines_invalid_rows_with_reused_arrival_number(
    spark, tmp_path, feed
):
    store = Store(spark, str(tmp_path))
    first, second = (
        (1, event_id, "B1", "P1", "X", "1", "0", None, None) for event_id in "ab"
    )
    for log in ([first], [first, second]):
        with store.draft() as draft:
            stored.load_events(
                draft, frame(spark, log, SCHEMAS["cdc_events"]), feed.plan
            )
    assert bag(store.head().table("rejected_events")) == bag([first, second])


def test_out_of_order_batch_is_rejected(store, feed):
    with pytest.raises(ValueError, match="must be applied before"):
        stored.apply_stored_batch(store, feed.plan, feed.plan.ids[2])
    assert store.head().number == 1


@pytest.mark.parametrize(
    ("constraint", "rows"),
    [
        ("DUPLICATE_KEY", [("P1", "Mug", 1, False, 1, 0, "E1")] * 2),
        ("NEGATIVE_PRICE", [("P1", "Mug", -1, False, 1, 0, "E1")]),
        ("TOMBSTONE_PAYLOAD", [("P1", "Mug", None, True, 1, 0, "E1")]),
        ("HALF_POSITION", [("E1", "B1", "P1", "APPLY", "E1", 1, None, "E0")]),
    ],
)
def test_constraint_violation_aborts_commit(spark, tmp_path, constraint, rows):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ConstraintViolation, match=constraint), store.draft() as draft:
        if constraint == "HALF_POSITION":
            stored.add_decisions(draft, frame(spark, rows, LEDGER_SCHEMA))
        else:
            stored.overwrite_state(draft, frame(spark, rows, STATE_SCHEMA))
    assert not any(tmp_path.iterdir())


def test_commit_runs_is_idempotent(spark, small_data, tmp_path):
    runs = StoredRuns.read(spark, small_data)
    store = Store(spark, str(tmp_path))
    rejected_runs_df = commit_runs(
        store, runs.events, runs.tables, runs.plan, runs.spec
    )
    expected_ledger = bag(
        runs.tables.ledger.join(rejected_runs_df, "run_id", "left_anti")
    )
    commit_runs(store, runs.events, runs.tables, runs.plan, runs.spec)
    assert expected_ledger and bag(store.head().table("ledger")) == expected_ledger


def test_apply_methods_resume_from_each_other(store, feed, odd_tables, narrow_lanes):
    plan = feed.plan
    stored.apply_stored_batch(store, plan, plan.ids[0])
    assert committed_tables(store) == expected_tables(odd_tables, 1)
    stored.compact_state(store)
    stored.apply_pending_batches(store, plan[:4])
    stored.apply_stored_batch(store, plan, plan.ids[4])
    stored.replay_pending(store, plan)
    assert committed_tables(store) == expected_tables(odd_tables, 6)

    stored.apply_stored_batch(store, plan, plan.ids[-1])
    assert committed_tables(store) == expected_tables(odd_tables, 6)
    with pytest.raises(ValueError, match="not declared"):
        stored.apply_stored_batch(store, plan, "B99")


def test_uncommitted_batch_is_not_visible_to_readers(spark, store, feed, odd_tables):
    stored.replay_pending(store, feed.plan[:1])
    stored.stage_batches(store.draft(), feed.plan[1:2])
    assert committed_tables(store) == expected_tables(odd_tables, 1)

    restarted_store = Store(spark, store.root)
    commit_count = store.head().number
    stored.replay_pending(restarted_store, feed.plan[:2])
    assert restarted_store.head().number == commit_count + 1
    assert committed_tables(restarted_store) == expected_tables(odd_tables, 2)


def test_commit_history_matches_version_snapshots(store, feed, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    stored.replay_pending(store, feed.plan[:3])
    stored.compact_state(store)
    stored.replay_pending(store, feed.plan)
    expected = []
    for number in (2, 3, 4, 6, 7, 8):
        version = store.version(number)
        state = stored.read_state(version).collect()
        counts = len(state), sum(row.is_deleted for row in state)
        total = sum(row.price or 0 for row in state)
        decisions = version.table("ledger").count()
        expected.append(
            (number, stored.get_last_applied_batch(version), *counts, total, decisions)
        )
    assert bag(commit_history(store, price_total="price")) == bag(expected)


def test_resume_adds_missing_decisions_and_receipts(
    spark, odd_folder, odd_tables, tmp_path
):
    runs = defaultdict(lambda: defaultdict(list))
    for name in ("events", "state", "ledger", "receipts"):
        for run_id, *row in odd_tables[f"stored_{name}"]:
            runs[run_id][name].append(tuple(row))
    store = Store(spark, str(tmp_path))
    state_df, ledger_df, receipts_df = StoredRuns.read(spark, odd_folder).resume(store)

    order = ["B1", "B2", "B3"]
    expected_ledger = []
    expected_receipts = []
    for run_id in {row[0] for row in bag(state_df)}:
        existing = runs[run_id]
        applied_ords = [
            order.index(row[0]) + 1 for row in existing["receipts"] if row[0] in order
        ]
        events = [model.Event(*row, 0) for row in existing["events"]]
        replayed = model.replay(
            existing["state"], events, order[max(applied_ords, default=0) :]
        )
        decided_ids = {row[0] for row in existing["ledger"]}
        new_decisions = [row for row in replayed.ledger if row[0] not in decided_ids]
        expected_ledger += [
            (run_id, *row) for row in existing["ledger"] + new_decisions
        ]
        expected_receipts += [
            (run_id, *row) for row in existing["receipts"] + replayed.receipts
        ]
    assert bag(ledger_df) == bag(expected_ledger)
    assert bag(receipts_df) == bag(expected_receipts)
    assert (store.head().number, set(store.head().tables)) == (
        1,
        {"state", "ledger", "receipts"},
    )


def test_rebuilt_runs_reconcile(spark, odd_folder, tmp_path):
    runs = StoredRuns.read(spark, odd_folder)
    run_filter = "run_id < 30"
    rebuilt = runs.rebuild(spark.range(30).toDF("run_id"), Store(spark, str(tmp_path)))
    repaired_runs = StoredRuns(
        runs.seed.filter(run_filter), runs.events.filter(run_filter), rebuilt
    )
    with Workspace(spark) as workspace:
        assert bag(repaired_runs.reconcile(workspace).select("verdict")) == bag(
            [("OK",)] * 30
        )
