"""Test the decision, merge and receipt rules on the hand-computed sample and on generated logs."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changefold import CATALOG, BatchPlan, Tables, TableSpec
from changefold.operators import audit
from changefold.operators.dedup import build_load_receipt, delivery_counts
from changefold.operators.diff import diff_tables, measure_drift
from changefold.operators.merge import compact_events, empty_state, merge_state
from changefold.operators.replay import apply_batch, replay
from changefold.plans.feed import Feed
from changefold.plans.run import DriftError, measure_reapply_drift, require_no_drift
from changefold.sources.tables import SCHEMAS
from changefold.sources.workspace import Workspace, keep
from tests import model, sample
from tests.sample import to_report_rows, parse_records
from tests.support import bag, frame

PLAN = BatchPlan(("B1", "B2", "B3"))


def sample_feed(spark, log=sample.LOG):
    event_rows = [(index, *record) for index, record in enumerate(parse_records(log))]
    baseline = frame(spark, parse_records(sample.BASELINE), SCHEMAS["base_catalog"])
    return Feed(baseline, frame(spark, event_rows, SCHEMAS["cdc_events"]), PLAN)


def replayed(feed):
    return replay(feed.seed, feed.events, PLAN.frame(feed.spark))


@pytest.fixture(scope="module")
def feed(spark):
    return sample_feed(spark)


@pytest.fixture(scope="module")
def tables(feed):
    return Tables(*map(keep, replayed(feed)))


def test_sample_replay_produces_expected_tables(tables):
    for table, expected in zip(tables, (sample.STATE, sample.LEDGER, sample.RECEIPTS)):
        assert table.columns == expected.splitlines()[0].split(",")
        assert to_report_rows(table) == sorted(parse_records(expected))


def test_load_receipt_counts_duplicate_rows_and_lists_their_ids(feed):
    assert to_report_rows(
        build_load_receipt(delivery_counts(feed.deliveries))
    ) == parse_records(sample.LOAD_RECEIPT)


@pytest.mark.parametrize(
    ("event", "decision"),
    [
        ("BASE-P500,B1,P500,D,100,0,,", "STALE"),
        ("A1,B1,P500,U,100,0,Chair,41.00", "STALE"),
        ("C1,B1,P500,U,100,0,Chair,41.00", "APPLY"),
    ],
)
def test_baseline_is_included_in_tie_breaking_and_wins_exact_ties(
    spark, event, decision
):
    state, ledger, _ = replayed(sample_feed(spark, f"{sample.LOG}{event}\n"))
    assert ledger.filter("product_id = 'P500'").first().decision == decision
    expected_price = Decimal(41 if decision == "APPLY" else 40)
    assert state.filter("product_id = 'P500'").first().price == expected_price


def test_empty_batch_receipt_reports_existing_state_counts(spark):
    log = "\n".join(line for line in sample.LOG.splitlines() if ",B2," not in line)
    assert ("B2", 0, 0, 0, 0, 7, 5, 2) in bag(
        replayed(sample_feed(spark, log)).receipts
    )


def test_incremental_apply_matches_full_replay(feed, tables):
    incremental = Tables(feed.seed, tables.ledger.limit(0), tables.receipts.limit(0))
    for batch_id in PLAN.ids:
        incremental = apply_batch(incremental, feed.events, batch_id, keep=keep).tables
    assert list(map(bag, incremental)) == list(map(bag, tables))


def test_reapplying_last_batch_is_idempotent(feed, tables):
    reapplied = apply_batch(tables, feed.events, "B3")
    assert reapplied.added_decisions.isEmpty() and reapplied.changed_rows.isEmpty()
    drift = bag(measure_drift(tables, reapplied.tables))
    assert drift == bag(
        [("state", 8, 8, 0), ("ledger", 15, 15, 0), ("receipts", 3, 3, 0)]
    )


def test_reapplying_earlier_batch_only_recomputes_its_receipt(feed, tables):
    state, ledger, receipts = apply_batch(tables, feed.events, "B1", keep=keep).tables
    assert (bag(state), bag(ledger)) == (bag(tables.state), bag(tables.ledger))
    assert bag(diff_tables(tables.receipts, receipts)) == bag(
        [
            ("BEFORE", "B1", 7, 4, 1, 2, 7, 5, 2, 1),
            ("AFTER", "B1", 7, 4, 1, 2, 8, 7, 1, 1),
        ]
    )


def test_drift_check_detects_missing_row(spark, feed, tables):
    corrupted = tables._replace(state=tables.state.filter("product_id <> 'P800'"))
    with Workspace(spark) as workspace, pytest.raises(DriftError, match="state"):
        require_no_drift(measure_reapply_drift(corrupted, feed.events, "B3", workspace))


def test_audits_pass_valid_run_and_detect_incorrect_decision(feed, tables):
    def count_mismatches(run_tables):
        seed = feed.seed
        events = keep(feed.events)
        ledger = run_tables.ledger
        return [
            audit.find_ledger_mismatches(events, run_tables, CATALOG).count(),
            audit.find_winner_mismatches(events, run_tables, CATALOG).count(),
            audit.find_prior_position_mismatches(
                seed, events, ledger, PLAN, CATALOG
            ).count(),
            audit.find_decision_mismatches(events, ledger, CATALOG).count(),
            audit.find_state_mismatches(seed, events, run_tables, CATALOG).count(),
            audit.find_receipt_count_mismatches(
                seed, events, run_tables, PLAN, CATALOG
            ).count(),
        ]

    assert count_mismatches(tables) == [0] * 6
    # Marking the insert E14 as stale causes mismatches in one state row and four B3 receipt counts.
    wrong_decision = F.expr("IF(event_id = 'E14', 'STALE', decision)")
    corrupted = tables._replace(
        ledger=tables.ledger.withColumn("decision", wrong_decision)
    )
    assert count_mismatches(corrupted) == [0, 0, 0, 1, 1, 4]


def test_log_compaction_preserves_state_and_is_idempotent(feed, tables):
    compacted = keep(compact_events(feed.seed, feed.events))
    assert bag(merge_state(feed.seed, compacted)) == bag(tables.state)
    assert bag(compact_events(feed.seed, compacted)) == bag(compacted)


def test_diff_counts_duplicates_and_is_null_safe(spark):
    before = frame(spark, [(1, None)] * 3 + [(2, "a")], "id INT, name STRING")
    after = frame(spark, [(1, None), (2, "a"), (2, "")], "id INT, name STRING")
    assert bag(diff_tables(before, after)) == bag(
        [("BEFORE", 1, None, 2), ("AFTER", 2, "", 1)]
    )
    with pytest.raises(ValueError, match="cannot compare"):
        diff_tables(before, after.drop("name"))


_CHANGES = st.tuples(
    st.sampled_from(PLAN.ids),
    st.sampled_from(["P1", "P2", "P3"]),
    st.sampled_from("IUD"),
    st.integers(0, 3),
    st.integers(0, 1),
)
_EVENT_IDS = st.sampled_from(["A1", "BASE-P1", "E1", "E10", "E9", "e1", "Ｅ", "𝐄"])
_LOGS = st.dictionaries(_EVENT_IDS, _CHANGES)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_LOGS, min_size=25, max_size=25))
def test_multi_catalog_replay_matches_model_for_each_run(spark, logs):
    seed = [("P1", "Mug", Decimal("1.00"), False, 2, 0, "BASE-P1")]
    seeds = []
    events = []
    expected = Tables([], [], [])
    for run, log in enumerate(logs):
        run_events = [
            model.Event(eid, *change, eid, Decimal(run), 0)
            for eid, change in log.items()
        ]
        seeds += [(run, *row) for row in seed]
        events += [(run, *event[:-1]) for event in run_events]
        for table, rows in zip(expected, model.replay(seed, run_events, PLAN.ids)):
            table += [(run, *row) for row in rows]
    state = frame(spark, seeds, SCHEMAS["stored_state"])
    events_df = PLAN.number(frame(spark, events, SCHEMAS["stored_events"]))
    batches = PLAN.for_each(state.select("run_id"))
    actual = replay(state, events_df, batches, CATALOG.within("run_id"))
    assert list(map(bag, actual)) == list(map(bag, expected))


def test_replays_custom_table_with_composite_key_and_no_baseline(spark):
    spec = TableSpec(
        key=("shop", "item"), payload=("stock",), position=("day", "change_no")
    )
    changes = frame(
        spark,
        [
            (1, "a", 5.0, 10, 1, "U", "B1"),
            (1, "a", 6.0, 10, 2, "U", "B1"),
            (1, "", 7.0, 11, 3, "D", "B1"),
            (1, "", 8.0, 9, 4, "U", "B2"),
            (2, "a", None, 9, 5, "I", "B2"),
        ],
        "shop INT, item STRING, stock DOUBLE, day INT, change_no INT, op STRING, batch_id STRING",
    )
    state, ledger, receipts = replay(
        empty_state(changes, spec), PLAN.number(changes), PLAN.frame(spark), spec
    )
    assert state.columns == [
        "shop",
        "item",
        "stock",
        "is_deleted",
        "last_day",
        "last_change_no",
    ]
    assert bag(state) == bag(
        [
            (1, "a", 6.0, False, 10, 2),
            (1, "", None, True, 11, 3),
            (2, "a", None, False, 9, 5),
        ]
    )
    assert (4, "B2", 1, "", "STALE", 4, 11, 3) in bag(ledger)
    assert ("B2", 2, 1, 1, 0, 3, 2, 1) in bag(receipts)


@pytest.mark.parametrize(
    "settings_of_table",
    [
        {"key": (), "payload": (), "position": ("at",)},
        {"key": ("id",), "payload": ("id",), "position": ("at",)},
        {"key": ("id",), "payload": ("two words",), "position": ("at",)},
        {"key": ("id",), "payload": ("decision",), "position": ("at",)},
        {
            "key": ("id",),
            "payload": (),
            "position": ("at",),
            "position_labels": ("a", "b"),
        },
    ],
)
def test_rejects_invalid_table_spec(settings_of_table):
    with pytest.raises(ValueError):
        TableSpec(**settings_of_table)


def test_large_batch_plan_is_read_without_truncation(spark):
    batches = spark.range(20_000).selectExpr(
        "string(id) AS batch_id", "int(-id) AS batch_ord"
    )
    assert BatchPlan.from_table(batches).ids == tuple(map(str, reversed(range(20_000))))
