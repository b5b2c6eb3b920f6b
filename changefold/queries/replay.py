"""Batch replay queries: catalog state, decision ledger, receipts, retries and restarts."""

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project
from changefold.operators.decide import build_ledger, decide_winners
from changefold.operators.merge import live_rows, merge_state
from changefold.operators.receipts import count_state, build_running_receipts
from changefold.operators.replay import select_batch
from changefold.plans import run, stored
from changefold.plans.commits import commit_history
from changefold.plans.feed import Feed
from changefold.queries.shared_sql import LAST_BATCH, WITH_DECISIONS, WITH_STATE
from changefold.sources.reports import number_records, write_json, write_report
from changefold.sources.store import Store
from changefold.sources.workspace import Workspace, keep, scratch_path
from changefold.spec import CATALOG, DECISION_COUNTS, STATE_COUNTS, SUPERSEDED


def catalog_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state, including the tombstones that block late-arriving writes."""
    return Feed.read(spark, data_dir).state


CATALOG_STATE_SQL = f"{WITH_STATE} SELECT * FROM final_state"


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, active and deleted rows in the final state."""
    feed = Feed.read(spark, data_dir)
    return count_state(merge_state(feed.seed, feed.events, CATALOG.without_payload()))


STATE_COUNTS_SQL = f"""{WITH_STATE}
SELECT count(*) AS state_rows, count(*) FILTER (NOT is_deleted) AS active_rows,
       count(*) FILTER (is_deleted) AS deleted_rows
FROM final_state"""


def active_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export active products sorted by ID and return the report rows numbered in file order."""
    path = f"{output_dir or scratch_path(spark)}/{run.ACTIVE_REPORT}"
    active_df = live_rows(Feed.read(spark, data_dir).state)
    return number_records(write_report(active_df, path, ["product_id"]))


ACTIVE_CATALOG_SQL = f"""{WITH_STATE}
SELECT *, row_number() OVER (ORDER BY product_id) AS record_no
FROM final_state WHERE NOT is_deleted"""


def decision_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each event's decision (applied, stale or superseded) and what it was compared to."""
    feed = Feed.read(spark, data_dir)
    path = f"{output_dir or scratch_path(spark)}/{run.LEDGER_REPORT}"
    ledger_df = build_ledger(feed.seed, feed.kept_events("batch_id", "batch_ord", "op"))
    # A global sort reads its input twice. Shuffle first so decisions are computed only once.
    return write_report(
        ledger_df.repartition("event_id"), path, ["batch_id", "event_id"]
    )


DECISION_LEDGER_SQL = f"""{WITH_DECISIONS}
SELECT event_id, batch_id, product_id, decision, winner_event_id,
       decided_against_lsn, decided_against_seq, decided_against_event_id
FROM decided"""


def _compute_receipts(feed: Feed) -> DataFrame:
    decisions_df = decide_winners(feed.seed, feed.events, CATALOG.without_payload())
    return build_running_receipts(
        feed.plan.frame(feed.spark), count_state(feed.seed), decisions_df
    )


def batch_receipts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a receipt per declared batch with its decision counts and resulting row counts."""
    path = f"{output_dir or scratch_path(spark)}/{run.RECEIPTS_REPORT}"
    return write_report(
        _compute_receipts(Feed.read(spark, data_dir)), path, ["batch_id"]
    )


BATCH_RECEIPTS_SQL = f"{WITH_DECISIONS} SELECT * EXCLUDE (batch_no) FROM receipts"


def decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for each of the three decision types, including types with zero events."""
    sum_exprs = {
        name: f"coalesce(sum({column}), 0)" for column, name in DECISION_COUNTS.items()
    }
    totals_df = aggregate(
        _compute_receipts(Feed.read(spark, data_dir)), [], **sum_exprs
    )
    return totals_df.unpivot([], list(sum_exprs), "decision", "event_count")


DECISION_COUNTS_SQL = f"""{WITH_DECISIONS}
SELECT decision, count(event_id) AS event_count
FROM (VALUES ('APPLY'), ('STALE'), ('SUPERSEDED_IN_BATCH')) known(decision)
LEFT JOIN decided USING (decision) GROUP BY decision"""


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all batches, reapply the last, write the JSON summary and return it flattened."""
    feed = Feed.read(spark, data_dir)
    path = f"{output_dir or scratch_path(spark)}/{run.SUMMARY_REPORT}"
    with Workspace(spark) as workspace:
        summary_df = write_json(
            run.Run.of_feed(feed, workspace).summary(feed.contract_id), path
        )
    return project(
        summary_df,
        *summary_df.columns[: summary_df.columns.index("decisions")],
        *(f"decisions.{name} AS {column}" for column, name in DECISION_COUNTS.items()),
        *STATE_COUNTS,
        "repeat_zero_drift",
    )


def repeat_last_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify idempotency by reapplying the last batch and comparing state, ledger and receipts.

    Raises ``DriftError`` if any row differs.
    """
    feed = Feed.read(spark, data_dir)
    with Workspace(spark) as workspace:
        events_df, tables = run.replay_feed(feed, workspace)
        drift_df = keep(
            run.measure_reapply_drift(tables, events_df, feed.plan.last, workspace)
        )
    run.require_no_drift(drift_df)
    return drift_df


REPEAT_LAST_BATCH_SQL = f"""{WITH_STATE}
SELECT table_name, size AS rows_before, size AS rows_after, 0::BIGINT AS drift_rows
FROM (
    SELECT 'state' AS table_name, count(*) AS size FROM final_state
    UNION ALL SELECT 'ledger', count(*) FROM firsts
    UNION ALL SELECT 'receipts', count(*) FROM batches
)"""


def _init_store(feed: Feed, output_dir: str | None) -> Store:
    store = Store(feed.spark, output_dir or scratch_path(feed.spark))
    return stored.init_table(store, feed.seed, feed.events)


def apply_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit all batches except the last, then apply the last batch atomically.

    Returns the stored row of each product in that batch, with its winning event ID and decision.
    """
    feed = Feed.read(spark, data_dir)
    store = _init_store(feed, output_dir)
    stored.apply_pending_batches(store, feed.plan[:-1])
    last_batch = feed.plan.last
    state_df, ledger_df, _ = stored.read_tables(
        stored.apply_stored_batch(store, feed.plan, last_batch)
    )
    winners_df = select_batch(ledger_df, last_batch).filter(
        f"decision <> '{SUPERSEDED}'"
    )
    return state_df.join(
        project(winners_df, "product_id", "winner_event_id", "decision"), "product_id"
    )


APPLY_BATCH_SQL = f"""{WITH_DECISIONS}
SELECT s.*, winner_event_id, decision FROM final_state s JOIN decided USING (product_id)
WHERE batch_no = {LAST_BATCH} AND event_id = winner_event_id"""


def repeat_first_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reapply the first batch after a full replay and return the stored receipts.

    Decisions and state are unchanged. Only that batch's receipt changes, to the final row counts.
    """
    feed = Feed.read(spark, data_dir)
    store = _init_store(feed, output_dir)
    stored.apply_pending_batches(store, feed.plan)
    return stored.apply_stored_batch(store, feed.plan, feed.plan.ids[0]).table(
        "receipts"
    )


REPEAT_FIRST_BATCH_SQL = f"""{WITH_DECISIONS}
SELECT r.batch_id, r.raw_events, r.applied, r.stale, r.superseded,
       s.state_rows, s.active_rows, s.deleted_rows
FROM receipts r JOIN receipts s ON s.batch_no = if(r.batch_no = 1, {LAST_BATCH}, r.batch_no)"""


def replay_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit batch by batch, simulate a crash in the middle batch, and resume from storage.

    Returns the row counts and price total after each commit.
    """
    feed = Feed.read(spark, data_dir)
    store = _init_store(feed, output_dir)
    crash_index = (len(feed.plan) - 1) // 2
    stored.replay_pending(store, feed.plan[:crash_index])
    # Simulate a crash: write all of this batch's files but never commit them.
    stored.stage_batches(store.draft(), feed.plan[crash_index : crash_index + 1])

    reopened_store = Store(spark, store.root)
    stored.replay_pending(reopened_store, feed.plan)
    history_df = commit_history(reopened_store, price_total="price").drop("commit_no")
    return history_df.withColumn(
        "price_total", history_df.price_total.cast("DECIMAL(20,2)")
    )


REPLAY_WITH_RESTART_SQL = f"""{WITH_DECISIONS}
SELECT batch_id, state_rows, deleted_rows,
       (SELECT coalesce(sum(price), 0) FROM states WHERE after_batch = batch_no)::DECIMAL(20,2)
           AS price_total,
       (sum(raw_events) OVER (ORDER BY batch_no))::BIGINT AS ledger_rows
FROM receipts"""
