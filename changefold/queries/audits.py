"""Audit and repair queries for runs persisted in a store that does not enforce constraints."""

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project, union
from changefold.operators import audit, constraints
from changefold.operators.rules import violation_counts
from changefold.plans.run_store import RUN_TABLES, commit_runs
from changefold.plans.stored_runs import RUN_BATCHES, RUNS, StoredRuns
from changefold.queries.shared_sql import NEWEST_FIRST, STATE_COLUMNS
from changefold.sources.store import Store
from changefold.sources.tables import read_table
from changefold.sources.workspace import Workspace, keep, scratch_path

_WITH_RUNS = f"""
WITH batches(batch_id, batch_no) AS (VALUES ('B1', 1), ('B2', 2), ('B3', 3)
), versions AS (
    SELECT run_id, product_id, name, price, false AS is_deleted, base_lsn AS last_lsn,
           0 AS last_seq, 'BASE-' || product_id AS last_event_id, 0 AS batch_no, true AS is_applied
    FROM stored_base
    UNION ALL
    SELECT run_id, product_id, if(op = 'D', NULL, name), if(op = 'D', NULL, price), op = 'D',
           source_lsn, event_seq, event_id, batch_no,
           EXISTS (FROM stored_ledger l
                   WHERE l.run_id = e.run_id AND l.event_id = e.event_id AND decision = 'APPLY')
    FROM stored_events e LEFT JOIN batches USING (batch_id)
), states AS (
    SELECT run_id, after_batch, {STATE_COLUMNS}
    FROM versions JOIN range(4) steps(after_batch) ON batch_no <= after_batch
    QUALIFY row_number() OVER (
        PARTITION BY run_id, after_batch, product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1
), contests AS (
    SELECT e.*, batch_no, last_lsn, last_seq, last_event_id,
           arg_max(event_id, (source_lsn, event_seq, event_id)) OVER (
               PARTITION BY e.run_id, batch_id, e.product_id) AS winner
    FROM stored_events e LEFT JOIN batches USING (batch_id)
    LEFT JOIN states s
      ON s.run_id = e.run_id AND s.product_id = e.product_id AND after_batch = batch_no - 1
), progress AS (
    SELECT run_id, coalesce(max(batch_no), 0) AS batches_done
    FROM (
        SELECT run_id FROM versions UNION SELECT run_id FROM stored_state
        UNION SELECT run_id FROM stored_ledger UNION SELECT run_id FROM stored_receipts
    ) LEFT JOIN stored_receipts USING (run_id) LEFT JOIN batches USING (batch_id)
    GROUP BY run_id
), unusable_states AS (
    SELECT run_id FROM stored_state GROUP BY run_id
    HAVING count(*) > least(count(DISTINCT product_id), count(is_deleted), count(last_lsn),
                            count(last_seq), count(last_event_id))
)"""


def _decision_sql(lsn: str, seq: str, event_id: str) -> str:
    return f"""CASE WHEN e.event_id <> winner THEN 'SUPERSEDED_IN_BATCH'
        WHEN {lsn} IS NOT NULL AND (source_lsn, event_seq, e.event_id) <= ({lsn}, {seq}, {event_id})
        THEN 'STALE' ELSE 'APPLY' END"""


def _receipt_sql(ledger: str, state: str) -> str:
    """Build SQL for the seven receipt counts of row ``r`` from its batch's ledger and state."""
    return f"""
        (SELECT count(*) FROM {ledger}) AS raw_events,
        (SELECT count(*) FROM {ledger} AND decision = 'APPLY') AS applied,
        (SELECT count(*) FROM {ledger} AND decision = 'STALE') AS stale,
        (SELECT count(*) FROM {ledger} AND decision = 'SUPERSEDED_IN_BATCH') AS superseded,
        (SELECT count(*) FROM {state}) AS state_rows,
        (SELECT count(*) FROM {state} AND NOT is_deleted) AS active_rows,
        (SELECT count(*) FROM {state} AND is_deleted) AS deleted_rows"""


def stored_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each run's state, ledger and receipts, and whether rows conflict."""

    def find_duplicates(table_name: str, key_column: str) -> DataFrame:
        duplicates = constraints.find_duplicate_keys(
            read_table(spark, data_dir, table_name), ["run_id", key_column]
        )
        id_columns = (
            f"'{table_name}' AS table_name",
            "run_id",
            f"{key_column} AS row_key",
        )
        return project(duplicates, *id_columns, "copies", "versions")

    return union(
        find_duplicates("stored_state", "product_id"),
        find_duplicates("stored_ledger", "event_id"),
        find_duplicates("stored_receipts", "batch_id"),
    )


STORED_KEY_DUPLICATES_SQL = """
SELECT table_name, run_id, row_key, count(*) AS copies, count(DISTINCT whole) AS versions
FROM (
    SELECT 'stored_state' AS table_name, run_id, product_id AS row_key, to_json(s) AS whole
    FROM stored_state s
    UNION ALL SELECT 'stored_ledger', run_id, event_id, to_json(l) FROM stored_ledger l
    UNION ALL SELECT 'stored_receipts', run_id, batch_id, to_json(r) FROM stored_receipts r
) GROUP BY ALL HAVING copies > 1"""


def state_shape_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for incomplete active rows, tombstones with a payload and missing log positions."""
    state = read_table(spark, data_dir, "stored_state")
    return violation_counts(state, constraints.CATALOG_STATE_RULES, RUNS.row_key)


STATE_SHAPE_VIOLATIONS_SQL = """
SELECT *, count(*) AS bad_rows FROM (
    SELECT run_id, product_id, unnest([
        if(is_deleted IS NULL, 'FLAG', NULL),
        if(last_lsn IS NULL OR last_seq IS NULL OR last_event_id IS NULL, 'POSITION', NULL),
        if(is_deleted AND (name IS NOT NULL OR price IS NOT NULL), 'TOMBSTONE_PAYLOAD', NULL),
        if(NOT is_deleted AND (name IS NULL OR price IS NULL), 'LIVE_PAYLOAD', NULL),
        if(price < 0, 'NEGATIVE_PRICE', NULL)]) AS rule
    FROM stored_state
) WHERE rule IS NOT NULL GROUP BY ALL"""


def ledger_shape_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ledger rows for missing fields, invalid decisions and partly null prior positions."""
    ledger = read_table(spark, data_dir, "stored_ledger")
    return violation_counts(ledger, constraints.ledger_rules(RUNS), RUNS.event_key)


_PRIOR_NULLS = """((decided_against_lsn IS NULL)::INTEGER + (decided_against_seq IS NULL)::INTEGER
    + (decided_against_event_id IS NULL)::INTEGER)"""

LEDGER_SHAPE_VIOLATIONS_SQL = f"""
SELECT *, count(*) AS bad_rows FROM (
    SELECT run_id, event_id, unnest([
        if((batch_id || product_id || decision || winner_event_id) IS NULL, 'REQUIRED', NULL),
        if(decision NOT IN ('APPLY', 'STALE', 'SUPERSEDED_IN_BATCH'), 'DECISION', NULL),
        if({_PRIOR_NULLS} IN (1, 2), 'HALF_POSITION', NULL)]) AS rule
    FROM stored_ledger
) WHERE rule IS NOT NULL GROUP BY ALL"""


def receipt_shape_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that receipts reference a declared batch and have complete, consistent counts."""
    receipts = read_table(spark, data_dir, "stored_receipts")
    return violation_counts(
        receipts, constraints.receipt_rules(RUN_BATCHES), RUNS.batch_key
    )


RECEIPT_SHAPE_VIOLATIONS_SQL = """
SELECT *, count(*) AS bad_rows FROM (
    SELECT run_id, batch_id, unnest([
        if(batch_id NOT IN ('B1', 'B2', 'B3'), 'BATCH', NULL),
        if(list_count(counts) < 7, 'COUNT_MISSING', NULL),
        if(list_min(counts) < 0, 'NEGATIVE_COUNT', NULL),
        if(raw_events <> applied::HUGEINT + stale + superseded, 'EVENT_SUM', NULL),
        if(state_rows <> active_rows::HUGEINT + deleted_rows, 'STATE_SUM', NULL)]) AS rule
    FROM (
        SELECT *, [raw_events, applied, stale, superseded, state_rows, active_rows, deleted_rows]
            AS counts
        FROM stored_receipts)
) WHERE rule IS NOT NULL GROUP BY ALL"""


def ledger_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned ledger rows, events without a decision, and batch or product ID mismatches."""
    runs = StoredRuns.read(spark, data_dir)
    return audit.find_ledger_mismatches(runs.events, runs.tables, runs.spec)


LEDGER_EVENT_LINKS_SQL = """
SELECT run_id, event_id, max(problem) AS problem, count(decided) AS ledger_rows
FROM (
    SELECT run_id, event_id, l.event_id AS decided,
           CASE WHEN e.event_id IS NULL THEN 'ORPHAN'
                WHEN l.event_id IS NULL THEN if(receipted, 'UNDECIDED', NULL)
                WHEN l.batch_id IS DISTINCT FROM e.batch_id
                  OR l.product_id IS DISTINCT FROM e.product_id THEN 'MISLABELLED' END AS problem
    FROM (
        FROM stored_events
        LEFT JOIN (SELECT DISTINCT run_id, batch_id, true AS receipted FROM stored_receipts)
        USING (run_id, batch_id)
    ) e FULL JOIN stored_ledger l USING (run_id, event_id)
) GROUP BY ALL HAVING count(problem) > 0"""


def audit_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the ledger records the latest event as the only winner per batch and product."""
    runs = StoredRuns.read(spark, data_dir)
    return audit.find_winner_mismatches(runs.events, runs.tables, runs.spec)


AUDIT_WINNERS_SQL = f"""{_WITH_RUNS}
SELECT run_id, e.batch_id, e.product_id, winner AS expected_winner,
       count(*) FILTER (decision IN ('APPLY', 'STALE')) AS recorded_winners,
       count(l.event_id) FILTER (winner_event_id IS DISTINCT FROM winner
           OR decision IN ('APPLY', 'STALE') AND e.event_id <> winner) AS wrong_rows
FROM (FROM contests SEMI JOIN stored_receipts USING (run_id, batch_id)) e
LEFT JOIN stored_ledger l USING (run_id, event_id)
GROUP BY ALL HAVING recorded_winners <> 1 OR wrong_rows > 0"""


def audit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each decision is consistent with its event and its recorded prior position."""
    runs = StoredRuns.read(spark, data_dir)
    return audit.find_decision_mismatches(runs.events, runs.tables.ledger, runs.spec)


AUDIT_DECISIONS_SQL = f"""{_WITH_RUNS}
SELECT run_id, event_id, decision AS recorded_decision,
       {_decision_sql(*RUNS.prior_position)} AS expected_decision
FROM stored_ledger JOIN contests e USING (run_id, event_id)
WHERE {_PRIOR_NULLS} IN (0, 3) AND decision IS DISTINCT FROM expected_decision"""


def audit_prior_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each recorded prior position matches the product's position before the batch."""
    runs = StoredRuns.read(spark, data_dir)
    ledger = runs.tables.ledger
    return audit.find_prior_position_mismatches(
        runs.seed, runs.events, ledger, runs.plan, runs.spec
    )


AUDIT_PRIOR_POSITIONS_SQL = f"""{_WITH_RUNS}
SELECT run_id, event_id, decided_against_lsn, decided_against_seq, decided_against_event_id,
       last_lsn AS expected_lsn, last_seq AS expected_seq, last_event_id AS expected_event_id
FROM stored_ledger JOIN contests USING (run_id, event_id)
WHERE batch_no IS NOT NULL
  AND (decided_against_lsn, decided_against_seq, decided_against_event_id)
      IS DISTINCT FROM (last_lsn, last_seq, last_event_id)"""


def audit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each state row against the baseline and the events the ledger marks as applied."""
    runs = StoredRuns.read(spark, data_dir)
    return audit.find_state_mismatches(runs.seed, runs.events, runs.tables, runs.spec)


AUDIT_STATE_SQL = f"""{_WITH_RUNS}, expected AS (
    SELECT run_id, {STATE_COLUMNS} FROM versions WHERE is_applied
    QUALIFY row_number() OVER (
        PARTITION BY run_id, product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1
)
SELECT DISTINCT run_id, product_id,
       CASE WHEN s.run_id IS NULL THEN 'MISSING'
            WHEN e.run_id IS NULL THEN 'EXTRA'
            ELSE 'DIFFERENT' END AS problem,
       e.last_event_id AS expected_event_id
FROM expected e FULL JOIN stored_state s USING (run_id, product_id) WHERE e IS DISTINCT FROM s"""


def audit_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute receipt counts from the ledger and post-batch state, and return the mismatches."""
    runs = StoredRuns.read(spark, data_dir)
    return audit.find_receipt_count_mismatches(
        runs.seed, runs.events, runs.tables, runs.plan, runs.spec
    )


_OF_BATCH = "l WHERE l.run_id = r.run_id AND l.batch_id = r.batch_id"
_AFTER_BATCH = "s WHERE s.run_id = r.run_id AND after_batch = r.batch_no"

AUDIT_RECEIPTS_SQL = f"""{_WITH_RUNS}, applied_states AS (
    SELECT run_id, after_batch, is_deleted
    FROM versions JOIN range(4) steps(after_batch) ON batch_no <= after_batch WHERE is_applied
    QUALIFY row_number() OVER (
        PARTITION BY run_id, after_batch, product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1
), mentioned AS (
    FROM (
        SELECT run_id, batch_id FROM stored_ledger
        UNION SELECT run_id, batch_id FROM stored_receipts
    ) JOIN batches USING (batch_id)
), recounts AS (
    SELECT run_id, batch_id,
           {_receipt_sql(f"stored_ledger {_OF_BATCH}", f"applied_states {_AFTER_BATCH}")}
    FROM mentioned r
)
SELECT * FROM (
    SELECT run_id, batch_id,
           unnest(['raw_events', 'applied', 'stale', 'superseded',
                   'state_rows', 'active_rows', 'deleted_rows']) AS measure,
           unnest([r.raw_events, r.applied, r.stale, r.superseded,
                   r.state_rows, r.active_rows, r.deleted_rows]) AS recorded,
           unnest([c.raw_events, c.applied, c.stale, c.superseded,
                   c.state_rows, c.active_rows, c.deleted_rows]) AS recounted
    FROM recounts c LEFT JOIN stored_receipts r USING (run_id, batch_id)
) WHERE recorded IS DISTINCT FROM recounted"""


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run, compare its state, ledger and receipts row by row, and return a verdict."""
    with Workspace(spark) as workspace:
        return keep(StoredRuns.read(spark, data_dir).reconcile(workspace))


def _difference_sql(expected: str, actual: str) -> str:
    return f"""(
        SELECT count(*) FROM (
            (FROM {expected} EXCEPT ALL FROM {actual})
            UNION ALL (FROM {actual} EXCEPT ALL FROM {expected})
        ) d WHERE d.run_id = progress.run_id)"""


RUN_RECONCILIATION_SQL = f"""{_WITH_RUNS}, state AS (
    SELECT run_id, {STATE_COLUMNS} FROM states JOIN progress USING (run_id)
    WHERE after_batch = batches_done
), ledger AS (
    SELECT run_id, event_id, batch_id, product_id,
           {_decision_sql(*RUNS.state_position)} AS decision,
           winner, last_lsn, last_seq, last_event_id
    FROM contests e JOIN progress USING (run_id) WHERE batch_no <= batches_done
), receipts AS (
    SELECT run_id, batch_id, {_receipt_sql(f"ledger {_OF_BATCH}", f"states {_AFTER_BATCH}")}
    FROM (FROM progress JOIN batches ON batch_no <= batches_done) r
)
SELECT *, CASE WHEN state_diff + ledger_diff + receipt_diff > 0 THEN 'DAMAGED'
               WHEN batches_done < 3 THEN 'STOPPED' ELSE 'OK' END AS verdict
FROM (
    SELECT run_id, batches_done, {_difference_sql("state", "stored_state")} AS state_diff,
           {_difference_sql("ledger", "stored_ledger")} AS ledger_diff,
           {_difference_sql("receipts", "stored_receipts")} AS receipt_diff
    FROM progress
)"""


def rebuild_damaged_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild damaged runs from their inputs, commit the new tables, and return their state."""
    runs = StoredRuns.read(spark, data_dir)
    store = Store(spark, output_dir or scratch_path(spark))
    with Workspace(spark) as workspace:
        return runs.rebuild(
            runs.reconcile(workspace).filter("verdict = 'DAMAGED'"), store
        ).state


REBUILD_DAMAGED_RUNS_SQL = f"""{_WITH_RUNS}
SELECT run_id, {STATE_COLUMNS} FROM states JOIN ({RUN_RECONCILIATION_SQL}) USING (run_id)
WHERE after_batch = 3 AND verdict = 'DAMAGED'"""


def stored_repeat_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the last batch to the stored tables of completed runs and report any drift."""
    with Workspace(spark) as workspace:
        return keep(StoredRuns.read(spark, data_dir).repeat_last_batch(workspace))


STORED_REPEAT_DRIFT_SQL = f"""{_WITH_RUNS}, last_receipts AS (
    FROM stored_receipts ANTI JOIN unusable_states USING (run_id)
    WHERE batch_id = 'B3'
      AND run_id NOT IN (
          SELECT run_id FROM stored_ledger GROUP BY run_id, event_id HAVING count(*) > 1
          UNION SELECT run_id FROM stored_receipts GROUP BY run_id, batch_id HAVING count(*) > 1)
), added AS (
    SELECT run_id, event_id, batch_id,
           {_decision_sql("s.last_lsn", "s.last_seq", "s.last_event_id")} AS decision
    FROM (FROM contests ANTI JOIN stored_ledger USING (run_id, event_id)) e
    LEFT JOIN stored_state s USING (run_id, product_id) WHERE batch_id = 'B3'
), ledger AS (
    SELECT run_id, event_id, batch_id, decision FROM stored_ledger UNION ALL FROM added
), state AS (
    FROM (
        SELECT *, false AS is_new FROM stored_state
        UNION ALL
        SELECT run_id, product_id, name, price, op = 'D', source_lsn, event_seq, event_id, true
        FROM stored_events JOIN ledger l USING (run_id, event_id)
        WHERE l.batch_id = 'B3' AND decision = 'APPLY'
    ) QUALIFY row_number() OVER (
        PARTITION BY run_id, product_id ORDER BY {NEWEST_FIRST}, is_new) = 1
), recounts AS (
    SELECT run_id, batch_id,
           {_receipt_sql(f"ledger {_OF_BATCH}", "state s WHERE s.run_id = r.run_id")}
    FROM last_receipts r
)
SELECT *, ledger_added = 0 AND state_changed = 0 AND NOT receipt_changed AS zero_drift
FROM (
    SELECT run_id, (SELECT count(*) FROM added a WHERE a.run_id = r.run_id) AS ledger_added,
           (SELECT count(*) FROM state s WHERE s.run_id = r.run_id AND is_new) AS state_changed,
           r IS DISTINCT FROM c AS receipt_changed
    FROM last_receipts r JOIN recounts c USING (run_id)
)"""


def resume_stopped_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume incomplete runs, commit their completed tables, and return their state."""
    store = Store(spark, output_dir or scratch_path(spark))
    return StoredRuns.read(spark, data_dir).resume(store).state


RESUME_STOPPED_RUNS_SQL = f"""{_WITH_RUNS}
SELECT run_id, {STATE_COLUMNS}
FROM (
    SELECT *, NULL AS batch_no FROM stored_state
    UNION ALL SELECT run_id, {STATE_COLUMNS}, batch_no FROM versions WHERE batch_no > 0
) JOIN progress USING (run_id)
SEMI JOIN stored_state USING (run_id) ANTI JOIN unusable_states USING (run_id)
WHERE batches_done < 3 AND (batch_no IS NULL OR batch_no > batches_done)
QUALIFY row_number() OVER (
    PARTITION BY run_id, product_id ORDER BY {NEWEST_FIRST}, batch_no NULLS FIRST) = 1"""


def constrained_commit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit runs to a store that enforces constraints, rejecting an entire run on any violation.

    Returns each run's invalid row count per table and its stored row count after the commit.
    """
    runs = StoredRuns.read(spark, data_dir)
    store = Store(spark, output_dir or scratch_path(spark))
    violations = commit_runs(store, runs.events, runs.tables, runs.plan, runs.spec)
    stored_run_ids = (
        project(store.head().table(name), "run_id") for name in RUN_TABLES
    )
    return aggregate(
        union(violations, *stored_run_ids),
        ["run_id"],
        **{
            f"bad_{name}": f"sum(IF(table_name = '{name}', bad_rows, 0))"
            for name in RUN_TABLES
        },
        committed="count(table_name) = 0",
        stored_rows="count_if(table_name IS NULL)",
    )


CONSTRAINED_COMMIT_SQL = """
WITH judged AS (
    SELECT run_id, 'events' AS kind,
           batch_id IN ('B1', 'B2', 'B3') AND op IN ('I', 'U', 'D') AND event_seq >= 0
           AND if(op = 'D', name IS NULL AND price IS NULL, name IS NOT NULL AND price >= 0) AS ok
    FROM stored_events
    UNION ALL
    SELECT run_id, 'state',
           count(*) OVER (PARTITION BY run_id, product_id) = 1 AND is_deleted IS NOT NULL
           AND last_lsn IS NOT NULL AND last_seq IS NOT NULL AND last_event_id IS NOT NULL
           AND if(is_deleted, name IS NULL AND price IS NULL, name IS NOT NULL AND price >= 0)
    FROM stored_state
    UNION ALL
    SELECT run_id, 'ledger',
           count(*) OVER (PARTITION BY run_id, event_id) = 1
           AND EXISTS (FROM stored_events e WHERE e.run_id = l.run_id AND e.event_id = l.event_id)
           AND batch_id IS NOT NULL AND product_id IS NOT NULL AND winner_event_id IS NOT NULL
           AND decision IN ('APPLY', 'STALE', 'SUPERSEDED_IN_BATCH')
           AND (decided_against_lsn IS NULL) = (decided_against_seq IS NULL)
           AND (decided_against_lsn IS NULL) = (decided_against_event_id IS NULL)
    FROM stored_ledger l
    UNION ALL
    SELECT run_id, 'receipts',
           count(*) OVER (PARTITION BY run_id, batch_id) = 1 AND list_count(
               [raw_events, applied, stale, superseded, state_rows, active_rows, deleted_rows]) = 7
    FROM stored_receipts
), counted AS (
    SELECT run_id, kind, ok IS NOT TRUE AS is_bad FROM judged
)
SELECT run_id, count(*) FILTER (is_bad AND kind = 'events') AS bad_events,
       count(*) FILTER (is_bad AND kind = 'state') AS bad_state,
       count(*) FILTER (is_bad AND kind = 'ledger') AS bad_ledger,
       count(*) FILTER (is_bad AND kind = 'receipts') AS bad_receipts,
       NOT bool_or(is_bad) AS committed, if(bool_or(is_bad), 0, count(*)) AS stored_rows
FROM counted GROUP BY run_id"""
