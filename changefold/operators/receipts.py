"""Batch receipts: each batch's decision counts and the state's row counts after it."""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, sum_expressions, union
from changefold.spec import (
    APPLY,
    CATALOG,
    DECISION_COUNTS,
    EVENT_COUNTS,
    RECEIPT_COUNTS,
    STALE,
    TableSpec,
)

# Aggregates over ledger rows, keyed by receipt column name.
LEDGER_COUNTS = {
    "raw_events": "count(*)",
    **{
        name: f"count_if(decision = '{decision}')"
        for name, decision in DECISION_COUNTS.items()
    },
}

# Outcome columns needed to compute receipts, in addition to the scope and decision.
TALLY_COLUMNS = ("batch_ord", "superseded", "rows_added", "tombstones_added")

# Each outcome's contribution to its batch's counts.
_COUNT_DELTAS = {
    "applied": f"int(decision = '{APPLY}')",
    "stale": f"int(decision = '{STALE}')",
    "superseded": "superseded",
    "state_rows": "rows_added",
    "deleted_rows": "tombstones_added",
}


def _repartition_by_scope(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Co-locate each scope in one partition. A scope has at most a few rows per declared batch."""
    return rows.repartition(*spec.scope) if spec.scope else rows.coalesce(1)


def count_state(state: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Count ``state_rows``, ``active_rows`` and ``deleted_rows`` per scope."""
    return aggregate(
        state,
        spec.scope,
        state_rows="count(*)",
        active_rows="count_if(NOT is_deleted)",
        deleted_rows="count_if(is_deleted)",
    )


def count_state_delta(
    state: DataFrame, changed_rows: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Compute the change in ``count_state`` caused by upserting ``changed_rows``."""
    prior = project(state, *spec.row_key, _was_deleted="is_deleted")
    return aggregate(
        changed_rows.join(prior, spec.row_key, "left"),
        spec.scope,
        state_rows="count_if(_was_deleted IS NULL)",
        active_rows="count_if(NOT is_deleted) - count_if(NOT _was_deleted)",
        deleted_rows="count_if(is_deleted) - count_if(_was_deleted)",
    )


def count_decisions(ledger: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Count ``raw_events``, ``applied``, ``stale`` and ``superseded`` per scope."""
    return aggregate(ledger, spec.scope, **LEDGER_COUNTS)


def build_receipt(
    batch: DataFrame,
    decisions: DataFrame,
    state_counts: DataFrame,
    spec: TableSpec = CATALOG,
) -> DataFrame:
    """Build one batch's receipt from its ledger rows and the post-batch state counts.

    ``batch`` has one row per scope with the batch id, so an empty batch also gets a receipt.
    ``state_counts`` may have several rows per scope, which are summed.
    """
    combined = union(batch, count_decisions(decisions, spec), state_counts)
    receipts = aggregate(
        combined,
        spec.scope,
        batch_id="max(batch_id)",
        **sum_expressions(*RECEIPT_COUNTS),
    )
    return receipts.filter("batch_id IS NOT NULL")


def build_running_receipts(
    batches: DataFrame,
    initial_counts: DataFrame,
    outcomes: DataFrame,
    spec: TableSpec = CATALOG,
) -> DataFrame:
    """Build a receipt per batch from running totals, without computing intermediate states.

    Args:
        batches: The scope, ``batch_id`` and ``batch_ord`` of every batch that needs a receipt.
        initial_counts: ``count_state`` of the state before the first batch.
        outcomes: The batches' outcomes, from ``decide_winners`` or ``decide_events``.
    """
    combined = union(
        project(batches, *spec.batch_key, "batch_ord"),
        project(
            initial_counts, *spec.scope, "state_rows", "deleted_rows", batch_ord="0"
        ),
        aggregate(
            outcomes,
            [*spec.scope, "batch_ord"],
            **{name: f"sum({delta})" for name, delta in _COUNT_DELTAS.items()},
        ),
    )
    per_batch = aggregate(
        _repartition_by_scope(combined, spec),
        [*spec.scope, "batch_ord"],
        batch_id="max(batch_id)",
        **sum_expressions(*_COUNT_DELTAS),
    )
    partition_clause = f"PARTITION BY {', '.join(spec.scope)}" if spec.scope else ""
    running_window = f"OVER ({partition_clause} ORDER BY batch_ord)"
    receipts = project(
        per_batch,
        *spec.batch_key,
        "applied + stale + superseded AS raw_events",
        *DECISION_COUNTS,
        state_rows=f"sum(state_rows) {running_window}",
        active_rows=f"sum(state_rows - deleted_rows) {running_window}",
        deleted_rows=f"sum(deleted_rows) {running_window}",
    )
    return receipts.filter("batch_id IS NOT NULL")


def _merge_receipts(
    receipts: DataFrame, new_receipts: DataFrame, spec: TableSpec, **counts: str
) -> DataFrame:
    combined = union(
        project(receipts, "*", is_new="false"),
        project(new_receipts, "*", is_new="true"),
    )
    latest_counts = {name: f"max_by({name}, is_new)" for name in RECEIPT_COUNTS}
    return aggregate(
        _repartition_by_scope(combined, spec),
        spec.batch_key,
        **(latest_counts | counts),
    )


def upsert_receipts(
    receipts: DataFrame, new_receipts: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Upsert ``new_receipts``, replacing any existing receipts for the same batches."""
    return _merge_receipts(receipts, new_receipts, spec)


def add_receipts(
    receipts: DataFrame, new_receipts: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Upsert ``new_receipts``, summing event counts with existing receipts for the same batches."""
    return _merge_receipts(
        receipts, new_receipts, spec, **sum_expressions(*EVENT_COUNTS)
    )
