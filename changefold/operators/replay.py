"""Replay all batches from an initial state, or apply one incrementally to existing tables."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from changefold.frames import project, union
from changefold.functions.text import text_literal
from changefold.operators.decide import as_ledger, build_ledger, decide_events
from changefold.operators.merge import merge_state, merge_with_actions
from changefold.operators.receipts import (
    TALLY_COLUMNS,
    build_receipt,
    count_state,
    build_running_receipts,
    upsert_receipts,
)
from changefold.operators.skew import lookup_join
from changefold.spec import APPLY, CATALOG, BatchPlan, Tables, TableSpec

# A batch id shared by every scope, or one row per scope with that scope's ``batch_id``.
Batch = str | DataFrame


def replay(
    state: DataFrame,
    events: DataFrame,
    batches: DataFrame,
    spec: TableSpec = CATALOG,
    keep_all: Callable[..., Sequence[DataFrame]] = lambda *frames: frames,
) -> Tables:
    """Apply batches in order. The number of shuffles does not depend on the number of batches.

    Args:
        state: The state before the first batch.
        events: The deduplicated events of these batches, with ``batch_ord``.
        batches: The scope, ``batch_id`` and ``batch_ord`` of each batch, including empty ones.
        keep_all: Materialises results, for example ``Workspace.keep_all``. Decisions are then
            computed once for both ledger and receipts, and the returned tables read from storage.
    """
    decisions = as_ledger(decide_events(state, events, spec), spec, *TALLY_COLUMNS)
    decisions, merged = keep_all(decisions, merge_state(state, events, spec))
    (receipts,) = keep_all(
        build_running_receipts(batches, count_state(state, spec), decisions, spec)
    )
    return Tables(merged, project(decisions, *spec.ledger_columns), receipts)


def select_batch(rows: DataFrame, batch: Batch, spec: TableSpec = CATALOG) -> DataFrame:
    """Filter events, decisions or receipts to one batch."""
    if isinstance(batch, str):
        return rows.filter(f"batch_id = {text_literal(batch)}")
    return lookup_join(rows, batch, spec.batch_key, "left_semi")


def decide_new_events(
    state: DataFrame,
    ledger: DataFrame | None,
    events: DataFrame,
    spec: TableSpec = CATALOG,
) -> DataFrame:
    """Compute one batch's decisions against the state, excluding events already in the ledger."""
    decisions = build_ledger(
        state, project(events.drop("batch_ord"), "*", batch_ord="1"), spec
    )
    return (
        decisions
        if ledger is None
        else decisions.join(ledger, spec.event_key, "left_anti")
    )


def select_applied_events(
    ledger: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return the events that have an APPLY decision in the ledger."""
    applied_keys = project(
        ledger.filter(f"decision = '{APPLY}'"), *spec.event_key
    ).distinct()
    return events.join(applied_keys, spec.event_key, "left_semi")


def _batch_per_scope(
    batch: Batch, tables: Tables, events: DataFrame, spec: TableSpec
) -> DataFrame:
    if not isinstance(batch, str):
        return batch
    if not spec.scope:
        return BatchPlan((batch,)).frame(events.sparkSession)
    scope_sources = (tables.state, tables.receipts, events)
    scopes = union(*(project(rows, *spec.scope) for rows in scope_sources))
    return BatchPlan((batch,)).for_each(scopes.distinct())


class AppliedBatch(NamedTuple):
    """The updated tables after a batch, and the changes made to each."""

    tables: Tables
    added_decisions: DataFrame
    changed_rows: DataFrame
    receipt: DataFrame


def apply_batch(
    tables: Tables,
    events: DataFrame,
    batch: Batch,
    spec: TableSpec = CATALOG,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> AppliedBatch:
    """Apply one batch to the ledger, state and receipts. The batch may have been applied before.

    Existing decisions are preserved, and the ledger determines which events are merged. A rerun
    therefore merges the earlier APPLY events again, and the position check stops them from
    overwriting newer rows. The receipt is replaced and reflects the current state counts.

    Args:
        keep: Materialises reused intermediate results to truncate their lineage, for example
            ``Workspace.keep``.
    """
    batch_events = select_batch(events, batch, spec)
    existing_decisions = select_batch(tables.ledger, batch, spec)
    new_decisions = keep(
        decide_new_events(tables.state, existing_decisions, batch_events, spec)
    )
    # Scan the full ledger only if some events have no decision recorded under this batch.
    if not new_decisions.isEmpty():
        new_decisions = keep(
            new_decisions.join(tables.ledger, spec.event_key, "left_anti")
        )
    decisions = union(existing_decisions, new_decisions)
    merged = keep(
        merge_with_actions(
            tables.state, select_applied_events(decisions, events, spec), spec
        )
    )
    scopes = _batch_per_scope(batch, tables, events, spec)
    receipt = build_receipt(scopes, decisions, count_state(merged, spec), spec)
    updated_tables = Tables(
        state=merged.drop("action"),
        ledger=union(tables.ledger, new_decisions),
        receipts=upsert_receipts(tables.receipts, receipt, spec),
    )
    return AppliedBatch(
        updated_tables,
        new_decisions,
        merged.filter("action <> 'KEPT'").drop("action"),
        receipt,
    )
