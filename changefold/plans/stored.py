"""Incrementally maintain a table in a ``Store``, with one commit per step.

``events`` and ``ledger`` are partitioned by batch, so each batch reads only its own partition.
``state`` and ``event_ids`` are bucketed by key, so lookups shuffle only the batch. Each batch
appends only the state rows it changed, and ``read_state`` selects the latest row per key. Written
rows are validated against their table's constraints before each commit.

Functions that take a draft only stage writes; the caller is responsible for committing.
"""

from functools import partial

from pyspark.sql import DataFrame

from changefold.frames import project, union
from changefold.functions.versions import event_version, state_fields
from changefold.operators import constraints
from changefold.operators.decide import as_ledger, decide_events
from changefold.operators.dedup import deduplicate_deliveries
from changefold.operators.intake import (
    rejected_baseline,
    rejected_deliveries,
    seed_state,
    select_valid_baseline,
    valid_deliveries,
)
from changefold.operators.merge import as_state_rows, compact_events, newest_rows
from changefold.operators.receipts import (
    TALLY_COLUMNS,
    add_receipts,
    count_state_delta,
    build_receipt,
    count_state,
    build_running_receipts,
    upsert_receipts,
)
from changefold.operators.replay import (
    select_applied_events,
    decide_new_events,
    select_batch,
)
from changefold.plans.feed import Feed
from changefold.session import run_concurrently
from changefold.sources.store import Draft, Store, Version
from changefold.sources.workspace import Workspace
from changefold.spec import APPLY, CATALOG, STATE_COUNTS, BatchPlan, Tables, TableSpec

_STATE_DELTA_COLUMNS = ("rows_added", "tombstones_added")


def read_state(version: Version, spec: TableSpec = CATALOG) -> DataFrame:
    """Read the state as of ``version``, with one row per key, including tombstones."""
    state = version.table("state")
    return newest_rows(state, spec) if version.notes.get("state_has_history") else state


def read_tables(version: Version, spec: TableSpec = CATALOG) -> Tables:
    """Read the state, ledger and receipts as of a version with at least one applied batch."""
    ledger = project(version.table("ledger"), *spec.ledger_columns)
    return Tables(read_state(version, spec), ledger, version.table("receipts"))


def get_last_applied_batch(version: Version) -> str | None:
    """Return the ID of the last applied batch, whose receipt holds the current state counts."""
    return version.notes.get("last_batch")


def state_counts(version: Version, spec: TableSpec = CATALOG) -> DataFrame:
    """Return the state counts as of ``version``, scanning the state only if no receipt has them."""
    if (batch_id := get_last_applied_batch(version)) is None:
        return count_state(read_state(version, spec), spec)
    return project(select_batch(version.table("receipts"), batch_id), *STATE_COUNTS)


def get_pending_batches(version: Version, plan: BatchPlan) -> BatchPlan:
    """Return the batches in ``plan`` after the last one that has a receipt."""
    receipts = version.find("receipts")
    if receipts is None:
        return plan
    applied_ids = {row.batch_id for row in receipts.select("batch_id").collect()}
    ordinals = (
        ordinal
        for ordinal, batch_id in enumerate(plan.ids, 1)
        if batch_id in applied_ids
    )
    return plan[max(ordinals, default=0) :]


def read_stored_positions(
    version: Version, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Look up current and historical state rows for the keys in ``events``, without payload."""
    return version.lookup("state", events, spec.row_key).drop(*spec.payload)


def filter_unseen_events(
    version: Version, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Filter deduplicated ``events`` to those whose IDs are not yet in the store."""
    return version.unseen("event_ids", events, spec.event_key)


def record_event_ids(
    draft: Draft, events: DataFrame, spec: TableSpec = CATALOG
) -> None:
    """Record the IDs of new events so that later redeliveries are dropped."""
    draft.append(
        "event_ids", project(events, *spec.event_key), bucket_by=spec.event_key
    )


def write_events(
    draft: Draft,
    events: DataFrame,
    spec: TableSpec = CATALOG,
    batches: int | None = None,
) -> DataFrame:
    """Append new events spanning at most ``batches`` batches, and return the written rows."""
    rows = events.drop("batch_ord")
    written = draft.append("events", rows, partition_by="batch_id", partitions=batches)
    draft.forbid(constraints.event_violations(written, spec))
    return written


def add_events(
    draft: Draft,
    events: DataFrame,
    spec: TableSpec = CATALOG,
    batches: int | None = None,
) -> DataFrame:
    """Append events with ``write_events`` and record their IDs for deduplication."""
    written = write_events(draft, events, spec, batches)
    record_event_ids(draft, written, spec)
    return written


def add_decisions(
    draft: Draft,
    decisions: DataFrame,
    spec: TableSpec = CATALOG,
    batches: int | None = None,
) -> None:
    """Append decisions for events not yet in the ledger, spanning at most ``batches`` batches."""
    written = draft.append(
        "ledger", decisions, partition_by="batch_id", partitions=batches
    )
    draft.forbid(constraints.ledger_violations(written, spec))


def overwrite_receipts(
    draft: Draft, receipts: DataFrame, spec: TableSpec = CATALOG
) -> None:
    draft.forbid(
        constraints.receipt_violations(draft.replace("receipts", receipts), spec)
    )


def overwrite_state(draft: Draft, state: DataFrame, spec: TableSpec = CATALOG) -> None:
    """Overwrite the stored state with ``state``, which must have one row per key."""
    written = draft.replace("state", state, bucket_by=spec.row_key)
    draft.forbid(constraints.state_violations(written, spec))
    draft.notes.update(state_has_history=False, last_batch=None)


def upsert_state(
    draft: Draft, updates: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Upsert state rows and return them. Each must be strictly newer than its key's stored rows."""
    deduplicate = partial(newest_rows, spec=spec)
    written = draft.append("state", updates, bucket_by=spec.row_key, shrink=deduplicate)
    draft.forbid(constraints.state_violations(written, spec))
    draft.notes.update(state_has_history=True, last_batch=None)
    return written


def compact_state(store: Store, spec: TableSpec = CATALOG) -> None:
    """Compact the state to one row per key without waiting for automatic compaction."""
    with store.draft() as draft:
        draft.replace("state", read_state(draft.base, spec), bucket_by=spec.row_key)
        draft.notes["state_has_history"] = False


def load_baseline(draft: Draft, baseline: DataFrame) -> None:
    """Write a raw baseline's valid rows to ``state`` and invalid rows to ``rejected_baseline``."""
    run_concurrently(
        draft.spark,
        lambda: overwrite_state(draft, seed_state(select_valid_baseline(baseline))),
        lambda: draft.replace("rejected_baseline", rejected_baseline(baseline)),
    )


def load_events(draft: Draft, log: DataFrame, plan: BatchPlan) -> None:
    """Append a raw log's new events to ``events`` and its invalid rows to ``rejected_events``.

    Events are partitioned by batch. Stored events are never overwritten, so reloading a log or its
    redeliveries is idempotent. An invalid row is skipped only if an identical row is already stored.
    """
    events = filter_unseen_events(
        draft.base, deduplicate_deliveries(valid_deliveries(log, plan))
    )
    rejects = rejected_deliveries(log, plan)
    if "rejected_events" in draft.base.tables:
        existing_rejects = draft.base.lookup(
            "rejected_events", rejects, ["arrival_ord"]
        )
        rejects = rejects.exceptAll(existing_rejects.select(*rejects.columns))
    run_concurrently(
        draft.spark,
        lambda: add_events(draft, events),
        lambda: draft.append("rejected_events", rejects, bucket_by=["arrival_ord"]),
    )


def _begin_initial_draft(store: Store) -> Draft:
    draft = store.draft()
    if draft.base.tables:
        raise ValueError(f"{store.root} already holds tables")
    return draft


def init_catalog(store: Store, feed: Feed) -> Store:
    """Load a raw feed into an empty store in one commit, quarantining invalid rows."""
    with _begin_initial_draft(store) as draft:
        run_concurrently(
            store.spark,
            lambda: load_baseline(draft, feed.baseline),
            lambda: load_events(draft, feed.log, feed.plan),
        )
    return store


def init_table(
    store: Store, state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> Store:
    """Load any table's initial state and deduplicated events into an empty store in one commit."""
    with _begin_initial_draft(store) as draft:
        run_concurrently(
            store.spark,
            lambda: overwrite_state(draft, state, spec),
            lambda: add_events(draft, events, spec),
        )
    return store


def apply_batch_events(
    draft: Draft, events: DataFrame, batches: BatchPlan, spec: TableSpec = CATALOG
) -> None:
    """Apply ``batches`` in order. ``events`` holds their events that have no decision yet."""
    state = read_stored_positions(draft.base, events, spec)
    record_outcomes(
        draft, decide_events(state, batches.number(events), spec), batches, spec
    )


def record_outcomes(
    draft: Draft,
    decided_events: DataFrame,
    batches: BatchPlan,
    spec: TableSpec = CATALOG,
    counted_at: str = "batch_ord",
    **extra_columns: str,
) -> None:
    """Write the decisions, changed state rows and receipts for the decided events of ``batches``.

    State counts are updated incrementally from the last receipt. If a batch already has a receipt,
    the counts for the new events are added to it.

    Args:
        counted_at: SQL expression for the ordinal of the first batch whose receipt counts an
            event's state row.
        extra_columns: Additional ledger columns, as SQL expressions keyed by column name.
    """
    initial_counts, receipts = state_counts(draft.base, spec), draft.base.find(
        "receipts"
    )
    is_applied = f"decision = '{APPLY}'"
    state_exprs = state_fields(f"IF({is_applied}, {event_version(spec)}, NULL)", spec)
    exprs = {
        **extra_columns,
        "counted_at": f"IF({is_applied}, {counted_at}, batch_ord)",
    }
    columns = (
        *TALLY_COLUMNS,
        *state_exprs,
        *(f"{sql} AS {name}" for name, sql in exprs.items()),
    )
    with Workspace(draft.spark) as workspace:
        outcomes = workspace.keep(as_ledger(decided_events, spec, *columns))
        deltas = union(
            project(outcomes, *spec.scope, "batch_ord", "decision", "superseded"),
            project(
                outcomes, *spec.scope, *_STATE_DELTA_COLUMNS, batch_ord="counted_at"
            ),
        )
        new_receipts = build_running_receipts(
            batches.frame(draft.spark), initial_counts, deltas, spec
        )
        receipts = (
            new_receipts
            if receipts is None
            else add_receipts(receipts, new_receipts, spec)
        )
        updates = project(
            outcomes.filter(is_applied), *spec.row_key, *spec.state_values
        )
        decisions = project(outcomes, *spec.ledger_columns, *extra_columns)
        run_concurrently(
            draft.spark,
            lambda: add_decisions(draft, decisions, spec, len(batches)),
            lambda: upsert_state(draft, newest_rows(updates, spec), spec),
            lambda: overwrite_receipts(draft, receipts, spec),
        )
    draft.notes["last_batch"] = batches.last


def stage_batches(draft: Draft, batches: BatchPlan, spec: TableSpec = CATALOG) -> None:
    """Call ``apply_batch_events`` with the stored events of the next ``batches``."""
    apply_batch_events(
        draft, draft.base.table("events").filter(batches.declares), batches, spec
    )


def apply_pending_batches(
    store: Store, plan: BatchPlan, spec: TableSpec = CATALOG
) -> None:
    """Apply the stored events of all pending batches in one pass and one commit."""
    if pending := get_pending_batches(store.head(), plan):
        with store.draft() as draft:
            stage_batches(draft, pending, spec)


def replay_pending(store: Store, plan: BatchPlan, spec: TableSpec = CATALOG) -> None:
    """Apply the stored events of each pending batch, with one commit per batch.

    Progress is read entirely from storage, so calling this again resumes an interrupted replay.
    """
    for batch_id in get_pending_batches(store.head(), plan).ids:
        with store.draft() as draft:
            stage_batches(draft, BatchPlan((batch_id,)), spec)


def apply_stored_batch(
    store: Store, plan: BatchPlan, batch_id: str, spec: TableSpec = CATALOG
) -> Version:
    """Atomically apply or reapply one declared batch of stored events.

    Equivalent to ``changefold.operators.replay.apply_batch`` for stored tables: existing decisions
    are preserved, only strictly newer APPLY events are merged, and the receipt holds the post-merge
    state counts. All earlier batches must already have been applied.
    """
    if batch_id not in plan.ids:
        raise ValueError(f"batch {batch_id!r} is not declared")
    pending = get_pending_batches(store.head(), plan).ids
    if batch_id in pending[1:]:
        raise ValueError(f"batch {pending[0]!r} must be applied before {batch_id!r}")
    with Workspace(store.spark) as workspace, store.draft() as draft:
        base = draft.base
        events = select_batch(base.table("events"), batch_id)
        state = workspace.keep(
            newest_rows(read_stored_positions(base, events, spec), spec)
        )
        ledger = base.find("ledger")
        receipts = base.find("receipts")

        existing_decisions = None if ledger is None else select_batch(ledger, batch_id)
        add_decisions(
            draft, decide_new_events(state, existing_decisions, events, spec), spec
        )
        decisions = select_batch(draft.preview().table("ledger"), batch_id)

        newer_events = compact_events(
            state, select_applied_events(decisions, events, spec), spec
        )
        changed_rows = upsert_state(draft, as_state_rows(newer_events, spec), spec)

        counts = union(
            state_counts(base, spec), count_state_delta(state, changed_rows, spec)
        )
        receipt = build_receipt(
            BatchPlan((batch_id,)).frame(store.spark), decisions, counts, spec
        )
        overwrite_receipts(
            draft,
            receipt if receipts is None else upsert_receipts(receipts, receipt, spec),
            spec,
        )
        draft.notes["last_batch"] = batch_id
    return draft.preview()
