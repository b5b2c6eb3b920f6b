"""Streaming steps that apply raw CDC events to a store initialized from a baseline.

Steps default to the catalog feed. For another table, pass its ``spec`` and a row validator as
``screen``. Rejected rows are written to ``quarantine`` in the same commit. Read the results with
``changefold.plans.stored.read_tables``, or with ``read_state`` if there is no ledger.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from changefold.frames import project
from changefold.functions.text import text_literal
from changefold.operators.dedup import deduplicate_deliveries
from changefold.operators.intake import rejected_deliveries, valid_deliveries
from changefold.operators.merge import as_state_rows, compact_events, newest_rows
from changefold.plans import stored
from changefold.session import run_concurrently
from changefold.sources.store import Draft
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG, BatchPlan, TableSpec
from changefold.streaming.closing import process_arrivals, sequence_key_sql
from changefold.streaming.runner import Step, trigger_number


class MicroBatchValidator(NamedTuple):
    """Splits a micro-batch into valid, typed deliveries of declared batches and raw rejected rows."""

    accept: Callable[[DataFrame, BatchPlan], DataFrame] = valid_deliveries
    reject: Callable[[DataFrame, BatchPlan], DataFrame] = rejected_deliveries

    def before(self, step: Step, plan: BatchPlan) -> Step:
        """Wrap ``step`` so that it receives valid deliveries and rejected rows are quarantined."""

        def validated_step(draft: Draft, raw_df: DataFrame) -> None:
            run_concurrently(
                draft.spark,
                lambda: step(draft, self.accept(raw_df, plan)),
                lambda: draft.append("quarantine", self.reject(raw_df, plan)),
            )

        return validated_step


def merge_changes(
    plan: BatchPlan,
    spec: TableSpec = CATALOG,
    screen: MicroBatchValidator = MicroBatchValidator(),
) -> Step:
    """Upsert changes into the state without a ledger. Results do not depend on trigger boundaries."""

    def step(draft: Draft, deliveries: DataFrame) -> None:
        deduped_df = deduplicate_deliveries(deliveries, spec).drop(
            "batch_id", "arrival_ord"
        )
        with Workspace(draft.spark) as workspace:
            events = workspace.keep(
                stored.filter_unseen_events(draft.base, deduped_df, spec)
            )
            state = newest_rows(
                stored.read_stored_positions(draft.base, events, spec), spec
            )
            updates_df = as_state_rows(compact_events(state, events, spec), spec)
            run_concurrently(
                draft.spark,
                lambda: stored.upsert_state(draft, updates_df, spec),
                lambda: stored.record_event_ids(draft, events, spec),
            )

    return screen.before(step, plan)


def apply_declared_batches(
    plan: BatchPlan,
    spec: TableSpec = CATALOG,
    screen: MicroBatchValidator = MicroBatchValidator(),
    by_arrival: bool = False,
) -> Step:
    """Maintain the events, state, ledger and receipts tables, applying each batch when it closes.

    A batch can span multiple triggers, and a trigger can contain multiple batches. Use
    ``changefold.streaming.closing.close_batches`` to apply the batches still open at the end.

    Args:
        by_arrival: Process each micro-batch strictly in arrival order. Otherwise rows are ordered
            by batch first, which suits sources that send their batches sequentially.
    """

    def step(draft: Draft, deliveries: DataFrame) -> None:
        sequence_key = sequence_key_sql(0 if by_arrival else "batch_ord", "arrival_ord")
        order_by = ["arrival_ord"] if by_arrival else ["batch_ord", "arrival_ord"]
        deduped_df = deduplicate_deliveries(
            plan.number(deliveries), spec, order_by
        ).drop("batch_ord")
        unseen_df = stored.filter_unseen_events(draft.base, deduped_df, spec)
        new_events = stored.write_events(draft, unseen_df, spec, len(plan))
        run_concurrently(
            draft.spark,
            lambda: stored.record_event_ids(draft, new_events, spec),
            lambda: process_arrivals(
                draft,
                project(plan.number(new_events), "*", turn=sequence_key),
                plan,
                spec,
            ),
        )

    return screen.before(step, plan)


def apply_each_trigger(
    plan: BatchPlan,
    spec: TableSpec = CATALOG,
    screen: MicroBatchValidator = MicroBatchValidator(),
) -> Step:
    """Apply each micro-batch immediately as its own batch, with IDs starting at ``T000000``.

    Does not wait for declared batches to complete. The ledger and receipts therefore depend on
    trigger boundaries, while the state is the same as with any other batching.
    """

    def step(draft: Draft, deliveries: DataFrame) -> None:
        batch_id = f"T{trigger_number(draft):06d}"
        deduped_df = deduplicate_deliveries(deliveries, spec).drop(
            "batch_id", "arrival_ord"
        )
        new_events = stored.filter_unseen_events(draft.base, deduped_df, spec)
        with Workspace(draft.spark) as workspace:
            events = workspace.keep(
                project(new_events, "*", batch_id=text_literal(batch_id))
            )
            run_concurrently(
                draft.spark,
                lambda: stored.apply_batch_events(
                    draft, events, BatchPlan((batch_id,)), spec
                ),
                lambda: stored.record_event_ids(draft, events, spec),
            )

    return screen.before(step, plan)
