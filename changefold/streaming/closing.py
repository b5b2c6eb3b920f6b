"""Batch closing for streaming feeds. Events are buffered in the store until their batch closes.

A batch closes when an event from a later batch arrives; its buffered events are then processed
together. A straggler (an event for a closed batch) is processed individually, in sequence order.
Results therefore depend on event order, not on trigger boundaries.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.operators.decide import decide_events
from changefold.operators.stragglers import decide_events_in_order
from changefold.plans.stored import (
    get_pending_batches,
    record_outcomes,
    read_stored_positions,
)
from changefold.session import run_concurrently
from changefold.sources.store import Draft, Store
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG, BatchPlan, TableSpec

# Orders events within a micro-batch: a leading sort value, then the arrival ordinal.
SequenceKey = tuple[int, int]
_SEQUENCE_KEY_TYPE = pa.struct({"lead": pa.int32(), "arrival": pa.int64()})


def sequence_key_sql(lead: str | int, arrival: str | int) -> str:
    return f"named_struct('lead', int({lead}), 'arrival', bigint({arrival}))"


def get_batch_sequence_ranges(events: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` sequence key of each batch.

    Spark sorts all rows to compute the minimum of a struct, so pre-aggregate on numeric columns.
    """
    keys_df = project(events, "batch_ord", "turn.*")
    bounds_df = aggregate(
        keys_df, ["batch_ord", "lead"], low="min(arrival)", high="max(arrival)"
    )
    first_sql = f"min({sequence_key_sql('lead', 'low')})"
    last_sql = f"max({sequence_key_sql('lead', 'high')})"
    return aggregate(
        bounds_df.coalesce(1), ["batch_ord"], first=first_sql, last=last_sql
    )


def process_arrivals(
    draft: Draft, new_events: DataFrame, plan: BatchPlan, spec: TableSpec = CATALOG
) -> None:
    """Process the batches closed by ``new_events``, along with any stragglers.

    ``new_events`` must have ``batch_ord`` and ``turn`` (sequence key) columns and already be in the
    draft's ``events`` table. One row per referenced batch is collected to the driver.
    """
    ranges, pending = run_concurrently(
        draft.spark,
        get_batch_sequence_ranges(new_events).collect,
        lambda: get_pending_batches(draft.base, plan),
    )
    first_keys = {plan.ids[row.batch_ord - 1]: tuple(row.first) for row in ranges}
    last_keys = {plan.ids[row.batch_ord - 1]: tuple(row.last) for row in ranges}
    close_keys = _get_batch_close_keys(pending.ids, first_keys)
    reopened = BatchPlan(tuple(last_keys.keys() - set(pending.ids)))
    final_keys = {
        batch: max(key, last_keys.get(batch, key)) for batch, key in close_keys.items()
    }
    final_keys |= {batch: last_keys[batch] for batch in reopened.ids}
    if final_keys != close_keys:
        _process_with_stragglers(
            draft, new_events, close_keys, reopened, final_keys, spec
        )
    elif close_keys:
        _close_without_stragglers(draft, BatchPlan(tuple(close_keys)), spec)


def close_batches(store: Store, plan: BatchPlan, spec: TableSpec = CATALOG) -> None:
    """Close all open batches in ``plan``. The stream must be stopped.

    Pass a prefix of the plan to close only the batches that the source has declared complete.
    """
    if pending := get_pending_batches(store.head(), plan):
        with store.draft() as draft:
            _close_without_stragglers(draft, pending, spec)


def _get_batch_close_keys(
    pending: Sequence[str], first_keys: dict[str, SequenceKey]
) -> dict[str, SequenceKey]:
    """Map each closing batch, in plan order, to the earliest sequence key of any later batch."""
    close_keys, earliest_key = {}, None
    for batch in reversed(pending):
        if earliest_key:
            close_keys[batch] = earliest_key
        earliest_key = min(
            filter(None, (earliest_key, first_keys.get(batch))), default=None
        )
    return dict(reversed(close_keys.items()))


def _close_without_stragglers(
    draft: Draft, batches: BatchPlan, spec: TableSpec
) -> None:
    """Close batches that have no interleaved stragglers."""
    version = draft.preview()
    events = version.find("events")
    if events is None:
        positions = dict(zip(spec.position, spec.state_position, strict=True))
        empty_df = version.table("state").limit(0)
        events = project(
            empty_df, *spec.key, *spec.payload, **positions, op="''", batch_id="''"
        )
    ready_events = batches.number(events.filter(batches.declares))
    decisions = decide_events(
        read_stored_positions(version, ready_events, spec), ready_events, spec
    )
    record_outcomes(draft, decisions, batches, spec, is_straggler="false")


def _process_with_stragglers(
    draft: Draft,
    new_events: DataFrame,
    close_keys: dict[str, SequenceKey],
    reopened: BatchPlan,
    final_keys: dict[str, SequenceKey],
    spec: TableSpec,
) -> None:
    """Process closing batches and stragglers in sequence order.

    Each batch's receipt counts the state immediately after its sequence key in ``final_keys``.
    """
    affected = BatchPlan(tuple(sorted(final_keys, key=final_keys.get)))
    key_array = pa.array(
        [close_keys.get(batch) for batch in affected.ids], _SEQUENCE_KEY_TYPE
    )
    close_keys_df = draft.spark.createDataFrame(
        pa.table({"batch_id": affected.ids, "closes": key_array})
    )
    stored_events = draft.base.find("events")
    stored_events = new_events.limit(0) if stored_events is None else stored_events
    buffered_events = stored_events.filter(BatchPlan(tuple(close_keys)).declares)
    ready_events = project(
        affected.number(
            union(new_events, buffered_events).join(
                close_keys_df.hint("broadcast"), "batch_id"
            )
        ),
        "* EXCEPT (turn, closes)",
        is_straggler="closes IS NULL OR (turn > closes) IS TRUE",
        moment="greatest(turn, closes)",
    )
    final_keys_sql = ", ".join(
        sequence_key_sql(*final_keys[batch]) for batch in affected.ids
    )
    receipt_ord_sql = (
        f"size(filter(array({final_keys_sql}), turn -> turn < moment)) + 1"
    )
    with Workspace(draft.spark) as workspace:
        state = read_stored_positions(draft.base, ready_events, spec)
        prior_events = stored_events.filter(reopened.declares)
        decisions = decide_events_in_order(
            state, ready_events, prior_events, spec, workspace.keep
        )
        record_outcomes(
            draft,
            decisions,
            affected,
            spec,
            receipt_ord_sql,
            is_straggler="is_straggler",
        )
