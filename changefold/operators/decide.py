"""Select each key's winning event per batch and decide whether it is newer than the state.

A key's state before a batch is its maximum version across the initial state and all earlier
batches, because unapplied events never exceed it. A single window over ``batch_ord`` can therefore
decide any number of batches, with no loop and no intermediate states.

``decide_winners`` and ``decide_events`` both return *outcomes*, rows with these columns:

* ``version``: the row version the event would write (see ``changefold.functions.versions``);
* ``prior``: the key's version before the batch, or null if it had none;
* ``decision``: APPLY, STALE or SUPERSEDED_IN_BATCH;
* ``superseded``: the number of superseded events the row accounts for;
* ``rows_added``, ``tombstones_added``: the event's deltas to the state counts.

Events must have a 1-based ``batch_ord``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.functions.versions import event_id_of, event_version, state_version
from changefold.operators.skew import LANE, HotKeys
from changefold.operators.windows import (
    group_max,
    group_size,
    add_window_columns,
    row_number,
)
from changefold.spec import APPLY, CATALOG, STALE, SUPERSEDED, TableSpec

_IS_NEWER = "(prior IS NULL OR version > prior)"


def _batch_window(frame_end: str, partition_columns: Sequence[str]) -> str:
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"(PARTITION BY {', '.join(partition_columns)} ORDER BY batch_ord {frame})"


def _with_decision(df: DataFrame, has_lost: str) -> DataFrame:
    """Add the decision and state count deltas to rows with ``version`` and ``prior``."""
    decision_expr = (
        f"IF({has_lost}, '{SUPERSEDED}', IF({_IS_NEWER}, '{APPLY}', '{STALE}'))"
    )
    tombstone_delta = "int(version.is_deleted) - int(prior.is_deleted <=> true)"
    return project(
        project(df, "*", decision=decision_expr),
        "*",
        rows_added=f"int(decision = '{APPLY}' AND prior IS NULL)",
        tombstones_added=f"IF(decision = '{APPLY}', {tombstone_delta}, 0)",
    )


def decide_winners(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG, **extra_aggs: str
) -> DataFrame:
    """Return the key, batch and outcome of each key's winning event in each batch.

    Superseded events are counted and dropped before the shuffle, so a key's window has one row per
    batch. ``extra_aggs`` defines additional aggregates over a key's events in a batch.
    """
    winners = aggregate(
        events,
        [*spec.row_key, "batch_ord", "batch_id"],
        version=f"max({event_version(spec)})",
        superseded="count(*) - 1",
        **extra_aggs,
    )
    preceding_max = f"max(version) OVER {_batch_window('1 PRECEDING', spec.row_key)}"
    initial_versions = project(state, *spec.row_key, _opening=state_version(spec))
    with_prior = project(
        project(winners, "*", _earlier=preceding_max).join(
            initial_versions, spec.row_key, "left"
        ),
        "* EXCEPT (_opening, _earlier)",
        prior="greatest(_opening, _earlier)",
    )
    return _with_decision(with_prior, has_lost="false")


def _competing_versions(
    state: DataFrame, events: DataFrame, hot_keys: HotKeys, spec: TableSpec
) -> DataFrame:
    """Return the versions needed in every salt bucket of a key, as events without a ``batch_id``.

    These are the key's state, as batch 0, and for a hot key its winner in each batch.
    """
    position_mapping = dict(zip(spec.position, spec.state_position, strict=True))
    initial_versions = project(
        state,
        *spec.row_key,
        **position_mapping,
        op="IF(is_deleted, 'D', 'U')",
        batch_ord="0",
    )
    if not hot_keys:
        return initial_versions
    group_keys = [*spec.row_key, "batch_ord"]
    latest_expr = f"max(struct({', '.join(spec.position)}, op))"
    winners = aggregate(hot_keys.only(events), group_keys, winner=latest_expr)
    return union(initial_versions, project(winners, *group_keys, "winner.*"))


def decide_events(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return every event with its outcome and its batch's ``winner``. Versions omit the payload.

    Hot keys are salted. The key's state and its winner in each batch are replicated to every salt
    bucket, so each bucket's events can be decided independently.
    If the state has multiple rows for a key, the latest is used.
    """
    hot_keys = HotKeys.find(events, spec.row_key, identity=spec.event_key)
    salted_key = [*spec.row_key, LANE]
    salted = union(
        hot_keys.scatter(events),
        hot_keys.replicate(_competing_versions(state, events, hot_keys, spec)),
    )
    # Run the window's shuffle and sort before adding the version structs, to keep rows narrow.
    ordered = salted.repartition(*salted_key).sortWithinPartitions(
        *salted_key, "batch_ord"
    )
    version_expr = event_version(spec.without_payload(), is_stored="batch_ord = 0")
    latest_batch_expr = f"max(struct(batch_ord, version)) OVER {_batch_window('CURRENT ROW', salted_key)}"
    windowed = project(
        project(ordered, "*", version=version_expr),
        f"* EXCEPT ({LANE})",
        winner=f"({latest_batch_expr}).version",
        prior=f"max(version) OVER {_batch_window('1 PRECEDING', salted_key)}",
    )
    return derive_event_outcomes(windowed.filter("batch_id IS NOT NULL"), spec)


def derive_event_outcomes(events: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Compute outcomes for events that already have ``version``, ``winner`` and ``prior``."""
    is_superseded = f"{spec.event_id} <> {event_id_of('winner', spec)}"
    return project(
        _with_decision(events, is_superseded),
        "*",
        superseded=f"bigint({is_superseded})",
    )


def as_ledger(
    outcomes: DataFrame, spec: TableSpec = CATALOG, *extra_columns: str
) -> DataFrame:
    """Convert ``decide_events`` outcomes to ledger rows, appending any ``extra_columns``."""
    prior_fields = zip(spec.prior_position, spec.state_position, strict=True)
    return project(
        outcomes,
        *spec.event_key,
        "batch_id",
        *spec.key,
        "decision",
        f"{event_id_of('winner', spec)} AS winner_event_id",
        *(f"prior.{field} AS {column}" for column, field in prior_fields),
        *extra_columns,
    )


def build_ledger(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Build one ledger row per event, with its decision, batch winner and prior position."""
    return as_ledger(decide_events(state, events, spec), spec)


def rank_in_batch(events: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Add ``batch_rank`` (1 is latest), ``group_size`` and ``winner_event_id`` by key and batch."""
    windowed = add_window_columns(
        events,
        keys=[*spec.row_key, "batch_id"],
        order=spec.position,
        identity=spec.event_key,
        _from_oldest=row_number(),
        group_size=group_size(),
        winner=group_max(f"struct({', '.join(spec.position)})"),
    )
    return project(
        windowed,
        *events.columns,
        batch_rank="group_size - _from_oldest + 1",
        group_size="group_size",
        winner_event_id=f"winner.{spec.event_id}",
    )
