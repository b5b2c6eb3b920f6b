"""Replay diagnostics: unapplied events, writes blocked by tombstones and ties broken by event id."""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project
from changefold.functions.versions import event_id_of, struct_of
from changefold.operators.decide import decide_events, decide_winners
from changefold.operators.merge import all_versions
from changefold.spec import APPLY, CATALOG, OPS, STALE, SUPERSEDED, TableSpec


def explain_unapplied_events(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return each unapplied event with the version that took precedence over it.

    That version is the batch's winner for a superseded event and the prior state for a stale one.
    ``deciding_field`` is the first position field in which they differ, or ``equal``, and ``gap``
    is that version's leading position field minus the event's.
    """
    unapplied = decide_events(state, events, spec).filter(f"decision <> '{APPLY}'")
    when_clauses = " ".join(
        f"WHEN rival.{field} <> version.{field} THEN '{column}'"
        for column, field in zip(spec.position, spec.state_position, strict=True)
    )
    leading_field = spec.state_position[0]
    return project(
        project(unapplied, "*", rival=f"IF(decision = '{STALE}', prior, winner)"),
        *spec.event_key,
        *spec.key,
        "decision",
        beaten_by=event_id_of("rival", spec),
        deciding_field=f"CASE {when_clauses} ELSE 'equal' END",
        gap=f"rival.{leading_field} - version.{leading_field}",
    )


def tombstone_activity(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Count deletes, blocked writes and reinserts for each key with an applied delete."""
    write_over_tombstone = "prior.is_deleted AND NOT version.is_deleted"
    per_key = aggregate(
        decide_winners(state, events, spec.without_payload()),
        spec.row_key,
        applied_deletes=f"count_if(version.is_deleted AND decision = '{APPLY}')",
        blocked_writes=f"count_if({write_over_tombstone} AND decision = '{STALE}')",
        revivals=f"count_if({write_over_tombstone} AND decision = '{APPLY}')",
        is_deleted=f"max_by(version.is_deleted, batch_ord) FILTER (WHERE decision = '{APPLY}')",
    )
    return per_key.filter("applied_deletes > 0")


def decisions_by_op(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Count events by batch, op, decision and ``prior_state`` (ABSENT, LIVE or TOMBSTONE)."""
    prior_state_expr = (
        "IF(prior IS NULL, 'ABSENT', IF(prior.is_deleted, 'TOMBSTONE', 'LIVE'))"
    )
    winners = decide_winners(
        state,
        events,
        spec.without_payload(),
        op=f"max_by(op, {struct_of(spec.position)})",
        **{f"_all_{op}": f"count_if(op = '{op}')" for op in OPS},
    )
    superseded_args = ", ".join(
        f"'{op}', '{SUPERSEDED}', _all_{op} - int(op = '{op}')" for op in OPS
    )
    partial_counts = project(
        winners,
        *spec.batch_key,
        f"stack({len(OPS) + 1}, op, decision, 1L, {superseded_args}) AS (op, decision, size)",
        prior_state=prior_state_expr,
    )
    group_keys = [*spec.batch_key, "op", "prior_state", "decision"]
    return aggregate(
        partial_counts.filter("size > 0"), group_keys, event_count="sum(size)"
    )


def decisions_by_key(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return each key's ``event_count``, split into ``applied``, ``stale`` and ``superseded``."""
    return aggregate(
        decide_winners(state, events, spec.without_payload()),
        spec.row_key,
        event_count="sum(superseded + 1)",
        applied=f"count_if(decision = '{APPLY}')",
        stale=f"count_if(decision = '{STALE}')",
        superseded="sum(superseded)",
    )


def tied_positions(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return groups of a key's versions whose positions differ only in the event id tiebreaker."""
    position_prefix = dict(
        zip(spec.position[:-1], spec.state_position[:-1], strict=True)
    )
    value_struct = struct_of([*spec.payload, "is_deleted"])
    groups = aggregate(
        project(all_versions(state, events, spec), "*", **position_prefix),
        [*spec.row_key, *position_prefix],
        members="count(*)",
        top_event_id=f"max({spec.state_position[-1]})",
        has_baseline="bool_or(is_stored)",
        values_differ=f"min({value_struct}) <> max({value_struct})",
    )
    return groups.filter("members > 1")
