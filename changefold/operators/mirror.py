"""Reconciliation of a downstream mirror with the source state."""

from pyspark.sql import DataFrame

from changefold.frames import project
from changefold.functions.versions import event_id_of, position_of, state_version
from changefold.operators.merge import live_rows
from changefold.spec import CATALOG, TableSpec


def _find_mismatched_keys(
    state: DataFrame, mirror: DataFrame, value_expr: str, spec: TableSpec
) -> DataFrame:
    """Return keys whose state (``truth``) and mirror (``copy``) values differ, null if absent."""
    state_values = project(state, *spec.row_key, truth=value_expr)
    mirror_values = project(mirror, *spec.row_key, copy=value_expr)
    return state_values.join(mirror_values, spec.row_key, "full").filter(
        "NOT (truth <=> copy)"
    )


def compare_mirror(
    state: DataFrame, mirror: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return each key on which the mirror differs from the state, including tombstones.

    ``problem`` is MISSING (only in the state), EXTRA (only in the mirror), BEHIND or AHEAD by
    position, or DIVERGED for different values at the same position, which lag cannot explain.
    """
    state_position = position_of("truth", spec)
    mirror_position = position_of("copy", spec)
    return project(
        _find_mismatched_keys(state, mirror, state_version(spec), spec),
        *spec.row_key,
        problem=f"""CASE
            WHEN copy IS NULL THEN 'MISSING'
            WHEN truth IS NULL THEN 'EXTRA'
            WHEN {mirror_position} < {state_position} THEN 'BEHIND'
            WHEN {mirror_position} > {state_position} THEN 'AHEAD'
            ELSE 'DIVERGED'
        END""",
        state_event_id=event_id_of("truth", spec),
        mirror_event_id=event_id_of("copy", spec),
    )


def build_sync_writes(
    state: DataFrame, mirror: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Build the minimal INSERT, UPDATE and DELETE writes that sync the mirror's live rows."""
    payload = f"struct({', '.join(spec.payload)})"
    return project(
        _find_mismatched_keys(live_rows(state), live_rows(mirror), payload, spec),
        *spec.row_key,
        action="IF(copy IS NULL, 'INSERT', IF(truth IS NULL, 'DELETE', 'UPDATE'))",
        **{column: f"truth.{column}" for column in spec.payload},
    )
