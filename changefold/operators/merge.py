"""Conditional upsert: merge events into a keyed state without overwriting newer rows.

Every event carries a full row image, and only a strictly newer position replaces a row. The state
after any set of events is therefore each key's latest version, regardless of batching.
"""

from pyspark.sql import DataFrame

from changefold.frames import first_per_key, project, union
from changefold.functions.versions import (
    event_version,
    state_fields,
    state_version,
    struct_of,
)
from changefold.spec import CATALOG, TableSpec


def newest_events(events: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Return the latest event for each key, by position."""
    return first_per_key(
        events, spec.row_key, [f"{column} DESC" for column in spec.position]
    )


def newest_rows(rows: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Return the latest state row for each key, by position."""
    return first_per_key(
        rows, spec.row_key, [f"{column} DESC" for column in spec.state_position]
    )


def as_state_rows(events: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Convert each event to a state row: a tombstone for a delete, otherwise a live row."""
    versions = project(events, *spec.row_key, version=event_version(spec))
    return project(versions, *spec.row_key, *state_fields("version", spec))


def empty_state(events: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Return an empty state with a schema derived from ``events``, for a table with no baseline."""
    return as_state_rows(events.filter("false"), spec)


def live_rows(state: DataFrame) -> DataFrame:
    """Filter tombstones out of the state."""
    return state.filter("NOT is_deleted")


def all_versions(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Union the existing state (``is_stored`` true) with the events converted to state rows."""
    return union(
        project(as_state_rows(events, spec), "*", is_stored="false"),
        project(state, *spec.row_key, *spec.state_values, is_stored="true"),
    )


def merge_with_actions(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Upsert ``events`` into the state, adding an ``action`` per row: INSERTED, UPDATED or KEPT.

    No row is removed. Deleting an unknown key inserts a tombstone, which then blocks older writes.
    """
    stored = project(state, *spec.row_key, prior=state_version(spec))
    incoming = project(
        newest_events(events, spec), *spec.row_key, winner=event_version(spec)
    )
    merged = project(
        stored.join(incoming, spec.row_key, "full"),
        *spec.row_key,
        version="greatest(prior, winner)",
        action="""CASE WHEN prior IS NULL THEN 'INSERTED'
                       WHEN winner > prior THEN 'UPDATED' ELSE 'KEPT' END""",
    )
    return project(merged, *spec.row_key, *state_fields("version", spec), "action")


def merge_state(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Upsert ``events`` into the state and return the new state."""
    return merge_with_actions(state, events, spec).drop("action")


def compact_events(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Compact ``events`` to one per changed key, preserving their net effect on ``state``."""
    stored = project(state, *spec.row_key, prior=struct_of(spec.state_position))
    latest_events = newest_events(events, spec).join(stored, spec.row_key, "left")
    newer_than_state = latest_events.filter(
        f"prior IS NULL OR {struct_of(spec.position)} > prior"
    )
    return project(newer_than_state, *events.columns)
