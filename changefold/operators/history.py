"""Views derived from the change log: version history, applied changes and what-if comparisons."""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project
from changefold.functions.versions import (
    event_id_of,
    event_version,
    state_fields,
    state_version,
    struct_of,
)
from changefold.operators.decide import decide_winners
from changefold.operators.merge import all_versions
from changefold.operators.windows import next_value, add_window_columns, row_number
from changefold.spec import APPLY, CATALOG, TableSpec


def version_history(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return every version of each key in source order, including late and superseded events.

    ``valid_from`` and ``valid_to`` hold the leading position field of this version and the next.
    """
    leading_col = spec.state_position[0]
    event_id_col = spec.state_position[-1]
    numbered = add_window_columns(
        all_versions(state, events, spec),
        keys=spec.row_key,
        order=[*spec.state_position, "is_stored"],
        identity=[*spec.scope, event_id_col],
        version_no=row_number(),
        valid_to=next_value(leading_col),
    )
    return project(
        numbered,
        *spec.row_key,
        "version_no",
        f"{event_id_col} AS {spec.event_id}",
        f"{leading_col} AS valid_from",
        "valid_to",
        *spec.payload,
        "is_deleted",
        is_current="valid_to IS NULL",
    )


def applied_changes(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return one row per applied event, with its change kind and ``old_`` and ``new_`` payload.

    ``change_kind`` depends on the prior state rather than just the op: INSERT, UPDATE, REVIVE for
    an upsert over a tombstone, DELETE for a live row, or TOMBSTONE for a delete with no live row.
    """
    return project(
        decide_winners(state, events, spec).filter(f"decision = '{APPLY}'"),
        *spec.batch_key,
        *spec.key,
        f"{event_id_of('version', spec)} AS {spec.event_id}",
        change_kind="""CASE
            WHEN version.is_deleted THEN IF(NOT prior.is_deleted, 'DELETE', 'TOMBSTONE')
            WHEN prior IS NULL THEN 'INSERT'
            WHEN prior.is_deleted THEN 'REVIVE'
            ELSE 'UPDATE'
        END""",
        **{f"old_{column}": f"prior.{column}" for column in spec.payload},
        **{f"new_{column}": f"version.{column}" for column in spec.payload},
    )


def diverging_states(
    state: DataFrame,
    events: DataFrame,
    first_filter: str,
    second_filter: str,
    spec: TableSpec = CATALOG,
) -> DataFrame:
    """Return the keys whose final state differs between two event subsets, given as SQL filters.

    ``first`` and ``second`` hold the key's final version under each filter, or null if the key
    does not exist. Both states are computed in a single aggregation.
    """
    version = event_version(spec)
    latest_versions = aggregate(
        events,
        spec.row_key,
        first=f"max({version}) FILTER (WHERE {first_filter})",
        second=f"max({version}) FILTER (WHERE {second_filter})",
    )
    final_versions = project(
        latest_versions.join(
            project(state, *spec.row_key, prior=state_version(spec)),
            spec.row_key,
            "left",
        ),
        *spec.row_key,
        first="greatest(prior, first)",
        second="greatest(prior, second)",
    )
    first, second = (
        struct_of(f"{side}.{field}" for field in spec.state_values)
        for side in ("first", "second")
    )
    return final_versions.filter(f"{first} <> {second}")


def state_changes(
    state: DataFrame, events: DataFrame, recent_filter: str, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return BEFORE and AFTER images of the rows changed by events matching ``recent_filter``."""
    images = project(
        diverging_states(state, events, f"NOT ({recent_filter})", "true", spec),
        *spec.row_key,
        "stack(2, 'BEFORE', first, 'AFTER', second) AS (side, version)",
    )
    non_null_images = images.filter("version IS NOT NULL")
    return project(
        non_null_images, "side", *spec.row_key, *state_fields("version", spec)
    )


def build_rollback_changes(
    state: DataFrame, events: DataFrame, rollback_filter: str, spec: TableSpec = CATALOG
) -> DataFrame:
    """Build the state changes that roll back only the events matching ``rollback_filter``.

    Returns one row per key whose final version came from such an event (``removed_event_id``),
    with its recomputed state values, all null if no version remains. Previously stale events may
    now take effect.
    """
    return project(
        diverging_states(state, events, "true", f"NOT ({rollback_filter})", spec),
        *spec.row_key,
        *state_fields("second", spec),
        removed_event_id=event_id_of("first", spec),
    )


def correction_impact(
    state: DataFrame, deliveries: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return the keys whose final state would change if deduplication kept the last delivery.

    ``kept`` is the final version using each event's first delivery, ``corrected`` using its last.
    """
    delivery_struct = (
        f"struct({', '.join((*spec.key, 'op', *spec.position[:-1], *spec.payload))})"
    )
    first_and_last = aggregate(
        deliveries,
        spec.event_key,
        first=f"min_by({delivery_struct}, arrival_ord)",
        last=f"max_by({delivery_struct}, arrival_ord)",
    )
    unpivoted = project(
        first_and_last,
        *spec.event_key,
        "stack(2, first, true, first = last, IF(first = last, NULL, last), false, true)"
        " AS (copy, is_first, is_last)",
    ).filter("copy IS NOT NULL")
    events = project(unpivoted, *spec.event_key, "copy.*", "is_first", "is_last")
    diverging = diverging_states(state, events, "is_first", "is_last", spec)
    return project(diverging, *spec.row_key, kept="first", corrected="second")
