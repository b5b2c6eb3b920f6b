"""Row versions: comparable structs that represent a row at a given log position.

A version contains the position, an ``is_stored`` flag, ``is_deleted`` and the payload, using the
state table's field names. Spark compares structs field by field, so ``a > b`` means that ``a``
supersedes ``b``, and ``max`` returns the latest version. ``is_stored`` breaks position ties in
favour of the stored row, so only a strictly newer event replaces it.
"""

from collections.abc import Iterable

from changefold.spec import TableSpec

IS_DELETE = "op <=> 'D'"


def struct_of(columns: Iterable[str]) -> str:
    """Pack columns into a struct for null-safe comparison in column order."""
    fields = ", ".join(f"'f{index}', {column}" for index, column in enumerate(columns))
    return f"named_struct({fields})"


def _version_struct(spec: TableSpec, values: Iterable[str]) -> str:
    names = (*spec.state_position, "is_stored", "is_deleted", *spec.payload)
    fields = ", ".join(
        f"'{name}', {value}" for name, value in zip(names, values, strict=True)
    )
    return f"named_struct({fields})"


def state_version(spec: TableSpec) -> str:
    """Build the version struct for a state row."""
    return _version_struct(
        spec, (*spec.state_position, "true", "is_deleted", *spec.payload)
    )


def event_version(spec: TableSpec, is_stored: str = "false") -> str:
    """Build the version struct for an event. A delete becomes a tombstone with a null payload."""
    payload = (f"IF({IS_DELETE}, NULL, {column})" for column in spec.payload)
    return _version_struct(spec, (*spec.position, is_stored, IS_DELETE, *payload))


def position_of(version: str, spec: TableSpec) -> str:
    """Extract a version's log position, comparable with ``struct_of`` of any position columns."""
    return struct_of(f"{version}.{field}" for field in spec.state_position)


def event_id_of(version: str, spec: TableSpec) -> str:
    """Extract the ID of the event that produced a version."""
    return f"{version}.{spec.state_position[-1]}"


def state_fields(version: str, spec: TableSpec) -> list[str]:
    """Unpack a version into state table columns, which are all null if the version is null."""
    return [f"{version}.{field} AS {field}" for field in spec.state_values]
