"""Track file arrivals so that only input directories matching their manifest are processed.

Each micro-batch appends one row per affected directory to the ``status`` table. A file is counted
once even if it is redelivered, and is marked bad if any delivery fails validation.
"""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, first_per_key, project, sum_expressions, union
from changefold.operators.landing import FILE_KEY, file_digests
from changefold.sources.store import Draft, Version
from changefold.sources.workspace import Workspace

_FOLDER_KEY = ["handover_id"]
_COUNT_COLUMNS = ("announced_files", "landed_files", "missing_files", "bad_files")
_STATUS_SQL = """CASE
    WHEN bad_files > 0 THEN 'BLOCKED'
    WHEN missing_files > 0 THEN 'WAITING'
    ELSE 'READY'
END"""


def _aggregate_status(counts: DataFrame) -> DataFrame:
    return project(
        aggregate(counts, ["handover_id"], **sum_expressions(*_COUNT_COLUMNS)),
        "*",
        status=_STATUS_SQL,
    )


def _get_latest_status(rows: DataFrame) -> DataFrame:
    """Return the latest row per directory, relying on landed and bad counts never decreasing."""
    return first_per_key(rows, ["handover_id"], ["landed_files DESC", "bad_files DESC"])


def read_status(version: Version) -> DataFrame:
    """Return each directory's file counts and ``status``: WAITING, READY or BLOCKED (bad file)."""
    return _get_latest_status(version.table("status"))


def register_manifest(draft: Draft, manifest: DataFrame) -> None:
    """Store the manifest and initialize each listed directory as WAITING, with all files missing."""
    initial_counts = {
        "announced_files": "1",
        "landed_files": "0",
        "missing_files": "1",
        "bad_files": "0",
    }
    stored_df = draft.replace("manifest", manifest, bucket_by=FILE_KEY)
    draft.replace(
        "status",
        _aggregate_status(project(stored_df, *_FOLDER_KEY, **initial_counts)),
        bucket_by=_FOLDER_KEY,
    )


def _check_against_manifest(digests: DataFrame, version: Version) -> DataFrame:
    """Return one row per file with 0/1 flags ``announced`` (in the manifest) and ``bad``."""
    manifest_df = project(
        version.lookup("manifest", digests, FILE_KEY), "*", listed="true"
    )
    digest_bounds = aggregate(
        digests, FILE_KEY, low="min(actual_sha256)", high="max(actual_sha256)"
    )
    return project(
        digest_bounds.join(manifest_df, FILE_KEY, "left"),
        *FILE_KEY,
        announced="IF(listed, 1, 0)",
        bad="IF(listed IS NULL OR sha256 <> low OR sha256 <> high, 1, 0)",
    )


def track_landings(draft: Draft, files: DataFrame) -> None:
    """Record a micro-batch of files in ``landings`` and update the status of their directories.

    A file is bad if it is not in the manifest or its checksum does not match.
    """
    base = draft.base
    with Workspace(draft.spark) as workspace:
        digests = workspace.keep(file_digests(files))
        landings = draft.append(
            "landings", _check_against_manifest(digests, base), bucket_by=FILE_KEY
        )
    is_first_trigger = "landings" not in base.tables
    previous_landings = (
        landings.limit(0)
        if is_first_trigger
        else base.lookup("landings", landings, FILE_KEY)
    )
    count_deltas = project(
        landings.join(
            aggregate(previous_landings, FILE_KEY, was_bad="max(bad)"), FILE_KEY, "left"
        ),
        "handover_id",
        landed_files="int(was_bad IS NULL)",
        missing_files="IF(was_bad IS NULL, -announced, 0)",
        bad_files="IF(was_bad = 1, 0, bad)",
    )
    previous_status = _get_latest_status(base.lookup("status", landings, _FOLDER_KEY))
    draft.append(
        "status",
        _aggregate_status(union(previous_status, count_deltas)),
        bucket_by=_FOLDER_KEY,
        shrink=_get_latest_status,
    )
