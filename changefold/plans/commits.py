"""Commit history of a stored table: row counts and column totals after each commit."""

import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, sum_expressions, union
from changefold.plans.stored import get_last_applied_batch
from changefold.sources.store import Store
from changefold.spec import CATALOG, TableSpec

_BATCH_COMMIT_SCHEMA = pa.schema({"commit_no": pa.int32(), "batch_id": pa.string()})


def _read_added_rows(
    store: Store, table_name: str, folders: list[str | None]
) -> DataFrame:
    """Read the rows that each commit added to a table in a single scan, with their ``commit_no``."""
    reader = store.spark.read.schema(store.head().table(table_name).schema)
    df = reader.parquet(*filter(None, folders), recursiveFileLookup=True)
    commit_no_sql = f"regexp_extract(_metadata.file_path, '.*/v([0-9]+)-[0-9a-f]+/{table_name}-0/', 1)"
    return project(df, "*", commit_no=f"int({commit_no_sql})")


def commit_history(
    store: Store, spec: TableSpec = CATALOG, **sum_columns: str
) -> DataFrame:
    """Return ``state_rows``, ``deleted_rows`` and ``ledger_rows`` per commit that applied a batch.

    ``sum_columns`` maps extra output names to payload columns to sum over active rows. Past
    snapshots are not rebuilt: rows are never removed, so each commit's additions are read once
    and accumulated.
    """
    added_folders = {"state": [], "ledger": []}
    batch_commits = []
    for version in map(store.version, range(1, store.head().number + 1)):
        for name, folders in added_folders.items():
            folders.append(version.added_folder(name))
        if version.added_folder("receipts"):
            batch_commits.append(
                {
                    "commit_no": version.number,
                    "batch_id": get_last_applied_batch(version),
                }
            )

    metrics = {
        "state_rows": "1",
        "deleted_rows": "int(is_deleted)",
        **{name: f"coalesce({column}, 0)" for name, column in sum_columns.items()},
    }
    key_window = f"(PARTITION BY {', '.join(spec.row_key)} ORDER BY commit_no)"
    delta_exprs = {
        name: f"{sql} - lag({sql}, 1, 0) OVER {key_window}"
        for name, sql in metrics.items()
    }
    deltas_df = union(
        project(
            _read_added_rows(store, "state", added_folders["state"]),
            "commit_no",
            **delta_exprs,
        ),
        project(
            _read_added_rows(store, "ledger", added_folders["ledger"]),
            "commit_no",
            ledger_rows="1",
        ),
        store.spark.createDataFrame(
            pa.Table.from_pylist(batch_commits, _BATCH_COMMIT_SCHEMA)
        ),
    )
    sum_exprs = sum_expressions(*metrics, "ledger_rows")
    per_commit_df = aggregate(
        deltas_df, ["commit_no"], batch_id="max(batch_id)", **sum_exprs
    )
    running_totals = {
        name: f"sum({name}) OVER (ORDER BY commit_no)" for name in sum_exprs
    }
    return project(per_commit_df, "commit_no", "batch_id", **running_totals).filter(
        "batch_id IS NOT NULL"
    )
