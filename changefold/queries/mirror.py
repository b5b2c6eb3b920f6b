"""Queries that reconcile and repair a downstream service's mirror of the catalog."""

from pyspark.sql import DataFrame, SparkSession

from changefold.operators.merge import merge_with_actions
from changefold.operators.mirror import compare_mirror, build_sync_writes
from changefold.plans.feed import Feed
from changefold.queries.shared_sql import NEWEST_FIRST, STATE_COLUMNS, WITH_STATE
from changefold.sources.store import Store
from changefold.sources.tables import read_table, write_table
from changefold.sources.workspace import scratch_path


def mirror_catch_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CDC events into a new mirror version, keeping rows at an equal or later position."""
    mirror_df = read_table(spark, data_dir, "mirror_state")
    store = Store(spark, output_dir or scratch_path(spark))
    with store.draft() as draft:
        draft.replace(
            "mirror", merge_with_actions(mirror_df, Feed.read(spark, data_dir).events)
        )
    return store.head().table("mirror")


MIRROR_CATCH_UP_SQL = f"""{WITH_STATE}, candidates AS (
    SELECT *, true AS in_mirror FROM mirror_state
    UNION ALL
    SELECT {STATE_COLUMNS}, false FROM versions WHERE batch_no > 0
)
SELECT {STATE_COLUMNS},
       CASE WHEN in_mirror THEN 'KEPT'
            WHEN bool_or(in_mirror) OVER (PARTITION BY product_id) THEN 'UPDATED'
            ELSE 'INSERTED' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}, in_mirror DESC) = 1"""


def mirror_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the minimal change set that syncs the mirror's active rows with the active catalog."""
    mirror_df = read_table(spark, data_dir, "mirror_state")
    changes_df = build_sync_writes(Feed.read(spark, data_dir).state, mirror_df)
    return write_table(changes_df, output_dir or scratch_path(spark))


MIRROR_SYNC_SQL = f"""{WITH_STATE}
SELECT product_id,
       CASE WHEN m.product_id IS NULL THEN 'INSERT'
            WHEN s.product_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS action,
       s.name, s.price
FROM (FROM final_state WHERE NOT is_deleted) s
FULL JOIN (FROM mirror_state WHERE NOT is_deleted) m USING (product_id)
WHERE action <> 'UPDATE' OR s.name IS DISTINCT FROM m.name OR s.price IS DISTINCT FROM m.price"""


def mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mirror mismatch as missing, extra, behind, ahead or diverged."""
    mirror_df = read_table(spark, data_dir, "mirror_state")
    return compare_mirror(Feed.read(spark, data_dir).state, mirror_df)


MIRROR_DRIFT_SQL = f"""{WITH_STATE}
SELECT product_id,
       CASE WHEN m.product_id IS NULL THEN 'MISSING'
            WHEN s.product_id IS NULL THEN 'EXTRA'
            WHEN (m.last_lsn, m.last_seq, m.last_event_id)
                 < (s.last_lsn, s.last_seq, s.last_event_id) THEN 'BEHIND'
            WHEN (m.last_lsn, m.last_seq, m.last_event_id)
                 > (s.last_lsn, s.last_seq, s.last_event_id) THEN 'AHEAD'
            ELSE 'DIVERGED' END AS problem,
       s.last_event_id AS state_event_id, m.last_event_id AS mirror_event_id
FROM final_state s FULL JOIN mirror_state m USING (product_id) WHERE s IS DISTINCT FROM m"""
