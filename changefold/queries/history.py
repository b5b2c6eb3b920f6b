"""Catalog history queries: time travel, version history, change feed and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project
from changefold.functions.text import text_literal
from changefold.operators import history
from changefold.operators.merge import compact_events, merge_state
from changefold.plans.feed import Feed
from changefold.queries.shared_sql import (
    LAST_BATCH,
    NEWEST_FIRST,
    WITH_DECISIONS,
    WITH_STATE,
    latest_state_sql,
    versions_sql,
)
from changefold.sources.tables import write_table
from changefold.sources.workspace import scratch_path


def catalog_as_of_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Return the full state snapshot after a batch, defaulting to the plan's middle batch."""
    feed = Feed.read(spark, data_dir)
    batch_count = (
        (len(feed.plan) + 1) // 2
        if batch_id is None
        else feed.plan.ids.index(batch_id) + 1
    )
    return merge_state(feed.seed, feed.events.filter(feed.plan[:batch_count].declares))


CATALOG_AS_OF_BATCH_SQL = WITH_STATE + latest_state_sql(
    f"batch_no <= ceil({LAST_BATCH} / 2)"
)


def catalog_at_lsn(
    spark: SparkSession, data_dir: str, lsn: int = 3_000_000_000
) -> DataFrame:
    """Return the catalog state as of a source LSN, including late-arriving events."""
    feed = Feed.read(spark, data_dir)
    return merge_state(
        feed.seed.filter(f"last_lsn <= {lsn:d}"),
        feed.events.filter(f"source_lsn <= {lsn:d}"),
    )


CATALOG_AT_LSN_SQL = WITH_STATE + latest_state_sql("last_lsn <= 3000000000")


def state_version_diff(
    spark: SparkSession, data_dir: str, recent_batches: int = 3
) -> DataFrame:
    """Return BEFORE and AFTER images of the state rows changed by the most recent batches."""
    feed = Feed.read(spark, data_dir)
    recent_plan = feed.plan[max(len(feed.plan) - recent_batches, 0) :]
    return history.state_changes(feed.seed, feed.events, recent_plan.declares)


STATE_VERSION_DIFF_SQL = f"""{WITH_STATE}, earlier AS (
    {latest_state_sql(f"batch_no <= greatest({LAST_BATCH} - 3, 0)")}
)
SELECT 'BEFORE' AS side, * FROM (FROM earlier EXCEPT FROM final_state)
UNION ALL
SELECT 'AFTER', * FROM (FROM final_state EXCEPT FROM earlier)"""


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's versions in source order with LSN validity ranges (SCD Type 2)."""
    feed = Feed.read(spark, data_dir)
    versions = history.version_history(
        feed.seed, feed.kept_events("op", "name", "price")
    )
    return versions.withColumnsRenamed({"valid_from": "from_lsn", "valid_to": "to_lsn"})


PRODUCT_HISTORY_SQL = f"""{WITH_STATE}
SELECT product_id, row_number() OVER oldest_first AS version_no, last_event_id AS event_id,
       last_lsn AS from_lsn, lead(last_lsn) OVER oldest_first AS to_lsn, name, price, is_deleted,
       lead(last_lsn) OVER oldest_first IS NULL AS is_current
FROM versions
WINDOW oldest_first AS (
    PARTITION BY product_id ORDER BY last_lsn, last_seq, last_event_id, batch_no DESC)"""


def change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applied changes with their before and after values, partitioned by batch."""
    feed = Feed.read(spark, data_dir)
    changes = history.applied_changes(feed.seed, feed.events)
    return write_table(
        changes, output_dir or scratch_path(spark), partition_by="batch_id"
    )


CHANGE_FEED_SQL = f"""{WITH_DECISIONS}
SELECT batch_id, product_id, event_id,
       CASE WHEN op = 'D' AND NOT was_deleted THEN 'DELETE'
            WHEN op = 'D' THEN 'TOMBSTONE'
            WHEN was_deleted THEN 'REVIVE'
            WHEN NOT was_deleted THEN 'UPDATE'
            ELSE 'INSERT' END AS change_kind,
       old_name, old_price, name AS new_name, price AS new_price
FROM decided WHERE decision = 'APPLY'"""


def log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the minimal event log, including deletes, that rebuilds the state from the baseline."""
    feed = Feed.read(spark, data_dir)
    compacted = compact_events(feed.seed, feed.events.drop("batch_ord"))
    return write_table(compacted, output_dir or scratch_path(spark))


LOG_COMPACTION_SQL = f"""{WITH_STATE}
SELECT * EXCLUDE (batch_no) FROM firsts WHERE event_id IN (
    SELECT last_event_id FROM versions
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1
        AND batch_no > 0)"""


def batch_backout(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Return the changes needed to roll back one batch while preserving all later batches.

    Defaults to the batch with the most events, choosing the earliest on a tie.
    """
    feed = Feed.read(spark, data_dir)
    events = feed.events
    if batch_id is None:
        events = feed.kept_events("batch_id", "batch_ord", "op", "name", "price")
        batch_sizes = aggregate(events, ["batch_id", "batch_ord"], size="count(*)")
        batch_id = (
            aggregate(batch_sizes, [], id="max_by(batch_id, (size, -batch_ord))")
            .first()
            .id
        )
    batch_literal = text_literal(batch_id or "")
    rollback_changes = history.build_rollback_changes(
        feed.seed, events, f"batch_id = {batch_literal}"
    )
    removed_id_column = "removed_event_id"
    return project(
        rollback_changes,
        f"* EXCEPT ({removed_id_column})",
        f"{batch_literal} AS batch_id",
        removed_id_column,
    )


BATCH_BACKOUT_SQL = f"""{WITH_STATE}, largest AS (
    SELECT batch_no FROM firsts GROUP BY batch_no ORDER BY count(*) DESC, batch_no LIMIT 1
), remaining AS ({latest_state_sql("batch_no NOT IN (FROM largest)")}
), affected AS (
    SELECT product_id, batch_id, batch_no, last_event_id AS removed_event_id FROM versions
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1
)
SELECT product_id, remaining.* EXCLUDE (product_id), batch_id, removed_event_id
FROM affected LEFT JOIN remaining USING (product_id) WHERE batch_no IN (FROM largest)"""


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose final state would differ if redeliveries were treated as corrections."""
    feed = Feed.read(spark, data_dir)
    fields = {
        "event_id": "last_event_id",
        "lsn": "last_lsn",
        "name": "name",
        "price": "price",
    }
    columns = {
        f"{side}_{name}": f"{side}.{field}"
        for side in ("kept", "corrected")
        for name, field in fields.items()
    }
    return project(
        history.correction_impact(feed.seed, feed.deliveries), "product_id", **columns
    )


REDELIVERY_IMPACT_SQL = f"""{WITH_STATE}, lasts AS (
    SELECT * FROM deliveries QUALIFY arrival_ord = max(arrival_ord) OVER (PARTITION BY event_id)
), corrections AS ({versions_sql("lasts")}
), corrected AS ({latest_state_sql("true", "corrections")}
)
SELECT product_id, k.last_event_id AS kept_event_id, k.last_lsn AS kept_lsn, k.name AS kept_name,
       k.price AS kept_price, c.last_event_id AS corrected_event_id, c.last_lsn AS corrected_lsn,
       c.name AS corrected_name, c.price AS corrected_price
FROM final_state k FULL JOIN corrected c USING (product_id) WHERE k IS DISTINCT FROM c"""
