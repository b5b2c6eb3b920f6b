"""Operational reports on the feed: rankings, unapplied events, ties, lateness, price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.frames import project
from changefold.operators import diagnostics, retention
from changefold.operators.decide import rank_in_batch
from changefold.operators.history import applied_changes
from changefold.operators.lateness import lateness_by_batch
from changefold.operators.outliers import flag_outliers, price_changes
from changefold.plans.feed import Feed
from changefold.queries.shared_sql import (
    LAST_BATCH,
    WITH_DECISIONS,
    WITH_EVENTS,
    WITH_WATERMARKS,
    WITH_STATE,
)
from changefold.sources.workspace import keep
from changefold.spec import CATALOG


def batch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events per batch and product, newest first, and add the winning event ID to each row."""
    ranked = rank_in_batch(Feed.read(spark, data_dir).kept_events("batch_id"))
    return project(
        ranked,
        "event_id",
        "batch_id",
        "product_id",
        "batch_rank",
        "group_size",
        "winner_event_id",
    )


BATCH_RANKING_SQL = f"""{WITH_EVENTS}
SELECT event_id, batch_id, product_id, row_number() OVER newest_first AS batch_rank,
       count(*) OVER (PARTITION BY batch_id, product_id) AS group_size,
       first(event_id) OVER newest_first AS winner_event_id
FROM firsts
WINDOW newest_first AS (
    PARTITION BY batch_id, product_id ORDER BY (source_lsn, event_seq, event_id) DESC)"""


def lost_event_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning event, deciding field and LSN gap for each superseded or stale event."""
    feed = Feed.read(spark, data_dir)
    events = feed.kept_events("batch_id", "batch_ord", "op")
    return diagnostics.explain_unapplied_events(feed.seed, events).withColumnRenamed(
        "gap", "lsn_gap"
    )


LOST_EVENT_REASONS_SQL = f"""{WITH_DECISIONS}, losses AS (
    SELECT d.*, w.source_lsn AS rival_lsn, w.event_seq AS rival_seq, w.event_id AS beaten_by
    FROM decided d JOIN firsts w ON w.event_id = d.winner_event_id
    WHERE decision = 'SUPERSEDED_IN_BATCH'
    UNION ALL
    SELECT *, decided_against_lsn, decided_against_seq, decided_against_event_id
    FROM decided WHERE decision = 'STALE'
)
SELECT event_id, product_id, decision, beaten_by,
       CASE WHEN rival_lsn <> source_lsn THEN 'source_lsn'
            WHEN rival_seq <> event_seq THEN 'event_seq'
            WHEN beaten_by <> event_id THEN 'event_id'
            ELSE 'equal' END AS deciding_field,
       rival_lsn - source_lsn AS lsn_gap
FROM losses"""


def tombstone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reinserts and late writes blocked by tombstones for every product ever deleted."""
    feed = Feed.read(spark, data_dir)
    return diagnostics.tombstone_activity(feed.seed, feed.events)


TOMBSTONE_REPORT_SQL = f"""{WITH_DECISIONS}
SELECT product_id, count(*) FILTER (op = 'D' AND decision = 'APPLY') AS applied_deletes,
       count(*) FILTER (op <> 'D' AND was_deleted AND decision = 'STALE') AS blocked_writes,
       count(*) FILTER (op <> 'D' AND was_deleted AND decision = 'APPLY') AS revivals, is_deleted
FROM decided JOIN final_state USING (product_id)
GROUP BY product_id, is_deleted HAVING applied_deletes > 0"""


def tombstone_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked writes by tombstone age, to help set the tombstone retention period."""
    feed = Feed.read(spark, data_dir)
    return retention.blocked_write_ages(feed.seed, feed.events)


TOMBSTONE_AGES_SQL = f"""{WITH_DECISIONS}
SELECT (w.batch_no - d.batch_no)::INTEGER AS age, count(*) AS cases
FROM decided w JOIN firsts d ON d.event_id = w.decided_against_event_id
WHERE decision = 'STALE' AND was_deleted AND w.op <> 'D' GROUP BY age"""


def redelivery_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries by their delay in batches, to help size the deduplication window."""
    feed = Feed.read(spark, data_dir)
    return retention.redelivery_ages(feed.plan.number(feed.deliveries))


REDELIVERY_AGES_SQL = f"""{WITH_EVENTS}
SELECT greatest(d.batch_no - k.batch_no, 0)::INTEGER AS age, count(*) AS cases
FROM deliveries d JOIN firsts k USING (event_id) WHERE d.arrival_ord > k.arrival_ord GROUP BY age"""


def op_state_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions by batch, op and prior state to reveal ops inconsistent with that state."""
    feed = Feed.read(spark, data_dir)
    return diagnostics.decisions_by_op(feed.seed, feed.events)


OP_STATE_MATRIX_SQL = f"""{WITH_DECISIONS}
SELECT batch_id, op,
       CASE was_deleted WHEN true THEN 'TOMBSTONE' WHEN false THEN 'LIVE' ELSE 'ABSENT' END
           AS prior_state,
       decision, count(*) AS event_count
FROM decided GROUP BY ALL"""


def position_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to a product ordered only by the event ID tiebreaker; flag differing values."""
    feed = Feed.read(spark, data_dir)
    return diagnostics.tied_positions(feed.seed, feed.events)


POSITION_TIES_SQL = f"""{WITH_STATE}
SELECT product_id, last_lsn AS source_lsn, last_seq AS event_seq, count(*) AS members,
       max(last_event_id) AS top_event_id, min(batch_no) = 0 AS has_baseline,
       count(DISTINCT (name, price, is_deleted)) > 1 AS values_differ
FROM versions GROUP BY ALL HAVING members > 1"""


def batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateness metrics for each batch: LSN range, late event count and maximum lag."""
    feed = Feed.read(spark, data_dir)
    events = feed.kept_events("batch_id", "arrival_ord")
    lateness = lateness_by_batch(events, feed.plan.frame(spark))
    return lateness.withColumnsRenamed(
        {"min_position": "min_lsn", "max_position": "max_lsn"}
    )


BATCH_LATENESS_SQL = f"""{WITH_WATERMARKS}
SELECT batch_id, count(event_id) AS event_count, count(lsn_lag) AS late_events,
       min(source_lsn) AS min_lsn, max(source_lsn) AS max_lsn, max(lsn_lag) AS max_lag
FROM batches LEFT JOIN marked USING (batch_id) GROUP BY batch_id"""


def hot_products(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` products by event count, with applied, stale and superseded counts."""
    feed = Feed.read(spark, data_dir)
    decision_counts = diagnostics.decisions_by_key(feed.seed, feed.events)
    return project(
        decision_counts.orderBy(F.desc("event_count"), "product_id").limit(top),
        "product_id",
        "row_number() OVER (ORDER BY event_count DESC, product_id) AS place",
        "* EXCEPT (product_id)",
    )


HOT_PRODUCTS_SQL = f"""{WITH_DECISIONS}
SELECT product_id, (row_number() OVER (ORDER BY count(*) DESC, product_id))::INTEGER AS place,
       count(*) AS event_count, count(*) FILTER (decision = 'APPLY') AS applied,
       count(*) FILTER (decision = 'STALE') AS stale,
       count(*) FILTER (decision = 'SUPERSEDED_IN_BATCH') AS superseded
FROM decided GROUP BY product_id QUALIFY place <= 100"""


def price_jump_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price changes in the last batch that are outliers relative to earlier batches."""
    feed = Feed.read(spark, data_dir)
    changes = applied_changes(feed.seed, feed.events, CATALOG.with_payload("price"))
    price_updates = keep(price_changes(changes))
    in_last_batch = feed.plan[-1:].declares
    history = price_updates.filter(f"NOT {in_last_batch}")
    candidates = price_updates.filter(in_last_batch)
    return flag_outliers(history, candidates, "log_ratio").drop("batch_id", "log_ratio")


PRICE_JUMP_SCREEN_SQL = f"""{WITH_DECISIONS}, moves AS (
    SELECT event_id, product_id, old_price, price AS new_price,
           ln(price::DOUBLE / old_price::DOUBLE) AS x, batch_no = {LAST_BATCH} AS is_last
    FROM decided WHERE decision = 'APPLY' AND old_price > 0 AND price > 0
), distances AS (
    SELECT *, abs(x - (SELECT median(x) FROM moves WHERE NOT is_last)) AS distance FROM moves
), scored AS (
    SELECT *, 0.6745 * distance
        / nullif((SELECT median(distance) FROM distances WHERE NOT is_last), 0) AS score
    FROM distances
)
SELECT event_id, product_id, old_price, new_price, score
FROM scored WHERE is_last AND score > 3.5"""
