"""Queries that validate and load the baseline and CDC log, and report duplicate deliveries."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changefold.operators import dedup, intake
from changefold.plans.delivery import deliver_feed, get_published_reports_dir
from changefold.plans.feed import Feed
from changefold.plans.gate import DeliveryRefused
from changefold.plans.run import write_load_receipt
from changefold.plans.stored import load_events, read_state, load_baseline
from changefold.queries.shared_sql import WITH_EVENTS, WITH_STATE
from changefold.sources.store import Store
from changefold.sources.tables import read_table
from changefold.sources.workspace import scratch_path


def delivery_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the inputs, attempt a delivery, and report whether it was ``published``.

    Any invalid row rejects the delivery. Row counts for each input are returned either way.
    """
    output_dir = output_dir or scratch_path(spark)
    try:
        checks = deliver_feed(Feed.read(spark, data_dir), output_dir)
    except DeliveryRefused as error:
        checks = error.checks
    published = get_published_reports_dir(spark, output_dir) is not None
    results = [{**check._asdict(), "published": published} for check in checks]
    return spark.createDataFrame(
        pa.Table.from_pylist(results).drop_columns("broken_rules")
    )


DELIVERY_GATE_SQL = f"""{WITH_STATE}, inputs AS (
    SELECT 'base_catalog' AS table_name, count(*) AS source_rows,
           count(*) - (SELECT count(*) FROM seed) AS invalid_rows
    FROM base_catalog
    UNION ALL
    SELECT 'cdc_events', count(*), count(*) FILTER (NOT is_valid) FROM checked_log
)
SELECT *, bool_and(source_rows > 0 AND invalid_rows = 0) OVER () AS published FROM inputs"""


def baseline_takeover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid baseline rows as the initial catalog state and quarantine invalid rows."""
    store = Store(spark, output_dir or scratch_path(spark))
    with store.draft() as draft:
        load_baseline(draft, read_table(spark, data_dir, "base_catalog"))
    return read_state(store.head())


BASELINE_TAKEOVER_SQL = f"{WITH_STATE} SELECT * FROM seed"


def raw_event_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each event's first valid delivery by batch and quarantine invalid rows.

    The load is idempotent: rerunning with the same ``output_dir`` inserts only new events.
    """
    feed = Feed.read(spark, data_dir)
    store = Store(spark, output_dir or scratch_path(spark))
    with store.draft() as draft:
        load_events(draft, feed.log, feed.plan)
    return store.head().table("events")


RAW_EVENT_LOAD_SQL = f"{WITH_EVENTS} SELECT * EXCLUDE (batch_no) FROM firsts"


def load_receipt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the load receipt: valid, unique and duplicate delivery counts, and duplicate IDs."""
    counts_df = dedup.delivery_counts(Feed.read(spark, data_dir).deliveries)
    return write_load_receipt(
        dedup.build_load_receipt(counts_df), output_dir or scratch_path(spark)
    )


LOAD_RECEIPT_SQL = f"""{WITH_EVENTS}
SELECT count(*) AS source_rows, count(DISTINCT event_id) AS inserted_unique_events,
       count(*) - count(DISTINCT event_id) AS duplicate_event_ids,
       (SELECT coalesce(string_agg(event_id, ';' ORDER BY event_id), '')
        FROM (SELECT event_id FROM deliveries GROUP BY event_id HAVING count(*) > 1)
       ) AS duplicate_identity
FROM deliveries"""


def baseline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete or malformed baseline rows by product and validation rule."""
    return intake.baseline_faults(read_table(spark, data_dir, "base_catalog"))


BASELINE_VIOLATIONS_SQL = f"""{WITH_STATE}
SELECT product_id, rule, count(*) AS bad_rows
FROM (
    SELECT coalesce(b.product_id, '') AS product_id, unnest([
        if(b.product_id IS NULL, 'PRODUCT_ID', NULL),
        if(b.product_id IS NOT NULL AND copies > 1, 'DUPLICATE_KEY', NULL),
        if(name IS NULL, 'NAME', NULL),
        if(price IS NULL, 'PRICE', NULL),
        if(base_lsn IS NULL, 'BASE_LSN', NULL)]) AS rule
    FROM typed_base b
) WHERE rule IS NOT NULL GROUP BY ALL"""


def event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule violation per delivery, so they can all be fixed upstream at once."""
    feed = Feed.read(spark, data_dir)
    return intake.delivery_violations(feed.log, feed.plan)


EVENT_VIOLATIONS_SQL = f"""{WITH_EVENTS}
SELECT * FROM (
    SELECT arrival_ord, unnest([
        if(event_id IS NULL, 'EVENT_ID', NULL),
        if(product_id IS NULL, 'PRODUCT_ID', NULL),
        if(batch_no IS NULL, 'BATCH', NULL),
        if(op IN ('I', 'U', 'D'), NULL, 'OP'),
        if(source_lsn IS NULL, 'SOURCE_LSN', NULL),
        if(event_seq IS NULL, 'EVENT_SEQ', NULL),
        if(op = 'D' AND (name IS NOT NULL OR has_price), 'DELETE_PAYLOAD', NULL),
        if(op IN ('I', 'U') AND (name IS NULL OR NOT has_price), 'UPSERT_PAYLOAD', NULL),
        if(has_price AND price IS NULL, 'PRICE', NULL)]) AS rule, event_id
    FROM typed_log
) WHERE rule IS NOT NULL"""


def undeclared_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List batch IDs missing from the plan, with their event counts and arrival range."""
    feed = Feed.read(spark, data_dir)
    return intake.undeclared_labels(feed.log, feed.plan)


UNDECLARED_BATCHES_SQL = f"""{WITH_EVENTS}
SELECT coalesce(batch_id, '') AS batch_id, count(*) AS deliveries,
       count(DISTINCT event_id) AS event_ids,
       min(arrival_ord) AS first_arrival, max(arrival_ord) AS last_arrival
FROM typed_log WHERE batch_no IS NULL GROUP BY ALL"""


def unrecovered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events with no valid delivery, which the source must resend."""
    feed = Feed.read(spark, data_dir)
    return intake.never_valid_events(feed.log, feed.plan)


UNRECOVERED_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT event_id, count(*) OVER copies AS deliveries, arrival_ord AS first_arrival, batch_id,
       product_id
FROM checked_log WHERE event_id IS NOT NULL
WINDOW copies AS (PARTITION BY event_id)
QUALIFY NOT bool_or(is_valid) OVER copies AND arrival_ord = min(arrival_ord) OVER copies"""


def redelivered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events delivered more than once, with their delivery and batch counts."""
    return dedup.summarize_redeliveries(Feed.read(spark, data_dir).deliveries)


REDELIVERED_IDS_SQL = f"""{WITH_EVENTS}
SELECT event_id, count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
       min(arrival_ord) AS first_arrival, max(arrival_ord) AS last_arrival,
       arg_min(batch_id, arrival_ord) AS kept_batch_id
FROM deliveries GROUP BY event_id HAVING count(*) > 1"""


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that differ from the retained event, a sign that the source reuses IDs."""
    feed = Feed.read(spark, data_dir)
    return dedup.find_conflicting_duplicates(feed.deliveries, log=feed.log)


CONFLICTING_REDELIVERIES_SQL = f"""{WITH_EVENTS}
SELECT d.arrival_ord, event_id, k.arrival_ord AS kept_arrival, concat_ws(';',
    if(d.product_id <> k.product_id, 'product_id', NULL),
    if(d.op <> k.op, 'op', NULL),
    if(d.source_lsn <> k.source_lsn, 'source_lsn', NULL),
    if(d.event_seq <> k.event_seq, 'event_seq', NULL),
    if(d.name IS DISTINCT FROM k.name, 'name', NULL),
    if(d.price IS DISTINCT FROM k.price, 'price', NULL)) AS differing_fields
FROM deliveries d JOIN firsts k USING (event_id) WHERE differing_fields <> ''"""
