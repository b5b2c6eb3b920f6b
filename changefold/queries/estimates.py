"""Estimates for sizing a replay, and a Bloom filter that avoids most exact duplicate lookups."""

from pyspark.sql import DataFrame, SparkSession

from changefold.frames import aggregate, project, sum_expressions, union
from changefold.functions.text import is_present
from changefold.operators.dedup import delivery_counts
from changefold.operators.key_filter import BloomFilter
from changefold.operators.lateness import lag_percentiles
from changefold.operators.sketches import estimate_distinct_counts, find_frequent_values
from changefold.plans.feed import Feed
from changefold.plans.known_keys import load_filter, save_filter
from changefold.sources.store import Store
from changefold.sources.tables import read_table
from changefold.sources.workspace import keep, scratch_path
from changefold.spec import BatchPlan


def approx_batch_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and products per batch and overall (``batch_id = ''``)."""
    feed = Feed.read(spark, data_dir)
    distinct_columns = {"approx_events": "event_id", "approx_products": "product_id"}
    estimates = estimate_distinct_counts(
        feed.deliveries, "batch_id", **distinct_columns
    )
    batch_rows = union(
        project(
            estimates,
            *distinct_columns,
            batch_id="coalesce(batch_id, '')",
            deliveries="row_count",
        ),
        feed.plan.frame(spark),
        BatchPlan(("",)).frame(spark),
    )
    return aggregate(
        batch_rows, ["batch_id"], **sum_expressions("deliveries", *distinct_columns)
    )


def approx_hot_products(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which products make up at least ``share`` of the raw log, to detect skew early."""
    deliveries = read_table(spark, data_dir, "cdc_events").filter(
        is_present("product_id")
    )
    hot_keys = find_frequent_values(deliveries, "product_id", share)
    return hot_keys.toDF("product_id", "approx_deliveries", "total_deliveries")


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 LSN lag of late events in each batch."""
    events = Feed.read(spark, data_dir).kept_events("batch_id", "arrival_ord")
    return lag_percentiles(events, (50, 90, 99)).withColumnRenamed("lag", "lsn_lag")


def redelivery_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of event IDs from earlier batches and check the latest batch against it.

    An ID with ``maybe_seen`` false is guaranteed to be new, so only the rest need an exact lookup.
    The filter is sized for the whole log, which leaves capacity to add the latest batch.
    """
    feed = Feed.read(spark, data_dir)
    event_ids = keep(
        project(feed.plan.number(feed.deliveries), "event_id", "batch_ord")
    )
    approx_event_count, latest_batch_ord = aggregate(
        event_ids,
        [],
        size="hll_sketch_estimate(hll_sketch_agg(event_id))",
        newest="coalesce(max(batch_ord), 0)",
    ).first()
    store = Store(spark, output_dir or scratch_path(spark))
    seen_ids = event_ids.filter(f"batch_ord < {latest_batch_ord}")
    save_filter(
        store, BloomFilter.build(seen_ids, ["event_id"], capacity=approx_event_count)
    )
    incoming_counts = delivery_counts(
        event_ids.filter(f"batch_ord = {latest_batch_ord}")
    )
    return load_filter(store).screen(incoming_counts)
