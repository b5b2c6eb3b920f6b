"""Physical plan regression tests for shuffle counts, shuffle keys and pruning."""

import re

import pytest

from changefold.plans import stored
from changefold.plans.feed import Feed
from changefold.queries import diagnostics, history, loading, replay
from changefold.sources.store import Store
from changefold.streaming import apply
from tests.support import physical_plan


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffle_keys(*plans):
    """Return the first partitioning key of each hash shuffle, sorted by name."""
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", "".join(plans)))


# For jobs that read the baseline, one product_id shuffle comes from its duplicate key check.
@pytest.mark.parametrize(
    ("job", "by_event", "by_product"),
    [
        (loading.event_violations, 0, 0),
        (loading.redelivered_ids, 1, 0),
        (loading.conflicting_redeliveries, 1, 0),
        (diagnostics.batch_ranking, 1, 1),
        (replay.catalog_state, 1, 2),
        (history.state_version_diff, 1, 2),
        (history.product_history, 1, 2),
        (diagnostics.lost_event_reasons, 1, 2),
        (diagnostics.tombstone_report, 1, 3),
    ],
)
def test_number_of_shuffles(
    spark, small_data, no_broadcasts, written_plans, job, by_event, by_product
):
    expected = ["event_id"] * by_event + ["product_id"] * by_product
    last_plan = physical_plan(job(spark, small_data))
    assert shuffle_keys(*written_plans, last_plan) == expected


def test_payload_columns_are_pruned_when_only_positions_are_needed(spark, small_data):
    assert " AS name" in physical_plan(replay.catalog_state(spark, small_data))
    assert " AS name" not in physical_plan(replay.state_counts(spark, small_data))


def test_hot_product_key_is_salted(spark, medium_data, written_plans, narrow_lanes):
    replay.decision_ledger(spark, medium_data)
    assert re.search(r"hashpartitioning\(product_id#\d+, _lane#", written_plans[-1])


@pytest.mark.parametrize("partitions", [2, 200])
def test_micro_batches_and_reads_do_not_shuffle_stored_history(
    spark, small_data, tmp_path, no_broadcasts, written_plans, partitions
):
    feed = Feed.read(spark, small_data)
    store = Store(spark, str(tmp_path))
    stored.init_table(store, feed.seed, feed.events.filter("arrival_ord % 2 = 0"))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for _ in range(2):
            with store.draft() as draft:
                apply.merge_changes(feed.plan)(draft, feed.log)
        assert "Exchange" not in physical_plan(stored.read_state(store.head()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    # Spark disables a bucketed scan when it shuffles that scan's output.
    assert set(re.findall(r"Bucketed: (\w+)", "".join(written_plans))) == {"true"}


def test_batch_reads_only_its_own_ledger_partition(
    spark, small_data, tmp_path, written_plans
):
    feed = Feed.read(spark, small_data)
    store = stored.init_table(Store(spark, str(tmp_path)), feed.seed, feed.events)
    stored.apply_pending_batches(store, feed.plan[:-1])
    written_plans.clear()
    stored.apply_stored_batch(store, feed.plan, feed.plan.last)
    scans = re.findall(r"FileScan parquet \[\S*decision#.*", "\n".join(written_plans))
    assert scans and all(
        re.search(r"PartitionFilters: \[.*batch_id#\d+ = ", s) for s in scans
    )
