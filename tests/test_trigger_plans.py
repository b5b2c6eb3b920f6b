"""Tests that micro-batch plans do not shuffle or sort events just to group them by batch."""

from changefold.plans.stored import overwrite_state
from changefold.sources.store import Store
from changefold.streaming import apply, closing
from tests.support import bag, physical_plan
from tests.test_replay import sample_feed


def test_events_and_decisions_are_written_without_rebalancing(
    spark, tmp_path, written_plans
):
    feed = sample_feed(spark)
    store = Store(spark, str(tmp_path))
    with store.draft() as draft:
        overwrite_state(draft, feed.seed)
    with store.draft() as draft:
        apply.apply_declared_batches(feed.plan)(draft, feed.log)
    assert {"events", "event_ids", "ledger"} <= store.head().tables.keys()
    assert "REBALANCE" not in "".join(written_plans)


def test_batch_sequence_ranges_use_hash_aggregation(spark):
    sequence_key = closing.sequence_key_sql("id DIV 4", "-id")
    ranges_df = closing.get_batch_sequence_ranges(
        spark.range(8).selectExpr("id % 2 AS batch_ord", f"{sequence_key} AS turn")
    )
    assert "Sort" not in physical_plan(ranges_df).partition("Exchange")[2]
    assert bag(ranges_df.collect()) == bag(
        [(0, (0, -2), (1, -4)), (1, (0, -3), (1, -5))]
    )
