"""Deduplication keeps the same events when a Bloom filter limits shuffling to likely duplicates."""

import pytest

from changefold.operators import key_filter
from changefold.operators.dedup import deduplicate_with_counts, delivery_counts
from changefold.sources.workspace import keep
from tests.support import bag, frame


@pytest.mark.parametrize(("capacity", "most_shuffled"), [(1, 1100), (1000, 230)])
def test_keeps_first_delivery_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, capacity, most_shuffled
):
    monkeypatch.setattr(key_filter, "BROADCAST_CAPACITY", capacity)
    rows = [(i, f"E{i % 1000}", f"copy {i // 1000}") for i in range(1100)]
    deliveries = frame(
        spark, rows[::-1], "arrival_ord BIGINT, event_id STRING, name STRING"
    )
    duplicate_ids = delivery_counts(deliveries).filter("deliveries > 1")
    bloom_filter = key_filter.BloomFilter.broadcast(duplicate_ids, ["event_id"], keep)
    expected = [(f"E{i}", "copy 0", 2 if i < 100 else 1) for i in range(1000)]
    assert bag(deduplicate_with_counts(deliveries, repeated=bloom_filter)) == bag(
        expected
    )
    assert (
        200
        <= bloom_filter.screen(deliveries).filter("maybe_seen").count()
        <= most_shuffled
    )
