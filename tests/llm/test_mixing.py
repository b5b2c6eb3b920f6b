from collections import Counter, defaultdict

import pytest

from changefold.llm.mixing import (
    build_mixed_texts,
    plan_mix,
    schedule_blocks,
    count_sampled_tokens,
)
from tests.llm.corpus import generate_text, create_df_with_conflicting_columns
from tests.support import bag, frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = {"a": 50_000, "b": 20_001, "c": 3, "d": 0}
    rows = [("a", 50_000, 0), ("b", 20_001, 50_000), ("c", 3, 70_001), ("d", 0, 70_004)]
    sources_df = frame(
        spark, rows, "origin STRING, blocks BIGINT, blocks_before BIGINT"
    )
    scheduled_counts = Counter()
    for i, (slot, source, block_no) in enumerate(
        sorted(
            bag(
                schedule_blocks(sources_df).select("slot", "origin", "block_no")
            ).elements()
        )
    ):
        assert (slot, block_no) == (i, scheduled_counts[source])
        scheduled_counts[source] += 1
        assert (
            abs(scheduled_counts[source] - (slot + 1) * block_counts[source] / 70_004)
            < 7
        )
    assert scheduled_counts == Counter(block_counts)


def test_ten_billion_block_schedule_has_proportional_prefix(spark):
    rows = [("a", 7 * 10**9, 0), ("b", 3 * 10**9, 7 * 10**9)]
    sources_df = frame(
        spark, rows, "origin STRING, blocks BIGINT, blocks_before BIGINT"
    )
    first_blocks = schedule_blocks(sources_df).take(1000)
    assert [row.slot for row in first_blocks] == list(range(1000))
    for source, expected_count in (("a", 700), ("b", 300)):
        block_numbers = [row.block_no for row in first_blocks if row.origin == source]
        assert (
            block_numbers == list(range(len(block_numbers)))
            and abs(len(block_numbers) - expected_count) < 5
        )


def test_redistributes_excess_budget_and_packs_fixed_size_blocks(spark):
    doc_counts = {"a": 10, "b": 30, "c": 100, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    weights_df = frame(spark, [("a", 5), ("b", 2), ("c", 1), (None, 5)], WEIGHTS_SCHEMA)
    docs = create_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, weights_df, budget_ratio=1.5, max_epochs=2, block_tokens=16)

    sampled_counts, targets = Counter(), {}
    for row in count_sampled_tokens(mix).collect():
        assert (
            row.taken <= 2 * row.size and row.source_size == 10 * doc_counts[row.source]
        )
        sampled_counts[row.source] += row.taken
        targets[row.source] = row.target
    assert sampled_counts == targets == {"a": 200, "b": 600, "c": 1000, None: 1200}

    segments_df = build_mixed_texts(docs, mix)
    tokens_by_slot = defaultdict(list)
    tokens_by_doc_epoch = defaultdict(list)
    for segment in segments_df.orderBy("slot", "slot_offset").collect():
        assert segment.slot_offset == len(tokens_by_slot[segment.slot])
        tokens_by_slot[segment.slot] += segment.text.split()
        tokens_by_doc_epoch[segment.doc_id, segment.epoch] += segment.text.split()
    assert list(tokens_by_slot) == list(range(len(tokens_by_slot)))
    assert Counter(map(len, tokens_by_slot.values())) == {16: 186, 8: 3}
    assert all(
        " ".join(tokens) == rows[doc_id][1]
        for (doc_id, _), tokens in tokens_by_doc_epoch.items()
    )
    doc_order = [
        doc_id for doc_id, epoch in tokens_by_doc_epoch if sources[doc_id] == "c"
    ]
    assert doc_order != sorted(doc_order)
    repartitioned_mix = plan_mix(
        docs.repartition(7), weights_df, budget_ratio=1.5, max_epochs=2, block_tokens=16
    )
    assert bag(build_mixed_texts(docs, repartitioned_mix)) == bag(segments_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, generate_text(1, 200_000), "long"),
        (1, "a b", "twice"),
        (1, "a b", "twice"),
    ]
    rows += [
        (2, None, "blank"),
        (3, " ", "blank"),
        (4, "x y z", "unweighted"),
        (5, "x", "zero"),
    ]
    weights = [
        ("long", 1),
        ("twice", 1),
        ("twice", 1),
        ("blank", 9),
        ("zero", 0),
        ("absent", 3),
    ]
    docs = create_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA)
    mix = plan_mix(docs, frame(spark, weights, WEIGHTS_SCHEMA), budget_ratio=0.5)
    result = {
        row.doc_id: (row.size, row.target, row.taken)
        for row in count_sampled_tokens(mix).collect()
    }
    assert result == {
        None: (200_000, pytest.approx(100_001), 100_001),
        1: (2, 2, 2),
        2: (0, 0, 0),
        3: (0, 0, 0),
        4: (3, 0, 0),
        5: (1, 0, 0),
    }
