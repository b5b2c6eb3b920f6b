import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from changefold.llm.components import connected_components
from changefold.llm.golay import fuzzy_keys, nearby_indices
from changefold.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from changefold.sources.workspace import Workspace
from tests.llm.corpus import (
    WORD_PATTERN,
    least_linked,
    check_and_drop_passthrough_columns,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import bag, frame, physical_plan


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_each_word_has_one_or_six_nearby_codewords():
    indices = nearby_indices(np.random.default_rng(0).integers(2**23, size=5000))
    assert {len(set(row)) for row in indices.tolist()} == {1, 6}
    assert indices.max() < 4096


def test_fingerprints_within_two_bits_share_a_key():
    bits = [0, *(1 << bit for bit in range(64))]
    error_masks = np.array([a | b for a, b in combinations(bits, 2)], np.uint64).view(
        np.int64
    )
    for original in np.random.default_rng(1).integers(-(2**63), 2**63, size=50):
        _, keys, is_primary = fuzzy_keys(np.array([original]))
        variants, variant_keys, _ = fuzzy_keys(original ^ error_masks)
        assert len(set(variants[np.isin(variant_keys, keys[is_primary])])) == len(
            error_masks
        )


@pytest.mark.parametrize(
    "max_distance, crowded_key", [(2, 1000), (2, 5), (2, 1), (1, 5)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, crowded_key
):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(10)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(spark, [(value,) for value in values], "fingerprint BIGINT")
    with Workspace(spark) as workspace:
        edges = fingerprint_links(
            fingerprints_df, max_distance, workspace, crowded_key
        ).collect()
    similar_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert least_linked(values, edges) == least_linked(values, similar_pairs)


def test_finds_components_spanning_multiple_tasks(spark):
    nodes = random.Random(3).sample(range(-500, 500), 150)
    chain, star = nodes[:60], nodes[60:140]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        nodes[-2:],
        nodes[-2:],
    ]
    edges_df = frame(spark, edges, "a BIGINT, b BIGINT")
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 20)
    try:
        roots_df = connected_components(edges_df, edges_per_task=20)
    finally:
        spark.conf.unset(config_key)
    expected_roots = least_linked(nodes, edges)
    assert bag(roots_df) == bag(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_fingerprints_match_spark_xxhash64_reference(spark):
    texts = [
        "One\tTWO three  four one two three",
        "É é",
        "Lone",
        "a b c d",
        generate_text(4, 300),
    ]
    groups = near_duplicate_groups(
        create_df_with_conflicting_columns(spark, list(enumerate(texts)))
    ).collect()
    for doc_id, fingerprint, _ in groups:
        words = WORD_PATTERN.findall(texts[doc_id].encode().lower().decode())
        shingles = [
            (" ".join(words[i : i + 3]),) for i in range(max(len(words) - 2, 1))
        ]
        hashes = [
            h
            for h, in frame(spark, shingles, "s STRING")
            .select(F.xxhash64("s"))
            .collect()
        ]
        set_bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        ]
        assert fingerprint % 2**64 == sum(1 << bit for bit in set_bits)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (None, generate_text(6)),
        (None, generate_text(7)),
    ]
    rows += [
        (7, generate_text(8)),
        (7, generate_text(8)),
        (3, " \n"),
        (2, None),
        (5, ""),
    ]
    docs = create_df_with_conflicting_columns(spark, rows)
    assert bag(near_duplicate_groups(docs).drop("fingerprint")) == bag(
        zip([doc_id for doc_id, _ in rows], [4, 4, 4, None, None, 7, 7, 2, 2, 2])
    )
    assert bag(check_and_drop_passthrough_columns(drop_near_duplicates(docs))) == bag(
        rows[n] for n in (1, 3, 4, 5, 8)
    )


def test_deduplication_shuffles_texts_once(spark):
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, [(1, "a"), (2, "a")])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        join_subplan = physical_plan(deduplicated_df).partition("SortMergeJoin")[2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert join_subplan.index("Window") < join_subplan.index("Exchange")
