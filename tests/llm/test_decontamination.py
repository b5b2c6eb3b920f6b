import random

import pytest

from changefold.llm import columns
from changefold.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpus import (
    check_and_drop_passthrough_columns,
    generate_text,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import bag

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def aligned_overlaps(doc, item):
    """Yield overlap spans by brute force, checking every window of every alignment."""
    for shift in range(-len(item), len(doc)):
        positions = range(max(shift, 0), min(shift + len(item), len(doc)))
        matches = {pos for pos in positions if doc[pos] == item[pos - shift]}
        windows = (matches & set(range(pos, pos + 13)) for pos in matches)
        overlap = set().union(*(w for w in windows if len(w) >= min(11, len(item))))
        if overlap and len(item) >= 8:
            yield min(overlap), max(overlap) + 1


@pytest.mark.parametrize("seeds_per_pass", [1000, 100])
def test_overlaps_match_brute_force_alignment(spark, seeds_per_pass):
    rng = random.Random(0)
    items = [words(size, size) for size in (5, 8, 11, 12, 13, 20, 40)]
    docs = []
    for i in range(150):
        passage = rng.choice(items)[rng.choice([0, 0, 3]) :]
        passage = [rng.choices([word, "other"], [7, 1])[0] for word in passage]
        prefix = words(100 + i, rng.choice([0, 2, 245, 256]))
        docs.append(prefix + passage + words(300 + i, rng.choice([0, 9])))
    overlaps_df = find_overlaps(
        create_df_with_conflicting_columns(spark, list(enumerate(map(" ".join, docs)))),
        create_df_with_conflicting_columns(
            spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
        ),
        seeds_per_pass=seeds_per_pass,
    )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for span in aligned_overlaps(doc, item)
    ]
    assert 30 < len(expected) < 120
    assert bag(overlaps_df.select("row_key.doc_id", "item_id", "start", "end")) == bag(
        expected
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(masks=("111111",))


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_handles_edge_case_rows(spark, monkeypatch, max_broadcast_keys):
    monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    item = generate_text(1, 20)
    benchmark_df = create_df_with_conflicting_columns(
        spark, [(8, item), (7, item), (7, item), (None, None), (9, "")], ITEMS_SCHEMA
    )
    reformatted = item.upper().replace(" ", ",\n")
    contaminated_rows = [
        (1, f"{generate_text(2, 200_000)} {item}"),
        (None, item),
        (2, reformatted),
        (2, reformatted),
    ]
    clean_rows = [(None, generate_text(3)), (3, None), (4, ""), (5, "!?"), (5, "!?")]
    docs = create_df_with_conflicting_columns(spark, contaminated_rows + clean_rows)
    assert bag(contamination_report(docs, benchmark_df)) == bag(
        [(doc_id, True, 2, 20, 7) for doc_id, _ in contaminated_rows]
        + [(doc_id, False, 0, 0, None) for doc_id, _ in clean_rows]
    )
    assert bag(
        check_and_drop_passthrough_columns(drop_contaminated(docs, benchmark_df))
    ) == bag(clean_rows)
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )
