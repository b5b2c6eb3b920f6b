from collections import Counter
from hashlib import sha256

import pytest

from changefold.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from changefold.llm.heavy_hitters import misra_gries
from tests.llm.corpus import (
    check_and_drop_passthrough_columns,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import bag, frame

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    (5, "a  b\n"),
    (3, "a\tb "),
    (4, "a b"),
    (7, None),
    (6, ""),
    (8, "twice"),
    (8, "twice"),
    (None, "a b"),
    (None, "nameless"),
    (10, LONG_TEXT + " x"),
    (11, LONG_TEXT + " y"),
    *((doc_id, "hot") for doc_id in range(100, 130)),
]


def test_misra_gries_counts_are_within_error_bound(spark):
    values = [0] * 400 + [1] * 200 + [2] * 30 + [3 + i % 190 for i in range(570)]
    df = frame(spark, [(value,) for value in values], "value INT").repartition(5)
    summary = dict(misra_gries(df, "value", 9).collect())
    assert len(summary) <= 9 and summary[0] < 400
    for value, count in Counter(values).items():
        assert count - len(values) / 10 <= summary.get(value, 0) <= count


@pytest.mark.parametrize("counters", [2, 100])
def test_duplicate_groups_are_independent_of_heavy_hitters(spark, counters):
    def build_group(text, keep_id, *ids):
        digest = sha256(text.encode()).hexdigest()
        return [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]

    assert bag(
        exact_duplicate_groups(
            create_df_with_conflicting_columns(spark, ROWS), counters
        )
    ) == bag(
        build_group("a b ", 3, 3, 5)
        + build_group("a b", 4, 4, None)
        + build_group("", 6, 6, 7)
        + build_group("twice", 8, 8, 8)
        + build_group("nameless", None, None)
        + build_group(LONG_TEXT + " x", 10, 10)
        + build_group(LONG_TEXT + " y", 11, 11)
        + build_group("hot", 100, *range(100, 130))
    )


def test_keeps_one_row_per_distinct_text(spark):
    deduplicated_rows = check_and_drop_passthrough_columns(
        drop_exact_duplicates(
            create_df_with_conflicting_columns(spark, ROWS), counters=2
        )
    )
    assert Counter(doc_id for doc_id, _ in deduplicated_rows) == Counter(
        [3, 4, 6, 8, None, 10, 11, 100]
    )
    assert set(deduplicated_rows) <= set(ROWS)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(
        create_df_with_conflicting_columns(spark, [])
    ).isEmpty()
