import random

import pytest

from changefold.llm import substring_dedup
from changefold.llm.substring_dedup import remove_repeated_passages
from changefold.llm.super_kmers import build_word_codes
from tests.llm.corpus import (
    WORD_PATTERN,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import bag


def deduplicate_word_windows(texts, window):
    """Yield each text's remaining words and removed count, tracking every window in input order."""
    seen = set()
    for text in texts:
        words, removed = WORD_PATTERN.findall(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed.update(range(start, start + window) if passage in seen else ())
            seen.add(passage)
        yield [word for pos, word in enumerate(words) if pos not in removed], len(
            removed
        )


@pytest.mark.parametrize("window, rows_per_lane", [(20, 2048), (7, 4), (1, 64)])
def test_deduplication_matches_brute_force(spark, monkeypatch, window, rows_per_lane):
    monkeypatch.setattr(substring_dedup, "SAMPLE_STRIDE", 2)
    monkeypatch.setattr(substring_dedup, "ROWS_PER_LANE", rows_per_lane)
    rng = random.Random(window)
    shared_passages = [generate_text(n, 5 * n) for n in range(12)]
    shared_passages += ["la " * 150, "é É \x00 " * 9, f"a{chr(160)}b"]

    def generate_passage():
        return rng.choice(
            [rng.choice(shared_passages), generate_text(rng.random(), 30)]
        )

    texts = ["\n".join(generate_passage() for _ in range(6)) for _ in range(600)]
    deduplicated_df = remove_repeated_passages(
        create_df_with_conflicting_columns(spark, list(enumerate(texts, -300))), window
    )
    actual = [
        (WORD_PATTERN.findall(row.text), row.n_removed)
        for row in sorted(deduplicated_df.collect())
    ]
    assert actual == list(deduplicate_word_windows(texts, window))


def test_word_codes_are_unique_and_terminated_by_high_bit():
    codes = build_word_codes(str(i).encode() for i in range(40_000)).values()
    assert len(set(codes)) == 40_000
    assert all(0x80 <= code[-1] < 0xFF and code[:-1].isascii() for code in codes)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_100)
    duplicate_text = generate_text(2, 30)
    boundary_passage = " ".join(long_text.split()[199_980:200_040])
    rows = [
        (1, long_text),
        (2, f" A\n{boundary_passage}\tB"),
        (None, boundary_passage),
        (3, duplicate_text),
        (3, duplicate_text),
    ]
    rows += [(4, None), (5, ""), (6, "short"), (7, duplicate_text)]
    assert bag(
        remove_repeated_passages(create_df_with_conflicting_columns(spark, rows))
    ) == bag(
        [
            (1, long_text, 200_100, 0),
            (2, " A\nB", 62, 60),
            (None, boundary_passage, 60, 0),
            *[(3, duplicate_text, 30, 0)] * 2,
            (4, None, 0, 0),
            (5, "", 0, 0),
            (6, "short", 1, 0),
            (7, "", 30, 30),
        ]
    )
