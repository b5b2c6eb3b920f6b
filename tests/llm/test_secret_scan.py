"""All credentials in this file are fake test data."""

import math
import random
import re
import string
from collections import Counter

from changefold.llm.secret_scan import CHARACTER_CLASSES, scan_secrets
from tests.llm.corpus import assert_map_only, create_df_with_conflicting_columns

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Ym6Kd3Wf"


def scan_texts(spark, texts, **options):
    spans_by_doc = dict(
        scan_secrets(
            create_df_with_conflicting_columns(spark, list(enumerate(texts))), **options
        ).collect()
    )
    return [
        [tuple(span) for span in spans_by_doc[doc_id]] for doc_id in range(len(texts))
    ]


def regex_spans(text):
    spans = [
        ("assign", *m.span())
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return spans


def entropy_spans(text, rule):
    """Find high-entropy spans by brute force, recomputing the entropy of every window."""
    covered = [" "] * len(text)
    for start in range(len(text) - rule.window + 1):
        counts = Counter(text[start : start + rule.window])
        entropy = -sum(
            n / rule.window * math.log2(n / rule.window) for n in counts.values()
        )
        if counts.keys() <= set(rule.alphabet) and entropy >= rule.min_entropy:
            covered[start : start + rule.window] = "x" * rule.window
    return [(rule.kind, *match.span()) for match in re.finditer("x+", "".join(covered))]


def test_spans_match_brute_force_scan(spark):
    rng = random.Random(1)
    alphabets = [
        "0123456789abcdef",
        "ab",
        *(rule.alphabet for rule in CHARACTER_CLASSES),
    ]
    literals = [
        "token=",
        "Secret : '",
        'API_KEY"=',
        "passwd",
        "AKIA",
        *"  \né",
        chr(0x1F600),
    ]

    def generate_fragment():
        random_text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 45)))
        return rng.choice([random_text, rng.choice(literals)])

    texts = ["".join(generate_fragment() for _ in range(25)) for _ in range(150)]
    expected = [
        regex_spans(text)
        + [s for rule in CHARACTER_CLASSES for s in entropy_spans(text, rule)]
        for text in texts
    ]
    assert len({kind for spans in expected for kind, _, _ in spans}) == 6
    assert scan_texts(spark, texts, allow_list=()) == [
        sorted(s, key=lambda x: x[1]) for s in expected
    ]


def test_match_with_short_value_still_consumes_input(spark):
    texts = ["token=secret: abcdefgh", "token: abcdefgh"]
    assert scan_texts(spark, texts) == [[], [("assign", 0, 15)]]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    texts = [f'\U0001f600 Token = "{"a" * 32}"', "password = 1234567"]
    assert scan_texts(spark, texts) == [[("assign", 2, 43), ("hex", 11, 43)], []]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    false_positives = [
        "3f2b8c1e-9d47-4a60-b5e2-7c91d08af364",
        "quickBrownFoxJumpsOverLazyDogs",
        "docs/2019/why-jumping-flocks-vex",
        string.ascii_lowercase,
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(scan_texts(spark, false_positives, allow_list=()))
    assert scan_texts(
        spark, [*false_positives, f"- {RANDOM_KEY}", "password=changeme"]
    ) == [
        *[[]] * len(false_positives),
        [("entropy_mixed", 2, 27)],
        [("assign", 0, 17)],
    ]


def test_handles_long_texts_with_many_matches_or_one_long_candidate(spark):
    dense_spans, long_candidate_spans = scan_texts(
        spark, ["token=aaaaaaaa é " * 20_000, "ab-" * 30_000 + RANDOM_KEY]
    )
    assert dense_spans == [("assign", 17 * n, 17 * n + 14) for n in range(20_000)]
    assert [(kind, end) for kind, _, end in long_candidate_spans] == [
        ("entropy_mixed", 90_025)
    ]


def test_edge_case_rows_pass_through(spark):
    result_df = scan_secrets(
        create_df_with_conflicting_columns(spark, [(None, None), (1, ""), (1, "")])
    )
    assert_map_only(result_df)
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, []),
        (1, []),
        (None, []),
    ]
