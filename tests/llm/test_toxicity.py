"""The insults in this file are made-up words."""

import numpy as np

from changefold.llm.ftrl import Ftrl, sigmoid
from changefold.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_map_only,
    check_and_drop_passthrough_columns,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import bag

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def planted(number):
    """Return a synthetic ``(text, label)`` example.

    Toxic examples contain a toxic unigram, bigram or skip-gram. Clean examples reorder the same
    words or omit them.
    """
    phrases = [
        "Grakk!",
        "mud wit",
        f"sour x{number} face",
        "wit mud",
        f"face x{number} sour",
        "",
    ]
    text = f"{generate_text(number, 10)} {phrases[number % 6]} {generate_text(-number - 1, 10)}"
    return text, int(number % 6 < 3)


def test_ftrl_converges_to_l1_optimum():
    examples = [np.array([0])] * 100 + [np.array([1])] * 2
    labels = [1] * 90 + [0] * 10 + [1, 0]
    weights = Ftrl(alpha=0.5, l1=5, epochs=50).fit(
        examples, labels, np.ones(2, np.float32)
    )
    assert abs(sigmoid(weights[0]) - 0.85) < 0.02 and weights[1] == 0


def test_compact_model_is_accurate_on_held_out_data(spark):
    texts, labels = zip(*map(planted, range(3000)))
    docs = create_df_with_conflicting_columns(spark, list(enumerate(texts)))
    model = fit_toxicity(
        docs,
        create_df_with_conflicting_columns(
            spark, list(enumerate(labels[:2400])), LABELS_SCHEMA
        ),
        2000,
    )
    assert len(model.weights) < 2000
    held_out = score_toxicity(docs, model).filter("doc_id >= 2400").collect()
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_handles_edge_case_rows(spark):
    training_rows = [
        (n, f"{generate_text(n, 5)} {'grakk' * (n % 4 == 0)}") for n in range(200)
    ] + [(200, None)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (200, 0),
    ]
    model = fit_toxicity(
        create_df_with_conflicting_columns(spark, training_rows),
        create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA),
    )
    clean_rows = [(None, None), (1, ""), (2, "calm"), (2, "calm")]
    docs = create_df_with_conflicting_columns(
        spark, [*clean_rows, (None, "calm " * 200_000 + "grakk")]
    )
    scores_df = score_toxicity(docs, model)
    assert_map_only(scores_df)
    assert all(0 < row.score < 1 for row in scores_df.collect())
    assert bag(check_and_drop_passthrough_columns(drop_toxic(docs, model))) == bag(
        clean_rows
    )
    threshold = scores_df.filter("doc_id = 1").first().score
    assert drop_toxic(docs, model, threshold).isEmpty()


def test_predicts_non_toxic_without_training_labels(spark):
    docs = create_df_with_conflicting_columns(spark, [(1, "grakk")])
    model = fit_toxicity(
        docs, create_df_with_conflicting_columns(spark, [], LABELS_SCHEMA)
    )
    assert bag(score_toxicity(docs, model)) == bag([(1, 0.0, 0)])
