"""Helpers for building small test corpora. All words are synthetic."""

import random
import re

from tests.support import frame, physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """digest doc row_key keep_id site lines dropped fingerprint root leader score tokens
    seed start end size origin slot bucket spans payload sha1 draw""".split()


def words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def generate_text(seed, count=60):
    return " ".join(words(seed, count))


def create_df_with_conflicting_columns(
    spark, rows, schema="doc_id BIGINT, text STRING"
):
    """Create a multi-partition DataFrame with ``CONFLICTING_COLUMNS``, each set to its own name."""
    df = frame(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def check_and_drop_passthrough_columns(df, num_data_columns=2):
    """Assert that the passthrough columns are unchanged and return the rows without them."""
    assert df.columns[num_data_columns:] == CONFLICTING_COLUMNS
    rows = [tuple(row) for row in df.collect()]
    assert all(list(row[num_data_columns:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:num_data_columns] for row in rows]


def assert_map_only(df):
    assert "Exchange hash" not in physical_plan(df)


def least_linked(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
