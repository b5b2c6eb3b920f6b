"""Skew-aware exact deduplication that avoids shuffling the most frequently duplicated texts.

Misra-Gries finds candidate heavy-hitter digests. Their groups are then counted exactly, and their
canonical IDs (at most ``counters``) are broadcast. Every other digest accounts for less than
1 / counters of the rows and is shuffled as usual.

Texts are duplicates if they are identical after collapsing whitespace. Null text is treated as
empty, and texts are hashed without truncation. The smallest ID is kept, with nulls ordered last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.frames import aggregate, first_per_key, project
from changefold.llm.columns import wrap_with_key, collapse_whitespace, text_or_empty
from changefold.llm.heavy_hitters import misra_gries
from changefold.sources.workspace import keep

MAX_COUNTERS = 4096


def exact_duplicate_groups(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each input row.

    Identical input rows each count towards ``group_size`` and produce identical output rows. Empty
    input gives empty output.
    """
    digests = keep(docs.select("doc_id", _text_digest()))
    frequent_groups = _frequent_digest_groups(digests, counters)
    infrequent_df = digests.join(frequent_groups, "digest", "left_anti")
    assigned_df = digests.join(frequent_groups, "digest").unionByName(
        infrequent_df.join(_group_by_digest(infrequent_df), "digest")
    )
    return project(
        assigned_df,
        "doc_id",
        "keep_id",
        "group_size",
        kept="doc_id <=> keep_id",
        text_sha256="lower(hex(digest))",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return exactly one row per text, with all columns, even if the canonical row is duplicated."""
    frequent_groups = _frequent_digest_groups(
        keep(docs.select("doc_id", _text_digest())), counters
    )
    keyed_df = wrap_with_key(docs, _text_digest()).join(
        frequent_groups, "digest", "left"
    )
    candidates = keyed_df.filter("group_size IS NULL OR row_key.doc_id <=> keep_id")
    order_by = ["row_key.doc_id NULLS LAST", "row_key.text_hash"]
    return first_per_key(candidates, ["digest"], order_by).select("doc.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(collapse_whitespace(text_or_empty()), 256)).alias("digest")


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return aggregate(digests, ["digest"], keep_id="min(doc_id)", group_size="count(*)")


def _frequent_digest_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Return the canonical ID and group size for each candidate heavy-hitter digest.

    The result is materialized so that all consumers treat the same digests as frequent.
    """
    candidates = F.broadcast(misra_gries(digests, "digest", counters))
    return F.broadcast(
        keep(_group_by_digest(digests.join(candidates, "digest", "left_semi")))
    )
