"""Near-duplicate detection using SimHash fingerprints and Golay-code join keys.

Fingerprints are deduplicated before matching. Candidate pairs are joined on fuzzy keys, verified
by Hamming distance, and grouped into connected components.

Texts are not truncated. Null text or text without words has fingerprint zero and is matched like
any other. Null ids sort last. Empty input returns an empty DataFrame.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changefold.frames import aggregate, first_per_key, project
from changefold.llm.columns import wrap_with_key, row_key, text_or_empty
from changefold.llm.components import connected_components
from changefold.llm.golay import fuzzy_keys
from changefold.sources.workspace import Workspace, keep

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_KEY_THRESHOLD = 64
_HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's doc_id, BIGINT fingerprint, and the smallest id in its component.

    Grouping is transitive, and duplicate rows produce identical results.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return project(
        grouped, "row_key.doc_id", "fingerprint", component_id="leader.doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    representatives = _with_representatives(docs, shingle_words, max_distance).filter(
        "row_key = leader"
    )
    unique_docs = first_per_key(wrap_with_key(docs), ["row_key"], ["doc.text IS NULL"])
    return unique_docs.join(representatives, "row_key", "left_semi").select("doc.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return edges (a, b) that transitively connect all fingerprints within ``max_distance`` bits.

    Keys with more than ``hot_key_threshold`` fingerprints skip the self-join to avoid its quadratic
    cost. Their fingerprints are connected through one-bit variants, with no loss of accuracy.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError(
            "Golay keys over three segments find distances of up to 2 bits"
        )
    distinct = fingerprints.select("fingerprint").distinct()
    keys = workspace.keep(
        distinct.mapInArrow(
            _generate_fuzzy_keys, "fingerprint LONG, key LONG, is_home BOOLEAN"
        )
    )
    hot_keys = workspace.keep(
        aggregate(keys, ["key"], n="count(*)").filter(f"n > {hot_key_threshold}")
    )

    normal_keys = keys.join(hot_keys, "key", "left_anti")
    home_keys = project(normal_keys.filter("is_home"), "key", a="fingerprint")
    pairs = (
        home_keys.join(project(normal_keys, "key", b="fingerprint"), "key")
        .filter("a < b")
        .drop("key")
    )
    hot_pairs = _link_by_bit_variants(
        keys.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    return pairs.unionByName(hot_pairs).filter(
        f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    )


def _generate_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch(list(columns), names=["fingerprint", "key", "is_home"])


def _link_by_bit_variants(fingerprints: DataFrame) -> DataFrame:
    """Connect fingerprints within Hamming distance 2 through shared one-bit variants.

    Any two such fingerprints are both within one bit of some variant. Each variant groups at most
    65 fingerprints, and each of them is paired with the fingerprint closest to that variant.
    """
    flip_masks = (
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    variants = project(fingerprints, a="fingerprint", flip=f"explode({flip_masks})")
    nearest_expr = "first(a) OVER (PARTITION BY a ^ flip ORDER BY flip != 0, a)"
    return project(variants, "a", b=nearest_expr)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, along with the key of its group's representative."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    with Workspace(docs.sparkSession) as workspace:
        fingerprint_col = fingerprint_udf(text_or_empty().cast("binary")).alias(
            "fingerprint"
        )
        fingerprints = workspace.keep(docs.select(row_key(), fingerprint_col))
        roots = connected_components(
            fingerprint_links(fingerprints, max_distance, workspace)
        )
        joined = fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = keep(joined.withColumn("root", F.coalesce("root", "fingerprint")))
    min_key_expr = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"
    return members.join(keep(aggregate(members, ["root"], leader=min_key_expr)), "root")
