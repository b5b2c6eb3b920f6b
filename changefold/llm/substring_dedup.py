"""Exact substring deduplication, using k-mer counting over sliding windows of words.

Identical windows share a minimiser, so they land in the same bucket. Consecutive windows usually
share a minimiser too and are shuffled as one packed string, a super-k-mer. Each word is therefore
shuffled about three times instead of once per window. Windows in a bucket are counted by sorting,
comparing the words themselves rather than their hashes.

A document sample determines which words are dictionary-encoded and which minimisers are salted
across several buckets. Sampling affects only the shuffle, never which passages are removed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.frames import aggregate, project
from changefold.llm.columns import WHITE_SPACE, WORD
from changefold.llm.super_kmers import (
    FINDING_SCHEMA,
    SUPER_KMER_SCHEMA,
    SuperKmerSplitter,
    count_windows,
    build_word_codes,
)
from changefold.sources.workspace import Workspace, keep

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
SAMPLE_STRIDE = 32
ROWS_PER_LANE = 2048
# Limit how much data is collected and broadcast. Words beyond these limits are encoded as literals,
# and remaining minimisers use a single unsalted bucket, counted one batch at a time.
_CODED_WORDS = 2**17
_CODED_WORD_BYTES = 48
_SALTED_MINIMISERS = 2**16

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return doc_id, the deduplicated ``text``, n_words and n_removed for each input row.

    A word and its trailing whitespace are removed if a window covering it also occurs in a document
    with a smaller id, or earlier in the same document. Windows are compared on the full input text.

    Null text and text shorter than a window are unchanged. Rows with a null id cannot be ordered,
    so they are left unchanged and do not affect other rows. Rows sharing an id are treated as one
    document and have the same word positions removed, so duplicate rows do not count as repeats of
    each other. Empty input returns an empty DataFrame.
    """
    spans = repeated_spans(docs, window_words)
    doc_spans = aggregate(
        spans, ["doc_id"], starts="collect_list(start)", ends="collect_list(end)"
    )
    joined = project(docs, "doc_id", text="CAST(text AS BINARY)").join(
        doc_spans, "doc_id", "left"
    )
    return joined.mapInArrow(
        _remove_spans_in_batches,
        "doc_id LONG, text STRING, n_words LONG, n_removed LONG",
    )


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return the (doc_id, start, end) word spans covered by repeated windows. Spans may overlap."""
    texts = docs.select("doc_id", "text").dropna()
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.keep(
            texts.filter(f"pmod(xxhash64(doc_id), {SAMPLE_STRIDE}) = 0")
        )
        codes = docs.sparkSession.sparkContext.broadcast(_frequent_word_codes(sample))
        splitter = SuperKmerSplitter(
            window_words, min(MINIMISER_WORDS, window_words), lanes={}
        )
        splitter = splitter._replace(
            lanes=_lanes(_super_kmers(sample, splitter, codes))
        )

        buckets = _super_kmers(texts, splitter, codes).repartition("bucket")
        count_partition = partial(count_windows, window_words=window_words)
        with _releasing_shuffles(docs.sparkSession):
            findings = workspace.keep(
                buckets.sortWithinPartitions("bucket").mapInArrow(
                    count_partition, FINDING_SCHEMA
                )
            )
        codes.unpersist()

        unresolved = findings.filter("window IS NOT NULL")
        counts = aggregate(
            unresolved, ["window"], n="count(*)", earliest="min(struct(doc_id, start))"
        )
        duplicates = unresolved.join(workspace.keep(counts.filter("n > 1")), "window")
        repeats = duplicates.filter("struct(doc_id, start) > earliest").select(
            *findings.columns
        )
        return keep(
            findings.filter("window IS NULL").unionByName(repeats).drop("window")
        )


@contextmanager
def _releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _frequent_word_codes(sample: DataFrame) -> dict[bytes, bytes]:
    words = sample.select(
        F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word")
    )
    short_words = words.filter(F.octet_length("word") <= _CODED_WORD_BYTES)
    counts = aggregate(short_words, ["word"], n="count(*)")
    top_words = counts.orderBy(F.desc("n"), "word").limit(_CODED_WORDS)
    return build_word_codes(row.word.encode() for row in top_words.collect())


def _super_kmers(
    texts: DataFrame, splitter: SuperKmerSplitter, codes: Broadcast
) -> DataFrame:
    docs = project(texts, "doc_id", text="CAST(text AS BINARY)")
    return docs.mapInArrow(
        lambda batches: splitter.cut(batches, codes.value), SUPER_KMER_SCHEMA
    )


def _lanes(sampled_kmers: DataFrame) -> dict[int, int]:
    """Estimate the number of salted buckets needed for each of the most frequent minimisers."""
    n_salts_expr = f"ceil(count(*) * {SAMPLE_STRIDE} / {ROWS_PER_LANE})"
    hot_buckets = aggregate(sampled_kmers, ["bucket"], lanes=n_salts_expr).filter(
        "lanes > 1"
    )
    return dict(
        hot_buckets.orderBy(F.desc("lanes")).limit(_SALTED_MINIMISERS).collect()
    )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    for batch in batches:
        rows = zip(
            batch["text"], batch["starts"].to_pylist(), batch["ends"].to_pylist()
        )
        results = pa.array(
            (_remove_spans(text.as_py(), starts, ends) for text, starts, ends in rows),
            result_type,
        )
        yield pa.RecordBatch.from_struct_array(results).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    """Remove the word spans and return (remaining text, original word count, words removed)."""
    if not starts or not text:
        return text, len((text or b"").split()), 0
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE[data]
    word_offsets = np.flatnonzero(~is_space & np.append(True, is_space[:-1]))
    n_words = len(word_offsets)
    n_starts, n_ends = (
        np.bincount(idx, minlength=n_words)[:n_words] for idx in (starts, ends)
    )
    is_removed = np.cumsum(n_starts - n_ends) > 0
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(word_offsets, prepend=0, append=len(data))
    )
    return data[keep_mask].tobytes(), n_words, int(is_removed.sum())
