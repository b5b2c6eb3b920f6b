"""Mix sources by target weight, interleaving them so the proportions hold throughout the output.

Each source's documents are shuffled once per epoch and split into fixed-size token blocks. The van
der Corput sequence is mapped through the sources' cumulative shares to assign a source to each
slot, and a source's n-th slot holds its n-th block. Tokens are whitespace-delimited words.

Null or empty texts have no tokens and are never sampled, and long texts can span any number of
blocks. Null ids and sources are treated as regular values, and duplicate rows count as one
document. Ordering is derived from hashes of the seed and the rows, so it is deterministic
regardless of partitioning. Empty input yields empty output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.frames import aggregate, first_per_key, project
from changefold.llm.columns import (
    SPACE,
    WORD,
    wrap_with_key,
    let,
    row_key,
    text_or_empty,
)
from changefold.sources.workspace import keep

BLOCK_TOKENS = 2048
_LOOKUP_BITS = 16
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Mix(NamedTuple):
    """A mixing plan. ``origin`` wraps the source in a struct to form a null-safe join key."""

    # origin, row_key, size
    documents: DataFrame
    # origin, source_size, target
    sources: DataFrame
    # slot, slot_offset, origin, row_key, epoch, and the document's token range [start, end)
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_ratio`` times the total token count using the given (source, weight) rows.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by
    weight. Each meets its target to the nearest token, so only its last block may be partial.
    Sources without a positive weight are not sampled, and multiple weights for a source are summed.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    documents = keep(docs.select(_origin(), row_key(), size).distinct())
    sizes_df = aggregate(
        documents, ["origin"], source_size="sum(size)", n_documents="count(*)"
    )
    total_weights_df = aggregate(
        weights_df.select(_origin(), "weight"), ["origin"], weight="sum(weight)"
    )
    targets_df = _allocate_token_targets(
        sizes_df.join(total_weights_df, "origin", "left"), budget_ratio, max_epochs
    )
    n_blocks = f"(quota + {block_tokens - 1}) DIV {block_tokens}"
    sources = keep(
        project(
            project(targets_df, "*", quota="CAST(round(target) AS BIGINT)"),
            "*",
            blocks=n_blocks,
            blocks_before=f"coalesce(sum({n_blocks}) OVER (ORDER BY origin {_PRECEDING_ROWS_FRAME}), 0)",
        )
    )
    chunks_df = _split_into_blocks(
        _shuffle_documents(documents, sources, seed), block_tokens
    )
    chunks_df = chunks_df.join(schedule_blocks(sources), ["origin", "block_no"]).drop(
        "block_no"
    )
    return Mix(documents, sources.select("origin", "source_size", "target"), chunks_df)


def count_sampled_tokens(mix: Mix) -> DataFrame:
    """Count sampled tokens per document: doc_id, size, source_size, target, taken and source."""
    counts_df = aggregate(mix.pieces, ["origin", "row_key"], taken="sum(end - start)")
    return project(
        mix.documents.join(counts_df, ["origin", "row_key"], "left").join(
            mix.sources, "origin"
        ),
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        taken="coalesce(taken, 0)",
        source="origin.source",
    )


def build_mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """Build the mixed dataset, one row per document chunk. Read it in (slot, slot_offset) order.

    The other columns are doc_id, source, epoch, n_tokens and the chunk's text.
    """
    chunks_expr = "collect_list(struct(slot, slot_offset, epoch, start, end, size))"
    doc_chunks_df = aggregate(mix.pieces, ["origin", "row_key"], pieces=chunks_expr)
    keyed_df = wrap_with_key(docs.select("doc_id", "text", "source"), _origin())
    keyed_df = first_per_key(keyed_df, ["origin", "row_key"], ["doc.text IS NULL"])
    text, chunks = F.col("doc.text"), F.col("pieces")

    def is_partial(chunk: Column) -> Column:
        return chunk.end - chunk.start < chunk.size

    def attach_text(chunk: Column, words: Column) -> Column:
        n_tokens = chunk.end - chunk.start
        chunk_text = F.array_join(
            F.slice(words, (chunk.start + 1).cast("int"), n_tokens.cast("int")), ""
        )
        return F.struct(
            *(chunk[name].alias(name) for name in ("slot", "slot_offset", "epoch")),
            n_tokens.alias("n_tokens"),
            F.when(is_partial(chunk), chunk_text).otherwise(text).alias("text"),
        )

    words_with_whitespace = F.regexp_extract_all(text, F.lit(f"{WORD}{SPACE}*"), 0)
    words = F.when(F.exists(chunks, is_partial), words_with_whitespace)
    text_chunks = let(
        words,
        lambda tokens: F.transform(chunks, lambda chunk: attach_text(chunk, tokens)),
    )
    sampled_df = keyed_df.join(doc_chunks_df, ["origin", "row_key"])
    return sampled_df.select("doc.doc_id", "doc.source", F.inline(text_chunks))


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each source's blocks to slots, returning (slot, origin, block_no).

    Each source covers ``blocks`` points starting at ``blocks_before``. Step i maps to the bit
    reversal of i. This visits every point below a power of two once, so each source gets exactly
    one slot per block. Steps whose point is outside every source's range are skipped.
    """
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    bucket_bits = max(n_bits - _LOOKUP_BITS, 0)
    bit_reversed = " + ".join(
        f"(shiftright(id, {b}) & 1) * {2 ** (n_bits - 1 - b)}" for b in range(n_bits)
    )
    points_df = project(
        sources.sparkSession.range(2**n_bits), step="id", point=bit_reversed
    )
    ranges_df = project(
        sources.filter("blocks > 0"),
        "origin",
        low="blocks_before",
        high="blocks_before + blocks",
    )
    buckets = f"explode(sequence(shiftright(low, {bucket_bits}), shiftright(high - 1, {bucket_bits})))"
    candidates_df = project(
        points_df, "*", cell=f"shiftright(point, {bucket_bits})"
    ).join(project(ranges_df, "*", cell=buckets), "cell")
    return project(
        candidates_df.filter("point >= low AND point < high"),
        "origin",
        slot=_count_earlier_points_below(f"{total_blocks}L", n_bits),
        block_no=f"{_count_earlier_points_below('high', n_bits)} - {_count_earlier_points_below('low', n_bits)}",
    )


def _count_earlier_points_below(bound: str, n_bits: int) -> str:
    """Build SQL that counts earlier steps with points below ``bound``, to rank without sorting.

    Earlier steps that first differ from the current step at a given bit have evenly spaced points.
    """
    counts = []
    for bit in range(n_bits):
        stride = 2 ** (n_bits - bit)
        count_below = (
            f"({bound} - point % {stride // 2}L + {stride - 1}L) DIV {stride}L"
        )
        counts.append(f"(shiftright(step, {bit}) & 1) * ({count_below})")
    return f"({' + '.join(counts)})"


def _origin() -> Column:
    return F.struct("source").alias("origin")


def _allocate_token_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget across sources (one row each) by weighted water-filling.

    Every source gets the same number of tokens per unit weight (the level), up to its cap. Sources
    saturate in cap / weight order. Treating any prefix of that order as capped gives a lower bound
    on the true level, and the correct prefix attains it.
    """
    capped_df = project(
        sources.withColumn("weight", F.expr("CAST(greatest(weight, 0) AS DOUBLE)")),
        "*",
        cap=f"if(weight > 0, {max_epochs} * source_size, 0)",
    )
    order_by = "ORDER BY try_divide(cap, weight), origin"
    budget = f"{budget_ratio}D * sum(source_size) OVER ()"
    allocated = f"coalesce(sum(cap) OVER ({order_by} {_PRECEDING_ROWS_FRAME}), 0)"
    remaining_weight = f"sum(weight) OVER ({order_by} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    levels_df = project(
        capped_df, "*", level=f"try_divide({budget} - {allocated}, {remaining_weight})"
    )
    return project(
        levels_df, "*", target="least(CAST(cap AS DOUBLE), weight * max(level) OVER ())"
    )


def _shuffle_documents(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Shuffle documents per epoch and compute each one's token ``offset`` in its source's stream.

    A source with n documents is hashed into about sqrt(n) buckets (``lane``), so the running sums
    across and within buckets each cover only about sqrt(n) rows.
    """
    eligible_df = documents.filter("size > 0").join(
        sources.filter("quota > 0"), "origin"
    )
    replicated_df = project(
        eligible_df, "*", epoch="explode(sequence(0, (quota - 1) DIV source_size))"
    )
    sort_key = f"xxhash64({seed}L, epoch, row_key)"
    bucketed_df = project(
        replicated_df,
        *("origin", "row_key", "size", "quota", "epoch"),
        draw=sort_key,
        lane=f"pmod({sort_key}, ceil(sqrt(n_documents)))",
    )
    bucket_keys = ["origin", "epoch", "lane"]
    bucket_offset = f"sum(tokens) OVER (PARTITION BY origin ORDER BY epoch, lane {_PRECEDING_ROWS_FRAME})"
    buckets_df = aggregate(bucketed_df, bucket_keys, tokens="sum(size)")
    buckets_df = project(
        buckets_df, *bucket_keys, lane_offset=f"coalesce({bucket_offset}, 0)"
    )
    local_offset = f"sum(size) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY draw, row_key {_PRECEDING_ROWS_FRAME})"
    offsets_df = project(
        bucketed_df.join(buckets_df, bucket_keys),
        "*",
        offset=f"lane_offset + coalesce({local_offset}, 0)",
    )
    return offsets_df.filter("offset < quota")


def _split_into_blocks(offsets_df: DataFrame, block_tokens: int) -> DataFrame:
    """Split documents at block boundaries and truncate them at their source's quota."""
    end_offset = "least(offset + size, quota)"
    block_numbers = f"explode(sequence(offset DIV {block_tokens}, ({end_offset} - 1) DIV {block_tokens}))"
    chunk_start = f"greatest(offset, block_no * {block_tokens})"
    return project(
        project(offsets_df, "*", block_no=block_numbers),
        *("origin", "block_no", "row_key", "size", "epoch"),
        slot_offset=f"{chunk_start} % {block_tokens}",
        start=f"{chunk_start} - offset",
        end=f"least({end_offset}, (block_no + 1) * {block_tokens}) - offset",
    )
