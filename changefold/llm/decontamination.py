"""Detect benchmark contamination in training texts, allowing for token substitutions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions.
Training seeds are filtered map-side against the broadcast benchmark seed hashes. Only the hits,
each with a few context tokens, are then aligned with the benchmark items that share the seed.

Tokens are lowercased runs of letters and digits, or single Chinese and Japanese characters. Texts
are not truncated, and null or empty text has no tokens. IDs may be null or duplicated: each row is
evaluated on its own text. An empty benchmark flags no rows, and empty input gives empty output.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.frames import aggregate, project, union
from changefold.llm.columns import (
    wrap_with_key,
    let,
    row_key,
    slices,
    text_or_empty,
    anti_join_keys,
)
from changefold.sources.workspace import Workspace, keep

SEEDS_PER_PASS = 4_000_000
_IDEOGRAPHS = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_IDEOGRAPHS}]]++|[{_IDEOGRAPHS}]"
_CHUNK_TOKENS = 256


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed matching.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. Items too
    short for that must match exactly and in full. Items with fewer than ``min_item_tokens`` are
    ignored, as they are too short to indicate leakage. Masks that could miss an overlap are
    rejected.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    min_item_tokens: int = 8

    def __post_init__(self):
        if self.context > 63:
            raise ValueError("the window is too long to align in one 64-bit word")
        if self.min_item_tokens < self.window - self.lead:
            raise ValueError("the shortest item must be as long as the shortest mask")
        shifted_masks = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(offsets.isdisjoint(mismatches) for offsets in shifted_masks):
                raise ValueError(
                    f"no mask fits a window with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """Number of tokens spanned by all windows that contain a given seed."""
        return self.lead + self.window


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_pass: int = SEEDS_PER_PASS,
) -> DataFrame:
    """Return one row per alignment of a benchmark item (item_id, text) with a document.

    Output columns are row_key, item_id, item_tokens, and the document token range from ``start``
    (inclusive) to ``end`` (exclusive). A benchmark with more than ``seeds_per_pass`` seeds is
    broadcast in shards of about that size, and the documents are scanned once per shard.
    """
    with Workspace(docs.sparkSession) as workspace:
        items = benchmark.select("item_id", _token_hashes().alias("tokens"))
        items = items.withColumn("item_tokens", F.size("tokens"))
        item_seeds = _explode_seeds(
            items.filter(f"item_tokens >= {seeds.min_item_tokens}"), seeds
        )
        item_seeds = workspace.keep(
            item_seeds.withColumnsRenamed(
                {"place": "item_place", "around": "item_around"}
            )
        )
        num_shards = item_seeds.count() // seeds_per_pass + 1
        doc_seeds = _explode_seeds(
            docs.select(row_key(), _token_hashes().alias("tokens")), seeds
        )
        hits = []
        for shard in range(num_shards):
            shard_seeds = (
                item_seeds.filter(f"pmod(seed, {num_shards}) = {shard}")
                .select("seed")
                .distinct()
            )
            hits.append(
                workspace.keep(
                    doc_seeds.join(F.broadcast(shard_seeds), "seed", "left_semi")
                )
            )
        return keep(_verify_hits(union(*hits).join(item_seeds, "seed"), seeds))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return doc_id, a ``contaminated`` flag and overlap statistics for each input row.

    ``n_items`` counts the matching benchmark items. ``overlap_tokens`` and ``item_id`` describe
    the longest overlap, with ties broken by the smallest ``item_id``.
    """
    longest_overlaps = aggregate(
        find_overlaps(docs, benchmark, seeds),
        ["row_key", "item_id"],
        tokens="max(end - start)",
    )
    overlap_stats = aggregate(
        longest_overlaps,
        ["row_key"],
        n_items="count(*)",
        tokens="max(tokens)",
        item_id="min_by(item_id, struct(-tokens, item_id))",
    )
    return project(
        docs.select(row_key()).join(overlap_stats, "row_key", "left"),
        "row_key.doc_id",
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        overlap_tokens="CAST(coalesce(tokens, 0) AS BIGINT)",
        item_id="item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, preserving all columns and duplicates."""
    overlaps = find_overlaps(docs, benchmark, seeds)
    return anti_join_keys(wrap_with_key(docs), overlaps, "row_key").select("doc.*")


def _token_hashes() -> Column:
    tokens = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN), 0)
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``tokens`` into one row per position and mask, with its seed and context tokens.

    Token arrays are padded with nulls at both ends and split into overlapping chunks first, which
    bounds the row size regardless of text length.
    """
    other_columns = [name for name in df.columns if name != "tokens"]

    def chunk_tokens(tokens: Column) -> Column:
        pad_token = F.lit(None).cast("long")
        padding = F.array_repeat(pad_token, seeds.lead), F.array_repeat(
            pad_token, seeds.window - 1
        )
        step = F.lit(_CHUNK_TOKENS)
        length = F.lit(_CHUNK_TOKENS + seeds.context - 1)
        count = F.ceil(F.size(tokens) / _CHUNK_TOKENS)
        padded = F.concat(padding[0], tokens, padding[1])
        return F.when(
            count > 0, let(padded, lambda bound: slices(bound, step, length, count))
        )

    def build_seed_expr(mask_index: int, mask: str) -> str:
        tokens = [
            f"chunk[at + {seeds.lead + offset}]" for offset in _mask_offsets(mask)
        ]
        return f"if({tokens[-1]} IS NULL, NULL, xxhash64({mask_index}, {', '.join(tokens)}))"

    chunks_df = df.select(
        *other_columns,
        F.posexplode(let(F.col("tokens"), chunk_tokens)).alias("number", "chunk"),
    )
    positions_df = project(
        chunks_df, "*", at=f"explode(sequence(0, size(chunk) - {seeds.context}))"
    )
    hashes = ", ".join(
        build_seed_expr(index, mask) for index, mask in enumerate(seeds.masks)
    )
    return project(
        positions_df,
        *other_columns,
        seed=f"explode(array({hashes}))",
        place=f"number * {_CHUNK_TOKENS} + at",
        around=f"slice(chunk, at + 1, {seeds.context})",
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Build a bitmask of matching context tokens per hit and merge windows with enough matches."""
    match_bits = (
        F.expr(f"if(around[{offset}] = item_around[{offset}], {1 << offset}L, 0L)")
        for offset in range(seeds.context)
    )
    aligned_df = hits.withColumn("equal", reduce(operator.add, match_bits))
    min_matches = f"least(item_tokens, {seeds.window - seeds.substitutions})"
    windows = (
        f"equal & {(1 << seeds.window) - 1 << shift}L"
        for shift in range(seeds.lead + 1)
    )
    overlap_bits = " | ".join(
        f"if(bit_count({bits}) >= {min_matches}, {bits}, 0L)" for bits in windows
    )
    compared_df = project(
        aligned_df, "*", bits=overlap_bits, diagonal="place - item_place"
    )
    # Filter with explode: Spark would push a predicate down into the join and duplicate the
    # comparison expression at every reference.
    verified_df = project(
        compared_df, "*", agreed="explode(if(bits != 0, array(bits), NULL))"
    )
    return aggregate(
        verified_df,
        ["row_key", "item_id", "item_tokens", "diagonal"],
        start=f"min(place - {seeds.lead} + bit_count((agreed & -agreed) - 1))",
        end=f"max(place - {seeds.lead} + length(bin(agreed)))",
    ).drop("diagonal")
