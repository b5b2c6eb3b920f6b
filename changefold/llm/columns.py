"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces."""
    return F.regexp_replace(text, rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")


def row_key() -> Column:
    """Build a key from ``doc_id`` and a text hash to distinguish null or duplicate IDs.

    Only rows with the same ID and text share a key.
    """
    # Match the type of a materialized key. Otherwise a join would add a cast and another shuffle.
    stored_type = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
    return F.struct("doc_id", F.xxhash64("text")).cast(stored_type).alias("row_key")


def wrap_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside its key to avoid column name collisions."""
    return docs.select(F.struct("*").alias("doc"), row_key(), *columns)


def anti_join_keys(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose fixed-width ``key`` is not in the materialized ``excluded_df``.

    The excluded keys are counted and, if within the limit, broadcast to avoid shuffling ``rows``.
    """
    keys_df = excluded_df.select(key)
    can_broadcast = keys_df.count() <= MAX_BROADCAST_KEYS
    return rows.join(
        F.broadcast(keys_df) if can_broadcast else keys_df, key, "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark has no subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def slices(values: Column, step: Column, length: Column, count: Column) -> Column:
    """Return ``count`` slices of an array (at least one), starting ``step`` elements apart."""
    indices = F.sequence(F.lit(0), F.greatest(count.cast("int") - 1, F.lit(0)))
    return F.transform(indices, lambda index: F.slice(values, index * step + 1, length))


def running_totals(numbers: Column) -> Column:
    """Compute the cumulative sums of an INT array.

    Appending to an array copies it, so an array of length n is summed in chunks of about sqrt(n).
    """

    def scan(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_chunks(chunks: Column) -> Column:
        sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(sums, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                offsets,
                lambda c, offset: F.slice(scan(c, offset), 2, F.size(c)),
            )
        )

    def split_and_scan(values: Column) -> Column:
        chunk_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        return let(slices(values, chunk_size, chunk_size, chunk_size), scan_chunks)

    return let(numbers, split_and_scan)
