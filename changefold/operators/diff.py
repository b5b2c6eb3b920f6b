"""Compare tables exactly on all columns, using null-safe equality and counting duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from changefold.frames import aggregate, project, sum_expressions, union
from changefold.spec import Tables

# Number of hash buckets, which bounds the data shuffled and broadcast to compare checksums.
_NUM_SLICES = 256


def _union_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    if sorted(before.columns) != sorted(after.columns):
        raise ValueError(
            f"cannot compare columns {before.columns} with {after.columns}"
        )
    return union(
        project(before, "*", _after="false"), project(after, "*", _after="true")
    )


def _count_rows_by_side(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row on both sides in a single shuffle."""
    combined = _union_sides(before, after)
    return aggregate(
        combined, before.columns, _old="count_if(NOT _after)", _new="count_if(_after)"
    )


def diff_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows that occur more often on one ``side`` (BEFORE or AFTER), with excess ``copies``."""
    return project(
        _count_rows_by_side(before, after).filter("_old <> _new"),
        "IF(_old > _new, 'BEFORE', 'AFTER') AS side",
        *before.columns,
        copies="abs(_old - _new)",
    )


def count_differences(
    before: DataFrame, after: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows_before``, ``rows_after`` and unmatched rows (``drift_rows``) per scope."""
    return aggregate(
        _count_rows_by_side(before, after),
        scope,
        rows_before="coalesce(sum(_old), 0)",
        rows_after="coalesce(sum(_new), 0)",
        drift_rows="coalesce(sum(abs(_old - _new)), 0)",
    )


def _with_row_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add two 64-bit hashes of ``columns`` and a hash bucket, ``_slice``, to each row."""
    # Spark's hash functions skip nulls, so encode them explicitly, including in nested values.
    hash_args = ", ".join(
        (
            f"{name} IS NULL, {name}"
            if isinstance(df.schema[name].dataType, AtomicType)
            else f"to_json(struct({name})), {name}"
        )
        for name in columns
    )
    hashed = project(
        df, "*", _high=f"xxhash64(1, {hash_args})", _low=f"xxhash64(2, {hash_args})"
    )
    return project(hashed, "*", _slice=f"pmod(_low, {_NUM_SLICES})")


def count_rare_differences(
    before: DataFrame, after: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Like ``count_differences``, but optimized for stored tables with few expected differences.

    Rows on both sides are hashed on all columns and aggregated into a row count and 128-bit
    checksum per hash bucket. Only rows in mismatched buckets are shuffled and compared individually.
    """
    columns = before.columns
    combined = _union_sides(before, after)
    hash_halves = [
        f"{name} {shift}"
        for name in ("_high", "_low")
        for shift in (">> 32", "<< 32 >> 32")
    ]
    mismatch_exprs = (
        f"sum(IF(_after, 1, -1) * ({term})) <> 0" for term in ("1", *hash_halves)
    )
    buckets = aggregate(
        _with_row_hashes(combined, columns),
        ["_slice"],
        differs=" OR ".join(mismatch_exprs),
    )
    mismatched_buckets = F.broadcast(buckets.filter("differs").select("_slice"))
    before_subset, after_subset = (
        _with_row_hashes(combined.filter(side_filter), columns)
        .join(mismatched_buckets, "_slice", "left_semi")
        .select(*columns)
        for side_filter in ("NOT _after", "_after")
    )
    count_exprs = {
        "rows_before": "count_if(NOT _after)",
        "rows_after": "count_if(_after)",
    }
    partial_counts = union(
        aggregate(combined, scope, **count_exprs),
        count_differences(before_subset, after_subset, scope).drop(*count_exprs),
    )
    return aggregate(
        partial_counts, scope, **sum_expressions(*count_exprs, "drift_rows")
    )


def measure_drift(
    before: Tables, after: Tables, scope: Sequence[str] = (), is_rare: bool = False
) -> DataFrame:
    """Run ``count_differences`` on the state, ledger and receipts, labelled by ``table_name``.

    Args:
        is_rare: Compare state and ledger with ``count_rare_differences``, which is cheaper when
            the tables are stored and few differences are expected.
    """
    large_table_fn = count_rare_differences if is_rare else count_differences
    count_fns = large_table_fn, large_table_fn, count_differences
    return union(
        *(
            project(
                count_fn(before_df, after_df, scope), f"'{name}' AS table_name", "*"
            )
            for name, count_fn, before_df, after_df in zip(
                Tables._fields, count_fns, before, after, strict=True
            )
        )
    )
