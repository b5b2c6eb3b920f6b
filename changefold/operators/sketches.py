"""Single-pass sketches over a log: approximate distinct counts and frequent values."""

import math

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project

# 2**14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
_HLL_BITS = 14
# Pre-aggregate input partitions into this many groups, so no task merges every partition's sketch.
_MERGE_GROUPS = 256


def estimate_distinct_counts(
    rows: DataFrame, group: str, **distinct_columns: str
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per ``group`` and overall.

    The overall row has a null ``group``. ``distinct_columns`` maps each output column to the input
    column whose distinct values it estimates.
    """
    sketches = aggregate(
        project(rows, "*", _merge_group=f"spark_partition_id() % {_MERGE_GROUPS}"),
        [group, "_merge_group"],
        row_count="count(*)",
        **{
            name: f"hll_sketch_agg({column}, {_HLL_BITS})"
            for name, column in distinct_columns.items()
        },
    )
    with_rollup = project(
        sketches, f"* EXCEPT ({group})", **{group: f"explode(array({group}, NULL))"}
    )
    return aggregate(
        with_rollup,
        [group],
        row_count="sum(row_count)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in distinct_columns
        },
    )


def find_frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return a column's most frequent values, with ``approx_rows`` and the exact ``total_rows``.

    Every value with at least ``min_share`` of the rows is reported, and none with under half that.
    Top-k counts are sketched per group of partitions and then summed. The total error from
    miscounted or omitted values is less than a tenth of ``min_share``.
    """
    top_k = math.ceil(20 / min_share)
    max_items_tracked = math.ceil(80 / min_share)
    non_null_rows = rows.filter(f"{column} IS NOT NULL")
    partial_counts = aggregate(
        project(
            non_null_rows,
            column,
            _merge_group=f"spark_partition_id() % {_MERGE_GROUPS}",
        ),
        ["_merge_group"],
        leaders=f"approx_top_k({column}, {top_k}, {max_items_tracked})",
        size="count(*)",
    )
    # Store the row count under a null item, so the same aggregation also computes the total.
    entries = project(
        partial_counts, "inline(leaders || array(struct(NULL AS item, size AS count)))"
    )
    counts = aggregate(entries, ["item"], approx_rows="sum(count)")
    candidates = counts.orderBy("approx_rows", ascending=False).limit(
        math.ceil(2 / min_share)
    )
    with_total = project(
        candidates,
        f"item AS {column}",
        "approx_rows",
        total_rows="max(approx_rows) OVER ()",
    )
    return with_total.filter(
        f"{column} IS NOT NULL AND approx_rows >= {0.75 * min_share}D * total_rows"
    )
