"""Heavy-hitter detection using the mergeable Misra-Gries summary (Agarwal et al., 2012)."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changefold.frames import aggregate


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` heavy-hitter candidates as (``column``, ``at_least``) rows.

    For n rows, ``at_least`` underestimates a value's count by at most n / (counters + 1), so every
    value more frequent than that is included. Each input partition is summarised independently
    and only the summaries are merged, which keeps tasks balanced even with skewed values.
    """
    items = df.select(F.spark_partition_id().alias("part"), F.col(column).alias("item"))
    counts = aggregate(items.repartition("part"), ["part", "item"], at_least="count(*)")
    partition_summaries = _decrement_counters(
        counts, Window.partitionBy("part"), counters
    )
    merged_counts = aggregate(partition_summaries, ["item"], at_least="sum(at_least)")
    top_counts = merged_counts.orderBy(F.desc("at_least")).limit(counters + 1)
    summary = _decrement_counters(top_counts, Window.partitionBy(), counters)
    return summary.select(F.col("item").alias(column), "at_least")


def _decrement_counters(
    counts: DataFrame, window: WindowSpec, counters: int
) -> DataFrame:
    """Decrement all counts in each summary equally so at most ``counters`` remain positive."""
    ordered_window = window.orderBy(F.desc("at_least"))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("at_least", counters + 1).over(full_window), F.lit(0)
    )
    return counts.withColumn("at_least", F.col("at_least") - decrement).filter(
        "at_least > 0"
    )
