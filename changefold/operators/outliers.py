"""Outlier detection for price changes, based on the median absolute deviation (MAD)."""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project

_BINS = 4096

# Modified z-score: this factor makes the MAD comparable with a standard deviation, and a score
# above the limit marks an outlier.
_SCORE_FACTOR = 0.6745
SCORE_LIMIT = 3.5


def exact_median(rows: DataFrame, value_expr: str) -> float | None:
    """Return the exact median of a finite double expression, or ``None`` if there are no values.

    Each pass builds a fixed-size histogram of the remaining range, then narrows to the bin that
    contains the median. A few passes suffice, and none sorts, shuffles or collects the raw values.
    """
    values = project(rows, x=value_expr)
    stats_exprs = {"size": "count(x)", "low": "min(x)", "high": "max(x)"}
    count, low, high = aggregate(values, [], **stats_exprs).first()
    if count == 0:
        return None
    lower_rank = (count + 1) // 2
    upper_rank = count // 2 + 1
    while low < high:
        in_range = values.filter(f"x BETWEEN {low!r}D AND {high!r}D")
        binned = project(
            in_range, "x", bin=f"floor((x - {low!r}D) / {high - low!r}D * {_BINS})"
        )
        bins = iter(sorted(aggregate(binned, ["bin"], **stats_exprs).collect()))
        while (current_bin := next(bins)).size < lower_rank:
            lower_rank = lower_rank - current_bin.size
            upper_rank = upper_rank - current_bin.size
        if current_bin.size < upper_rank:
            return (current_bin.high + next(bins).low) / 2
        low, high = current_bin.low, current_bin.high
    return low


def price_changes(changes: DataFrame) -> DataFrame:
    """Return the applied changes with positive old and new prices, adding their ``log_ratio``."""
    return project(
        changes.filter("old_price > 0 AND new_price > 0"),
        "batch_id",
        "event_id",
        "product_id",
        "old_price",
        "new_price",
        log_ratio="ln(double(new_price) / double(old_price))",
    )


def flag_outliers(history: DataFrame, candidates: DataFrame, column: str) -> DataFrame:
    """Return the candidates that are outliers relative to ``history``, with their ``score``.

    Nothing is flagged if ``history`` is empty or its MAD is zero. Persist ``history`` first, as it
    is scanned several times.
    """
    median = exact_median(history, column)
    deviation_expr = f"abs({column} - {median!r}D)"
    mad = None if median is None else exact_median(history, deviation_expr)
    score_expr = (
        f"{_SCORE_FACTOR}D * {deviation_expr} / {mad!r}D" if mad else "double(NULL)"
    )
    return project(candidates, "*", score=score_expr).filter(f"score > {SCORE_LIMIT}D")
