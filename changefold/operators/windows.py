"""Skew-tolerant window functions for groups that may be too large for one task.

A hot group is range-partitioned into salt buckets, each evaluated as a regular window. Values that
span buckets (preceding row count, running maximum) are computed from one summary row per bucket
and broadcast back. Other groups use a single regular window.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.frames import aggregate, project
from changefold.functions.versions import struct_of
from changefold.operators.skew import LANE, HotKeys


class WindowFunction(NamedTuple):
    """A window function defined by four SQL templates.

    ``{whole}``, ``{ordered}`` and ``{before}`` expand to window specs, ``{order}`` to the sort key.

    Attributes:
        local: The window expression evaluated within one salt bucket.
        summary: The partial aggregate for one bucket.
        carry: The window expression over the ``{summary}`` values of a group's buckets.
        combine: Merges ``{local}`` and ``{carry}``. The carry is null for unsalted groups.
    """

    local: str
    summary: str
    carry: str
    combine: str = "coalesce({carry}, {local})"


def row_number() -> WindowFunction:
    """Compute the 1-based row number within the group."""
    return WindowFunction(
        local="row_number() OVER {ordered}",
        summary="count(*)",
        carry="sum({summary}) OVER {before}",
        combine="{local} + coalesce({carry}, 0L)",
    )


def group_size() -> WindowFunction:
    """Count the rows in the group."""
    return WindowFunction(
        "count(*) OVER {whole}", "count(*)", "sum({summary}) OVER {whole}"
    )


def group_min(expr: str) -> WindowFunction:
    """Compute the minimum of ``expr`` over the group."""
    return WindowFunction(
        f"min({expr}) OVER {{whole}}", f"min({expr})", "min({summary}) OVER {whole}"
    )


def group_max(expr: str) -> WindowFunction:
    """Compute the maximum of ``expr`` over the group."""
    return WindowFunction(
        f"max({expr}) OVER {{whole}}", f"max({expr})", "max({summary}) OVER {whole}"
    )


def max_before(expr: str) -> WindowFunction:
    """Compute the maximum of ``expr`` over the group's preceding rows; null for the first row."""
    return WindowFunction(
        local=f"max({expr}) OVER {{before}}",
        summary=f"max({expr})",
        carry="max({summary}) OVER {before}",
        combine="greatest({local}, {carry})",
    )


def next_value(expr: str) -> WindowFunction:
    """Get ``expr``, which must be non-null, from the group's next row; null for the last row."""
    return WindowFunction(
        local=f"lead({expr}) OVER {{ordered}}",
        summary=f"min_by({expr}, {{order}})",
        carry="lead({summary}) OVER {ordered}",
        combine="coalesce({local}, {carry})",
    )


def _window_specs(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    """Build three window specs with one partitioning and sort, which Spark evaluates in one pass."""
    base_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return {
        "ordered": f"({base_spec})",
        "before": f"({base_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "whole": f"({base_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }


def _cross_salt_aggregates(
    hot_keys: HotKeys, df: DataFrame, functions: dict[str, WindowFunction]
) -> DataFrame:
    """Compute cross-bucket values. The result is bounded: one row per salt bucket of a hot group."""
    summary_exprs = {
        f"_sum_{name}": func.summary.format(order=struct_of(hot_keys.order))
        for name, func in functions.items()
    }
    carry_exprs = {
        f"_carry_{name}": func.carry.format(
            summary=f"_sum_{name}", **_window_specs(hot_keys.keys, [LANE])
        )
        for name, func in functions.items()
    }
    summary_df = aggregate(hot_keys.only(df), [*hot_keys.keys, LANE], **summary_exprs)
    return project(summary_df, *hot_keys.keys, LANE, **carry_exprs)


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    identity: Sequence[str],
    stand_in: DataFrame | None = None,
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` in ascending ``order``.

    ``order`` must be unique within a group. See ``HotKeys.find`` for ``identity``. If given,
    ``stand_in`` is sampled for hot keys instead: a cheaper DataFrame with a similar key distribution.
    """
    hot_keys = HotKeys.find(df if stand_in is None else stand_in, keys, identity, order)
    salted_df, partition_keys = (
        (hot_keys.cut(df), [*keys, LANE]) if hot_keys else (df, keys)
    )
    windows = _window_specs(partition_keys, order)
    local_exprs = {
        f"_local_{name}": func.local.format(**windows)
        for name, func in functions.items()
    }
    # Run the window's own shuffle and sort before evaluating its arguments, to keep rows narrow.
    windowed_df = project(
        salted_df.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, *order
        ),
        "*",
        **local_exprs,
    )
    if hot_keys:
        windowed_df = windowed_df.join(
            F.broadcast(_cross_salt_aggregates(hot_keys, salted_df, functions)),
            partition_keys,
            "left",
        )
    result_exprs = {
        name: func.combine.format(
            local=f"_local_{name}", carry=f"_carry_{name}" if hot_keys else "NULL"
        )
        for name, func in functions.items()
    }
    return project(windowed_df, *df.columns, **result_exprs)
