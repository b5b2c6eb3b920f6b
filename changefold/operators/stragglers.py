"""Compute outcomes for batches and their late events (stragglers), which arrive after batch close."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.functions.versions import event_version
from changefold.operators.decide import derive_event_outcomes
from changefold.operators.key_filter import BloomFilter
from changefold.operators.skew import LANE, HotKeys
from changefold.spec import CATALOG, TableSpec


def _max_position_sql(spec: TableSpec) -> str:
    return f"max(struct({', '.join(spec.position)}, op))"


def _cross_salt_context(
    salted_df: DataFrame, hot_keys: HotKeys, spec: TableSpec
) -> DataFrame:
    """Return the context rows that each salt bucket of a hot key needs from the other buckets.

    There are at most two per batch: the winning event at batch close, and the late event with the
    highest position in the preceding buckets.
    """
    batch_keys = [*spec.row_key, "batch_id"]
    hot_df = hot_keys.only(salted_df)
    on_time_df = hot_df.filter("NOT is_straggler")
    late_df = hot_df.filter("is_straggler")
    on_time_max_df = aggregate(
        on_time_df, [*batch_keys, "moment"], _best=_max_position_sql(spec)
    )
    late_max_df = aggregate(late_df, [*batch_keys, LANE], _best=_max_position_sql(spec))
    running_max = (
        f"max(_best) OVER (PARTITION BY {', '.join(batch_keys)} ORDER BY {LANE})"
    )
    filled_df = hot_keys.pass_on(
        project(late_max_df, *batch_keys, LANE, _best=running_max), batch_keys
    )
    return project(
        union(hot_keys.replicate(on_time_max_df), filled_df),
        "* EXCEPT (_best)",
        "_best.*",
    )


def decide_events_in_order(
    state_df: DataFrame,
    events_df: DataFrame,
    processed_df: DataFrame,
    spec: TableSpec = CATALOG,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Compute the outcomes of ``decide_events``, evaluating each event as of its ``moment``.

    On-time events share the moment their batch closes, while each late event has its own. An
    event's ``winner`` is the highest version so far for its batch and key, and its ``prior`` is the
    key's highest earlier version. Both are running maxima over one shuffle, with hot keys salted.

    Args:
        state_df: The state before the first moment. May contain multiple rows per key.
        events_df: Events with ``moment`` and ``is_straggler``. Key columns are read several times.
        processed_df: Previously processed events from the batches the late events belong to.
    """
    batch_keys = [*spec.row_key, "batch_id"]
    hot_keys = HotKeys.find(
        events_df, spec.row_key, spec.event_key, ["moment", spec.event_id]
    )
    late_key_filter = BloomFilter.broadcast(
        events_df.filter("is_straggler"), batch_keys, keep
    )
    candidates_df = late_key_filter.screen(processed_df).filter("maybe_seen")
    past_max_df = project(
        aggregate(candidates_df, batch_keys, _best=_max_position_sql(spec)),
        *batch_keys,
        "_best.*",
    )
    position_aliases = dict(zip(spec.position, spec.state_position, strict=True))
    initial_df = project(
        state_df, *spec.row_key, **position_aliases, op="IF(is_deleted, 'D', 'U')"
    )
    # Rows with a null ``is_straggler`` only supply a version. Rows with a null moment sort first.
    salted_df = hot_keys.cut(events_df)
    combined_df = union(
        salted_df,
        hot_keys.replicate(
            union(initial_df, project(past_max_df, "*", _is_past="true"))
        ),
    )
    if hot_keys:
        combined_df = union(combined_df, _cross_salt_context(salted_df, hot_keys, spec))

    partition_by = ", ".join([*spec.row_key, LANE])
    order_by = "moment, _alone"
    batch_window = f"OVER (PARTITION BY {partition_by}, batch_id ORDER BY {order_by})"
    key_window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    frame_prefix = f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    version = event_version(spec.without_payload(), is_stored="batch_id IS NULL")
    tiebreaker = f"IF(is_straggler, {spec.event_id}, NULL)"
    partitioned_df = project(
        combined_df.repartition(*spec.row_key, LANE), "*", _alone=tiebreaker
    )
    ranked_df = project(
        partitioned_df, "*", winner=f"max({version}) {batch_window}"
    ).filter("_is_past IS NULL")
    # Only a moment's first row is preceded solely by earlier moments. Its peers reuse its result.
    is_first = f"row_number() OVER ({key_window}) = rank() OVER ({key_window})"
    prior_version = (
        f"IF({is_first}, max({version}) OVER ({frame_prefix} 1 PRECEDING), NULL)"
    )
    versions_df = project(
        project(ranked_df, "*", _seen=prior_version),
        *events_df.columns,
        "winner",
        version=version,
        prior=f"max(_seen) OVER ({frame_prefix} CURRENT ROW)",
    )
    return derive_event_outcomes(versions_df.filter("is_straggler IS NOT NULL"), spec)
