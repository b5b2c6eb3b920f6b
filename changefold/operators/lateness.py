"""Metrics for late, out-of-order events.

A key's *high-water mark* is the highest position among its events so far, in arrival order. An
event that arrives below it is late, and its *lag* is the difference in the leading position field.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.operators.windows import max_before, add_window_columns
from changefold.spec import CATALOG, TableSpec

# A KLL sketch of this size has a rank error below 0.1%. It stores integers, whereas
# ``percentile_approx`` would round large lags to the nearest double.
_SKETCH_SIZE = 4_096


def with_lateness(events: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Add ``mark_event_id`` and ``lag`` to every event. Both are null unless the event is late."""
    position = f"struct({', '.join(spec.position)})"
    with_high_water_mark = add_window_columns(
        events,
        keys=spec.row_key,
        order=["arrival_ord"],
        identity=spec.event_key,
        _mark=max_before(position),
    )
    is_late = f"_mark > {position}"
    leading_col = spec.position[0]
    return project(
        with_high_water_mark,
        *events.columns,
        mark_event_id=f"IF({is_late}, _mark.{spec.event_id}, NULL)",
        lag=f"IF({is_late}, _mark.{leading_col} - {leading_col}, NULL)",
    )


def lateness_by_batch(
    events: DataFrame, batches: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return each batch's event count, late event count, position range and maximum lag."""
    leading_col = spec.position[0]
    return aggregate(
        union(with_lateness(events, spec), project(batches, *spec.batch_key)),
        spec.batch_key,
        event_count=f"count({spec.event_id})",
        late_events="count(lag)",
        min_position=f"min({leading_col})",
        max_position=f"max({leading_col})",
        max_lag="max(lag)",
    )


def lag_percentiles(
    events: DataFrame, percentiles: Sequence[int], spec: TableSpec = CATALOG
) -> DataFrame:
    """Estimate the ``lag`` at each ``percentile`` for every batch that has late events."""
    percentile_array = (
        f"array({', '.join(str(int(percentile)) for percentile in percentiles)})"
    )
    fraction_array = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    per_batch = aggregate(
        with_lateness(events, spec).filter("lag IS NOT NULL"),
        spec.batch_key,
        late_events="count(*)",
        sketch=f"kll_sketch_agg_bigint(lag, {_SKETCH_SIZE})",
    )
    lag_array = f"kll_sketch_get_quantile_bigint(sketch, {fraction_array})"
    exploded = project(
        per_batch,
        "*",
        f"inline(arrays_zip({percentile_array}, {lag_array})) AS (percentile, lag)",
    )
    return project(exploded, *spec.batch_key, "percentile", "late_events", "lag")
