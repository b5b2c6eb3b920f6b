"""Retention analysis: how long event ids and tombstones were needed, measured in batches.

The library retains both indefinitely. These counts show the errors a shorter retention would cause.
"""

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project
from changefold.operators.decide import decide_winners
from changefold.spec import APPLY, CATALOG, STALE, TableSpec


def redelivery_ages(deliveries: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Count dropped duplicates (``cases``) by ``age`` in batches since the first delivery.

    Requires ``batch_ord``. A duplicate in the first delivery's batch or an earlier one has age 0.
    """
    per_batch = aggregate(
        deliveries,
        [*spec.event_key, "batch_ord"],
        copies="count(*)",
        arrived="min(arrival_ord)",
    )
    arrival_window = f"(PARTITION BY {', '.join(spec.event_key)} ORDER BY arrived)"
    with_age = project(
        per_batch,
        *spec.scope,
        age=f"greatest(batch_ord - first(batch_ord) OVER {arrival_window}, 0)",
        dropped=f"copies - int(row_number() OVER {arrival_window} = 1)",
    )
    return aggregate(
        with_age.filter("dropped > 0"), [*spec.scope, "age"], cases="sum(dropped)"
    )


def blocked_write_ages(
    state: DataFrame, events: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Count stale writes blocked by a tombstone (``cases``), by tombstone ``age`` in batches."""
    running_window = f"(PARTITION BY {', '.join(spec.row_key)} ORDER BY batch_ord)"
    with_age = project(
        decide_winners(state, events, spec.without_payload()),
        "*",
        age=f"batch_ord - max(IF(decision = '{APPLY}', batch_ord, 0)) OVER {running_window}",
    )
    blocked = with_age.filter(
        f"decision = '{STALE}' AND prior.is_deleted AND NOT version.is_deleted"
    )
    return aggregate(blocked, [*spec.scope, "age"], cases="count(*)")
