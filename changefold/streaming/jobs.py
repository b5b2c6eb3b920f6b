"""Predefined streaming jobs that read from a landing directory and update a store."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changefold.plans.stored import load_baseline
from changefold.sources.store import Draft, Store
from changefold.sources.tables import read_table, read_table_stream
from changefold.spec import BatchPlan
from changefold.streaming import apply, intake, readiness
from changefold.streaming.runner import start_stream

_INTAKE_STEPS = {
    "events": intake.store_events,
    "intake-counts": intake.count_intake,
    "late-events": intake.alert_late_events,
}
_STATE_STEPS = {
    "state": apply.merge_changes,
    "batches": apply.apply_declared_batches,
    "live-batches": partial(apply.apply_declared_batches, by_arrival=True),
    "triggers": apply.apply_each_trigger,
}
STREAM_JOBS = (*_INTAKE_STEPS, *_STATE_STEPS, "readiness")


def start_job(
    job_name: str,
    data_dir: str,
    landing_dir: str,
    store: Store,
    trigger: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start or resume one of ``STREAM_JOBS``. A new store is first initialized from ``data_dir``.

    Args:
        data_dir: Directory containing the baseline or manifest, and the batch plan. The plan is
            reloaded on every trigger so that batches can be declared while the stream runs.
        landing_dir: Directory of incoming Parquet files: CDC events, or file rows for ``readiness``.
        trigger: Trigger options passed to ``start_stream``.
    """
    spark = store.spark
    is_new_store = store.head().number == 0
    if job_name == "readiness":
        if is_new_store:
            with store.draft() as draft:
                readiness.register_manifest(
                    draft, read_table(spark, data_dir, "handover_manifest")
                )
        files = read_table_stream(spark, landing_dir, "handover_files")
        return start_stream(files, store, readiness.track_landings, trigger)

    def step(draft: Draft, raw_df: DataFrame) -> None:
        plan = BatchPlan.from_table(read_table(draft.spark, data_dir, "batch_plan"))
        (_INTAKE_STEPS | _STATE_STEPS)[job_name](plan)(draft, raw_df)

    if is_new_store and job_name in _STATE_STEPS:
        with store.draft() as draft:
            load_baseline(draft, read_table(spark, data_dir, "base_catalog"))
    return start_stream(
        read_table_stream(spark, landing_dir, "cdc_events"), store, step, trigger
    )
