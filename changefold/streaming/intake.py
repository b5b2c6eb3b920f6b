"""Streaming steps that ingest raw CDC events in arrival order, regardless of trigger boundaries."""

from functools import partial

from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, sum_expressions, union
from changefold.operators.dedup import deduplicate_deliveries
from changefold.operators.intake import rejected_deliveries, valid_deliveries
from changefold.operators.lateness import with_lateness
from changefold.operators.merge import newest_events
from changefold.plans.stored import load_events, record_event_ids, filter_unseen_events
from changefold.session import run_concurrently
from changefold.sources.store import Draft, Version
from changefold.sources.workspace import Workspace
from changefold.spec import CATALOG, BatchPlan
from changefold.streaming.runner import Step

_WATERMARK_COLUMNS = (*CATALOG.key, *CATALOG.position)


def _new_events(draft: Draft, raw_df: DataFrame, plan: BatchPlan) -> DataFrame:
    """Return the first valid delivery of each event that is not already in ``event_ids``."""
    return filter_unseen_events(
        draft.base, deduplicate_deliveries(valid_deliveries(raw_df, plan))
    )


def store_events(plan: BatchPlan) -> Step:
    """Append deduplicated events to ``events`` and invalid rows to ``rejected_events``."""
    return partial(load_events, plan=plan)


def count_intake(plan: BatchPlan) -> Step:
    """Append invalid rows to ``quarantine`` and update per-batch totals in ``intake_counts``.

    Rows without a declared batch are counted under an empty-string ``batch_id``.
    """
    batch_id_sql = f"IF({plan.declares}, batch_id, '') AS batch_id"

    def step(draft: Draft, raw_df: DataFrame) -> None:
        events = project(_new_events(draft, raw_df, plan), "event_id", "batch_id")
        accepted_df, rejected_df = run_concurrently(
            draft.spark,
            lambda: draft.append("event_ids", events, bucket_by=CATALOG.event_key),
            lambda: draft.append("quarantine", rejected_deliveries(raw_df, plan)),
        )
        metric_dfs = {
            "deliveries": raw_df,
            "invalid_rows": rejected_df,
            "new_events": accepted_df,
        }
        count_dfs = [
            project(df, batch_id_sql, f"1L AS {name}")
            for name, df in metric_dfs.items()
        ]
        if (previous_counts := draft.base.find("intake_counts")) is not None:
            count_dfs.append(previous_counts)
        counts = aggregate(
            union(*count_dfs), ["batch_id"], **sum_expressions(*metric_dfs)
        )
        redeliveries_sql = "deliveries - invalid_rows - new_events"
        draft.replace(
            "intake_counts", project(counts, "*", redeliveries=redeliveries_sql)
        )

    return step


def _find_late_arrivals(events: DataFrame, version: Version) -> DataFrame:
    """Return events that arrive behind their product's high watermark.

    Stored watermarks summarize earlier micro-batches. Their ``arrival_ord`` is null and sorts first.
    """
    if "marks" in version.tables:
        events = union(
            events, newest_events(version.lookup("marks", events, CATALOG.key))
        )
    late_df = with_lateness(events).filter("lag IS NOT NULL")
    return project(
        late_df, "event_id", "product_id", "arrival_ord", "mark_event_id", lsn_lag="lag"
    )


def alert_late_events(plan: BatchPlan) -> Step:
    """Append events that arrive behind their product's high watermark to ``alerts``."""

    def step(draft: Draft, raw_df: DataFrame) -> None:
        new_events = _new_events(draft, raw_df, plan)
        with Workspace(draft.spark) as workspace:
            events = workspace.keep(
                project(new_events, *_WATERMARK_COLUMNS, "arrival_ord")
            )
            watermarks = newest_events(project(events, *_WATERMARK_COLUMNS))
            run_concurrently(
                draft.spark,
                lambda: draft.append("alerts", _find_late_arrivals(events, draft.base)),
                lambda: draft.append(
                    "marks", watermarks, bucket_by=CATALOG.key, shrink=newest_events
                ),
                lambda: record_event_ids(draft, events),
            )

    return step
