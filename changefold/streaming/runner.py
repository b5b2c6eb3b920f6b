"""Write a stream to a ``Store`` with exactly one commit per micro-batch.

Job state (event IDs, tombstones, markers) never expires and can be as large as the data, so it is
persisted in the store's tables rather than in Spark's state store with a watermark.

Spark may replay a micro-batch after a failure. To make writes idempotent, each commit records its
batch ID, and batches that are already committed are skipped. The checkpoint is saved inside the
store's directory, so the checkpoint and tables are retained, moved and backed up together.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changefold.sources.store import Draft, Store, Version

# Stages the changes from one micro-batch in the draft, which the runner then commits.
Step = Callable[[Draft, DataFrame], None]


def trigger_number(draft: Draft) -> int:
    """Return the zero-based ID of the micro-batch being processed."""
    return draft.notes["trigger"]


def start_stream(
    stream: DataFrame,
    store: Store,
    step: Step,
    trigger: Mapping[str, Any] | None = None,
    on_commit: Callable[[Version], None] | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that commits each micro-batch to the store atomically.

    Args:
        trigger: Arguments for ``DataStreamWriter.trigger``, such as ``{"availableNow": True}``.
        on_commit: Callback invoked with each new version, for example to notify consumers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        head = Store(batch_df.sparkSession, store.root).head()
        if head.notes.get("stream", query_id) != query_id:
            raise RuntimeError(
                f"the saved progress in {store.root} is not that of its tables"
            )
        if batch_id <= head.notes.get("trigger", -1):
            return
        with Draft(head) as draft:
            draft.notes.update(stream=query_id, trigger=batch_id)
            step(draft, batch_df)
        if on_commit:
            on_commit(draft.preview())

    writer = stream.writeStream.foreachBatch(process_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/_progress").start()
