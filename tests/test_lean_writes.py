"""Writing tables and reapplying a batch avoid unnecessary shuffles and scans."""

import re

import pyarrow.parquet as pq
import pytest

from changefold.operators.replay import apply_batch
from changefold.plans.run import replay_feed
from changefold.sources.tables import FILES_PER_TASK, write_table
from changefold.sources.workspace import Workspace
from tests.support import bag
from tests.test_replay import sample_feed


@pytest.mark.parametrize("partitions", [3, FILES_PER_TASK + 1, None])
def test_write_skips_shuffle_only_for_few_partitions(
    spark, tmp_path, written_plans, partitions
):
    df = spark.range(30).selectExpr("id", "string(id % 3) AS batch_id")
    assert bag(write_table(df, str(tmp_path / "table"), "batch_id", partitions)) == bag(
        df
    )
    assert ("Exchange" in written_plans[0]) == (partitions != 3)
    metadata = pq.read_metadata(next(tmp_path.rglob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_reapply_scans_other_batches_only_for_undecided_events(spark, written_plans):
    with Workspace(spark) as workspace:
        events, tables = replay_feed(sample_feed(spark), workspace)
        written_plans.clear()
        apply_batch(tables, events, "B3", keep=workspace.keep)
        id_scan_pattern = r"FileScan parquet \[event_id#\d+(?:,batch_id#\d+)?\].*"
        scans = re.findall(id_scan_pattern, "\n".join(written_plans))
        assert scans and all(
            re.search(r"DataFilters: \[[^]]*batch_id#", scan) for scan in scans
        )

        mislabeled = tables._replace(
            ledger=tables.ledger.replace("B3", "B2", "batch_id")
        )
        assert apply_batch(
            mislabeled, events, "B3", keep=workspace.keep
        ).added_decisions.isEmpty()
