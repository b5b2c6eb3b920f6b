"""Similar tables are compared without shuffling their rows or missing any difference."""

import re

import pytest

from changefold.operators.diff import count_rare_differences
from changefold.plans.compare import compare_deliveries
from changefold.plans.run import measure_reapply_drift, replay_feed
from changefold.sources.workspace import Workspace
from tests import sample
from tests.support import bag, physical_plan
from tests.test_replay import sample_feed

SCHEMA = "run INT, a STRING, b STRING, tags ARRAY<STRING>"
SHARED_ROWS = [(i % 2, f"a{i}", None, []) for i in range(600)]


@pytest.mark.parametrize(
    ("old", "new", "drift"),
    [
        ([], [], 0),
        ([(1, "x", None, None)], [(1, None, "x", None)], 2),
        ([(1, "x", "", ["y", None])], [(1, "x", "", [None, "y"])], 2),
        ([], [SHARED_ROWS[1]] * 2, 2),
    ],
)
def test_shifted_nulls_and_extra_duplicates_count_as_drift(spark, old, new, drift):
    before, after = (
        spark.createDataFrame(SHARED_ROWS + rows, SCHEMA) for rows in (old, new)
    )
    counts_df = count_rare_differences(
        before, after.select(*reversed(after.columns)), ["run"]
    )
    assert bag(counts_df) == bag(
        [(0, 300, 300, 0), (1, 300 + len(old), 300 + len(new), drift)]
    )


def test_idempotent_reapply_drift_check_does_not_shuffle_state_or_ledger(spark):
    with Workspace(spark) as workspace:
        events, tables = replay_feed(sample_feed(spark), workspace)
        drift = measure_reapply_drift(tables, events, "B3", workspace)
        assert [row.drift_rows for row in drift.collect()] == [0, 0, 0]
    final_plan = physical_plan(drift).partition("== Initial Plan ==")[0]
    assert not re.search(r"hashpartitioning\((event_id|product_id)", final_plan)


def test_comparison_preserves_field_boundaries_with_control_characters(spark, tmp_path):
    # The corrupt values are synthetic test data.
    header = sample.STATE.partition("\n")[0]
    payloads = {"a": ("x\0,1", "\1\1,1"), "b": ("x,\0001", "\0,1")}
    folders = []
    for name, (p1_payload, p2_payload) in payloads.items():
        text = f"{header}\nP1,{p1_payload},false,1,0,E1\nP2,{p2_payload},false,1,0,E2\n"
        folders.append(
            sample.write_files(tmp_path / name, {"catalog_state.csv": text.encode()})
        )
    differences = compare_deliveries(spark, *folders).select(
        "row_key", "differing_fields"
    )
    assert bag(differences) == bag([("P1", "name;price"), ("P2", "name")])
