"""Hot keys are salted, and the results match unsalted joins and windows."""

import pytest

from changefold.frames import aggregate, project
from changefold.operators import skew, windows
from changefold.operators.dedup import deduplicate_deliveries
from changefold.operators.skew import LANE, HotKeys, lookup_join
from tests.support import bag, frame, physical_plan

NUM_ROWS = 300_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Key 0 has a third of the rows. Most ``at`` values are equal; one is an extreme outlier."""
    return project(
        spark.range(0, NUM_ROWS, 1, 4),
        "id",
        key="IF(id % 3 = 0, 0, 1 + id DIV 7)",
        at=f"CASE WHEN id = 3 THEN {2**62} WHEN id % 10 < 8 THEN 5 ELSE pmod(hash(id), 1000) END",
    )


def max_salted_group_size(salted_df):
    sizes = aggregate(salted_df, ["key", LANE], size="count(*)")
    return aggregate(sizes, [], size="max(size)").first().size


def test_salting_splits_hot_key_into_small_groups(skewed):
    hot_keys = HotKeys.find(skewed, ["key"], identity=["id"], order=["at", "id"])
    assert bag(hot_keys.table.select("key")) == bag([(0,)])
    assert max_salted_group_size(hot_keys.scatter(skewed)) < NUM_ROWS / 20
    assert max_salted_group_size(hot_keys.cut(skewed)) < NUM_ROWS / 20


def test_hot_key_with_identical_rows_is_detected_and_salted(spark):
    df = project(spark.range(0, NUM_ROWS, 1, 32), key="IF(id % 3 = 0, 0, id)")
    assert max_salted_group_size(HotKeys.find(df, ["key"]).scatter(df)) < NUM_ROWS / 10


def test_uniform_data_has_no_hot_keys(skewed):
    assert not HotKeys.find(skewed.filter("key > 0"), ["key"], identity=["id"])


def test_broadcast_table_stays_bounded_with_many_large_keys(spark, narrow_lanes):
    df = project(spark.range(NUM_ROWS), "id", key="id % 50")
    hot_keys = HotKeys.find(df, ["key"], identity=["id"])
    assert (
        aggregate(hot_keys.table, [], extra="sum(_lanes - 1)").first().extra
        <= skew.MIN_LANES
    )


def test_range_salted_windows_match_unsalted_windows(skewed):
    actual_df = windows.add_window_columns(
        skewed,
        keys=["key"],
        order=["at", "id"],
        identity=["id"],
        place=windows.row_number(),
        size=windows.group_size(),
        least=windows.group_min("hash(id)"),
        greatest=windows.group_max("hash(id)"),
        so_far=windows.max_before("hash(id)"),
        following=windows.next_value("id"),
    )
    window = "PARTITION BY key ORDER BY at, id"
    expected_df = project(
        skewed,
        "*",
        place=f"bigint(row_number() OVER ({window}))",
        size="count(*) OVER (PARTITION BY key)",
        least="min(hash(id)) OVER (PARTITION BY key)",
        greatest="max(hash(id)) OVER (PARTITION BY key)",
        so_far=f"max(hash(id)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        following=f"lead(id) OVER ({window})",
    )
    assert bag(actual_df) == bag(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, narrow_lanes, how):
    keys = [1] * 40 + [2] * 30 + [None] * 20 + [3, 4]
    df = frame(
        spark,
        [(key, index // 3) for index, key in enumerate(keys)],
        "key INT, value INT",
    )
    lookup_df = frame(
        spark, [(1, "hot"), (3, None), (9, "unused")], "key INT, label STRING"
    )
    assert HotKeys.find(df, ["key"])
    assert bag(lookup_join(df, lookup_df, ["key"], how)) == bag(
        df.join(lookup_df, "key", how)
    )


def test_partial_deduplication_runs_before_shuffle(skewed):
    deliveries = project(skewed, event_id="key", arrival_ord="id")
    map_side_plan = physical_plan(deduplicate_deliveries(deliveries)).split("Exchange")[
        1
    ]
    assert "WindowGroupLimit" in map_side_plan and "Partial" in map_side_plan
