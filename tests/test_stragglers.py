"""Tests that on-time and late events are resolved in one shuffle, even when a hot key is split."""

import random

import pytest

from changefold.operators import skew
from changefold.operators.stragglers import decide_events_in_order
from changefold.sources.tables import STATE_SCHEMA
from changefold.sources.workspace import keep
from tests.support import bag, frame, physical_plan

SCHEMA = """event_id STRING, batch_id STRING, product_id STRING, op STRING, source_lsn BIGINT,
    event_seq INT, moment INT, is_straggler BOOLEAN"""


@pytest.mark.parametrize("lane_width", [2, 110])
def test_hot_key_winners_and_prior_state_are_resolved_in_one_shuffle(
    spark, narrow_lanes, written_plans, monkeypatch, lane_width
):
    monkeypatch.setattr(skew, "SAMPLES_PER_LANE", lane_width)
    rng, rows = random.Random(3), []
    for index, lsn in enumerate(rng.sample(range(1000), 200)):
        batch = rng.randrange(4)
        delay = rng.choice([0, 1 + 10 * index])
        moment = 500 * batch + (delay and delay + batch)
        rows.append(
            (
                f"E{index}",
                f"B{batch}",
                "P1",
                "U",
                lsn + 1000 * (moment // 300),
                0,
                moment,
            )
        )
    events_df = keep(frame(spark, [(*row, row[6] % 500 > 0) for row in rows], SCHEMA))
    hot_keys = skew.HotKeys.find(
        events_df, ["product_id"], ["event_id"], ["moment", "event_id"]
    )
    assigned_salts, replicated_salts = (
        set(bag(transform(events_df).select(skew.LANE)))
        for transform in (hot_keys.cut, hot_keys.replicate)
    )
    assert assigned_salts == replicated_salts
    decisions_df = decide_events_in_order(
        frame(spark, [], STATE_SCHEMA), events_df, events_df.limit(0), keep=keep
    )
    assert (
        "".join([*written_plans, physical_plan(decisions_df)]).count(
            "REPARTITION_BY_COL"
        )
        == 1
    )
    assert bag(
        decisions_df.select("event_id", "winner.last_lsn", "prior.last_lsn")
    ) == bag(
        (
            event_id,
            max(row[4] for row in rows if row[1] == batch_id and row[6] <= moment),
            max((row[4] for row in rows if row[6] < moment), default=None),
        )
        for event_id, batch_id, *_, moment in rows
    )
