"""Approximate results stay within their error bounds, and the median is exact."""

import bisect
import random
import statistics
from collections import Counter, defaultdict

import pytest

from changefold.frames import project
from changefold.operators.key_filter import BloomFilter
from changefold.operators.lateness import lag_percentiles
from changefold.operators.outliers import exact_median, flag_outliers
from changefold.operators.sketches import find_frequent_values
from changefold.plans.known_keys import load_filter, save_filter
from changefold.queries import estimates
from changefold.sources.store import Store
from tests import model
from tests.support import bag, frame, read_rows


@pytest.fixture(params=["medium_data", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def batch_order(folder):
    return [
        batch
        for batch, _ in sorted(read_rows(folder, "batch_plan"), key=lambda row: row[1])
    ]


@pytest.fixture
def deliveries(folder, batch_order):
    return model.valid_deliveries(read_rows(folder, "cdc_events"), batch_order)


def test_distinct_counts_are_within_five_percent(
    spark, folder, batch_order, deliveries
):
    rows = estimates.approx_batch_cardinality(spark, folder).collect()
    assert sorted(row.batch_id for row in rows) == sorted(["", *batch_order])
    for batch, count, approx_events, approx_products in rows:
        batch_events = [e for e in deliveries if batch in ("", e.batch_id)]
        assert count == len(batch_events)
        assert approx_events == pytest.approx(
            len({e.event_id for e in batch_events}), rel=0.05
        )
        assert approx_products == pytest.approx(
            len({e.product_id for e in batch_events}), rel=0.05
        )


def assert_frequent_values_reported(rows, exact_counts):
    total = exact_counts.total()
    frequent_values = {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    }
    assert frequent_values <= {row[0] for row in rows}
    for value, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[value] >= 0.005 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_finds_all_hot_products(spark, folder):
    counts = Counter(row[3] for row in read_rows(folder, "cdc_events") if row[3])
    assert_frequent_values_reported(
        estimates.approx_hot_products(spark, folder).collect(), counts
    )


def test_finds_values_at_frequency_threshold_among_rare_values(spark):
    df = project(
        spark.range(0, 200_000, 1, 5), value="string(IF(id % 100 < 30, id % 100, id))"
    )
    frequent_rows = find_frequent_values(df, "value", 0.01).collect()
    assert_frequent_values_reported(
        frequent_rows, Counter(row.value for row in df.collect())
    )


def test_lag_percentile_rank_error_is_within_one_percent(spark, folder, deliveries):
    lags = defaultdict(list)
    for event, watermark in model.late_events(model.deduplicate_deliveries(deliveries)):
        bisect.insort(lags[event.batch_id], watermark[0] - event.lsn)
    rows = estimates.approx_lateness_quantiles(spark, folder).collect()
    assert bag(row[:2] for row in rows) == bag(
        (batch, p) for batch in lags for p in (50, 90, 99)
    )
    for batch, percentile, count, lag in rows:
        ranks = [rank for rank, value in enumerate(lags[batch], 1) if value == lag]
        assert count == len(lags[batch])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 100 + 1
        )


def test_lag_beyond_double_precision_is_reported_exactly(spark):
    schema = """arrival_ord BIGINT, event_id STRING, batch_id STRING, product_id STRING,
        source_lsn BIGINT, event_seq INT"""
    events = frame(
        spark, [(1, "E1", "B1", "P", 2**62 + 3, 0), (2, "E2", "B1", "P", 2, 0)], schema
    )
    assert bag(lag_percentiles(events, [50])) == bag([("B1", 50, 1, 2**62 + 1)])


def test_screen_flags_all_seen_ids_with_few_false_positives(
    spark, folder, batch_order, deliveries
):
    last_batch = max((event.batch_id for event in deliveries), key=batch_order.index)
    seen_ids = {event.event_id for event in deliveries if event.batch_id != last_batch}
    id_counts = Counter(
        event.event_id for event in deliveries if event.batch_id == last_batch
    )
    rows = estimates.redelivery_screen(spark, folder).collect()
    flagged_ids = {row.event_id for row in rows if row.maybe_seen}
    assert bag(row[:2] for row in rows) == bag(id_counts.items())
    assert flagged_ids >= seen_ids & id_counts.keys() != set()
    assert len(flagged_ids - seen_ids) <= 0.02 * len(id_counts.keys() - seen_ids) + 3


def test_saved_bloom_filter_accepts_additional_ids(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    ids = project(spark.range(150_000), "id", name="'E' || id")
    save_filter(
        store, BloomFilter.build(ids.filter("id < 50000"), ["name"], capacity=100_000)
    )
    save_filter(store, load_filter(store).add(ids.filter("id BETWEEN 50000 AND 99999")))
    flagged_df = load_filter(store).screen(ids).filter("maybe_seen")
    assert flagged_df.filter("id < 100000").count() == 100_000
    assert flagged_df.filter("id >= 100000").count() < 0.01 * 50_000


_RNG = random.Random(2)
SAMPLES = {
    "one value": [3.5],
    "a far-apart middle pair": [-1.0, -1.0, 8.0, 9.0],
    "mostly ties": [0.0] * 500 + [-0.0, 1e-300, -2.0],
    "a cluster and far outliers": [1 + _RNG.random() * 1e-12 for _ in range(999)]
    + [-1e18, 1e18],
    "more values than bins": [_RNG.gauss(0, 1) for _ in range(20_000)],
}


@pytest.mark.parametrize("sample", SAMPLES)
def test_median_is_exact(spark, sample):
    df = frame(spark, [(value,) for value in [*SAMPLES[sample], None]], "x DOUBLE")
    assert exact_median(df, "x") == statistics.median(SAMPLES[sample])


@pytest.mark.parametrize("history", [[], [(1.0,), (1.0,), (5.0,)]])
def test_flags_no_outliers_when_dispersion_is_zero_or_undefined(spark, history):
    candidates = frame(spark, [(1000.0,)], "x DOUBLE")
    assert flag_outliers(frame(spark, history, "x DOUBLE"), candidates, "x").isEmpty()
