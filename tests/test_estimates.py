"""Validate approximate results against exact ones, and predictions against held-out weeks."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col, xxhash64

from rowtide.functions.times import moment
from rowtide.operators import forecasts, sketches
from rowtide.plans import estimates
from rowtide.plans.common import SNAPSHOT_TIME, load_snapshot_and_changes
from rowtide.plans.common_sql import CHANGE_CTES, MESSAGE_CTES, integer_sql
from tests.support import row_multiset, local_path, row_changes, run_sql, collect_tuples

NEXT_WEEK = datetime(2024, 3, 22)


@pytest.fixture(params=["awkward", "sf0.1"])
def tables(request, awkward, data_dir) -> str:
    return awkward if request.param == "awkward" else str(data_dir / request.param)


def test_approx_distinct_id_counts_are_within_five_percent(spark, tables):
    exact_sql = f"""WITH {CHANGE_CTES},
        ids AS (SELECT DISTINCT committed_at::DATE AS day, id FROM changes)
        SELECT day, count(*),
            (SELECT count(DISTINCT id) FROM ids week WHERE week.day BETWEEN ids.day - 6 AND ids.day)
        FROM ids GROUP BY day ORDER BY day"""
    actual = sorted(collect_tuples(estimates.approx_changed_ids(spark, tables)))
    for estimate, exact in zip(
        actual, collect_tuples(run_sql(tables, exact_sql)), strict=True
    ):
        assert estimate[0] == exact[0]
        assert estimate[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    commit_ms_sql = integer_sql("json_extract(doc, '$.payload.source.ts_ms')")
    exact_sql = f"""WITH {MESSAGE_CTES}
        SELECT topic, msg_time::DATE,
            list_sort(list(epoch_ms(date_trunc('millisecond', msg_time)) - {commit_ms_sql}))
        FROM messages WHERE op != 'r' AND {commit_ms_sql} >= 0 GROUP BY ALL"""
    actual = sorted(collect_tuples(estimates.approx_capture_lag(spark, tables)))
    for row, (*group, lags) in zip(
        actual, sorted(collect_tuples(run_sql(tables, exact_sql))), strict=True
    ):
        assert (*row[:3], row[-1]) == (*group, len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), row[3:6]):
            assert lag in lags
            assert bisect_left(lags, lag) <= (quantile + 0.005) * len(lags)
            assert bisect_right(lags, lag) >= (quantile - 0.005) * len(lags)


def test_approx_hot_keys_includes_all_hot_keys_and_excludes_rare_keys(spark, tables):
    exact_sql = f"""WITH {MESSAGE_CTES}
        SELECT topic, msg_partition, id, count(*),
            (sum(count(*)) OVER (PARTITION BY topic, msg_partition))::BIGINT
        FROM decoded GROUP BY 1, 2, 3"""
    exact = {row[:3]: row[3:] for row in collect_tuples(run_sql(tables, exact_sql))}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(estimates.approx_hot_keys(spark, tables))
    }
    assert {
        key for key, (count, size) in exact.items() if count >= 0.005 * size
    } <= actual.keys()
    for key, (estimate, size) in actual.items():
        assert exact[key][1] == size
        assert exact[key][0] >= 0.004 * size
        assert abs(exact[key][0] - estimate) <= 0.001 * size


def test_partition_lookup_has_no_false_negatives_and_few_false_positives(spark, tables):
    deleted_ids_sql = "SELECT id FROM row_changes WHERE op = 'd'"
    stored = set(
        collect_tuples(
            run_sql(tables, "SELECT id, updated_at::DATE FROM lake_customers")
        )
    )
    ids = {row[0] for row in collect_tuples(run_sql(tables, deleted_ids_sql))}
    days = {day for _, day in stored}
    exact = {pair for pair in stored if pair[0] in ids}
    actual = collect_tuples(estimates.approx_partition_lookup(spark, tables))
    assert exact <= {*actual} and len(actual) == len({*actual})
    assert all(customer_id in ids and day in days for customer_id, day in actual)
    assert len(actual) - len(exact) <= 0.01 * (len(ids) * len(days) - len(exact))


def test_daily_fingerprints_use_under_two_bytes_per_id(spark, folder):
    id_count = 200_000
    columns = {"id": xxhash64("id"), "updated_at": moment(NEXT_WEEK)}
    day_df = spark.range(id_count).withColumns(columns)
    sketches.daily_fingerprints(day_df).write.options(
        **sketches.DELTA_ENCODING
    ).parquet(str(folder))
    assert (
        sum(part.stat().st_size for part in local_path(folder).glob("part-*"))
        < 2 * id_count
    )


def check_chunks(chunks: list[tuple], ids: list[int]) -> None:
    assert [chunk[0] for chunk in chunks] == list(range(1, min(len(ids), 32) + 1))
    start = 0
    for _, first_id, last_id, count in chunks:
        assert (first_id, last_id) == (ids[start], ids[start + count - 1])
        assert abs(count - len(ids) / 32) <= len(ids) / 320 + 1
        start += count
    assert start == len(ids)


def test_snapshot_chunks_are_balanced(spark, tables):
    ids = run_sql(tables, "SELECT id FROM source_customers ORDER BY id")[
        "id"
    ].to_pylist()
    check_chunks(
        sorted(collect_tuples(estimates.approx_snapshot_chunks(spark, tables))), ids
    )


@pytest.mark.parametrize("count", [0, 1, 31, 33, 300_000])
def test_chunks_are_balanced_for_ids_beyond_double_precision(spark, count):
    ids = range(2**62, 2**62 + count)
    check_chunks(
        sorted(
            collect_tuples(
                sketches.balanced_id_ranges(spark.range(ids.start, ids.stop), 32)
            )
        ),
        ids,
    )


def run_and_check_forecast(spark, dataset_dir: str) -> tuple[dict, list[tuple]]:
    """Validate the forecast's exact columns and return actual hourly counts and forecast rows."""
    hourly_sql = f"""WITH {CHANGE_CTES}
        SELECT date_trunc('hour', committed_at), count(*) FROM changes GROUP BY 1"""
    counts = dict(collect_tuples(run_sql(dataset_dir, hourly_sql)))
    rows = sorted(collect_tuples(estimates.forecast_change_volume(spark, dataset_dir)))
    hours = [NEXT_WEEK + timedelta(hours=offset) for offset in range(168)]
    assert [row[:2] for row in rows] == [(hour, counts.get(hour, 0)) for hour in hours]
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    return counts, rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_weekly_mean_baseline(spark, data_dir, scale):
    counts, rows = run_and_check_forecast(spark, str(data_dir / scale))
    hours, actual, predicted = zip(*rows)

    def mean_absolute_error(predictions) -> float:
        return fmean(
            abs(prediction - count) for prediction, count in zip(predictions, actual)
        )

    baseline = [
        fmean(counts.get(hour - timedelta(weeks=n), 0) for n in (1, 2, 3))
        for hour in hours
    ]
    assert mean_absolute_error(predicted) < mean_absolute_error(baseline)


def test_forecast_preserves_recurring_weekly_spike(spark):
    hour_sql = "id div 100 * 168 + if(id % 100 < 60, 30, id % 100)"
    changes = spark.range(400).selectExpr(
        "id AS lsn",
        "'u' AS op",
        "struct(id) AS new_row",
        f"timestampadd(HOUR, {hour_sql}, TIMESTAMP_NTZ '{SNAPSHOT_TIME}') AS committed_at",
    )
    forecast = collect_tuples(
        forecasts.forecast_hourly_changes(changes, NEXT_WEEK, weeks=3)
    )
    assert all(actual == predicted for _, actual, predicted in forecast)


def area_under_curve(scores, labels) -> float:
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = (score for score, label in zip(scores, labels) if label)
    mean_rank = (
        fmean(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return mean_rank / len(negatives)


def run_and_check_probabilities(spark, dataset_dir: str) -> list[tuple]:
    exact_sql = f"""WITH {CHANGE_CTES}
        SELECT id, count(*) FILTER (committed_at < '2024-03-22'),
            count(*) FILTER (committed_at >= '2024-03-22' AND committed_at < '2024-03-29') > 0
        FROM source_customers LEFT JOIN changes USING (id) GROUP BY id"""
    rows = collect_tuples(estimates.predict_changing_rows(spark, dataset_dir))
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        run_sql(dataset_dir, exact_sql)
    )
    assert all(0 <= prob <= 1 for *_, prob in rows)
    return rows


def test_predictions_handle_edge_case_data(spark, awkward):
    run_and_check_forecast(spark, awkward)
    run_and_check_probabilities(spark, awkward)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_change_probabilities_outperform_count_and_constant_baselines(
    spark, data_dir, scale
):
    _, past_counts, labels, probs = zip(
        *run_and_check_probabilities(spark, str(data_dir / scale))
    )
    base_rate = fmean(labels)
    assert area_under_curve(probs, labels) > area_under_curve(past_counts, labels)
    assert fmean(
        (prob - label) ** 2 for prob, label in zip(probs, labels)
    ) < base_rate * (1 - base_rate)


def test_predictions_have_no_leakage_from_held_out_week(spark, awkward):
    snapshot, changes = load_snapshot_and_changes(spark, awkward)

    def predict(change_log):
        volume_df = forecasts.forecast_hourly_changes(change_log, NEXT_WEEK, weeks=3)
        probs_df = forecasts.predict_change_probabilities(
            snapshot, change_log, SNAPSHOT_TIME, NEXT_WEEK
        )
        return row_multiset(volume_df.drop("actual")), row_multiset(
            probs_df.drop("changed")
        )

    past_changes = changes.filter(col("committed_at") < moment(NEXT_WEEK))
    assert predict(changes) == predict(past_changes)


def test_prior_fit_receives_uncapped_counts_for_high_volume_customers(
    spark, monkeypatch
):
    fit_inputs = []
    original_fit = forecasts._fit_prior

    def record_and_fit(customers, weeks):
        fit_inputs.extend(collect_tuples(customers.select("id", "past")))
        return original_fit(customers, weeks)

    monkeypatch.setattr(forecasts, "_fit_prior", record_and_fit)
    changes = row_changes(
        spark, *((n, "u", int(n < 900), None, SNAPSHOT_TIME) for n in range(1150))
    )
    probs_df = forecasts.predict_change_probabilities(
        spark.range(3), changes, SNAPSHOT_TIME, NEXT_WEEK
    )
    assert sorted(fit_inputs) == [(0, 250), (1, 900), (2, 0)]
    assert collect_tuples(probs_df.orderBy("probability").select("id")) == [
        (2,),
        (0,),
        (1,),
    ]
