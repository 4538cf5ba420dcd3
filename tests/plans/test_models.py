"""Tests for model predictions on holdout orders."""

import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbside import jobs
from kerbside.clock import HOLDOUT_START
from kerbside.files import HadoopPath
from kerbside.plans.models.duration import Credibility
from kerbside.plans.models.shelf import ModelRegistry
from tests.support.compare import assert_matches_statement, run_duckdb_query
from tests.support.tables import at, order

CURRENT_ORDERS_SQL = "(FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1)"
DURATIONS_SQL = f"""
    SELECT order_id, (epoch_us(delivered_time) - epoch_us(scheduled_time)) / 60e6 AS actual_minutes
    FROM {CURRENT_ORDERS_SQL} WHERE order_status = 5 AND actual_minutes > 0 AND scheduled_time {{}} '2025-03-14'
"""
BREACHES_SQL = f"""
    SELECT order_id, (delivered_time >= order_time + to_minutes(coalesce(slas[1].delivered_sla, 45)))::INT AS breached
    FROM {CURRENT_ORDERS_SQL} LEFT JOIN sellers USING (seller_id)
    WHERE order_status = 5 AND delivered_time IS NOT NULL AND order_time >= '2025-03-14'
"""
DEMAND_LEVELS_SQL = f"""
    SELECT cluster_id, count(*) / 264 FROM {CURRENT_ORDERS_SQL} JOIN service_clusters USING (cluster_id)
    WHERE scheduled_time >= '2025-03-03' AND scheduled_time < '2025-03-14' GROUP BY ALL
"""
HOURLY_ORDERS_SQL = f"""
    SELECT c.cluster_id, hour_start, count(order_id) AS actual_orders
    FROM ({DEMAND_LEVELS_SQL}) c CROSS JOIN range(TIMESTAMP '2025-03-14', TIMESTAMP '2025-03-17', INTERVAL 1 HOUR) h(hour_start)
    LEFT JOIN {CURRENT_ORDERS_SQL} o ON o.cluster_id = c.cluster_id AND date_trunc('hour', scheduled_time) = hour_start
    GROUP BY ALL
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def operation(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


def read_model_report(spark, store_dir: Path, model_name: str) -> dict:
    return ModelRegistry(HadoopPath(spark, str(store_dir)), model_name).report()


def test_delivery_time_model_beats_median_baseline(spark, operation, tmp_path):
    result = jobs.delivery_time_model(spark, operation, str(tmp_path)).toPandas()
    median = (
        run_duckdb_query(operation, DURATIONS_SQL.format("<"))
        .df()
        .actual_minutes.median()
    )
    mae, baseline_mae = (
        (result.actual_minutes - pred).abs().mean()
        for pred in (result.predicted_minutes, median)
    )
    assert mae <= 0.9 * baseline_mae
    report = read_model_report(spark, tmp_path, "delivery_time_model")
    assert (report["mean_absolute_error"], report["baseline_error"]) == pytest.approx(
        (mae, baseline_mae), rel=1e-3
    )


def test_sla_breach_model_meets_auc_threshold_and_is_calibrated(
    spark, operation, tmp_path
):
    result = jobs.sla_breach_model(spark, operation, str(tmp_path)).toPandas()
    late_risks, on_time_risks = (
        result.risk[result.breached == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(late_risks[:, None] - on_time_risks).mean() + 1) / 2
    assert auc >= 0.82
    assert result.risk.mean() == pytest.approx(result.breached.mean(), abs=0.05)
    assert read_model_report(spark, tmp_path, "sla_breach_model")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


def test_demand_forecast_beats_mean_baseline(spark, operation, tmp_path):
    result = jobs.cluster_demand_forecast(spark, operation, str(tmp_path)).toPandas()
    cluster_means = result.cluster_id.map(
        dict(run_duckdb_query(operation, DEMAND_LEVELS_SQL).fetchall())
    )
    rmse, baseline_rmse = (
        ((result.actual_orders - pred) ** 2).mean() ** 0.5
        for pred in (result.forecast_orders, cluster_means)
    )
    assert rmse <= 0.9 * baseline_rmse
    report = read_model_report(spark, tmp_path, "cluster_demand_forecast")
    assert (report["rms_error"], report["baseline_error"]) == pytest.approx(
        (rmse, baseline_rmse)
    )


@pytest.mark.parametrize(
    "name, statement, bounds",
    [
        ("delivery_time_model", DURATIONS_SQL.format(">="), (1, 1e6)),
        ("sla_breach_model", BREACHES_SQL, (0, 1)),
        ("cluster_demand_forecast", HOURLY_ORDERS_SQL, (0, 1e6)),
    ],
    ids=["minutes", "risk", "demand"],
)
def test_edge_case_rows_get_predictions_within_bounds(
    spark, awkward_dir, name, statement, bounds
):
    result = getattr(jobs, name)(spark, awkward_dir)
    assert_matches_statement(result.drop(result.columns[-1]), awkward_dir, statement)
    assert result.toPandas().iloc[:, -1].between(*bounds).all()


@pytest.mark.parametrize("name", ["delivery_time_model", "sla_breach_model"])
def test_holdout_outcomes_do_not_leak_into_predictions(spark, sample_dir, source, name):
    versions = pq.read_table(Path(sample_dir, "delivery_orders.parquet")).to_pylist()
    for version in versions:
        start_times = version["order_time"], version["scheduled_time"]
        if version["delivered_time"] and all(
            start and start >= HOLDOUT_START for start in start_times
        ):
            version.update(
                delivered_time=version["delivered_time"] + timedelta(hours=1),
                pickup_time=None,
                rider_id=1,
            )
    source.add("delivery_orders", versions)
    source.add(
        "sellers", pq.read_table(Path(sample_dir, "sellers.parquet")).to_pylist()
    )
    before, after = (
        {row[0]: row[2] for row in getattr(jobs, name)(spark, data_dir).collect()}
        for data_dir in (sample_dir, source.data_dir)
    )
    assert {order_id: after[order_id] for order_id in before} == pytest.approx(
        before, rel=1e-9
    )


def test_open_orders_are_scored_with_saved_model(source):
    def make_order(order_id: int, day: int, steps_north: int, **overrides) -> dict:
        return order(
            order_id,
            at("12:00", day),
            latitude=12.5 + steps_north / 100,
            longitude=77.5,
            **overrides,
        )

    source.add_one_of_each()
    end_times = {
        key: at("08:20", 10) + timedelta(minutes=8 * (key // 10) + key % 5 - 2)
        for key in range(60)
    }
    source.add(
        "delivery_orders",
        [
            make_order(
                key, 10, key // 10, order_status=5, delivered_time=end_times[key]
            )
            for key in end_times
        ],
    )
    source.run(jobs.sla_breach_model)
    source.add(
        "delivery_orders",
        [
            make_order(100, 17, 1),
            make_order(101, 17, 5),
            make_order(102, 17, 5, order_status=302),
        ],
    )
    near, far = source.run(jobs.score_open_orders).orderBy("order_id").collect()
    assert (near.predicted_minutes, far.predicted_minutes) == pytest.approx(
        (28, 60), abs=0.5
    )
    assert near.risk < 0.05 and far.risk > 0.95


@pytest.mark.parametrize(
    "credibility, minutes",
    [(Credibility(), 120), (Credibility(max_minutes=np.inf), 180)],
)
def test_training_durations_are_capped_at_configured_outlier_limit(
    source, credibility, minutes
):
    delivered = [
        order(day, at("12:00", day), order_status=5, delivered_time=at("11:00", day))
        for day in (10, 11, 15)
    ]
    source.add("delivery_orders", delivered)
    (row,) = source.run(jobs.delivery_time_model, credibility=credibility).collect()
    assert (row.actual_minutes, row.predicted_minutes) == pytest.approx((180, minutes))
