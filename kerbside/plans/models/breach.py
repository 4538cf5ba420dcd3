"""Predict the risk that an order breaches its chain's delivery SLA."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from math import pi, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, lit, log

from kerbside.clock import AS_OF, HOLDOUT_START
from kerbside.files import HadoopPath
from kerbside.functions.codes import OrderStatus
from kerbside.functions.orders import is_delivered, met_delivery_sla
from kerbside.functions.times import (
    MINUTE,
    elapsed_fractional_units,
    to_time_column,
    is_on_day,
)
from kerbside.functions.values import to_flag, null_to_zero
from kerbside.plans.models.duration import Credibility, DurationModel, with_features
from kerbside.plans.models.shelf import ModelRegistry
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize, open_store

MODEL_NAME = "sla_breach_model"
DISTRIBUTION_FILE = "spread.json"


@dataclass(frozen=True)
class BreachModel:
    """A duration model combined with the distribution of its prediction errors.

    The ratio of actual to predicted duration is assumed to be log-logistic, with the given `location` and
    `scale`. The risk is the probability that the duration exceeds the remaining SLA time, so the model stays
    valid when a chain's SLA changes.
    """

    duration: DurationModel
    location: float
    scale: float

    @staticmethod
    def train(
        deliveries: DataFrame,
        sellers: DataFrame,
        folder: HadoopPath,
        credibility: Credibility,
    ) -> None:
        """Train on completed deliveries and save the model to `folder`."""
        predictions = DurationModel.train(
            deliveries, sellers, folder, credibility
        ).predict(deliveries)
        log_ratio = log(credibility.minutes() / col("predicted_minutes"))
        mean, stddev = predictions.agg(avg(log_ratio), F.stddev(log_ratio)).first()
        (folder / DISTRIBUTION_FILE).write_json(
            {"location": mean or 0.0, "scale": (stddev or 1.0) * sqrt(3) / pi}
        )

    @classmethod
    def load(cls, folder: HadoopPath) -> BreachModel:
        return cls(
            DurationModel.load(folder), **(folder / DISTRIBUTION_FILE).read_json()
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_minutes` and the breach `risk` to the output of `with_features`.

        The SLA is measured from the order time, so an order booked far in advance has almost no time remaining.
        """
        remaining_minutes = col("delivered_sla") - null_to_zero(
            elapsed_fractional_units(MINUTE, "order_time", "scheduled_time")
        )
        log_margin = log(
            greatest(remaining_minutes, lit(1.0)) / col("predicted_minutes")
        )
        return self.duration.predict(orders).withColumn(
            "risk", 1 / (1 + exp((log_margin - self.location) / self.scale))
        )


def sla_breach_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    holdout_start: datetime = HOLDOUT_START,
    credibility: Credibility = Credibility(),
) -> DataFrame:
    """Train and save an SLA breach model, and return its risk scores for the holdout orders.

    The saved report includes the holdout ROC AUC; random guessing scores 0.5. `credibility` limits the
    influence of outliers caused by wrong addresses and orders closed late.
    """
    tables = SourceTables(spark, data_dir)
    completed = (
        tables.current_orders()
        .where(is_delivered())
        .dropna(subset=["order_time", "delivered_time"])
    )
    labelled = with_features(completed, tables.sellers()).withColumn(
        "breached", to_flag(~met_delivery_sla())
    )
    deliveries = materialize(labelled, "deliveries")
    is_holdout = col("order_time") >= to_time_column(holdout_start)

    registry = ModelRegistry(open_store(spark, store_dir), MODEL_NAME)
    version = registry.new_version()
    BreachModel.train(
        deliveries.where(~is_holdout), tables.sellers(), version, credibility
    )
    scores = (
        BreachModel.load(version)
        .predict(deliveries.where(is_holdout))
        .select("order_id", "breached", "risk")
    )
    registry.release(version, _compute_test_metrics(scores))
    return scores


def score_open_orders(
    spark: SparkSession, data_dir: str, store_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Predict duration and breach risk for today's open orders, using the model `sla_breach_model` last released."""
    tables = SourceTables(spark, data_dir)
    model = BreachModel.load(
        ModelRegistry(open_store(spark, store_dir), MODEL_NAME).current_version()
    )
    is_open = col("order_status").isin(*OrderStatus.OPEN) & is_on_day(
        "scheduled_time", now.date()
    )
    orders = with_features(tables.current_orders_where(is_open), tables.sellers())
    return model.predict(orders).select(
        "order_id", "seller_id", "scheduled_time", "predicted_minutes", "risk"
    )


def _compute_test_metrics(scores: DataFrame) -> dict[str, float | None]:
    """Return the order count, breach count and ROC AUC, computed from risk scores binned to three decimals."""
    bins = scores.groupBy(F.round("risk", 3)).agg(
        F.sum("breached"), F.sum(1 - col("breached"))
    )
    _, late, on_time = np.reshape(sorted(bins.collect()), (-1, 3)).T
    total_pairs = late.sum() * on_time.sum()
    concordant_pairs = late @ (on_time.cumsum() - on_time / 2)
    return {
        "test_orders": int(late.sum() + on_time.sum()),
        "test_breaches": int(late.sum()),
        "area_under_roc": concordant_pairs / total_pairs if total_pairs else None,
    }
