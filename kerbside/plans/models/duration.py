"""Predict the minutes from an order's scheduled time to its delivery, using features known at order time.

A linear regression models distance and time of day. Its residual is mostly the outlet's handover
time, which is estimated per outlet. There are too many outlets to fit in one model object, so their
delays are stored in a table and joined at prediction time.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from math import tau

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, greatest, least, lit, sin, when

from kerbside.files import HadoopPath
from kerbside.functions.geo import Point, distance_m
from kerbside.functions.orders import DEFAULT_SERVICE_LEVELS
from kerbside.functions.times import DAY, MINUTE, elapsed_fractional_units, floor_time
from kerbside.functions.values import to_flag, null_to_zero
from kerbside.operators.joins import lookup

LIMITS_FILE = "limits.json"

# The prediction without training data, and the order count at which an outlet's own data weighs as much as the prior.
BASELINE_MINUTES = 30.0
SHRINKAGE_PRIOR_WEIGHT = 2

_DAILY_HARMONICS = (1, 2, 3)
_FEATURES = [
    "km",
    "km_unknown",
    *[
        f"{func_name}_{harmonic}"
        for func_name in ("sin", "cos")
        for harmonic in _DAILY_HARMONICS
    ],
]


@dataclass(frozen=True)
class Credibility:
    """Thresholds that limit the influence of outliers on a model. Set one to infinity to disable it.

    A distance over `max_km` is assumed to be a wrong address and treated as unknown. A duration over
    `max_minutes` is assumed to be an order closed late and is capped for training. Each order's residual is
    clipped to plus or minus `max_outlet_minutes` when estimating its outlet's delay.
    """

    max_km: float = 30
    max_minutes: float = 120
    max_outlet_minutes: float = 20

    def minutes(self) -> Column:
        """Return the training label: `actual_minutes` capped at `max_minutes`, or null if not positive."""
        return when(
            col("actual_minutes") > 0, least("actual_minutes", lit(self.max_minutes))
        )


def with_features(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the model features, the chain's `delivered_sla` and the prediction target, `actual_minutes`."""
    outlet, customer = Point.of("address"), Point.of()
    distance_km = when(
        outlet.usable() & customer.usable(), distance_m(outlet, customer) / 1000
    )
    start = coalesce("scheduled_time", "order_time")
    sla_columns = DEFAULT_SERVICE_LEVELS.of_seller()
    fourier_terms = {
        f"{func_name}_{harmonic}": null_to_zero(
            func(col("day_share") * (tau * harmonic))
        )
        for func_name, func in (("sin", sin), ("cos", cos))
        for harmonic in _DAILY_HARMONICS
    }
    return (
        lookup(
            orders, sellers.select("seller_id", "address", "slas"), "seller_id", "left"
        )
        .withColumns(
            {
                "way_km": distance_km,
                "day_share": elapsed_fractional_units(
                    DAY, floor_time(start, DAY), start
                ),
            }
        )
        .withColumns(fourier_terms)
        .select(
            "order_id",
            "seller_id",
            "order_time",
            "scheduled_time",
            "delivered_time",
            "way_km",
            *fourier_terms,
            *sla_columns,
        )
        .withColumn(
            "actual_minutes",
            elapsed_fractional_units(MINUTE, "scheduled_time", "delivered_time"),
        )
    )


@dataclass(frozen=True)
class DurationModel:
    """A persisted delivery duration model. Expects the output of `with_features` as input."""

    regression: LinearRegressionModel
    outlet_delays: DataFrame
    credibility: Credibility

    @classmethod
    def train(
        cls,
        deliveries: DataFrame,
        sellers: DataFrame,
        folder: HadoopPath,
        outlier_limits: Credibility,
    ) -> DurationModel:
        """Train on completed deliveries and save the model to `folder`. With no data, it predicts `BASELINE_MINUTES`."""
        examples = deliveries.withColumn("label", outlier_limits.minutes()).dropna(
            subset=["label"]
        )
        examples = _assemble_features(examples, outlier_limits)
        if examples.isEmpty():
            baseline_columns = {name: lit(0.0) for name in (*_FEATURES, "way_km")} | {
                "label": lit(BASELINE_MINUTES)
            }
            train_df = _assemble_features(
                folder.spark.range(1).withColumns(baseline_columns), outlier_limits
            )
        else:
            train_df = examples
        regression = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        regression.save((folder / "regression").path)
        delays = _estimate_outlet_delays(
            regression.transform(examples), sellers, outlier_limits.max_outlet_minutes
        )
        delays.write.parquet((folder / "outlet_delays").path)
        (folder / LIMITS_FILE).write_json(asdict(outlier_limits))
        return cls(regression, _read_outlet_delays(folder), outlier_limits)

    @classmethod
    def load(cls, folder: HadoopPath) -> DurationModel:
        outlier_limits = Credibility(**(folder / LIMITS_FILE).read_json())
        return cls(
            LinearRegressionModel.load((folder / "regression").path),
            _read_outlet_delays(folder),
            outlier_limits,
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, with a minimum of one minute."""
        scored = self.regression.transform(_assemble_features(orders, self.credibility))
        predicted_minutes = greatest(
            col("prediction") + null_to_zero("delay"), lit(1.0)
        ).alias("predicted_minutes")
        with_delays = lookup(scored, self.outlet_delays, "seller_id", "left")
        return with_delays.select(*orders.columns, predicted_minutes)


def _assemble_features(df: DataFrame, outlier_limits: Credibility) -> DataFrame:
    is_valid_distance = col("way_km") <= outlier_limits.max_km
    distance_features = {
        "km": when(is_valid_distance, col("way_km")).otherwise(0.0),
        "km_unknown": 1 - to_flag(is_valid_distance),
    }
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        df.withColumns(distance_features)
    )


def _read_outlet_delays(folder: HadoopPath) -> DataFrame:
    return folder.spark.read.schema("seller_id bigint, delay double").parquet(
        (folder / "outlet_delays").path
    )


def _estimate_outlet_delays(
    predictions: DataFrame, sellers: DataFrame, max_minutes: float
) -> DataFrame:
    """Return each outlet's mean clipped residual, shrunk towards its category's. Fewer orders mean more shrinkage."""
    residual = greatest(
        lit(-max_minutes), least(lit(max_minutes), col("label") - col("prediction"))
    )
    residual_totals = predictions.groupBy("seller_id").agg(
        F.sum(residual).alias("error"), F.count("*").alias("orders")
    )
    outlets = sellers.select("seller_id", "category").join(
        residual_totals, "seller_id", "left"
    )
    outlets = outlets.fillna({"category": "", "error": 0, "orders": 0})
    category_prior = _shrink_to_prior(F.sum("error"), F.sum("orders"), lit(0.0)).alias(
        "usual"
    )
    with_priors = lookup(
        outlets, outlets.groupBy("category").agg(category_prior), "category", "inner"
    )
    return with_priors.select(
        "seller_id",
        _shrink_to_prior(col("error"), col("orders"), col("usual")).alias("delay"),
    )


def _shrink_to_prior(total: Column, count: Column, prior: Column) -> Column:
    return (total + prior * SHRINKAGE_PRIOR_WEIGHT) / (count + SHRINKAGE_PRIOR_WEIGHT)
