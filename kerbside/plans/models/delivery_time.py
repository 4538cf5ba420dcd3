"""Train and evaluate the delivery time model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from kerbside.clock import HOLDOUT_START
from kerbside.functions.orders import is_delivered
from kerbside.functions.times import to_time_column
from kerbside.plans.models.duration import Credibility, DurationModel, with_features
from kerbside.plans.models.shelf import ModelRegistry
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize, open_store

MODEL_NAME = "delivery_time_model"


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    holdout_start: datetime = HOLDOUT_START,
    credibility: Credibility = Credibility(),
) -> DataFrame:
    """Train and save a delivery duration model, and return its predictions for the holdout orders.

    The saved report compares its mean absolute error with a baseline that always predicts the median.
    `credibility` limits the influence of outliers caused by wrong addresses and orders closed late; holdout
    orders are evaluated against their uncapped durations.
    """
    tables = SourceTables(spark, data_dir)
    completed = tables.current_orders().where(
        is_delivered() & (col("delivered_time") > col("scheduled_time"))
    )
    deliveries = materialize(with_features(completed, tables.sellers()), "deliveries")
    is_holdout = col("scheduled_time") >= to_time_column(holdout_start)
    train_df = deliveries.where(~is_holdout)
    test_df = deliveries.where(is_holdout)

    registry = ModelRegistry(open_store(spark, store_dir), MODEL_NAME)
    version = registry.new_version()
    DurationModel.train(train_df, tables.sellers(), version, credibility)
    predictions = (
        DurationModel.load(version)
        .predict(test_df)
        .select("order_id", "actual_minutes", "predicted_minutes")
    )

    actual = col("actual_minutes")
    train_count, median = train_df.agg(
        count("*"), percentile_approx(actual, 0.5)
    ).first()
    metrics = predictions.agg(
        count("*").alias("test_orders"),
        avg(F.abs(actual - col("predicted_minutes"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median))).alias("baseline_error"),
    ).first()
    registry.release(version, {"training_orders": train_count, **metrics.asDict()})
    return predictions
