"""Validation of the coordinates that the rider app sends as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim, upper, when

from kerbside.functions.geo import COORDINATE_COLUMNS, Point
from kerbside.functions.orders import TRIP_STEPS
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize, open_store

POINTS = TableSpec(
    name="trip_points",
    key=["order_id", "trip_step"],
    schema="order_id bigint, trip_step string, latitude double NOT NULL, longitude double NOT NULL",
)
QUARANTINE = TableSpec(
    name="trip_point_quarantine",
    key=["order_id", "trip_step"],
    schema="order_id bigint, trip_step string, verdict string, raw_latitude string, raw_longitude string",
)


def trip_point_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the four trip points of every current order.

    Valid ('ok') points are stored as doubles. 'malformed', 'out_of_range' and 'placeholder' points are
    quarantined with their raw values for the app's developers. 'missing' points are reported but not stored.
    """
    raw_columns = ["raw_latitude", "raw_longitude"]
    stack_args = ", ".join(
        f"'{step}', trip.{step}_lat, trip.{step}_lng" for step in TRIP_STEPS
    )
    is_blank = [
        coalesce(upper(trim(name)), lit("")).isin("", "NULL") for name in raw_columns
    ]
    point = Point.of()
    validation_status = (
        when(is_blank[0] | is_blank[1], "missing")
        .when(point.latitude.isNull() | point.longitude.isNull(), "malformed")
        .when(~point.in_range(), "out_of_range")
        .when(point.is_placeholder(), "placeholder")
        .otherwise("ok")
    )
    is_valid = col("verdict") == "ok"
    validated = materialize(
        SourceTables(spark, data_dir)
        .current_orders()
        .where(col("trip").isNotNull())
        .selectExpr(
            "order_id",
            f"stack({len(TRIP_STEPS)}, {stack_args}) AS (trip_step, {', '.join(raw_columns)})",
        )
        .select("*", *Point.from_text(*raw_columns).columns())
        .withColumn("verdict", validation_status)
        .withColumns({name: when(is_valid, col(name)) for name in COORDINATE_COLUMNS})
        .withColumns({name: when(~is_valid, col(name)) for name in raw_columns}),
        "trip-points",
    )
    store = open_store(spark, store_dir)
    KeyedTable(store, POINTS).replace(validated.where(is_valid))
    KeyedTable(store, QUARANTINE).replace(
        validated.where(~col("verdict").isin("ok", "missing"))
    )
    return validated.select("order_id", "trip_step", "verdict", *COORDINATE_COLUMNS)
