"""Audit billed trip distances against riders' GPS tracks.

Each rider gets an odometer (cumulative distance over GPS fixes), and trip distance is the difference of two readings.
This avoids a range join between orders and fixes, so overlapping trips add no extra cost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    forall,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kerbside.functions.geo import COORDINATE_COLUMNS, Point, distance_m
from kerbside.functions.orders import is_delivered
from kerbside.functions.times import MICROSECOND
from kerbside.functions.values import to_flag, null_to_zero
from kerbside.operators.timelines import following, previous, sum_before
from kerbside.plans.tracking.tracks import (
    TIME_COLUMN,
    gps_fix_struct,
    build_rider_tracks,
)
from kerbside.sources.tables import SourceTables

_NANOMETRES_PER_METRE = 1e9


def trip_distance_audit(
    spark: SparkSession, data_dir: str, *, max_ratio: float = 2
) -> DataFrame:
    """Compare each invoiced delivery's billed distance with its GPS-tracked distance from pickup to drop-off.

    A delivery is flagged `overbilled` if the billed distance exceeds `max_ratio` times the tracked distance.
    """
    tables = SourceTables(spark, data_dir)
    is_fix = col("order_id").isNull()
    segment_nm = when(
        is_fix, _to_nanometres(distance_m(Point.of("before"), Point.of()))
    )
    return (
        build_rider_tracks(
            tables,
            _get_trip_endpoints(tables.current_orders()),
            ["order_id", "is_pickup"],
        )
        .with_columns(
            before=previous(gps_fix_struct()), after=following(gps_fix_struct())
        )
        .with_columns(
            fixes_so_far=sum_before(to_flag(is_fix)), odometer=sum_before(segment_nm)
        )
        .rows()
        .where(~is_fix)
        .transform(_aggregate_trips)
        .withColumn("overbilled", col("billed_km") > col("tracked_km") * max_ratio)
    )


def _get_trip_endpoints(orders_df: DataFrame) -> DataFrame:
    """Return a pickup and a drop-off row per auditable order. Fixes at exactly either time are not part of the trip."""

    def endpoint_struct(stage: str, timestamp: Column) -> Column:
        return struct(
            timestamp.alias(TIME_COLUMN),
            lit(stage == "pickup").alias("is_pickup"),
            *Point.of_trip(stage).columns()
        )

    pickup_time = col("pickup_time")
    delivered_time = col("delivered_time")
    billed_km = col("invoice.distance")
    has_valid_endpoints = forall("ends", lambda point: Point.of(point).usable())
    return (
        orders_df.where(
            is_delivered()
            & col("rider_id").isNotNull()
            & (pickup_time < delivered_time)
        )
        .where(F.abs(billed_km) < float("inf"))
        .withColumn(
            "ends",
            array(
                endpoint_struct("pickup", pickup_time),
                endpoint_struct("delivered", delivered_time - MICROSECOND),
            ),
        )
        .select(
            "order_id",
            "rider_id",
            billed_km.alias("billed_km"),
            inline(when(has_valid_endpoints, col("ends"))),
        )
    )


def _aggregate_trips(ends: DataFrame) -> DataFrame:
    """Aggregate each order's two endpoints into one row. Each endpoint carries the odometer of the preceding fix."""
    endpoint = Point.of()
    previous_fix = Point.of("before")
    next_fix = Point.of("after")
    # Endpoints are off-track: for a pickup, subtract the distance to the next fix from that fix's reading;
    # for a drop-off, add the distance from the previous fix to that fix's reading.
    pickup_offset_m = when(
        col("is_pickup"),
        null_to_zero(distance_m(previous_fix, next_fix))
        - distance_m(endpoint, next_fix),
    )
    reading = col("odometer") + _to_nanometres(
        pickup_offset_m.otherwise(distance_m(previous_fix, endpoint))
    )

    fix_count = _drop_value("fixes_so_far") - _pickup_value("fixes_so_far")
    track_distance_m = (
        _drop_value("reading") - _pickup_value("reading")
    ) / _NANOMETRES_PER_METRE
    direct_distance_m = distance_m(
        Point(*map(_pickup_value, COORDINATE_COLUMNS)),
        Point(*map(_drop_value, COORDINATE_COLUMNS)),
    )
    tracked_km = (
        when(fix_count > 0, track_distance_m).otherwise(direct_distance_m) / 1000
    )
    return (
        ends.withColumn("reading", reading)
        .groupBy("order_id", "rider_id")
        .agg(
            fix_count.alias("fixes"),
            tracked_km.alias("tracked_km"),
            _drop_value("billed_km").alias("billed_km"),
        )
    )


def _to_nanometres(metres: Column) -> Column:
    """Convert to whole nanometres, which sum exactly, so odometer differences stay precise as the total grows."""
    return (metres * _NANOMETRES_PER_METRE).cast("bigint").cast("decimal(18,0)")


def _pickup_value(name: str) -> Column:
    return max_by(name, "is_pickup")


def _drop_value(name: str) -> Column:
    return min_by(name, "is_pickup")
