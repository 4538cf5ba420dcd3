"""Geospatial expressions: coordinate validation, distances, and grid and geohash binning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    lpad,
    radians,
    sin,
    sqrt,
    translate,
    when,
)

from kerbside.functions.values import to_column

# Tracking uses the first radius. Audits of pickup, drop-off and OTP entry locations use the second.
TRACKING_EARTH_RADIUS_M = 6_367_000
AUDIT_EARTH_RADIUS_M = 6_371_000

# Latitudes that devices report when they have no GPS fix.
PLACEHOLDER_LATITUDES = (0.0, 28.47)

COORDINATE_COLUMNS = ("latitude", "longitude")
GEO_POINT_TYPE = "struct<lat:double,lon:double>"
AXES = ("x", "y", "z")
MAX_GEOHASH_LENGTH = 12

_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


class Point(NamedTuple):
    """A pair of coordinate columns in degrees."""

    latitude: Column
    longitude: Column

    @classmethod
    def of(cls, struct: Column | str | None = None) -> Point:
        """Build a point from the top-level `latitude` and `longitude` columns, or from those fields of `struct`."""
        if struct is None:
            return cls(col("latitude"), col("longitude"))
        return cls(to_column(struct)["latitude"], to_column(struct)["longitude"])

    @classmethod
    def from_text(cls, latitude: Column | str, longitude: Column | str) -> Point:
        """Parse coordinates from string columns. Anything but a plain decimal number becomes null."""
        return cls(
            _parse_double(to_column(latitude)), _parse_double(to_column(longitude))
        )

    @classmethod
    def of_trip(cls, step: str) -> Point:
        """Return the location that the rider app recorded at the given step of an order's trip."""
        return cls.from_text(f"trip.{step}_lat", f"trip.{step}_lng")

    def in_range(self) -> Column:
        return self.latitude.between(-90, 90) & self.longitude.between(-180, 180)

    def is_placeholder(self) -> Column:
        return self.latitude.isin(*PLACEHOLDER_LATITUDES)

    def usable(self) -> Column:
        """Check that both coordinates are in range and the latitude is not a placeholder."""
        return self.in_range() & ~self.is_placeholder()

    def columns(self) -> list[Column]:
        return [self.latitude.alias("latitude"), self.longitude.alias("longitude")]

    def struct(self) -> Column:
        """Return the point as a struct column that `Point.of` can read."""
        return F.struct(*self.columns())

    def geo_point(self) -> Column:
        """Return a lat/lon struct for map dashboards, or null for out-of-range coordinates, which they reject."""
        return when(
            self.in_range(),
            F.struct(self.latitude.alias("lat"), self.longitude.alias("lon")),
        )

    def in_space(self) -> dict[str, Column]:
        """Convert to Earth-centred Cartesian metres, which avoids edge cases at the poles and the antimeridian."""
        lat_rad = radians(self.latitude)
        lon_rad = radians(self.longitude)
        unit_vector = (
            cos(lat_rad) * cos(lon_rad),
            cos(lat_rad) * sin(lon_rad),
            sin(lat_rad),
        )
        return {
            axis: component * TRACKING_EARTH_RADIUS_M
            for axis, component in zip(AXES, unit_vector)
        }


def distance_m(
    origin: Point, target: Point, radius_m: float = TRACKING_EARTH_RADIUS_M
) -> Column:
    """Return the haversine distance in metres: 0 for equal points, null unless all four coordinates are finite."""
    lat_term = F.pow(sin(radians(target.latitude - origin.latitude) / 2), 2)
    lon_term = F.pow(sin(radians(target.longitude - origin.longitude) / 2), 2)
    haversine = (
        lat_term
        + cos(radians(origin.latitude)) * cos(radians(target.latitude)) * lon_term
    )
    is_finite = F.abs(
        origin.latitude + origin.longitude + target.latitude + target.longitude
    ) < float("inf")
    return when(
        is_finite, asin(sqrt(least(F.abs(haversine), lit(1.0)))) * (2 * radius_m)
    )


def audit_distance_m(origin: Point, target: Point) -> Column:
    """Return the distance in metres, rounded to two decimals as shown on the boards that audit rider locations."""
    return F.round(distance_m(origin, target, AUDIT_EARTH_RADIUS_M), 2)


def bearing(origin: Point, target: Point) -> Column:
    """Return the initial bearing from `origin` to `target`, in radians from north."""
    origin_lat = radians(origin.latitude)
    target_lat = radians(target.latitude)
    delta_lon = radians(target.longitude - origin.longitude)
    return atan2(
        sin(delta_lon) * cos(target_lat),
        cos(origin_lat) * sin(target_lat)
        - sin(origin_lat) * cos(target_lat) * cos(delta_lon),
    )


def grid_cell(point: Point, cells_per_degree: int) -> list[Column]:
    """Return a point's `cell_y` and `cell_x` indices on a regular latitude/longitude grid."""
    return [
        floor(point.latitude * cells_per_degree).alias("cell_y"),
        floor(point.longitude * cells_per_degree).alias("cell_x"),
    ]


def geohash(point: Point, length: int) -> Column:
    """Return the standard geohash. A point on a cell boundary belongs to the cell to the north or east."""
    return encode_geohash_cell(*geohash_cell(point, length), length)


def geohash_bits(length: int) -> tuple[int, int]:
    """Return the number of latitude bits and longitude bits in a geohash of the given length."""
    return 5 * length // 2, (5 * length + 1) // 2


def geohash_cell(point: Point, length: int) -> list[Column]:
    """Return the latitude and longitude indices of a point's geohash cell. Much cheaper than the geohash string."""
    return [
        least(floor(degrees / (span / 2**bits)) + 2**bits // 2, lit(2**bits - 1))
        for degrees, span, bits in zip(point, (180, 360), geohash_bits(length))
    ]


def encode_geohash_cell(lat_index: Column, lon_index: Column, length: int) -> Column:
    """Encode cell indices as a geohash by interleaving their bits.

    Parsing a binary string as base 4 inserts a zero between adjacent bits, leaving room for the other index.
    """
    lat_index, lon_index = (
        conv(F.bin(index), 4, 10).cast("bigint") for index in (lat_index, lon_index)
    )
    interleaved = lon_index + lat_index * 2 if length % 2 else lon_index * 2 + lat_index
    digits = lpad(conv(interleaved.cast("string"), 10, 32), length, "0")
    return translate(digits, _BASE_32_DIGITS, _GEOHASH_ALPHABET)


def _parse_double(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
