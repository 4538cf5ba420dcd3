"""Generate a small dataset in which nearly every row is an edge case.

All names, phone numbers and malformed strings are synthetic. Values are sampled from short lists of
boundary values, ties and invalid data. Any column except an ID or version timestamp may be null.
Keys are skewed: one hot key each for order, parcel, rider, seller and cluster gets a third of the rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from kerbside.clock import AS_OF
from kerbside.functions.orders import TRIP_STEPS
from tests.support.tables import at

NAN = float("nan")

CLUSTER_NAMES = [
    "Alvora North",
    "BRENIK",
    "Eskarn HUB",
    "qa_Test",
    "Zumbrik One",
    "Dispatch 1",
    "Delmira",
    "Plain",
]
FIRST_NAMES = ["Ana", "Émile", "Ravi", "Mo", "DUMMY", "Green", ""]
LAST_NAMES = ["Lind", "Osei", "StandBy", "Big Crate", ""]
OUTLET_NAMES = ["Corner Deli", "Bakes", "Green Crate 1", "REVERSE desk", "Ünï Café"]
LOCALITIES = [
    "Old Town",
    " old town ",
    "",
    "  ",
    'say "hi", ok',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf\r",
    "null",
]
LATITUDES = [0.0, 28.47, NAN, 999.0, 90.0, -90.0, -12.5, 22.5]
LONGITUDES = [0.0, NAN, 180.0, -180.0, 181.0, 45.0]
COORDINATE_STRINGS = [
    "",
    " ",
    "NULL",
    "null ",
    "0",
    "0.0",
    "28.470",
    "12,5",
    "125",
    "1e1",
    "+12.5",
    "12.",
    "12.5\n",
    "١٢",
]
TIMES_OF_DAY = [
    "00:00",
    "01:30",
    "03:59",
    "04:00",
    "06:30",
    "09:00",
    "11:30",
    "13:30",
    "13:45",
    "13:55",
    "13:59",
    "14:00",
]
MINUTE_OFFSETS = [-2.5, -0.5, 0, 0.5, 3, 10, 15, 20, 30, 31, 45, 50, 90, 91]
TIME_JITTERS = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(seconds=15),
]


def generate_edge_case_tables(seed: int = 1, size: int = 600) -> dict[str, list[dict]]:
    """Return rows for every source table, keyed by table name. `size` is the number of orders."""
    generator = _RowGenerator(seed, size)
    return {
        "service_clusters": [generator.cluster(number) for number in range(1, 21)],
        "sellers": [generator.seller(number) for number in range(1, 21)],
        "riders": [generator.rider(number) for number in range(1, 41)],
        "delivery_orders": generator.feed(generator.order, 3 * size),
        "order_verifications": generator.feed(generator.verification, 2 * size),
        "delivery_requests": generator.feed(generator.request, size),
        "rider_locations": [generator.ping(number) for number in range(10 * size)],
        "order_calls": [generator.call(number) for number in range(2 * size)],
        "rider_attendance": [generator.attendance(number) for number in range(size)],
        "rider_sessions": [generator.session(number) for number in range(size)],
        "tickets": [generator.ticket(number) for number in range(size)],
        "request_state_log": [generator.scan(number) for number in range(4 * size)],
    }


class _RowGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size

    def pick(self, *values):
        return None if self.random.random() < 0.05 else self.random.choice(values)

    def usually(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def key(self, max_known_id: int) -> int:
        return (
            2
            if self.random.random() < 1 / 3
            else self.random.randint(1, max_known_id + 2)
        )

    def stamp(self) -> datetime:
        day = self.random.choice(
            [2, 3, 9, 10, 13, 14, 15, 16, 17, 17, 17, 17, 17, 17, 18]
        )
        return at(self.random.choice(TIMES_OF_DAY), day) + self.random.choice(
            TIME_JITTERS
        )

    def after(self, start: datetime) -> datetime:
        return (
            start
            + timedelta(minutes=self.random.choice(MINUTE_OFFSETS))
            + self.random.choice(TIME_JITTERS)
        )

    def point(self) -> dict:
        spread = self.random.choice([0.0001, 0.0001, 0.0001, 0.002, 0.02])
        return {
            "latitude": self.usually(
                round(12.5 + spread * self.random.randint(-3, 3), 4), *LATITUDES
            ),
            "longitude": self.usually(
                round(77.5 + spread * self.random.randint(-3, 3), 4), *LONGITUDES
            ),
        }

    def phone(self) -> str | None:
        number = self.random.randint(100, 170)
        return self.pick(f"+000{number}", f"+000{number}", f"000 {number}", "n/a")

    def money(self) -> Decimal | None:
        return self.pick(
            Decimal("0.00"),
            Decimal("-12.34"),
            Decimal("250.10"),
            Decimal("9999999999.99"),
        )

    def feed(self, row_factory, count: int) -> list[dict]:
        """Generate a shuffled change feed with duplicates. Rows with the same ID and timestamp are identical."""
        versions = list(
            {
                tuple(row.values())[:2]: row
                for row in (row_factory() for _ in range(count))
            }.values()
        )
        versions += self.random.choices(versions, k=count // 10)
        self.random.shuffle(versions)
        return versions

    def cluster(self, number: int) -> dict:
        if number == 2:
            return {
                "cluster_id": 2,
                "cluster_name": "Corvath",
                "city": "KVR",
                "latitude": 12.5,
                "longitude": 77.5,
            }
        return {
            "cluster_id": number,
            "cluster_name": self.pick(*CLUSTER_NAMES),
            "city": self.pick("KVR", "kvr", "ZNT", None),
            "operational_city": self.pick("Kovarim"),
            "city_id": self.pick(1, 2),
            "area_lead": self.pick("Lead A", "lead a", "Lead B"),
            **self.point(),
        }

    def seller(self, number: int) -> dict:
        slas = [
            {"pickup_sla": self.pick(10, 20), "delivered_sla": self.pick(30, 50, None)}
            for _ in range(2)
        ]
        return {
            "seller_id": number,
            "outlet_name": self.pick(*OUTLET_NAMES),
            "chain_id": self.pick(1, 2, 3, 85, 85, 1662),
            "chain_name": self.pick("Chain"),
            "slas": self.pick([], [None], slas, slas),
            "seller_status": self.usually(1, 0, 2),
            "outlet_status": self.pick(0, 1, 3),
            "category": self.pick("bakery", "grocery", ""),
            "city_id": self.pick(1, 1, 2, 9),
            "address": self.pick(self.point()),
        }

    def rider(self, number: int) -> dict:
        profile = {
            "first_name": self.pick(*FIRST_NAMES),
            "last_name": self.pick(*LAST_NAMES),
            "rider_role": self.pick("FT", "ft", "PRT", "Prt", "FT ", "lead"),
            "shift_type": self.pick(0, 3, 4),
            "personal_phone": self.phone(),
        }
        return {
            "rider_id": number,
            "cluster_id": self.pick(self.key(20)),
            "rider_status": self.usually(1, 0, 2),
            "rider_state": self.pick(0, 0, 0, 3, 4),
            "app_version": self.pick(17, 18, 29, 30),
            "date_of_join": self.pick(AS_OF.date()),
            "allotted_phone": self.phone(),
            "profile": self.pick(profile),
        }

    def order(self) -> dict:
        scheduled, trip = self.stamp(), {}
        for step in TRIP_STEPS:
            for suffix, degrees in zip(("lat", "lng"), self.point().values()):
                trip[f"{step}_{suffix}"] = self.usually(
                    f"{degrees}", f" {degrees} ", *COORDINATE_STRINGS
                )
        return {
            "order_id": self.key(self.size),
            "last_updated": self.usually(self.after(scheduled), None) or self.stamp(),
            "order_status": self.pick(
                0,
                0,
                1,
                3,
                4,
                5,
                5,
                5,
                5,
                5,
                6,
                7,
                8,
                9,
                10,
                111,
                302,
                302,
                403,
                404,
                503,
            ),
            "order_source": self.pick(0, 0, 0, 0, 4, 9, 11),
            "seller_id": self.pick(self.key(20)),
            "rider_id": self.pick(self.key(40)),
            "cluster_id": self.pick(self.key(20)),
            "coid": self.pick("C1"),
            "awb": self.pick("x-SCHEDULED-1", "scheduled", "Express", ""),
            "order_time": self.pick(scheduled, scheduled, scheduled, self.stamp()),
            "scheduled_time": self.pick(scheduled),
            **{
                f"{name}_time": self.pick(self.after(scheduled))
                for name in ("allot", "accept", "pickup", "delivered")
            },
            **{
                f"{name}_flag": self.pick(0, 1, 2)
                for name in ("accepted", "pickup", "delivered")
            },
            "amount": self.money(),
            "payment_mode": self.pick(0, 1, 1, 3),
            "issue": self.pick(0, 1, 2, 10, 11),
            "cancel_reason": self.pick(-1, 0, 4, 9),
            "house_number": self.pick("12", ""),
            "locality": self.pick(*LOCALITIES),
            **self.point(),
            "trip": self.pick(trip | {"arrival_time": self.pick(scheduled)}),
            "invoice": self.pick(
                {
                    "final_charge": self.money(),
                    "distance": self.pick(0.0, 2.5, 2.5, 900.0, NAN),
                }
            ),
        }

    def verification(self) -> dict:
        return {
            "order_id": self.key(self.size),
            "timestamp_updated": self.stamp(),
            "otp": self.pick("0042"),
            "receiver_mobile": self.phone(),
            **{
                name: self.pick(0, 0, 1, 1, 2)
                for name in ("is_sms_sent", "is_verified", "attempts_total")
            },
            "timestamp_verified": self.pick(self.stamp()),
            **self.point(),
        }

    def request(self) -> dict:
        return {
            "request_id": self.key(self.size // 3),
            "last_updated": self.stamp(),
            "request_status": self.pick(0, 3, 4, 19, 20),
            "request_source": self.pick(0, 1, 2),
            "client_id": self.pick(self.key(30)),
            "customer_city": self.pick(*LOCALITIES),
            **{
                name: self.pick(self.key(20))
                for name in ("cluster_id", "hub_id", "dispatch_center_id")
            },
            "rider_id": self.pick(self.key(40)),
            "order_date": self.pick(self.stamp().date()),
        }

    def ping(self, number: int) -> dict:
        return {
            "location_id": number - 100,
            "rider_id": self.pick(self.key(40)),
            "update_timestamp": self.pick(self.after(self.stamp())),
            **self.point(),
        }

    def call(self, number: int) -> dict:
        return {
            "call_id": number,
            "order_id": self.pick(self.key(self.size)),
            "call_to": self.pick(
                "rider", "RIDER  ", " rider", "Seller", "seller\t", "customer", ""
            ),
            "created": self.pick(self.after(self.stamp())),
        }

    def attendance(self, number: int) -> dict:
        shift_start = self.stamp()
        return {
            "attendance_id": number,
            "rider_id": self.pick(self.key(40)),
            "attendance_date": self.pick(shift_start.date()),
            "attendance_status": self.pick(0, 0, 0, 0, 0, 0, 0, -1, 1, 2, 5, 7),
            "expected_intime": self.pick(
                shift_start, shift_start, AS_OF - timedelta(seconds=15)
            ),
            "expected_outtime": self.pick(self.after(shift_start)),
            "actual_intime": self.pick(shift_start),
            "total_working_hours": self.pick(8.5, NAN),
            "timestamp_updated": self.pick(self.stamp()),
        }

    def session(self, number: int) -> dict:
        start_time = self.stamp()
        return {
            "session_id": number,
            "rider_id": self.pick(self.key(40)),
            "in_time": self.pick(start_time),
            "out_time": self.usually(self.after(start_time), None, self.stamp()),
            "geofence_flag": self.pick(0, 1),
        }

    def ticket(self, number: int) -> dict:
        return {
            "ticket_id": number,
            **{
                name: self.pick(self.stamp())
                for name in ("date_raised", "approved_date", "closed_date")
            },
            **{
                name: self.pick(0, 1, 1, 2, 2)
                for name in ("ticket_status", "type_ticket", "flag", "expired")
            },
            **{
                name: self.pick(self.key(20))
                for name in ("rider_id", "seller_id", "cluster_id", "category_id")
            },
            "description": self.pick(*LOCALITIES),
            "amount": self.money(),
        }

    def scan(self, number: int) -> dict:
        return {
            "log_id": number * 37,
            "request_id": self.pick(self.key(self.size // 3 + 20)),
            "new_state": self.pick(0, 2, 3, 3, 3, 4, 6, 8, 13, 13, 16, 20),
            "action_time": self.pick(self.stamp()),
        }
