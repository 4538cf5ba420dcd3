"""Numeric codes from the operational systems and their dashboard labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

_ACTIVITY_LABELS = {0: "Inactive", 1: "Active"}

# Code-to-label mappings, keyed by column name. Dashboards filter on these exact strings.
CODE_LABELS: dict[str, dict[int, str]] = {
    "order_status": {
        0: "Unassigned",
        1: "Allotted",
        2: "Message received",
        3: "Accepted",
        4: "Collected",
        5: "Delivered",
        6: "Rejected By Customer",
        7: "Undelivered",
        8: "Arrived",
        111: "Customer initiated delay",
        112: "Customer uncontactable",
        113: "Order not accepted by customer",
        302: "Cancelled",
        403: "Rider Deleted Order",
        404: "No Rider Found",
        503: "Rider Rejected Order",
    },
    "order_source": {
        0: "seller",
        1: "manager_new",
        2: "manager_old",
        3: "bulk_upload",
        4: "API",
        5: "OneClick",
        6: "RequestRider",
        7: "PickupDrop",
        8: "PickupDropApis",
        9: "ecom",
        10: "Scheduled_later",
    },
    "payment_mode": {0: "Online", 1: "Cash", 2: "Card"},
    "issue": {
        0: "-",
        1: "Rider_not_reachable",
        2: "Rider_delayed",
        3: "Rider_not_groomed_properly",
        4: "Rider_not_carrying_float_money",
        5: "Rider_Misbehaved",
        6: "Delivery_delayed_by_rider",
        7: "Rider_not_reached",
        8: "Not_delivered",
        9: "Rider_not_assigned",
        10: "Rider_not_carrying_bag",
    },
    "cancel_reason": {
        -1: "No reason specified",
        0: "Order Cancelled by Consumer",
        1: "No Rider Assigned",
        2: "Rider late for pickup",
        3: "Double Order Punched",
        4: "Other Reasons",
    },
    "seller_status": _ACTIVITY_LABELS,
    "rider_status": _ACTIVITY_LABELS,
    "outlet_status": {0: "pending", 1: "approved", 2: "rejected"},
    "rider_state": {
        0: "returning free",
        1: "received message",
        2: "out for pickup",
        3: "out for delivery",
    },
    "shift_type": {
        0: "4_hour_shift",
        1: "9_hour_shift",
        2: "11_hour_shift",
        3: "Break_shift",
    },
    "attendance_status": {
        -1: "Not Marked",
        0: "Present",
        1: "LWA",
        2: "LWOA",
        3: "sick leave with approval",
        4: "sick leave without approval",
        5: "Weekly off",
    },
    "ticket_status": {1: "Pending", 2: "Approved", 3: "Revoked", 4: "SuperRevoked"},
    "type_ticket": {1: "Rider", 2: "Seller"},
    "flag": {1: "Unresolved", 2: "Resolved", 3: "Closed"},
    "expired": {1: "yes", 2: "No"},
    "request_status": {
        0: "NEW",
        1: "TO_BE_ASSIGNED",
        2: "ASSIGNED",
        3: "OUT_FOR_DELIVERY",
        4: "DELIVERED",
        5: "TO_BE_RETURNED",
        6: "CLOSED",
        7: "ASSIGNED_TO_CLUSTER",
        8: "LOST",
        9: "RECEIVED_AT_DC",
        10: "SCHEDULED",
        11: "CID",
        12: "CANCELLED",
        13: "NOT_CONTACTABLE",
        14: "NOT_ATTEMPTED",
        15: "RECEIVED_AT_HUB",
        16: "RETURNED_TO_CLIENT",
        17: "RTO",
        18: "RTD",
        19: "NDR_DEL",
    },
    "request_source": {0: "ecom", 1: "API"},
}

# Code columns for each record type.
ORDER_CODE_COLUMNS = (
    "order_status",
    "order_source",
    "payment_mode",
    "issue",
    "cancel_reason",
)
SELLER_CODE_COLUMNS = ("seller_status", "outlet_status")
RIDER_CODE_COLUMNS = ("rider_status", "rider_state")
TICKET_CODE_COLUMNS = ("ticket_status", "type_ticket", "flag", "expired")
REQUEST_CODE_COLUMNS = ("request_status", "request_source")


class OrderStatus:
    """Order status codes and status groups used in business rules."""

    UNASSIGNED = 0
    ACCEPTED = 3
    COLLECTED = 4
    DELIVERED = 5
    REJECTED_BY_CUSTOMER = 6
    CANCELLED = 302
    FIRST_EXCEPTION = 10
    OPEN = (0, 1, 2, 3, 4, 8)
    PRODUCTIVE = (0, 1, 2, 3, 4, 5, 6, 8)
    DROPPED = (302, 403, 503)
    NEEDS_RIDER = (0, 403, 404, 503)
    # Happy-path statuses in lifecycle order.
    COURSE = (0, 1, 2, 3, 8, 4, 5)


class RequestState:
    """Parcel state codes used in business rules."""

    OUT_FOR_DELIVERY = 3
    DELIVERED = 4
    LOST = 8
    RETURNED_TO_CLIENT = 16
    FINAL = (4, 6, 8, 16)


class AttendanceStatus:
    """Attendance status codes, grouped into present, approved absence and unapproved absence."""

    PRESENT = 0
    APPROVED_OFF = (1, 3, 5)
    UNAPPROVED_OFF = (2, 4)


ACTIVE = 1
RIDER_FREE = 0
SELLER_SOURCE = 0
ECOM_SOURCE = 9
CASH_PAYMENT = 1
RIDER_TICKET = 1
APPROVED_TICKET = 2
COMPLAINT_ISSUES = tuple(range(1, 11))
GROCERY_CHAIN_ID = 85


def code_to_label(
    code_column: str, default: str | None = None, held_in: str | None = None
) -> Column:
    """Map the codes in `code_column` to labels, falling back to `default` for null or unknown codes.

    Pass `held_in` to apply the mapping for `code_column` to a different column.
    """
    cases = " ".join(
        f"WHEN {code} THEN {label!r}"
        for code, label in CODE_LABELS[code_column].items()
    )
    label_expr = expr(f"CASE {held_in or code_column} {cases} END")
    return label_expr if default is None else coalesce(label_expr, lit(default))


def label_columns(*code_columns: str) -> dict[str, Column]:
    """Return a `<name>_str` label column for each code column, for use with `withColumns`."""
    return {f"{name}_str": code_to_label(name) for name in code_columns}
