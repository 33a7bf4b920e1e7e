"""Status vocabularies and folding of the many spellings staff and apps write.

A raw value is turned into a slug (trimmed, lower-cased, runs of whitespace or
underscores replaced by one ``_``) and looked up; unknown values pass through
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses: slug -> canonical label.
ORDER_STATUSES = {
    "pending": "Pending",
    "order_confirmed": "Order Confirmed",
    "preparing": "Preparing",
    "out_for_delivery": "Out for Delivery",
    "completed": "Completed",
    "cancelled": "Cancelled",
    "canceled": "Cancelled",
    "new": "New",
    "in_progress": "In Progress",
    "delayed": "Delayed",
}

# Delivery statuses: slug -> canonical label.
DELIVERY_STATUSES = {
    "unassigned": "Unassigned",
    "assigned": "Assigned",
    "out_for_delivery": "Out for Delivery",
    "delivered_on_time": "Delivered on time",
    "delivered_delayed": "Delivered delayed",
    "cancelled": "Cancelled",
}

# Agent statuses: slug -> canonical label.
AGENT_STATUSES = {
    "available": "available",
    "on_delivery": "on delivery",
    "in_delivery": "on delivery",
    "off_duty": "off duty",
    "not_at_work": "off duty",
}

VOCABULARIES = {
    "food_orders": ORDER_STATUSES,
    "deliveries": DELIVERY_STATUSES,
    "agents": AGENT_STATUSES,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c) -> Column:
    """Trimmed and lower-cased status, for comparisons that ignore case."""
    return F.lower(F.trim(_col(c)))


def status_slug(c, underscores: bool = False) -> Column:
    """Lower case, trimmed, whitespace runs (and optionally underscores) as one ``_``."""
    pattern = r"[\s_]+" if underscores else r"\s+"
    return F.regexp_replace(F.lower(F.trim(_col(c))), pattern, "_")


def _lookup(mapping: dict[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def fold_status(c, vocabulary: dict[str, str], underscores: bool = False) -> Column:
    """Canonical spelling of a status; unknown values are returned as stored."""
    c = _col(c)
    return F.coalesce(F.try_element_at(_lookup(vocabulary), status_slug(c, underscores)), c)


def is_status(c, *labels: str) -> Column:
    """Case- and space-insensitive membership test against canonical labels."""
    keys = {label.strip().lower() for label in labels}
    if "cancelled" in keys:
        keys.add("canceled")
    return status_key(c).isin(sorted(keys))


DELIVERED = ("delivered on time", "delivered delayed")


def order_status_from_delivery(c) -> Column:
    """Order status implied by a delivery status: Assigned or Unassigned mean Preparing,
    Out for Delivery and Cancelled carry over, anything else means Completed."""
    k = status_key(c)
    return (F.when(k.isin("assigned", "unassigned"), "Preparing").when(k == "out for delivery", "Out for Delivery")
            .when(k == "cancelled", "Cancelled").otherwise("Completed"))
