"""Calendar and lateness expressions over ``timestamp_ntz`` order times.

Three lateness rules coexist in the marts and must not be confused:

* ``days_late_flag`` (silver ``is_late``): calendar days past the estimate > 0.
  A delivery at 15:00 on the estimate day is *not* late; NULL is not late.
* ``on_time_flag``: full-timestamp delivered <= estimate, NULL delivery is 0.
  So a NULL delivery counts as *not on time* (and as a late order).
* ``late_flag``: full-timestamp delivered > estimate; NULL delivery is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Calendar days between the dates of two timestamps (times of day ignored)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_label(ts: Column | str) -> Column:
    """The ``yyyy-MM`` label of a timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def transit_days() -> Column:
    """Calendar days from purchase to delivery; NULL without a delivery."""
    return calendar_days(DELIVERED, PURCHASED)


def days_past_estimate() -> Column:
    """Calendar days from the estimate date to the delivery date; negative if early."""
    return calendar_days(DELIVERED, ESTIMATED)


def days_late_flag(days_past: Column) -> Column:
    """1 if days past the estimate is > 0, else 0 (also 0 when NULL)."""
    return F.when(days_past > 0, 1).otherwise(0)


def on_time_flag() -> Column:
    """1 if delivered no later than the estimate timestamp, else 0 (NULL delivery is 0)."""
    return F.when(F.col(DELIVERED) <= F.col(ESTIMATED), 1).otherwise(0)


def late_flag() -> Column:
    """1 if delivered after the estimate timestamp, else 0 (NULL delivery is 0)."""
    return F.when(F.col(DELIVERED) > F.col(ESTIMATED), 1).otherwise(0)
