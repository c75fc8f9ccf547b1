"""Scalar column expressions: event types, decays and key parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types as stored in the logs (plural) and the matrix kinds they feed (singular).
EVENT_TYPES = ("clicks", "carts", "orders")
KINDS = ("clicks", "cart", "order")
KIND_FOR_TYPE = {"clicks": "clicks", "carts": "cart", "orders": "order"}

# Kind weights of the blended score (clicks 1.0, cart 1.5, order 2.0), stored doubled as integers
# so that scores can be summed exactly and divided once at the end.
KIND_WEIGHT_X2 = {"clicks": 2, "cart": 3, "order": 4}

# Default decay constants, in units of ``ts`` (seconds).
DEFAULT_ALPHA = 0.001
DEFAULT_SCALE = 600.0


def is_event_type(type_col: Column | str) -> Column:
    """True only for the exact type values ``clicks``, ``carts`` and ``orders``; null is false."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c.isin(*EVENT_TYPES), F.lit(False))


def time_gap(ts_first: Column, ts_second: Column) -> Column:
    """Pair gap ``max(1, ts2 - ts1)``; inputs must be non-null."""
    return F.greatest(F.lit(1).cast("bigint"), ts_second - ts_first)


def hyperbolic_decay(dt: Column, scale: float = DEFAULT_SCALE) -> Column:
    """``1 / (1 + dt / scale)``."""
    return F.lit(1.0) / (F.lit(1.0) + dt.cast("double") / F.lit(float(scale)))


def exp_decay(dt: Column, alpha: float = DEFAULT_ALPHA) -> Column:
    """``exp(-alpha * dt)``."""
    return F.exp(F.lit(-float(alpha)) * dt.cast("double"))


def parse_item_id(text: Column | str) -> Column:
    """Id from stored text: stripped of ASCII white space at both ends, non-empty ASCII digits become a bigint, anything else null.

    ``'12.0'``, ``'n12'``, ``''`` and values that overflow a bigint give null.
    """
    c = F.col(text) if isinstance(text, str) else text
    t = F.btrim(c, F.lit(" \t\n\x0b\f\r"))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


def utc_day(ts_seconds: Column | str) -> Column:
    """UTC calendar date of an integer epoch-seconds column, whatever the session time zone."""
    c = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))
