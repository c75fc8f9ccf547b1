"""Column-level building blocks shared by all jobs."""

from basketcast.functions.columns import (
    EVENT_TYPES,
    KIND_FOR_TYPE,
    KIND_WEIGHT_X2,
    KINDS,
    exp_decay,
    hyperbolic_decay,
    is_event_type,
    parse_item_id,
    time_gap,
    utc_day,
)

__all__ = [
    "EVENT_TYPES",
    "KINDS",
    "KIND_FOR_TYPE",
    "KIND_WEIGHT_X2",
    "exp_decay",
    "hyperbolic_decay",
    "is_event_type",
    "parse_item_id",
    "time_gap",
    "utc_day",
]
