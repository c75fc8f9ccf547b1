"""Per-session sequence operators over the ``events`` array.

Sessions arrive one row per session, so ordering, pairing and "last n" selections are array
functions evaluated inside each row: no window sort and no shuffle. Each element keeps its 0-based
list index as ``idx`` where the stored position matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketcast.sources.logs import events_or_empty


def indexed(events: Column | None = None) -> Column:
    """Events as ``struct(idx, aid, ts, type)`` with the 0-based list index."""
    ev = events if events is not None else events_or_empty()
    return F.transform(
        ev,
        lambda e, i: F.struct(
            i.alias("idx"), e["aid"].alias("aid"), e["ts"].alias("ts"), e["type"].alias("type")
        ),
    )


def time_ordered(events: Column | None = None) -> Column:
    """Events sorted by ``ts`` and then list index (a stable sort by time)."""
    ev = events if events is not None else events_or_empty()
    keyed = F.transform(
        ev,
        lambda e, i: F.struct(
            e["ts"].alias("ts"), i.alias("idx"), e["aid"].alias("aid"), e["type"].alias("type")
        ),
    )
    return F.array_sort(keyed)


def of_type(arr: Column, type_value: str) -> Column:
    """Elements whose ``type`` is exactly ``type_value`` (null never matches)."""
    return F.filter(arr, lambda e: F.coalesce(e["type"] == F.lit(type_value), F.lit(False)))


def consecutive_pairs(arr: Column) -> Column:
    """``array<struct(a, b)>`` of each element with the next one; empty below two elements."""
    m = F.greatest(F.size(arr) - F.lit(1), F.lit(0))
    return F.zip_with(
        F.slice(arr, 1, m), F.slice(arr, 2, m), lambda x, y: F.struct(x.alias("a"), y.alias("b"))
    )


def window_pairs(arr: Column, window: int) -> Column:
    """Each element paired with each of the next ``window`` elements, by position."""
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, window), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when shorter), in order."""
    size = F.size(arr)
    return F.slice(arr, F.greatest(size - F.lit(n - 1), F.lit(1)), n)
