"""Packing pieces of documents into training sequences of a fixed length.

Pieces are dealt to groups of about ``GROUP`` pieces, and each group is packed on its own, so no
task grows with the corpus. Within a group, best fit (longest first) gives a first packing; a local
search then works on the sequences that are not full. It moves a piece to a fuller sequence,
exchanges one piece for a shorter one, or two pieces for one, whenever that raises the sum of the
squared fills. The fuller sequence grows each time, so the emptiest ones drain until they vanish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.sources.tables import write_and_reload

GROUP = 40_000


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, filled longest piece first, tightest gap first."""
    by_gap: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by the room they have left
    gaps = 0  # bit g is set where by_gap[g] holds a sequence
    packed: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
            packed[at].append(i)
        else:
            gap, at = size, len(packed)
            packed.append([i])
        gap -= length
        if gap:
            by_gap[gap].append(at)
            gaps |= 1 << gap
    return packed


def _drain(source: int, fill: np.ndarray, owner: np.ndarray, length: np.ndarray, size: int) -> bool:
    """Move what fits from one sequence to those at least as full; True if anything moved."""
    moved = False
    bins = np.arange(len(fill))
    while fill[source]:
        # What leaves this sequence: one piece, or any two together. Of equal lengths two are enough.
        mine = np.flatnonzero(owner == source)
        mine = mine[np.argsort(length[mine], kind="stable")]
        mine = mine[np.concatenate([[True, True], length[mine[2:]] != length[mine[:-2]]])[: len(mine)]]
        one, two = np.triu_indices(len(mine), 1)
        sums = np.concatenate([length[mine], length[mine[one]] + length[mine[two]]])
        leaving, which = np.unique(sums, return_index=True)
        # What comes back: nothing, or one piece of the other sequence, which grows by the difference.
        room = np.where((fill >= fill[source]) & (fill < size), size - fill, 0)
        room[source] = 0
        back, host = np.concatenate([np.zeros_like(fill), length]), np.concatenate([bins, owner])
        fitting = np.searchsorted(leaving, back + room[host], side="right") - 1
        gain = np.where(fitting >= 0, leaving[fitting] - back, 0)
        best = int(gain.max())
        if best <= 0:
            break
        ties = np.flatnonzero(gain == best)
        at = int(ties[np.argmin(room[host[ties]])])
        target, pick = int(host[at]), int(which[fitting[at]]) - len(mine)
        owner[[mine[pick]] if pick < 0 else [mine[one[pick]], mine[two[pick]]]] = target
        if at >= len(bins):
            owner[at - len(bins)] = source
        fill[target] += best
        fill[source] -= best
        moved = True
    return moved


def improve(packed: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Drain the emptiest sequences into fuller ones by moves and exchanges; drop those left empty."""
    full = [bin_ for bin_ in packed if int(lengths[bin_].sum()) == size]
    bins = [list(bin_) for bin_ in packed if int(lengths[bin_].sum()) < size]
    if len(bins) < 2:
        return packed
    fill = np.array([int(lengths[bin_].sum()) for bin_ in bins])
    owner = np.concatenate([np.full(len(bin_), b) for b, bin_ in enumerate(bins)])
    item = np.concatenate([np.asarray(bin_) for bin_ in bins])
    length = lengths[item]
    while any([_drain(source, fill, owner, length, size) for source in np.argsort(fill, kind="stable").tolist()]):
        pass  # the sum of squared fills rises with every change, so this ends
    order = np.argsort(owner, kind="stable")
    edges = np.flatnonzero(np.diff(owner[order])) + 1
    return full + [part.tolist() for part in np.split(item[order], edges)]


def pack(pieces: DataFrame, size: int, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps from 0.

    ``pieces`` holds ``doc_id``, ``piece`` and ``length`` (1 to ``size``) and should be a written
    table, as it is read twice. Rows of ``size`` ids are sequences of their own. Repeated rows are
    packed once each; an empty table gives an empty one. Columns named ``sequence_id``, ``offset``
    or ``pack_group`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "pack_group")
    groups = max(1, -(-pieces.where(F.col("length") < size).count() // group))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema.fields)

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = rows["length"].to_numpy()
        packed = improve(best_fit(lengths, size), lengths, size)
        at = np.concatenate([np.asarray(bin_) for bin_ in packed])
        counts = [len(bin_) for bin_ in packed]
        starts = np.cumsum(lengths[at]) - lengths[at]
        first = np.repeat(np.cumsum([0, *counts[:-1]]), counts)
        number = np.repeat(np.arange(len(packed)), counts) * groups + rows["pack_group"][0].as_py()
        return rows.take(at).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(starts - starts[first]))

    short = dealt.where(F.col("length") < size).groupBy("pack_group").applyInArrow(
        run, schema + ", sequence_id long, offset long"
    )
    whole = dealt.where(F.col("length") >= size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    return short.unionByName(whole).drop("pack_group")


def stored(pieces: DataFrame) -> DataFrame:
    """``pieces`` as a written table, so that texts are tokenized once."""
    return write_and_reload(pieces, "pieces")
