"""Reading sorted partitions run by run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by ``keys`` in parts that end where a key ends, with the places where runs begin."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        new = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            new = np.concatenate([[0], new])
        if len(new):
            done = [*held, batch.iloc[: new[-1]]]
            yield _with_starts(done, keys)
            held = []
        held.append(batch.iloc[new[-1] :] if len(new) else batch)
    if held:
        yield _with_starts(held, keys)


def _with_starts(parts: list[pd.DataFrame], keys: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    rows = pd.concat(parts, ignore_index=True)
    values = rows[keys].to_numpy()
    return rows, np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
