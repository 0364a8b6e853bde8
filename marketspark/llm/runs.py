"""Groups of neighbouring rows inside a partition, for functions given to ``mapInPandas``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def runs(batches: Iterator[pd.DataFrame], keys: list[str], columns: list[str]) -> Iterator[list[np.ndarray]]:
    """The ``columns`` of each run of rows that are equal in ``keys``, which the partition is sorted by.

    Far cheaper than a grouped function when most groups have two or three rows.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        ends_before = not held or any(held[-1][k].iloc[-1] != batch[k].iloc[0] for k in keys)
        if held and ends_before:
            yield from _split(pd.concat(held), keys, columns)
            held = []
        # What follows the last change of key may go on in the next batch.
        change = np.zeros(len(batch) - 1, dtype=bool)
        for k in keys:
            values = batch[k].to_numpy()
            change |= values[1:] != values[:-1]
        at = np.flatnonzero(change)
        if len(at):
            yield from _split(pd.concat([*held, batch.iloc[:at[-1] + 1]]), keys, columns)
            held = [batch.iloc[at[-1] + 1:]]
        else:
            held.append(batch)
    if held:
        yield from _split(pd.concat(held), keys, columns)


def _split(rows: pd.DataFrame, keys: list[str], columns: list[str]) -> Iterator[list[np.ndarray]]:
    change = np.zeros(len(rows) - 1, dtype=bool)
    for k in keys:
        values = rows[k].to_numpy()
        change |= values[1:] != values[:-1]
    ends = [*(np.flatnonzero(change) + 1).tolist(), len(rows)]
    arrays = [rows[c].to_numpy() for c in columns]
    begin = 0
    for end in ends:
        yield [a[begin:end] for a in arrays]
        begin = end
