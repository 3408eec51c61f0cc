"""Sorted rows that reach Python in batches, put together again by group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that split no group of equal ones, with the first row of every group."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        if not rows.num_rows:
            continue
        new = np.logical_or.reduce([np.diff(rows[key].to_numpy()) != 0 for key in keys])
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        waiting = rows.slice(starts[-1])
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
    if waiting is not None:
        yield waiting, np.array([0])
