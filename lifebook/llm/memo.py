"""Bounded memory for Python workers: remembered values, and batches in slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa

# Rows whose results are held at a time.
SLICE = 500


class Recent(dict):
    """Maps keys to ``compute(key)`` and remembers them; ``self[key]`` costs no more than a lookup once a key is known.

    When ``most`` keys are held they become the older half; of those, only keys asked for again stay.  So frequent keys
    outlast any number of rare ones.  Keys longer than ``longest`` are computed each time.
    """

    def __init__(self, compute: Callable, most: int, longest: int | None = None):
        self.compute, self.most, self.longest = compute, most, longest
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if self.longest is not None and len(key) > self.longest:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def in_slices(batches: Iterator[pd.DataFrame], rows: int = SLICE) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that results leave a task slice by slice.

    At the end of the task the worker, which waits for others, gives back what Arrow no longer uses.
    """
    try:
        for batch in batches:
            for at in range(0, len(batch), rows):
                yield batch.iloc[at:at + rows]
    finally:
        pa.default_memory_pool().release_unused()


def in_arrow_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Like ``in_slices`` for Arrow batches: only a slice's texts become Python objects."""
    try:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)
    finally:
        pa.default_memory_pool().release_unused()
