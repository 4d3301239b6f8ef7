"""Arrow batches of texts, cut so that a task works on a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes, each with its first row's number.

    A text longer than ``size`` is a run of its own. Nulls come out as empty texts.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several ranges of one array, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
