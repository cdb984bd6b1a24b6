"""Arrow batches of texts, cut so that a task's memory does not depend on how texts are batched."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_runs(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``limit`` bytes, each with its first row; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // limit, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield int(start), texts.slice(start, end - start)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
