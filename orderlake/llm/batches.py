"""Arrow batches of texts inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``max_bytes`` of text (one row at least), to bound a task's memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def words_of(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the offsets at which each text's words start and end.

    Words are what lies between white space (space and the control characters
    tab to carriage return).  ``lower`` folds A-Z only.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, offsets = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    some = pc.not_equal(words, "")  # white space at either end of a text gives an empty piece
    before = np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])
    return words.filter(some), before[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's ``values``."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
