"""Repeated byte strings across documents, found with a logarithmic family of string indexes.

An index does the work of a suffix array for strings of bounded length: it holds,
in order of their hash, those at the places that can begin or carry a repeat,
with the smallest document that has them.  Documents come in batches
by rising id.  Each batch's index is merge-joined with those ("levels")
of earlier ones, then added; from the third batch on levels of equal size merge,
so there are never more than the logarithm of the number of batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices
from orderlake.llm.repeats import Keep, find_repeats, repeated_symbols
from orderlake.llm.tables import id_and_text

SEED = 18  # shorter ones are fewer, but more of them are common by chance
AT_ONCE = 32 << 10  # bytes of text whose hashes a task holds at a time: few enough for a core's cache


class LevelledIndex:
    """Suffix arrays of all batches added so far, smaller ids first."""

    def __init__(self, keep: Keep) -> None:
        self.keep = keep
        self.levels: list[tuple[int, DataFrame]] = []  # how many batches each holds, most first

    def add(self, places: DataFrame) -> DataFrame:
        """Take in a batch; its array (``key, first``) with the smallest id of all batches so far."""
        if len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            self._merge()
        array = _array(places.select("key", F.col("doc_id").alias("first")))
        for _, level in self.levels:
            earlier = level.select("key", F.col("first").alias("earlier")).hint("merge")
            array = array.join(earlier, "key", "left").select("key", F.least("first", "earlier").alias("first"))
        # Stored, since Spark splits a hot key only where both sides of a join come straight from a shuffle.
        array = self.keep(array.sortWithinPartitions("key"), "suffix-array")
        self.levels.append((1, array))
        return array

    def _merge(self) -> None:
        """Make one level of the newest ones while they are of equal size."""
        size, merged = self.levels.pop()
        while self.levels and self.levels[-1][0] == size:
            merged, size = merged.unionByName(self.levels.pop()[1]), 2 * size
        self.levels.append((size, self.keep(_array(merged).sortWithinPartitions("key"), "merged-arrays")))


def _array(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("key").agg(F.min("first").alias("first"))


def _first_holders(places: DataFrame, keep: Keep, store: Callable[[DataFrame], DataFrame], bounds: list) -> DataFrame:
    """``places`` with the smallest id that has the key, found and stored batch by batch; ``bounds`` lie between the batches."""
    index, found = LevelledIndex(keep), []
    for low, high in zip([None, *bounds], [*bounds, None]):
        inside = F.lit(True) if low is None else F.col("doc_id") > low
        batch = places.where(inside if high is None else inside & (F.col("doc_id") <= high))
        found.append(store(batch.join(index.add(batch).hint("shuffle_hash"), "key")))
    return reduce(DataFrame.unionByName, found)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in order, and where each text starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)), offsets - offsets[0]


def repeated_bytes(docs: DataFrame, length: int = 50, batches: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``: each text without bytes that an earlier one has.

    A byte goes if ``length`` bytes around it also occur in a document with a
    smaller id; ``kept`` is what remains, as bytes, since a cut may fall inside
    a character.  Only places near a seed that two documents share (winnowed
    strings of 18 bytes, of which every repeat holds one) enter the arrays.
    Matches never cross documents and are judged on the input.

    Ids must be numbers.  Null and empty texts have no bytes.  Rows repeated
    under one id are not earlier than each other; rows without an id keep all
    their bytes.  An empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    steps = [i / batches for i in range(1, batches)]
    bounds = (docs.agg(F.percentile_approx(docs[id_col], F.array(*map(F.lit, steps)))).first()[0] or []) if steps else []
    repeats = find_repeats(texts, _bytes_of, SEED, length, partial(_first_holders, bounds=bounds), AT_ONCE)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, AT_ONCE):
            symbols, offsets = _bytes_of(part["text"])
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                gone = repeated_symbols(part["contexts"][i], part["starts"][i], SEED, length, b - a)
                kept = symbols[a:b][~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
                rows.append((b - a, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(repeats.hint("merge"), "doc_id", "left").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
