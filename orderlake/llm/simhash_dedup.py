"""Near-duplicate documents by 64-bit SimHash, candidates pruned by the pigeonring principle.

A fingerprint is a ring of nine segments.  If two fingerprints differ in at
most ``d`` of 64 bits, some segment starts a chain of which every first ``l``
segments together differ in at most ``l * d / 9`` bits.  For ``d`` up to 4 this
means: the first two segments are equal, the first four differ in one bit at
most and the first six in two.  Four of those six, in one of five patterns,
are then equal, and these four are what candidates are joined on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, words_of
from orderlake.llm.components import connected_components
from orderlake.llm.tables import id_and_text, stored

SEGMENTS = [7, 7, 7, 7, 7, 7, 7, 7, 8]
MAX_BITS = 4
#: Which of the chain's third to sixth segments are equal besides its first two.
PATTERNS = [(2, 3), (2, 4), (2, 5), (3, 4), (3, 5)]
BLOCK = 2048


def simhash(words: list[bytes], shingle: int) -> int:
    """Each bit as in more than half of the shingles' XXH64 hashes (seed 42); no words give 0."""
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts, n = np.concatenate([[0], ends[:-1] + 1]), max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
               for i in range(0, n, 65536))
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of each whole text, A-Z in lower case."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = words_of(batch["text"], lower=True)
            words = words.cast("binary")
            found = [simhash(words[a:b].to_pylist(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(compute, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def chain_keys(prints: np.ndarray) -> np.ndarray:
    """The 45 join keys of each fingerprint: chain start, pattern and the four segments that must be equal."""
    edges = np.cumsum([0, *SEGMENTS])
    parts = [(prints >> np.uint64(a)) & np.uint64((1 << n) - 1) for a, n in zip(edges, SEGMENTS)]
    keys = []
    for start in range(9):
        for k, pattern in enumerate(PATTERNS):
            key = np.full(len(prints), start * len(PATTERNS) + k, np.uint64)
            for j in (0, 1, *pattern):
                key = key << np.uint64(8) | parts[(start + j) % 9]
            keys.append(key)
    return np.stack(keys, axis=1)


def _link(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of ``a[i]`` and ``b[i]``; a group is labelled by its smallest member."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if np.array_equal(low, high):
            return label
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def spanning_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``max_bits`` inside each group: fewer than the group has members.

    Rows must be sorted by group.  All pairs of a group are compared, but only
    pairs not yet connected are kept.
    """
    n = len(groups)
    end = np.searchsorted(groups, groups, side="right")
    label, at, step = np.arange(n), np.arange(n), 1
    while len(at := at[at + step < end[at]]):
        apart = at[label[at] != label[at + step]]
        near = np.bitwise_count(prints[apart] ^ prints[apart + step]) <= max_bits
        label = _link(label, apart[near], apart[near] + step)
        step += 1
    child = np.flatnonzero(label != np.arange(n))
    return prints[child], prints[label[child]]


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer
    (4 at most).  Equal fingerprints count once in the search.  Texts without
    words, null ones included, have fingerprint zero and link like any other.
    Repeated rows are returned each; an empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys = chain_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(values, keys.shape[1]))],
                                             names=["key", "fingerprint"])

    keys = distinct.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    # A key shared by many different fingerprints is compared in pairs of
    # blocks, so that no task holds more than two blocks of it.
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "simhash-keys")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    grouped = (keys.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint"))
    cells = grouped.repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                cell = np.concatenate([cell, batch["cell"].to_numpy()])
                value = np.concatenate([value, batch["fingerprint"].to_numpy()])
            # The last cell may go on in the next batch.
            whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if whole:
                a, b = spanning_links(cell[:whole], value[:whole].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["x", "y"])
                cell, value = cell[whole:], value[whole:]

    links = stored(cells.mapInArrow(compare, "x long, y long").distinct(), "simhash-links")
    # Components are named by fingerprint first, then by the smallest id of any member.
    linked = stored(connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b"))), "simhash-components")
    named = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = stored(named.join(stored(smallest, "simhash-names"), "component").select("fingerprint", "component_id"),
                      "simhash-named")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
