"""Strings of symbols (words or bytes) that documents with smaller ids have too.

Equal strings of ``length`` symbols choose the same seed by winnowing.  Only
seeds that two texts share are looked at further.  A seed's context, all
symbols that a string around it can reach, settles all these strings with one
row; single strings are compared only where a seed has several contexts, which
is at the ends of a repeat, and only for the first document of each context.
Such a string holds half the context before the seed or half of that after it,
so a side whose half no other context has is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices
from orderlake.llm.tables import scratch, stored
from orderlake.llm.windows import WindowHashes, anchors, covered

#: The symbols of all texts in order, and where each text starts and ends.
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
#: Writes a table for a purpose and reads it back.
Keep = Callable[[DataFrame, str], DataFrame]
#: Adds to rows with ``doc_id`` and ``key`` the smallest id that has the key, as ``first``; the last argument
#: stores what the caller needs of these rows, of all or part by part.
FirstHolders = Callable[[DataFrame, Keep, Callable[[DataFrame], DataFrame]], DataFrame]
GAP = 0x5851F42D4C957F2D  # stands between texts; no byte has this value


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _spaced(symbols: np.ndarray, offsets: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols with ``gap`` filling ones around each text, and how far each text has moved."""
    moved = gap * np.arange(1, len(offsets))
    out = np.full(len(symbols) + gap * len(offsets), GAP, np.uint64)
    out[np.arange(len(symbols)) + np.repeat(moved, np.diff(offsets))] = symbols
    return out, moved


def _by_text(rows: DataFrame, **lists: Column | str) -> DataFrame:
    """One row per ``doc_id`` with sets of what its rows hold.  Dealt out by text first: elsewhere a text has few rows to join."""
    return rows.repartition("doc_id").groupBy("doc_id").agg(*(F.collect_set(column).alias(name) for name, column in lists.items()))


def find_repeats(texts: DataFrame, symbols_of: Symbols, seed: int, length: int, first_holders: FirstHolders,
                 at_once: int) -> DataFrame:
    """``doc_id, contexts, starts``: where each text repeats an earlier one, for ``repeated_symbols``.

    A task looks at ``at_once`` bytes of text at a time (one text at least).
    """
    if length <= seed:
        raise ValueError(f"length must exceed the seeds' {seed} symbols")
    reach = length - seed
    half = reach // 2
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def seeds(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, at_once):
            symbols, offsets = symbols_of(part["text"])
            places, hashes = anchors(symbols, offsets, seed, length)
            rows = np.searchsorted(offsets, places, side="right") - 1
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(rows[new])), _long(hashes[new])],
                                             names=["doc_id", "seed"])

    def contexts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, at_once):
            symbols, offsets = symbols_of(part["text"])
            places, hashes = anchors(symbols, offsets, seed, length)
            common = np.isin(hashes, np.unique(part["seeds"].flatten().to_numpy()).view(np.uint64))
            places, hashes = places[common], hashes[common]
            rows = np.searchsorted(offsets, places, side="right") - 1
            spaced, moved = _spaced(symbols, offsets, reach)
            around, at = WindowHashes(spaced), places + moved[rows]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows)), _long(around.at(at - reach, seed + 2 * reach)),
                 pa.array((places - offsets[rows]).astype(np.int32)), _long(around.at(at - half, seed + half)),
                 _long(around.at(at, seed + half))],
                names=["doc_id", "key", "place", "before", "after"])

    def strings(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, at_once):
            symbols, offsets = symbols_of(part["text"])
            near = np.zeros(len(symbols), bool)
            begins = part["begins"].flatten().to_numpy() + np.repeat(offsets[:-1], np.diff(part["begins"].offsets.to_numpy()))
            starts = (begins[:, None] + np.arange(reach - half + 1)).ravel()
            near[starts[(starts >= 0) & (starts < len(symbols))]] = True
            near = np.flatnonzero(near)
            rows = np.searchsorted(offsets, near, side="right") - 1
            inside = near + length <= offsets[rows + 1]
            near, rows = near[inside], rows[inside]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows)), _long(WindowHashes(symbols).at(near, length)),
                 pa.array((near - offsets[rows]).astype(np.int32))], names=["doc_id", "key", "start"])

    # Each block's tables are removed once the next step has what it needs of them.
    with scratch() as keep_single:
        with scratch() as keep_ends:
            with scratch() as keep_contexts:
                with scratch() as keep_seeds:
                    with scratch() as keep:
                        found = keep(texts.where("doc_id is not null").mapInArrow(seeds, f"doc_id {id_type}, seed long"), "seeds")
                        shared = keep(found.groupBy("seed").count().where("count > 1").select("seed"), "shared-seeds")
                        per_text = keep_seeds(_by_text(found.join(shared.hint("shuffle_hash"), "seed"), seeds="seed"), "seeds-by-text")
                    around = keep_contexts(texts.join(per_text.hint("merge"), "doc_id").mapInArrow(
                        contexts, f"doc_id {id_type}, key long, place int, before long, after long"), "contexts")
                first = F.col("doc_id") == F.col("first")
                held = first_holders(around, keep_contexts, lambda found: keep_contexts(found.select(
                    "doc_id", "place", first.alias("is_first"), *(F.when(first, F.col(c)).alias(c) for c in ("before", "after"))),
                    "first-contexts"))
                whole = stored(held.where("not is_first").select("doc_id", "place"), "repeated-contexts")
                # A string that starts ``half`` or more before the seed holds the half before it, any other the half after it.
                halves = F.array(F.struct(F.col("before").alias("half"), (F.col("place") - reach).alias("begin")),
                                 F.struct(F.col("after").alias("half"), (F.col("place") - half).alias("begin")))
                open_ends = keep_ends(held.where("is_first").select("doc_id", F.inline(halves)), "open-ends")
            common = keep_ends(open_ends.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
            unsettled = keep_single(_by_text(open_ends.join(common.hint("shuffle_hash"), "half", "left_semi"), begins="begin"), "unsettled")
        single = keep_single(texts.join(unsettled.hint("merge"), "doc_id").mapInArrow(
            strings, f"doc_id {id_type}, key long, start int"), "strings")
        hits = first_holders(single, keep_single, lambda found: stored(
            found.where("first < doc_id").select("doc_id", "start"), "repeated-strings"))

    nothing = F.lit(None).cast("int")
    repeats = (whole.select("doc_id", "place", nothing.alias("start"))
               .unionByName(hits.select("doc_id", nothing.alias("place"), "start")))
    return stored(_by_text(repeats, contexts="place", starts="start"), "repeats")


def repeated_symbols(contexts: pa.Scalar, starts: pa.Scalar, seed: int, length: int, n: int) -> np.ndarray:
    """Which of a text's ``n`` symbols repeat an earlier text, by its row of ``find_repeats`` (null: none)."""
    if not contexts.is_valid:
        return np.zeros(n, bool)
    whole = contexts.values.to_numpy()[:, None] + np.arange(seed - length, 1)
    every = np.concatenate([whole.ravel(), starts.values.to_numpy()]).astype(np.int64)
    return covered(every[(every >= 0) & (every + length <= n)], length, n)
