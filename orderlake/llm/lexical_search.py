"""Ranked lexical search of many items against all documents, by multiplying dense tiles.

The items' terms become the columns of a matrix of term weights, the documents
a matrix of term impacts.  Both are cut into tiles that a core multiplies at
full speed.  Weights and impacts are whole numbers, and a tile is narrow enough
that its sums stay below 2**53, so floating-point products are exact and equal
scores are truly equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, words_of
from orderlake.llm.tables import id_and_text, stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are folded.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
ITEMS, TERMS, DOCS = 512, 2048, 2048  # a tile's sums are below 2048 terms x 44,362 x 1,000,000 < 2**53
BLOCK_BYTES = 8 << 20


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` (no nulls) in order, and the offsets at which each text's terms start and end."""
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(FOLD))
    return words_of(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, folded], offset=texts.offset))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``, each term of an item once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = terms_of(batch["text"])
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), terms], names=["item_id", "term"])

    return items.mapInArrow(split, f"item_id {items.schema['doc_id'].dataType.simpleString()}, term string").distinct()


def postings(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, length, terms, counts``: each text's number of terms, and how often it has those of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = terms_of(batch["text"])
            coded = terms.dictionary_encode()
            known = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy()
            numbers = known[coded.indices.to_numpy()] if len(terms) else np.zeros(0, np.int32)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[numbers >= 0]
            pairs, counts = np.unique(rows * len(vocabulary) + numbers[numbers >= 0], return_counts=True)
            row, term = np.divmod(pairs, max(1, len(vocabulary)))
            ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], names=["doc_id", "length", "terms", "counts"])

    return texts.mapInArrow(lambda batches: count(compact(batches)),
                            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, length long, terms array<int>, counts array<int>")


def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of some megabytes, each with buffers of its own."""
    for piece in slices(batches):
        yield piece.take(pa.array(np.arange(piece.num_rows)))


def weight_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray, n_items: int) -> list[tuple]:
    """Weights as ``(first item, number of items, its terms, row, column, weight)`` for each tile of items and terms.

    A tile's columns are only the terms that its own items have.
    """
    tiles = []
    for first in range(0, n_items, ITEMS):
        inside = np.flatnonzero((item >= first) & (item < first + ITEMS))
        columns = np.unique(term[inside])
        for start in range(0, len(columns), TERMS):
            part = columns[start:start + TERMS]
            held = inside[(term[inside] >= part[0]) & (term[inside] <= part[-1])]
            tiles.append((first, min(ITEMS, n_items - first), part, item[held] - first, np.searchsorted(part, term[held]), weight[held]))
    return tiles


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest positive scores of each row, equal ones by column."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.zeros(len(scores), np.int64)
    row, column = np.nonzero(scores >= np.maximum(least, 1)[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item.

    A document's score sums, over the item's distinct terms, the term's weight
    (the rarer, the higher) times its impact (more occurrences and a shorter
    document raise it).  Only scores above 0 count; equal ones rank by ascending
    document id, a null id last.

    Items are searched in blocks of about ``block_bytes`` of text, each reading the
    documents once; one item's distinct terms must fit in memory.  Null and empty
    texts have no terms.  Items of one id are one item with the terms of all its
    rows.  Repeated documents rank each.  Empty tables give an empty result.
    """
    queries = id_and_text(items, item_id_col, item_text_col)
    n_blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    texts = id_and_text(docs, id_col, text_col)
    found = [search_block(texts, queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)) == block), k)
             for block in range(n_blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_block(texts: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each batch for each of a bounded number of items."""
    wanted = item_terms(queries).toArrow().combine_chunks()
    ids, terms = (wanted[c].combine_chunks().dictionary_encode("encode") for c in ("item_id", "term"))
    vocabulary, item_ids = terms.dictionary, ids.dictionary
    item, term = ids.indices.to_numpy(), terms.indices.to_numpy()

    found = stored(postings(texts, vocabulary), "search-postings")
    total = found.agg(F.count_if(F.col("length") > 0).alias("docs"), F.sum("length").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 0
    holders = np.zeros(len(vocabulary), np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], np.float64)
    tiles = weight_tiles(item, term, weights[term], len(item_ids))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch["doc_id"]))  # equal scores then rank by place
            for start in range(0, batch.num_rows, DOCS):
                yield from score_tile(batch.slice(start, DOCS))

    def score_tile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths, place = np.unique(batch["length"].to_numpy(), return_inverse=True)
        norm = np.array([10 + 90 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)[place]
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
        number, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
        impact = 1_000_000_000 * count // (1000 * count + 8 * norm[row])
        column, scores = np.full(len(vocabulary), -1), np.zeros((0, 0), np.int64)
        for i, (first, n, part, at, of, weight) in enumerate(tiles):
            if i == 0 or tiles[i - 1][0] != first:
                scores = np.zeros((n, batch.num_rows), np.int64)
            column[part] = np.arange(len(part))
            inside = column[number] >= 0
            left, right = np.zeros((n, len(part))), np.zeros((batch.num_rows, len(part)))
            left[at, of] = weight
            right[row[inside], column[number[inside]]] = impact[inside]
            column[part] = -1
            scores += (left @ right.T).astype(np.int64)
            if i + 1 == len(tiles) or tiles[i + 1][0] != first:
                items, docs = best(scores, k)
                yield pa.RecordBatch.from_arrays(
                    [item_ids.take(pa.array(items + first)), batch["doc_id"].take(pa.array(docs)), pa.array(scores[items, docs])],
                    names=["item_id", "doc_id", "score"])

    types = [d.schema["doc_id"].dataType.simpleString() for d in (queries, texts)]
    return found.where(F.size("terms") > 0).mapInArrow(score, f"item_id {types[0]}, doc_id {types[1]}, score long")
