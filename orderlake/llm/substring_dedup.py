"""Repeated word passages across documents, by seed and extend."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, words_of
from orderlake.llm.repeats import Keep, find_repeats, repeated_symbols
from orderlake.llm.tables import id_and_text
from orderlake.llm.windows import word_hashes

SEED = 5
AT_ONCE = 2 << 20  # bytes of text whose words a task holds at a time


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = words_of(texts)
    return word_hashes(words), offsets


def _first_holders(places: DataFrame, keep: Keep, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    # Stored, since Spark splits a hot key only where both sides of a join come straight from a shuffle.
    first = keep(places.groupBy("key").agg(F.min("doc_id").alias("first")), "first-holders")
    return store(places.join(first.hint("shuffle_hash"), "key"))


def repeated_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text``: each text without passages that an earlier one has.

    A word goes if ``length`` consecutive words around it also occur in a
    document with a smaller id.  Documents are joined on winnowed anchors
    (5-word seeds of which every passage of ``length`` words holds one).  A
    seed found in two documents is extended both ways, first by all words that
    a passage around it can reach, then, where these differ, passage by
    passage.  What is found makes up the maximal repeats.  Matches are judged
    on the input, not on what is left.

    Null and empty texts have no words.  Rows repeated under one id are not
    earlier than each other.  Rows without an id keep all their words.  An
    empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    repeats = find_repeats(texts, _hashed_words, SEED, length, _first_holders, AT_ONCE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = words_of(batch["text"])
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                gone = repeated_symbols(batch["contexts"][i], batch["starts"][i], SEED, length, b - a)
                own = words[a:b].filter(pa.array(~gone))
                kept = " ".join(own.to_pylist())
                rows.append((b - a, b - a - len(own), hashlib.sha256(kept.encode()).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return texts.join(repeats.hint("merge"), "doc_id", "left").mapInArrow(
        cut, f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string, kept_text string")
