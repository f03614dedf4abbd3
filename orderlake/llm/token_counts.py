"""Token counts with a Hugging Face tokenizer file, huge documents in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlake.llm.batches import slices, sums, words_of
from orderlake.llm.tables import id_and_text


@lru_cache(maxsize=2)
def load_tokenizer(source: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(tokenizer, text: str) -> np.ndarray:
    """Where each token of ``text`` starts, in characters."""
    return np.array([start for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)


def splice_point(text: str, at: int, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """A place in ``[begin, end)`` where the tokens of two overlapping chunks can be joined, or None.

    ``left`` and ``right`` are token starts in ``text``.  A place is stable when
    both chunks start a token there, it follows white space and is a letter or
    digit, and the chunks agree on every token from there on up to the next
    such place: neither chunk's far end can then have moved its tokens.
    """
    common = np.intersect1d(left[(left >= begin) & (left < end)], right[(right >= begin) & (right < end)])
    stable = [int(p) for p in common if p > at and text[p].isalnum() and text[p - 1] in " \t\n\v\f\r"]
    for place, following in zip(stable, stable[1:]):
        between = [x[(x >= place) & (x < following)] for x in (left, right)]
        if np.array_equal(*between):
            return place
    return None


def count_long(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """The number of tokens of the whole ``text``, encoding about ``chunk`` characters at a time.

    Each chunk reaches ``overlap`` characters into the next.  Where the two
    have no stable place in common, the overlap doubles, up to the whole rest.
    """
    total, begin = 0, 0
    while len(text) - begin > chunk + overlap:
        reach, place = overlap, None
        while place is None and begin + chunk + reach < len(text):
            cut, end = begin + chunk, begin + chunk + reach
            left = _starts(tokenizer, text[begin:end]) + begin
            right = _starts(tokenizer, text[cut:end + reach]) + cut
            place = splice_point(text, begin, left, right, cut, end)
            reach *= 2
        if place is None:
            break
        total += int((left < place).sum())
        begin = place
    return total + len(tokenizer.encode(text[begin:], add_special_tokens=False))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = 1 << 16, overlap: int = 1 << 10, by_word: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each whole text, without added special tokens.

    Texts over ``chunk`` characters are encoded in overlapping chunks that are
    joined where both agree.  Shorter ones are encoded whole or, with
    ``by_word``, as the sum of their words, each distinct word of a batch
    encoded once.  That is exact for tokenizers that drop white space before
    merging, as ``chunk``'s joints need too; pass False for any other.

    Null and empty texts have no tokens.  Repeated rows are counted each; an
    empty table gives an empty result.  The tokenizer file is read by the
    driver and travels with the tasks.
    """
    with open(tokenizer_file, "rb") as f:
        source = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(source)
        for batch in slices(batches, 32 << 20):
            texts = batch["text"]
            huge = pc.greater(pc.utf8_length(texts), chunk)
            short = pc.if_else(huge, "", texts)
            if by_word:
                words, offsets = words_of(short)
                distinct = words.dictionary_encode()
                each = _lengths(tokenizer, distinct.dictionary)
                tokens = sums(each[distinct.indices.to_numpy()], offsets)
            else:
                tokens = _lengths(tokenizer, short)
            for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                tokens[i] = count_long(tokenizer, texts[i].as_py(), chunk, overlap)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pc.binary_length(texts).cast("int64"), pa.array(tokens)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(count, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def _lengths(tokenizer, texts: pa.Array, at_once: int = 4096) -> np.ndarray:
    found = [len(e) for i in range(0, len(texts), at_once)
             for e in tokenizer.encode_batch_fast(texts[i:i + at_once].to_pylist(), add_special_tokens=False)]
    return np.array(found, np.int64)
