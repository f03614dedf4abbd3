"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the two words before it,
times that of the word within its class.  Frequent words are classes of their
own; the others share classes by a hash of their ending.  The class softmax
has features for the word before (n-gram), the one before that (skip) and a
hash of both; its weights come from distributed gradient steps.

On top of the classes stand hashed features of the words themselves: which word
follows which one or two words.  Given the model below, the distribution that
fits a context's counts and departs least from that model (in relative entropy)
has a closed form, so these features need counts only.  Their table grows with
the corpus and is never in one place: each block of texts asks for the counts of
its own distinct features, and each share of the table answers all blocks.  A
block asks once per feature, so that very common ones crowd no task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices, sums, words_of
from orderlake.llm.tables import scratch, stored
from orderlake.llm.windows import ODD, word_hashes

HEAD, TAIL = 191, 64
CLASSES = HEAD + TAIL
BEGIN = CLASSES  # the class before a text's first word
WIDTH = CLASSES + 1
PAIRS = 4093  # hashed features for the two classes before a word; a prime, so that the remainder mixes both
END = ""  # the token that ends each text; no word is empty
ONE_BEFORE, TWO_BEFORE = 20.0, 4.0  # how many observations the model below a context's counts is worth
MOST_BYTES = 32 << 20  # of text in a block


@dataclass
class MaxentModel:
    """``frequent`` words, the class weights (float32), and per class its words' common denominator."""

    frequent: pa.Array
    weights: bytes
    denominators: np.ndarray

    def probabilities(self, tokens: pa.DictionaryArray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each token's probability; ``counts`` has those of its word, its pair and its triple (``feature_keys``)."""
        word, pair, triple = counts
        own = classes_of(tokens.dictionary, self.frequent)[tokens.indices.to_numpy()]
        p = self._of_classes(own, contexts_of(own, offsets)) * (word + 1) / self.denominators[own]
        texts = word[-1]  # a text's end is as frequent as its beginning
        p = (pair + ONE_BEFORE * p) / (preceding(word, offsets, 1, texts) + ONE_BEFORE)
        return (triple + TWO_BEFORE * p) / (preceding(pair, offsets, 1, texts) + TWO_BEFORE)

    def _of_classes(self, classes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """The probability of each class in its context."""
        rows = np.frombuffer(self.weights, np.float32).reshape(-1, CLASSES)
        largest, total = normalisers(self.weights)[:, contexts]
        return np.exp(sum(rows[f, classes] for f in features(contexts)) - largest) / total


@lru_cache(maxsize=1)
def normalisers(weights: bytes) -> np.ndarray:
    """Each context's largest logit and what its classes' exponentials sum to beside it, made once per worker.

    With these, a token's class needs its own logit only; the probabilities of
    all classes in all contexts would take over a hundred times the memory.
    """
    rows = np.frombuffer(weights, np.float32).reshape(-1, CLASSES)
    found = np.empty((2, WIDTH * WIDTH), np.float32)
    for i in range(0, WIDTH * WIDTH, 1024):
        logits = sum(rows[f] for f in features(np.arange(i, min(i + 1024, WIDTH * WIDTH))))
        found[0, i:i + 1024] = largest = logits.max(axis=1)
        found[1, i:i + 1024] = np.exp(logits - largest[:, None]).sum(axis=1)
    return found


def features(contexts: np.ndarray) -> np.ndarray:
    """The four active features of each context: bias, word before, skip and the hashed pair."""
    second, first = contexts // WIDTH, contexts % WIDTH
    return np.stack([np.zeros_like(first), 1 + first, 1 + WIDTH + second, 1 + 2 * WIDTH + contexts % PAIRS])


def class_probabilities(weights: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    active = features(contexts)
    logits = sum(weights[f] for f in active)
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return active, logits / logits.sum(axis=1, keepdims=True)


def classes_of(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    own = pc.index_in(words, value_set=frequent)
    endings = pc.utf8_slice_codeunits(words, start=-2, stop=1 << 30).dictionary_encode()
    hashed = np.array([HEAD + xxhash.xxh32_intdigest(e.encode()) % TAIL for e in endings.dictionary.to_pylist()], np.int64)
    shared = hashed[endings.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    return np.where(own.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(own, 0).to_numpy(), shared)


def tokens_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-cased words of each text and its end, as a dictionary array, and the texts' offsets in it."""
    words, offsets = words_of(texts, lower=True)
    coded = words.dictionary_encode()
    ends = offsets[1:] + np.arange(len(texts))
    ids = np.insert(coded.indices.to_numpy(), offsets[1:], len(coded.dictionary))
    tokens = pa.DictionaryArray.from_arrays(pa.array(ids, pa.int32()), pa.concat_arrays([coded.dictionary, pa.array([END])]))
    return tokens, np.concatenate([[0], ends + 1])


def contexts_of(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each token, the classes of the two before it in its text, as one number."""
    return preceding(classes, offsets, 2, BEGIN) * WIDTH + preceding(classes, offsets, 1, BEGIN)


def preceding(values: np.ndarray, offsets: np.ndarray, n: int, begin: float) -> np.ndarray:
    """For each token, the value of the one ``n`` before it in its text, or ``begin``."""
    shifted = np.concatenate([np.full(n, begin, values.dtype), values])[:len(values)]
    for k in range(n):
        at = offsets[:-1] + k
        shifted[at[at < offsets[1:]]] = begin
    return shifted


def feature_keys(tokens: pa.DictionaryArray, offsets: np.ndarray, shares: int) -> np.ndarray:
    """Three hashes per token: of its word, of it with the word before, and of it with the two before.

    The upper half is the share of the table that counts the feature, the lower half its place there.
    """
    word = word_hashes(tokens.dictionary)[tokens.indices.to_numpy()]
    pair = _mixed(preceding(word, offsets, 1, 1) * np.uint64(ODD) + word)
    triple = _mixed(preceding(word, offsets, 2, 1) * np.uint64(ODD) + pair)
    keys, half = np.stack([word, pair, triple]), np.uint64(32)
    return ((keys >> half) % np.uint64(shares) << half) | (keys & np.uint64(0xFFFFFFFF))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def _squeezed(rows: Iterable[np.ndarray]) -> pa.Array:
    """Each row of numbers as one compressed value, all lowest bytes first, since most high ones are zero."""
    return pa.array([pa.compress(np.ascontiguousarray(row.view(np.uint8).reshape(len(row), -1).T), "zstd", asbytes=True)
                     for row in rows], pa.binary())


def _restored(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    """The rows of numbers in a squeezed column; the column ``size`` has their lengths."""
    width = np.dtype(kind).itemsize
    return [np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size).T.copy().view(kind)[:, 0]
            for data, size in zip(table[column].to_pylist(), table["size"].to_pylist())]


def feature_counts(blocks: DataFrame, shares: int) -> DataFrame:
    """``block, share, size, totals``: how often training texts have each of a block's distinct features, in order of their keys."""
    def ask(texts: pa.Table) -> pa.Table:
        tokens, offsets = tokens_of(texts["text"].combine_chunks())
        keys, at = np.unique(feature_keys(tokens, offsets, shares), return_inverse=True)
        training = np.repeat(~texts["held_out"].to_numpy(), np.diff(offsets))
        counts = np.bincount(at.ravel(), np.tile(training, 3), len(keys)).astype(np.int64)
        edges = np.searchsorted(keys, np.arange(shares + 1, dtype=np.uint64) << np.uint64(32))
        asked = np.flatnonzero(np.diff(edges))
        places, counts = (np.split(of_all, edges[asked[1:]]) for of_all in (keys.astype(np.uint32), counts))
        return pa.table({"block": pa.repeat(texts["block"][0], len(asked)), "share": pa.array(asked),
                         "size": pa.array(np.diff(edges)[asked]), "counts": _squeezed(counts),
                         "steps": _squeezed(np.diff(row, prepend=np.uint32(0)) for row in places)})

    def answer(asked: pa.Table) -> pa.Table:
        places = np.concatenate([np.cumsum(row, dtype=np.uint32) for row in _restored(asked, "steps", np.uint32)])
        distinct, at = np.unique(places, return_inverse=True)
        totals = np.bincount(at, np.concatenate(_restored(asked, "counts", np.int64)), len(distinct)).astype(np.int64)[at]
        ends = np.cumsum(asked["size"].to_numpy())
        return asked.select(["block", "share", "size"]).append_column("totals", _squeezed(np.split(totals, ends[:-1])))

    return (blocks.groupBy("block").applyInArrow(ask, "block long, share long, size long, counts binary, steps binary")
            .groupBy("share").applyInArrow(answer, "block long, share long, size long, totals binary"))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            tokens, _ = tokens_of(batch["text"])
            n = np.bincount(tokens.indices.to_numpy(), minlength=len(tokens.dictionary))
            yield pa.RecordBatch.from_arrays([tokens.dictionary, pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_contexts(texts: DataFrame, frequent: pa.Array) -> DataFrame:
    """``context, classes, counts``: how often each class follows each context; at most ``WIDTH ** 2`` rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            tokens, offsets = tokens_of(batch["text"])
            classes = classes_of(tokens.dictionary, frequent).astype(np.int32)[tokens.indices.to_numpy()]
            seen, n = np.unique(contexts_of(classes, offsets) * CLASSES + classes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(n)], names=["event", "n"])

    events = texts.select("text").mapInArrow(count, "event long, n long").groupBy("event").agg(F.sum("n").alias("n"))
    return (events.groupBy(F.floor(F.col("event") / CLASSES).alias("context"))
            .agg(F.collect_list(F.struct((F.col("event") % CLASSES).alias("class"), "n")).alias("next"))
            .select("context", F.col("next.class").alias("classes"), F.col("next.n").alias("counts")))


def add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``total`` that ``at`` names."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    total[at[starts]] += np.add.reduceat(rows[order], starts, axis=0)


def fit_weights(contexts: DataFrame, class_counts: np.ndarray, rounds: int = 12, penalty: float = 4.0) -> np.ndarray:
    """Class weights by gradient steps with momentum, each gradient summed over all contexts by Spark.

    What was observed is the same in every step, so tasks send it once; later on they send only what the weights expect.

    A step divides every weight's gradient by its expected count, which bounds
    the curvature, and by the four features that are active together.  The
    first weights are those of the classes' own frequencies.
    """
    shape = (1 + 2 * WIDTH + PAIRS, CLASSES)
    prior = np.zeros(shape, np.float32)
    prior[0] = np.log((class_counts + 1) / (class_counts + 1).sum())
    weights, move = prior, np.zeros(shape, np.float32)
    all_observed = np.zeros(shape, np.float32)
    for step_number in range(rounds):
        def gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights,
                     first: bool = step_number == 0) -> Iterator[pa.RecordBatch]:
            observed, expected = np.zeros(shape if first else 0, np.float32), np.zeros(shape, np.float32)
            for batch in batches:
                if not batch.num_rows:
                    continue
                sizes = batch["classes"].value_lengths().to_numpy()
                counts = np.zeros((batch.num_rows, CLASSES), np.float32)
                counts[np.repeat(np.arange(batch.num_rows), sizes), batch["classes"].flatten().to_numpy()] = \
                    batch["counts"].flatten().to_numpy()
                active, p = class_probabilities(weights, batch["context"].to_numpy())
                p *= counts.sum(axis=1, keepdims=True)
                for feature in active:
                    if first:
                        add_rows(observed, feature, counts)
                    add_rows(expected, feature, p)
            used = np.flatnonzero(expected.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([r.tobytes() for r in observed[used]] if first else [None] * len(used), pa.binary()),
                 pa.array([r.tobytes() for r in expected[used]], pa.binary())], names=["feature", "observed", "expected"])

        expected = np.zeros(shape, np.float32)
        for row in contexts.mapInArrow(gradient, "feature long, observed binary, expected binary").collect():
            if row["observed"]:
                all_observed[row["feature"]] += np.frombuffer(row["observed"], np.float32)
            expected[row["feature"]] += np.frombuffer(row["expected"], np.float32)
        step = (all_observed - expected - penalty * (weights - prior)) / (expected + penalty)
        move = 0.6 * move + np.clip(step, -2, 2) / 4
        weights = weights + move
    return weights


def score_texts(docs: DataFrame, held_out: Column, head_words: int = 200_000, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each text.

    The model learns from all texts where ``held_out`` is not true.  ``score``
    is the log10 probability it gives the text, its end included;
    ``base_score`` that of single words with add-one smoothing.  For the latter,
    counts of the ``head_words`` most frequent words travel to the tasks; other
    words meet theirs in a join, so that no table grows with the vocabulary.

    Null and empty texts consist of their end alone.  Repeated rows count and
    score each; without training texts every word is unknown and classes are
    equally likely; an empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("not held_out")
    counts = stored(count_words(training), "lm-words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).select("word").toArrow()["word"].combine_chunks().cast("string")

    # The head is cut at a count, found from how many words share each count.
    least, room = 1, head_words
    for n, words in counts.groupBy("n").count().orderBy(F.desc("n")).limit(head_words).toLocalIterator():
        room -= words
        if room < 0:
            least = n + 1
            break
    head = counts.where(F.col("n") >= least).toArrow()
    head_word, head_log = head["word"].combine_chunks().cast("string"), np.log10(head["n"].to_numpy() + 1.0)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = classes_of(batch["word"], top)
            yield pa.RecordBatch.from_arrays([pa.array(own), batch["n"]], names=["class", "n"])

    tokens, size = np.zeros(CLASSES), np.ones(CLASSES)
    for row in (counts.mapInArrow(totals, "class long, n long").groupBy("class")
                .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()):
        tokens[row["class"]], size[row["class"]] = row["n"], row["n"] + row["words"] + (row["class"] >= HEAD)  # room for an unknown word
    # Dealt by their hashed pair, so that each task has pairs of its own to report.
    with scratch() as keep:
        contexts = keep(count_contexts(training, top).repartition(F.col("context") % PAIRS), "lm-contexts")
        model = MaxentModel(top, fit_weights(contexts, tokens).tobytes(), size)

    # Blocks and shares both grow with the root of the corpus, so that the questions grow with the corpus itself.
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = ceil(max(1, sqrt(n_bytes) / 64, n_bytes / MOST_BYTES))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, offsets = tokens_of(texts["text"].combine_chunks())
        ids, words = tokens.indices.to_numpy(), tokens.dictionary
        _, at = np.unique(feature_keys(tokens, offsets, shares), return_inverse=True)
        counts = np.concatenate(_restored(answers.sort_by("share"), "totals", np.int64))[at.reshape(3, -1)]
        place = pc.index_in(words, value_set=head_word)
        in_head = place.is_valid().to_numpy(zero_copy_only=False)
        logs = np.where(in_head, head_log[pc.fill_null(place, 0).to_numpy()] if len(head_log) else 0.0, 0.0)
        rare = np.flatnonzero(~in_head[ids]) if least > 1 else np.zeros(0, np.int64)
        rare_offsets = np.searchsorted(rare, offsets)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.diff(offsets),
            "n_known": sums(in_head[ids].astype(np.int64), offsets), "word_logs": sums(logs[ids], offsets),
            "score": sums(np.log10(model.probabilities(tokens, offsets, counts)), offsets),
            "rare": pa.ListArray.from_arrays(pa.array(rare_offsets, pa.int32()), words.take(pa.array(ids[rare])))})

    with scratch() as keep:
        answers = keep(feature_counts(blocks, shares), "lm-features")
        scored = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
                   "word_logs double, score double, rare array<string>")
            .withColumn("row", F.monotonically_increasing_id()), "lm-scores")  # ids may be missing or shared
    found = (scored.select(F.col("row").alias("rare_row"), F.explode("rare").alias("word"))
             .join(counts.where(F.col("n") < least), "word").groupBy("rare_row")
             .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    word_logs = F.col("word_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(found, F.col("row") == F.col("rare_row"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (word_logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score")
