"""Corpus operators on small made-up texts: against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import (exact_dedup, maxent_lm, mixing, quality_classifier, quality_rules, simhash_dedup,
                           subword_sampling, substring_dedup, suffix_dedup, token_counts)
from orderlake.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns with names that the operators use themselves.
CLASHING = ["size", "digest", "fingerprint", "n_words", "starts", "seeds", "target", "kept"]
SCHEMA = "doc_id long, text string, source string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passage(seed: int, n: int, words: int = 400) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}{'.' if k % 9 == 8 else ''}" for k, i in enumerate(rng.integers(0, words, n)))


def made_up_texts() -> list[str | None]:
    shared, near = passage(1, 40), passage(2, 300).split(" ")
    texts: list[str | None] = [None, "", "  \n\t ", "one", "Ünï ▁ cödé 日本\n\n  x", "a " * 300, "b" * 3000]
    texts += [passage(10 + i, 60) + " " + shared + " " + passage(50 + i, 30) for i in range(6)]
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1:]) for i in (3, 150, 290)]
    return texts + [passage(99, 80)] * 4 + [passage(5, 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "en" if i % 2 else None, *["x"] * len(CLASHING))
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in enumerate(made_up_texts())}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.content_digest, lambda t: F.length(t)], ids=["md5", "colliding"])
def test_exact_duplicates(docs, texts, digest):
    got = by_id(exact_dedup.exact_duplicates(docs, keep="largest", digest=digest))
    groups = Counter(texts.values())
    for i, text in texts.items():
        keep = max(j for j, t in texts.items() if t == text)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, groups[text], keep == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_quality_statistics(docs, texts):
    got = by_id(quality_rules.judge_quality(docs))
    for i, text in texts.items():
        words = WORDS.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if seen[w] > 1:
                covered.update(range(k, k + 5))
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_label_model_trusts_a_lone_bad_vote_less_than_two():
    patterns = {(1, 0, 0): 900, (1, -1, 0): 40, (1, -1, -1): 40, (0, 0, -1): 20}
    weights, prior = quality_rules.fit_label_model(patterns)
    odds = lambda votes: prior + sum(w[v] for w, v in zip(weights, votes) if v)
    assert odds((1, 0, 0)) > 0 > odds((1, -1, 0)) > odds((1, -1, -1))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), f"s{i % 4}") for i in range(4000)] + [(9001, None, None), (9002, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows) and max(r.copies for r in mix) <= 2
    total = sum(r["size"] for r in mix)
    taken, targets = Counter(), {}
    for r in mix:
        taken[r.target, r.source_size] += r.taken
        targets[r.target, r.source_size] = r.target
    assert abs(sum(taken.values()) - 1.5 * total) <= 20
    source = {r["doc_id"]: r for r in mix}
    for name in range(4):
        own = [source[i] for i in range(4000) if i % 4 == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20 and own[0].target <= 2 * own[0].source_size


def test_token_counts_match_the_library(docs, texts):
    path = tokenizer("word_bpe_49k.json")
    with open(path, "rb") as f:
        library = token_counts.load_tokenizer(f.read())
    want = {i: len(library.encode(t, add_special_tokens=False)) for i, t in texts.items()}
    for options in ({}, {"by_word": False}, {"chunk": 400, "overlap": 20}):
        got = by_id(token_counts.count_tokens(docs, path, **options))
        assert {i: r.n_tokens for i, r in got.items()} == want
    assert all(got[i].n_bytes == len(t.encode()) for i, t in texts.items())


def test_subwords_follow_the_model_without_dropout_and_always_decode(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encode, decode = subword_sampling.sampled_encoder, subword_sampling.decoder(path)
    rows = docs.select("doc_id", encode(path, 0.0)("text").alias("plain"), encode(path, 0.3, 1)("text").alias("one"),
                       encode(path, 0.3, 2)("text").alias("two"))
    rows = by_id(rows.withColumns({"back": decode("one"), "again": decode("two")}))
    for i, text in texts.items():
        assert rows[i].back == rows[i].again == text
        if "▁" not in text:
            assert rows[i].plain == library.encode(text)
    assert rows[7].one != rows[7].two and len(rows[7].one) > len(rows[7].plain)


def test_dropout_cuts_each_occurrence_of_a_word_anew(spark):
    path = tokenizer("piece_bpe_32k.model")
    with open(path, "rb") as f:
        (whole,), _ = subword_sampling.load_vocabulary(f.read()).segment(" the")
    docs = spark.createDataFrame([(i, " ".join(["the"] * 500)) for i in range(8)], "doc_id long, text string")
    ids = docs.select(subword_sampling.sampled_encoder(path, 0.1, 1)("text", "doc_id").alias("ids"))
    rows = [r.ids for r in ids.collect()]
    assert rows == [r.ids for r in ids.collect()]
    assert len(set(map(tuple, rows))) == 8
    assert all(300 < row.count(whole) < 480 for row in rows)


def test_short_and_long_words_merge_alike():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        vocabulary = subword_sampling.load_vocabulary(f.read())
    for word in ("▁internationalisation", "▁aaaaaaaaaaaaa", "▁understanding"):
        for dropped in ((), (0,), (1, 4), (2, 3, 7)):
            short, long = list(word), list(word)
            met = vocabulary.merge_short(short, iter(dropped)), vocabulary.merge_long(long, iter(dropped))
            assert met[0] == met[1] and short == [p for p in long if p]


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_merges_many_words_at_once_as_it_would_one_by_one(monkeypatch, dropout):
    import pyarrow as pa

    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    vocabulary, step = subword_sampling.load_vocabulary(model), subword_sampling.STEP
    # made-up words: equal ranks, characters that are no piece, spaces, one too long to be merged with others
    texts = ["the understanding of internationalisation " * 200, "aaaaaaa \U0001d11ex\u0f00y  ▁▁ \n\nend " * 20, "unbelievable" * 9, "", None]
    keys = np.arange(5) * 77 - 100
    want = []
    for text, key in zip(texts, keys):
        chunks = vocabulary.chunks.findall(" " + text) if text else []
        start = subword_sampling.mixed(np.array([key]).view(np.uint64))
        ids = []
        for chunk, own in zip(chunks, subword_sampling.mixed(start + step * np.arange(len(chunks), dtype=np.uint64))):
            waits = subword_sampling.passed(own + step * np.arange(3 * len(chunk), dtype=np.uint64), dropout)
            ids += vocabulary.segment(chunk, (np.cumsum(np.minimum(waits, 1 << 20) + 1) - 1).tolist())[0]
        want.append(ids)

    single, segment = [], subword_sampling.PieceVocabulary.segment
    monkeypatch.setattr(subword_sampling.PieceVocabulary, "segment", lambda *args: single.append(args[1]) or segment(*args))
    subword_sampling.known_cuts.cache_clear()
    parts = subword_sampling.draw_ids(model, pa.array(texts), pa.array(keys), dropout)
    assert [row for _, ids in parts for row in ids.to_pylist()] == want
    assert " internationalisation" not in single and len(single) < 12


def test_simhash_groups_match_brute_force(docs, texts):
    got = by_id(simhash_dedup.near_duplicates(docs))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = {i: simhash_dedup.simhash([w.encode() for w in WORDS.findall(t.translate(lower))], 4) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_every_close_pair_shares_a_chain_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)
    assert (simhash_dedup.chain_keys(a) == simhash_dedup.chain_keys(b)).any(axis=1).all()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(200, i) for i in range(100, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[i] == 100 for i in [*range(101, 130), 200])


def test_repeated_passages_match_brute_force(docs, texts):
    got, first = by_id(substring_dedup.repeated_passages(docs)), {}
    for i, text in sorted(texts.items()):
        words = WORDS.findall(text)
        gone, windows = set(), [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        for k, w in enumerate(windows):
            if first.setdefault(w, i) < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)


def test_repeats_are_stored_batch_by_batch(spark):
    places = spark.createDataFrame([(i, i % 2) for i in range(1, 7)], "doc_id long, key long")
    stored = []
    found = suffix_dedup._first_holders(places, lambda rows, purpose: rows, lambda rows: stored.append(rows) or rows, bounds=[2, 4])
    assert [sorted(r.doc_id for r in rows.collect()) for rows in stored] == [[1, 2], [3, 4], [5, 6]]
    assert {r.doc_id: r["first"] for r in found.collect()} == {1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 2}


def test_levels_of_the_index_merge(docs, monkeypatch):
    made = []

    class Watched(suffix_dedup.LevelledIndex):
        def __init__(self, keep):
            super().__init__(keep)
            made.append(self)

    monkeypatch.setattr(suffix_dedup, "LevelledIndex", Watched)
    suffix_dedup.repeated_bytes(docs)
    assert made and all([size for size, _ in index.levels] == [2, 1, 1] for index in made)


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_bytes_match_brute_force(docs, texts, batches):
    got, first = by_id(suffix_dedup.repeated_bytes(docs, batches=batches)), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept) == (len(data), sum(gone), kept)
        assert got[i].n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_language_model_beats_single_words_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    follow = rng.integers(0, 60, (60, 3))  # each word is followed by one of three
    rows = []
    for i in range(300):
        words = [0]
        for _ in range(80):
            words.append(follow[words[-1], rng.integers(0, 3)])
        rows.append((i, " ".join(f"W{w}" for w in words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "unseen words")], "doc_id long, text string")
    got = by_id(maxent_lm.score_texts(docs, F.col("doc_id") % 5 == 2, head_words=20))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    counts = Counter(w.lower() for i, t in rows if i % 5 != 2 for w in t.split()) + Counter({"unseen": 1, "words": 1})
    ends = sum(i % 5 != 2 for i in got)
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    want = sum(np.log10((counts[w.lower()] + 1) / (total + distinct + 1)) for w in rows[7][1].split())
    assert got[7].base_score == pytest.approx(want + np.log10((ends + 1) / (total + distinct + 1)))
    assert (got[900].n_tokens, got[900].n_known, got[900].train_tokens) == (1, 1, total)


def ngrams(text: str) -> list[tuple]:
    """Per token of a text, its word with none, one and two of the words before it."""
    words = [None, None, *text.lower().split(), maxent_lm.END]
    return [(tuple(words[i:i + 1]), tuple(words[i - 1:i + 1]), tuple(words[i - 2:i + 1])) for i in range(2, len(words))]


def test_probabilities_of_all_next_words_sum_to_one():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice(vocabulary, 6)) for _ in range(200)]
    seen = Counter(g for text in texts for token in ngrams(text) for g in token)
    frequent = pa.array([maxent_lm.END, *vocabulary[:10]])
    words = [maxent_lm.END, *vocabulary]
    classes = maxent_lm.classes_of(pa.array(words), frequent)
    weights = rng.normal(0, 1, (1 + 2 * maxent_lm.WIDTH + maxent_lm.PAIRS, maxent_lm.CLASSES)).astype(np.float32)
    weights[0, np.setdiff1d(np.arange(maxent_lm.CLASSES), classes)] = -100  # classes without words
    sizes = np.bincount(classes, [seen[(w,)] + 1 for w in words], maxent_lm.CLASSES)
    model = maxent_lm.MaxentModel(frequent, weights.tobytes(), np.maximum(sizes, 1))
    for before in ("w3 w7", "w25 w1", "w29 w29"):
        following = [f"{before} {w}" for w in words]
        tokens, offsets = maxent_lm.tokens_of(pa.array(following))
        counts = np.array([[seen[g] for g in token] for text in following for token in ngrams(text)], float).T
        assert model.probabilities(tokens, offsets, counts)[offsets[:-1] + 2].sum() == pytest.approx(1, abs=1e-4)


def test_scoring_holds_no_table_of_all_classes_in_all_contexts():
    import pyarrow as pa

    weights = np.random.default_rng(4).normal(0, 1, (1 + 2 * maxent_lm.WIDTH + maxent_lm.PAIRS, maxent_lm.CLASSES)).astype(np.float32)
    model = maxent_lm.MaxentModel(pa.array([maxent_lm.END, "a", "b"]), weights.tobytes(), np.ones(maxent_lm.CLASSES))
    tokens, offsets = maxent_lm.tokens_of(pa.array(["a b c a", "", "b"]))
    tracemalloc.start()
    try:
        found = model.probabilities(tokens, offsets, np.zeros((3, len(tokens))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < maxent_lm.WIDTH ** 2 * maxent_lm.CLASSES  # a quarter of that table's bytes
    own = maxent_lm.classes_of(tokens.dictionary, model.frequent)[tokens.indices.to_numpy()]
    _, p = maxent_lm.class_probabilities(weights, maxent_lm.contexts_of(own, offsets))
    assert found == pytest.approx(p[np.arange(len(own)), own])  # without counts, only the classes speak


def test_feature_counts_cover_all_training_texts(spark):
    import pyarrow as pa

    texts = ["a b a b", "", "b a", "A  b c", "a b a b"] * 3
    rows = [(i, text, i % 4 == 1, i % 3) for i, text in enumerate(texts)]
    blocks = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, block long")
    want = Counter(g for _, text, held_out, _ in rows if not held_out for token in ngrams(text) for g in token)
    answers = maxent_lm.feature_counts(blocks, 5).orderBy("block", "share").collect()
    for block in range(3):
        own = [text for _, text, _, b in rows if b == block]
        keys = maxent_lm.feature_keys(*maxent_lm.tokens_of(pa.array(own)), 5).T
        own_answers = pa.table({c: [r[c] for r in answers if r.block == block] for c in ("size", "totals")})
        totals = np.concatenate(maxent_lm._restored(own_answers, "totals", np.int64))
        found = dict(zip(np.unique(keys).tolist(), totals.tolist(), strict=True))
        grams = [token for text in own for token in ngrams(text)]
        assert [[found[k] for k in token] for token in keys.tolist()] == [[want[g] for g in token] for token in grams]


def test_rare_words_count_for_their_own_row(spark):
    rows = [(1, "a a a b"), (1, "a a c d e"), (None, "a a f g"), (None, "a h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = maxent_lm.score_texts(docs, F.lit(False), head_words=2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 3, 3), (0, 5, 5), (1, 5, 5), (1, 6, 6)]


def test_quality_classifier_on_held_out_labels(spark):
    def text(i: int) -> str:
        good = passage(1000 + i, 60, 50)
        return good if i % 3 else good.replace(" ", " badword ", 2)
    rows = [(i, text(i), None if i % 10 == 0 else f"h{i % 4}", "p") for i in range(400)] + [(900, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id") % 3 > 0).alias("good"))
    got = by_id(quality_classifier.classify_quality(docs, labels, "source", "lang"))
    assert len(got) == len(rows)
    assert all(got[i].kept == (i % 3 > 0) for i in range(300, 400))
    assert all(r.kept for r in quality_classifier.classify_quality(docs, labels.limit(0), "source", "lang").collect())


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    model = tokenizer("piece_bpe_32k.model")
    for result in (exact_dedup.exact_duplicates(none), quality_rules.judge_quality(none), mixing.mix_sources(none),
                   token_counts.count_tokens(none, tokenizer("word_bpe_49k.json")), simhash_dedup.near_duplicates(none),
                   substring_dedup.repeated_passages(none), suffix_dedup.repeated_bytes(none),
                   maxent_lm.score_texts(none, F.lit(False)), quality_classifier.classify_quality(none, labels, "source", "lang"),
                   none.select(subword_sampling.sampled_encoder(model)("text"))):
        assert result.count() == 0


def test_repeated_rows_and_missing_ids(docs):
    rows = docs.where("doc_id in (7, 8)")
    odd = rows.unionByName(rows).unionByName(rows.withColumn("doc_id", F.lit(None).cast("long")))
    assert exact_dedup.exact_duplicates(odd).count() == 6
    assert simhash_dedup.near_duplicates(odd).count() == 6
    assert mixing.mix_sources(odd).count() == 6
    passages = substring_dedup.repeated_passages(odd).collect()
    assert len(passages) == 6 and {r.n_removed > 0 for r in passages if r.doc_id == 8} == {True}
    assert {r.n_removed for r in passages if r.doc_id != 8} == {0}
    assert {r.n_removed for r in suffix_dedup.repeated_bytes(odd).collect() if r.doc_id != 8} == {0}


def test_quality_runs_in_a_session_that_has_observed_a_write(spark, sf0001):
    from pyspark.sql import Observation

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    assert quality_classifier.classify_quality(docs, labels, "source", "lang").count() == docs.count()


def test_undropped_cuts_come_from_the_library_unchanged():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        vocabulary = subword_sampling.load_vocabulary(f.read())
    chunks = {c for text in [*made_up_texts(), "<s> <0x41> ▁▁x  ", "\n\nend"] for c in vocabulary.chunks.findall(" " + (text or ""))}
    found = {chunk: (ids, met) for chunk, ids, met in vocabulary.whole(list(chunks))}
    assert found == {chunk: vocabulary.segment(chunk) for chunk in chunks}


def test_checked_ids_are_the_same_and_losses_are_noticed(docs):
    import pyarrow as pa

    file = tokenizer("piece_bpe_32k.model")
    plain, checked = (subword_sampling.sampled_encoder(file, 0.3, seed=4, check=c)("text", "doc_id") for c in (False, True))
    got = docs.select(plain.alias("ids"), checked.alias("c"), subword_sampling.decoder(file)(plain).alias("back"), "text").collect()
    assert all(r.ids == r.c.token_ids and r.c.lossless and r.back == (r.text or "") for r in got)
    with open(file, "rb") as f:
        model = f.read()
    ids = pa.array(subword_sampling.load_vocabulary(model).library.encode(["some text", "some text"]), pa.list_(pa.int32()))
    assert subword_sampling.restored(model, pa.array(["some text", "some texts"]), ids).to_pylist() == [True, False]
