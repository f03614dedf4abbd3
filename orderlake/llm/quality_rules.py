"""Quality rules as weak supervision: rules vote or abstain, and a label model weighs their votes."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import id_and_text, stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in ``words``, the first occurrence included."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted; their positions, sorted
        # back, each add the words up to the next one, five at most.
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _bind(ordered, lambda a: F.filter(a, lambda x, j: (
            ((j > 0) & (F.get(a, j - 1)["h"] == x["h"])) | F.coalesce(F.get(a, j + 1)["h"] == x["h"], F.lit(False)))))
        places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return _bind(places, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each whole text that the rules judge; one row per input row, no shuffle."""
    texts = id_and_text(docs, id_col, text_col)
    split = texts.select("doc_id", "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - without(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - without(r"\p{Lu}")).cast("long").alias("n_upper"),
        (F.length("text") - without(r"[.!?]")).cast("long").alias("n_stops"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes over the columns of ``text_statistics``: 1 good, -1 bad, 0 abstains.

    The absence of a defect says little, so most rules vote bad or abstain.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    part = lambda n, of: F.col(n) / of
    never = F.lit(False)
    return {
        "prose": _vote((F.col("n_words") >= 50) & part("n_stops", words).between(0.01, 0.3),
                       (F.col("n_words") >= 50) & (part("n_stops", words) > 0.6)),
        "word_length": _vote(part("word_chars", words).between(3, 12), ~part("word_chars", words).between(2, 20)),
        "symbols": _vote(never, part("n_symbols", words) > 0.1),
        "repeated_words": _vote(never, part("n_repeat_words", words) > 0.2),
        "repeated_lines": _vote(never, part("n_dup_lines", F.greatest("n_lines", F.lit(1))) > 0.5),
        "capitals": _vote(never, part("n_upper", chars) > 0.4),
    }


def fit_label_model(patterns: Mapping[tuple[int, ...], int], belief: float = 0.9,
                    rounds: int = 100) -> tuple[list[dict[int, float]], float]:
    """What each rule's good (1) and bad (-1) votes weigh, and the prior, as log odds of a good document.

    Expectation-maximisation: the votes' posterior tells how often each vote
    is right, and these accuracies give the next posterior.  ``patterns``
    counts documents by their votes, so the work depends on the number of
    rules, not of documents.  Rules that rarely vote on the same document say
    little about each other, so each accuracy is the mean of what the data
    show and of ``belief``, that of the rules' author.  A vote never counts
    against its own direction, and an abstention weighs nothing.
    """
    logit = lambda p: math.log(p / (1 - p))
    rules = range(len(next(iter(patterns), ())))
    total = sum(patterns.values())
    p_good = {votes: 0.1 if -1 in votes else 0.9 for votes in patterns}
    for _ in range(rounds):
        prior = logit((1 + sum(n * p_good[votes] for votes, n in patterns.items())) / (2 + total))
        weights = []
        for j in rules:
            weigh = {}
            for vote in (1, -1):
                cast = [(n, p_good[v] if vote > 0 else 1 - p_good[v]) for v, n in patterns.items() if v[j] == vote]
                votes = sum(n for n, _ in cast)
                right = (sum(n * p for n, p in cast) + belief * (votes + 1)) / (2 * votes + 1)
                weigh[vote] = vote * max(0.0, logit(right) - vote * prior)
            weights.append(weigh)
        p_good = {votes: 1 / (1 + math.exp(-prior - sum(weights[j][v] for j, v in enumerate(votes) if v))) for votes in patterns}
    return weights, prior


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Column] | None = None,
                  threshold: float = 0.5) -> DataFrame:
    """The statistics of each text with ``base_failed``, ``p_good`` and ``kept``.

    ``p_good`` is the posterior probability of a good document given all votes.
    ``base_failed`` marks texts under 10 words or with over 20% of their words
    in repeated windows; these are never kept.  Null and empty texts have no
    words and fail.  Each repeated row is judged alike; an empty table gives
    an empty result.
    """
    rules = rules or default_rules()
    stats = stored(text_statistics(docs, id_col, text_col).withColumns({f"vote_{k}": v for k, v in rules.items()}),
                   "quality-votes")
    names = [f"vote_{k}" for k in rules]
    patterns = {tuple(row[:-1]): row[-1] for row in stats.groupBy(*names).count().collect()}  # 3 ** rules at most
    weights, prior = fit_label_model(patterns) if patterns else ([{1: 0.0, -1: 0.0}] * len(names), 0.0)
    odds = sum((F.when(F.col(n) > 0, w[1]).when(F.col(n) < 0, w[-1]).otherwise(0.0) for n, w in zip(names, weights)),
               F.lit(prior))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (stats.withColumn("base_failed", failed).withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
            .drop("n_lines", "n_upper", "n_stops"))
