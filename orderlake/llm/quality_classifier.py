"""Document quality from a text classifier and the standing of the document's site, by empirical Bayes.

A classifier gives each document's own evidence.  Sites differ too: a host,
or one path on it, that mostly holds poor pages makes a doubtful page more
likely poor.  Host and path rates are shrunk towards the level above them, so
that a site with few documents says little.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.session import new_work_dir

SHAPE = ["symbols", "capitals", "stops", "distinct", "short"]


def with_shape(texts: DataFrame) -> DataFrame:
    """``text`` with shares that tell prose from lists, shouting, symbol noise and repetition."""
    length = F.greatest(F.length("text"), F.lit(1))
    part = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))) / length
    words = F.split("text", r"\s+")
    return texts.withColumns({
        "symbols": F.least(F.lit(1.0), 10 * part(r"[^\p{L}\p{N}\s.,;:'\"()-]")), "capitals": part(r"\p{Lu}"),
        "stops": F.least(F.lit(1.0), 20 * part(r"[.!?]")),
        "distinct": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)) / F.sqrt(F.least(F.size(words), F.lit(100))),
        "short": 1 / F.sqrt(length)})


def fit_text_classifier(labelled: DataFrame, max_words: int = 30_000, min_documents: int = 10) -> PipelineModel:
    """A logistic regression on telling words and on the text's shape; ``labelled`` has ``text, good``.

    Only words that a chi-squared test finds more often in good or in poor
    texts take part; the many others would teach it the labelled texts by heart.
    """
    telling = UnivariateFeatureSelector(featuresCol="known", outputCol="telling", labelCol="good", selectionMode="fwe")
    telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(0.01)
    stages = [RegexTokenizer(inputCol="text", outputCol="terms", pattern=r"[^\p{L}]+", toLowercase=True),
              CountVectorizer(inputCol="terms", outputCol="known", vocabSize=max_words, minDF=min_documents, binary=True),
              telling,
              VectorAssembler(inputCols=[*SHAPE, "telling"], outputCol="features"),
              LogisticRegression(labelCol="good", regParam=1e-4, maxIter=30)]
    fitted = Pipeline(stages=stages).fit(with_shape(labelled))
    # A fitted model also holds its training summary and so the whole session; the stored one can be sent to the executors.
    path = new_work_dir(labelled.sparkSession, "quality-model")
    fitted.save(path)
    return PipelineModel.load(path)


def log_odds(p: Column) -> Column:
    return F.log(p) - F.log(1 - p)


def prior_strength(sites: DataFrame) -> float:
    """How many documents a prior counts for, from how much the sites' rates differ beyond chance.

    ``sites`` has ``n`` documents of summed score ``good`` and the expected
    rate ``mean`` per site.  Method of moments; one row reaches the driver.
    """
    chance = F.col("mean") * (1 - F.col("mean"))
    row = sites.agg(F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("squares"), F.count(F.lit(1)).alias("sites"),
                    F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("mean")) ** 2).alias("spread"),
                    F.avg(chance).alias("chance")).first()
    room = (row["n"] or 0) - (row["squares"] or 0) / (row["n"] or 1)
    if room <= 0:  # a single site tells nothing about differences
        return 1000.0
    between = max(1e-9, (row["spread"] - (row["sites"] - 1) * row["chance"]) / room)
    return min(1000.0, max(1.0, row["chance"] / between - 1))


def site_rates(scored: DataFrame) -> DataFrame:
    """``host, path, n, good, mean, strength``: each path's documents and the prior that its host gives it.

    A host's rate is its mean score shrunk towards the mean of all documents;
    a path's prior is its host's rate.
    """
    paths = stored(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p_text").alias("good")),
                   "quality-paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                   .withColumn("mean", F.lit(total)), "quality-hosts")
    strength = prior_strength(hosts)
    rates = hosts.select(F.col("host").alias("site"),
                         ((F.col("good") + strength * total) / (F.col("n") + strength)).alias("mean"))
    nested = stored(paths.join(rates, F.col("host").eqNullSafe(F.col("site"))).drop("site"), "quality-sites")
    return nested.withColumn("strength", F.lit(prior_strength(nested)))


def classify_quality(docs: DataFrame, labels: DataFrame, host: Column | str, path: Column | str, max_labels: int = 20_000,
                     threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, p_text, site_rate, p_good, kept`` of each document.

    ``labels`` (``doc_id, good``) are documents judged good (true) or poor.  The
    text classifier learns from at most ``max_labels`` of them, those whose id
    hashes lowest; everything else covers all documents.  ``p_good`` combines
    its evidence with the rate of good documents among the others of the same
    path.

    Null texts are empty; null hosts or paths are sites of their own; labels
    without a value are ignored.  Without both good and poor labels there is no
    evidence: ``p_text`` is 0.5 and all documents stay.  Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       (docs[host] if isinstance(host, str) else host).alias("host"),
                       (docs[path] if isinstance(path, str) else path).alias("path"))
    sample = stored(labels.select("doc_id", F.col("good").cast("double").alias("good")).where("good is not null")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels), "quality-labels")
    labelled = rows.join(F.broadcast(sample), "doc_id").select("text", "good")  # max_labels short rows
    seen = {row["good"]: row["count"] for row in labelled.groupBy("good").count().collect()}
    if len(seen) < 2:
        base, scores = 0.0, rows.select("doc_id", "host", "path", F.lit(0.5).alias("p_text"))
    else:
        base = math.log(seen[1.0] / seen[0.0])
        scores = fit_text_classifier(labelled).transform(with_shape(rows)).select(
            "doc_id", "host", "path", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array("probability")[1]))
            .alias("p_text"))
    scored = stored(scores, "quality-scores")
    sites = stored(site_rates(scored), "quality-rates").withColumnsRenamed({"host": "site", "path": "part"})
    others = ((F.col("good") - F.col("p_text") + F.col("strength") * F.col("mean")) / (F.col("n") - 1 + F.col("strength")))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
            .withColumn("site_rate", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), others)))
            .withColumn("p_good", 1 / (1 + F.exp(F.lit(base) - log_odds(F.col("p_text")) - log_odds(F.col("site_rate")))))
            .select("doc_id", "p_text", "site_rate", "p_good", (F.col("p_good") >= threshold).alias("kept")))
