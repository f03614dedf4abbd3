"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (exact_dedup, lexical_search, maxent_lm, mixing, quality_classifier, quality_rules, simhash_dedup,
                           subword_sampling, substring_dedup, suffix_dedup, token_counts, web_archives)
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, good`` from the table of labels: of good quality and not toxic."""
    toxic = F.coalesce("toxic", F.lit(0)) == 1
    return read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & ~toxic).alias("good"))


def quality_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good, from its text, its source and its language within the source."""
    return quality_classifier.classify_quality(read_table(spark, tables_dir, "documents"), judged_documents(spark, tables_dir),
                                               "source", "lang")


def sampled_subwords(spark: SparkSession, tables_dir: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """SentencePiece ids of every document under merge-dropout, and whether they decode to the same text."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = docs.select("doc_id", subword_sampling.sampled_encoder(model, dropout, seed, check=True)("text", "doc_id").alias("encoded"))
    return encoded.select("doc_id", F.size("encoded.token_ids").alias("n_tokens"), "encoded.lossless", "encoded.token_ids")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from every document, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), (5, 2, 1), 1.5, 2)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: SimHash over 4-word shingles, linked at 4 differing bits or fewer."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), 4, 4)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, the newest (largest id) of each group staying."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules' label model."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))


def maxent_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one document in seven."""
    docs = read_table(spark, tables_dir, "documents")
    return maxent_lm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier document has."""
    return suffix_dedup.repeated_bytes(read_table(spark, tables_dir, "documents"), 50).drop("kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 13 words that an earlier document has."""
    return substring_dedup.repeated_passages(read_table(spark, tables_dir, "documents"), 13).drop("kept_text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every page stands in web archives that store equal pages once, as read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    records = pages.select("page_id", F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("url").alias("target_uri"),
                           F.col("html").alias("payload"))
    folder = new_work_dir(spark, "archives")
    web_archives.write_archives(web_archives.resolve_revisits(records, first_by="page_id"), folder)
    number = lambda uri: F.replace(uri, F.lit("urn:page:"), F.lit("")).cast("long")
    return web_archives.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
