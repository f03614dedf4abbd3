"""From raw documents to token ids: reject poor ones, drop copies, mix the sources, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps.  ``run`` writes every stage's result to shared storage and reads it
back for the next, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.exact_dedup import exact_duplicates
from orderlake.llm.mixing import mix_sources
from orderlake.llm.quality_classifier import classify_quality
from orderlake.llm.queries import judged_documents, tokenizer_path
from orderlake.llm.simhash_dedup import near_duplicates
from orderlake.llm.subword_sampling import sampled_encoder
from orderlake.llm.tables import stored
from orderlake.sources.raw import read_table


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``chosen``, rows without an id among them.

    The ids grow with the documents, so they are merged in, never broadcast.
    """
    ids = stored(chosen.select(F.col("doc_id").alias("chosen_id")).distinct(), "chosen").hint("merge")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return only(docs, classify_quality(docs, judged_documents(spark, tables_dir), "source", "lang").where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; rows repeated under one id count once."""
    return only(docs, exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return only(docs, near_duplicates(docs, 4, 4).where("doc_id <=> component_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as a mix of 1.5 times the words takes it: not at all, once or twice.

    Sources weigh 5, 2 and 1 in turn.  Documents are known by their id and
    text together, since ids may be missing or shared.
    """
    keyed = docs.withColumn("mix_key", F.md5(F.to_json(F.struct("doc_id", "text"))))
    taken = (mix_sources(keyed, (5, 2, 1), share=1.5, max_repeats=2, id_col="mix_key").where("copies > 0")
             .groupBy(F.col("doc_id").alias("taken_key")).agg(F.max("copies").alias("mix_copies")))
    taken = stored(taken, "taken").hint("merge")
    return (keyed.join(taken, keyed["mix_key"] == taken["taken_key"])
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids under merge-dropout, each copy of a document cut in its own way."""
    encoder = sampled_encoder(tokenizer_path("piece_bpe_32k.model"), dropout=0.1, seed=1)
    copy = F.row_number().over(Window.partitionBy("doc_id", F.md5("text")).orderBy("doc_id"))
    return (docs.withColumn("copy_number", copy).withColumn("token_ids", encoder("text", "doc_id", "copy_number"))
            .drop("copy_number").withColumn("n_tokens", F.size("token_ids")))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
