"""Exact de-duplication by content hash, with a byte comparison inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import id_and_text, stored


def content_digest(text: Column) -> Column:
    """The 128-bit MD5 of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows group by ``digest``; the smallest (or ``keep="largest"``) id of a
    group stays.  Groups of two or more are compared byte by byte: when one
    digest holds different texts, its rows group by the text itself.

    Null and empty texts are equal.  Repeated rows of one id count as copies
    and all carry that id's ``kept``.  A group whose ids are all null keeps
    them all.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    texts = id_and_text(docs, id_col, text_col)
    hashed = stored(texts.select("doc_id", digest(F.col("text")).alias("digest"),
                                 F.sha2("text", 256).alias("text_sha256")), "dedup-digests")

    repeated = stored(hashed.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best("doc_id").alias("keep_id"))
                      .where("group_size > 1"), "dedup-groups")
    # Only texts of repeated digests are compared.  They are picked by id, which
    # is spread evenly, and folded to their least and greatest text before the
    # shuffle, so a digest with very many copies sends a few texts at most.
    copies = hashed.join(repeated.select("digest"), "digest", "left_semi").select("doc_id")
    collided = stored(
        texts.join(stored(copies, "dedup-copies"), "doc_id", "left_semi")
        .groupBy(digest(F.col("text")).alias("digest")).agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
        .where("least <> greatest").select("digest"), "dedup-collisions")

    if collided.isEmpty():
        groups, key = repeated, ["digest"]
    else:
        hashed = stored(
            texts.select("doc_id", "text", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256"))
            .join(collided.withColumn("collides", F.lit(True)), "digest", "left")
            .select("doc_id", "digest", "text_sha256", F.when(F.col("collides"), F.col("text")).otherwise("").alias("exact")),
            "dedup-exact")
        key = ["digest", "exact"]
        groups = stored(hashed.groupBy(*key).agg(F.count(F.lit(1)).alias("group_size"), best("doc_id").alias("keep_id"))
                        .where("group_size > 1"), "dedup-exact-groups")
    return (hashed.join(groups, key, "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
