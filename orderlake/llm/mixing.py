"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

#: White space between words: space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``source, source_size, target`` for ``sizes`` (``source, source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the total size.  No target exceeds ``max_repeats`` times
    its source; what a full source leaves is shared again among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    table = stored(sizes.select("source", "source_size", weight.alias("weight"),
                                (F.col("source_size") * max_repeats).alias("most")), "mix-sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    budget, level = min(share, max_repeats) * total, 0.0
    while True:  # each turn fills at least one more source, or ends
        full = F.col("weight") * level >= F.col("most")
        filled, open_weight = table.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (budget - (filled or 0)) / open_weight <= level:
            break
        level = (budget - (filled or 0)) / open_weight
    return table.select("source", "source_size", F.least(F.col("weight") * level, F.col("most").cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken, finish_time``.

    Size is the number of words.  Each source's documents are shuffled by a
    seeded hash of their id, ``max_repeats`` passes long.  A copy's virtual
    finish time is its source's cumulative size up to it over the source's
    target; the mix takes copies by finish time until the total budget is
    spent, so every source is served in proportion to its target.
    ``finish_time`` is that of the document's first copy, the order to read in.

    Null sources are one source, served last in the order of weights.
    Documents without words are never taken (``copies`` 0).  Repeated rows are
    counted each; an empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = stored(docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                              F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(WORD)).cast("long").alias("size"))
                  .withColumn("place", key), "mix-sizes")
    count = rows.count()
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                                    max_repeats), "mix-targets")

    # Running totals in two levels: the hash deals every source evenly over
    # about sqrt(rows) buckets, so neither the buckets of one source nor the
    # documents of one bucket grow to more than the square root of the input.
    buckets = max(1, round(count ** 0.5))
    dealt = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 20), F.lit(buckets)))
    per_bucket = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = (per_bucket.withColumn("before", F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("bucket_size"))
        .join(targets, per_bucket["source"].eqNullSafe(targets["source"]))
        .select(per_bucket["source"], "bucket", "before", "source_size", "target"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("within", F.sum("size").over(in_bucket)).alias("d").join(
        stored(before, "mix-buckets").alias("b"),
        F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket")))
    first = stored(placed.select("doc_id", "size", "source_size", "target", "place",
                                 (F.col("before") + F.col("within")).alias("upto")), "mix-order")

    copies = (first.where("size > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .select(_finish(F.col("pass")).alias("finish"), "doc_id", "pass", "size"))
    cut = first_beyond(copies, ["finish", "doc_id", "pass"], "size", targets.agg(F.sum("target")).first()[0] or 0.0)

    def served(turn: int) -> Column:
        if cut is None:
            return F.lit(1)
        return F.when(F.struct(_finish(F.lit(turn)).alias("finish"), "doc_id", F.lit(turn).alias("pass")) < cut, 1).otherwise(0)

    return (first.withColumn("copies", F.when(F.col("size") > 0, sum((served(n) for n in range(max_repeats)), F.lit(0)))
                             .otherwise(0))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
                    F.when(F.col("size") > 0, _finish(F.lit(0))).alias("finish_time")))


def _finish(turn: Column) -> Column:
    """Virtual finish time of a document's copy in pass ``turn`` over its source."""
    return (turn * F.col("source_size") + F.col("upto")) / F.col("target")


def first_beyond(rows: DataFrame, order: list[str], size: str, budget: float) -> Column | None:
    """The ``order`` columns, as a struct, of the first row that the budget no longer covers; None if it covers all.

    The rows are sorted into ranges over all executors.  Only one total per
    range reaches the driver; the range in which the budget runs out is then
    summed up row by row.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "mix-ranges")
    for part, total in sorted(ranged.groupBy("range").agg(F.sum(size)).collect()):
        if total > budget:
            running = F.sum(size).over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
            row = (ranged.where(F.col("range") == part).withColumn("running", running)
                   .where(F.col("running") > budget).orderBy(*order).first())
            return F.struct(*[F.lit(row[c]).cast(ranged.schema[c].dataType).alias(c) for c in order])
        budget -= total
    return None
