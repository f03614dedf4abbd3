"""Checks of the guarantees the target schema declares.

Parquet tables accept whatever they are given, so the NOT NULL, key,
foreign-key and width rules that a relational target would enforce become
table-wide Spark jobs here.  Each table is scanned once per kind of check:
all per-row rules of a table are counted in one aggregation, keys are
checked with one partially aggregated ``groupBy``, and foreign keys are checked
by aggregating the child's values first and anti-joining the parent's keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orderlake.schemas import (FOREIGN_KEYS, INT32_MAX, INT32_MIN, PRIMARY_KEYS, RAW_TABLES, REQUIRED_COLUMNS,
                               text_limits)

Tables = Mapping[str, DataFrame]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _any_null(df: DataFrame) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in df.columns]) if len(df.columns) > 1 else F.col(df.columns[0]).isNull()


def _rule_counts(df: DataFrame, table: str, rules: list[tuple[str, str, int | None, Column]]) -> DataFrame:
    """Count the rows matching each rule's predicate in one pass over ``df``.

    Returns (table_name, check_name, column_name, limit, violations).
    """
    aggs = [F.count_if(pred).alias(f"r{i}") for i, (_, _, _, pred) in enumerate(rules)]
    parts = ", ".join(
        f"'{check}', '{column}', CAST({'NULL' if limit is None else limit} AS BIGINT), r{i}"
        for i, (check, column, limit, _) in enumerate(rules)
    )
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(rules)}, {parts}) AS (check_name, column_name, limit, violations)")
            .select(F.lit(table).alias("table_name"), "check_name", "column_name", "limit",
                    F.col("violations").cast("bigint").alias("violations")))


def _row_rules(df: DataFrame, table: str, checks: tuple[str, ...]) -> list[tuple[str, str, int | None, Column]]:
    rules: list[tuple[str, str, int | None, Column]] = []
    if "not_null" in checks:
        rules += [("not_null", c, None, F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, [])]
    if "length" in checks:
        rules += [("length", c, n, F.length(F.col(c)) > n) for c, n in text_limits(table)]
    if "int32" in checks:
        rules += [("int32", f.name, INT32_MAX, (F.col(f.name) < INT32_MIN) | (F.col(f.name) > INT32_MAX))
                  for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
    return rules


def _per_row_checks(tables: Tables, checks: tuple[str, ...]) -> DataFrame:
    frames = []
    for table in RAW_TABLES:
        rules = _row_rules(tables[table], table, checks)
        if rules:
            frames.append(_rule_counts(tables[table], table, rules))
    return _union_all(frames)


def not_null_violations(tables: Tables) -> DataFrame:
    """Null count of every required column, zero counts included."""
    return _per_row_checks(tables, ("not_null",)).select("table_name", "column_name", "violations")


def column_domain_violations(tables: Tables) -> DataFrame:
    """Values longer than a declared text width, or outside the 32-bit range
    for every bigint column; one row per rule, zero counts included."""
    return _per_row_checks(tables, ("length", "int32")).select("table_name", "column_name", "limit", "violations")


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def primary_key_violations(tables: Tables) -> DataFrame:
    """Key values that are null or carried by two or more rows."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = _key_counts(tables[table], key)
        frames.append(counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
                      .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                              "row_count"))
    return _union_all(frames)


def _orphans(tables: Tables, child: str, ccol: str, parent: str, pcol: str) -> DataFrame:
    values = (tables[child].where(F.col(ccol).isNotNull())
              .groupBy(F.col(ccol).alias("child_value")).agg(F.count(F.lit(1)).alias("row_count")))
    keys = tables[parent].select(F.col(pcol).alias("child_value")).where(F.col("child_value").isNotNull())
    return values.join(keys, "child_value", "left_anti")


def foreign_key_orphans(tables: Tables) -> DataFrame:
    """Child values that match no parent key, over the six relationships."""
    frames = [
        _orphans(tables, child, ccol, parent, pcol)
        .select(F.lit(f"{child}.{ccol}").alias("relationship"),
                F.col("child_value").cast("bigint").alias("child_value"), "row_count")
        for child, ccol, parent, pcol in FOREIGN_KEYS
    ]
    return _union_all(frames)


def _digest(df: DataFrame) -> tuple[Column, Column]:
    """128 bits of hash of a whole row.  Hashing skips nulls, so where they stand is hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(nulls, *df.columns).alias("_h1"), F.xxhash64(*df.columns[::-1], nulls).alias("_h2")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row of ``df`` that occurs twice or more, once (nulls are equal).

    Only digests are shuffled for most rows; whole rows are compared where a digest repeats.
    """
    digests = df.select(*_digest(df)).groupBy("_h1", "_h2").count().where(F.col("count") > 1).drop("count")
    suspects = df.select("*", *_digest(df)).join(digests, ["_h1", "_h2"], "left_semi")
    return suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def table_quality_flags(tables: Tables) -> DataFrame:
    """Per table: any null, any exactly repeated row, any negative quantity."""
    frames = []
    for table in RAW_TABLES:
        df = tables[table]
        negative = F.coalesce(F.max(F.col("quantity") < 0), F.lit(False)) if table == "order_lines" else F.lit(None).cast("boolean")
        frames.append(df.agg(F.coalesce(F.max(_any_null(df)), F.lit(False)).alias("has_null"), F.lit(False).alias("has_repeated_row"),
                             negative.alias("has_negative_quantity")).withColumn("table_name", F.lit(table)))
        frames.append(repeated_rows(df).agg((F.count(F.lit(1)) > 0).alias("has_repeated_row"))
                      .select(F.lit(False).alias("has_null"), "has_repeated_row", F.lit(None).cast("boolean").alias("has_negative_quantity"),
                              F.lit(table).alias("table_name")))
    return _union_all(frames).groupBy("table_name").agg(*[F.max(c).alias(c) for c in ("has_null", "has_repeated_row", "has_negative_quantity")])


def duplicate_item_count(lines: DataFrame) -> DataFrame:
    """Null-free order lines, their distinct lines, and the difference."""
    complete = lines.where(~_any_null(lines))
    groups = complete.groupBy("order_id", "product_id", "quantity").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_without_nulls"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
    ).select("rows_without_nulls", "distinct_lines",
             (F.col("rows_without_nulls") - F.col("distinct_lines")).alias("removed"))


def data_quality_report(tables: Tables) -> DataFrame:
    """Every declared-constraint check in one table, zero counts included."""
    per_row = _per_row_checks(tables, ("not_null", "length", "int32")).select(
        "table_name", "check_name", "column_name", "violations")
    keys = []
    for table, key in PRIMARY_KEYS.items():
        counts = _key_counts(tables[table], key)
        bad = F.col(key).isNull() | (F.col("row_count") > 1)
        keys.append(counts.agg(F.coalesce(F.sum(F.when(bad, F.col("row_count")).otherwise(0)), F.lit(0))
                               .cast("bigint").alias("violations"))
                    .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"),
                            F.lit(key).alias("column_name"), "violations"))
    refs = [
        _orphans(tables, child, ccol, parent, pcol)
        .agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                F.lit(ccol).alias("column_name"), "violations")
        for child, ccol, parent, pcol in FOREIGN_KEYS
    ]
    return _union_all([per_row, *keys, *refs])


def assign_order_ids(orders: DataFrame) -> DataFrame:
    """Give every order row without an id a new one, m+1 to m+k, where m is
    the largest existing id and k the number of rows without one.

    Numbering is distributed: each row gets its position inside its input
    partition, the small per-partition counts are turned into running
    offsets, and the offsets (one row per partition) are joined back.  The
    input is a deterministic scan, so a recomputed partition gets the same
    numbers.
    """
    top = orders.agg(F.max("order_id")).first()[0]
    base = 0 if top is None else int(top)
    rid = F.monotonically_increasing_id()
    tagged = (orders.where(F.col("order_id").isNull()).drop("order_id")
              .withColumn("_rid", rid)
              .withColumn("_part", F.shiftright(F.col("_rid"), 33))
              .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))))
    # One row per input partition: small by construction, so it is broadcast.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.lit(base) + F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias("order_id"),
        "customer_id", "order_date", "total_amount", "status")
