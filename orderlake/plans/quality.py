"""Quality checks over a folder of raw shop tables.

The ``*_SQL`` constants state each check as plain SQL (DuckDB dialect) over
views named like the tables; they are generated from the same table specs
and serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators import quality
from orderlake.schemas import (FOREIGN_KEYS, INT32_MAX, INT32_MIN, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES,
                               REQUIRED_COLUMNS, text_limits)
from orderlake.sources.raw import read_table


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every required column of the raw tables."""
    return quality.not_null_violations(raw_tables(spark, tables_dir))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or shared key values in each table with a primary key."""
    return quality.primary_key_violations(raw_tables(spark, tables_dir))


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values with no parent row, over the six relationships."""
    return quality.foreign_key_orphans(raw_tables(spark, tables_dir))


def column_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values over a declared text width or outside 32-bit integers."""
    return quality.column_domain_violations(raw_tables(spark, tables_dir))


def table_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw table has nulls, repeated rows, negative quantities."""
    return quality.table_quality_flags(raw_tables(spark, tables_dir))


def duplicate_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated order lines that de-duplication removes."""
    return quality.duplicate_item_count(read_table(spark, tables_dir, "order_lines"))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared-constraint checks in one report."""
    return quality.data_quality_report(raw_tables(spark, tables_dir))


def assign_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids above the largest existing one for order rows without an id."""
    return quality.assign_order_ids(read_table(spark, tables_dir, "order_headers"))


# ---------------------------------------------------------------------------
# The same checks in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

def _bigint_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if isinstance(f.dataType, T.LongType)]


def _not_null_sql(check: bool) -> list[str]:
    out = []
    for table in RAW_TABLES:
        for col in REQUIRED_COLUMNS[table]:
            label = "'not_null', " if check else ""
            out.append(f"SELECT '{table}' AS table_name, {label}'{col}' AS column_name, "
                       f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {table}")
    return out


def _domain_sql(check: bool) -> list[str]:
    out = []
    for table in RAW_TABLES:
        for col, n in text_limits(table):
            mid = "'length', " if check else ""
            lim = "" if check else f"CAST({n} AS BIGINT) AS \"limit\", "
            out.append(f"SELECT '{table}' AS table_name, {mid}'{col}' AS column_name, {lim}"
                       f"count(*) FILTER (WHERE length({col}) > {n}) AS violations FROM {table}")
        for col in _bigint_columns(table):
            mid = "'int32', " if check else ""
            lim = "" if check else f"CAST({INT32_MAX} AS BIGINT) AS \"limit\", "
            out.append(f"SELECT '{table}' AS table_name, {mid}'{col}' AS column_name, {lim}"
                       f"count(*) FILTER (WHERE {col} < {INT32_MIN} OR {col} > {INT32_MAX}) AS violations "
                       f"FROM {table}")
    return out


def _orphan_sql(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT c.{ccol} AS child_value, count(*) AS row_count FROM {child} c "
            f"WHERE c.{ccol} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}) GROUP BY c.{ccol}")


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(_not_null_sql(False))

COLUMN_DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(_domain_sql(False))

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in PRIMARY_KEYS.items())

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS relationship, child_value, row_count FROM ({_orphan_sql(c, cc, p, pc)})"
    for c, cc, p, pc in FOREIGN_KEYS)

TABLE_QUALITY_FLAGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    f"coalesce(bool_or({' OR '.join(f'{c} IS NULL' for c in RAW_SCHEMAS[t].fieldNames())}), false) AS has_null, "
    f"(SELECT count(*) > 0 FROM (SELECT count(*) FROM {t} GROUP BY {', '.join(RAW_SCHEMAS[t].fieldNames())} "
    f"HAVING count(*) > 1)) AS has_repeated_row, "
    + ("coalesce(bool_or(quantity < 0), false)" if t == "order_lines" else "CAST(NULL AS BOOLEAN)")
    + f" AS has_negative_quantity FROM {t}"
    for t in RAW_TABLES)

DUPLICATE_ITEM_COUNT_SQL = """
SELECT coalesce(sum(n), 0) AS rows_without_nulls, count(*) AS distinct_lines,
       coalesce(sum(n), 0) - count(*) AS removed
FROM (SELECT order_id, product_id, quantity, count(*) AS n FROM order_lines
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      GROUP BY order_id, product_id, quantity)
"""

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    _not_null_sql(True) + _domain_sql(True)
    + [f"SELECT '{t}' AS table_name, 'primary_key', '{k}', coalesce(sum(n), 0) AS violations FROM "
       f"(SELECT {k}, count(*) AS n FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL)"
       for t, k in PRIMARY_KEYS.items()]
    + [f"SELECT '{c}' AS table_name, 'foreign_key', '{cc}', coalesce(sum(row_count), 0) AS violations "
       f"FROM ({_orphan_sql(c, cc, p, pc)})"
       for c, cc, p, pc in FOREIGN_KEYS])
