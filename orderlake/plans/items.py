"""Order-item validation jobs: validate, set rejects aside, load, audit.

``run_item_validation`` is the load job; the other functions run it over a
folder of raw tables into a fresh folder below the session's checkpoint root
and return what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators.validation import LINE, validate_items
from orderlake.schemas import ORDER_LINES
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore

log = logging.getLogger(__name__)

VALIDATED_TABLE = "validated_order_items"
REJECTS_TABLE = "order_items_rejects"
AUDIT_TABLE = "order_items_load_audit"
REJECTS = T.StructType([*ORDER_LINES.fields, T.StructField("reject_reason", T.StringType())])


@dataclass
class ItemLoad:
    loaded_rows: int
    duplicates_removed: int
    counts: dict[str, int]


def run_item_validation(lines: DataFrame, orders: DataFrame, store: TableStore, strict: bool = True,
                        load_id: str | None = None, mode: str = "append") -> ItemLoad:
    """Validate ``lines`` against ``orders`` and write the results to ``store``.

    * rejects, partitioned by reason, replace those of any earlier run;
    * the loaded lines are appended (``mode="append"``) to the validated
      table under ``load_id``, so a rerun replaces the rows of the same load;
      ``mode="overwrite"`` replaces the table instead;
    * the stage counts go to the audit table with the run's start time.

    The distinct classified lines feed all three outputs, so they are
    persisted once; the raw lines are read again only for the rows with
    nulls and for the input count.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = validate_items(lines, orders, strict=strict, persist=True)
    try:
        store.write(REJECTS_TABLE, run.rejects(), mode="overwrite", partition_by=["reject_reason"])
        written = store.write(VALIDATED_TABLE, run.loaded(), mode=mode, load_id=load_id)
        rows = [(stage, written if stage == "loaded" else n) for stage, n in run.stage_count_rows()]
    finally:
        run.unpersist()
    counts = dict(rows)
    log.info("order items: %d duplicate lines removed", counts["duplicate"])
    spark = lines.sparkSession
    audit = spark.createDataFrame(
        [(started, "strict" if strict else "gated", stage, n) for stage, n in rows],
        "started_at timestamp_ntz, mode string, stage string, row_count bigint")
    store.write(AUDIT_TABLE, audit, mode="append", load_id=f"{load_id or 'load'} {started:%Y-%m-%d %H.%M.%S.%f}")
    return ItemLoad(counts["loaded"], counts["duplicate"], counts)


def _run(spark: SparkSession, tables_dir: str, strict: bool) -> TableStore:
    store = TableStore(spark, new_work_dir(spark, "items"))
    run_item_validation(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "order_headers"),
                        store, strict=strict, load_id="order_items")
    return store


def order_items_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate in gated mode (positivity only checked when some quantity is negative) and load."""
    return _run(spark, tables_dir, strict=False).read(VALIDATED_TABLE, ORDER_LINES)


def order_items_validation_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate with the positivity check always applied, and load."""
    return _run(spark, tables_dir, strict=True).read(VALIDATED_TABLE, ORDER_LINES)


def order_items_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line strict validation does not load, with its first reason."""
    return (_run(spark, tables_dir, strict=True).read(REJECTS_TABLE, REJECTS)
            .select(*LINE, "reject_reason"))


def order_items_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of one strict validation run."""
    return _run(spark, tables_dir, strict=True).read(AUDIT_TABLE).select("stage", "row_count")


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_DISTINCT = """
WITH complete AS (
  SELECT order_id, product_id, quantity FROM order_lines
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL),
d AS (SELECT DISTINCT order_id, product_id, quantity FROM complete),
known AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL)
"""

ORDER_ITEMS_VALIDATION_SQL = _DISTINCT + """
SELECT order_id, product_id, quantity FROM d
WHERE (NOT EXISTS (SELECT 1 FROM d WHERE quantity < 0) OR (order_id > 0 AND product_id > 0 AND quantity > 0))
  AND order_id IN (SELECT order_id FROM known)
"""

ORDER_ITEMS_VALIDATION_STRICT_SQL = _DISTINCT + """
SELECT order_id, product_id, quantity FROM d
WHERE order_id > 0 AND product_id > 0 AND quantity > 0 AND order_id IN (SELECT order_id FROM known)
"""

_REJECTS = _DISTINCT + """,
rejects AS (
  SELECT order_id, product_id, quantity, 'null_value' AS reject_reason FROM order_lines
  WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL
  UNION ALL
  SELECT order_id, product_id, quantity, 'duplicate' FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id, quantity) AS rn FROM complete) WHERE rn > 1
  UNION ALL
  SELECT order_id, product_id, quantity, 'invalid' FROM d
  WHERE NOT (order_id > 0 AND product_id > 0 AND quantity > 0)
  UNION ALL
  SELECT order_id, product_id, quantity, 'unknown_order' FROM d
  WHERE order_id > 0 AND product_id > 0 AND quantity > 0 AND order_id NOT IN (SELECT order_id FROM known))
"""

ORDER_ITEMS_REJECTS_SQL = _REJECTS + "SELECT * FROM rejects"

ORDER_ITEMS_LOAD_AUDIT_SQL = _REJECTS + """
SELECT s.stage, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (VALUES ('input'), ('null_value'), ('duplicate'), ('invalid'), ('unknown_order'), ('loaded')) s(stage)
LEFT JOIN (
  SELECT reject_reason AS stage, count(*) AS n FROM rejects GROUP BY 1
  UNION ALL SELECT 'input', count(*) FROM order_lines
  UNION ALL SELECT 'loaded', count(*) FROM d
    WHERE order_id > 0 AND product_id > 0 AND quantity > 0 AND order_id IN (SELECT order_id FROM known)
) c ON s.stage = c.stage
"""
