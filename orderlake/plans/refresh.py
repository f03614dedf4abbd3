"""The nightly refresh: every load job, in order, through one entry point.

Usage from the command line::

    python -m orderlake.plans.refresh <raw tables folder> <output folder>
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import items, loads, payments, summary
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore

log = logging.getLogger(__name__)

JOBS = (
    "shoppers_load",
    "catalog_products_load",
    "order_headers_load",
    "product_reviews_load",
    "order_items_validation_strict",
    "payments_masking",
    "customer_order_summary_load",
)


class RefreshFailed(RuntimeError):
    """A job failed; the later jobs did not run."""

    def __init__(self, job: str, error: BaseException, done: list[tuple[str, int]]):
        super().__init__(f"nightly refresh stopped at {job}: {error}")
        self.job = job
        self.error = error
        self.done = done


def run_nightly_refresh(spark: SparkSession, tables_dir: str, output_dir: str) -> list[tuple[str, int]]:
    """Run the seven load jobs from ``tables_dir`` into ``output_dir``.

    Every target table is replaced as a whole (each write commits
    atomically), so running twice leaves the tables as after one run.  A
    failing job stops the later ones and raises :class:`RefreshFailed`.
    Returns (job, rows written) in run order.
    """
    store = TableStore(spark, output_dir)

    def raw(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    steps: dict[str, Callable[[], int]] = {
        "shoppers_load": lambda: loads.run_shoppers_load(raw("shoppers"), store),
        "catalog_products_load": lambda: loads.run_products_load(raw("catalog_products"), store),
        "order_headers_load": lambda: loads.run_orders_load(raw("order_headers"), raw("shoppers"), store),
        "product_reviews_load": lambda: loads.run_reviews_load(raw("product_reviews"), raw("order_headers"),
                                                               raw("catalog_products"), store),
        "order_items_validation_strict": lambda: items.run_item_validation(
            raw("order_lines"), raw("order_headers"), store, strict=True, mode="overwrite").loaded_rows,
        "payments_masking": lambda: payments.run_payments_masking(raw("card_payments"), store, mode="overwrite"),
        "customer_order_summary_load": lambda: summary.run_summary_load(raw("order_headers"), store),
    }
    done: list[tuple[str, int]] = []
    for job in JOBS:
        try:
            written = steps[job]()
        except Exception as error:
            log.error("nightly refresh: %s failed: %s", job, error)
            raise RefreshFailed(job, error, done) from error
        log.info("nightly refresh: %s wrote %d rows", job, written)
        done.append((job, written))
    return done


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh into a fresh folder and report rows written per job."""
    done = run_nightly_refresh(spark, tables_dir, new_work_dir(spark, "nightly"))
    return spark.createDataFrame(done, "job string, rows_written bigint")


def _count_sql() -> str:
    from orderlake.plans.items import ORDER_ITEMS_VALIDATION_STRICT_SQL
    from orderlake.plans.loads import (CATALOG_PRODUCTS_LOAD_SQL, ORDER_HEADERS_LOAD_SQL, PRODUCT_REVIEWS_LOAD_SQL,
                                       SHOPPERS_LOAD_SQL)
    from orderlake.plans.payments import PAYMENTS_MASKING_SQL
    from orderlake.plans.summary import CUSTOMER_ORDER_SUMMARY_SQL
    parts = {
        "shoppers_load": SHOPPERS_LOAD_SQL,
        "catalog_products_load": CATALOG_PRODUCTS_LOAD_SQL,
        "order_headers_load": ORDER_HEADERS_LOAD_SQL,
        "product_reviews_load": PRODUCT_REVIEWS_LOAD_SQL,
        "order_items_validation_strict": ORDER_ITEMS_VALIDATION_STRICT_SQL,
        "payments_masking": PAYMENTS_MASKING_SQL,
        "customer_order_summary_load": CUSTOMER_ORDER_SUMMARY_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{job}' AS job, count(*) AS rows_written FROM ({sql})"
                                 for job, sql in parts.items())


# Rows each job of the refresh writes: the row count of each job's output.
NIGHTLY_REFRESH_SQL = _count_sql()


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m orderlake.plans.refresh <raw tables folder> <output folder>", file=sys.stderr)
        return 2
    from orderlake.session import build_session
    spark = build_session("orderlake-nightly-refresh")
    for job, written in run_nightly_refresh(spark, argv[0], argv[1]):
        print(f"{job}\t{written}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
