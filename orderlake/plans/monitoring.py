"""Operational reports over a folder of raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import monitoring
from orderlake.sources.raw import read_table


def order_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per normalised status and month."""
    return monitoring.order_status_report(read_table(spark, tables_dir, "order_headers"))


def payments_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined payment messages per shape of their time text."""
    return monitoring.payments_quarantine_report(read_table(spark, tables_dir, "card_payments"))


def late_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages received over a day late, per card type and month."""
    return monitoring.late_payment_messages(read_table(spark, tables_dir, "card_payments"))


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each signup month's buyers who reorder within 90 days."""
    return monitoring.repeat_customer_rate(read_table(spark, tables_dir, "order_headers"),
                                           read_table(spark, tables_dir, "shoppers"))


ORDER_STATUS_REPORT_SQL = r"""
SELECT lower(regexp_replace(trim(status), '\s+', ' ', 'g')) AS status,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM order_headers GROUP BY 1, 2
"""

_PARSE = ("try_strptime(trim(payment_date), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', "
          "'%m/%d/%Y %H:%M', '%m/%d/%Y'])")

PAYMENTS_QUARANTINE_REPORT_SQL = f"""
WITH bad AS (
  SELECT DISTINCT ON (payment_id, received_at) payment_id, received_at, payment_date FROM card_payments
  WHERE payment_date IS NOT NULL AND trim(payment_date) <> '' AND {_PARSE} IS NULL)
SELECT regexp_replace(regexp_replace(trim(payment_date), '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS layout,
       count(*) AS messages, count(DISTINCT payment_id) AS payments,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM bad GROUP BY 1
"""

LATE_PAYMENT_MESSAGES_SQL = f"""
WITH timed AS (
  SELECT lower(trim(card_type)) AS card_type, CAST({_PARSE} AS TIMESTAMP) AS paid, received_at
  FROM (SELECT DISTINCT ON (payment_id, received_at) * FROM card_payments)
  WHERE {_PARSE} IS NOT NULL),
lags AS (
  SELECT card_type, CAST(date_trunc('month', paid) AS DATE) AS payment_month,
         (epoch_us(received_at) - epoch_us(paid)) / 1000000.0 AS lag FROM timed)
SELECT card_type, payment_month, count(*) AS messages, count(*) FILTER (WHERE lag > 86400) AS late_messages,
       count(*) FILTER (WHERE lag > 86400) / count(*) AS late_share, max(lag) / 86400.0 AS max_delay_days
FROM lags GROUP BY 1, 2
"""

REPEAT_CUSTOMER_RATE_SQL = """
WITH dated AS (SELECT customer_id, order_date FROM order_headers
               WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, min(order_date) AS first_order FROM dated GROUP BY customer_id),
buyers AS (
  SELECT f.customer_id, s.signup_date,
         EXISTS (SELECT 1 FROM dated d WHERE d.customer_id = f.customer_id AND d.order_date > f.first_order
                 AND d.order_date <= f.first_order + INTERVAL 90 DAY) AS is_repeat
  FROM first f JOIN shoppers s ON s.customer_id = f.customer_id)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(*) AS buyers,
       count(*) FILTER (WHERE is_repeat) AS repeat_buyers,
       count(*) FILTER (WHERE is_repeat) / count(*) AS repeat_rate
FROM buyers GROUP BY 1
"""
