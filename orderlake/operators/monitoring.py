"""Operational reports over the raw feeds: order statuses and payment quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_payment_date, payment_date_unparseable


def normalized_status(status: Column) -> Column:
    """Status trimmed, inner runs of white space made one space, lower case."""
    return F.lower(F.regexp_replace(F.trim(status), r"\s+", " "))


def order_status_report(orders: DataFrame) -> DataFrame:
    """Orders (non-null ids) and revenue per normalised status and month.

    Raw statuses arrive padded, capitalised or in upper case; normalising
    them folds the variants of one status together.  Rows without a date
    form their own month (null).
    """
    return (orders.groupBy(normalized_status(F.col("status")).alias("status"),
                           F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count("order_id").alias("orders"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))


def layout_signature(text: Column) -> Column:
    """The shape of a text: each digit as 9, each run of letters as 'a'."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]+", "a")


def payments_quarantine_report(payments: DataFrame) -> DataFrame:
    """Quarantined payment messages per shape of their unparseable time text.

    Identical repeated messages count once.  Shows how many messages and
    payments each shape holds and when the feed first and last sent one, to
    find the producer that writes them.
    """
    bad = (payments.where(payment_date_unparseable(F.col("payment_date")))
           .dropDuplicates(["payment_id", "received_at"]))
    return (bad.groupBy(layout_signature(F.trim(F.col("payment_date"))).alias("layout"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("payment_id").alias("payments"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))


# A message is late when it arrives more than this long after its payment time.
LATE_AFTER_SECONDS = 24 * 60 * 60


def _utc_instant(wall_clock: Column) -> Column:
    """A zone-less payment time read as UTC, as an instant (session-zone free)."""
    return F.make_timestamp(F.year(wall_clock), F.month(wall_clock), F.dayofmonth(wall_clock),
                            F.hour(wall_clock), F.minute(wall_clock), F.second(wall_clock), F.lit("UTC"))


def late_payment_messages(payments: DataFrame) -> DataFrame:
    """Messages received more than a day after their payment time, per card
    type (trimmed, lower case) and month of the payment.

    Identical repeated messages count once; messages without a parseable
    payment time are left out.  Payment times carry no zone and are read as
    UTC.
    """
    timed = (payments.dropDuplicates(["payment_id", "received_at"])
             .select(F.lower(F.trim(F.col("card_type"))).alias("card_type"),
                     parse_payment_date(F.col("payment_date")).alias("paid"), "received_at")
             .where(F.col("paid").isNotNull()))
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(_utc_instant(F.col("paid")))) / 1_000_000
    return (timed.select("card_type", F.trunc(F.to_date("paid"), "month").alias("payment_month"), lag.alias("lag"))
            .groupBy("card_type", "payment_month")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_messages"),
                 F.max("lag").alias("_max_lag"))
            .select("card_type", "payment_month", "messages", "late_messages",
                    (F.col("late_messages") / F.col("messages")).alias("late_share"),
                    (F.col("_max_lag") / 86400.0).alias("max_delay_days")))


# A buyer is a repeat customer if another order follows the first within this many days.
REPEAT_WINDOW_DAYS = 90


def repeat_customer_rate(orders: DataFrame, shoppers: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Share of each signup month's buyers who order again within ``days``
    days after their first order.

    Orders count with a non-null id, customer and date; an order on a later
    day inside the window makes a repeat (orders on the first day do not).
    Orders are reduced to distinct days per customer first, so a customer with
    a large share of the orders has no more rows than the calendar has days.
    """
    dated = (orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                          & F.col("order_date").isNotNull())
             .select("customer_id", "order_date").distinct())
    first = dated.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    repeats = (dated.join(first, "customer_id")
               .where((F.col("order_date") > F.col("first_order"))
                      & (F.col("order_date") <= F.date_add(F.col("first_order"), days)))
               .select("customer_id").distinct().withColumn("repeat", F.lit(True)))
    buyers = (first.join(shoppers.select("customer_id", "signup_date"), "customer_id")
              .join(repeats, "customer_id", "left"))
    return (buyers.groupBy(F.trunc("signup_date", "month").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count("repeat").alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))
