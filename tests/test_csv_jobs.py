"""Load jobs from raw CSV files: missing tokens, whole-number casts, ragged lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.casts import to_whole_number
from orderlake.plans import csv_jobs, items, payments
from orderlake.session import new_work_dir
from orderlake.sources import csv
from orderlake.sources.store import TableStore


def test_whole_numbers(spark):
    df = spark.createDataFrame([(s,) for s in ["2", "2.0", " 3 ", "2.5", "NA", "n/a", "", None, "x", "-4.0"]], "s string")
    got = [tuple(r) for r in df.select(to_whole_number(F.col("s")).alias("a"),
                                       to_whole_number(F.col("s"), truncate=True).alias("b")).collect()]
    assert got == [(2, 2), (2, 2), (3, 3), (None, 2), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (-4, -4)]


def test_item_file_cases(spark, tmp_path):
    items_csv = tmp_path / "items.csv"
    # Made-up lines: a blank line, an empty field, NA, a float id, a long line and a fractional quantity.
    items_csv.write_text("order_id,product_id,quantity\n\n1,,1\nNA,1,1\n2.0,1,1\n1,1,1,1\n1,2,1.5\n1,3,2\n")
    orders_csv = tmp_path / "orders.csv"
    orders_csv.write_text("order_id,customer_id,order_date,total_amount,status\n1,5,2021-01-01,1.00,x\n"
                          "2,5,2021-01-01,2.00,x\n")
    store = TableStore(spark, new_work_dir(spark, "test-csv-items"))
    result = csv_jobs.run_order_items_from_csv(spark, str(items_csv), str(orders_csv), store)
    assert sorted(tuple(r) for r in store.read(items.VALIDATED_TABLE).collect()) == [(1, 3, 2), (2, 1, 1)]
    reasons = sorted(r.reject_reason for r in store.read(items.REJECTS_TABLE).collect())
    assert reasons == ["null_value", "null_value"]
    assert sorted(r.line for r in store.read(csv_jobs.MALFORMED_ITEMS).collect()) == ["1,1,1,1", "1,2,1.5"]
    assert result.loaded_rows == 2


def test_malformed_payment_lines_keep_no_card_number(spark, tmp_path):
    path = tmp_path / "payments.csv"
    # Made-up lines; the second lacks its first fields, so its card number stands under payment_id.
    path.write_text("payment_id,order_id,card_type,card_number,status,payment_date\n1,1,credit,4000123412341234,success,2021-01-01\n"
                    "4000567856785678,success,2021-01-01\n")
    store = TableStore(spark, new_work_dir(spark, "test-csv-cards"))
    assert csv_jobs.run_payments_from_csv(spark, str(path), store) == 1
    rows = store.read(csv_jobs.MALFORMED_PAYMENTS).collect()
    assert len(rows) == 1 and "40005678" not in str(rows)


def test_files_of_one_line_records_need_no_python(spark, monkeypatch):
    # Made-up rows with quotes and commas, but no line breaks in them.
    rows = spark.createDataFrame([(1, 'say "hi", then'), (2, ""), (3, None), (4, " x ")], "n int, text string")
    folder = new_work_dir(spark, "test-lines")
    csv.write_csv(rows, folder)
    monkeypatch.setattr(csv, "csv_records", None)  # cuts texts into records in Python
    got, malformed = csv.read_csv(spark, folder, rows.schema)
    assert sorted(got.collect()) == sorted(rows.collect()) and malformed.count() == 0
    with pytest.raises(Exception, match="(?i)header"):
        csv.read_csv(spark, folder, T.StructType([rows.schema[0], T.StructField("texts", T.StringType())]))


def test_large_file_with_quoted_line_breaks_is_read_by_many_tasks(spark):
    # Made-up reviews whose texts hold line breaks, quotes and commas; one is longer than several file ranges.
    texts = ["plain", 'say "hi",\nthen\r\n\n"bye"', "", None, "\n", "x" * 300 + "\n" + "y\n" * 3000, '"', "end\r"]
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())])
    rows = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(200)], schema)
    folder = new_work_dir(spark, "test-ranges")
    csv.write_csv(rows.coalesce(1), folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        got, malformed = csv.read_csv(spark, folder, schema)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got.collect()) == sorted(rows.collect()) and malformed.count() == 0
    with pytest.raises(Exception, match="header should be n,texts"):
        csv.read_csv(spark, folder, T.StructType([schema[0], T.StructField("texts", T.StringType())]))


def test_fields_are_cast_once_while_parsing(spark, tmp_path, monkeypatch):
    items_csv, orders_csv = tmp_path / "items.csv", tmp_path / "orders.csv"
    items_csv.write_text("order_id,product_id,quantity\n1.0,3,2\n1,x,2\n")
    orders_csv.write_text("order_id,customer_id,order_date,total_amount,status\n1,5,2021-01-01,1.00,x\n")
    given = []
    monkeypatch.setattr(items, "run_item_validation", lambda lines, orders, *_, **__: given.extend([lines, orders]))
    csv_jobs.run_order_items_from_csv(spark, str(items_csv), str(orders_csv), TableStore(spark, new_work_dir(spark, "test-casts")))
    assert [df.collect() for df in given] == [[(1, 3, 2)], [(1,)]]
    for df in given:  # the later steps read numbers, whatever number of times
        assert "cast(" not in df._jdf.queryExecution().optimizedPlan().toString()
