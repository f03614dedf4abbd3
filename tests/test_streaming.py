"""Streaming jobs: results equal the batch jobs across batch splits,
restarts (more files arriving later) and a replayed batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from orderlake.plans import items as item_plans
from orderlake.plans import payments as pay_plans
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_table
from orderlake.sources.store import TableStore
from orderlake.streaming import items as item_stream
from orderlake.streaming import payments as pay_stream
from orderlake.streaming import summary as sum_stream
from orderlake.streaming.runner import table_source


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order (late rows mixed in)."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/batch_{i:02d}")
    return [f"{folder}/batch_{i:02d}" for i in range(parts)]


def _arrive(spark, batch_dirs, inbox, upto):
    """Move the first ``upto`` batch files into the inbox folder (as new arrivals)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    inbox_path = jvm.org.apache.hadoop.fs.Path(inbox)
    fs = inbox_path.getFileSystem(conf)
    fs.mkdirs(inbox_path)
    for i, d in enumerate(batch_dirs[:upto]):
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(d)):
            name = st.getPath().getName()
            if name.endswith(".parquet"):
                target = jvm.org.apache.hadoop.fs.Path(f"{inbox}/{i:02d}-{name}")
                if not fs.exists(target):
                    fs.rename(st.getPath(), target)


def _drop_last_commit(spark, checkpoint):
    """Forget the last committed batch so the next run replays it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit())
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/{names[-1]}"), False)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _scenario(spark, table_df, start_stream):
    work = new_work_dir(spark, "test-stream")
    dirs = _split(table_df, f"{work}/source", 4, seed=11)
    store = TableStore(spark, f"{work}/tables")
    inbox, checkpoint = f"{work}/inbox", f"{work}/checkpoint"
    _arrive(spark, dirs, inbox, 2)
    start_stream(inbox, store, checkpoint)
    _arrive(spark, dirs, inbox, 4)
    start_stream(inbox, store, checkpoint)
    _drop_last_commit(spark, checkpoint)
    start_stream(inbox, store, checkpoint)
    return store


@pytest.mark.parametrize("job, batch", [
    (pay_stream.payments_stream_masking, pay_plans.payments_masking),
    (pay_stream.payments_stream_upsert, pay_plans.payments_latest_upsert),
    (item_stream.order_items_stream_validation, item_plans.order_items_validation_strict)])
def test_streams_read_tables_stored_as_folders(spark, sf0001, job, batch):
    folder = new_work_dir(spark, "test-folders")
    for name in ("card_payments", "order_headers", "order_lines"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    want = batch(spark, sf0001)
    assert want.count() > 0
    _same(job(spark, folder), want)


def test_stream_appends_each_removed_line_once(spark):
    work = new_work_dir(spark, "test-rejects")
    store, orders = TableStore(spark, f"{work}/tables"), spark.createDataFrame([(1,)], "order_id bigint")
    seen = []
    for n, lines in enumerate([[(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, 1)], [(1, 1, 1), (2, 1, 1), (1, 2, 0), (None, 1, 1)], [(1, 3, 1)]]):
        spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int").coalesce(1).write.parquet(f"{work}/in/{n}")
        item_stream.stream_item_validation(spark, f"{work}/in/*", orders, store, f"{work}/checkpoint")
        seen.append(sorted(((r.reject_reason, r.order_id) for r in item_stream.read_rejects(store).collect()), key=str))
    first = [("duplicate", 1), ("null_value", None), ("unknown_order", 2)]
    assert seen[0] == first
    assert seen[1] == seen[2] == sorted([*first, ("duplicate", 1), ("duplicate", 2), ("invalid", 1), ("null_value", None)], key=str)
    assert sorted(map(tuple, item_stream.read_loaded(store).collect())) == [(1, 1, 1), (1, 3, 1)]


def test_running_totals_refuse_another_streams_table(spark, sf0001):
    work = new_work_dir(spark, "test-foreign-table")
    store = TableStore(spark, f"{work}/tables")
    source = table_source(sf0001, "order_headers")
    sum_stream.stream_customer_summary(spark, source, store, f"{work}/first")
    with pytest.raises(Exception, match="another stream"):
        sum_stream.stream_customer_summary(spark, source, store, f"{work}/second")
