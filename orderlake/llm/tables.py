"""Reading documents and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_dir


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null as empty), so that no other column of ``docs`` can clash."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries inside leave no shuffle files behind, which otherwise stay on the executors' disks for the whole job."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    path = new_work_dir(df.sparkSession, purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Lost executors then cost no recomputation, and the planner knows the
    table's real size, so it broadcasts it only below the session's threshold.
    """
    return _write(df, purpose)[0]


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed at the end of the block, so all that reads them must run inside."""
    made: list[tuple[SparkSession, str]] = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        table, path = _write(df, purpose)
        made.append((df.sparkSession, path))
        return table

    try:
        yield keep
    finally:
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
