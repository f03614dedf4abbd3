"""A folder of loaded tables, each a Parquet table partitioned by load.

Every load writes its own partition with Spark's dynamic partition overwrite:
the new files are staged and take the partition's place when the job commits.
Running a load again therefore leaves its rows once, and other loads stay as
they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import new_work_dir

LOAD = "load_id"


class TableStore:
    """Tables below ``root``, as ``<root>/<table>/load_id=<load>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.table_path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _rows(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table with its load ids, which stay text whatever they look like."""
        schema = schema or self.spark.read.parquet(self.table_path(name)).schema
        columns = [f for f in schema.fields if f.name != LOAD]
        return self.spark.read.schema(T.StructType([*columns, T.StructField(LOAD, T.StringType())])).parquet(self.table_path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All loads of ``name``; ``schema`` spares looking into a file and is needed where no load had a row."""
        return self._rows(name, schema).drop(LOAD)

    def load_ids(self, name: str) -> list[str]:
        return sorted(r[0] for r in self._rows(name).select(LOAD).distinct().collect())

    def register(self, name: str, view: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Expose ``name`` to SQL as a temporary view."""
        df = self.read(name, schema)
        df.createOrReplaceTempView(view or name)
        return df

    def write(self, name: str, df: DataFrame, mode: str = "errorifexists", load_id: str | Column | None = None,
              partition_by: list[str] | None = None) -> int:
        """Write ``df`` and return its number of rows, counted by the write itself.

        * ``append`` replaces the partition of ``load_id``, or adds a new one without an id.  A column as
          ``load_id`` deals the rows out to several loads, each of which is replaced.
        * ``overwrite`` replaces the whole table; ``partition_by`` may then split it further.
        * ``errorifexists`` refuses to write to a table that is there, so the caller chooses what a rerun does.
        """
        if mode == "errorifexists" and self.exists(name):
            raise FileExistsError(f"table {name!r} already exists below {self.root}")
        if mode not in ("append", "overwrite", "errorifexists"):
            raise ValueError(f"unknown write mode {mode!r}")
        load = load_id if isinstance(load_id, Column) else F.lit(load_id or uuid.uuid4().hex)
        observed = Observation(f"rows_{uuid.uuid4().hex}")
        (df.withColumn(LOAD, load).observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if mode == "append" else "static")
         .partitionBy(LOAD, *(partition_by or [])).parquet(self.table_path(name)))
        rows = int(observed.get["rows"])
        if not rows and mode == "append" and isinstance(load_id, str):
            self._empty(name, df, load_id)
        return rows

    def _empty(self, name: str, df: DataFrame, load_id: str) -> None:
        """Empty the partition of a load that has no rows any more; dynamic overwrite only touches partitions with rows."""
        earlier = self._rows(name, df.schema).where(F.col(LOAD) == load_id).select("_metadata.file_path").first()
        if earlier:
            df.limit(0).write.mode("overwrite").parquet(unquote(earlier[0]).rsplit("/", 1)[0])

    def compact(self, name: str, reduce: Callable[[DataFrame], DataFrame]) -> int:
        """Replace all loads of a table that is read through ``reduce`` by one load of the reduced rows.

        They are first written aside, as Spark cannot overwrite a whole table that it is reading;
        should the job be stopped, that copy below the checkpoint folder still has them.
        """
        copy = new_work_dir(self.spark, f"compact-{name}")
        reduce(self.read(name)).write.parquet(copy)
        return self.write(name, self.spark.read.parquet(copy), mode="overwrite", load_id="compacted")
