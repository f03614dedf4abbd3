"""Running a file stream to completion with a restartable checkpoint."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_source(tables_dir: str, name: str) -> str:
    """One raw table as a stream's source, be it a single file or a folder of part files.

    A file stream takes a folder or a pattern, not a single file; the pattern
    matches this table alone.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` (a folder or a pattern) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, batch_fn: Callable[[DataFrame, int, str], None], checkpoint: str,
                        name: str, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a restarted run resumes after the last
    committed batch and replays at most the one that was running, which
    ``batch_fn`` must make idempotent.  It gets the rows, the batch number and
    a load id to key its writes on.  The id holds that of the stream, which
    the checkpoint keeps, so two streams into one store never share ids.
    """
    stream_id: list[str] = []

    def batch(rows: DataFrame, number: int) -> None:
        if not stream_id:
            stream_id.append(json.loads(stream.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"])
        batch_fn(rows, number, f"{stream_id[0]}.batch-{number}")

    query = (stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
