"""Headered CSV files with declared column types.

Layout: comma-separated, one header line, text quoted where it holds a
comma, quote or line break (quotes doubled), null as an empty unquoted field
and empty text as ``""``, dates as ``yyyy-MM-dd`` and timestamps in ISO form
with an offset.  Reading binds columns by header name, so a file whose
header does not match the declared columns fails instead of loading values
into the wrong columns; lines that do not parse into the declared types are
kept apart with their raw text.

Where every record is one line, Spark's own reader splits the files.  A quoted
text may hold line breaks, though; then a line break alone does not end a
record: the number of quotes before it must be even.  Such files are also
read by many tasks.  Each counts the quotes in its own pieces of a file; the
running total of these counts tells for every piece whether it starts inside
a quoted text, and the pieces are then cut into records independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import new_work_dir

CORRUPT = "_corrupt_record"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


# On read, an unquoted empty field must become null while a quoted "" stays
# empty text.  The parser gives the first ``nullValue`` and the second
# ``emptyValue``; making ``nullValue`` a control character keeps them apart.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headered CSV folder (one file per partition)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _check_input(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(f"CSV input {path} does not exist")
    summary = fs.getContentSummary(p)
    if summary.getLength() == 0:
        raise ValueError(f"CSV input {path} is empty")


PIECE = 1 << 20  # characters of a file that are cut into records at a time
WHOLE, START, MORE = 0, 1, 2  # a record within one piece, or the parts of one that goes on in the next


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines joined into pieces of one file range each, with their number of quotes."""
    names = ["file", "start", "piece", "quotes", "text"]
    held: list[str] = []
    place, number, size = None, 0, 0

    def piece() -> pa.RecordBatch:
        text = "\n".join(held)
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*place, number, text.count('"'), text)], names=names)

    for batch in batches:
        file, start = batch["file"].dictionary_encode(), batch["start"].to_numpy()
        moved = np.diff(file.indices.to_numpy()) != 0 if batch.num_rows else np.zeros(0, bool)
        cuts = [0, *(np.flatnonzero(moved | (np.diff(start) != 0)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            here = (batch["file"][begin].as_py(), int(start[begin]))
            if held and (here != place or size >= PIECE):
                yield piece()
                held, number, size = [], number + 1, 0
            if here != place:
                place, number = here, 0
            lines = batch["value"].slice(begin, end - begin).to_pylist()
            held += lines
            size += sum(map(len, lines))
    if held:
        yield piece()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each piece, given whether it starts ``inside`` a quoted text."""
    for batch in batches:
        for row in range(batch.num_rows):  # one piece at a time, since a batch may hold a whole partition's text
            file, start, number, inside, text = (batch[c][row].as_py() for c in ("file", "start", "piece", "inside", "text"))
            lines = text.split("\n")
            if inside or '"' in text:
                records, kinds, begun = [], [], 0
                kind, odd = (MORE if inside else WHOLE), inside
                for i, line in enumerate(lines):
                    odd ^= line.count('"') & 1 == 1
                    if not odd:
                        records.append("\n".join(lines[begun:i + 1]))
                        kinds.append(kind)
                        kind, begun = WHOLE, i + 1
                if begun < len(lines):
                    records.append("\n".join(lines[begun:]) + "\n")
                    kinds.append(MORE if kind == MORE else START)
            else:
                records, kinds = lines, [WHOLE] * len(lines)
            first = np.zeros(len(records), bool)
            first[0] = start == 0 and number == 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(records)), pa.array([start] * len(records), pa.int64()), pa.array([number] * len(records), pa.int64()),
                 pa.array(kinds, pa.int32()), pa.array(first), pa.array(records, pa.string())],
                names=["file", "start", "piece", "kind", "is_header", "record"])


def csv_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """``record``: the text of each record in the file or folder ``path``, without empty lines and headers.

    Reading them raises if a file's header is not ``header``.  The lines are first copied below
    the checkpoint folder, so that later steps see the same pieces.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    copy = new_work_dir(spark, "csv-pieces")
    lines.mapInArrow(_pieces, "file string, start long, piece long, quotes long, text string").write.parquet(copy)
    pieces = spark.read.parquet(copy)

    before = Window.partitionBy("file").orderBy("start", "piece")
    counts = pieces.select("file", "start", "piece", "quotes").withColumn("total", F.sum("quotes").over(before)).select(
        "file", "start", "piece", ((F.col("total") - F.col("quotes")) % 2 == 1).alias("inside"), (F.col("total") % 2 == 1).alias("goes_on"))
    known = pieces.join(counts, ["file", "start", "piece"])
    layout = "file string, start long, piece long, kind int, is_header boolean, record string"
    cut = lambda rows: rows.select("file", "start", "piece", "inside", "text").mapInArrow(_cut, layout)

    parts = cut(known.where("inside or goes_on")).where(F.col("kind") != WHOLE)
    numbered = parts.withColumn("of", F.count_if(F.col("kind") == START).over(
        Window.partitionBy("file").orderBy("start", "piece", F.col("kind") == START)))
    joined = numbered.groupBy("file", "of").agg(F.max("is_header").alias("is_header"), F.array_sort(F.collect_list(
        F.struct("start", "piece", "record"))).alias("parts")).select("is_header", F.array_join("parts.record", "").alias("record"))
    found = cut(known).where(F.col("kind") == WHOLE).select("is_header", "record").unionByName(joined)

    found = found.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record <> ''")
    names = F.from_csv(F.regexp_replace("record", "^\ufeff", ""), ", ".join(f"_c{i} string" for i in range(len(header) + 1)),
                       {"escape": '"', "mode": "PERMISSIVE"})
    same = F.array(*[names[f"_c{i}"] for i in range(len(header) + 1)]) == F.array(*map(F.lit, header), F.lit(None).cast("string"))
    wrong = F.raise_error(F.concat(F.lit(f"CSV input {path}: the header should be {','.join(header)}, not "), "record"))
    return found.where(F.when(~F.col("is_header"), True).when(same, False).otherwise(wrong.cast("boolean"))).select("record")


def _records_are_lines(spark: SparkSession, path: str) -> bool:
    """Whether no quoted text goes on in another line: each line then has an even number of quotes."""
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    inner_return = value.contains("\r") & value.rlike("\r[\\s\\S]")  # Spark's reader takes this for the end of a line
    odd = value.contains('"') & (quotes % 2 == 1)
    return spark.read.option("lineSep", "\n").text(path).where(odd | inner_return).limit(1).count() == 0


def parse_file(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str],
               convert: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The columns of ``schema`` and ``_corrupt_record``, which holds the text of a record that does not fit.

    Reading raises if a file's header does not name the columns of ``schema``.
    What ``convert`` makes of these rows is stored below the checkpoint folder, so a job may
    read it several times without parsing or converting again.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + f", {CORRUPT} string"
    options = {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    if _records_are_lines(spark, path):
        rows = spark.read.schema(columns).options(**options, enforceSchema="false", columnPruning="false").csv(path)
    else:
        fields = F.from_csv("record", columns, {**options, "multiLine": "true"})
        # A plain struct would be parsed anew for each of its columns.
        rows = csv_records(spark, path, schema.fieldNames()).select(F.inline(F.array(fields)))
    rows = convert(rows)
    copy = new_work_dir(spark, "csv-rows")
    rows.write.parquet(copy)
    return spark.read.schema(rows.schema).parquet(copy)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read typed rows and malformed lines from a CSV file or folder.

    Returns (rows, malformed): rows have exactly ``schema``; malformed holds
    the raw text of each line that did not parse (``line``) next to whatever
    fields of it did parse.  Raises if the input is
    missing or empty, or has another header.
    """
    _check_input(spark, path)
    raw = parse_file(spark, path, schema, READ_OPTIONS)
    rows = raw.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    malformed = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), *schema.fieldNames())
    return rows, malformed
