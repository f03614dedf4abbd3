"""Web archives (WARC files) in which a payload that comes back is stored once.

Only the first record of a payload holds it.  The others are revisit records,
which name that first one.  To find them, records meet by the digest of their
payload, without the payload itself.

An archive is a gzip file of records, each ending with an empty line, so
Spark's text source and sink move them to and from any storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

END = "\r\n\r\n"  # ends a record, a record's header and an HTTP header
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
          "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of ``payload`` as archives write it, in base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, first_by: str = "record_id", min_bytes: int = 0) -> DataFrame:
    """``record_id, target_uri, payload, payload_digest, refers_to, refers_to_uri`` of each record.

    ``records`` has ``record_id``, ``target_uri`` and ``payload`` (text).  Of
    records with equal payloads of ``min_bytes`` or more, the one with the smallest
    ``first_by`` stays whole, and ``refers_to`` of the others names it.

    A null payload is empty.  Records without an id stay whole, as nothing could
    name them, and so do repeats of the first record under its own id.  An empty
    table gives an empty result.
    """
    payload = F.coalesce(records["payload"], F.lit(""))
    full = records.select("record_id", "target_uri", payload.alias("payload"), sha1_base32(payload).alias("payload_digest"),
                          F.col(first_by).alias("place"))
    headers = stored(full.where((F.octet_length("payload") >= min_bytes) & F.col("record_id").isNotNull())
                     .select("record_id", "target_uri", "payload_digest", "place"), "archive-headers")
    firsts = (headers.groupBy("payload_digest").agg(F.min(F.struct("place", "record_id", "target_uri")).alias("first"),
                                                    F.count(F.lit(1)).alias("records")).where("records > 1"))
    revisits = stored(headers.join(firsts, "payload_digest").where("record_id <> first.record_id")
                      .select("record_id", "payload_digest", F.col("first.record_id").alias("refers_to"),
                              F.col("first.target_uri").alias("refers_to_uri")).distinct(), "archive-revisits")
    return full.drop("place").join(revisits, ["record_id", "payload_digest"], "left").select(
        "record_id", "target_uri", "payload", "payload_digest", "refers_to", "refers_to_uri")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the records that ``resolve_revisits`` gives as gzip archives into the new folder ``path``.

    The records get headers of their own, with the present time as their date.
    A revisit keeps the HTTP header with the payload's size, but no payload.
    """
    revisit = F.col("refers_to").isNotNull()
    size = lambda text: F.octet_length(text).cast("string")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null without a value, which concat_ws leaves out
    uri = lambda c: F.replace(F.replace(F.col(c), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size("payload"), F.lit(END))
    rows = records.withColumn("block", F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri("target_uri")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.when(revisit, uri("refers_to_uri"))),
        line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        F.lit("Content-Type: application/http; msgtype=response"), line("Content-Length", size("block")))
    rows.select(F.concat(header, F.lit(END), "block")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives in ``path``, whoever wrote them.

    ``record_type, record_id, target_uri, date, payload_digest, refers_to`` are
    the header's fields, null where it has none.  ``http_header`` and ``payload`` (bytes)
    are the two parts of an HTTP message; other blocks are all payload.  A task
    reads an archive from start to end and holds one record at a time.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields: dict[str, str] | None = None
        block: list[bytes] = []
        missing = 0
        for batch in batches:
            rows = []
            for piece in batch["value"].to_pylist():
                if fields is None:
                    version, *lines = piece.decode("utf-8", "replace").split("\r\n")
                    if not version.startswith("WARC/"):
                        raise ValueError(f"not the start of an archive record: {version[:80]!r}")
                    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
                    block, missing = [], int(fields["content-length"]) + len(END)
                    continue
                block.append(piece)  # a payload may hold empty lines itself; its length tells where it ends
                missing -= len(piece) + len(END)
                if missing < 0:
                    raise ValueError(f"record {fields.get('warc-record-id')} is longer than its header says")
                if not missing:
                    rows.append(record(fields, END.encode().join(block)))
                    fields = None
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
        if fields is not None:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")

    arrow = pa.schema([*((name, pa.string()) for name in FIELDS), ("http_header", pa.string()), ("payload", pa.binary())])
    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(parse, ", ".join(f"{name} string" for name in (*FIELDS, "http_header")) + ", payload binary")


def record(fields: dict[str, str], block: bytes) -> dict[str, str | bytes | None]:
    values: dict[str, str | bytes | None] = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
    for name in ("record_id", "refers_to"):
        values[name] = values[name] and values[name].strip("<>")
    values["payload_digest"] = values["payload_digest"] and values["payload_digest"].removeprefix("sha1:")
    http, _, payload = block.partition(END.encode()) if "application/http" in fields.get("content-type", "") else (None, None, block)
    return {**values, "http_header": http and http.decode("utf-8", "replace"), "payload": payload}
