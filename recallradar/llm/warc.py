"""Web archives (WARC) that store each payload once.

Records are headers plus payload. Only the headers are shuffled by payload digest, to find the one record
of each payload that stays a response; all others are written as revisit records, which refer to it and
hold no payload. Spark's text writer and binary reader do the file access, so any store that Spark reaches
will do; archives are gzip files.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
RECORD_URN = "urn:page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers give it: every 5 hex digits are 4 digits to the base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` for the records that are to revisit another one.

    Of the records with equal digests, that with the largest page_id stays a response. Payloads of fewer
    than ``min_bytes`` are never shared. A frequent digest is reduced to one row per task before it moves.
    """
    shared = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = shared.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"))
    return (shared.select("page_id", "payload_digest").distinct().join(originals, "payload_digest")
            .where("refers_to is not null and not (page_id <=> refers_to)"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzip archives in ``folder``, which must not exist.

    A null html is an empty payload; a null url leaves its header out. A row without a page_id is stored as
    a revisit if a page with an id has its payload. Rows that repeat page_id and html repeat the record.
    """
    records = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    records = records.withColumn("payload_digest", payload_digest(F.col("html").cast("binary")))
    revisits = resolve_revisits(records.select("page_id", "payload_digest", F.octet_length("html").alias("payload_bytes")),
                                min_bytes).withColumnsRenamed({"page_id": "id", "payload_digest": "digest"})
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))

    def urn(column: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_URN}"), F.col(column), F.lit(">"))

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(urn("page_id"), F.lit(f"<{RECORD_URN}>"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("refers_to"))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    same = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_digest") == F.col("digest"))
    (records.join(revisits, same, "left").select(F.concat(head, F.lit(END), block))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """Rows of RECORD_SCHEMA of one archive, read record by record; a revisit's payload is None."""
    while archive.readline():  # the version line
        head: dict[str, str] = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(": ")
            head[name] = value
        block = archive.read(int(head["Content-Length"]))
        archive.read(len(END))
        revisit = head["WARC-Type"] == "revisit"
        number = {name: head.get(name, "").strip("<>").removeprefix(RECORD_URN) for name in ("WARC-Record-ID", "WARC-Refers-To")}
        yield {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
               "record_type": head["WARC-Type"],
               "refers_to": int(number["WARC-Refers-To"]) if number["WARC-Refers-To"] else None,
               "url": head.get("WARC-Target-URI"),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
               "payload": None if revisit else block.partition(END.encode())[2]}


def read_archives(spark: SparkSession, folder: str, rows_at_once: int = 500) -> DataFrame:
    """Every record of the archives in ``folder``, with the columns of RECORD_SCHEMA."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[dict] = []
                for record in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    rows.append(record)
                    if len(rows) == rows_at_once:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def payload_facts(records: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per record.

    Size and digest are those of the payload as stored; a revisit takes them from the response it refers to.
    """
    facts = records.select("page_id", "record_type", "refers_to", F.col("payload_digest").alias("digest"),
                           F.octet_length("payload").cast("long").alias("bytes"),
                           F.when(F.col("payload").isNotNull(), payload_digest(F.col("payload"))).alias("stored"))
    responses = (facts.where("record_type = 'response' and page_id is not null")
                 .groupBy(F.col("page_id").alias("original"), F.col("stored").alias("original_digest"))
                 .agg(F.first("bytes").alias("original_bytes")))
    same = (F.col("refers_to") == F.col("original")) & (F.col("digest") == F.col("original_digest"))
    return facts.join(responses, same, "left").select(
        "page_id", F.coalesce("bytes", "original_bytes").alias("payload_bytes"),
        F.coalesce("stored", "original_digest").alias("payload_digest"), "record_type", "refers_to")
