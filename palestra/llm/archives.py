"""WARC archives that hold each payload once.

Records with equal payloads are found by shuffling them by payload digest.  One of them stays a ``response``, the others become ``revisit``
records, joined to that response and written without their payload.  All get fresh headers.

An archive is a folder of gzip-compressed WARC files.  The folder's name is a new identifier that every record names in its
first header field, so that no payload can hold the line with which the next record begins.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.workspace import new_folder

END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32; each ten digits of its hexadecimal form make eight."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), BASE32_HEX, BASE32)


def _first_line(archive: str) -> str:
    return f"WARC/1.1{END}WARC-Warcinfo-ID: <urn:uuid:{archive}>{END}"


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as an archive below ``folder`` and return its path.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is the response; should several rows have that
    id, all of them are.  Rows without an id revisit others, but none revisits them.  A null html is an empty payload.
    """
    archive, html = str(uuid4()), F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("payload"), payload_digest(html).alias("digest"), F.octet_length(html).alias("bytes"))
    originals = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("rows")).where("rows > 1 and original is not null")
    joined = rows.join(originals, "digest", "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))

    page = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "), F.col("bytes"), F.lit(END + END), F.when(again, "").otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = [
        F.lit(_first_line(archive)),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(now)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original"), F.lit(">"))))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("page")),
    ]
    record = F.concat(*fields, F.lit(END), F.col("page"), F.lit(END))  # and the line's own end
    joined.withColumn("page", page).select(record).write.text(f"{folder}/{archive}", compression="gzip", lineSep=END)
    return f"{folder}/{archive}"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive written by ``write_archive``.

    ``page_id``, ``url``, ``record_type``, ``payload`` (null for a revisit), ``payload_bytes`` and ``payload_digest`` of the full payload, and ``refers_to``, the page that
    has a revisit's payload.  The digest of a response is taken anew from its payload.
    """
    records = spark.read.text(path, lineSep=_first_line(path.rpartition("/")[2])).where("value <> ''")
    split = lambda name, head, rest: (F.substring_index(name, END + END, 1).alias(head), F.substr(name, F.locate(END + END, F.col(name)) + 4).alias(rest))
    records = records.select(*split("value", "head", "block")).select("head", *split("block", "http", "payload"))
    field = lambda name, of="head": F.nullif(F.regexp_extract(of, rf"(?m)^{name}: (?:sha1:|<urn:page:)?([^\r\n]*?)>?\r?$", 1), F.lit(""))
    again, payload = field("WARC-Type") == "revisit", F.expr("left(payload, length(payload) - 4)")
    return records.select(
        field("WARC-Record-ID").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        F.when(~again, payload).alias("payload"),
        field("Content-Length", "http").cast("long").alias("payload_bytes"),
        F.when(again, field("WARC-Payload-Digest")).otherwise(payload_digest(payload)).alias("payload_digest"),
        field("WARC-Refers-To").cast("long").alias("refers_to"),
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, as read back from an archive of all pages."""
    path = write_archive(spark.read.parquet(f"{root}/pages.parquet"), new_folder(spark, "archives"))
    return read_archive(spark, path).drop("payload", "url")
