"""WARC archives that hold each payload once.

Records with equal payloads are found by shuffling only their headers, by payload
digest.  One record keeps the payload; the others become revisit records that
refer to it.  Every record gets fresh headers.

Archives are plain WARC 1.1 files, written and read by Spark itself, so they can
lie in any store that Spark reaches.  All records of a set of archives begin with
the same two lines, the version and the id of the set, which is drawn for each
run.  No payload can hold these lines, so the files can be split between tasks there.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import join_facts, staged

LEAST_BYTES = 1000
LINE, GAP = "\r\n", "\r\n\r\n"
VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(page_id, digest, original) for headers (page_id, url, digest, payload_bytes) whose payload another record keeps.

    ``original`` holds page_id and url of the record with the largest page_id among
    those of equal payload.  Payloads below ``least_bytes`` are always kept.
    """
    large = staged(headers.where(F.col("payload_bytes") >= least_bytes), "record-headers")
    groups = large.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n"))
    groups = staged(groups.where("n > 1").drop("n"), "repeated-payloads")
    return join_facts(large, groups, "digest").where("page_id < original.page_id").select("page_id", "digest", "original").distinct()


def _record_id(archive: str, page_id: Column) -> Column:
    """A URI of its own for each page of a set of archives."""
    digest = F.md5(F.concat_ws(":", F.lit(archive), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _line(name: str, value: Column | str) -> Column:
    """A header line, left out where the value is null; line ends inside a value are dropped."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value, LINE, ""), F.lit(LINE)), F.lit(""))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write a record for every row (page_id, url, html) to new archives in the folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Rows that repeat both
    page_id and html all keep or all drop their payload.  A row without a page_id
    keeps its payload.  Other columns are ignored.
    """
    archive, now = str(uuid.uuid4()), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(pages["html"].cast("string"), F.lit(""))
    rows = pages.select(pages["page_id"], pages["url"], html.alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "payload_bytes": F.octet_length("html")})
    revisits = staged(find_revisits(rows.drop("html"), least_bytes), "revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    again = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"), _line("Content-Length", F.col("payload_bytes")), F.lit(LINE)
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    start = f"{VERSION}{LINE}WARC-Warcinfo-ID: <urn:uuid:{archive}>{LINE}"
    record = F.concat(
        F.lit(start),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(archive, F.col("page_id"))),
        _line("WARC-Date", now),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Profile", F.when(again, PROFILE)),
        _line("WARC-Refers-To", F.when(again, _record_id(archive, F.col("original.page_id")))),
        _line("WARC-Refers-To-Target-URI", F.col("original.url")),
        _line("Page-ID", F.col("page_id")),
        _line("Content-Type", "application/http;msgtype=response"),
        _line("Content-Length", F.octet_length(block)),
        F.lit(LINE),
        block,
    )
    about = f"format: {VERSION}{LINE}"
    info = f"{start}WARC-Type: warcinfo{LINE}WARC-Record-ID: <urn:uuid:{archive}>{LINE}WARC-Date: {now}{LINE}"
    info += f"Content-Type: application/warc-fields{LINE}Content-Length: {len(about)}{GAP}{about}"
    first = pages.sparkSession.range(0, 1, 1, 1).select(F.lit(info).alias("record"))
    first.unionByName(rows.select(record.alias("record"))).write.option("lineSep", GAP).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of archives that ``write_archives`` wrote, without the one that describes the set.

    Returns record_type, record_id, page_id, url, payload_digest and payload_bytes
    (both of the full payload), refers_to (a record_id, for revisits) and payload
    (binary; null for revisits).  The digest of a payload that is there is computed from it.
    """
    start = [r["value"] for r in spark.read.option("lineSep", LINE).text(path).head(2)]
    records = spark.read.option("lineSep", GAP + "".join(line + LINE for line in start)).text(path)
    head = F.substring_index("value", GAP, 1)

    def field(name: str, of: str = "head") -> Column:
        return F.nullif(F.regexp_extract(of, rf"(?m)^{name}: (.*)$", 1), F.lit(""))

    def after(text: Column, gone: str, size: Column) -> Column:
        return text.substr(F.octet_length(gone) + len(GAP) + 1, size)

    records = records.withColumn("head", head).withColumn("record_type", field("WARC-Type")).where("record_type != 'warcinfo'")
    records = records.withColumn("block", after(F.col("value").cast("binary"), "head", field("Content-Length").cast("int")))
    records = records.withColumn("http", F.substring_index(F.col("block").cast("string"), GAP, 1))
    size = field("Content-Length", "http").cast("long")
    payload = F.when(F.col("record_type") == "response", after(F.col("block"), "http", size.cast("int")))
    return records.withColumn("payload", payload).select(
        "record_type",
        field("WARC-Record-ID").alias("record_id"),
        field("Page-ID").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.coalesce(F.sha1("payload"), field("WARC-Payload-Digest", "head").substr(6, 40)).alias("payload_digest"),
        F.coalesce(F.octet_length("payload").cast("long"), size).alias("payload_bytes"),
        field("WARC-Refers-To").alias("refers_to"),
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all records, with original_page_id for revisits: the page whose record holds the payload."""
    headers = staged(records.drop("payload"), "archived-headers")
    responses = headers.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("page_id").alias("original_page_id"))
    found = join_facts(headers.where("record_type = 'revisit'"), originals, "refers_to")
    return found.unionByName(responses.withColumn("original_page_id", F.lit(None).cast("long")))
