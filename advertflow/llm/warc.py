"""Web archives (WARC 1.1): writing pages without storing a payload twice, and reading them back."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertflow.llm.store import stored

END = "\r\n"
LEAST_BYTES = 100
#: Records per file for payloads below so many bytes, so that no file holds over 128 MB but for a single larger page.
RECORDS_PER_FILE = [(1 << 16, 2000), (1 << 22, 32), (1 << 31, 1)]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record string, page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to_record string"


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a null value.  Line breaks inside values are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(END)), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> None:
    """Writes one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to files in the new folder ``path``.

    Of the rows with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest ``page_id`` (then ``url``; nulls last) becomes a response with the
    payload, every other one, also an exact copy of the row, a revisit that
    refers to it.  Smaller payloads are always stored as responses; null counts as an empty payload.

    Only headers are gathered by payload digest, partly combined before the
    shuffle; payloads are dealt out by record, so a payload that a third of
    the pages share is no burden to any task.  The files are compressed text to
    Spark: records joined by the blank lines that end a WARC record.
    """
    text = F.coalesce("html", F.lit(""))
    name = F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.coalesce(F.concat(F.lit("u"), "url"), F.lit("-")), "digest")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", text.alias("html"), F.sha2(text.cast("binary"), 256).alias("digest"))
    rows = rows.withColumn("name", F.sha2(name, 256))
    bytes_ = F.octet_length("html").cast("bigint").alias("bytes")
    headers = stored(rows.select("name", "page_id", "url", "digest", bytes_).groupBy("name", "page_id", "url", "digest", "bytes").agg(F.count("*").alias("copies")), "warc-headers")

    place = F.struct(F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url", "name")
    originals = headers.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min(place)["name"].alias("original"))
    decided = headers.join(originals, "digest", "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    revisit = F.col("original").isNotNull() & ((F.col("name") != F.col("original")) | (F.col("copy") > 1))
    decided = stored(decided.withColumn("revisit", revisit), "warc-records")

    uuid = lambda c, n: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws("|", c, n)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    common = [
        F.lit(f"WARC/1.1{END}"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", uuid(F.col("name"), F.col("copy"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("Page-ID", F.col("page_id")),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
    ]
    refers = [_header("WARC-Refers-To", uuid(F.col("original"), F.lit(1))), _header("WARC-Profile", F.lit(PROFILE))]
    revisits = decided.where("revisit").select(F.concat(*common, *refers, _header("Content-Length", F.octet_length(http)), F.lit(END), http).alias("value"))
    length = F.octet_length(http) + F.col("bytes")
    full = F.concat(*common, _header("Content-Length", length), F.lit(END), http, "html").alias("value")
    written = decided.where("not revisit")
    repeated = not headers.where("copies > 1").isEmpty()
    least, largest = 0, headers.agg(F.max("bytes")).first()[0] or 0
    for most, count in RECORDS_PER_FILE:
        within = lambda size: (size >= least) & (size < most)
        texts, here = rows.where(within(F.octet_length("html"))).select("name", "html"), written.where(within(F.col("bytes")))
        records = texts.join(here.where("copies = 1"), "name").select(full)
        if repeated:  # rows that are there several times are reduced to one before they meet their records
            again = here.where("copies > 1")
            one = texts.join(again.select("name").distinct(), "name", "left_semi").dropDuplicates(["name"])
            records = records.unionByName(one.join(again, "name").select(full))
        if least == 0:
            records = records.unionByName(revisits)
        elif least > largest:
            break
        records.write.mode("append").option("lineSep", END + END).option("maxRecordsPerFile", count).option("compression", "gzip").text(path)
        least = most


def _parse(content: memoryview) -> Iterator[tuple]:
    """The records of one archive file, payload digests and sizes measured on the payloads."""
    at = 0
    data = gzip.decompress(content)
    while (start := data.find(b"WARC/", at)) >= 0:
        stop = data.index(b"\r\n\r\n", start)
        lines = data[start:stop].decode("utf-8").split(END)[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = stop + 4 + int(fields["content-length"])
        payload = data[data.index(b"\r\n\r\n", stop + 4) + 4 : at]
        revisit = fields["warc-type"] == "revisit"
        page = fields.get("page-id")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
        size = None if revisit else len(payload)
        yield fields["warc-record-id"], int(page) if page else None, fields.get("warc-target-uri"), fields["warc-type"], digest, size, fields.get("warc-refers-to")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for content in batch.column(0):
            found = list(zip(*_parse(memoryview(content.as_buffer()))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, kinds)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, with revisits resolved.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``
    (hex SHA-256), ``record_type`` and ``refers_to``, the ``page_id`` of the
    response that a revisit repeats.  A revisit takes size and digest from that response.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = stored(files.mapInArrow(_records, RECORD_SCHEMA), "warc-read")
    revisited = records.where("record_type = 'revisit'").select(F.col("refers_to_record").alias("record")).distinct()
    original = records.where("record_type = 'response'").join(revisited, "record", "left_semi")
    original = original.select(F.col("record").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest"))
    resolved = records.join(original, "refers_to_record", "left")
    return resolved.select(
        "page_id", "url", F.coalesce("payload_bytes", "size").alias("payload_bytes"), F.coalesce("digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to"
    )
