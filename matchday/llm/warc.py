"""Web archives: captures written as WARC records, read back and put together again.

A capture is written as three records: the request, the response and a metadata record. The request and
the metadata name the response in `WARC-Concurrent-To`. Reading joins records on that identifier, so
their order and their file don't matter, and gives one nested row for each capture.

Archives are gzip files that Spark's text source writes and reads on any storage. The separator between
texts is the blank line that ends a record, and columns hold raw bytes, so payloads need not be text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "\r\n\r\n"
END = BLANK.encode()
BATCH_BYTES = 4 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Columns of records as read, with the header that each comes from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "concurrent_to": "warc-concurrent-to",
           "uri": "warc-target-uri", "date": "warc-date", "digest": "warc-payload-digest",
           "refers_to_uri": "warc-refers-to-target-uri"}
RECORD = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def repeated_payloads(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Pages whose payload a page with a smaller id has as well: `id`, `digest`, and `first` with its id and url.

    Payloads of under `smallest` bytes don't count as repeated, and neither do pages without an id.
    """
    sums = pages.where(F.col("id").isNotNull() & (F.octet_length("payload") >= smallest)).select("id", "url", "digest")
    first = (sums.groupBy("digest").agg(F.min(F.struct("id", "url")).alias("first"), F.count("*").alias("n"))
             .where(F.col("n") > 1).drop("n"))
    return sums.join(first, "digest").where(F.col("id") != F.col("first.id")).select("id", "digest", "first").distinct()


def _record(kind: str | Column, record_id: Column, body: Column, content: str, **headers: Column) -> Column:
    """One record as text; headers that are null are left out."""
    lines = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id,
             **{name.replace("_", "-"): value for name, value in headers.items()},
             "Content-Type": F.lit(content), "Content-Length": F.octet_length(body)}
    head = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in lines.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *head), F.lit(BLANK), body)


def write_archive(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Write `id`, `url` and `payload` of each row as a capture to a new folder of archives.

    A payload that stands under a smaller id as well becomes a `revisit` record without it. A null payload
    is empty; a null url is left out. Repeated rows become a capture each.
    """
    one_line = F.regexp_replace(F.col("url").cast("string"), r"[\r\n]", "%0A")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.select("id", one_line.alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    rows = (pages.join(repeated_payloads(pages, smallest), ["id", "digest"], "left")
            .withColumn("number", F.uuid()).withColumn("date", F.date_format(F.now(), "yyyy-MM-dd'T'HH:mm:ss'Z'")))
    name = lambda kind: F.concat(F.lit("<urn:uuid:"), F.col("number"), F.lit(f":{kind}>"))
    common = {"WARC_Target_URI": F.col("url"), "WARC_Date": F.col("date")}
    address = r"^[a-zA-Z][^:/]*://([^/?#]*)([^#]*)"
    target = F.coalesce(F.nullif(F.regexp_extract("url", address, 2), F.lit("")), F.lit("/"))
    host = F.coalesce(F.regexp_extract("url", address, 1), F.lit(""))
    asked = F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(BLANK))
    again = F.col("first").isNotNull()
    size = F.octet_length("payload").cast("string")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BLANK),
                      F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))
    notes = F.concat_ws("\r\n", F.concat(F.lit("id: "), F.col("id").cast("string")), F.concat(F.lit("payload-length: "), size),
                        F.concat(F.lit("refers-to-id: "), F.col("first.id").cast("string")))
    records = F.array(
        _record("request", name("request"), asked, "application/http; msgtype=request",
                WARC_Concurrent_To=name("response"), **common),
        _record(F.when(again, "revisit").otherwise("response"), name("response"), answer,
                "application/http; msgtype=response", WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Refers_To_Target_URI=F.col("first.url"),
                WARC_Profile=F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), **common),
        _record("metadata", name("metadata"), notes, "application/warc-fields",
                WARC_Concurrent_To=name("response"), **common))
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the bytes between blank lines; a payload may hold blank lines itself."""
    schema = pa.schema([(name, pa.string()) for name in HEADERS] + [("payload", pa.binary())])
    rows, held, data, needed = [], 0, bytearray(), 0
    for batch in batches:
        for piece in batch.column(0):
            data += piece.as_buffer() or b""
            data += END
            at = 0
            while len(data) - at >= max(needed, 1):
                while data[at:at + 2] == b"\r\n":
                    at += 2
                stop = data.find(END, at)
                if stop < 0:
                    break
                lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"no WARC record starts with {lines[0][:40]!r}")
                head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
                first, length = stop + len(END), int(head["content-length"])
                needed = first + length - at
                if len(data) - at < needed:
                    break
                body = bytes(data[first:first + length])
                if head.get("content-type", "").startswith("application/http"):
                    body = body.partition(END)[2]
                rows.append({**{name: head.get(header) for name, header in HEADERS.items()}, "payload": body})
                held += len(body)
                at, needed = first + length, 0
            del data[:at]
            if held > BATCH_BYTES or len(rows) > 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, held = [], 0
    if data.strip():
        raise ValueError("an archive ends inside a record")
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzip archives under `path`: its main headers and its payload.

    Of HTTP messages the payload is what follows their headers. A task holds one record at a time.
    """
    pieces = spark.read.option("lineSep", BLANK).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(_parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture: `capture_id`, `request`, `response` and a list of `metadata`, as structs of all columns.

    Records belong together if they name the same record in `concurrent_to`, or are the one named.
    Revisits and resources count as responses. A part without a record is null; of several
    requests or responses the smallest counts.
    """
    kind, whole = F.col("record_type"), F.struct(*[c for c in records.columns if c != "concurrent_to"])
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.min(F.when(kind == "request", whole)).alias("request"),
        F.min(F.when(kind.isin("response", "revisit", "resource"), whole)).alias("response"),
        F.sort_array(F.collect_list(F.when(kind == "metadata", whole))).alias("metadata"))


def note(capture_metadata: Column, name: str) -> Column:
    """The value of a named field in a capture's first metadata record, or null."""
    text = capture_metadata[0]["payload"].cast("string")
    return F.nullif(F.regexp_extract(text, rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
