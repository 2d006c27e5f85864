"""Web pages as WARC archives, written and read in bounded pieces.

A page becomes one record; a payload above the chunk size continues in further
records that name the first one and carry a segment number, as the format
provides; the last one states the length of the whole. Records are dated with the
time of writing. Every record is one row on its way to the files, so neither writing nor
reading holds more than a chunk of a payload besides the row it came from. Reading
carries the digest and the length of each payload from chunk to chunk.

A null payload is written as an empty one. Pages whose payload of at least
``min_shared`` bytes repeats that of a page with a smaller id are written as
``revisit`` records without payload. Rows repeated under the smallest id are all
responses. A null id counts as larger than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneform.tables import Scratch, read

BREAK = "\r\n"
END = BREAK * 2
FIRST = f"WARC/1.1{BREAK}"
#: How a revisit record says that its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
            min_shared: int = 100, chunk_chars: int = 1 << 20) -> DataFrame:
    """One row (record, chunk, value) for each WARC record; ``value`` holds its header and block."""
    last = (1 << 63) - 1
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.coalesce(F.col(page_id).cast("long"), F.lit(last)).alias("id"), F.col(url).alias("url"),
                        body.alias("body"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    # Only digests that occur more than once come back, without their pages.
    shared = rows.where(F.col("size") >= min_shared).groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("other")).where("first != other").drop("other")
    rows = rows.join(shared.withColumnRenamed("digest", "same"),
                     (F.col("digest") == F.col("same")) & (F.col("size") >= min_shared), "left")
    again = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    count = F.when(again, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("body") / chunk_chars))).cast("int")
    rows = rows.select("*", again.alias("again"), count.alias("chunks")).withColumn("chunk", F.explode(F.sequence(F.lit(1), "chunks")))
    part = F.when(F.col("again"), "").otherwise(
        F.substring("body", (F.col("chunk") - 1) * chunk_chars + 1, F.lit(chunk_chars)))
    uri = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    own = F.when(F.col("chunk") == 1, uri(F.col("id"))).otherwise(
        F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(":"), F.col("chunk"), F.lit(">")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    header = F.concat(
        F.lit(FIRST),
        line("WARC-Type", F.when(F.col("again"), "revisit").when(F.col("chunk") > 1, "continuation").otherwise("response")),
        line("WARC-Record-ID", own),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(F.col("again"), F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", uri(F.col("first"))),
                                        line("X-Payload-Length", F.col("size").cast("string")))).otherwise(""),
        F.when(F.col("chunk") > 1, line("WARC-Segment-Origin-ID", uri(F.col("id")))).otherwise(""),
        F.when(F.col("chunks") > 1, line("WARC-Segment-Number", F.col("chunk").cast("string"))).otherwise(""),
        F.when((F.col("chunk") > 1) & (F.col("chunk") == F.col("chunks")),
               line("WARC-Segment-Total-Length", F.col("size").cast("string"))).otherwise(""),
        line("Content-Length", F.octet_length(part).cast("string")), F.lit(BREAK))
    return rows.select(F.col("id").alias("record"), "chunk", F.concat(header, part).alias("value"))


def write_archives(rows: DataFrame, path: str) -> None:
    """Write record rows as compressed archives, one file for each task."""
    rows.select("value").write.option("lineSep", END).option("compression", "gzip").text(path)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows between two record starts, in file order; a payload that holds such a start is put together again."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "declared_digest"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()],
                                strict=True)))
    page, digest, done, left, out = None, None, 0, 0, []

    def close() -> None:
        if page and page["record_type"] == "response":
            out.append(page | {"payload_bytes": done, "payload_digest": digest.hexdigest()})
        elif page:
            out.append(page)

    number = lambda uri: int(uri.strip("<>").split(":")[2])
    for batch in batches:
        for piece in batch.column("value").to_pylist():
            if left > 0:  # the block went on: what looked like a start was text
                block = (END + FIRST).encode() + piece
            else:
                head, _, block = piece.removeprefix(FIRST.encode()).partition(END.encode())
                if not head.strip():
                    continue
                fields = dict(x.split(": ", 1) for x in head.decode().split(BREAK) if x)
                left = int(fields["Content-Length"])
                if fields["WARC-Type"] != "continuation":
                    close()
                    digest, done = hashlib.sha256(), 0
                    page = {"page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
                            "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
                    if fields["WARC-Type"] == "revisit":
                        page |= {"refers_to": number(fields["WARC-Refers-To"]), "payload_digest": page["declared_digest"],
                                 "payload_bytes": int(fields["X-Payload-Length"])}
            digest.update(block[:left])
            done += min(left, len(block))
            left -= len(block)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
    close()
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives below ``path``, with length and digest of the whole payload as read."""
    pieces = spark.read.option("lineSep", END + FIRST).text(path).select(F.col("value").cast("binary").alias("value"))
    return pieces.mapInArrow(_parsed, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                      "refers_to long, declared_digest string")


def warc_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and describe every record."""
    last = (1 << 63) - 1
    path = Scratch(spark, "warc").path("pages")
    write_archives(records(read(spark, sf_dir, "pages")), path)
    found = read_archives(spark, path).drop("declared_digest")
    return found.withColumns({c: F.nullif(F.col(c), F.lit(last)) for c in ("page_id", "refers_to")})
