"""WARC archives written and read by Spark's own text source, so any store it reaches works.

Archives are read in splits. A split's task cannot tell a record's start from the same bytes
inside a payload, so every ``WARC/1.`` is a candidate with an offset and, from its own
Content-Length, the offset of its successor. Pointer jumping from each file's start then
keeps the candidates that the chain of records reaches: after round k all records within
2^k steps are known, so the rounds grow with the logarithm of a file's records. Only light
columns are shuffled for it; payloads stay where they are read.

Payloads that an earlier record already holds are written as revisits, whose block is the
HTTP header alone (it still names the payload's length).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored, table
from ledgerwise.session import scratch_dir

MAGIC = "WARC/1."
END = "\r\n\r\n"
#: Shorter payloads are always stored in full.
REVISIT_FROM_BYTES = 100
_IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


# Writing --------------------------------------------------------------------------------

def _lines(*lines: Column) -> Column:
    """The given header lines; null ones are left out."""
    return F.concat_ws("\r\n", *lines)


def _safe(value: Column) -> Column:
    """A header value without the control characters that would end its line."""
    return F.regexp_replace(value, r"[\x00-\x1F\x7F]", " ")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = REVISIT_FROM_BYTES,
    date: datetime.datetime | None = None,
) -> None:
    """Write one record per row of (page_id, url, html) to uncompressed WARC files in the
    new folder ``path``.

    Null html is an empty payload. Of equal payloads of at least ``min_revisit_bytes`` that
    with the smallest page_id is a response and the others revisit it; rows that repeat one
    page_id are all responses. A null url has no target header, a null page_id an empty id.
    Other columns are ignored."""
    date = date or datetime.datetime.now(datetime.timezone.utc)
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("n", F.octet_length("html").cast("long"))
    keys = pages.select("page_id", "url", "n", F.sha2("html", 256).alias("digest"))
    first = keys.where(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    # Written first: usually few rows, which then reach the pages without moving any html.
    revisits = stored(
        keys.where(F.col("n") >= min_revisit_bytes).join(first, "digest").where("page_id > first_id"),
        "revisits",
    )
    responses = pages.withColumn("digest", F.sha2("html", 256)).join(
        revisits.select("page_id", "digest"), ["page_id", "digest"], "left_anti"
    )

    def head(kind: str, block: Column, *more: Column) -> Column:
        return _lines(
            F.lit(MAGIC + "0"),
            F.lit(f"WARC-Type: {kind}"),
            F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                     F.lit(">")),
            F.lit(f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}"),
            F.concat(F.lit("WARC-Target-URI: "), _safe(F.col("url"))),
            F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
            *more,
            F.lit("Content-Type: application/http; msgtype=response"),
            F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        )

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n"), F.lit(END)
    )
    full = F.concat(http, F.col("html"))
    records = responses.select(
        F.concat(head("response", full), F.lit(END), full).alias("value")
    ).union(
        revisits.select(
            F.concat(
                head("revisit", http, F.lit(f"WARC-Profile: {_IDENTICAL}"),
                     F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
                F.lit(END), http,
            )
        )
    )
    records.write.option("lineSep", END).text(path)


# Reading --------------------------------------------------------------------------------

def _field(head: Column, name: str) -> Column:
    """A header's value by its name in any case, or null."""
    got = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return F.when(got != "", got)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The text after every magic: file, split, its order there, and what its header says."""
    # Rows are named by split and order, so the splits must stay when executors come and go.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    text = spark.read.option("lineSep", MAGIC).text(path)
    rows = text.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
    )
    head = F.substring_index("value", END, 1)
    body = F.octet_length(head) + len(END)
    declared = _field(head, "content-length").try_cast("long")
    return rows.select(
        "*", F.octet_length("value").cast("long").alias("size"), body.cast("long").alias("body"),
        F.when(declared >= 0, declared).alias("declared"),
    )


def _candidates(chunks: DataFrame) -> DataFrame:
    """Each magic's byte offset in its file, and its successor's. A file's splits follow on
    from one another, so offsets are sums: within a split, and over the splits before."""
    gap = len(MAGIC)
    light = chunks.select("file", "split", "at", "size", "body", "declared")
    inside = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    over = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = light.groupBy("file", "split").agg(F.sum(F.col("size") + gap).alias("bytes")).select(
        "file", "split", F.coalesce(F.sum("bytes").over(over), F.lit(0)).alias("before")
    )
    offset = F.col("before") + F.coalesce(F.sum(F.col("size") + gap).over(inside), F.lit(0)) - gap
    return light.join(splits, ["file", "split"]).select(
        "file", "split", "at", "size", offset.alias("offset"),
        (offset + gap + F.col("body") + F.col("declared") + len(END)).alias("next"),
        # what stands before a file's first magic is no record
    ).where("offset >= 0")


def reachable(candidates: DataFrame) -> DataFrame:
    """The (file, offset) that the chain of (file, offset, next) from offset 0 reaches."""
    nodes = stored(
        candidates.select("file", "offset", "next", (F.col("offset") == 0).alias("reached")), "chain"
    )
    while True:
        # Every pointer now skips twice as far; what a reached record pointed at is reached.
        ahead = nodes.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        hits = nodes.where("reached").select("file", F.col("next").alias("offset")).distinct()
        jumped = stored(
            nodes.join(ahead, ["file", "next"], "left")
            .join(hits.withColumn("hit", F.lit(True)), ["file", "offset"], "left")
            .select("file", "offset", F.col("after").alias("next"),
                    (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")),
            "chain",
        )
        nodes = jumped
        if nodes.where("reached and next is not null").isEmpty():
            return nodes.where("reached").select("file", "offset")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: file, offset, record_type, record_id,
    target_uri, refers_to, payload_digest, http (the response's header) and payload (bytes).

    Candidates inside payloads are no records, and a payload that holds such candidates is
    put together again. A record with no successor ends its file; what follows a broken
    record's offset is not reachable and is dropped. Gzipped archives are read whole by one
    task each."""
    chunks = _chunks(spark, path)
    found = stored(_candidates(chunks), "candidates")
    records = reachable(found)
    false = stored(found.join(records, ["file", "offset"], "left_anti"), "false-candidates")
    so_far = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    # A record whose chunk is shorter than it says goes on in the false candidates behind it.
    short = found.where(F.col("next") > F.col("offset") + len(MAGIC) + F.col("size"))
    owned = (
        false.withColumn("owner", F.lit(None).cast("struct<offset:long,next:long>"))
        .unionByName(short.join(records, ["file", "offset"], "left_semi").withColumn("owner", F.struct("offset", "next")))
        .withColumn("owner", F.last("owner", ignorenulls=True).over(so_far))
        .select("file", "split", "at", "offset",
                F.when(F.col("offset") < F.col("owner.next"), F.col("owner.offset")).alias("own"))
    )
    pieces = stored(owned, "pieces")
    where = ["file", "split", "at"]
    whole = chunks.where("declared is not null").join(pieces, where, "left_anti").select("file", "value")
    joined = (
        chunks.select(*where, "value").join(pieces, where)
        .where("own is not null")
        .groupBy("file", "own").agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts"))
        .select("file", F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"))
    )
    return _parsed(whole.union(joined))


def _parsed(records: DataFrame) -> DataFrame:
    head = F.substring_index("value", END, 1)
    is_http = F.coalesce(_field(head, "content-type"), F.lit("")).ilike("application/http%")
    http = F.when(is_http, F.substring_index(F.substring_index("value", END, 2), END, -1))
    http_bytes = F.coalesce(F.octet_length(http) + len(END), F.lit(0))
    return records.select(
        "file",
        F.lower(_field(head, "warc-type")).alias("record_type"),
        _field(head, "warc-record-id").alias("record_id"),
        _field(head, "warc-target-uri").alias("target_uri"),
        _field(head, "warc-refers-to").alias("refers_to"),
        _field(head, "warc-payload-digest").alias("payload_digest"),
        http.alias("http"),
        F.substring(
            F.col("value").cast("binary"), F.octet_length(head) + len(END) + http_bytes + 1,
            _field(head, "content-length").cast("int") - http_bytes,
        ).alias("payload"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record."""
    path = scratch_dir(spark, "warc")
    write_archives(table(spark, data_dir, "pages"), path)
    return record_digest(read_archives(spark, path))


def record_digest(records: DataFrame) -> DataFrame:
    """Length and digest of each record's full payload: of the stored bytes, or for a
    revisit as its header has them."""
    def page(uri: str) -> Column:
        return F.regexp_extract(uri, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("\r\n"), F.col("http"))
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, _field(http, "content-length").cast("long"))
        .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha256:", ""))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
