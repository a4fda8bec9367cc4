"""Web archives (WARC) written and read by Spark, and their merged capture index.

Archives are text files whose records end in two line breaks, so Spark's own text
writer and reader move them to and from any store.  Each file read gives a run of
captures sorted by URL key and time; tasks that each own a range of keys merge those
runs with a loser tree, so the index is in order across all its partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table, stored
from tessera.session import scratch_path

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED = 100
#: About so many captures make one range of keys, which a task merges in memory.
CAPTURES_A_RANGE = 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "url_key string, captured_at string, page string, record_type string, refers string, payload_bytes long, payload_digest string, file string, offset long"


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """One WARC record per row of ``pages`` (page_id, url, html), in compressed files below ``path``.

    Of records with equal payloads of LEAST_SHARED bytes or more, that with the smallest
    page_id is the response; the others are revisits that refer to it and have no payload.
    Without ``captured_at`` (a timestamp) the time of writing counts.  A null html is an
    empty payload; a null url gives a record without a target; white space and control
    characters in a url become %20.  Rows that repeat the response's page_id are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                         F.date_format(F.to_utc_timestamp(captured_at if captured_at is not None else F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    large = F.octet_length("payload") >= LEAST_SHARED
    firsts = stored(pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    pages = pages.join(firsts, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn(F.col("page_id"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("first"))), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")), F.lit("")), line("WARC-Date", F.col("time")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    pages.select(record.alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def url_key(url: str) -> str:
    """A URL as a sort key: host from the top domain down, then path and query, without scheme and port."""
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname or ""
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _records(lines: Iterator[tuple[bytes, str]]) -> Iterator[tuple[dict[str, str], bytes, str, int]]:
    """(headers, block, file, offset in the unpacked file) of each record in the lines of archives."""
    file, offset = "", 0
    head: list[bytes] = []
    for line, name in lines:
        if name != file:
            file, offset, head = name, 0, []
        start = offset - sum(map(len, head)) - len(head)
        offset += len(line) + 1
        if line != b"\r":
            head.append(line)
            continue
        if not head:
            continue
        headers = {k.lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in head[1:])}
        missing, block = int(headers["content-length"]), []
        while missing > 0:
            line, _ = next(lines)
            offset += len(line) + 1
            block.append(line + b"\n")
            missing -= len(line) + 1
        body = b"".join(block)
        yield headers, body[:len(body) + missing] if missing < 0 else body, file, start
        head = []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; size and digest of a response are those of the payload found."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((line.as_py(), name.as_py()) for batch in batches for line, name in zip(*batch.columns))
        rows = []
        for headers, block, file, offset in _records(lines):
            http, _, payload = block.partition(b"\r\n\r\n")
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            if headers["warc-type"] == "revisit":
                size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                digest = headers["warc-payload-digest"].removeprefix("sha256:")
            page = lambda name: headers.get(name, "")[len("<urn:page:"):-1] or None
            rows.append((url_key(headers.get("warc-target-uri", "")), headers["warc-date"], page("warc-record-id"), headers["warc-type"], page("warc-refers-to"), size, digest, file, offset))
            if len(rows) == 5000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURE.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split(" ")[0] for f in CAPTURE.split(", ")])

    text = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary"), F.col("_metadata.file_name").alias("file"))
    return text.mapInArrow(parse, CAPTURE)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The items of sorted runs in one order, by a loser tree: each item costs one match per level."""
    heads = [iter(r) for r in runs]
    items = [next(h, None) for h in heads]
    losers: list[int | None] = [None] * max(1, len(runs))

    def replay(run: int | None, node: int, fill: bool = False) -> None:
        while node:
            other = losers[node]
            if fill and other is None:
                losers[node] = run
                return
            if items[other] is not None and (items[run] is None or (items[other], other) < (items[run], run)):
                losers[node], run = run, other
            node >>= 1
        losers[0] = run

    for run in range(len(runs)):
        replay(run, (run + len(runs)) >> 1, fill=True)
    while runs and (item := items[losers[0]]) is not None:
        yield item
        run = losers[0]
        items[run] = next(heads[run], None)
        replay(run, (run + len(runs)) >> 1)


def merged_index(captures: DataFrame) -> DataFrame:
    """Captures in one order by url_key, captured_at and page_id, across partitions and within them.

    Ranges of that key are dealt to tasks, so captures of one busy URL can be in many, and
    there are more ranges where there are more captures.  What a task gets are slices of
    sorted runs; a new run begins wherever the order falls.
    Null page_ids come first among equal times; equal rows stay beside each other.
    """
    order = ["url_key", "captured_at", "page_id"]
    runs = stored(captures.sortWithinPartitions(*order), "capture-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table, slices, last = pa.Table.from_batches(found).combine_chunks(), [], None
        for at, (url, time, page) in enumerate(zip(*(table[c].to_pylist() for c in order))):
            key = (url, time, page is not None, page or 0)
            if last is None or key < last:
                slices.append([])
            slices[-1].append((key, at))
            last = key
        yield from table.take(pa.array([at for _, at in merge_runs(slices)], pa.int64())).to_batches(10_000)

    return runs.repartitionByRange(runs.count() // CAPTURES_A_RANGE + 1, *order).mapInArrow(merge, runs.schema)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All pages archived, read back and indexed: what each record holds, and where, in order of URL and time."""
    pages, path = corpus_table(spark, folder, "pages"), scratch_path(spark, "archives")
    write_archives(pages, path)
    key = pages.schema["page_id"].dataType
    captures = read_archives(spark, path).select(F.col("page").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers").cast(key).alias("refers_to"), "url_key", "captured_at", "file", "offset")
    return merged_index(captures)
