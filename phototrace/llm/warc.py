"""Web captures in WARC archives, and the capture history read back from them.

Archives are text, as their payloads are, so Spark's own writer stores them and commits
each file once. Reading an archive gives one run of index entries, sorted by URL key and
time and stored in the shared folder. Runs are merged by key range: every task takes its
range out of all runs and merges them through a loser tree. There are as many ranges as keep
each to about the same number of entries, however many captures there are.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.session import default_parallelism, new_run_dir, ship_package

LEAST_REVISIT_BYTES = 1000
ARCHIVE_RECORDS = 4000
RANGE_ENTRIES = 200_000
ENTRY = "url_key string, captured_at timestamp, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
ARROW_ENTRY = pa.schema(
    [
        ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("page_id", pa.int64()), ("url", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ]
)


def with_revisits(captures: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add payload size and digest, and for a revisit the page that holds the payload.

    Of equal payloads of at least ``least_bytes`` the one with the largest ``page_id`` is kept.
    """
    sized = captures.withColumns(
        {"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1(F.encode("html", "UTF-8"))}
    )
    kept = sized.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("digest")).agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    repeated = kept.where("n > 1").drop("n")
    return sized.join(repeated, F.col("payload_digest") == F.col("digest"), "left").select(
        *sized.columns, F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")
    )


def write_archives(captures: DataFrame, folder: str, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write one response or revisit record per row as gzip-compressed WARC 1.1 files.

    Needs ``page_id, url, html, captured_at`` and the columns of ``with_revisits``. Control
    characters and blanks in a URL are percent-encoded, as header lines cannot hold them.
    """
    line = "\r\n"

    def lines(*parts: str | Column) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    revisit = F.col("refers_to").isNotNull()
    http = lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("payload_bytes").cast("string"), line * 2)
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    given = F.coalesce("url", F.lit(""))
    escaped = given
    for code in [*range(33), 127]:
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    # Counted from 1970 without a time zone, so that the session's zone has no part in it.
    since = F.make_dt_interval(secs=F.unix_seconds("captured_at").cast("decimal(18,6)"))
    date = F.replace((F.lit("1970-01-01").cast("timestamp_ntz") + since).cast("string"), F.lit(" "), F.lit("T"))
    url = F.when(given.rlike(r"[\x00-\x20\x7f]"), escaped).otherwise(given)
    record = lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "\r\nWARC-Record-ID: <urn:page:", F.col("page_id").cast("string"),
        ">\r\nWARC-Date: ", date,
        "Z\r\nWARC-Target-URI: ", url,
        "\r\nWARC-Payload-Digest: sha1:", F.col("payload_digest"),
        F.when(revisit, lines(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:",
            F.col("refers_to").cast("string"), ">",
        )).otherwise(F.lit("")),
        "\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: ", F.octet_length(block).cast("string"), line * 2,
        block,
    )
    # Two line ends close a record, which is what the writer puts after each row.
    captures.select(record.alias("value")).write.option("lineSep", line * 2).option("compression", "gzip").option("maxRecordsPerFile", archive_records).text(folder)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that captures of one site sort together."""
    found = re.match(r"(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?(.*)", url)
    return f"{','.join(reversed(found[1].lower().split('.')))}){found[2] or '/'}" if found else url


def read_records(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    """An index entry for each record of an archive; digests are of the stored payload."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        fields = _header(archive)
        block = io.BytesIO(archive.read(int(fields["content-length"])))
        archive.read(4)
        block.readline()
        http = _header(block)
        payload = block.read()
        revisit = fields["warc-type"] == "revisit"
        url = fields["warc-target-uri"]
        yield {
            "url_key": url_key(url),
            "captured_at": dt.datetime.fromisoformat(fields["warc-date"]),
            "page_id": int(fields["warc-record-id"][10:-1]),
            "url": url,
            "payload_bytes": int(http["content-length"]) if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
            "record_type": fields["warc-type"],
            "refers_to": int(fields["warc-refers-to"][10:-1]) if revisit else None,
        }


def _header(lines: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := lines.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def entry_order(entry: dict[str, Any]) -> tuple:
    return entry["url_key"].encode(), entry["captured_at"], entry["page_id"]


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of every archive in a folder, sorted within each archive; ``run`` numbers them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    entries = sorted(read_records(archive), key=entry_order)
                table = pa.RecordBatch.from_pylist(entries, schema=ARROW_ENTRY)
                yield pa.RecordBatch.from_arrays([*table.columns, pa.array([path] * len(entries))], names=[*table.schema.names, "run"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(run, f"{ENTRY}, run string")


def merged(runs: list[list[Any]], order: Any) -> Iterator[Any]:
    """Merge sorted lists by a loser tree.

    Each inner node keeps the loser of the match played there, so that the next item of the
    winner's run meets one stored loser on every level on its way up.
    """
    width = max(1, len(runs))
    places = [0] * width

    def key(run: int) -> tuple:
        return (0, order(runs[run][places[run]]), run) if run < len(runs) and places[run] < len(runs[run]) else (1,)

    keys = [key(run) for run in range(width)]
    losers = [-1] * width
    winner = -1

    def play(run: int) -> int:
        node = (run + width) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    for run in range(width):
        winner = max(winner, play(run))
    while keys[winner][0] == 0:
        yield runs[winner][places[winner]]
        places[winner] += 1
        keys[winner] = key(winner)
        winner = play(winner)


def capture_history(runs: DataFrame) -> DataFrame:
    """All entries in one order of URL key, time and page, merged from sorted runs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[list[dict[str, Any]]]] = {}
        for batch in batches:
            for entry in batch.to_pylist():
                own = parts.setdefault(entry.pop("run"), [[]])
                if own[-1] and entry_order(own[-1][-1]) > entry_order(entry):
                    own.append([])  # the exchange may deliver a run in several stretches
                own[-1].append(entry)
        held: list[dict[str, Any]] = []
        for entry in merged([part for own in parts.values() for part in own], entry_order):
            held.append(entry)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, schema=ARROW_ENTRY)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema=ARROW_ENTRY)

    ranges = max(default_parallelism(runs.sparkSession), -(-runs.count() // RANGE_ENTRIES))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, ENTRY)


def archive_captures(captures: DataFrame) -> DataFrame:
    """Archive the captures, read the archives back and return the history of all.

    ``captures`` has ``page_id, url, html, captured_at``. Archives and runs stay in a new
    folder below ``spark.checkpoint.dir``. A null payload is empty, a null URL is "". Repeated
    rows give a record each; rows without a page id or time are not captures and raise no
    record. Further columns are ignored.
    """
    spark = captures.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "archives")
    known = captures.where("page_id is not null and captured_at is not null").select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("html"))
    write_archives(with_revisits(known), f"{folder}/warc")
    index_runs(spark, f"{folder}/warc").write.parquet(f"{folder}/runs")
    return capture_history(spark.read.schema(f"{ENTRY}, run string").parquet(f"{folder}/runs"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every stored page and list the captures by site and time.

    The pages have no fetch time. Their ids were given in crawl order, so they stand for it,
    as seconds from 1970 on.
    """
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return archive_captures(pages.withColumn("captured_at", F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 32))))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
