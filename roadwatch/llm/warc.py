"""WARC archives of web pages, and the history of all captures merged from the archives' indexes.

Each archive is indexed by itself, in order of URL key and time.  Those sorted
runs are then merged, range by range, through a tree of losers.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.blob_files import read_blobs, write_blobs
from roadwatch.session import scratch_path, stored
from roadwatch.sources.tables import read_table

# Bytes after which an archive is closed.
ARCHIVE_BYTES = 16 << 20
EPOCH = datetime(1970, 1, 1)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Capture times are kept from 1970 to 9999, the years that a WARC date can hold.
LATEST_TIME = 253402300799
# The index of one capture.
CAPTURE = "archive string, seq long, url_key string, time long, id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, offset long"
NAMES = [c.split()[0] for c in CAPTURE.split(", ")]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Host labels from the last to the first, then the rest, so that a site's pages sort together."""
    _, _, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):]


def warc_record(row_id: int | None, url: str | None, time: int, payload: bytes, digest: str, original: int | None) -> bytes:
    """One record with its closing line breaks; a revisit keeps the HTTP head and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: <urn:capture:{'' if row_id is None else row_id}>",
             f"WARC-Date: {(EPOCH + timedelta(seconds=time)).isoformat()}Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="".join(chr(c) for c in range(0x21, 0x7F) if chr(c) != "%") + "%"))
    if original is not None:
        lines += [f"WARC-Refers-To: <urn:capture:{original}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   time: Column | None = None) -> None:
    """Write one record per row to archives in a new folder.

    Of rows with equal payloads the one with the largest id keeps the payload
    and the others refer to it; rows that share that id all keep it, and rows
    without an id always keep theirs.  Null payloads are empty ones.  ``time``
    is the capture time in seconds since 1970; without it, captures are timed
    a second apart in order of their ids.  Times outside the years 1970 to
    9999 become the nearest one inside.
    """
    row_id = F.col(id_col).cast("long")
    rows = pages.select(row_id.alias("id"), F.col(url_col).alias("url"),
                        F.least(F.greatest(F.coalesce(time if time is not None else row_id, F.lit(0)).cast("long"), F.lit(0)), F.lit(LATEST_TIME)).alias("time"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stored(repeated.drop("n"), "payload-originals"), "digest", "left").select(
        "id", "url", "time", "payload", F.when(F.col("id") < F.col("original"), F.col("original")).alias("original"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            ids, urls, times, _, originals = [c.to_pylist() for c in batch.columns]
            for i, payload in enumerate(batch.column("payload").cast(pa.binary())):
                body = payload.as_py()
                records.append(warc_record(ids[i], urls[i], times[i], body, base32_sha1(body), originals[i]))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(records)], pa.binary())], ["content"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(records)], pa.binary())], ["content"])

    write_blobs(rows.mapInArrow(work, "content binary"), path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """(url_key, time, id, url, payload_bytes, digest, type, refers_to, offset) of each record."""
    at = 0
    number = lambda urn: int(urn[len("<urn:capture:"):-1] or -1) if urn else None
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        head = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        length = int(head["Content-Length"])
        block = content[end + 4:end + 4 + length]
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and (len(payload) != size or base32_sha1(payload) != digest):
            raise ValueError(f"damaged record at byte {at}")
        url = head.get("WARC-Target-URI")
        seconds = (datetime.fromisoformat(head["WARC-Date"].removesuffix("Z")) - EPOCH) // timedelta(seconds=1)
        row_id = number(head["WARC-Record-ID"]) if head["WARC-Record-ID"] != "<urn:capture:>" else None
        yield url_key(url), seconds, row_id, url, size, digest, head["WARC-Type"], number(head.get("WARC-Refers-To")), at
        at = end + 4 + length + 4


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of its match, so a new head replays one path only."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for i in range(len(runs)):
            self.replay(i)

    def replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node > 0:
            other = self.losers[node]
            if other < 0:  # the tree is being filled: wait for the opponent
                self.losers[node] = winner
                return
            if self.beats(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self.replay(winner)


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one key range of all runs; its rows come run by run, each sorted."""
    parts = list(batches)
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    runs: dict[str, list[tuple]] = {}
    keys = zip(*[rows.column(c).to_pylist() for c in ("archive", "url_key", "time", "id")])
    for i, (archive, key, time, row_id) in enumerate(keys):
        runs.setdefault(archive, []).append((key, time, row_id is not None, row_id or 0, i))
    order = [entry[-1] for entry in LoserTree([iter(run) for run in runs.values()])]
    yield from rows.take(pa.array(order, pa.int64())).combine_chunks().to_batches(max_chunksize=10_000)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives, in order of URL key, time and id over all partitions.

    Damaged records stop the job.  A partition holds index entries only.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                captures = sorted(parse_archive(content.as_py()), key=lambda c: (c[0], c[1], c[2] is not None, c[2] or 0))
                columns = [[archive] * len(captures), range(len(captures)), *zip(*captures)]
                arrays = [pa.array(c, pa.string() if k.split()[1] == "string" else pa.int64()) for c, k in zip(columns, CAPTURE.split(", "))]
                yield pa.RecordBatch.from_arrays(arrays, NAMES)

    runs = stored(read_blobs(spark, path).mapInArrow(index, CAPTURE), "capture-runs")
    ranges = runs.repartitionByRange("url_key", "time", "id").sortWithinPartitions("archive", "seq")
    return ranges.mapInArrow(merge_runs, CAPTURE)


def run_warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and list the captures as read back from the archives."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return capture_history(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                               "refers_to", "url_key", F.timestamp_seconds("time").alias("captured_at"))
