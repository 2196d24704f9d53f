"""Web archives: pages written as WARC records, read back, and indexed in capture order."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path
from marketlens.sources.stored import materialize

LINE = "\r\n"
# A record ends with two line ends, which is what the text writer puts between rows.
RECORD_END = LINE * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = {
    "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "payload_bytes": pa.int64(),
    "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "archive": pa.string(),
    "record_offset": pa.int64(),
}
ENTRY_SCHEMA = (
    "url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string, record_offset bigint"
)


def warc_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """One text column ``record`` with a whole WARC record, but for its end, per page.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with
    the largest page_id is a response and the others are revisits of it.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", html.alias("payload"),
        F.octet_length(html).alias("size"), F.sha1(html).alias("digest"),
    )
    repeated = (
        marked.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    marked = marked.join(materialize(repeated, "repeated"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("response_id"), F.lit(False))
    # The HTTP head is kept in a revisit, so the payload's length can be read from either kind.
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("size").cast("string"), F.lit(LINE * 2),
    )
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    # Pages carry no capture time.  Their ids count the captures and stand for seconds.
    date = F.date_format(F.timestamp_seconds(F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    identity = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    target = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"), F.lit(LINE))
    refers = F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}{LINE}WARC-Refers-To: <urn:page:"), F.col("response_id"), F.lit(f">{LINE}")
    )
    return marked.select(
        F.concat(
            F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
            F.lit(f"{LINE}WARC-Record-ID: <urn:page:"), identity, F.lit(f">{LINE}WARC-Date: "), date, F.lit(LINE),
            F.coalesce(target, F.lit("")), F.when(revisit, refers).otherwise(""),
            F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
            F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
            F.octet_length(block).cast("string"), F.lit(LINE * 2), block,
        ).alias("record")
    )


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000, records_per_file: int = 500) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into the new folder ``path``."""
    writer = warc_records(pages, revisit_bytes).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def url_key(url: str | None) -> str:
    """A URL's sort key: its host's parts from the last to the first, then path and query; empty without a URL."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}" if host else (url or "").strip().lower()


def _page(value: str | None) -> int | None:
    number = re.search(r"<urn:page:(-?\d+)>", value or "")
    return int(number[1]) if number else None


def read_records(content: bytes) -> Iterator[tuple]:
    """(url_key, captured_at, page_id, payload bytes, digest, type, refers_to, offset) of an archive's records.

    A response's length and digest are those of the payload read; a damaged
    payload raises ValueError.
    """
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in content[at:body].decode("utf-8").split(LINE)[1:] if line)
        end = body + int(fields["Content-Length"])
        payload = content.index(b"\r\n\r\n", body, end) + 4
        size = int(re.search(rb"Content-Length: (\d+)", content[body:payload])[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = fields["WARC-Type"]
        if kind == "response" and (end - payload != size or hashlib.sha1(content[payload:end]).hexdigest() != digest):
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        page, refers = _page(fields["WARC-Record-ID"]), _page(fields.get("WARC-Refers-To"))
        yield url_key(fields.get("WARC-Target-URI")), fields["WARC-Date"], page, size, digest, kind, refers, at
        at = end + len(RECORD_END)


def _order(entry: tuple) -> tuple:
    """URL key, capture time, page; entries without a page first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each entry taken costs one match per level.

    Inner nodes keep the run that lost there; the overall winner is handed
    up.  A run that has ended loses against all others.
    """
    runs = [iter(run) for run in runs]
    if not runs:
        return

    def head(run: int) -> tuple:
        entry = next(runs[run], None)
        return (True,) if entry is None else (False, _order(entry), run, entry)

    size = len(runs)
    losers: list[tuple] = [()] * size
    winners = [()] * size + [head(run) for run in range(size)]
    for node in range(size - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, other) if one <= other else (other, one)
    winner = winners[1]
    while not winner[0]:
        run = winner[2]
        yield winner[3]
        winner, node = head(run), (run + size) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_index(spark, path: str) -> DataFrame:
    """Read the archives in ``path`` and list all captures, ordered by URL key, time and page.

    Each archive gives a sorted run of entries.  Ranges of the key are dealt
    to tasks, and each task merges its part of every run.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                found = [(*r[:7], archive, r[7]) for r in read_records(gzip.decompress(content.as_py()))]
                yield _batch(sorted(found, key=_order))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(entry[7], []).append(entry)
        merged = []
        # A shuffle may hand over a run in several pieces; sorting pieces that are in order costs one look at each entry.
        for entry in merge_runs([sorted(run, key=_order) for _, run in sorted(runs.items())]):
            merged.append(entry)
            if len(merged) == 10_000:
                yield _batch(merged)
                merged = []
        yield _batch(merged)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    runs = materialize(archives.select("path", "content").mapInArrow(entries, ENTRY_SCHEMA), "runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, ENTRY_SCHEMA)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = zip(*entries) if entries else [[]] * len(ENTRY)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ENTRY.values())], list(ENTRY))


def archive_pages(pages: DataFrame, path: str | None = None, revisit_bytes: int = 1000) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the index read back from the archives.

    One row per page, in capture order: url_key, captured_at, page_id,
    payload_bytes and payload_digest (of the whole UTF-8 payload),
    record_type, refers_to (the response that a revisit repeats), archive
    and record_offset (in the uncompressed archive).  A null html is an
    empty payload and a null url an empty key.  Other columns are not
    archived.  An empty table gives no rows.
    """
    spark = pages.sparkSession
    path = path or scratch_path(spark, "archives")
    write_archives(pages, path, revisit_bytes)
    return capture_index(spark, path)
