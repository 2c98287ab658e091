"""Web archives (WARC) of stored pages, and their globally ordered capture index.

Pages are written as WARC records by Spark's text writer: a record is one
"line" and the two empty lines behind it are the separator. Of equal payloads
one is stored, the others refer to it. Each archive file read back gives one
run of captures sorted by URL key and time. The runs are cut at common
borders, and each range of keys is merged from its slices with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobscope.llm.storage import stored
from jobscope.plans.workspace import run_dir

#: Captures per merged range; a task merges one range at a time.
RANGE_CAPTURES = 200_000
#: Keys that are looked at to place the borders between ranges.
BORDER_SAMPLES = 20_000
#: Captures per row of a run.
RUN_ROWS = 5_000

CAPTURE = pa.struct(
    {
        "url_key": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)
RUNS = pa.schema({"archive": pa.string(), "part": pa.int64(), "captures": pa.list_(CAPTURE)})
SLICES = pa.schema({"key_range": pa.int64(), "captures": pa.list_(CAPTURE)})
HISTORY = pa.schema([pa.field("key_range", pa.int64()), pa.field("place", pa.int64()), *CAPTURE])


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, five hex digits (four base32 digits) at a time."""
    hashed = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(hashed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Writes a WARC record for every row of ``pages`` (page_id, url, html) to gzip files in ``folder``.

    The payload is the HTML in UTF-8, null being empty. Of records whose
    payloads are equal and have at least ``min_revisit_bytes``, the one with
    the largest page_id is a response with the payload and the others are
    revisits that name it. Rows repeated with the same page_id are all written
    and all of the same type. Pages carry no fetch time, but their ids grow as
    they arrive, so an id stands for its second.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    # Payloads travel once, by page; only digests meet by content, so a payload that many pages share gathers nowhere.
    digests = rows.select("page_id", "digest", F.octet_length("html").alias("bytes"))
    first = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    revisits = (
        digests.filter(F.col("bytes") >= min_revisit_bytes)
        .join(first, "digest").filter(F.col("page_id") != F.col("response"))
        .select("page_id", "digest", "response").distinct()
    )
    known = rows.join(revisits, ["page_id", "digest"], "left")
    is_revisit = F.col("response").isNotNull()
    line = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit("\r\n"))
    size = F.octet_length("html").cast("string")
    http = F.concat(line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"), line("Content-Length: ", size), F.lit("\r\n"))
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("html")))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    seconds = F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(4_000_000_000)))
    record = F.concat(
        line("WARC/1.1"),
        line("WARC-Type: ", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID: ", page(F.col("page_id"))),
        line("WARC-Date: ", F.date_format(seconds, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI: ", F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "%20")),
        line("WARC-Payload-Digest: sha1:", F.col("digest")),
        F.when(
            is_revisit,
            F.concat(
                line("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                line("WARC-Refers-To: ", page(F.col("response"))),
            ),
        ).otherwise(F.lit("")),
        line("Content-Type: application/http; msgtype=response"),
        line("Content-Length: ", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    known.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", 20_000).text(folder)


def url_key(url: str) -> str:
    """Sort key of a URL: host parts from the top level down, then path and query; no scheme, port, www or fragment."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.split("#")[0], flags=re.IGNORECASE)
    host, slash, path = re.match(r"([^/?]*)(/?)(.*)", rest, re.DOTALL).groups()
    host = re.sub(r"^www\d*\.", "", host.rpartition("@")[2].lower())
    return ",".join(reversed(re.sub(r":\d*$", "", host).split("."))) + ")" + (slash or "/") + path


def _records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked file, headers and block of every record of an archive."""
    with gzip.open(io.BytesIO(content)) as stream:
        at = 0
        while version := stream.readline():
            headers, start, at = {}, at, at + len(version)
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no record starts at {start}: {version[:40]!r}")
            while (line := stream.readline()) not in (b"\r\n", b""):
                at += len(line)
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            block = stream.read(int(headers["content-length"]))
            stream.read(4)
            at += len(line) + len(block) + 4
            yield start, headers, block


def _capture(archive: str, offset: int, headers: dict[str, str], block: bytes) -> dict:
    number = lambda uri: int(n) if (n := uri.removeprefix("<urn:page:").rstrip(">")) else None
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    return {
        "url_key": url_key(headers["warc-target-uri"]),
        "captured_at": headers["warc-date"],
        "page_id": number(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "payload_bytes": int(head.rpartition(b":")[2]) if revisit else len(payload),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:") if revisit else b32encode(hashlib.sha1(payload).digest()).decode(),
        "record_type": headers["warc-type"],
        "refers_to": number(headers["warc-refers-to"]) if revisit else None,
        "archive": archive,
        "offset": offset,
    }


def capture_order(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is not None, page or 0


def merge_runs(runs: Sequence[Sequence[dict]]) -> Iterator[dict]:
    """Merges sorted runs with a loser tree: each step replays one path of matches, from the last winner up."""
    k = len(runs)
    heads = [(0, capture_order(r[0])) if r else (1,) for r in runs]
    at = [0] * k
    losers = [-1] * max(k, 1)
    for run in range(k):
        winner, node = run, (run + k) >> 1
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node >>= 1
        losers[node] = winner
    while k and heads[losers[0]] < (1,):
        winner = losers[0]
        yield runs[winner][at[winner]]
        at[winner] += 1
        heads[winner] = (0, capture_order(runs[winner][at[winner]])) if at[winner] < len(runs[winner]) else (1,)
        node = (winner + k) >> 1
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node >>= 1
        losers[0] = winner


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of the archives in ``folder``: archive, part and captures, sorted over the parts of an archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                name = path.rpartition("/")[2]
                found = sorted((_capture(name, *record) for record in _records(content.as_py())), key=capture_order)
                for part, i in enumerate(range(0, len(found), RUN_ROWS)):
                    yield pa.RecordBatch.from_pylist([{"archive": name, "part": part, "captures": found[i : i + RUN_ROWS]}], RUNS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(run, from_arrow_schema(RUNS))


def capture_history(runs: DataFrame) -> DataFrame:
    """All captures in one order by URL key, time and page: key_range, place (in the range) and the capture's columns."""
    runs = stored(runs, "capture-runs")
    total = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    ranges, step = -(-total // RANGE_CAPTURES), max(1, total // BORDER_SAMPLES)
    # The rate falls as the captures grow in number, so the sample doesn't grow with them.
    chosen = lambda c: F.pmod(F.xxhash64(c["archive"], c["offset"]), F.lit(step)) == 0
    sample = runs.select(F.explode(F.filter("captures", chosen)).alias("c")).select("c.url_key", "c.captured_at", "c.page_id")
    keys = sorted(capture_order(r.asDict()) for r in sample.collect()) if ranges > 1 else []
    borders = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                captures = row["captures"]
                # Only borders between the run's first and last capture cut it.
                low, high = (bisect_right(borders, capture_order(captures[i])) for i in (0, -1))
                ends = [bisect_left(captures, border, key=capture_order) for border in borders[low:high]]
                for key_range, (a, b) in enumerate(zip([0, *ends], [*ends, len(captures)]), low):
                    if a < b:
                        yield pa.RecordBatch.from_pylist([{"key_range": key_range, "captures": captures[a:b]}], SLICES)

    def merge(table: pa.Table) -> pa.Table:
        key_range = table.column("key_range")[0].as_py() if table.num_rows else 0
        ordered = merge_runs(table.column("captures").to_pylist())
        return pa.Table.from_pylist([{"key_range": key_range, "place": i, **c} for i, c in enumerate(ordered)], HISTORY)

    cuts = runs.mapInArrow(cut, from_arrow_schema(SLICES))
    return cuts.groupBy("key_range").applyInArrow(merge, from_arrow_schema(HISTORY))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` as archives and returns the capture history read back from them.

    Without ``folder`` the archives go below the session's shared folder. An
    empty table gives an empty history.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return capture_history(read_runs(pages.sparkSession, folder))
