"""Web archives (WARC) written and read as a table of record chunks.

A payload beyond the chunk length is stored as a first segment and continuation
segments, as the format provides, so no step after the source row holds a whole
long record. Reading returns one row for each record and chunk number, with the
payload's byte count and SHA-1 so far; the last row of a record has those of the
whole payload. Archives are written and read through Spark's own file access, so
they can lie in any store, and a failed task leaves no part of a file behind.

Each archive is one gzip stream. Spark reads such a file from its start in one
task, which keeps the segments of a record in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

VERSION = "WARC/1.1"
LINE = "\r\n"

CHUNKS = ("record string, target string, type string, refers_to string, chunk int, last boolean, "
          "data string, bytes long, digest string")


def payload_text(payload: str | Column) -> Column:
    return F.coalesce(F.col(payload) if isinstance(payload, str) else payload, F.lit(""))


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``__refers_to``: for a page whose payload another page with a larger key
    also has, the largest such key; else null.

    Payloads below ``least_bytes`` never refer to another. Rows that share the
    largest key all keep their payload, and so do rows whose keys are all null.
    """
    text = payload_text(payload)
    marked = pages.withColumns({"__sha1": F.sha1(text), "__bytes": F.octet_length(text)})
    repeated = (marked.where(F.col("__bytes") >= least_bytes).groupBy("__sha1", "__bytes")
                .agg(F.max(key).alias("__kept"), F.count("*").alias("__copies"))
                .where("__copies > 1").drop("__copies"))
    return (marked.join(repeated, ["__sha1", "__bytes"], "left")
            .withColumn("__refers_to", F.when(~F.col(key).eqNullSafe(F.col("__kept")), F.col("__kept")))
            .drop("__sha1", "__bytes", "__kept"))


def _segments(payload: str, chunk_chars: int) -> Iterator[str]:
    """Pieces of the payload, none of which holds the text that begins a record."""
    at = 0
    while True:
        end = min(len(payload), at + chunk_chars)
        marker = payload.find(VERSION, at, end)
        if marker >= 0:
            end = marker + len("WARC")
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def _header_text(value: str) -> str:
    """A URL that fits in one header line and can't look like the start of a record."""
    return value.replace("\r", "%0D").replace("\n", "%0A").replace(VERSION, "WARC%2F1.1")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record(fields: list[tuple[str, object]], block: str) -> str:
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields),
             f"Content-Length: {len(block.encode())}", "", block, ""]
    return LINE.join(lines)


def _records(key, url: str | None, payload: str, refers_to, date: str, chunk_chars: int) -> Iterator[str]:
    name = "" if key is None else key
    sha1, size, pieces = hashlib.sha1(), 0, 0
    for piece in _segments(payload, chunk_chars):
        data = piece.encode()
        sha1.update(data)
        size += len(data)
        pieces += 1
    http = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {size}", "", ""])
    common = [("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{_digest(sha1)}")]
    if url is not None:
        common.append(("WARC-Target-URI", _header_text(url)))
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<urn:page:{name}>"), *common,
                       ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                       ("Content-Type", "application/http; msgtype=response")], http)
        return
    for n, piece in enumerate(_segments(payload, chunk_chars), 1):
        if n == 1:
            fields = [("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:page:{name}>"), *common,
                      ("Content-Type", "application/http; msgtype=response")]
        else:
            fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{name}:{n}>"),
                      ("WARC-Segment-Origin-ID", f"<urn:page:{name}>"), ("WARC-Date", date)]
        if pieces > 1:
            fields.append(("WARC-Segment-Number", n))
        if n == pieces > 1:
            fields.append(("WARC-Segment-Total-Length", len(http) + size))
        yield _record(fields, http + piece if n == 1 else piece)


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str,
                   date: str, least_bytes: int = 0, chunk_chars: int = 1 << 20) -> None:
    """Write one record per row of ``pages`` to gzip archives in the folder ``path``.

    ``date`` is the capture time, like 2024-05-01T00:00:00Z. A null payload is an
    empty one. Of pages with equal payloads the one with the largest key is a
    response and the others revisit it (see ``with_revisits``).
    """
    columns = with_revisits(pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), payload_text(payload).alias("payload")),
        "key", "payload", least_bytes).select(
        F.col("key").cast("string"), "url", "payload", F.col("__refers_to").cast("string").alias("refers_to"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[str]:
        for batch in batches:
            rows = batch.astype(object).where(batch.notna(), None)
            for row in rows.itertuples(index=False):
                yield from _records(row.key, row.url, row.payload, row.refers_to, date, chunk_chars)

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _bundled(records(batches), len):
            yield pd.DataFrame({"value": part})

    columns.mapInPandas(tables, "value string").write.option("lineSep", LINE).option(
        "compression", "gzip").text(path)


def _bundled(rows: Iterable, size: Callable[[object], int], most: int = 4 << 20) -> Iterator[list]:
    """Rows in lists of about ``most`` characters, so that none holds much more than one long row."""
    part, held = [], 0
    for row in rows:
        part.append(row)
        held += size(row) + 100
        if held >= most:
            yield part
            part, held = [], 0
    if part:
        yield part


def _parse(text: str) -> tuple[dict[str, str], str]:
    head, _, rest = text.partition(LINE * 2)
    fields = dict(line.split(": ", 1) for line in head.split(LINE) if ": " in line)
    return fields, rest[:-2 * len(LINE)]


def _page(urn: str | None) -> str | None:
    return urn[len("<urn:page:"):-1] or None if urn else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as rows of ``record`` and ``chunk``, numbered from 1.

    ``bytes`` and ``digest`` (SHA-1 in base 32) cover the payload up to this
    chunk. A revisit is one row without data, with those of the payload it
    refers to. A response whose payload doesn't have the digest its header
    states fails the job. An empty folder of archives gives no rows.
    """
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        record = None
        for batch in batches:
            for text in batch["value"]:
                if not text:
                    continue
                fields, block = _parse(text)
                kind = fields["WARC-Type"]
                if kind != "continuation":
                    http, _, block = block.partition(LINE * 2)
                    size = int(http.rpartition("Content-Length: ")[2])
                    record = {"record": _page(fields["WARC-Record-ID"]), "target": fields.get("WARC-Target-URI"),
                              "type": kind, "refers_to": _page(fields.get("WARC-Refers-To")), "chunk": 0,
                              "bytes": 0}
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    sha1 = hashlib.sha1()
                if kind == "revisit":
                    record |= {"chunk": 1, "last": True, "data": None, "bytes": size, "digest": stated}
                else:
                    data = block.encode()
                    sha1.update(data)
                    done = record["bytes"] + len(data)
                    record |= {"chunk": record["chunk"] + 1, "last": done == size and (
                        "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields),
                        "data": block, "bytes": done, "digest": _digest(sha1)}
                    if record["last"] and record["digest"] != stated:
                        raise ValueError(f"record {record['record']} doesn't have its stated digest")
                yield dict(record)

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _bundled(chunks(batches), lambda row: len(row["data"] or "")):
            yield pd.DataFrame(part)

    return spark.read.option("lineSep", VERSION + LINE).text(path).mapInPandas(tables, CHUNKS)
