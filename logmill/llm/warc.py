"""Web archives: pages written as WARC files, and the records of WARC files read back.

Payloads may hold anything, even text that looks like a record.  So the reader notes every place that
could start a record, with the place where its successor would start, and follows these links from the
start of the file by pointer jumping.  Only what the start reaches is a record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.storage import stored
from logmill.operators.joins import checked_broadcast
from logmill.session import ship_package

#: About how large each written file gets.  Readers hold a file at a time in memory.
FILE_BYTES = 32 << 20

_END = "\r\n\r\n"
_START = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*(?=\r\n)", re.IGNORECASE)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32: every 5 hexadecimal digits make 4 of base32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as WARC 1.1 files to the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest ``page_id`` is a
    response; the others are revisits of it, without the payload.  Smaller payloads are always written out.
    A null ``html`` is an empty payload and a null ``url`` an empty one.  Pages without an id, and rows
    that repeat the response's id, are responses.  ``date`` is every record's date.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    described = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    groups = described.groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    groups = stored(groups, "payloads")
    total = groups.agg(F.sum(F.col("size") * F.col("n")), F.sum("n")).first()
    per_file = max(1, int(FILE_BYTES * (total[1] or 1) / max(total[0] or 1, 1)))
    copied = groups.filter((F.col("n") > 1) & (F.col("size") >= least_bytes)).select(F.col("digest").alias("same"), "first")
    copied, _ = checked_broadcast(copied)

    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    rows = rows.join(copied, F.col("digest") == F.col("same"), "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    size = F.octet_length("html").cast("string")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page("page_id")),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Payload-Length", size),
        F.when(revisit, header("WARC-Refers-To", page("first"))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(revisit, "0").otherwise(size)),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    # The two line ends that close a record are the text writer's separator.
    rows.select(record).write.option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path)


def record_starts(data: bytes) -> tuple[list[tuple[int, int, int]], bool]:
    """``(header, payload, end)`` offsets of each true record of a file, and whether they cover it all."""
    found = []
    for match in _START.finditer(data):
        body = data.find(_END.encode(), match.start()) + len(_END)
        length = _LENGTH.search(data, match.start(), body - 2) if body >= len(_END) else None
        if length:
            found.append((match.start(), body, body + int(length[1])))
    starts = np.array([s for s, _, _ in found], np.int64)
    after = np.array([e + len(_END) for _, _, e in found], np.int64)
    n = len(found)
    # The successor's number; n stands for the end of the chain.
    jump = np.append(np.searchsorted(starts, after), n)
    jump[:n][(jump[:n] < n) & (starts[np.minimum(jump[:n], n - 1)] != after)] = n
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and starts[0] == 0
    for _ in range(max(n, 1).bit_length()):  # after each round, twice as many steps are behind
        reached[jump[reached]] = True
        jump = jump[jump]
    records = [found[i] for i in np.flatnonzero(reached[:n])]
    return records, (records[-1][2] + len(_END) if records else 0) == len(data)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    headers_type = pa.map_(pa.string(), pa.string())
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data = content.as_py()
            records, whole = record_starts(data)
            if not whole:
                raise ValueError(f"{path}: after {len(records)} records, something else follows or the file is cut short")
            for i in range(0, len(records), 1000):
                part = records[i : i + 1000]
                headers = []
                for start, body, _ in part:
                    lines = data[start : body - len(_END)].decode("utf-8", "replace").split("\r\n")[1:]
                    headers.append([(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * len(part)),
                        pa.array([start for start, _, _ in part], pa.int64()),
                        pa.array([list(dict(h).items()) for h in headers], headers_type),
                        pa.array([data[body:end] for _, body, end in part], pa.binary()),
                    ],
                    names=["path", "offset", "headers", "payload"],
                )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files: ``path``, ``offset``, ``headers`` and ``payload``.

    ``headers`` has lower-case names; of a repeated one the last value counts.  A file that isn't a
    whole chain of records fails the job: nothing is skipped silently.  An empty file has no records.
    A task holds one file at a time, so files should stay well below its memory.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse, "path string, offset long, headers map<string,string>, payload binary")
