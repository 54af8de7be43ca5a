"""Web archives (WARC) written by tasks, with an index that makes reads selective.

Writing yields one index row per record: file, offset, length, URL and digest.
A reader selects rows of that index first and then fetches only their bytes:
neighbouring records are read together, in file order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.binary_files import create, open_random

INDEX_COLUMNS = "record string, file string, offset long, length long, url string, digest string"
INDEX_ARROW = pa.schema([
    ("record", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ("url", pa.string()), ("digest", pa.string())])
RECORD_ARROW = pa.schema([
    ("record", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.string())])
# Index rows whose records start in the same stretch of a file go to one task together.
STRETCH_BYTES = 8 << 20
# Unwanted bytes that are read rather than skipped with a new request.
MOST_GAP = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(name: str, url: str, date: str, payload: bytes, digest: str, first: tuple[str, str] | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit of ``first`` (name, url) without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first else http + payload
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{first[0]}>",
                   "WARC-Refers-To-Target-URI": first[1]}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_bytes: int = 0,
) -> DataFrame:
    """Write a record for every page and return the index of what was written.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id becomes a response and the others revisit it; rows that repeat
    that id are responses too. A null payload counts as empty, a null URL as
    "about:blank". The index is stored beside the archives.
    """
    spark = pages.sparkSession
    known = pages.select(
        F.col(id_col).alias("id"),
        F.translate(F.coalesce(F.col(url_col), F.lit("about:blank")), "\r\n", "").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumn("sha", F.sha1(F.encode("payload", "UTF-8")))
    # Only payloads that occur more than once need a look-up; the page text stays out of this aggregate.
    first = known.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(
        F.min_by("url", "id").alias("first_url"), F.min("id").alias("first_id"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    linked = known.join(first, "sha", "left").withColumn("revisits", F.coalesce(F.expr("id <> first_id"), F.lit(False)))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, offset = "", None, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    uri, out = create(folder, ".warc.gz")
                payload = page["payload"].encode()
                digest = base32_sha1(payload)
                origin = (page["first_id"], page["first_url"]) if page["revisits"] else None
                record = _record(page["id"] or "", page["url"], date, payload, digest, origin)
                out.write(record)
                rows.append((page["id"], uri, offset, len(record), page["url"], digest))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX_ARROW)], schema=INDEX_ARROW)
        if out is not None:
            out.close()

    columns = [F.col("id").cast("string"), "url", "payload", "revisits", F.col("first_id").cast("string"), "first_url"]
    linked.select(*columns).mapInArrow(write, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload size and payload (empty for a revisit) of one record."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(h for h in http.decode().split("\r\n") if h.startswith("Content-Length: ")).split()[1])
    return fields, size, payload


def merged_ranges(records: list[tuple[int, int]], most_gap: int = MOST_GAP) -> list[list[tuple[int, int]]]:
    """Group (offset, length) pairs so that each group is fetched by one read."""
    groups: list[list[tuple[int, int]]] = []
    for offset, length in sorted(records):
        if groups and offset - sum(groups[-1][-1]) <= most_gap:
            groups[-1].append((offset, length))
        else:
            groups.append([(offset, length)])
    return groups


def read_records(selected: DataFrame) -> DataFrame:
    """Fetch the records of the ``selected`` index rows.

    One row per record: ``record`` (the page's id as text), ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``payload`` (null for revisits). A payload that does not match its digest
    raises an error.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch in batch.to_pylist():
                rows = []
                with open_random(stretch["file"]) as f:
                    for group in merged_ranges([(r["offset"], r["length"]) for r in stretch["records"]]):
                        start = group[0][0]
                        data = f.read_at(sum(group[-1]) - start, start)
                        for offset, length in group:
                            fields, size, payload = parse_record(data[offset - start : offset - start + length])
                            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                            revisit = fields["WARC-Type"] == "revisit"
                            if not revisit and base32_sha1(payload) != digest:
                                raise ValueError(f"damaged record at {offset} in {stretch['file']}")
                            name = lambda field: fields[field].removeprefix("<urn:page:").removesuffix(">")
                            rows.append({
                                "record": name("WARC-Record-ID") or None, "url": fields["WARC-Target-URI"],
                                "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
                                "refers_to": name("WARC-Refers-To") if revisit else None,
                                "payload": None if revisit else payload.decode()})
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)

    stretches = selected.groupBy("file", (F.col("offset") / STRETCH_BYTES).cast("long").alias("stretch")).agg(
        F.collect_list(F.struct("offset", "length")).alias("records"))  # at most one stretch of records
    # Tasks by the bytes to read; the index itself is so small that Spark would read all in one task.
    size = selected.agg(F.sum("length")).first()[0] or 0
    return stretches.select("file", "records").repartition(size // STRETCH_BYTES + 1).mapInArrow(
        fetch, "record string, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to string, payload string")
