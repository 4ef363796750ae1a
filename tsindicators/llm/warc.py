"""Web archive files: writing pages as WARC records and reading them back.

A payload that occurred before is stored once and referred to. Long payloads
are split into segments, records of their own that name the first one; readers
bring the segments of a record together, check the total length and undo the
chunked transfer framing.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from io import BufferedReader

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.llm.corpus import folder, read_corpus
from tsindicators.session import scratch_path

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Kinds of records that hold pages, or parts of them.
PAGE_RECORDS = ("response", "revisit", "continuation")
COLUMNS = ["page_id", "record_id", "kind", "refers_to", "segment", "total", "size", "digest", "block"]
SCHEMA = (
    "page_id long, record_id string, kind string, refers_to string, segment int, total long, size long, "
    "digest string, block binary"
)


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[a : a + size] for a in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if end + 2 + size > len(body):
            raise ValueError("a chunk is longer than the body")
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response with its framing undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One compressed WARC record."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def records(page: tuple, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    page_id, url, html, digest, first = page
    name = f"<urn:page:{page_id}:{digest[:32]}>"
    shared = {"X-Page-ID": page_id, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}"}
    shared = {k: None if v is None else "".join(str(v).splitlines()) for k, v in shared.items()}
    if first is not None and first != page_id:
        original = f"<urn:page:{first}:{digest[:32]}>"
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Refers-To": original, "WARC-Profile": REVISIT}
        yield record(fields | shared, HTTP)
        return
    block = HTTP + chunked(html)
    pieces = [block[a : a + segment_bytes] for a in range(0, len(block), segment_bytes)]
    many = len(pieces) > 1
    yield record({"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Segment-Number": 1 if many else None} | shared, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None,
        }
        yield record(fields | shared, piece)


def read_records(stream: BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{fields.get('warc-record-id')}: the record ends early")
        yield fields, block


def write_archives(pages: DataFrame, target: str, segment_bytes: int = 32_768, min_shared: int = 100) -> list[str]:
    """Write every page as WARC records; the names of the files.

    Of equal payloads of ``min_shared`` bytes or more, the one with the smallest
    page id is stored and the others refer to it. A null html counts as empty.
    Pages without id are never referred to, nor do they refer to others.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    firsts = (
        rows.where(F.octet_length("html") >= min_shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    placed = rows.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = folder(target)
        store.create_dir(place, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{place}/{name}", compression=None) as sink:
            for batch in batches:
                numbers = batch[["page_id", "first"]].astype("Int64").astype(object)
                numbers = numbers.where(numbers.notna(), None)
                columns = (numbers["page_id"], batch["url"], batch["html"], batch["digest"], numbers["first"])
                for page in zip(*columns, strict=True):
                    known = page if page[0] is not None else (*page[:4], None)
                    for r in records(known, segment_bytes):
                        sink.write(r)
        yield pd.DataFrame({"name": [name]})

    return sorted(r.name for r in placed.mapInPandas(write, "name string").collect())


def parsed(fields: dict[str, str], block: bytes) -> tuple:
    """A row for a record; the block is kept only where other segments belong to it."""
    kind = fields["warc-type"]
    name = fields.get("warc-segment-origin-id", fields["warc-record-id"])
    page = fields.get("x-page-id")
    total = fields.get("warc-segment-total-length")
    row = [page and int(page), name, kind, fields.get("warc-refers-to")]
    if "warc-segment-number" in fields:
        return (*row, int(fields["warc-segment-number"]), total and int(total), None, None, block)
    if kind == "revisit":
        return (*row, None, None, None, None, None)
    payload = payload_of(block)
    return (*row, None, None, len(payload), hashlib.sha256(payload).hexdigest(), None)


def reassemble(group: pd.DataFrame) -> pd.DataFrame:
    """One response from its segments, in order of their numbers.

    Repeated segments, from pages stored twice, count once. Missing segments
    or a wrong total length are errors.
    """
    group = group.drop_duplicates("segment").sort_values("segment")
    block = b"".join(group["block"])
    if list(group["segment"]) != list(range(1, len(group) + 1)) or group["total"].max() != len(block):
        raise ValueError(f"{group['record_id'].iloc[0]}: segments are missing")
    payload = payload_of(block)
    row = (group["page_id"].iloc[0], group["record_id"].iloc[0], "response", None, None, None)
    out = pd.DataFrame([(*row, len(payload), hashlib.sha256(payload).hexdigest(), None)], columns=COLUMNS)
    return out


def read_archives(spark: SparkSession, target: str, files: list[str]) -> DataFrame:
    """Every page of the archives with size and digest of its payload, read from the records.

    Records about the archive or the requests are passed over. Pages that other
    tools have stored have no ``page_id``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = folder(target)
        for batch in batches:
            for name in batch["name"]:
                with store.open_input_stream(f"{place}/{name}", compression=None) as source:
                    rows = []
                    for fields, block in read_records(BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)):
                        if fields["warc-type"] in PAGE_RECORDS:
                            rows.append(parsed(fields, block))
                        if len(rows) == 1000:
                            yield pd.DataFrame(rows, columns=COLUMNS)
                            rows = []
                    yield pd.DataFrame(rows, columns=COLUMNS)

    names = spark.createDataFrame([(n,) for n in files], "name string").repartition(max(1, len(files)))
    found = names.mapInPandas(read, SCHEMA).checkpoint()
    segments = found.where("segment is not null")
    copies = segments.where("segment = 1").groupBy("record_id").count().withColumnRenamed("record_id", "of")
    rebuilt = segments.groupBy("record_id").applyInPandas(reassemble, SCHEMA)
    rebuilt = rebuilt.join(copies, F.col("record_id") == F.col("of")).withColumn("n", F.explode(F.sequence(F.lit(1), "count")))
    responses = found.where("segment is null and kind = 'response'").unionByName(rebuilt.select(*COLUMNS))
    columns = ["page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest")]
    stored = responses.select(*columns, F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    originals = responses.select(
        F.col("record_id").alias("of"), F.col("page_id").alias("original"), "size", "digest"
    ).dropDuplicates(["of"])
    revisits = found.where("kind = 'revisit'").select("page_id", F.col("refers_to").alias("name"))
    resolved = revisits.join(originals, F.col("name") == F.col("of")).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.lit("revisit").alias("record_type"),
        F.col("original").alias("refers_to"),
    )
    return stored.unionAll(resolved)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored pages as archives in the shared folder and list what the archives hold."""
    target = scratch_path(spark, "archives")
    return read_archives(spark, target, write_archives(read_corpus(spark, base_dir, "pages"), target))
