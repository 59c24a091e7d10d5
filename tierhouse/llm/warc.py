"""Web archives (WARC files): writing crawled pages, reading records, and assembling them into captures.

A capture is one visit of a page. The archive keeps it as several records (the request, the
response, and metadata about the visit), which name each other in ``WARC-Concurrent-To`` headers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.components import connected_components
from tierhouse.llm.tables import broadcast_if_small, new_folder, open_store, read_table, stored
from tierhouse.session import resolve_as_of

#: Bytes after which a task starts a new file, and bytes of records that a reader hands on at once.
FILE_BYTES = 1 << 30
BATCH_BYTES = 1 << 25
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Stands for the address of a page that has none; every record of a capture must name one.
NO_ADDRESS = "about:blank"
#: Records that hold what was captured; requests and metadata only accompany them.
CAPTURED = ("response", "revisit", "resource")

RECORD = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "http_head string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
)


def address(url: str | None) -> str:
    """``url`` fit for a header line: blanks, control characters and letters outside ASCII are percent-encoded."""
    return quote(url or NO_ADDRESS, safe="".join(map(chr, range(33, 127))))


def record(kind: str, record_id: str, content_type: str, block: bytes, headers: dict[str, str]) -> bytes:
    """One record, compressed by itself so that readers can start at any."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", **headers}
    lines |= {"Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _capture(page, name, date: str) -> bytes:
    """The records of one page. ``name`` gives the id of a record from its page's row number and its kind."""
    uri = address(page.url)
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page.digest)).decode()
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    held = {**common, "WARC-Payload-Digest": digest}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}\r\n\r\n".encode()
    captured = name(page.row, "response")
    if page.payload is None:
        held |= {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": f"<urn:uuid:{name(page.first_row, 'response')}>",
            "WARC-Refers-To-Target-URI": address(page.first_url),
        }
        response = record("revisit", captured, "application/http; msgtype=response", head, held)
    else:
        response = record("response", captured, "application/http; msgtype=response", head + page.payload, held)
    beside = {**common, "WARC-Concurrent-To": f"<urn:uuid:{captured}>"}
    try:
        site = urlsplit(uri)
    except ValueError:  # such as an unfinished IPv6 host
        site = urlsplit(NO_ADDRESS)
    path = (site.path or "/") + (f"?{site.query}" if site.query else "")
    ask = f"GET {path} HTTP/1.1\r\nHost: {site.netloc}\r\n\r\n".encode()
    about = "" if page.page_id is None else f"page_id: {page.page_id}\r\n"
    return b"".join(
        (
            record("request", name(page.row, "request"), "application/http; msgtype=request", ask, beside),
            response,
            record("metadata", name(page.row, "metadata"), "application/warc-fields", about.encode(), beside),
        )
    )


def _write_partition(folder: str, run_id: uuid.UUID, date: str):
    name = lambda row, kind: str(uuid.uuid5(run_id, f"{row} {kind}"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        out, written = None, 0
        for frame in frames:
            for page in frame.astype(object).where(frame.notna(), None).itertuples():
                if out is None or written >= FILE_BYTES:
                    if out:
                        out.close()
                    # A task that runs again writes files of its own; only those it reports count.
                    file, written = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{file.rpartition('/')[2]}", compression=None)
                    out.write(record("warcinfo", str(uuid.uuid4()), "application/warc-fields", b"format: WARC File Format 1.1\r\n", {"WARC-Date": date}))
                    yield pd.DataFrame({"file": [file]})
                records = _capture(page, name, date)
                out.write(records)
                written += len(records)
        if out:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns their paths as ``file``.

    Each page becomes a request, a response and a metadata record, which keeps the page_id. Of
    pages with equal payloads of at least ``least`` bytes, only that with the smallest page_id (NULL
    last, then the first row) stores the payload; the others are revisits that refer to it. A NULL
    html is an empty payload, a NULL url becomes ``about:blank``. Repeated rows are written each time.
    No pages make no files. ``pages`` should be read from files, so that rows are numbered alike
    when they are read again, and ``folder`` is one that all executors can write to.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", F.col("row").alias("first_row"), F.col("url").alias("first_url")))
    copied = rows.where(F.col("size") >= least).groupBy("digest").agg(first.alias("first"), F.count("*").alias("n"))
    copied = stored(copied.where("n > 1").select("digest", "first.first_row", "first.first_url"), "copied-payloads")
    revisit = F.coalesce((F.col("size") >= least) & (F.col("row") != F.col("first_row")), F.lit(False))
    rows = rows.join(broadcast_if_small(copied, 100_000), "digest", "left")
    rows = rows.withColumn("payload", F.when(~revisit, F.col("payload")))
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    date = resolve_as_of(spark).replace(" ", "T") + "Z"
    # Ids are text in Python, where a column with NULLs would turn into rounded numbers.
    rows = rows.withColumn("page_id", F.col("page_id").cast("string")).withColumn("first_row", F.col("first_row").cast("string"))
    return stored(rows.mapInPandas(_write_partition(folder, uuid.uuid4(), date), "file string"), "archives")


def parse_records(stream: BinaryIO) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers, with names in lower case, and block of every record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue  # between records
        headers = []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.append((name.strip().lower(), value.strip()))
        length = int(dict(headers)["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError(f"record {dict(headers).get('warc-record-id')} ends after {len(block)} of {length} bytes")
        yield headers, block


def _pairs(lines: str) -> dict[str, str]:
    return {n.strip().lower(): v.strip() for n, colon, v in (line.partition(":") for line in lines.splitlines()) if colon}


def describe(headers: list[tuple[str, str]], block: bytes) -> tuple:
    """A record as a row of ``RECORD``."""
    one = dict(headers)
    kind, content = one.get("warc-type"), one.get("content-type", "")
    head, payload = None, block
    if content.startswith("application/http"):
        start, _, payload = block.partition(b"\r\n\r\n")
        head = start.decode("utf-8", "replace")
    fields = _pairs(block.decode("utf-8", "replace")) if content.startswith("application/warc-fields") else None
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":  # its payload is stored elsewhere, but described here
        size = _pairs(head or "").get("content-length")
        size, digest = (int(size) if size else None), one.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload = None
    beside = [v for n, v in headers if n == "warc-concurrent-to"]
    return (
        *(one.get("warc-record-id"), kind, one.get("warc-target-uri"), one.get("warc-date"), beside),
        *(one.get("warc-refers-to"), head, fields, size, digest, payload),
    )


def read_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in ``files`` (file), as rows of ``RECORD``.

    Each task reads whole files, one record at a time. Payload sizes and digests are taken from the
    stored bytes, for revisits from their headers. ``payload`` is NULL for revisits, and for all
    records unless ``payloads`` is set. A damaged file fails the job.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame["file"]:
                store, path = open_store(file)
                held, size = [], 0
                with store.open_input_stream(path, compression=None) as raw:
                    for headers, block in parse_records(gzip.open(raw) if file.endswith(".gz") else io.BufferedReader(raw)):
                        row = describe(headers, block)
                        held.append(row if payloads else (*row[:-1], None))
                        size += len(block)
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(held, columns=columns).astype({"payload_bytes": "Int64"})
                            held, size = [], 0
                yield pd.DataFrame(held, columns=columns).astype({"payload_bytes": "Int64"})

    return files.select("file").mapInPandas(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: ``captured``, its record, with the ``requests`` and ``metadata`` records beside it.

    Records belong together when ``WARC-Concurrent-To`` headers link them, in whichever direction and
    over however many steps. If these link several responses, each is a capture and has all
    the records beside them. Requests and metadata that no response belongs to make a row whose ``captured`` is
    NULL. All records of one capture must fit a row. Records are read several times, so ``records`` should be stored.
    """
    links = records.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "record_id")
    joined = records.join(groups, "record_id", "left")
    keyed = joined.select(
        F.coalesce("component", "record_id").alias("capture"), "record_type", F.struct(*records.columns).alias("record")
    )
    of_kind = lambda kind: F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, F.col("record"))), _by_id)
    beside = keyed.where(F.col("record_type").isin("request", "metadata")).groupBy("capture")
    beside = beside.agg(of_kind("request").alias("requests"), of_kind("metadata").alias("metadata"))
    captured = keyed.where(F.col("record_type").isin(*CAPTURED)).select("capture", F.col("record").alias("captured"))
    return captured.join(beside, "capture", "full").drop("capture")


def _by_id(a: Column, b: Column) -> Column:
    a, b = a["record_id"], b["record_id"]
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and report, from these, what became of each page."""
    files = write_archives(read_table(spark, sf_dir, "pages"), new_folder(spark, "archives"))
    records = stored(read_records(files, payloads=False).drop("payload", "http_head"), "records")
    pages = assemble_captures(records).where("captured is not null").select(
        F.get("metadata", F.lit(0))["fields"]["page_id"].cast("long").alias("page_id"),
        *(f"captured.{c}" for c in ("payload_bytes", "payload_digest", "record_type", "record_id", "refers_to")),
        F.size("requests").alias("n_requests"),
    )
    pages = stored(pages, "captures")
    found = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    stored_pages = pages.where("record_type = 'response'")
    named = stored_pages.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_id"))
    revisits = pages.where("record_type = 'revisit'").join(named, "refers_to", "left").select(*found, F.col("first_id").alias("refers_to"))
    return stored_pages.select(*found, F.lit(None).cast("long").alias("refers_to")).union(revisits)
