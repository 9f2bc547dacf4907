"""Web pages as WARC archives, found again by a capture index on two levels.

Every task writes its pages to an archive of its own, each record compressed by
itself.  The captures, sorted by address with the host's labels reversed, lie in
compressed blocks; a directory holds the first entry of each block.  A lookup
does a binary search in the directory, reads one block and in it finds the
place of the record, which is then read from the archive by its byte range.

Archives and index lie below one folder that all tasks reach, local or any that
Arrow can open.  A task that is run again writes new files; only files named by
what the task returned are ever read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.graphs import stored
from keyflow.llm.texts import bounded
from keyflow.session import new_work_dir

#: An archive is closed, and a new one begun, at this size in bytes.
ARCHIVE_BYTES = 1 << 30
#: Captures in an index block.
BLOCK_LINES = 3000
#: Records that lie closer than this are read at once, up to READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_CAPTURE = "key string, id long, url string, file string, offset long, length long"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def address_key(url: Column) -> Column:
    """An address as ``org,example,www)/path``, so that the pages of a host and its subdomains sort together; null counts as empty."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", "")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))
    return F.regexp_replace(key, r"[\x00-\x20\x7F]", "+")


def _in_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _new_file(folder: str, kind: str) -> tuple[str, pa.NativeFile]:
    """A file name of its own for each attempt of a task."""
    system, path = _in_folder(folder)
    system.create_dir(f"{path}/{kind}", recursive=True)
    name = f"{kind}/{uuid.uuid4().hex}.{kind}.gz"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


_NAMES = ("key", "id", "url", "file", "offset", "length")
_KINDS = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())


# ---- archives -----------------------------------------------------------------------------------

def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": str(len(block))}).items() if value is not None]
    return zlib.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 6, 31)


def _name_of(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a compressed record: a response, or a revisit of one with the same payload, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = refers_to is not None
    return _record({
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": _name_of(page), "WARC-Date": date,
        "WARC-Target-URI": url and "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "WARC-Profile": _SAME_PAYLOAD if again else None, "WARC-Refers-To": _name_of(refers_to) if again else None,
        "Content-Type": "application/http;msgtype=response"}, http if again else http + payload)


def parsed_record(data: bytes) -> dict:
    """What a compressed record holds; a revisit has no payload of its own, but says its size and digest."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    named = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    headers = named(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page_of = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    again = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not again and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not have its digest")
    return {"page_id": page_of(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"], "refers_to": page_of(headers.get("WARC-Refers-To")),
            "payload_bytes": int(named(http)["Content-Length"]), "payload_digest": digest, "payload": None if again else payload}


def write_archives(pages: DataFrame, folder: str, *, date: str, least: int = 0) -> DataFrame:
    """Write each of pages(page_id, url, html) as a record and return where the records lie.

    Of pages with equal payloads of at least `least` bytes, the one with the
    largest page_id is a response and the others revisit it.  Rows that repeat
    this page_id are responses too.  A null html is an empty payload, and a
    page without an id only ever revisits one that has an id.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("*", address_key(F.col("url")).alias("key"), F.unhex(F.sha1("text")).alias("digest"))
    # Only payloads that occur again have a row here; adaptive execution splits a very common one.
    again = rows.where(F.octet_length("text") >= least).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(again.select("digest", "last"), "digest", "left").select(
        "page_id", "url", "text", "key", F.expr("if(page_id is null or page_id < last, last, null)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, offset = "", None, 0
        for batch in bounded(batches):
            out = []
            for key, page, url, text, refers_to in zip(*(batch.column(c).to_pylist() for c in ("key", "page_id", "url", "text", "refers_to"))):
                if file is None or offset >= ARCHIVE_BYTES:
                    if file:
                        file.close()
                    name, file = _new_file(folder, "warc")
                    offset = file.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, 
                                               "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                size = file.write(page_record(page, url, text.encode(), refers_to, date))
                out.append((key, _LOWEST if page is None else page, url, name, offset, size))
                offset += size
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), _KINDS)], list(_NAMES))
        if file:
            file.close()

    return stored(rows.mapInArrow(write, _CAPTURE), "captures")


# ---- the index ----------------------------------------------------------------------------------

def write_index(captures: DataFrame, folder: str, *, date: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures into files of compressed blocks, each with its directory at the end; return one row for each file."""
    stamp = "".join(c for c in date if c.isdigit())[:14]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, offset, directory, lines = "", None, 0, [], []

        def end_block() -> None:
            nonlocal offset, lines
            size = file.write(zlib.compress("".join(line for _, _, line in lines).encode(), 6, 31))
            directory.append((*lines[0][:2], offset, size))
            offset, lines = offset + size, []

        for batch in batches:
            if batch.num_rows and file is None:
                name, file = _new_file(folder, "cdx")
            for row in batch.to_pylist():
                place = {c: row[c] for c in _NAMES[1:]}
                lines.append((row["key"], row["id"], f"{row['key']} {stamp} {json.dumps(place)}\n"))
                if len(lines) == block_lines:
                    end_block()
        if file is not None:
            if lines:
                end_block()
            size = file.write(zlib.compress(json.dumps(directory).encode(), 6, 31))
            file.close()
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "id": directory[0][1], "file": name, "offset": offset, "length": size}])

    by = ["key", "id"]
    return stored(captures.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(write, "key string, id long, file string, offset long, length long"), "capture-index")


def find_captures(addresses: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Where the records of addresses(url, page_id) lie: url, page_id, file, offset, length.

    Without a column page_id, all captures of an address are found.  Repeated
    addresses are looked up once.
    """
    of_page = "page_id" in addresses.columns
    files = sorted(tuple(r) for r in index.select("key", "id", "file", "offset", "length").collect())  # as many as tasks wrote
    asked = addresses.select(F.col("url").cast("string").alias("url"), (F.col("page_id") if of_page else F.lit(None)).cast("long").alias("id")).distinct()
    asked = asked.withColumn("key", address_key(F.col("url")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _in_folder(folder)

        @lru_cache(maxsize=2)
        def opened(name: str) -> pa.NativeFile:
            return system.open_input_file(f"{path}/{name}")

        unpacked = lambda name, offset, size: zlib.decompress(opened(name).read_at(size, offset), 31).decode()

        @lru_cache(maxsize=2)
        def directory(number: int) -> list[tuple]:
            return [tuple(x) for x in json.loads(unpacked(*files[number][2:]))]

        @lru_cache(maxsize=2)
        def block(number: int, at: int) -> list[tuple]:
            lines = unpacked(files[number][2], *directory(number)[at][2:]).split("\n")[:-1]
            return [(line.split(" ", 1)[0], (place := json.loads(line.split(" ", 2)[2]))["id"], place) for line in lines]

        def entries(first: tuple) -> Iterator[tuple]:
            """Entries from the given one on."""
            before = lambda sorted_rows: max(0, bisect_left(sorted_rows, first, key=lambda x: x[:2]) - 1)
            start = before(files)
            for number in range(start, len(files)):
                begin = before(directory(number)) if number == start else 0
                for at in range(begin, len(directory(number))):
                    rows = block(number, at)
                    yield from rows[bisect_left(rows, first, key=lambda x: x[:2]) :]

        for batch in batches:
            out = []
            for url, page, key in zip(*(batch.column(c).to_pylist() for c in ("url", "id", "key"))):
                first = (key, _LOWEST if page is None else page)
                last = first if of_page else (key, _HIGHEST)
                for *entry, place in entries(first):
                    if tuple(entry) > last:
                        break
                    if place["url"] == url:
                        out.append((url, None if place["id"] == _LOWEST else place["id"], place["file"], place["offset"], place["length"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, (_KINDS[2], _KINDS[1], *_KINDS[3:]))],
                                             ["url", "page_id", "file", "offset", "length"])

    by = ["key", "id"]
    return asked.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(find, "url string, page_id long, file string, offset long, length long")


def read_records(found: DataFrame, folder: str) -> DataFrame:
    """The records at the given places: page_id, record_type, refers_to, payload_bytes, payload_digest, payload.

    Places are read in the order of the archives, neighbours at once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _in_folder(folder)
        opened = lru_cache(maxsize=2)(lambda name: system.open_input_file(f"{path}/{name}"))

        def records(run: list[tuple]) -> pa.RecordBatch:
            name, begin, end = run[0][0], run[0][1], max(o + n for _, o, n in run)
            data = opened(name).read_at(end - begin, begin)
            return pa.RecordBatch.from_pylist([parsed_record(data[o - begin : o - begin + n]) for _, o, n in run], schema)

        run: list[tuple] = []
        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if run and (place[0] != run[0][0] or place[1] > run[-1][1] + run[-1][2] + GAP_BYTES or place[1] + place[2] - run[0][1] > READ_BYTES):
                    yield records(run)
                    run = []
                run.append(place)
        if run:
            yield records(run)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    stretch = F.expr("offset div 67108864")
    return found.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_report(pages: DataFrame, folder: str | None = None, *, date: str | None = None) -> DataFrame:
    """Archive all pages, find every one by the index and read its record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Rows that repeat a page give a record each.
    """
    folder = folder or new_work_dir(pages.sparkSession, "web-archive")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = write_index(write_archives(pages, folder, date=date), folder, date=date)
    found = find_captures(pages.select("url", "page_id"), index, folder)
    return read_records(found, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
