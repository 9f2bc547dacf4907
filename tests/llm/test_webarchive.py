"""Archives written and read back, against the pages they were made from."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from keyflow.llm import webarchive
from keyflow.llm.webarchive import archive_report, find_captures, read_records, write_archives, write_index

DATE = "2026-03-01T00:00:00Z"
# Made-up pages: equal payloads, odd addresses, repeated rows.
PAGES = [(i, f"https://www.example.{'org' if i % 3 else 'com'}/{i % 5}/{i}", f"<p>page {i % 40}</p>") for i in range(200)]
PAGES += [(900 + i, "http://hot.example.org/", "<b>same</b>") for i in range(60)]
PAGES += [(1001, None, None), (1002, "", ""), (1003, "no scheme\n at all", "x\r\n\r\ny"), (1004, "HTTPS://Ünï.example:8080?q=1#a", "\0   é" * 5000),
          (1005, "http://a.example/", "twice"), (1005, "http://a.example/", "twice"), (None, "http://a.example/", "twice"), (None, "http://b.example/", "alone"), (1006, "http://b.example", "once")]


def expected(pages, least=0):
    payload = lambda html: (html or "").encode()
    last = {}
    for page, _, html in pages:
        if page is not None:
            last[payload(html)] = max(page, last.get(payload(html), page))
    rows = []
    for page, _, html in pages:
        to = last.get(payload(html)) if len(payload(html)) >= least else None
        again = to is not None and (page is None or page < to)
        rows.append((page, len(payload(html)), b32encode(sha1(payload(html)).digest()).decode(), "revisit" if again else "response", to if again else None))
    return sorted(rows, key=str)


def table(spark, pages):
    return spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, key string, id int").repartition(4)


def test_every_page_comes_back_through_the_index(spark, monkeypatch, work):
    monkeypatch.setattr(webarchive, "ARCHIVE_BYTES", 4000)
    assert sorted(map(tuple, archive_report(table(spark, PAGES), work).collect()), key=str) == expected(PAGES)


def test_lookups_by_address_find_all_its_captures_across_blocks_and_files(spark, work):
    captures = write_archives(table(spark, PAGES), work, date=DATE, least=5)
    index = write_index(captures.repartition(3), work, date=DATE, block_lines=7)
    asked = spark.createDataFrame([("http://hot.example.org/",), ("http://hot.example.org/",), ("https://nowhere.example/",), (PAGES[7][1],), (None,)], "url string")
    found = find_captures(asked, index, work)
    assert sorted(r.page_id for r in found.collect()) == [7, *range(900, 960), 1001]
    records = {r.page_id: r for r in read_records(found, work).collect()}
    assert records[959].payload == b"<b>same</b>" and records[900].payload is None and records[900].refers_to == 959
    assert records[1001].record_type == "response" and records[1001].payload == b""


def test_archives_are_standard_files(spark, work, tmp_path):
    write_archives(table(spark, PAGES[:3]), work, date=DATE)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").iterdir())
    assert data.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 3 and data.endswith(b"\r\n\r\n")
    assert b"WARC-Target-URI: https://www.example.com/0/0\r\n" in data


def test_a_damaged_payload_is_noticed():
    record = gzip.decompress(webarchive.page_record(1, "http://a.example/", b"payload", None, DATE))
    with pytest.raises(ValueError):
        webarchive.parsed_record(gzip.compress(record.replace(b"payload\r\n\r\n", b"pay1oad\r\n\r\n")))


def test_an_empty_table_gives_no_rows(spark, work):
    assert archive_report(table(spark, PAGES[:1]).limit(0), work).collect() == []
