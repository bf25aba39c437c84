"""Archives are written and read back, with each payload held once."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from plover.llm.queries import archived_pages
from plover.llm.warc import read_archives, resolve_revisits, write_archives

SCHEMA = "page_id long, url string, html string, digest string, original string"
LOOKALIKE = "x\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: y\r\n" * 60 + "é漢\n"
PAGES = [
    (1, "u1", LOOKALIKE), (2, None, LOOKALIKE), (3, "u\r\nWARC-Type: x", LOOKALIKE), (4, "d", None), (5, "e", ""), (6, "f", ""),
    (7, "g", "a" * 999), (8, "h", "a" * 999), (9, "i", "é" * 500), (10, "j", "é" * 500), (10, "j", "é" * 500), (None, "k", "é" * 500),
    (11, "l", "b" * 3_000_000),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    groups, rows = defaultdict(list), []
    for page_id, _, html in pages:
        groups[(html or "").encode()].append(page_id)
    for payload, ids in groups.items():
        last = max(i for i in ids if i is not None)
        for i in ids:
            again = len(payload) >= 1000 and i is not None and i < last
            rows.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last if again else None))
    return sorted(rows, key=repr)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES], SCHEMA).repartition(4)
    path = f"{tmp_path}/archives"
    write_archives(pages, path)
    records = read_archives(spark, path)
    found = resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "original_page_id").collect()
    assert sorted(map(tuple, found), key=repr) == expected_records(PAGES)
    held = {r["page_id"]: bytes(r["payload"]).decode() for r in records.where("payload is not null").collect()}
    assert held == {i: html or "" for i, _, html in PAGES if i not in (1, 2, 9)}


def test_pages_of_a_folder(spark, tmp_path):
    spark.createDataFrame(PAGES[:9], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=repr) == expected_records(PAGES[:9])


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archives")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/archives")).count() == 0
