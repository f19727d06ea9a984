"""Archives written and read back; the pages are made up for the test."""

from __future__ import annotations

import glob
import hashlib

import pytest
import zstandard

from stockflow.llm import warc

BIG = "<p>ö\r\n\r\nWARC/1.1</p>" * 20
PAGES = [(5, "http://a.example/x y\n", BIG), (3, None, BIG), (9, "http://b.example", BIG), (4, "u", "small"), (2, "u", "small"),
         (7, "u", None), (8, "u", ""), (None, "u", BIG), (6, "u", "x" * 3_000_000), (9, "http://b.example", BIG)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('archive')}/one"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    return folder, warc.write_archive(pages, folder)


def test_round_trip(spark, archive):
    rows = warc.read_archive(spark, archive[0]).collect()
    got = sorted((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows)
    wanted = []
    for key, _, html in PAGES:
        data = (html or "").encode()
        again = html == BIG and key not in (None, 3)
        wanted.append((str(key or ""), "revisit" if again else "response", "3" if again else None, len(data), hashlib.sha256(data).hexdigest()))
    assert got == sorted(wanted)
    assert next(r for r in rows if r.record_id == "3").payload == BIG.encode()


def test_single_records_and_plain_stream(spark, archive):
    folder, index = archive
    rows = warc.read_records(index, folder, spark.createDataFrame([(4,), (6,), (77,)], "id long")).collect()
    assert {r.record_id: len(r.payload) for r in rows} == {"4": 5, "6": 3_000_000}
    total = 0
    for path in glob.glob(folder.removeprefix("file://") + "/*.zst"):
        with open(path, "rb") as file:
            total += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().count(b"WARC-Record-ID")
    assert total == len(PAGES)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"file://{tmp_path}/none")
    assert warc.read_archive(spark, f"file://{tmp_path}/none").collect() == []


def test_folders_are_named_as_spark_names_them(monkeypatch):
    asked = []
    monkeypatch.setattr(warc, "fs", type("Stores", (), {"FileSystem": type("Store", (), {"from_uri": staticmethod(asked.append)})}))
    for folder in ("s3a://bucket/one", "s3n://bucket/one", "s3://bucket/one", "file:///tmp/one"):
        warc.open_store(folder)
    assert asked == ["s3://bucket/one"] * 3 + ["file:///tmp/one"]
