"""WARC files written, damaged and read back, on pages made up for the tests."""

from __future__ import annotations

import glob
import gzip
import os

from careflow.llm import fixity, warc_files
from careflow.session import work_dir

BODIES = ["", None, "é" * 5000, "\r\n", "a\r\n\r\nb", "\r\n\r\n\r\n", "x\r", "\r\r\n\r\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1"]


def new_folder(spark, label):
    """A new local folder, without the scheme that Spark gives its checkpoint folder."""
    return work_dir(spark, label).removeprefix("file:")


def archives(spark, bodies, archive_bytes=1 << 30):
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nWARC-Type: no" if i % 5 else None, b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    folder = new_folder(spark, "warc-files")
    records = fixity.warc_records(pages, archive_bytes)
    warc_files.write_archives(records, folder)
    return folder, records


def test_records_return_whole(spark):
    folder, records = archives(spark, BODIES * 40, 60_000)
    read = warc_files.read_archives(spark, folder).collect()
    assert {(int(r["archive"]), r["offset"], bytes(r["record"])) for r in read} == {
        (r["archive"], r["offset"], r["record"].encode()) for r in records.collect()}
    assert len(glob.glob(f"{folder}/*/*.gz")) == len({r["archive"] for r in read}) > 1
    for r in read:
        page = int(r["headers"]["warc-record-id"][10:-1])
        assert bytes(r["record"][r["body_start"]:-4]) == (BODIES[page % len(BODIES)] or "").encode()
        assert r["headers"]["warc-type"] == "resource" and r["headers"]["warc-date"] == fixity.NO_DATE


def test_damage_in_a_file_is_located(spark):
    folder, _ = archives(spark, [f"page {i} " * 50 for i in range(200)])
    intact = warc_files.read_archives(spark, folder)
    tree = fixity.hash_tree(intact)
    data = gzip.decompress(open(glob.glob(f"{folder}/*/*.gz")[0], "rb").read())
    # Damaged on purpose: a letter of page 7, the stated length of page 50, and the end of the file.
    broken = data.replace(b"page 7 ", b"page ? ", 1)
    at = broken.index(b"Content-Length: ", broken.index(b"<urn:page:50>")) + 16
    broken = broken[:at] + b"9" + broken[at + 1: -100]
    copy = new_folder(spark, "warc-copy")
    os.makedirs(f"{copy}/archive=0")
    with gzip.open(f"{copy}/archive=0/copy.gz", "wb") as file:
        file.write(broken)
    found = fixity.damaged_records(tree, fixity.hash_tree(warc_files.read_archives(spark, copy))).join(intact, ["archive", "offset"])
    assert {(r["headers"]["warc-record-id"], r["damage"]) for r in found.collect()} == {
        (f"<urn:page:{i}>", "altered") for i in (7, 50, 199)}


def test_files_of_other_origin(spark):
    folder = new_folder(spark, "warc-other")
    os.makedirs(folder)
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\n\xff\x00\r\n\r\n\r\n"
    with open(f"{folder}/a.warc.gz", "wb") as file:
        file.write(gzip.compress(record) + gzip.compress(record))
    with open(f"{folder}/b.warc.gz", "wb") as file:
        file.write(gzip.compress(b"lost bytes\r\n\r\n" + record))
    found = [(r["archive"], r["offset"], r["headers"].get("warc-type"), bytes(r["record"])) for r in warc_files.read_archives(spark, folder).collect()]
    assert sorted(found, key=str) == [
        ("a.warc.gz", 0, "response", record), ("a.warc.gz", len(record), "response", record),
        ("b.warc.gz", 0, None, b"lost bytes\r\n\r\n"), ("b.warc.gz", 14, "response", record)]
