"""Archives written and read back, against a plain dictionary of contents, and archives made by hand."""

import hashlib
import random
import struct
from collections import defaultdict

import pytest
import zstandard

from tablewright.llm import warc
from tablewright.session import work_path

SCHEMA = "page_id long, url string, html string, digest int"


def made_up_pages(n=300):
    """Invented pages, with copies, odd addresses, and missing values."""
    rng = random.Random(2)
    bodies = [f"<html><body>{' '.join(rng.choices(['tree', 'é', 'house', '漢字', 'road', chr(13) + chr(10)], k=rng.randint(1, 900)))}</body></html>" for _ in range(n // 3)]
    bodies += [None, "", "a" * 999, "a" * 1000, "é" * 500, "x\r\n\r\ny" * 300]
    return [(i, rng.choice([None, "", "http://made.up/a b\r\nX: 1", f"http://made.up/{i}?q=é"]), rng.choice(bodies), i) for i in range(n)]


def test_round_trip(spark):
    rows = made_up_pages()
    path = work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows) and not any(r.fault for r in found)
    groups = defaultdict(list)
    for i, _, html, _ in rows:
        groups[html or ""].append(i)
    by_id = {int(r.record_id.removeprefix(warc.NAME)): r for r in found}
    for i, url, html, _ in rows:
        data, row = (html or "").encode(), by_id[i]
        first = max(groups[html or ""])
        revisit = len(data) >= 1000 and i != first
        assert (row.record_type, row.refers_to) == (("revisit", f"{warc.NAME}{first}") if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload == (None if revisit else data)
        assert row.target_uri and "\n" not in row.target_uri
    light = warc.read_archives(spark, path, with_payload=False)
    assert light.where("payload is not null").count() == 0 and light.count() == len(rows)


def test_missing_and_repeated_ids(spark):
    text = "b" * 2000
    path = work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(None, None, text, 0), (3, None, text, 0), (3, None, text, 0), (1, None, text, 0), (None, None, None, 0)], SCHEMA), path)
    got = sorted((r.record_id, r.record_type) for r in warc.read_archives(spark, path).collect())
    assert got == [("urn:page:", "response"), ("urn:page:", "revisit"), ("urn:page:1", "revisit"), ("urn:page:3", "response"), ("urn:page:3", "response")]
    empty = work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), empty)
    assert warc.read_archives(spark, empty).count() == 0


def record(body=b"hello", length=None, kind="resource"):
    return f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(body) if length is None else length}\r\n\r\n".encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [None, False, True])
def test_archives_of_other_writers(tmp_path, spark, packed):
    """With no dictionary, a plain one and a compressed one; the damage is made up for the test."""
    samples = [record(b"word %d " % i * 40) for i in range(500)]
    words = zstandard.train_dictionary(4000, samples)
    pack = zstandard.ZstdCompressor(dict_data=words if packed is not None else None)
    lead = zstandard.compress(words.as_bytes()) if packed else words.as_bytes()
    data = struct.pack("<II", warc.DICTIONARY, len(lead)) + lead if packed is not None else b""
    good, short, other = (pack.compress(x) for x in (record(), record(length=9), b"no record"))
    data += good + short + struct.pack("<II", warc.SKIPPABLE + 3, 2) + b"??" + other + good
    folder = tmp_path / str(packed)
    folder.mkdir()
    (folder / "whole.warc.zst").write_bytes(data)
    (folder / "torn.warc.zst").write_bytes(data[:-5])
    (folder / "empty.warc.zst").write_bytes(b"")
    (folder / "broken.warc.zst").write_bytes(data + b"garbage after the last frame")
    rows = defaultdict(list)
    for r in warc.read_archives(spark, str(folder)).orderBy("offset").collect():
        rows[r.archive.rsplit("/", 1)[1].split(".")[0]].append((bytes(r.payload) if r.payload else None, (r.fault or "").split(":")[0].split(" is ")[0]))
    whole = [(b"hello", ""), (None, "Content-Length"), (None, "no WARC version line"), (b"hello", "")]
    assert rows == {"whole": whole, "torn": [*whole[:3], (None, "the archive ends within a frame")], "broken": [*whole, (None, "unreadable frame")]}
