"""Web archives as Zstandard files: one frame for each WARC record, and a dictionary in front.

An archive begins with a skippable frame that holds the dictionary for all frames after it, so short
pages compress well and each record can still be read alone. Pages with equal content are stored
once; the others are revisit records that point to it.

Spark writes the files itself, through its text writer. What that writer puts after each value is
an empty skippable frame here, which every Zstandard reader passes over. A task that is repeated
leaves no half-written file behind.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed

DICTIONARY = 0x184D2A5D
SKIPPABLE = 0x184D2A50
EMPTY_FRAME = struct.pack("<II", SKIPPABLE, 0).decode("ascii")
NAME = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")
FIELDS = "archive string, offset long, record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary, fault string"
CHUNK = 1 << 15
BATCH_BYTES = 8 << 20


def train_dictionary(pages: DataFrame, text_col: str, id_col: str, samples: int = 400, most: int = 16_384) -> bytes:
    """A dictionary of about 100 KB, learnt on the driver from the first ``most`` characters of about ``samples`` pages; empty if they are too few."""
    share = min(1.0, samples / max(pages.count(), 1))
    chosen = pages.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < share * (1 << 40)).select(F.substring(text_col, 1, most).alias("text"))
    chosen = chosen.where("text <> ''").limit(2 * samples)  # rows of one id come together
    try:
        return zstandard.train_dictionary(100_000, [r.text.encode() for r in chosen.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(name: str, uri: str | None, taken: str, digest: str, size: int, body: bytes | None, refers_to: str | None) -> bytes:
    """One WARC record; ``body`` is left out of a revisit, whose HTTP header still tells its full ``size``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + (body or b"")
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": taken,
        "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]|") if uri else name,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, text_col: str = "html", uri_col: str = "url", id_col: str = "page_id", least: int = 1000, taken: datetime | None = None) -> None:
    """Write one record for each row of ``pages`` into Zstandard archives in the new folder ``path``.

    Of pages whose content is equal and has ``least`` bytes or more, the one with the largest id is
    stored and the others refer to it. Null content is empty. A row without an id is stored under an
    empty name, unless its content stands under an id; rows that repeat the largest id are all stored.
    """
    date = (taken or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    words = train_dictionary(pages, text_col, id_col)
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), body.alias("body"), F.sha1(body).alias("digest"), F.octet_length(body).cast("long").alias("size"))
    # Written once, so that the join below deals out both sides by itself and can split a digest that many pages share.
    stored = checkpointed(records.where(F.col("size") >= least).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = records.join(stored, "digest", "left").select(
        F.concat(F.lit(NAME), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("name"), "uri", "digest", "size",
        F.when(~again, F.col("body")).alias("body"), F.when(again, F.concat(F.lit(NAME), F.col("first").cast("string"))).alias("refers_to"),
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        lead = [struct.pack("<II", DICTIONARY, len(words)) + words] if words else []
        for batch in batches:
            made, size = lead, 0
            for row in zip(*(batch.column(c) for c in ("name", "uri", "digest", "size", "body", "refers_to"))):
                name, uri, digest, n, content, refers_to = (x.as_py() for x in row)
                made.append(pack.compress(_record(name, uri, date, digest, n, content, refers_to)))
                size += len(made[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])
                    made, size = [], 0
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])
            lead = [] if batch.num_rows else lead

    written = rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    written.write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(path)


def _frames(data: memoryview) -> Iterator[tuple[int, bytes | str]]:
    """Place and content of each frame; a text in place of the content says why the rest can't be read."""
    unpack, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == SKIPPABLE:
            if magic == DICTIONARY and at == 0:
                words = bytes(data[8 : 8 + size])
                if words[:4] == zstandard.FRAME_HEADER:
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at += 8 + size
            continue
        frame, start, parts = unpack.decompressobj(), at, []
        try:
            while not frame.eof and at < len(data):
                piece = data[at : at + CHUNK]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield start, f"unreadable frame: {error}"
            return
        if not frame.eof:
            yield start, "the archive ends within a frame"
            return
        yield start, b"".join(parts)


def _parsed(record: bytes) -> dict:
    """The fields of one record; ``fault`` names the first thing wrong with it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    kind = fields.get("warc-type")
    out = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": kind, "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/1."):
        return out | {"fault": "no WARC version line"}
    if missing := [k for k in NEEDED if not fields.get(k)]:
        return out | {"fault": "missing " + ", ".join(missing)}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"fault": f"Content-Length is {length}, the block has {len(rest) - 4} bytes"}
    payload, size = rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = [line.partition(b":")[2].strip() for line in http.split(b"\r\n")[1:] if line.lower().startswith(b"content-length:")]
        size = int(told[0]) if told and told[0].isdigit() else None
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if method == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    if kind == "revisit":
        return out | {"payload_bytes": size, "payload_digest": digest.lower() or None}
    found = hashlib.sha1(payload).hexdigest()
    fault = "the payload doesn't match its digest" if method == "sha1" and digest.lower() != found else None
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found, "fault": fault}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the Zstandard archives under ``path``.

    Names come without their angle brackets, and digests as hexadecimal SHA-1. A revisit has the size
    and digest of the content that it refers to, and no payload. A damaged record has a ``fault`` and
    keeps what could be read; after an unreadable frame the rest of that archive is unknown and has no rows.
    A task reads one archive or several small ones as a whole, so archives should stay below about 1 GB.
    """
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in FIELDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for offset, record in _frames(memoryview(content.as_buffer())):
                    row = {"fault": record} if isinstance(record, str) else _parsed(record)
                    rows.append(row | {"archive": archive, "offset": offset} | ({} if with_payload else {"payload": None}))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, FIELDS)
