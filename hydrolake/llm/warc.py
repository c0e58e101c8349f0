"""WARC archives: one gzip member per record, written and read record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text import cut_lineage, hint_if_small
from hydrolake.session import run_dir, ship_package

RECORD_URN = "urn:page:"
BROADCAST_ROWS = 500_000
END = b"\r\n\r\n"
RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
)


class WarcError(ValueError):
    """An archive that is cut short, wrongly framed or altered."""


def base32_digest(hex_digest: str) -> str:
    """A digest as WARC headers write it: upper-case base32."""
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.

    A revisit holds the HTTP header alone, whose Content-Length still gives
    the full payload's size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD_URN}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base32_digest(hashlib.sha1(block).hexdigest())}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode()) + pack.compress(block + END) + pack.flush()


class _Member:
    """The decompressed bytes of one gzip member, taken from a stream piece by piece."""

    def __init__(self, stream: BinaryIO, rest: bytes) -> None:
        self.stream, self.raw, self.data = stream, rest, b""
        self.unpack = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress a little further; false at the member's end."""
        if self.unpack.eof:
            return False
        self.raw = self.raw or self.stream.read(65536)
        if not self.raw:
            raise WarcError("the archive ends inside a record")
        self.data += self.unpack.decompress(self.raw, 1 << 20)
        self.raw = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.data:
            if not self.more():
                raise WarcError("a header has no end")
        found, self.data = self.data.split(mark, 1)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes in pieces."""
        while size:
            if not self.data and not self.more():
                raise WarcError("a record is shorter than its Content-Length")
            piece, self.data = self.data[:size], self.data[size:]
            size -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO, with_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order, each checked against its lengths and digests.

    Memory holds a piece of a record at a time, unless ``with_payload`` asks
    for whole payloads (None for revisits).
    """
    rest = b""
    while rest := rest or stream.read(65536):
        member = _Member(stream, rest)
        head = _fields(member.until(END))
        whole, payload, kept, http = hashlib.sha1(), hashlib.sha1(), [], b""
        in_http = True
        for piece in member.take(int(head["content-length"])):
            whole.update(piece)
            if in_http:
                http += piece
                if END not in http:
                    continue
                http, piece = http.split(END, 1)
                in_http = False
            payload.update(piece)
            if with_payload:
                kept.append(piece)
        if b"".join(member.take(len(END))) != END or member.data or (member.more() and member.data):
            raise WarcError("a record is longer than its Content-Length")
        while member.more():
            pass
        rest = member.raw
        revisit = head["warc-type"] == "revisit"
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if base32_digest(whole.hexdigest()) != head["warc-block-digest"].removeprefix("sha1:") or (
            not revisit and base32_digest(payload.hexdigest()) != digest
        ):
            raise WarcError(f"{head['warc-record-id']} does not match its digest")
        number = lambda name: int(head[name].strip("<>").removeprefix(RECORD_URN)) if name in head else None
        yield {
            "page_id": number("warc-record-id"),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": number("warc-refers-to"),
            "payload_bytes": int(_fields(http)["content-length"]),
            "payload_digest": digest,
            "payload": b"".join(kept) if with_payload and not revisit else None,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive every page under ``folder`` (a shared path or object-store URI).

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest id is stored; the others become revisits of it.  A null
    payload is empty, a null address is left out.  Returns the finished files
    (``file``, ``records``); an empty table gives none.  Ids are unique longs:
    a row delivered twice is written twice.

    The payloads stay where they are read unless more than ``BROADCAST_ROWS``
    different ones repeat.

    Each task attempt writes a file of its own name, and only the files of
    successful attempts are listed, so lost executors leave no double records.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("sha1")
    originals = cut_lineage(shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    placed = rows.join(hint_if_small(originals, originals.count(), BROADCAST_ROWS), "sha1", "left").select(
        "page_id",
        "url",
        "payload",
        "sha1",
        F.when(
            (F.col("page_id") != F.col("first")) & (F.octet_length("payload") >= least_revisit_bytes), F.col("first")
        ).alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        file, records = f"{base}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(file, compression=None) as out:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    refers = None if pd.isna(page.refers_to) else int(page.refers_to)
                    out.write(encode_record(page.page_id, page.url, page.payload, base32_digest(page.sha1), refers, date))
                    records += 1
        yield pd.DataFrame({"file": [file], "records": [records]})

    # Ids stay whole numbers on their way through pandas, which has no null long.
    as_text = placed.withColumn("refers_to", F.col("refers_to").cast("string"))
    return cut_lineage(as_text.mapInPandas(write, "file string, records long").where("records > 0"))


def read_archives(files: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of the listed archives (column ``file``), one task per file."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch["file"]:
                with store.open_input_stream(file, compression=None) as stream:
                    held: list[dict] = []
                    size = 0
                    for record in read_records(stream, with_payload):
                        held.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size > 4_000_000:
                            yield _frame(held)
                            held, size = [], 0
                    if held:
                        yield _frame(held)

    spread = files.repartition(max(1, files.count()), "file")
    records = spread.mapInPandas(read, RECORD_FIELDS + ", payload binary")
    return records if with_payload else records.drop("payload")


def _frame(records: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(records).astype({"refers_to": "Int64"})


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return run_dir(pages.sparkSession, "warc")
