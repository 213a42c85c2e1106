"""Write web pages as WARC archives and read archives back in parallel.

A record of a WARC file tells its length, so records form a chain from the file's
start; a payload may hold anything, record headers included. To read a file in
blocks, each task looks for headers in its block and tells, for every candidate,
which place outside the block its successors lead to. Pointer jumping from the start
of each file then finds where the chain enters every block, and only records on the
chain are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions.scalars import utc_time
from feedrecon.llm.tables import preselected, read_table, stored
from feedrecon.session import shared_dir

MAGIC = b"WARC/1."
HEADER_END = b"\r\n\r\n"
RECORD_END = "\r\n\r\n"
BLOCK_BYTES = 32 << 20
MOST_TASKS = 50_000  # beyond that, a task reads several blocks
HEADER_BYTES = 1 << 16  # a first guess at a header's length; longer ones are read on
PACKED_BYTES, UNPACKED_BYTES = 1 << 16, 1 << 22  # of a compressed record, taken at once
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in UTF-8, in base32."""
    # Five hexadecimal digits are four of base 32, which conv writes as 0-9 and A-V.
    groups = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)), lambda i: F.lpad(
        F.conv(F.substring(F.sha1(text), i, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    Of records with equal payloads, the one with the largest page_id holds the
    payload; the others are revisits that refer to it. A null html is empty, and a
    null url leaves its header out. Records are dated by the time of writing. Rows that repeat a page_id are all written, each
    with its payload if it is the largest. Other columns are not read.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", base32_sha1(F.col("html")))
    shared = stored(pages.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "payloads")
    # Most payloads are unique; only the others need to meet their holder.
    alone, others = preselected(pages, shared, "digest")
    pages = alone.withColumn("holder", F.lit(None).cast("long")).unionByName(others.join(shared, "digest", "left"))

    revisit = F.col("page_id") < F.col("holder")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("page_id"))),
        line("WARC-Date", F.date_format(utc_time(F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        F.when(revisit, line("WARC-Refers-To", record(F.col("holder")))),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block)))
    # The end of a record is the writer's line separator.
    pages.select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value")).write.option(
        "lineSep", RECORD_END).text(path)


class _Archive:
    """One file, read by position."""

    magic = MAGIC

    def __init__(self, path: str):
        from pyarrow.fs import FileSystem

        system, name = FileSystem.from_uri(path)
        self._file = system.open_input_file(name)
        self.size = self._file.size()

    def read(self, start: int, length: int) -> bytes:
        return self._file.read_at(max(0, min(length, self.size - start)), start)

    def _header(self, at: int, data: bytes = b"", start: int = 0) -> tuple[dict[str, str], int, int] | None:
        """Fields of the header at ``at``, where its block begins and ends; None if there is no record."""
        text = data[at - start:at - start + HEADER_BYTES]
        while (end := text.find(HEADER_END)) < 0:
            if at + len(text) >= self.size or not text.startswith(MAGIC[:len(text)]):
                return None
            text += self.read(at + len(text), HEADER_BYTES + len(text))
        fields = _fields(text[:end])
        begin = at + end + len(HEADER_END)
        length = _length(fields) if text.startswith(MAGIC) else None
        return None if length is None or begin + length > self.size else (fields, begin, begin + length)

    def following(self, at: int, data: bytes, start: int) -> int | None:
        """The place after the record at ``at``; None if none starts there. ``data`` was read from ``start`` on."""
        header = self._header(at, data, start)
        return header and header[2] + len(RECORD_END)

    def record(self, at: int) -> tuple[dict[str, str], bytes, int] | None:
        """Fields and block of the record at ``at``, and the place after it."""
        if not (header := self._header(at)):
            return None
        fields, begin, end = header
        return fields, self.read(begin, end - begin), end + len(RECORD_END)


class _CompressedArchive(_Archive):
    """A file with every record compressed by itself, as the format recommends."""

    magic = b"\x1f\x8b\x08"

    def _member(self, at: int) -> Iterator[bytes | int]:
        """What the compressed member at ``at`` holds, in parts, and then its end; no end if it is none."""
        member, place = zlib.decompressobj(31), at
        try:
            while not member.eof:
                packed = member.unconsumed_tail or self.read(place, PACKED_BYTES)
                place += 0 if member.unconsumed_tail else len(packed)
                if not packed:
                    return
                yield member.decompress(packed, UNPACKED_BYTES)
        except zlib.error:
            return
        yield place - len(member.unused_data)

    def following(self, at: int, data: bytes, start: int) -> int | None:
        first, end = b"", None
        for end in self._member(at):
            if isinstance(end, bytes) and len(first) < len(MAGIC):
                first += end
                if not first.startswith(MAGIC[:len(first)]):
                    return None
        return end if isinstance(end, int) else None

    def record(self, at: int) -> tuple[dict[str, str], bytes, int] | None:
        parts = list(self._member(at))
        if not parts or isinstance(parts[-1], bytes):
            return None
        head, _, block = b"".join(parts[:-1]).partition(HEADER_END)
        fields = _fields(head)
        length = _length(fields)
        if length is None or not head.startswith(MAGIC) or len(block) != length + len(RECORD_END):
            return None
        return fields, block[:length], parts[-1]


def _fields(header: bytes) -> dict[str, str]:
    """The fields of a record's header, names in lower case."""
    found = re.findall(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", header.decode("utf-8", "replace"), re.M)
    return {name.lower(): value.strip() for name, value in found}


def _length(fields: dict[str, str]) -> int | None:
    """The length of a record's block; None if it is no number, or one beyond any file."""
    written = fields.get("content-length", "")
    return int(written) if written.isdecimal() and len(written) < 19 else None


def _open(path: str) -> _Archive:
    return (_CompressedArchive if path.endswith(".gz") else _Archive)(path)


def _exits(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """For every candidate header of a block: the first place outside the block that it leads to."""
    for batch in batches:
        for row in batch.to_pylist():
            archive = _open(row["path"])
            start, end = row["start"], min(row["start"] + block_bytes, archive.size)
            data = archive.read(start, end - start + len(archive.magic))
            places = [start + m.start() for m in re.finditer(re.escape(archive.magic), data) if start + m.start() < end]
            exits: dict[int, int] = {}
            for at in reversed(places):  # successors come first
                following = archive.following(at, data, start)
                # A place in this block that no record stands at ends a false chain.
                if following is not None and (following >= end or following in exits):
                    exits[at] = exits.get(following, following)
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([row["path"]] * len(exits), pa.string()), "at": pa.array(exits, pa.int64()),
                "exit": pa.array(exits.values(), pa.int64())})


def _records(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The records from each entry to the end of its block."""
    def rows(path: str, at: int) -> Iterator[dict]:
        archive = _open(path)
        end = at - at % block_bytes + block_bytes
        while at < min(end, archive.size):
            record = archive.record(at)
            if record is None:
                raise ValueError(f"{path} is broken at byte {at}")
            fields, block, following = record
            yield {"path": path, "at": at, "headers": list(fields.items()), "block": block}
            at = following

    kind = pa.schema([("path", pa.string()), ("at", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
                      ("block", pa.binary())])
    for batch in batches:
        for entry in batch.to_pylist():
            some, size = [], 0
            for row in rows(entry["path"], entry["at"]):
                some.append(row)
                size += len(row["block"])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(some, kind)
                    some, size = [], 0
            yield pa.RecordBatch.from_pylist(some, kind)


def read_archives(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All records of the WARC files in ``path``: path, at, headers (names in lower case) and block.

    Files whose name ends in .gz have each record compressed by itself. Whatever a payload
    holds, it is no record; a file whose chain of records breaks fails the job.
    """
    files = stored(spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length"), "files")
    longest, total = files.agg(F.max("length"), F.sum(F.ceil(F.col("length") / block_bytes))).first()
    # A task per block; the rows that name them are few and small, and would else be put into one.
    tasks = min(total or 1, MOST_TASKS)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("start"))
    jumps = stored(blocks.repartition(tasks).mapInArrow(
        partial(_exits, block_bytes=block_bytes), "path string, at long, exit long"), "jumps")

    # Each round doubles how many blocks a jump crosses and how far the entries reach.
    entries = files.select("path", F.lit(0).cast("long").alias("at"))
    for _ in range((-(-(longest or 0) // block_bytes) - 1).bit_length()):
        ahead = entries.join(jumps, ["path", "at"]).select("path", F.col("exit").alias("at"))
        entries = stored(entries.union(ahead).distinct(), "entries")
        onward = jumps.select("path", F.col("at").alias("exit"), F.col("exit").alias("further"))
        jumps = stored(jumps.join(onward, ["path", "exit"], "left").select(
            "path", "at", F.coalesce("further", "exit").alias("exit")), "jumps")
    return entries.repartition(tasks).mapInArrow(
        partial(_records, block_bytes=block_bytes), "path string, at long, headers map<string,string>, block binary")


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each record's payload; of a revisit, as its headers tell them."""
    for batch in batches:
        sizes, digests = [], []
        for headers, block in zip(batch.column(1).to_pylist(), batch.column(2)):
            fields, block = dict(headers), block.as_buffer()
            head = bytes(block[:HEADER_BYTES]).partition(HEADER_END)[0]
            if fields["warc-type"] == "revisit":
                sizes.append(int(re.search(rb"(?i)^content-length:\s*(\d+)", head, re.M)[1]))
                digests.append(fields["warc-payload-digest"].removeprefix("sha1:"))
            else:
                payload = memoryview(block)[len(head) + 4:]
                sizes.append(len(payload))
                digests.append(base64.b32encode(hashlib.sha1(payload).digest()).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                                          *batch.columns[3:]],
                                         ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and return what the archives hold of each: payload, record type and reference."""
    spark = pages.sparkSession
    path = shared_dir(spark, "archives")
    write_archives(pages, path)
    page = lambda name: F.regexp_extract(F.col("headers")[name], "<urn:page:(.*)>", 1).cast("long")
    return read_archives(spark, path).select(
        page("warc-record-id").alias("page_id"), "headers", "block", F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to")).mapInArrow(
        _payloads, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """What archives of all pages of ``folder`` hold of each."""
    return archived(read_table(spark, folder, "pages"))
