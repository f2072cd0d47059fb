"""Write web pages as WARC archives and read such archives back, both in parallel.

Every record is a gzip member of its own. The reader needs no index and no start of file:
Spark deals out byte ranges, and each task looks for gzip's magic bytes in its range. What
follows a magic is a candidate; it is a record if it inflates and starts with a WARC header.
A task owns the records that start in its range. The magic can also occur by chance inside a
record, about once in 16 MB, and then cuts it in two: the parts are joined again, in the task
or, where a range ends between them, in a second small step.

Files whose names end in .gz, as most archives' do, are read as they are too, but Spark gives each
to one task, which takes it as a stream. Any other name lets a large file be divided.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import map_batches, read
from orderlens.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
WARC = b"WARC/"
RECORD_ID = "urn:page:"
#: Keeps Spark from inflating files named .gz by itself, which would hide where records start.
#: The second setting has two names: Hadoop's own, and the one in the Hadoop client that Spark ships.
AS_STORED = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _packed(data: bytes) -> bytes:
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with headers only."""
    name = lambda i: f"<{RECORD_ID}{'' if i is None else i}>"
    uri = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return _packed("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with equal payloads, the one with the largest id is written in full; the others
    become revisits of it. A null page counts as empty. Pages without id are always written
    in full.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    # Only ids and digests meet by digest, where one payload may hold much of the table.
    ids = pages.select("page_id", "sha1").where("page_id is not null")
    newest = ids.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    revisits = ids.join(newest, "sha1").where("page_id <> refers_to").distinct()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "sha1", "refers_to")))
        packed = [
            _record(page, url, payload, base64.b32encode(bytes.fromhex(sha1)).decode(), refers, date)
            for page, url, payload, sha1, refers in rows
        ]
        return pa.record_batch({"member": pa.array(packed, pa.binary())})

    members = map_batches(pages.join(revisits, ["page_id", "sha1"], "left"), work, "member binary")
    # Spark's text writer puts a separator behind each row: an empty gzip member does no harm.
    members.select(F.col("member").cast("string")).write.options(
        encoding="ISO-8859-1", lineSep=_packed(b"").decode("latin-1")
    ).text(path)


class _Member:
    """A gzip member that arrives in parts and must hold a WARC record or nothing."""

    def __init__(self) -> None:
        self.inflate, self.parts, self.data = zlib.decompressobj(31), [], b""

    def add(self, part: bytes) -> bool:
        """Take the next part; whether the member is complete. Raises ``zlib.error``."""
        data = self.data + self.inflate.decompress(part)
        if not data.startswith(WARC[: len(data)]):
            raise zlib.error("no WARC header")
        self.data = data
        self.parts.append(part)
        return self.inflate.eof


def _members(spark: SparkSession, path: str, whole: bool) -> DataFrame:
    """Complete members (their content), or the parts of members that a range's end cuts."""
    between = spark.read.options(encoding="ISO-8859-1", lineSep=MAGIC.decode("latin-1"), **AS_STORED).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.col("value").cast("binary").alias("part"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, member, out = None, None, []
        nth = 0

        def part_of(begins: bool, parts: list[bytes]) -> None:
            """Leave parts of a member to the step that joins them across ranges."""
            nonlocal nth
            nth += 1
            if parts and not whole:
                out.append((*here, nth, begins, b"".join(parts)))

        for batch in batches:
            for file, start, part in zip(*(batch[c].to_pylist() for c in ("file", "range", "part"))):
                if (file, start) != here:
                    if member:
                        part_of(True, member.parts)
                    here, member = (file, start), None
                    if start == 0:  # what stands before a file's first magic
                        if part:
                            raise ValueError(f"{file} does not start with a gzip member")
                        continue
                part = MAGIC + part
                if member:
                    try:
                        complete = member.add(part)
                    except zlib.error:  # it only looked like one; this part may begin the next
                        part_of(False, member.parts)
                        member = None
                if not member:
                    member = _Member()
                    try:
                        complete = member.add(part)
                    except zlib.error:  # a chance magic in a member of the range before
                        part_of(False, [part])
                        member = None
                        continue
                if complete:
                    if whole and member.data:
                        out.append((*here, nth, True, member.data))
                    member = None
            if out:
                yield _rows(out)
                out = []
        if member:
            part_of(True, member.parts)
        if out:
            yield _rows(out)

    return between.mapInArrow(run, "file string, range long, nth long, begins boolean, data binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"file": pa.string(), "range": pa.int64(), "nth": pa.int64(), "begins": pa.bool_(), "data": pa.binary()}
    return pa.record_batch({n: pa.array(v, kind) for (n, kind), v in zip(kinds.items(), zip(*rows))})


def _head(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) up to the first empty line, and what follows."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _parsed(content: bytes) -> tuple:
    if not content.startswith(WARC):
        raise ValueError("a gzip member holds no WARC record")
    warc, rest = _head(content)
    http, payload = _head(rest[: int(warc["content-length"])])
    digest, size = warc.get("warc-payload-digest", "").removeprefix("sha1:"), int(http.get("content-length", 0))
    if warc["warc-type"] == "response":
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    name = lambda key: warc[key].strip("<>") if key in warc else None
    return name("warc-record-id"), warc["warc-type"], name("warc-refers-to"), warc.get("warc-target-uri"), digest, size, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of HTTP captures under ``path``, from byte ranges in parallel.

    Returns ``record_id``, ``record_type``, ``refers_to`` (a record id, for revisits),
    ``url``, ``payload_digest`` and ``payload_bytes`` (of the payload found, or as a revisit
    states them) and ``payload`` (empty for revisits). A folder without records gives no rows.
    """
    parts = _members(spark, path, whole=False)
    order = Window.partitionBy("file").orderBy("range", "nth")  # a few parts per range at most
    joined = (
        parts.withColumn("member", F.sum(F.col("begins").cast("int")).over(order))
        .groupBy("file", "member").agg(F.sort_array(F.collect_list(F.struct("range", "nth", "data"))).alias("p"))
        .select(F.col("p.data").alias("data"))
    )

    def inflate(batch: pa.RecordBatch) -> pa.RecordBatch:
        whole = [zlib.decompress(b"".join(parts), 31) for parts in batch["data"].to_pylist()]
        return pa.record_batch({"data": pa.array(whole, pa.binary())})

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        rows = zip(*(_parsed(content) for content in batch["data"].to_pylist()))
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(rows, kinds)], names=names)

    members = _members(spark, path, whole=True).select("data").union(map_batches(joined, inflate, "data binary"))
    return map_batches(
        members, work,
        "record_id string, record_type string, refers_to string, url string, payload_digest string, "
        "payload_bytes long, payload binary",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and describe every record read back from the archives."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(read(spark, folder, "pages"), path)
    page = lambda c: F.substring(c, len(RECORD_ID) + 1, 20).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
