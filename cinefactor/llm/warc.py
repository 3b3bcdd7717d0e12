"""Web archives (WARC 1.1): pages written as records, and records read back from files of any size.

Writing stores equal long payloads once; the other records revisit the first.

Reading splits a file wherever the record magic occurs, in parallel blocks, and
the magic may occur inside a payload as well. Every piece that starts like a
record therefore names the offset at which its successor must begin. Only what a
chain of such offsets reaches from the start of the file is a record. A task links
neighbouring pieces itself, so that just the ends of unbroken runs remain to be
followed by pointer jumping, which doubles its reach every turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinefactor.llm.storage import stored
from cinefactor.session import work_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
MIN_SHARED_BYTES = 1000


def write_pages(pages: DataFrame, path: str | None = None, date: str = "2026-01-01T00:00:00Z") -> str:
    """Write ``page_id, url, html`` rows as WARC files and return their folder.

    A record's payload is the page in UTF-8; a null page has an empty one. Of
    pages with equal payloads of at least 1,000 bytes the one with the largest
    id is a response and the others are revisits that refer to it. Rows that
    repeat that id are responses too, and rows without an id never are referred to.
    """
    path = path or work_dir(pages.sparkSession, "archive")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                        F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    shared = rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest", "size").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1 and first_id is not null")
    rows = rows.join(stored(shared.drop("pages"), "shared-payloads"), ["digest", "size"], "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))

    def line(name: str, *value) -> list:
        return [F.lit(f"{name}: "), *value, F.lit("\r\n")]

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    refers = F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">\r\n"))).otherwise("")
    record = F.concat(
        F.lit(MAGIC), *line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        *line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        *line("WARC-Date", F.lit(date)), *line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), refers,
        *line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")), *line("Content-Type", F.lit("application/http; msgtype=response")),
        *line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)
    return path


_FIELD = re.compile(rb"([A-Za-z-]+):[ \t]*([^\r\n]*)\r\n")
_NUMBER = re.compile(rb"urn:page:(-?\d+)>")


def _fields(head: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value for name, value in _FIELD.findall(head)}


def _parse(piece: bytes) -> dict | None:
    """The record that a piece after the magic begins with: its length, magic included, and if it is whole, its contents."""
    head_end = piece.find(b"\r\n\r\n")
    fields = _fields(piece[:head_end + 2]) if head_end >= 0 else {}
    length = fields.get(b"content-length", b"")
    if b"warc-type" not in fields or not length.isdigit() or len(length) > 18:
        return None
    body = head_end + 4
    record = {"length": len(MAGIC) + body + int(length) + len(END), "type": fields[b"warc-type"].decode("latin-1")}
    if len(piece) + len(MAGIC) >= record["length"]:
        block = piece[body:body + int(length)]
        payload = block[block.find(b"\r\n\r\n") + 4:] if block.startswith(b"HTTP/") else block
        for name, field in (("page_id", b"warc-record-id"), ("refers_to", b"warc-refers-to")):
            number = _NUMBER.search(fields.get(field, b""))
            record[name] = int(number[1]) if number else None
        record["digest"] = fields.get(b"warc-payload-digest", b"").decode("latin-1").removeprefix("sha1:")
        record["payload_bytes"], record["payload_digest"] = len(payload), hashlib.sha1(payload).hexdigest()
    return record


_RECORD = "type string, page_id bigint, refers_to bigint, digest string, payload_bytes bigint, payload_digest string"
_RECORD_TYPE = pa.schema([("type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("digest", pa.string()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_PLACE_TYPE = pa.schema([("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("size", pa.int64())])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive's bytes between occurrences of the magic, with file and block."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").cast("binary").alias("piece"))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """Each piece with its position in its block; a block's pieces arrive in order."""
    here, at = None, 0
    for batch in batches:
        for file, block, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, block) != here:
                here, at = (file, block), 0
            yield file, block, at, piece
            at += len(piece) + len(MAGIC)


def _scan(pieces: DataFrame) -> DataFrame:
    """A row per piece: where it is, how long its record claims to be, and what the record holds if it is whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        schema = pa.schema([*_PLACE_TYPE, pa.field("length", pa.int64()), *_RECORD_TYPE])
        for file, block, at, piece in _located(batches):
            rows.append({"file": file, "block": block, "at": at, "size": len(piece) + len(MAGIC)} | (_parse(piece) or {}))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return pieces.mapInArrow(run, f"file string, block bigint, at bigint, size bigint, length bigint, {_RECORD}")


def _with_runs(found: DataFrame) -> DataFrame:
    """Offsets within the file, and the run of directly linked pieces that each piece belongs to."""
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The first piece of a file is what precedes its first magic, so a piece's record begins one magic before it.
    base = blocks.select("file", "block", (F.coalesce(F.sum("total").over(before), F.lit(0)) - len(MAGIC)).alias("base"))
    found = found.join(base, ["file", "block"]).withColumn("start", F.col("base") + F.col("at")).withColumn("next", F.col("start") + F.col("length"))
    order = Window.partitionBy("file", "block").orderBy("start")
    linked = F.coalesce(F.lag("next").over(order) == F.col("start"), F.lit(False))
    return found.withColumn("breaks", (~linked).cast("int")).withColumn("run", F.sum("breaks").over(order)).drop("base", "at", "breaks")


def reachable(found: DataFrame) -> DataFrame:
    """The rows of ``file, block, run, start, next`` that a chain of successors reaches from offset 0 of their file."""
    run = ["file", "block", "run"]
    ends = found.groupBy(run).agg(F.max_by("next", "start").alias("exit"))
    landed = ends.select("file", F.col("exit").alias("start")).unionByName(found.select("file", F.lit(0).cast("bigint").alias("start"))).distinct()
    steps = found.join(landed, ["file", "start"]).join(ends, run)
    jumps = stored(steps.select("file", "start", F.col("exit").alias("to")).where("to is not null"), "record-jumps")
    reached, count, before = jumps.where("start = 0").select("file", "start"), 0, -1
    while count != before:
        onward = reached.join(jumps, ["file", "start"]).select("file", F.col("to").alias("start"))
        reached = stored(reached.unionByName(onward).distinct(), "reached-records")
        before, count = count, reached.count()
        far = jumps.withColumnRenamed("to", "via").join(jumps.withColumnRenamed("start", "via"), ["file", "via"])
        jumps = stored(far.select("file", "start", "to"), "record-jumps")
    entries = found.join(reached, ["file", "start"]).groupBy(run).agg(F.min("start").alias("entry"))
    return found.join(entries, run).where("start >= entry and next is not null").drop("entry")


def _joined_records(spark: SparkSession, path: str, found: DataFrame, cut: DataFrame) -> DataFrame:
    """Contents of records whose payload holds the magic, from all their pieces."""
    parts = found.select("file", "block", "start", "size").join(cut.select("file", F.col("start").alias("record"), "next"), "file").where(
        "start >= record and start < next")
    first = found.groupBy("file", "block").agg(F.min("start").alias("base"))
    parts = stored(parts.join(first, ["file", "block"]).select("file", "block", (F.col("start") - F.col("base")).alias("at"), "record"), "cut-records")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, at, piece in _located(batches):
            yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "at": at, "piece": piece}])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_parse(MAGIC.encode().join(p["piece"] for p in record)) or {} for record in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _RECORD_TYPE)

    pieces = _pieces(spark, path).mapInArrow(locate, "file string, block bigint, at bigint, piece binary")
    whole = pieces.join(parts, ["file", "block", "at"]).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("block", "at", "piece"))).alias("pieces"))
    return whole.select("pieces").mapInArrow(parse, _RECORD)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``type, page_id, refers_to, digest, payload_bytes, payload_digest`` of every record in a folder of archives.

    ``digest`` is what the record states, the last two describe the payload it
    holds. Text that only looks like a record, inside a payload, gives no row.
    """
    found = stored(_with_runs(stored(_scan(_pieces(spark, path)), "archive-pieces")), "archive-runs")
    records = stored(reachable(found), "archive-records")
    columns = _RECORD_TYPE.names
    whole = records.where("payload_digest is not null").select(columns)
    cut = records.where("payload_digest is null")
    return whole if cut.isEmpty() else whole.unionByName(_joined_records(spark, path, found, cut).select(columns))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of an archive that ``write_pages`` wrote.

    Returns per record ``page_id, payload_bytes, payload_digest`` (SHA-1 in
    hexadecimal), ``record_type`` and ``refers_to``. Revisits have the size and
    digest of the payload that they refer to.
    """
    records = stored(read_records(spark, path), "archive-contents")
    responses = records.where("type = 'response'").select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
    revisits = records.where("type = 'revisit'").select("page_id", "refers_to", "digest")
    held = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    held = held.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
    found = revisits.join(stored(held, "revisited"), "refers_to").where("digest = payload_digest")
    return responses.unionByName(found.select("page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to"))
