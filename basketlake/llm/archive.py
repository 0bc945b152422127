"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

The writer builds every record with Spark functions and compresses it as a gzip
member of its own, so that a damaged place costs no other record. Members are
saved through the text sink, to any file system Spark can write to and with
Spark's own commit protocol: the sink ends every value with a separator, here the
zero byte that a gzip member ends with anyway.

The reader parses each file record by record. A record counts only if its
version line, header block, length, closing blank line and payload digest all
hold. After a failed check the reader searches for the next version line or
gzip member that starts a valid record and reports the skipped bytes as a gap.
Of a damaged member it still recovers the records before the damage.

Defined results: a null payload is stored as an empty one; a null ``url``
leaves that header out; a row without an id is stored in full and reads back
with a null id; rows equal in id and payload are each stored in full; an empty
table gives an archive without records. Columns beside the named ones are not
stored.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
BLANK = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{BLANK}"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
#: The blank line after a header, however long that is, or the next record if the header is cut off.
HEADER_END = re.compile(rb"\r\n(?:\r\n|(?P<next>WARC/1\.[01]\r\n))")
#: A member that holds nothing. Its last byte is zero, as that of every member of less than 16 MB.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Bytes of whole members that are written as one value, and values in a file.
VALUE_BYTES, VALUES_PER_FILE = 1 << 20, 64
#: Compressed bytes handed to gzip at once: as much may be lost before a damaged place.
FEED_BYTES = 1 << 12
READ_SCHEMA = (
    "path string, start long, length long, problem string, record_type string, record_id string, "
    "url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def link_copies(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """``(_id, _digest, refers_to)`` of every row whose payload another row with a smaller id also has.

    Only ids and digests are shuffled. The smallest id of a digest comes from a
    partial aggregation, so a payload shared by a third of all pages costs one
    row per task.
    """
    slim = pages.select(
        F.col(id_col).alias("_id"),
        F.sha2(F.coalesce(F.col(payload_col), F.lit("")).cast("binary"), 256).alias("_digest"),
    ).where(
        (F.octet_length(F.coalesce(F.col(payload_col), F.lit(""))) >= min_bytes) & F.col(id_col).isNotNull()
    )
    first = slim.groupBy("_digest").agg(F.min("_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    return (
        slim.join(first.where("_n > 1").drop("_n"), "_digest")
        .where(F.col("_id") != F.col("refers_to"))
        .dropDuplicates(["_id", "_digest"])
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row to ``folder``, a new folder of files in gzipped WARC 1.1 format.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id holds the payload; the others are revisit records that
    name it. A file, which the reader holds in memory, has at most 64 MB, unless
    single records are larger than a megabyte.
    """
    rows = pages.select(
        F.col(id_col).alias("_id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"[\r\n]", " ").alias("_url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("_payload"),
    ).withColumn("_digest", F.sha2(F.col("_payload").cast("binary"), 256))
    rows = rows.join(link_copies(pages, id_col, payload_col, min_revisit_bytes), ["_id", "_digest"], "left")
    again = F.col("refers_to").isNotNull()

    def urn(col: F.Column) -> F.Column:
        return F.concat(F.lit("<urn:record:"), F.url_encode(col.cast("string")), F.lit(">"))

    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("_payload").cast("string")))
    head = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(urn(F.col("_id")), F.lit("<urn:record:>"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("_url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("_digest")),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    records = rows.select(F.concat(head, F.lit(BLANK), block, F.lit(BLANK)).cast("binary").alias("record"))
    records.mapInArrow(_compress, "members binary").select(F.col("members").cast("string").alias("value")).write.mode(
        "overwrite"
    ).option("lineSep", "\0").option("maxRecordsPerFile", VALUES_PER_FILE).option("compression", "none").text(folder)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member; members are joined into values of about ``VALUE_BYTES`` without their last byte."""

    def value() -> pa.RecordBatch:
        if members[-1][-1]:
            members.append(EMPTY_MEMBER)
        return pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], names=["members"])

    members, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            members.append(gzip.compress(record.as_py(), 6, mtime=0))
            size += len(members[-1])
            if size >= VALUE_BYTES:
                yield value()
                members, size = [], 0
    if members:
        yield value()


def _parse_record(data: bytes, at: int) -> tuple[int, dict] | None:
    """End and fields of the valid record that starts at ``at``, or None."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[at : at + 10]):
        return None
    blank = HEADER_END.search(data, at)
    if not blank or blank["next"]:
        return None
    head_end = blank.start()
    lines = data[at:head_end].decode("utf-8", "replace").split(CRLF)[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        return None
    start, end = head_end + 4, head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[start:end]
    if fields.get("content-type", "").startswith("application/http") and block.startswith(b"HTTP/"):
        block = block.partition(b"\r\n\r\n")[2]
    kind, stated = fields.get("warc-type", ""), fields.get("warc-payload-digest", "")
    digest = hashlib.sha256(block).hexdigest()
    if kind != "revisit" and stated.startswith("sha256:") and stated[7:].lower() != digest:
        return None
    return end + 4, {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": stated[7:].lower() if stated.startswith("sha256:") else digest,
        "payload_bytes": None if kind == "revisit" else len(block),
        "payload": block,
    }


def _unzip_member(data: bytes, at: int) -> tuple[int, bytes, bool]:
    """End and content of the gzip member that starts at ``at``, and whether it is whole."""
    unzip, view, out, pos = zlib.decompressobj(wbits=31), memoryview(data), [], at
    try:
        while not unzip.eof and pos < len(data):
            out.append(unzip.decompress(view[pos : pos + FEED_BYTES]))
            pos += FEED_BYTES
    except zlib.error:
        pass
    return min(pos, len(data)) - len(unzip.unused_data), b"".join(out), unzip.eof


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive's bytes in order, and every gap between them.

    A gap has ``problem`` set and no other field than its place. Records inside
    a gzip member carry the place of the member.
    """
    pos, lost = 0, None
    while pos < len(data):
        found: list[dict] = []
        if data.startswith(b"\x1f\x8b\x08", pos):
            end, inner, whole = _unzip_member(data, pos)
            found = [r | {"start": pos, "length": end - pos} for r in salvage(inner)]
            if not whole:
                yield from (r for r in found if not r.get("problem"))
                found = []
            elif not inner:  # an empty member, as of a part without rows
                pos = end
                continue
        elif record := _parse_record(data, pos):
            end, fields = record
            found = [fields | {"start": pos, "length": end - pos}]
        if found:
            if lost is not None:
                yield {"start": lost, "length": pos - lost, "problem": "no valid record"}
                lost = None
            yield from found
            pos = end
        else:
            lost = pos if lost is None else lost
            following = RECORD_START.search(data, pos + 1)
            pos = following.start() if following else len(data)
    if lost is not None:
        yield {"start": lost, "length": len(data) - lost, "problem": "no valid record"}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all files in ``folder`` (columns as in ``READ_SCHEMA``).

    Rows with a ``problem`` are quarantined byte ranges; all others are valid
    records. ``record_id`` and ``refers_to`` are plain ids if this module wrote
    them. With ``payloads=False`` the payload itself stays out of the result.
    A revisit record has no payload; ``restore_revisits`` adds its size.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "start", "length", "problem", "record_type", "record_id", "url", "refers_to",
                 "payload_digest", "payload_bytes", "payload"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(),
                 pa.string(), pa.string(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name, rows = path.as_py(), []
                for row in salvage(content.as_py()):
                    rows.append(row | {"path": name} | ({} if payloads else {"payload": None}))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def plain(name: str) -> F.Column:
        inner = F.regexp_extract(name, r"^<urn:record:(.*)>$", 1)
        ours = F.col(name).startswith("<urn:record:")
        return F.when(ours, F.when(inner != "", F.url_decode(inner))).otherwise(F.col(name))

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, READ_SCHEMA).withColumns({"record_id": plain("record_id"), "refers_to": plain("refers_to")})


def restore_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the ``payload_bytes`` of the record they refer to."""
    full = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_digest"), F.col("payload_bytes").alias("_bytes")
    ).dropDuplicates(["refers_to", "payload_digest"])
    return (
        records.join(full, ["refers_to", "payload_digest"], "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes"))
        .drop("_bytes")
    )
