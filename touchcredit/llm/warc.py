"""Web archives: one gzip member per record, written by Spark and read back record by record.

An archive is a plain file of gzip members, so that a reader can start at any
record.  Records are framed by their content length and carry SHA-1 digests of
their block and payload, which are verified on reading.  A payload that was
archived before is not stored again: its record revisits the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchcredit.llm.columns import per_value
from touchcredit.workspace import new_folder

VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

RECORDS = ("record_id string, record_type string, target_uri string, record_key string, payload_digest string, "
           "refers_to_key string, payload_length bigint, payload binary")


@dataclass
class Record:
    """A record's header fields (names in lower case) and its block."""

    fields: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    """A SHA-1 digest as archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(fields: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in fields]
    lines += [f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    head = b"\r\n".join([VERSION, *(line.encode() for line in lines)])
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def members(chunks: Iterable[bytes]) -> Iterator[Iterator[bytes]]:
    """The decompressed pieces of each gzip member in a stream of chunks."""
    source = iter(chunks)
    rest = b""

    def pieces(reader) -> Iterator[bytes]:
        nonlocal rest
        while not reader.eof:
            if not rest:
                rest = next(source, b"")
                if not rest:
                    raise ValueError("the archive ends inside a record")
            plain = reader.decompress(rest, 1 << 20)
            rest = reader.unused_data if reader.eof else reader.unconsumed_tail
            if plain:
                yield plain

    while rest or (rest := next(source, b"")):
        yield pieces(zlib.decompressobj(wbits=31))


def has_payload(fields: dict[str, str], content: bytes) -> bool:
    """Whether a response's payload, which follows the header of an HTTP message, has the digest given for it."""
    expected = fields.get("warc-payload-digest")
    if expected is None or expected == fields.get("warc-block-digest"):
        return True
    is_http = fields.get("content-type", "").startswith("application/http")
    return digest(content.partition(b"\r\n\r\n")[2] if is_http else content) == expected


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """The records of an archive in order, each framed by its content length and verified.

    Raises ValueError for a record that is cut short, overlong, not an archive
    record, or whose digest differs.  Empty members are skipped.
    """
    for pieces in members(chunks):
        data = bytearray()
        for piece in pieces:
            data += piece
            if b"\r\n\r\n" in data:
                break
        if not data:
            continue
        head, found, rest = bytes(data).partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        if not found or not version.startswith("WARC/"):
            raise ValueError("not an archive record")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = bytearray(rest)
        for piece in pieces:
            block += piece
            if len(block) > length + 4:
                break
        if len(block) != length + 4 or not block.endswith(b"\r\n\r\n"):
            raise ValueError(f"record {fields.get('warc-record-id')} does not have its content length")
        content = bytes(block[:length])
        if fields.get("warc-block-digest", digest(content)) != digest(content):
            raise ValueError(f"record {fields.get('warc-record-id')} differs from its digest")
        if fields.get("warc-type") == "response" and not has_payload(fields, content):
            raise ValueError(f"the payload of record {fields.get('warc-record-id')} differs from its digest")
        yield Record(fields, content)


def record_uri(key: str) -> str:
    """A stable record id for a key."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"


def page_record(page: dict) -> bytes:
    """A page as a response record, or as a revisit of the record that holds its payload."""
    payload = page["payload"] or b""
    kind = "revisit" if page["refers_to"] is not None else "response"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_uri(page["key"])),
              ("WARC-Target-URI", page["url"] or ""), ("WARC-Date", page["date"]),
              ("WARC-Payload-Digest", digest(payload)), ("Content-Type", "text/html"),
              ("X-Record-Key", page["key"]), ("X-Payload-Length", str(len(payload)))]
    if kind == "revisit":
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", record_uri(page["refers_to"])),
                   ("X-Refers-To-Key", page["refers_to"])]
        payload = b""
    return write_record(fields, payload)


def find_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the largest key with an equal payload of ``least_bytes`` or more, null for that row itself.

    Rows that repeat the largest key are all responses; a null key refers to
    the others' but nothing refers to it.
    """
    marked = pages.withColumn("sha1", F.sha1(payload))
    long = F.octet_length(payload) >= least_bytes
    first = (marked.where(long).groupBy("sha1").agg(F.max(key).alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    refers = F.when(long & ~F.col(key).eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    return marked.join(first, "sha1", "left").withColumn("refers_to", refers).drop("sha1")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2024-01-01T00:00:00Z", least_bytes: int = 1000, file_records: int = 10_000) -> None:
    """Write one record per page into archive files of at most ``file_records`` records under ``path``.

    Spark's text writer puts the bytes of each row and then a separator.  As a
    gzip member of under 16 MB of content ends in a zero byte, that byte is
    left to the separator, and larger members are followed by an empty one.
    """
    pages = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = find_revisits(pages, "key", "payload", least_bytes)
    record = F.struct(F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), "url", "payload",
                      F.col("refers_to").cast("string").alias("refers_to"), F.lit(date).alias("date"))

    def pack(page: dict) -> bytes:
        member = page_record(page)
        return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]

    (rows.select(per_value(pack, "binary")(record).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", file_records).text(path))


def read_archives(spark: SparkSession, path: str, chunk: int = 1 << 16) -> DataFrame:
    """The records of all archive files under ``path``, revisits included, with verified content.

    ``payload_length`` is that of the full payload, also where a revisit stores none.
    """
    kind = to_arrow_schema(StructType.fromDDL(RECORDS))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                pieces = (data[at:at + chunk].to_pybytes() for at in range(0, data.size, chunk))
                out, size = [], 0
                for record in read_records(pieces):
                    f = record.fields
                    out.append((f.get("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"),
                                f.get("x-record-key"), f.get("warc-payload-digest"), f.get("x-refers-to-key"),
                                int(f.get("x-payload-length", len(record.block))), record.block))
                    size += len(record.block)
                    if size > 1 << 24:
                        yield to_batch(out, kind)
                        out, size = [], 0
                yield to_batch(out, kind)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(rows, RECORDS)


def to_batch(rows: list[tuple], kind: pa.Schema) -> pa.RecordBatch:
    """Row tuples as an Arrow batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(kind)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, kind, strict=True)], schema=kind)


def sha1_hex(label: str | None) -> str | None:
    """A labelled SHA-1 digest in hexadecimal."""
    return base64.b32decode(label.partition(":")[2]).hex() if label else None


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: how the archive written from the pages holds it, as read back."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(
        F.col("record_key").try_cast("bigint").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        per_value(sha1_hex, "string")("payload_digest").alias("payload_digest"), "record_type",
        F.col("refers_to_key").cast("bigint").alias("refers_to"))
