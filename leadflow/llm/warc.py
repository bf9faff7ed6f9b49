"""Web archives: writing, making them seekable, and reading them back.

Crawlers and tools that compress a whole WARC file as one gzip stream leave an
archive in which no record can be reached without inflating all before it. The
normaliser here inflates such a stream once, writes every record as a gzip
member of its own, and puts an index of offsets beside the archive (one line
per record: offset, length, record id), so a single record can be read alone.

Archives are files in a folder that all executors share, given as a path or a
URI. Each task writes files under new names and returns them as rows; only the
files of tasks that succeeded are listed, so a lost executor leaves no gap and
no repeated record. Memory is bounded by one record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20
MIN_SHARED = 100
ID = "urn:page:"

_GZIP = 31  # window bits that select the gzip format


# How Spark's addresses of shared folders begin, and what opens the same folder here.
PREFIXES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def local_address(path: str) -> str:
    """An address that Spark uses, as PyArrow knows it."""
    for spark, own in PREFIXES.items():
        if path.startswith(spark):
            return own + path.removeprefix(spark).lstrip("/")
    return path


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(local_address(path))


def _clean(value: object) -> str:
    return "".join(str(value).split())


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page.

    A page without a key gets a record id of its own that holds no key.
    """
    record_id = f"{ID}{page_id}" if page_id is not None else f"{ID}:{uuid.uuid4().hex}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _clean(url or "") or record_id,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    member = zlib.decompressobj(_GZIP)
    for chunk in chunks:
        piece = b""
        while chunk or len(piece) == CHUNK:  # a full piece may leave more inside the member
            piece = member.decompress(chunk, CHUNK)
            if piece:
                yield piece
            chunk = member.unconsumed_tail
            if member.eof:
                chunk, piece, member = member.unused_data, b"", zlib.decompressobj(_GZIP)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from the content of an archive."""
    held = bytearray()

    def fill(least: int) -> bool:
        while len(held) < least:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(held)
            if not fill(searched + 1):
                raise ValueError("an archive ends within a record's header")
        size = end + 4 + int(parse_fields(bytes(held[:end]))["content-length"]) + 4
        if not fill(size):
            raise ValueError("an archive ends within a record")
        yield bytes(held[:size])
        del held[:size]


def _chunks(path: str) -> Iterator[bytes]:
    store, name = _open(path)
    with store.open_input_file(name) as file:
        while chunk := file.read(CHUNK):
            yield chunk


def with_first_copies(pages: DataFrame, stage, key: str = "page_id", html: str = "html") -> DataFrame:
    """Add ``refers_to``: the smallest key with the same payload, null on that page itself.

    Payloads under 100 bytes refer to nothing. Only payloads that several pages
    share are joined back; ``stage`` stores that small table.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    addressed = pages.withColumn("__digest", F.when(F.octet_length(payload) >= MIN_SHARED, F.unhex(F.sha2(payload, 256))))
    shared = (
        addressed.filter(F.col("__digest").isNotNull())
        .groupBy("__digest")
        .agg(F.min(key).alias("__first"), F.count(F.lit(1)).alias("__n"))
        .filter("__n > 1")
        .drop("__n")
    )
    first = F.when(~F.col("__first").eqNullSafe(F.col(key)), F.col("__first"))
    return addressed.join(stage(shared), "__digest", "left").withColumn("refers_to", first).drop("__digest", "__first")


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id") -> DataFrame:
    """Write pages (key, url, html, refers_to) as archives of one gzip stream each.

    Returns the files as rows (``archive``, ``records``). Running it again
    writes new files, so store the rows before using them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = out = None
        gzip, records, path = zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0, f"{folder}/whole-{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*[column.to_pylist() for column in batch.columns]):
                if out is None:
                    store, name = _open(path)
                    store.create_dir(name.rsplit("/", 1)[0])
                    out = store.open_output_stream(name, compression=None)
                out.write(gzip.compress(format_record(page_id, url, payload or b"", refers_to, date)))
                records += 1
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [records]})

    rows = pages.select(key, "url", F.col("html").cast("binary"), "refers_to")
    return rows.mapInArrow(write, "archive string, records bigint")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and an index beside each.

    Takes and returns rows with ``archive`` and ``records``; the index of
    ``x.warc.gz`` is ``x.warc.gz.idx``. Store the rows before using them.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, offset, records = f"{folder}/records-{uuid.uuid4().hex}.warc.gz", 0, 0
                store, name = _open(path)
                store.create_dir(name.rsplit("/", 1)[0])
                with store.open_output_stream(name, compression=None) as out, store.open_output_stream(f"{name}.idx", compression=None) as index:
                    for record in split_records(inflate(_chunks(source))):
                        gzip = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = gzip.compress(record) + gzip.flush()
                        record_id = parse_fields(record[: record.index(b"\r\n\r\n")]).get("warc-record-id", "")
                        out.write(member)
                        index.write(f"{offset} {len(member)} {record_id}\n".encode())
                        offset, records = offset + len(member), records + 1
                yield pa.RecordBatch.from_pydict({"archive": [path], "records": [records]})

    return archives.select("archive").mapInArrow(normalise, "archive string, records bigint")


RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def read_record(member: bytes) -> dict:
    """One record from its gzip member. A revisit has the size and digest of the payload it repeats."""
    record = zlib.decompress(member, _GZIP)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't have its digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"],
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": int(parse_fields(http)["content-length"]),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of normalised archives, each read by its place in the index."""
    arrow = pa.schema(
        [(name, pa.binary() if kind == "binary" else pa.int64() if kind == "bigint" else pa.string())
         for name, kind in (field.split() for field in RECORD.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _open(path)
                held, size = [], 0
                with store.open_input_file(name) as file, store.open_input_stream(f"{name}.idx") as index:
                    for line in index.read().decode().splitlines():
                        offset, length, _ = line.split(" ", 2)
                        record = read_record(file.read_at(int(length), int(offset)))
                        size += record["payload_bytes"] if payloads else 0
                        held.append(record if payloads else record | {"payload": None})
                        if len(held) >= 5000 or size > 32 * CHUNK:
                            yield pa.RecordBatch.from_pylist(held, arrow)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, arrow)

    return archives.select("archive").mapInArrow(read, RECORD)


def page_key(record_id: str) -> Column:
    """The page's key in a record id, null if it has none."""
    return F.substring(F.col(record_id), len(ID) + 1, 40).try_cast("bigint")
