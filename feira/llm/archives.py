"""WARC records in ZIP packages, read in place.

A package holds a WARC file (``archive/data.warc.gz``, one gzip member for each
record) and its index (``indexes/index.cdx``), both stored without further
compression. So a reader that knows the ZIP directory fetches any record by its
byte range. Spark reads packages in ranges of records, and never extracts one.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import zipfile
import zlib
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.llm.batches import pieces, stored
from feira.sources.tables import run_dir

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of neighbouring records that one read fetches.
RANGE_BYTES = 8 << 20


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (Hadoop writes local ones with a single slash)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


# --- ZIP directories -----------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A stored member of a ZIP file: where its bytes begin and how many they are."""

    name: str
    start: int
    size: int


def _fetch(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("truncated ZIP file")
    return data


def members(file) -> dict[str, Member]:
    """The members of a ZIP file, from its central directory (ZIP64 or not).

    Reads the end of the file, the directory and each member's short local header
    and nothing else. Compressed members can't be read in place and raise.
    """
    size = file.size()
    tail_size = min(size, 22 + 65535)
    tail = _fetch(file, size - tail_size, tail_size)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != tail_size:
        end = tail.rfind(b"PK\5\6", 0, end)  # the signature can also stand in the comment
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        signature, _, at, _ = struct.unpack("<4sIQI", _fetch(file, size - tail_size + end - 20, 20))
        if signature != b"PK\6\7":
            raise ValueError("damaged ZIP file: no ZIP64 locator")
        count, length, start = struct.unpack_from("<QQQ", _fetch(file, at, 56), 32)
    directory, at, found = _fetch(file, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 8-byte values for those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        local = struct.unpack("<HH", _fetch(file, header + 26, 4))
        found[name] = Member(name, header + 30 + sum(local), packed)
    return found


# --- WARC records --------------------------------------------------------------------


def warc_record(row: dict, date: str) -> bytes:
    """One page as a WARC response, or as a revisit, which leaves out the payload."""
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["revisit"]
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["url"] is not None:
        fields["WARC-Target-URI"] = quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Fields of the record, fields of its HTTP header, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


# --- Spark jobs ------------------------------------------------------------------------


#: Parts in which the pages that share a payload are looked up.
DIGEST_PARTS = 32


def with_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """Pages as page_id, url, payload, revisit and refers_to.

    Of pages with equal payloads of at least ``least`` bytes, those with the
    smallest page_id are responses, and the others revisit it. A null page_id
    counts as the largest; null html is an empty payload.
    """
    rows = pages.selectExpr("page_id", "url", "coalesce(cast(html as binary), cast('' as binary)) as payload")
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    # Page ids and digests alone find the revisits; payloads are never dealt by digest, so that the copies of an
    # error page don't meet in one task. Each digest's copies are looked up in parts.
    firsts = (
        rows.where(F.col("size") >= least)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1 and refers_to is not null")
        .selectExpr("digest", "refers_to", f"explode(sequence(0, {DIGEST_PARTS - 1})) as part")
    )
    copies = rows.where(F.col("size") >= least).selectExpr("page_id", "digest", f"pmod(hash(page_id), {DIGEST_PARTS}) as part")
    revisits = copies.join(firsts, ["digest", "part"]).where("not (page_id <=> refers_to)")
    found = revisits.selectExpr("page_id as copy", "digest as same", "refers_to").distinct()
    return rows.join(found, F.expr("page_id <=> copy and digest = same"), "left").selectExpr(
        "page_id", "url", "payload", "refers_to is not null as revisit", "refers_to"
    )


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one ZIP package for each partition; returns (path, records) of those written.

    Takes the result of :func:`with_revisits`. A file's name holds the attempt that
    wrote it, so a repeated task never mixes with an earlier one, and only the
    packages of tasks that ended well are in the result.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    schema = StructType.fromDDL("path string, records bigint")

    def write(batches):
        from pyspark import TaskContext

        context, index, at, out = TaskContext.get(), [], 0, None
        for batch in batches:
            for piece in pieces(batch, "payload"):
                for row in piece.to_pylist():
                    if out is None:
                        path = f"{folder}/part-{context.partitionId():05}-{context.taskAttemptId()}.wacz"
                        system, name = open_fs(path)
                        system.create_dir(name.rpartition("/")[0])
                        sink = system.open_output_stream(name)
                        package = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
                        out = package.open(WARC, "w", force_zip64=True)
                    record = gzip.compress(warc_record(row, date), 6, mtime=0)
                    out.write(record)
                    index.append(f"{at} {len(record)}\n")
                    at += len(record)
        if out is not None:
            out.close()
            package.writestr(INDEX, "".join(index))
            package.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

    return stored(pages.mapInArrow(write, schema), "archive-list")


def record_ranges(archives: DataFrame) -> DataFrame:
    """Byte ranges of neighbouring records, from the packages' own directories and indexes."""
    schema = StructType.fromDDL("path string, start bigint, sizes array<bigint>")

    def locate(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = open_fs(path)
                with system.open_input_file(name) as file:
                    inside = members(file)
                    index, warc = inside[INDEX], inside[WARC]
                    lines = _fetch(file, index.start, index.size).decode().splitlines()
                rows, start, sizes = [], 0, []
                for line in lines:
                    at, size = map(int, line.split())
                    if sizes and at + size - start > RANGE_BYTES:
                        rows.append({"path": path, "start": warc.start + start, "sizes": sizes})
                        sizes = []
                    start = start if sizes else at
                    sizes.append(size)
                rows.append({"path": path, "start": warc.start + start, "sizes": sizes})
                yield pa.RecordBatch.from_pylist(rows)

    return archives.select("path").mapInArrow(locate, schema)


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Records of ZIP packages: page_id, payload_bytes, payload_digest, record_type, refers_to, and the payload.

    Size and digest of a response come from the payload as read; those of a
    revisit are the ones it states, as it has none. ``archives`` has a ``path``.
    """
    ddl = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    schema = StructType.fromDDL(ddl + (", payload binary" if with_payload else ""))

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_fs(row["path"])
                with system.open_input_file(name) as file:
                    data = _fetch(file, row["start"], sum(row["sizes"]))
                at, out = 0, []
                for size in row["sizes"]:
                    fields, http, payload = parse_record(zlib.decompress(data[at : at + size], 31))
                    at += size
                    revisit = fields["WARC-Type"] == "revisit"
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    out.append(
                        {
                            "page_id": page(fields["WARC-Record-ID"]),
                            "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                            "payload_digest": stated if revisit else hashlib.sha256(payload).hexdigest(),
                            "record_type": fields["WARC-Type"],
                            "refers_to": page(fields.get("WARC-Refers-To")),
                            "payload": payload,
                        }
                    )
                from pyspark.sql.pandas.types import to_arrow_schema

                yield pa.RecordBatch.from_pylist(out, schema=to_arrow_schema(schema))

    # A range is a short row for much work, so a fixed number of tasks keeps Spark from merging them by size.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return record_ranges(archives).repartition(tasks, "path", "start").mapInArrow(read, schema)
