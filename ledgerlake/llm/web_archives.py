"""Web pages as WARC files of compressed records, and reading such files in parallel.

Readers split files at arbitrary offsets. What looks like the start of a record
may lie inside a payload, so each task only proposes candidates: every offset in
its range that parses as a record, and where the chain of records from there
leaves the range. Pointer jumping from the start of each file then keeps the
entry points that the file's own chain reaches, and reading starts only there.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import new_folder, stored
from ledgerlake.session import worker_address

RECORD_START = b"\x1f\x8b\x08"  # of a compressed record
SMALLEST_REVISIT = 100  # bytes; shorter payloads are always stored
RANGE = 16 << 20  # bytes of a file that one task searches
CHUNK = 1 << 16
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (page_id, url, html); return the manifest: path and size of each file.

    Of equal payloads of 100 bytes or more, the page with the smallest id is
    stored and the others refer to it. The manifest names only files of task
    attempts that Spark accepted.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    long = rows.where((F.length("payload") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    again = stored(
        long.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits"
    )

    address = worker_address(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(address)
        store.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    out.write(_record(*row))
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64())], ["path", "size"])

    return stored(rows.join(again.hint("shuffle_hash"), ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string, size long"), "archives")


def _member(file, at: int, keep: bool) -> tuple[int, bytes] | None:
    """End of the record at ``at`` and its content (only the first bytes unless ``keep``), or None if there is none."""
    file.seek(at)
    unpack, content, read = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpack.eof:
            data = file.read(CHUNK)
            if not data:
                return None
            read += len(data)
            part = unpack.decompress(data)
            if (keep or not content) and part:
                content.append(part)
                if not content[0].startswith(b"WARC/"[: len(content[0])]):
                    return None
    except zlib.error:
        return None
    whole = b"".join(content)
    return (read - len(unpack.unused_data), whole) if whole.startswith(b"WARC/") else None


def _candidates(store, path: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Offsets in the range that parse as records, each with the first offset outside that its chain leads to."""
    with store.open_input_file(path) as file:
        file.seek(begin)
        data, found, at = file.read(end - begin + len(RECORD_START) - 1), {}, -1
        while (at := data.find(RECORD_START, at + 1)) >= 0:
            if record := _member(file, begin + at, keep=False):
                found[begin + at] = record[0]
    leaves: dict[int, int] = {}
    for start in sorted(found, reverse=True):
        leaves[start] = leaves.get(found[start], found[start])
    yield from leaves.items()


def entry_points(files: DataFrame, folder: str, span: int = RANGE) -> DataFrame:
    """For every range of the files (path, size) that the chain of records enters: path, entry and end."""
    address = worker_address(files.sparkSession, folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(address)
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs = list(_candidates(store, row["path"], row["begin"], row["end"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]] * len(pairs), pa.string()), *(pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))],
                ["path", "entry", "next"],
            )

    ranges = files.where("size > 0").select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {span}L)")).alias("begin"))
    ranges = ranges.select("path", "begin", F.least("size", F.col("begin") + span).alias("end")).repartition("path", "begin")
    hops = stored(ranges.mapInArrow(search, "path string, entry long, next long"), "hops")
    starts = files.where("size > 0").select("path", F.lit(0).cast("long").alias("entry"))
    # Only offsets that some chain leads to can be entry points.
    reached = starts
    hops = stored(hops.join(hops.select("path", F.col("next").alias("entry")).union(starts).distinct(), ["path", "entry"], "left_semi"), "hops")
    ranges_of_largest = (files.agg(F.max("size")).first()[0] or 0) // span
    for _ in range(ranges_of_largest.bit_length()):
        # Twice as far each time: what is reached after at most n hops, then after 2n.
        onward = reached.join(hops, ["path", "entry"]).select("path", F.col("next").alias("entry"))
        reached = stored(reached.union(onward).distinct(), "reached")
        further = hops.select("path", F.col("entry").alias("next"), F.col("next").alias("end"))
        hops = stored(hops.join(further, ["path", "next"]).select("path", "entry", F.col("end").alias("next")), "hops")
    return reached.join(files, "path").where("entry < size").select(
        "path", "entry", F.least("size", (F.floor(F.col("entry") / span) + 1) * span).alias("end")
    )


def _parse(content: bytes) -> tuple:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    stored_here = fields["WARC-Type"] == "response"
    digest = hashlib.sha256(body).hexdigest() if stored_here else fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), body if stored_here else None


def read_archives(files: DataFrame, folder: str, span: int = RANGE) -> DataFrame:
    """The records of the files (path, size); a revisit has no payload of its own, but its size and digest."""
    address = worker_address(files.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(address)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [x.split()[0] for x in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for row in (r for batch in batches for r in batch.to_pylist()):
            at, rows, held = row["entry"], [], 0
            with store.open_input_file(row["path"]) as file:
                while at < row["end"]:
                    record = _member(file, at, keep=True)
                    if record is None:
                        raise ValueError(f"{row['path']} is damaged at byte {at}")
                    at = record[0]
                    rows.append(_parse(record[1]))
                    held += len(record[1])
                    if held > RANGE:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return entry_points(files, folder, span).repartition("path", "entry").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages (page_id, url, html) as WARC files and read their records back.

    A null html is an empty payload; rows without a page_id are stored in full
    and refer to nothing. Other columns are ignored; an empty table gives no rows.
    """
    folder = new_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)
