"""Token-id files: whole documents as canonical Huffman codes, in ascending document order.

A file is a header with the code lengths and then independent blocks. A block
holds some documents: their ids and sizes, a bit offset for every stretch of
ids, and the codes. Blocks can be read alone and in any order. Files are written
under names of their own by each task attempt; the manifest lists the files of
the attempts that Spark accepted, so repeated or lost tasks leave no wrong ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import huffman
from ledgerlake.llm.storage import new_folder, stored
from ledgerlake.llm.tokens import as_binary, encoder, with_end
from ledgerlake.llm.words import plain_strings, slices
from ledgerlake.session import worker_address

MAGIC = b"HUFIDS01"
END_ID = 2
BLOCK_BYTES = 4 << 20  # of ids before coding; a longer document is a block of its own
BLOCKS_PER_TASK = 8
HEAD = "<QQQQ"  # documents, ids, checkpoints, bytes of codes
FILES = "path string, first_doc long, n_ids long, blocks array<struct<at: long, ids_before: long>>"
DOCS = "path string, doc_id long, before long, n_tokens long, ids binary"


def id_type(tokenizer_file: str) -> str:
    """The narrowest unsigned integer that holds every id, as ids are kept between steps."""
    return "<u2" if encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and ids (integers of type ``kind``, ``end_id`` last) of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            ids, offsets = with_end(*encoder(tokenizer_file).encode(plain_strings(batch.column("text"))), end_id)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_binary(ids, offsets, kind)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of binary cells, and how many each cell has."""
    cells, width = column.to_pylist(), np.dtype(kind).itemsize
    return np.frombuffer(b"".join(cells), kind), np.fromiter((len(x) // width for x in cells), np.uint64, len(cells))


def id_counts(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the whole table; as long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "ids")):
            new = np.bincount(_ids(batch.column("ids"), kind)[0], minlength=len(total))
            new[: len(total)] += total
            total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_files(tokens: DataFrame, folder: str, kind: str) -> DataFrame:
    """Write (doc_id, ids) in ascending order of doc_id, nulls first; return the manifest of the files."""
    lengths = huffman.code_lengths(id_counts(tokens, kind))
    address = worker_address(tokens.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = huffman.canonical_codes(lengths)
        store, root = pafs.FileSystem.from_uri(address)
        path, first, total, blocks = f"{root}/{uuid.uuid4().hex}.ids", None, 0, []
        store.create_dir(root)
        with store.open_output_stream(path) as out:
            out.write(MAGIC + struct.pack("<Q", len(lengths)) + lengths.tobytes())
            for batch in (part for whole in batches for part in slices(whole, "ids", BLOCK_BYTES)):
                if not len(batch):
                    continue
                ids, sizes = _ids(batch.column("ids"), kind)
                docs = batch.column("doc_id")
                first = docs[0].as_py() if not blocks else first
                data, checkpoints = huffman.encode(ids, codes, lengths)
                blocks.append({"at": out.tell(), "ids_before": total})
                out.write(struct.pack(HEAD, len(sizes), len(ids), len(checkpoints), len(data)))
                out.write(docs.is_null().cast(pa.uint8()).to_numpy(zero_copy_only=False).tobytes())
                out.write(docs.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                out.write(sizes.tobytes() + checkpoints.tobytes() + data)
                total += len(ids)
        if blocks:
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "first_doc": first, "n_ids": total, "blocks": blocks}],
                pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("n_ids", pa.int64()), ("blocks", pa.list_(pa.struct([("at", pa.int64()), ("ids_before", pa.int64())])))]),
            )

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILES), "id-files")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    address = worker_address(files.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(address)
        path, decoder = None, None
        for row in (r for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(row["path"]) as file:
                if row["path"] != path:
                    path, head = row["path"], file.read(len(MAGIC) + 8)
                    if head[: len(MAGIC)] != MAGIC:
                        raise ValueError(f"{path} is not a file of token ids")
                    decoder = huffman.Decoder(np.frombuffer(file.read(struct.unpack("<Q", head[len(MAGIC) :])[0]), np.uint8))
                file.seek(row["at"])
                docs, count, marks, size = struct.unpack(HEAD, file.read(struct.calcsize(HEAD)))
                missing = np.frombuffer(file.read(docs), np.uint8).astype(bool)
                doc_ids = np.frombuffer(file.read(8 * docs), "<i8")
                sizes = np.frombuffer(file.read(8 * docs), "<u8").astype(np.int64)
                checkpoints = np.frombuffer(file.read(8 * marks), "<u8")
                ids = decoder.decode(file.read(size), checkpoints, count)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([path] * docs, pa.string()),
                    pa.array(doc_ids, mask=missing),
                    pa.array(offsets[:-1] + row["ids_before"]),
                    pa.array(sizes),
                    as_binary(ids, offsets),
                ],
                ["path", "doc_id", "before", "n_tokens", "ids"],
            )

    # The rows are few and small, but each stands for megabytes: without a number, Spark would read them all in one task.
    tasks = (files.agg(F.sum(F.size("blocks"))).first()[0] or 0) // BLOCKS_PER_TASK + 1
    earlier = Window.orderBy(F.col("first_doc").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("file_start"))
    blocks = files.join(starts, "path").select("path", "file_start", F.inline("blocks"))
    dealt = blocks.select("path", "at", F.expr("ids_before + file_start").alias("ids_before")).repartition(tasks, "path", "at")
    return dealt.sortWithinPartitions("path", "at").mapInArrow(read, DOCS).select("doc_id", F.col("before").alias("start"), "n_tokens", "ids")


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents (doc_id, text) as token-id files and read them back.

    A null or empty text is the end id alone; rows that share a doc_id are
    documents of their own, and null ids come first. Other columns are ignored.
    An empty table gives no files and no rows.
    """
    folder = new_folder(docs.sparkSession, "id-files")
    kind = id_type(tokenizer_file)
    tokens = stored(tokenized(docs, tokenizer_file, end_id, kind), "tokens")
    return read_files(write_files(tokens, folder, kind), folder)
