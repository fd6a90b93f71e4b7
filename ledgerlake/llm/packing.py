"""Pack tokenised documents into fixed windows by minimum bin slack.

Documents are cut into full windows plus one remainder each. Remainders wait
in a pool; for each new window, a subset-sum search over the pool's lengths,
held as the bits of one integer, finds the multiset that fills it closest to
capacity. Windows that fill exactly leave at once; other remainders wait for
more documents. Where none come, one more remainder is cut to fill the gap, so
only a task's last window carries padding. Every task packs
what it reads, so there is no shuffle and a repeated task gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tokens import encoder, with_end
from ledgerlake.llm.words import plain_strings, slices

WINDOW = 1024
END_ID = 0
# Remainders that wait in one task at most before some are cut to fill windows.
WAITING = 20_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fill(capacity: int, counts: dict[int, int]) -> dict[int, int]:
    """The lengths, and how many of each, that fill a window closest to ``capacity``.

    The longest remainder is always taken, so that hard ones don't pile up.
    """
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    chosen, room = {lengths[0]: 1}, capacity - lengths[0]
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for n in lengths:
        for _ in range(min(counts[n] - (n == lengths[0]), room // n)):
            wider = reach | (reach << n) & mask
            if wider == reach:
                break
            steps.append((n, reach))
            reach = wider
        if reach >> room:
            break
    total = reach.bit_length() - 1
    for n, before in reversed(steps):
        if not before >> total & 1:
            chosen[n] = chosen.get(n, 0) + 1
            total -= n
    return chosen


class Pool:
    """Remainders by length, and the windows made of them."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pieces: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, length: int) -> None:
        self.pieces.setdefault(length, []).append(piece)

    def windows(self, last: bool) -> Iterator[tuple]:
        """Pieces with sequence and offset; remainders are cut only in the last call or if too many wait."""
        counts = {n: len(p) for n, p in self.pieces.items()}
        waiting = sum(counts.values())
        while waiting:
            chosen = fill(self.capacity, counts)
            gap = self.capacity - sum(n * k for n, k in chosen.items())
            leaves = last or waiting > WAITING or not gap
            # Whatever is left is longer than the gap, or it would have been chosen.
            cut = max((n for n, c in counts.items() if c > chosen.get(n, 0)), default=0) if leaves and gap else 0
            taken = chosen | ({cut: chosen.get(cut, 0) + 1} if cut else {})
            times = min(counts[n] // k for n, k in taken.items())
            for n, k in taken.items():
                counts[n] -= k * times
                waiting -= k * times
            if not leaves:
                continue
            for _ in range(times):
                offset = 0
                for n, k in chosen.items():
                    for _ in range(k):
                        yield *self.pieces[n].pop(), self.sequence, offset
                        offset += n
                if cut:
                    doc, start, total, ids = self.pieces[cut].pop()
                    yield doc, start, total, ids[: 4 * gap], self.sequence, offset
                    self.add((doc, start + gap, total, ids[4 * gap :]), cut - gap)
                self.sequence += 1
            if cut:
                counts[cut - gap] = counts.get(cut - gap, 0) + times
                waiting += times


def _packer(tokenizer_file: str, capacity: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        pool = Pool(capacity, TaskContext.get().partitionId() << 40)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, total, ids, sequence, offset = zip(*pieces) if pieces else [()] * 6
            lengths = [len(x) // 4 for x in ids]
            numbers = [pa.array(x, pa.int64()) for x in (doc, start, lengths, total, sequence, offset)]
            return pa.RecordBatch.from_arrays([*numbers, pa.array(ids, pa.binary())], [x.split()[0] for x in PIECES.split(", ")])

        for batch in (part for whole in batches for part in slices(whole)):
            ids, bounds = with_end(*encode(plain_strings(batch.column("text"))), end_id)
            data, full = np.ascontiguousarray(ids, "<u4").tobytes(), []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for x in range(a, b, capacity):
                    piece = (doc, x - a, b - a, data[4 * x : 4 * min(x + capacity, b)])
                    if b - x >= capacity:
                        full.append((*piece, pool.sequence, 0))
                        pool.sequence += 1
                    else:
                        pool.add(piece, b - x)
            yield rows(full + list(pool.windows(last=False)))
        yield rows(list(pool.windows(last=True)))

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids, then ``end_id``; a null or empty text is that
    id alone. Returns a row per piece: doc_id, start (the document's ids before
    the piece), length, doc_tokens, sequence_id, offset (in the sequence) and ids
    (little-endian unsigned 32-bit integers). Rows with a null or repeated doc_id
    are documents of their own; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return texts.mapInArrow(_packer(tokenizer_file, capacity, end_id), PIECES)
