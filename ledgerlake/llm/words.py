"""Columnar word handling inside Arrow batches.

A batch of texts becomes one array of word codes with the offsets of each
text and the distinct words, so that costly per-word work (hashing, look-ups,
cleaning) runs once per distinct word and the rest is array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once, in bytes; bounds a task's memory whatever the batch size.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def plain_strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one string array, with nulls as empty strings.

    The rows are copied: some Arrow string functions misread the offsets of a slice.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.take(pa.array(np.arange(len(column)))).cast(pa.large_string()), "")


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text; a longer text stands alone.

    Between runs, memory that Arrow keeps for later use is given back: several workers share an executor.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(group)], strict=True):
        yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split at runs of ASCII white space (space, tab to carriage return)."""
    lists = pc.ascii_split_whitespace(texts)
    flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(full)])[bounds]
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(coded.indices.to_numpy(), offsets, coded.dictionary)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(w) for w in distinct.cast(pa.large_binary()).to_pylist()), np.uint64, len(distinct)
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
