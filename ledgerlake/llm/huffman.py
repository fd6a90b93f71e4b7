"""Length-limited canonical Huffman codes over token ids, with whole arrays at a time."""

from __future__ import annotations

import numpy as np

# Longest code; 2 ** LONGEST entries make the decoding table.
LONGEST = 18
# Ids between two bit-offset checkpoints; all stretches of a block are decoded side by side.
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    items, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        alone = int(is_leaf[:take].sum())
        lengths[used[:alone]] += 1
        take = 2 * (take - alone)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every id, and the ids in the order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    widths = np.left_shift(1, longest - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(widths) - widths) >> (longest - lengths[order].astype(np.int64))
    return codes, order


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of all ids, and the bit offset of every ``STRETCH``-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.uint64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    word, shift = begins >> 5, (64 - size - (begins & 31)).astype(np.uint64)
    value = codes[ids] << shift
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    out[word[starts]] += np.add.reduceat(value >> np.uint64(32), starts)
    out[word[starts] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), starts)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], begins[::STRETCH].astype(np.uint64)


class Decoder:
    """Decodes blocks with one table look-up per id."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max(initial=1))
        _, order = canonical_codes(lengths)
        widths = np.left_shift(1, self.longest - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << self.longest, np.uint32)
        self.sizes = np.ones(1 << self.longest, np.int64)
        self.ids[: widths.sum()] = np.repeat(order, widths)
        self.sizes[: widths.sum()] = np.repeat(lengths[order], widths)

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        ahead = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((STRETCH, len(at)), np.uint32)
        for k in range(min(STRETCH, count)):
            live = len(at) - (k >= count - (len(checkpoints) - 1) * STRETCH and len(at) == len(checkpoints))
            at = at[:live]
            seen = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[k, :live] = self.ids[seen]
            at = at + self.sizes[seen]
        return out.T.reshape(-1)[:count]
