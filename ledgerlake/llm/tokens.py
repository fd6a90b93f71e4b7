"""Token ids of whole texts from a ``tokenizers`` file, computed once per distinct word.

Byte-level pair encoders cut a text into pre-tokens before they merge bytes,
and a pre-token may begin with one space but never spans two words. So a text
can be cut before every single space, each distinct piece encoded once, and
the ids joined: the result equals encoding the whole text. The one exception
is a space between white space and more white space (or the end), where the
cut would change how the run is grouped; such texts are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the pre-tokenizer's \s understands it.
SPACE = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
UNSAFE = rf"(^|{SPACE}) ({SPACE}|$)"
# Distinct pieces remembered by one Python worker; forgetting them changes no result.
REMEMBERED = 500_000
# Words encoded as one text.
RUN = 2_000


class Encoder:
    """Encodes string arrays to ids with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        kind = self.tokenizer.pre_tokenizer
        self.by_piece = type(kind).__name__ == "ByteLevel" and not kind.add_prefix_space and self.tokenizer.normalizer is None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(x.ids, np.uint32).tobytes() for x in coded]

    def _spaced(self, words: list[str]) -> list[bytes]:
        """Ids of ``" " + word`` for words that begin with no white space.

        Many are encoded as one text; the ids that hold a space show where each word begins.
        """
        runs = ["".join([" " + w for w in words[i : i + RUN]]) for i in range(0, len(words), RUN)]
        coded = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.asarray(x.ids, np.uint32) for x in coded)])
        cuts = [*(np.flatnonzero(self.after_space[ids]) * 4).tolist(), len(ids) * 4]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _pieces(self, words: list[str]) -> list[bytes]:
        """Ids of ``" " + word`` for any words without a space."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = [w for w in words if w not in known]
        plain = [w for w in new if w and not w[0].isspace()]
        other = [w for w in new if not w or w[0].isspace()]
        known.update(zip(plain, self._spaced(plain), strict=True))
        known.update(zip(other, self._encode([" " + w for w in other]), strict=True))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offset of each text."""
        unsafe = pc.match_substring_regex(texts, UNSAFE).to_numpy(zero_copy_only=False)
        if not self.by_piece:
            unsafe[:] = True
        lists = pc.split_pattern(pc.if_else(pa.array(unsafe), "", texts), " ")
        flat, bounds = lists.flatten(), lists.offsets.to_numpy()
        first = np.zeros(len(flat), bool)
        first[bounds[:-1]] = True
        coded = flat.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        codes = coded.indices.to_numpy().astype(np.int64)
        # A text's first piece has no space before it, so it's looked up apart from the others.
        heads, head_codes = np.unique(codes[first], return_inverse=True)
        codes[first] = len(distinct) + head_codes
        whole = np.flatnonzero(unsafe)
        codes[bounds[:-1][whole]] = len(distinct) + len(heads) + np.arange(len(whole))
        found = self._pieces(distinct) + self._encode([distinct[h] for h in heads])
        found += self._encode(texts.take(pa.array(whole)).to_pylist())
        return join(found, codes, bounds)


def join(parts: list[bytes], codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``parts[c]`` for all codes; also where each run between ``bounds`` begins."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    begins = np.cumsum(sizes) - sizes
    pool = np.frombuffer(b"".join(parts), np.uint32)
    size = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(size)])
    return pool[np.repeat(begins[codes] - ends[:-1], size) + np.arange(ends[-1])], ends[bounds]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once per Python worker."""
    return Encoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the id ``end`` to every text."""
    out = np.insert(ids, offsets[1:], end)
    return out, offsets + np.arange(len(offsets))


def as_binary(ids: np.ndarray, offsets: np.ndarray, kind: str = "<u4") -> pa.Array:
    """Each text's ids as integers of type ``kind`` in one binary cell; little-endian unsigned 32-bit ones by default."""
    data = np.ascontiguousarray(ids, kind)
    places = (offsets * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).cast(pa.binary())
