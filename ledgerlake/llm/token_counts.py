"""Token counts under a unigram vocabulary, with scores shared along a trie of words.

The distinct words of a batch are visited in sorted order, which is the order of
a depth-first walk over their trie. The forward score of a node (the best way to
cut the text up to there into vocabulary pieces, and its number of pieces) stays
on a stack, so a prefix that many words share is scored once. Each word keeps the
count at its last node, and a text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import plain_strings, slices, split_words, sums

MARK = "▁"  # stands for the space before a word
# Words whose counts one Python worker remembers; forgetting them changes no result.
REMEMBERED = 1_000_000
COUNTS = "doc_id long, n_words long, n_tokens long"


class Vocabulary:
    """Pieces of a sentencepiece file as a trie of reversed pieces.

    Pieces are taken to occur as often as their rank suggests: the piece of rank
    r has the score -log(r + 1). Characters outside the vocabulary count as one
    token per UTF-8 byte, at the score of the last rank each.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.scores = {model.id_to_piece(i): -log(rank + 1) for rank, i in enumerate(order, 1)}
        self.byte_score = -log(len(order) + 1)
        self.ends: dict = {}
        for piece, score in self.scores.items():
            node = self.ends
            for c in reversed(piece):
                node = node.setdefault(c, {})
            node[""] = score
        self.known: dict[str, int] = {}

    def count_sorted(self, words: list[str]) -> Iterator[int]:
        """Tokens of each word (its mark included); faster the more neighbours share a prefix."""
        ends, before, scores, counts = self.ends, "", [0.0], [0]
        for word in words:
            shared = len(commonprefix((before, word)))
            del scores[shared + 1 :], counts[shared + 1 :]
            for at in range(shared, len(word)):
                n = len(word[at].encode())
                best, count = scores[at] + n * self.byte_score, counts[at] + n
                node, start = ends, at
                while start >= 0 and (node := node.get(word[start])) is not None:
                    if "" in node and (score := scores[start] + node[""]) > best:
                        best, count = score, counts[start] + 1
                    start -= 1
                scores.append(best)
                counts.append(count)
            before = word
            yield counts[-1]

    def counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted(w for w in words if w not in self.known)
        self.known.update(zip(new, self.count_sorted([MARK + w for w in new])))
        return np.fromiter((self.known[w] for w in words), np.int64, len(words))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Words and tokens of every document (doc_id, text), a row per input row.

    Words are runs of characters other than ASCII white space. A null, empty or
    blank text has none. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(plain_strings(batch.column("text")))
            tokens = vocabulary(vocabulary_file).counts(words.distinct.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(sums(tokens[words.codes], words.offsets))],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS)
