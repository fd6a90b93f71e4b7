"""Exact top-k BM25 search with whole documents as queries.

Documents are dealt into shards of bounded size, and every query visits every
shard: the queries are written once to shared storage, and the task of each shard
reads them there, so that no copies of them are shuffled. A whole text has hundreds of terms, most of them common, so bounds on what
groups of documents could score exclude few of them. Instead a shard scores all
its documents for a block of queries at once: terms that many documents have by
one matrix product, the others by their postings. That is done in single
precision; documents that could be among the best by it are scored again in
double precision, always in the same order of terms, so that equal texts tie. All
shards use the statistics of the whole collection, so their answers merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import new_folder, stored
from ledgerlake.llm.words import hash_words, plain_strings, slices, split_words
from ledgerlake.session import worker_address

K1, B = 1.2, 0.75
SHARD_POSTINGS = 6_000_000
LEAST_POSTINGS = 1_000_000  # smaller shards are not made just to keep more cores at work
COMMON = 10  # a term is common if one document in so many has it
BLOCK_SCORES = 2_000_000  # scores held at once
QUERIES_READ = 1_000  # queries held at once
ROUNDING = 1e-3  # more than single precision can be off, as a share of a score
TERMS = "doc_id long, n_words long, terms array<long>, counts array<int>"
QUERIES = pa.schema({"query_id": pa.int64(), "terms": pa.list_(pa.int64()), "n": pa.list_(pa.int32())})


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text and their counts; a term is a lower-case word without outer punctuation."""
    for batch in (part for whole in batches for part in slices(whole)):
        words = split_words(pc.utf8_lower(plain_strings(batch.column("text"))))
        bare = pc.utf8_trim(words.distinct, characters=".,;:!?\"'()[]{}<>|*%$&-")
        codes = hash_words(bare).view(np.int64)[words.codes] if len(words.codes) else np.zeros(0, np.int64)
        pairs = [np.unique(codes[a:b], return_counts=True) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        ends = np.cumsum([0, *(len(t) for t, _ in pairs)]).astype(np.int32)
        flat = [np.concatenate([np.zeros(0, kind), *(p[k] for p in pairs)]).astype(kind) for k, kind in ((0, np.int64), (1, np.int32))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.offsets)), *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in flat)],
            ["doc_id", "n_words", "terms", "counts"],
        )


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, n = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])


class Shard:
    """The terms of some documents, by document and by term."""

    def __init__(self, doc_ids: np.ndarray, n_words: np.ndarray, terms: np.ndarray, counts: np.ndarray, ends: np.ndarray, mean_words: float):
        self.order = np.argsort(doc_ids, kind="stable")
        self.doc_ids, self.counts, self.ends = doc_ids[self.order], counts, ends
        self.lengths = K1 * (1 - B + B * n_words / mean_words)
        place = np.empty(len(doc_ids), np.int32)
        place[self.order] = np.arange(len(doc_ids))
        by_term = np.argsort(terms, kind="stable")
        ascending = terms[by_term]
        self.cuts = np.append(np.flatnonzero(np.diff(ascending, prepend=ascending[:1] - 1)), len(terms))
        self.terms, sizes = ascending[self.cuts[:-1]], np.diff(self.cuts)
        del ascending
        self.codes = np.empty(len(terms), np.int32)
        self.codes[by_term] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        rows = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(ends))[by_term]
        counts = counts[by_term].astype(np.float32)
        # A posting is a document's place and the term's impact on its score, side by side.
        self.postings = np.empty(len(terms), [("doc", np.int32), ("impact", np.float32)])
        self.postings["doc"] = place[rows]
        self.postings["impact"] = counts * np.float32(K1 + 1) / (counts + self.lengths.astype(np.float32)[rows])
        common = np.flatnonzero(sizes * COMMON >= len(doc_ids))
        self.row = np.full(len(sizes), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(doc_ids)), np.float32)
        for row, code in enumerate(common):
            part = self.postings[self.cuts[code] : self.cuts[code + 1]]
            self.common[row, part["doc"]] = part["impact"]

    def _exact(self, places: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of the given documents in double precision; ``codes`` ascend."""
        scores, codes = np.empty(len(places)), codes.astype(np.int32)
        for i, row in enumerate(self.order[places].tolist()):
            own = slice(self.ends[row], self.ends[row + 1])
            at = np.minimum(self.codes[own].searchsorted(codes), own.stop - own.start - 1)
            shared = np.flatnonzero(self.codes[own][at] == codes)
            counts = self.counts[own][at[shared]]
            scores[i] = (weights[shared] * (counts * (K1 + 1) / (counts + self.lengths[row]))).sum()
        return scores

    def top(self, queries: list[tuple[int, np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query (id, distinct terms, weights), the ids and scores of its ``k`` best documents, ties to the smaller id.

        Documents with the query's own id are left out, and so is a query without matches.
        """
        size, packed = max(1, BLOCK_SCORES // len(self.doc_ids)), self.postings.view(np.int64)
        for block in (queries[i : i + size] for i in range(0, len(queries), size)):
            asked, factors = [], np.zeros((len(block), len(self.common)), np.float32)
            for i, (_, terms, weights) in enumerate(block):
                codes = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
                known = self.terms[codes] == terms
                codes, weights = codes[known], weights[known]
                asked.append((codes, weights))
                rows = self.row[codes]
                factors[i, rows[rows >= 0]] = weights[rows >= 0]
            for (query, _, _), (codes, weights), scores in zip(block, asked, factors @ self.common):
                rare = self.row[codes] < 0
                if rare.any():
                    begins, ends = self.cuts[codes[rare]], self.cuts[codes[rare] + 1]
                    # As plain numbers, as those are copied many times faster.
                    found = np.concatenate([packed[a:b] for a, b in zip(begins.tolist(), ends.tolist())]).view(self.postings.dtype)
                    scores += np.bincount(found["doc"], found["impact"] * np.repeat(weights[rare], ends - begins), len(scores))
                scores[slice(*np.searchsorted(self.doc_ids, [query, query + 1]))] = 0
                least = np.partition(scores, -k)[-k] * (1 - ROUNDING) if len(scores) > k else 0
                places = np.flatnonzero((scores >= least) & (scores > 0))
                if len(places):
                    exact = self._exact(places, codes, weights)
                    best = np.argsort(-exact, kind="stable")[:k]
                    yield query, self.doc_ids[places[best]], exact[best]


def _flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list begins and ends."""
    return pc.list_flatten(column).to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])


def _answers(queries: str, k: int, docs: int, mean_words: float):
    """Search the documents of a task for all queries in the folder at the address ``queries``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held) if (held := [b for b in batches if len(b)]) else None
        if table is None:
            return
        (terms, ends), (counts, _) = _flat(table["terms"]), _flat(table["counts"])
        doc_ids, n_words = table["doc_id"].to_numpy(), table["n_words"].to_numpy()
        held, table = None, None
        shard = Shard(doc_ids, n_words, terms, counts, ends, mean_words)
        del terms, counts
        store, root = pafs.FileSystem.from_uri(queries)
        files = ds.dataset(root, QUERIES, "parquet", store)
        for rows in files.to_batches(batch_size=QUERIES_READ, batch_readahead=1, fragment_readahead=1, use_threads=False):
            (terms, ends), (n, _) = _flat(rows.column("terms")), _flat(rows.column("n"))
            weights = np.log(1 + (docs - n + 0.5) / (n + 0.5))
            asked = [(q, terms[a:b], weights[a:b]) for q, a, b in zip(rows.column("query_id").to_pylist(), ends[:-1], ends[1:])]
            found = list(shard.top(asked, k))
            ends = np.cumsum([0, *(len(ids) for _, ids, _ in found)]).astype(np.int32)
            ids, scores = (np.concatenate([np.zeros(0, kind), *(f[c] for f in found)]) for c, kind in ((1, np.int64), (2, np.float64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (ids, scores))],
                ["query_id", "doc_ids", "scores"],
            )

    return answer


def similar_texts(docs: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` other documents (doc_id, text) that best match each document that ``is_query`` selects.

    A query is all distinct terms of its text. Returns query_id, rank from 1,
    doc_id and score (BM25), ties to the smaller doc_id; documents that share no
    query term are no matches, so a query may have fewer rows or none. Null, empty
    and blank texts and rows without an id take no part.
    """
    index = stored(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_terms, TERMS), "terms").where("n_words > 0")
    total = index.agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"), F.sum(F.size("terms")).alias("postings")).first()
    postings = total["postings"] or 1
    shards = max(-(-postings // SHARD_POSTINGS), min(docs.sparkSession.sparkContext.defaultParallelism, -(-postings // LEAST_POSTINGS)))
    frequency = index.select("terms").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").cast("int").alias("n"))
    asked = index.where(is_query).select("doc_id", F.explode("terms").alias("term"))
    known = F.sort_array(F.collect_set(F.struct("term", "n")))
    queries = asked.join(frequency, "term").groupBy(F.col("doc_id").alias("query_id")).agg(known.alias("known"))
    folder = new_folder(docs.sparkSession, "queries")
    queries.select("query_id", F.col("known.term").alias("terms"), F.col("known.n").alias("n")).write.option("compression", "zstd").parquet(folder)
    mean = (total["words"] or 0) / max(1, total["docs"])
    answers = _answers(worker_address(docs.sparkSession, folder), k, total["docs"], mean)
    # Each partition is a shard.
    found = index.repartition(int(shards), "doc_id").mapInArrow(answers, "query_id long, doc_ids array<long>, scores array<double>")
    # Sorted by falling score, then by id; a shard's answers stay one row until only the best are left.
    matches = F.transform(F.arrays_zip("doc_ids", "scores"), lambda x: F.struct((-x["scores"]).alias("below"), x["doc_ids"].alias("doc_id")))
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list(matches))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.doc_id", (-F.col("x.below")).alias("score")
    )
