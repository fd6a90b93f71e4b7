"""Near-duplicate documents by MinHash banding and sequential Bayesian verification.

1. Every text becomes its set of distinct five-word shingles, a MinHash
   signature and one key per signature band. Texts with equal sets are one
   class and go on as one representative.
2. Representatives that share a band key are candidates. Buckets with the same
   members count once, and large buckets are dealt out in blocks.
3. Inside a block, signatures are compared a few hashes at a time. A pair is
   given up once the posterior probability that it is similar enough falls
   below ``MISS``; survivors are confirmed on their full shingle sets.
   Documents already reached are not compared again, so no list of pairs is
   ever written, only the links that hold a block's groups together.
4. Connected components of those links give the groups.

Of the pairs exactly at the threshold, banding and comparison together miss about
1 in 17,000 at 85 % and 1 in 19,000 at 80 %; of more similar pairs, fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.hot_joins import join_spread
from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import hash_words, plain_strings, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent of the union
HASHES = 126
BAND_MISS = 5e-5  # accepted share of pairs at the threshold that have no band in common
STEP = 21  # hashes compared before the next decision
MISS = 1e-6  # a pair is given up when its probability of being similar enough is lower
BLOCK = 1_000  # documents of one bucket compared in one go

FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES + SHINGLE_WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
PRINTS = "doc_id long, n_shingles long, twin binary, bands array<long>"
SETS = "doc_id long, n_shingles long, signature binary, shingles binary"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a text of fewer words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    codes = hash_words(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    mixed = np.zeros(len(codes), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(codes))):
        mixed[: len(codes) - k] += codes[k:] * FACTORS[HASHES + k]
    mixed ^= mixed >> np.uint64(31)
    out = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(mixed[a : b - SHINGLE_WORDS + 1]))
        else:
            lengthened = np.append(codes[a:b], np.uint64(b - a)) * FACTORS[HASHES : HASHES + b - a + 1]
            out.append(lengthened.sum(dtype=np.uint64, keepdims=True)[: int(b > a)])
    return out


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and hashes in each: the longest bands that miss few enough pairs of that similarity."""
    for rows in range(HASHES, 0, -1):
        if (1 - (percent / 100) ** rows) ** (HASHES // rows) <= BAND_MISS:
            return HASHES // rows, rows
    raise ValueError(f"{HASHES} hashes are too few for a similarity of {percent} %")


def _signatures(full: list[np.ndarray]) -> np.ndarray:
    """The least value of every hash over each non-empty set."""
    every = np.concatenate([np.zeros(0, np.uint64), *full])
    begins = np.cumsum([0, *map(len, full)])[:-1]
    least = np.zeros((len(full), HASHES), np.uint64)
    for k in range(HASHES if full else 0):
        least[:, k] = np.minimum.reduceat(every * FACTORS[k], begins)
    return least


def _prints(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """What all texts are first compared by: the digest of each set and a key for each band of its signature."""
    bands, band_rows = banding(percent)
    for batch in (part for whole in batches for part in slices(whole)):
        sets = shingle_sets(plain_strings(batch.column("text")))
        least = _signatures([s for s in sets if len(s)])
        keys = np.zeros((len(least), bands), np.uint64)
        for k in range(band_rows):
            keys = (keys ^ least[:, k : bands * band_rows : band_rows]) * FACTORS[k]
            keys ^= keys >> np.uint64(29)
        keys += np.arange(bands, dtype=np.uint64) * FACTORS[-1]
        rows = iter(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "twin", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature and full set of each text that has words."""
    for batch in (part for whole in batches for part in slices(whole)):
        sets = shingle_sets(plain_strings(batch.column("text")))
        full = np.flatnonzero([len(s) for s in sets])
        sets = [sets[i] for i in full.tolist()]
        signatures = (_signatures(sets) >> np.uint64(48)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(full)).cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "signature", "shingles"],
        )


def least_agreement(hashes: int, threshold: float, miss: float = MISS) -> int:
    """Fewest equal hashes of ``hashes`` at which similarity >= ``threshold`` is still likelier than ``miss``.

    With a uniform prior the posterior is a beta distribution, whose upper tail
    is a sum of binomial terms.
    """
    tail = 0.0
    for equal in range(hashes + 1):
        tail += comb(hashes + 1, equal) * threshold**equal * (1 - threshold) ** (hashes + 1 - equal)
        if tail >= miss:
            return equal
    return hashes


def decisions(percent: int) -> list[int]:
    """The fewest equal hashes with which a pair goes on after each step."""
    return [least_agreement(n, percent / 100) for n in range(STEP, HASHES + 1, STEP)]


def links_within(
    ids: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, sets: list[bytes], percent: int, enough: list[int]
) -> list[tuple[int, int]]:
    """Links that connect the similar documents of one block, each to its group's smallest id."""
    left, links = np.argsort(ids, kind="stable"), []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            x = reached.pop()
            near = left[100 * np.minimum(sizes[left], sizes[x]) >= percent * np.maximum(sizes[left], sizes[x])]
            equal = np.zeros(len(near), np.int64)
            for step, least in enumerate(enough):
                part = slice(step * STEP, (step + 1) * STEP)
                equal += (signatures[near, part] == signatures[x, part]).sum(axis=1)
                near, equal = near[equal >= least], equal[equal >= least]
            mine = np.frombuffer(sets[x], np.uint64)
            found = []
            for y in near.tolist():
                both = len(np.intersect1d(mine, np.frombuffer(sets[y], np.uint64), assume_unique=True))
                if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                    found.append(y)
            if found:
                left = left[~np.isin(left, found)]
                reached += found
                links += [(int(ids[y]), int(ids[root])) for y in found]
    return links


def _block_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of consecutive rows with the same bucket and block; a block may span batches."""
    held: list[pa.RecordBatch] = []
    enough = decisions(percent)

    def linked(parts: list[pa.RecordBatch]) -> list[tuple[int, int]]:
        rows = pa.Table.from_batches(parts)
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
        return links_within(rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy(), signatures, rows["shingles"].to_pylist(), percent, enough)

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    key = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("band", "block")], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        links = []
        for a, b in zip(starts, starts[1:]):
            if a == b:
                continue
            if held and key != tuple(keys[a]):
                links += linked(held)
                held = []
            key = tuple(keys[a])
            held.append(batch.slice(a, b - a))
        yield as_batch(links)
    if held:
        yield as_batch(linked(held))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the members (band, block, doc_id) of every block."""
    dealt = members.join(sets, "doc_id").repartition("band", "block").sortWithinPartitions("band", "block")
    return stored(dealt.mapInArrow(partial(_block_links, percent=percent), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets overlap by ``percent`` of their union or more.

    Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over such overlaps, its own included) and kept (it is that
    document). A null, empty or blank text has no shingles and is alone, as is a
    row without an id, whose component_id is null and which is kept. Rows that
    share an id count as one document. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    prints = stored(texts.mapInArrow(partial(_prints, percent=percent), PRINTS), "prints")
    known = prints.where("doc_id is not null and twin is not null")
    heads = known.groupBy("twin").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
    banded = stored(
        known.select("doc_id", "bands")
        .join(heads.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
        .distinct(),
        "bands",
    )
    buckets = (
        banded.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
        .where("n > 1")
        .groupBy("n", "first", "members")
        .agg(F.min("band").alias("band"))
        .select("band", "first", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    members = stored(banded.join(buckets, "band").withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)")), "members")
    # Sets are large, so they are made again for candidates instead of being kept for all.
    candidates = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(candidates.mapInArrow(_sets, SETS), "sets")
    # First every block by itself, with its bucket's first document in each, which ties a large group's blocks together.
    blocks = F.when(F.col("doc_id") == F.col("first"), F.expr("sequence(0L, blocks - 1)")).otherwise(F.array("own"))
    links = _links(members.select("doc_id", "band", F.explode(blocks).alias("block")), sets, percent)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        # Then documents of different blocks, in buckets that are not one group by now.
        part = connected_components(links).withColumnRenamed("node", "doc_id")
        large = large.join(part, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        mixed = large.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        pairs = F.expr("transform(sequence(0L, blocks - 1), k -> least(k, own) * blocks + greatest(k, own))")
        across = large.join(mixed.select("band"), "band", "left_semi").select("doc_id", "band", F.explode(pairs).alias("block"))
        links = links.union(_links(across, sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "head")
    classes = heads.join(groups, "head", "left").select("twin", "n", F.coalesce("component", "head").alias("component"))
    rows = prints.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("twin")).alias("twin"))
    return (
        join_spread(rows, classes, "twin", prints.count())
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").isNull() | (F.col("doc_id") == F.col("component_id")))
    )
