"""Exact set-similarity join of documents on their five-word shingles, by T-occurrence search.

Two documents link if their shingle sets share ``percent`` of their union or more.
Each then holds at least T shingles of the other, T being that share of its own
size, so the partners of a document are those that occur T times or more in the
inverted lists of its shingles. DivideSkip finds them: short lists are counted
together, and only ids that are frequent there are looked up in the long lists by
binary search. Where those are many, counting the long lists as well is faster.

The lists are spread with the same argument. Equal sets are one class and go on as one
document. Each set then shows the first of its shingles in a fixed order (that of
their hashes). Of those, linked documents have a known number in common, so a
document with fewer that any other one shows is linked to nothing and is done: most
are. The same holds for what the others show, with rare shingles first: linked
documents share one among their first few. These are the keys that bring documents
together.

Documents that such keys connect, over others if need be, are searched together. Where
that would be too many for one task, the keys are taken one by one: first every
document is searched among those with which it shares its most frequent key, which
ties together nearly all groups, and then the keys that still join different groups
are searched completely. Members of one group are not compared again, so no group is
ever written as pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.hot_joins import join_spread
from ledgerlake.llm.near_duplicates import shingle_sets
from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import plain_strings, slices
from ledgerlake.operators.joins import join_checked

SIMILARITY = 80  # per cent of the union
SHOWN = 25  # per cent of its shingles that a set shows beyond those that it may lack
BLOCK = 2_000_000  # shingles of the documents searched in one go
SKIP = 0.0085  # sets how many lists count as long
LOOKUP = 40  # cost of a look-up in a long list against counting one entry
PRINTS = "doc_id long, n_shingles long, twin binary, keys array<long>"
MOST_BROADCAST = 2_000_000  # document ids sent to all executors; more are joined by a shuffle


def least_common(size: int, percent: int) -> int:
    """The fewest shingles that a set of ``size`` shares with any set it links to."""
    return -(-percent * size // 100)


def beyond(size: int) -> int:
    """How many shingles a set shows beyond those that a linked one may lack."""
    return max(1, size * SHOWN // 100)


def shown(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the set's first shingles. Linked sets share ``beyond(size)`` of these or more, for the smaller size.

    Two bytes of each hash are left out to save space: keys only propose what is compared in full.
    """
    n = len(shingles)
    return (shingles[: n - least_common(n, percent) + beyond(n)] >> np.uint64(16)).view(np.int64)


def _prints(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's set, and the keys that it shows."""
    for batch in (part for whole in batches for part in slices(whole)):
        sets = shingle_sets(plain_strings(batch.column("text")))
        twins = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        keys = [shown(s, percent) if len(s) else None for s in sets]
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(twins, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "twin", "keys"])


class Lists:
    """Inverted lists over the shingle sets of some documents, given by number."""

    def __init__(self, sets: dict[int, np.ndarray]):
        self.size = len(sets)
        owners = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
        every = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
        order = np.lexsort((owners, every))
        every, self.owners = every[order], owners[order]
        begins = np.flatnonzero(np.diff(every, prepend=~every[:1]))
        self.shingles, self.cuts = every[begins], np.append(begins, len(every))
        # Every entry as one number, list first, so that one binary search looks a document up in a list.
        self.span = int(self.owners.max(initial=0)) + 1
        self.entries = np.repeat(np.arange(len(begins)), np.diff(self.cuts)) * self.span + self.owners

    def _counts(self, lists: np.ndarray) -> np.ndarray:
        """How often each document occurs in the given lists."""
        begins, sizes = self.cuts[lists], self.cuts[lists + 1] - self.cuts[lists]
        places = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.owners[places], minlength=self.span)

    def occurring(self, shingles: np.ndarray, least: int) -> list[tuple[int, int]]:
        """Documents that hold at least ``least`` of the shingles, and how many they hold."""
        at = np.searchsorted(self.shingles, shingles)
        inside = at < len(self.shingles)
        at = at[inside][self.shingles[at[inside]] == shingles[inside]]
        if len(at) < least:
            return []
        sizes = self.cuts[at + 1] - self.cuts[at]
        at = at[np.argsort(sizes, kind="stable")]
        n_long = min(least - 1, int(least / (SKIP * log2(sizes.max() + 1) + 1)))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        counts = self._counts(short)
        docs = np.flatnonzero(counts >= least - n_long)
        if len(docs) * n_long * LOOKUP > (self.cuts[long + 1] - self.cuts[long]).sum():
            counts = (counts + self._counts(long))[docs]
        else:
            wanted = long[:, None] * self.span + docs
            places = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            counts = counts[docs] + (self.entries[places] == wanted).sum(axis=0)
        enough = counts >= least
        return list(zip(docs[enough].tolist(), counts[enough].tolist()))


def links_among(ids: list[int], groups: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar documents of a block, apart from those already in one group."""
    left = dict(sorted(zip(range(len(ids)), sets), key=lambda x: ids[x[0]]))
    together = defaultdict(list)
    for i, group in enumerate(groups):
        together[group].append(i)
    lists, links = Lists(left), []
    while left:
        root = next(iter(left))
        reached = []
        found = [root]
        while left:
            for i in found:
                # A group comes along as a whole.
                members = [m for m in together.pop(groups[i], ()) if m in left]
                reached += members
                for m in members:
                    del left[m]
            if not reached:
                break
            if 2 * len(left) < lists.size:
                lists = Lists(left)
            x = reached.pop()
            found = []
            for y, both in lists.occurring(sets[x], least_common(len(sets[x]), percent)):
                if y in left and 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                    found.append(y)
                    links.append((ids[x], ids[y]))
    return links


def _search(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that share key and block; a run may span batches."""
    now, ids, groups, texts = None, [], [], []

    def linked() -> pa.RecordBatch:
        sets = [s for batch in slices(pa.record_batch({"text": pa.array(texts, pa.large_string())})) for s in shingle_sets(plain_strings(batch.column("text")))]
        links = np.array(links_among(ids, groups, sets, percent), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    for batch in batches:
        for *block, doc_id, group, text in zip(*(batch.column(c).to_pylist() for c in ("key", "block", "doc_id", "component", "text"))):
            if block != now:
                if len(ids) > 1:
                    yield linked()
                now, ids, groups, texts = block, [], [], []
            ids.append(doc_id)
            groups.append(group)
            texts.append(text)
    if len(ids) > 1:
        yield linked()


def _links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Search every block of members (key, block, doc_id, component)."""
    dealt = join_checked(texts, stored(members, "members"), "doc_id", "inner", verify=True).repartition("key", "block").sortWithinPartitions("key", "block")
    return stored(dealt.mapInArrow(partial(_search, percent=percent), "a long, b long"), "shingle-links")


def _shared_keys(keys: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The keys (doc_id, key) that several documents show, without documents that have too few of them to be linked."""
    # Nearly all keys are shown once, so counting them where they meet moves less than a count that is joined back.
    shared = stored(keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"), "shared")
    common = F.ceil(F.col("size") * percent / 100)
    enough = shared.groupBy("doc_id").agg(F.count("*").alias("found")).join(sizes, "doc_id").withColumn("least", F.greatest(F.lit(1), F.floor(common * SHOWN / 100)))
    return shared.join(enough.where("found >= least").select("doc_id", "size", "least", "shown"), "doc_id")


def _rare_keys(shared: DataFrame) -> DataFrame:
    """Of each document's keys, the rarest, one of which any linked document has among its own."""
    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy("n", "key")) + F.col("shown") - F.count("*").over(own)
    return shared.withColumn("place", place).where("place <= shown - least + 1").select("doc_id", "size", "key")


def _blocks(members: DataFrame, key: str) -> DataFrame:
    """For each key that several documents hold: its first document and the number of blocks that they fill."""
    found = members.groupBy(key).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.sum("size").alias("shingles"))
    return found.where("n > 1").select(key, "first", F.ceil(F.col("shingles") / BLOCK).alias("blocks"))


def _links_by_key(shared: DataFrame, rare: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between documents that are too many to be searched together."""
    own, every = F.expr("array(pmod(xxhash64(doc_id), blocks))"), F.expr("sequence(0L, blocks - 1)")
    best = shared.groupBy("doc_id").agg(F.max("size").alias("size"), F.min(F.struct(-F.col("n"), "key")).alias("x")).select("doc_id", "size", "x.key")
    # A key's first document stands in every block and so ties them together.
    block = F.explode(F.when(F.col("doc_id") == F.col("first"), every).otherwise(own)).alias("block")
    links = _links(best.join(_blocks(best, "key"), "key").select("doc_id", "key", F.col("doc_id").alias("component"), block), texts, percent)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = stored(rare.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "grouped")
    mixed = (
        grouped.groupBy("key", "component")
        .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"), F.sum("shingles").alias("shingles"), F.bit_xor("members").alias("members"))
        .where("groups > 1")
        .groupBy("largest", "groups", "shingles", "members")  # keys of the same documents count once
        .agg(F.min("key").alias("key"))
        .select("key", F.col("largest.component").alias("main"), F.ceil(F.col("shingles") / BLOCK).alias("blocks"))
    )
    # All but the largest group's documents go to every block.
    block = F.explode(F.when(F.col("component") == F.col("main"), own).otherwise(every)).alias("block")
    return links.union(_links(grouped.join(mixed, "key").select("doc_id", "key", "component", block), texts, percent))


def similarity_join(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Link the documents (doc_id, text) whose shingle sets share ``percent`` of their union or more.

    Returns a row per input row: doc_id, n_shingles (size of its set) and component_id
    (the smallest doc_id reachable over links, its own included). No link between
    different texts is missed. A text with fewer than five words is one shingle; a
    null, empty or blank one has none and links to nothing, as does a row without an
    id, whose component_id is null. Rows that share an id count as one document.
    An empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    prints = stored(texts.mapInArrow(partial(_prints, percent=percent), PRINTS), "prints")
    known = prints.where("doc_id is not null and twin is not null")
    heads = stored(known.groupBy("twin").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")), "heads")
    chosen = join_checked(known, heads.select(F.col("head").alias("doc_id")), "doc_id", "left_semi", verify=True, max_rows=MOST_BROADCAST)
    sizes = known.groupBy("doc_id").agg(F.max("n_shingles").alias("size"), F.max(F.size("keys")).alias("shown"))
    shared = _shared_keys(chosen.select("doc_id", F.explode("keys").alias("key")), sizes, percent)
    shared = stored(_shared_keys(shared.select("doc_id", "key"), sizes, percent), "shared")
    rare = stored(_rare_keys(shared), "rare")
    connected = connected_components(rare.join(_blocks(rare, "key"), "key").select("doc_id", "first")).withColumnRenamed("node", "doc_id")
    candidates = stored(
        rare.groupBy("doc_id").agg(F.max("size").alias("size")).join(connected, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")),
        "candidates",
    )
    blocks = _blocks(candidates, "component")
    together = candidates.join(blocks.where("blocks = 1"), "component")
    links = _links(together.select("doc_id", F.col("component").alias("key"), F.lit(0).alias("block"), F.col("doc_id").alias("component")), texts, percent)
    apart = stored(candidates.join(blocks.where("blocks > 1"), "component").select("doc_id"), "apart")
    if not apart.isEmpty():
        links = links.union(_links_by_key(shared.join(apart, "doc_id", "left_semi"), rare.join(apart, "doc_id", "left_semi"), texts, percent))
    groups = connected_components(links).withColumnRenamed("node", "head")
    classes = heads.join(groups, "head", "left").select("twin", "n", F.coalesce("component", "head").alias("component"))
    rows = prints.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("twin")).alias("twin"))
    return join_spread(rows, classes, "twin", prints.count()).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
