"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A hash rotates a vector by three rounds of random signs and fast Hadamard
transform, then takes the axis, with its sign, that the result is closest to.
Every vector is filed under one axis in each table; a query looks under its
several closest axes. The vectors filed there are compared exactly, as one matrix
product per bucket, and only the best of each bucket leave the task. Buckets
larger than ``BUCKET`` are dealt out in parts, each of which the queries visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

TABLES, PROBES = 16, 10
BUCKET = 8_192
FILED = "vec_id long, vector binary, axes array<int>"


def rotations(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of each row, padded to a power of two."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        out *= signs
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
    return out


def closest_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Keys (table and signed axis) of the ``probes`` closest axes in every table."""
    keys = []
    for table in range(tables):
        turned = rotations(vectors, table)
        both = np.concatenate([turned, -turned], axis=1)
        best = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        keys.append(table * both.shape[1] + best)
    return np.concatenate(keys, axis=1)


def _filed(tables: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                (i, v)
                for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist())
                if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
            ]
            for size in sorted({len(v) for _, v in kept}):
                same = [(i, v) for i, v in kept if len(v) == size]
                vectors = np.array([v for _, v in same], np.float64)
                axes = closest_axes(vectors / np.abs(vectors).max(axis=1, keepdims=True), tables, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([i for i, _ in same], pa.int64()),
                        pa.array([v.tobytes() for v in vectors], pa.binary()),
                        pa.array(list(axes.astype(np.int32)), pa.list_(pa.int32())),
                    ],
                    ["vec_id", "vector", "axes"],
                )

    return file


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of the query and each row, the same for equal rows wherever they stand."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _nearest(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, vectors, units = None, [], [], None
        for batch in batches:
            found = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("axis", "part", "size", "is_query", "vec_id", "vector"))):
                if row[:3] != key:
                    key, ids, vectors, units = row[:3], [], [], None
                vector = np.frombuffer(row[5])
                if not row[3]:
                    ids.append(row[4])
                    vectors.append(vector)
                    continue
                if not ids:
                    continue
                if units is None:
                    all_ids, matrix = np.array(ids), np.array(vectors)
                    units = matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
                rough = units @ (vector / np.sqrt((vector * vector).sum()))
                rough[all_ids == row[4]] = -np.inf
                # Equal vectors may differ in the last digits here, so all that come close are measured again.
                least = np.partition(rough, -k)[-k] - 1e-9 if len(rough) > k else -2.0
                near = np.flatnonzero(rough >= least)
                scores = cosines(vector, matrix[near])
                for j in np.lexsort((all_ids[near], -scores))[:k]:
                    found.append((row[4], int(all_ids[near[j]]), float(scores[j])))
            columns = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"]
            )

    return search


def _probed(probes: int, tables: int):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axes = [
                closest_axes(v / np.abs(v).max(), tables, probes)[0].astype(np.int32)
                for v in (np.frombuffer(x)[None] for x in batch.column("vector").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(axes, pa.list_(pa.int32()))], ["vec_id", "vector", "axes"]
            )

    return probe


def nearest_neighbours(
    embeddings: DataFrame, is_query: str, k: int = 5, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest other rows found for each row of (vec_id, embedding) that ``is_query`` selects.

    Returns query_id, rank from 1, vec_id and score: the cosine in double
    precision, ties to the smaller vec_id. Vectors that are null, empty or zero, or
    hold null or non-finite parts, take no part, nor do rows without an id; only
    vectors of one length are compared. Rows that share an id count once. A query
    for which the probed buckets hold fewer than ``k`` rows is compared with all.
    """
    filed = stored(embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_filed(tables), FILED), "vectors")
    size = F.length("vector").alias("size")
    points = filed.select("vec_id", "vector", size, F.explode("axes").alias("axis"))
    # At most two axes per dimension and table, whatever the number of vectors.
    parts = points.groupBy("axis", "size").agg(F.ceil(F.count("*") / BUCKET).alias("parts"))
    dealt = points.join(F.broadcast(parts), ["axis", "size"]).select(
        "axis", "size", F.expr("pmod(xxhash64(vec_id), parts)").alias("part"), F.lit(False).alias("is_query"), "vec_id", "vector"
    )

    def search(queries: DataFrame, points: DataFrame) -> DataFrame:
        asked = queries.join(F.broadcast(parts), ["axis", "size"]).select(
            "axis", "size", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.lit(True).alias("is_query"), "vec_id", "vector"
        )
        key = ["axis", "size", "part"]
        rows = points.unionByName(asked).repartition(*key).sortWithinPartitions(*key, "is_query")
        return stored(rows.mapInArrow(_nearest(k), "query_id long, vec_id long, score double"), "near-vectors")

    queries = filed.where(is_query).select("vec_id", "vector")
    probed = queries.mapInArrow(_probed(probes, tables), FILED).select("vec_id", "vector", size, F.explode("axes").alias("axis"))
    found = search(probed, dealt)
    full = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    short = queries.join(full.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if not short.isEmpty():
        # Each vector is under one axis of the first table, so its axes together hold all.
        first = points.groupBy("vec_id", "vector").agg(F.min("axis").alias("axis")).select("axis").distinct()
        every = short.select("vec_id", "vector", size).join(parts.join(first, "axis", "left_semi").select("axis", "size"), "size")
        found = found.union(search(every, dealt.join(first, "axis", "left_semi")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
