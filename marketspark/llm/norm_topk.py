"""Exact top-k search by inner product, over vectors grouped by length.

Vectors of integers are sorted by length (Euclidean norm) and packed into buckets of at most
``BUCKET`` vectors; the queries are packed into blocks the same way.  A query's ``k``-th best score
in the bucket of the longest vectors is a first threshold: ``q . p <= |q| |p|``, so

* a bucket whose longest vector can't reach the threshold of any query in a block isn't paired with it;
* inside a bucket, a query's threshold divided by ``|q|`` and the bucket's greatest length is the cosine
  that a vector needs at least (Teflioudi et al., "LEMP", 2015).  Above ``COORDINATE_COSINE`` that
  bounds the vector's component where the query is largest, which rules out most vectors; below it
  only vectors too short are ruled out.

The products of all vectors that are left are computed exactly, and the best ``k`` of each pair of
block and bucket are ranked in the end.  Bounds give way to rounding, so ties are never lost.

Vectors that are null, have no id, or hold a null or non-finite component, take no part.  Only vectors with the
same number of components are compared.  Ties go to the smaller id.  Scores must fit a 64-bit integer.
A repeated row counts once; if an id has several vectors, the best score of each pair of ids counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.plans.store import materialize

SCALE = 256
K = 5
BUCKET = 4_096
QUERY_BLOCK = 512
COORDINATE_COSINE = 0.5

PACKED = "size int, block bigint, n int, longest double, ids binary, vectors binary"


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if the vector can't take part."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(vectors: DataFrame, most: int) -> DataFrame:
    """Rows ``vec_id, v, norm``, longest first, in blocks of at most ``most`` vectors of one size."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        last = None

        def block() -> pd.DataFrame:
            ids = np.array([i for i, _ in held], "<i8")
            values = np.array([v for _, v in held], "<i8")
            longest = float(np.sqrt((values.astype(float) ** 2).sum(axis=1).max()))
            return pd.DataFrame([(values.shape[1], int(ids[0]), len(ids), longest, ids.tobytes(), values.tobytes())],
                                columns=["size", "block", "n", "longest", "ids", "vectors"])

        for batch in batches:
            for one in zip(batch["vec_id"], batch["v"]):
                if last is not None and one[0] == last[0] and np.array_equal(one[1], last[1]):
                    continue  # a repeated row
                last = one
                if held and (len(held) == most or len(held[0][1]) != len(one[1])):
                    yield block()
                    held.clear()
                held.append(one)
        if held:
            yield block()

    # Ids part vectors of equal length, so no length is too common for one task.
    order = [F.size("v"), F.desc("norm"), F.col("vec_id")]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order, "v").mapInPandas(pack, PACKED).where("size > 0")


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<i8").reshape(len(ids), -1)


def _best(query_ids, queries, ids, values, k: int, least: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The best ``k`` vectors of a bucket for each query, among those that score ``least`` or more."""
    order = np.argsort(ids)
    ids, values = ids[order], values[order]
    floats = values.astype(float)
    lengths, query_lengths = np.linalg.norm(floats, axis=1), np.linalg.norm(queries.astype(float), axis=1)
    longest = lengths.max()
    several = len(np.unique(ids)) < len(ids)
    exact = longest * query_lengths.max() < 2**52  # then floating-point products are exact, and faster
    for query_id, query, length, bound in zip(query_ids, queries, query_lengths, least):
        left = np.arange(len(ids))
        if np.isfinite(bound) and bound > 0:
            cosine = bound / max(length * longest, 1e-300) * (1 - 1e-9)
            if cosine > 1:
                continue
            keep = lengths * length >= bound * (1 - 1e-9)
            if cosine >= COORDINATE_COSINE:
                at = int(np.argmax(np.abs(query)))
                part = query[at] / length
                spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - part**2))) + 1e-9
                part_of = floats[:, at] / np.maximum(lengths, 1e-300)
                # cos(q, p) >= c keeps p's share along any axis near q's; the nearer, the larger c is.
                low = -1.0 if part * 1.0 < -cosine else part * cosine - spread
                high = 1.0 if part * 1.0 > cosine else part * cosine + spread
                keep &= (part_of >= low) & (part_of <= high)
            left = np.flatnonzero(keep)
        left = left[ids[left] != query_id]
        products = (floats[left] @ query.astype(float)).astype(np.int64) if exact else values[left] @ query
        if several:  # each id's best product; they are in order of id
            order = np.lexsort((-products, ids[left]))
            best = order[np.append(True, ids[left][order][1:] != ids[left][order][:-1])[:len(order)]]
            left, products = left[best], products[best]
        if len(products) > k:
            enough = np.partition(products, len(products) - k)[len(products) - k]
            left, products = left[products >= enough], products[products >= enough]
        for i in np.argsort(-products, kind="stable")[:k]:
            yield int(query_id), int(ids[left[i]]), int(products[i])


def top_k(vectors: DataFrame, queries: Column, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector that ``queries`` selects, its ``k`` best others."""
    ready = vectors.select("vec_id", scaled(F.col("embedding")).alias("v"), queries.alias("asks")).where(
        "v is not null and vec_id is not null").select(
        "*", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm"))
    buckets = materialize(_pack(ready, BUCKET))
    blocks = _pack(ready.where("asks"), QUERY_BLOCK)

    # The bucket with the longest vectors of each size gives every query its first threshold.
    first = buckets.groupBy("size").agg(F.max_by(F.struct("ids", "vectors"), F.struct("longest", "block")).alias("top"))

    def thresholds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                query_ids, asked = _unpack(row.ids, row.vectors)
                scores: dict[int, list[int]] = {}
                none = np.full(len(query_ids), -np.inf)
                for query_id, _, score in _best(query_ids, asked, *_unpack(row.top_ids, row.top_vectors), k, none):
                    scores.setdefault(query_id, []).append(score)
                least = np.array([min(s) if len(s := scores.get(q, [])) == k else -np.inf for q in query_ids.tolist()])
                needed = float((least / np.maximum(np.linalg.norm(asked.astype(float), axis=1), 1e-300)).min())
                rows.append((row.size, row.block, needed, row.ids, row.vectors, least.tobytes()))
            yield pd.DataFrame(rows, columns=["size", "query_block", "needed", "query_ids", "queries", "least"])

    asked = materialize(blocks.join(first, "size").select(
        "size", "block", "ids", "vectors", F.col("top.ids").alias("top_ids"), F.col("top.vectors").alias("top_vectors")
    ).mapInPandas(thresholds, "size int, query_block bigint, needed double, query_ids binary, queries binary, least binary"))

    # Which block meets which bucket is settled on their short descriptions; the vectors follow by id.
    pairs = asked.select("size", "query_block", "needed").join(buckets.select("size", "block", "longest"), "size").where(
        F.col("longest") >= F.col("needed") * (1 - 1e-9)).select("size", "query_block", "block")
    met = pairs.join(asked.drop("needed"), ["size", "query_block"]).join(
        buckets.select("size", "block", "ids", "vectors"), ["size", "block"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(_best(*_unpack(row.query_ids, row.queries), *_unpack(row.ids, row.vectors), k,
                                         np.frombuffer(row.least)), columns=["query_id", "vec_id", "score"])

    found = met.select("query_ids", "queries", "least", "ids", "vectors").mapInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
