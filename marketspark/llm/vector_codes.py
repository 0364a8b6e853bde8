"""Product quantization: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors of integers are cut into equal parts, and every part position gets a codebook by Lloyd's algorithm:
assign each part to the nearest entry, move each entry to the mean of its parts, repeat.

The assignment uses cover trees (Lang and Schubert, "Accelerating k-Means Clustering with Cover Trees", 2023).
Each task packs its vectors into blocks and builds one tree per block and part position, once.  A node stands
for neighbouring parts within a radius of one of them, and lies next to its neighbours in memory, so that
cumulative sums give any node's sum at once.  If a node's nearest entry is closer than any other by more than
twice the radius, the triangle inequality gives that entry to all its parts.  Other nodes are opened, and only
the parts of ambiguous leaves are compared one by one, in whole numbers.  A round brings the driver the
counts and sums per entry, which don't grow with the data.

Vectors that are null, or hold a null or non-finite component, take no part; all others must be of one length
that the parts divide, or a ``ValueError`` says so.  Squared distances must fit a 64-bit integer.  Ties go to the
lower entry.  Repeated rows count each; an id that is there several times starts one entry, with its least vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.norm_topk import scaled
from marketspark.plans.store import materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Vectors of one block, and parts that a node may hold without being divided further.
BLOCK = 8_192
LEAF = 48


class Forest(NamedTuple):
    """The cover trees of a block, one per part position.

    ``points`` holds the parts as ``(position, place, component)``, ``order`` the row that each place came from.
    A node is ``position, begin, end, first child, children``.  Its parts lie at places ``begin .. end-1``, the one
    that its radius is measured from first.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    difference = (points - centre).astype(float)
    return np.sqrt((difference * difference).sum(axis=-1))


def _tree(points: np.ndarray) -> tuple[np.ndarray, list[list[int]], list[float]]:
    """The order, nodes (without position) and radii of one cover tree; every child has at most half its parent's radius."""
    order = np.arange(len(points))
    reach = _distances(points, points[0])
    nodes, radii = [[0, len(points), 0, 0]], [float(reach.max())]
    at = 0
    while at < len(nodes):
        begin, end = nodes[at][:2]
        if end - begin > LEAF and radii[at] > 0:
            left, nodes[at][2] = order[begin:end].copy(), len(nodes)
            while len(left):  # the parent's first part is also the first child's
                reach = _distances(points[left], points[left[0]])
                near = reach <= radii[at] / 2
                members = left[near]
                order[begin:begin + len(members)] = members
                nodes.append([begin, begin + len(members), 0, 0])
                radii.append(float(reach[near].max()))
                begin += len(members)
                left = left[~near]
            nodes[at][3] = len(nodes) - nodes[at][2]
        at += 1
    return order, nodes, radii


def plant(vectors: np.ndarray, parts: int) -> Forest:
    """The cover trees of a block of vectors."""
    cut = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    points, orders, nodes, radii = [], [], [], []
    for position in range(parts):
        order, tree, reach = _tree(cut[position])
        first = len(nodes)
        nodes += [[position, begin, end, first + child, children] for begin, end, child, children in tree]
        radii += reach
        orders.append(order)
        points.append(cut[position][order])
    return Forest(np.array(points), np.array(orders), np.array(nodes), np.array(radii))


def _spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``begins``."""
    return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def assign(forest: Forest, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each part's nearest entry as ``(position, place)``, and the count and sum of every entry's parts."""
    parts, n, width = forest.points.shape
    entries = codebooks.shape[1]
    codes = np.empty(parts * n, dtype=np.int64)
    counts = np.zeros((parts, entries), dtype=np.int64)
    sums = np.zeros((parts, entries, width), dtype=np.int64)
    before = np.concatenate([np.zeros((parts, 1, width), dtype=np.int64), np.cumsum(forest.points, axis=1)], axis=1)
    open_nodes = np.flatnonzero(np.diff(forest.nodes[:, 0], prepend=-1))  # each tree begins with its root
    while len(open_nodes):
        position, begin, end, child, children = forest.nodes[open_nodes].T
        reach = _distances(codebooks[position], forest.points[position, begin][:, None])
        nearest = reach.argmin(axis=1)
        least = reach[np.arange(len(reach)), nearest]
        reach[np.arange(len(reach)), nearest] = np.inf
        # A little more than the triangle inequality asks for, so that rounding never decides.
        sure = reach.min(axis=1) * (1 - 1e-9) > least * (1 + 1e-9) + 2 * forest.radii[open_nodes] * (1 + 1e-9)

        at, entry, begins, ends = position[sure], nearest[sure], begin[sure], end[sure]
        codes[_spread(at * n + begins, ends - begins)] = np.repeat(entry, ends - begins)
        np.add.at(counts, (at, entry), ends - begins)
        np.add.at(sums, (at, entry), before[at, ends] - before[at, begins])

        leaf = ~sure & (children == 0)
        places = _spread(position[leaf] * n + begin[leaf], (end - begin)[leaf])
        points, at = forest.points.reshape(-1, width)[places], places // n
        for some in np.array_split(np.arange(len(places)), len(places) // 65_536 + 1):
            difference = points[some, None] - codebooks[at[some]]
            codes[places[some]] = (difference * difference).sum(axis=2).argmin(axis=1)
        np.add.at(counts, (at, codes[places]), 1)
        np.add.at(sums, (at, codes[places]), points)

        opened = ~sure & (children > 0)
        open_nodes = _spread(child[opened], children[opened])
    return codes.reshape(parts, n), counts, sums


def _forests(vectors: DataFrame, parts: int, carry: tuple[str, ...]) -> DataFrame:
    """One row per block: the carried columns as arrays, and the trees."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                held.append(batch.slice(at, BLOCK))
                size += len(held[-1])
                if size >= BLOCK:
                    yield block(held)
                    held, size = [], 0
        if size:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        components = rows["v"].combine_chunks()
        forest = plant(components.flatten().to_numpy().reshape(len(rows), -1), parts)
        arrays = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows[c].combine_chunks()) for c in carry]
        arrays += [pa.array([x.tobytes()], pa.binary()) for x in forest]
        return pa.RecordBatch.from_arrays(arrays, names=[*carry, *Forest._fields])

    carried = ", ".join(f"{c} array<{vectors.schema[c].dataType.simpleString()}>" for c in carry)
    return vectors.select(*carry, "v").mapInArrow(
        pack, f"{carried}, points binary, order binary, nodes binary, radii binary")


def _planted(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[dict, Forest]]:
    for batch in batches:
        for at in range(len(batch)):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            points, order, nodes = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("points", "order", "nodes"))
            yield row, Forest(points.reshape(parts, -1, width), order.reshape(parts, -1), nodes.reshape(-1, 5),
                              np.frombuffer(row["radii"].as_buffer(), float))


def _moved(forests: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for _, forest in _planted(batches, parts, width):
            _, counts, sums = assign(forest, codebooks)
            total += np.concatenate([counts[:, :, None], sums], axis=2)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.reshape(-1)[cell])], names=["cell", "total"])

    cells = forests.select(*Forest._fields).mapInArrow(add, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total"))
    total = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for cell, value in cells.collect():  # as many as the codebooks have components
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    used = total[:, :, :1] > 0
    return np.where(used, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), codebooks)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
             carry: tuple[str, ...] = ("vec_id", "label")) -> tuple[DataFrame, np.ndarray]:
    """The ``carry`` columns, ``code`` and ``error`` of every vector, and the codebooks ``(part, entry, component)``.

    ``code`` has two hexadecimal digits per part; ``error`` is the squared distance to the entries it names.
    """
    kept = vectors.select(*carry, scaled(F.col("embedding"), scale).alias("v")).where("v is not null")
    shortest, longest = kept.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    none = vectors.select(*carry, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).limit(0)
    if shortest is None:
        return none, np.zeros((parts, 0, 0), dtype=np.int64)
    if shortest != longest or shortest % parts or not shortest:
        raise ValueError(f"vectors of {shortest} to {longest} components can't be cut into {parts} equal parts")
    width = shortest // parts
    forests = materialize(_forests(kept, parts, carry))

    ids = [i for i, in kept.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries).collect()]
    starts = kept.where(F.col("vec_id").isin([i for i in ids if i is not None]) | (
        F.col("vec_id").isNull() if None in ids else F.lit(False))).groupBy("vec_id").agg(F.min("v")).collect()
    codebooks = np.array([dict(starts)[i] for i in ids], dtype=np.int64).reshape(len(ids), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(forests, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, forest in _planted(batches, parts, width):
            places, _, _ = assign(forest, codebooks)
            position = np.arange(parts)[:, None]
            difference = forest.points - codebooks[position, places]
            codes, errors = np.empty_like(places), np.zeros(places.shape[1], dtype=np.int64)
            codes[position, forest.order] = places
            np.add.at(errors, forest.order, (difference * difference).sum(axis=2))
            text = [row_codes.tobytes().hex() for row_codes in np.ascontiguousarray(codes.T, dtype=np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*(row[c].values for c in carry), pa.array(text, pa.string()), pa.array(errors)], names=[*carry, "code", "error"])

    return forests.mapInArrow(encode, none.schema), codebooks
