"""Codes, errors and codebooks against Lloyd's algorithm written plainly."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketspark.llm import vector_codes


def plain(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int):
    kept = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows
            if v is not None and None not in v and np.isfinite(v).all()]
    width = len(kept[0][2]) // parts
    first: dict = {}
    for i, _, v in sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[2])):
        first.setdefault(i, v)
    out = [[i, label, "", 0] for i, label, _ in kept]
    books = []
    for p in range(0, parts * width, width):
        cut = [v[p:p + width] for _, _, v in kept]
        book = [v[p:p + width] for v in list(first.values())[:entries]]

        def nearest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book))

        for _ in range(rounds):
            members: dict = {}
            for x in cut:
                members.setdefault(nearest(x)[1], []).append(x)
            book = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else e for n, e in enumerate(book)]
        for row, x in zip(out, cut):
            error, code = nearest(x)
            row[2] += f"{code:02x}"
            row[3] += error
        books.append(book)
    return sorted(map(repr, map(tuple, out))), books


@pytest.mark.parametrize("leaf, block", [(1, 50), (8, 8_192)])
def test_codes_equal_plain_clustering(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(vector_codes, "LEAF", leaf)
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8))
    vectors = centres[rng.integers(5, size=400)] + rng.normal(size=(400, 8)) * 0.05
    vectors[30:80] = vectors[3]  # equal vectors
    vectors[80:200] = np.round(vectors[80:200] * 2) / 2  # a coarse grid, so many ties
    rows = [(i, [float(x) for x in v], [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]
    rows += [(2, rows[2][1], 1), (2, rows[9][1], 1), (None, rows[5][1], 2), (2**60 + 1, rows[6][1], 2)]
    rows += [(900, None, 0), (901, [1.0] * 7 + [None], 0), (902, [math.nan] * 8, 0), (903, [math.inf] * 8, 0)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, code int")
    coded, codebooks = vector_codes.compress(table, parts=4, entries=6, rounds=4, scale=64)
    want, books = plain(rows, 4, 6, 4, 64)
    assert codebooks.tolist() == books
    assert sorted(repr(tuple(r)) for r in coded.collect()) == want


def test_few_no_and_uneven_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, 0), (2, [0.25] * 8, 0), (3, None, 0)], "vec_id bigint, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress(table)
    assert sorted(map(tuple, coded.collect())) == [(1, 0, "00" * 8, 0), (2, 0, "01" * 8, 0)] and codebooks.shape == (8, 2, 1)
    assert vector_codes.compress(table.where("vec_id = 3"))[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table.selectExpr("vec_id", "slice(embedding, 1, cast(vec_id + 5 as int)) embedding", "label"))
