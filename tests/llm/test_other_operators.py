"""Web addresses, vectors, training order, connected components and the pipeline."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from marketspark.llm import norm_topk, training_order, url_filter
from marketspark.operators.graph import connected_components


def test_addresses(spark, tmp_path, monkeypatch):
    cases = [
        ("http://A.Example.ORG/es/x?y#z", "a.example.org", "/es/x", "example.org/es/", "block"),
        ("https://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
        ("https://notexample.org/en/15", "notexample.org", "/en/15", "org/", "allow"),
        ("https://x.com/fr/1#a", "x.com", "/fr/1", "com/fr/", "allow"),
        ("https://x.com/de/1", "x.com", "/de/1", "com/de/", "block"),
        ("https://casino-win.x.com/en/1", "casino-win.x.com", "/en/1", None, "block"),
        ("https://x.com?a=/fr/", "x.com", "", None, "allow"),
        ("x.org/en", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("a://b://org/", "b:", "//org/", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "") for i, c in enumerate(cases)], "page_id bigint, url string, host string")
    out = sorted(url_filter.judge_urls(pages).collect())
    assert [tuple(r)[1:] for r in out] == [c[1:] for c in cases]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    # Texts that share a key are told apart by their full text.
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    url_filter.DigestIndex.write(tmp_path / "list", {"a/": 0, "b/": 1})
    assert url_filter.DigestIndex(str(tmp_path / "list")).find(["b/", "c/", "a/"]) == [1, -1, 0]


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(norm_topk, "BUCKET", 37)
    monkeypatch.setattr(norm_topk, "QUERY_BLOCK", 5)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(size=(400, 1), sigma=1.5)
    vectors[50:90] = vectors[7]  # many equal vectors, so many ties
    vectors[100:140, 3] += 40  # a tight bundle, where bounds on one component bite
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (950, [1.0, None], 0), (1000, [math.nan] * 8, 0), (1050, [math.inf] * 8, 0), (1100, [], 0),
             (1150, [1.0, 2.0], 0), (1151, [3.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank int")
    usable = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    got = norm_topk.top_k(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert norm_topk.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_top_k_of_repeated_rows_and_ids(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [3.0, 0.0])] * 9 + [(2, [2.0, 0.0]), (2, [5.0, 0.0]), (3, [1.0, 1.0]), (None, [9.0, 9.0])]
    got = norm_topk.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0, k=3)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 2, 5 * 256**2), (0, 2, 1, 3 * 256**2), (0, 3, 3, 256**2)]


def test_permutation_is_dense_and_keyed():
    for n in (1, 2, 3, 5, 1000, 4097):
        slots = training_order.permute(np.arange(n), n)
        assert sorted(slots.tolist()) == list(range(n))
    assert (training_order.permute(np.arange(1000), 1000, 1) != training_order.permute(np.arange(1000), 1000, 2)).any()


def test_shards_hold_every_token_once(spark, tmp_path):
    import tiktoken

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma<|endoftext|>"], k=rng.randrange(0, 60))), i) for i in range(60)]
    rows += [(70, None, 0), (71, "", 0), (5, rows[5][1], 5), (None, "no id", 0), (2**60 + 1, "a large id", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot int").coalesce(1)
    kept = training_order.write_training_shards(docs, ranks, str(tmp_path), length=16, shard_records=10).orderBy("shard").collect()
    written = {f: f.stat().st_mtime_ns for f in tmp_path.iterdir()}
    lost = os.path.join(tmp_path, sorted(f.name for f in written)[1])
    open(lost, "wb").close()  # as if the run had stopped there
    again = training_order.write_training_shards(docs, ranks, f"file://{tmp_path}", length=16, shard_records=10)
    assert again.orderBy("shard").collect() == kept
    assert {str(f) for f, at in written.items() if f.stat().st_mtime_ns != at} == {lost}  # the others are kept
    assert [r["first_slot"] for r in kept] == [10 * i for i in range(len(kept))]
    assert all(r["records"] == 10 for r in kept[:-1])
    encoding = tiktoken.Encoding("t", pat_str=training_order.PATTERN, mergeable_ranks=training_order.load_ranks(ranks), special_tokens={})
    stored = b""
    for row in kept:
        data = open(row["path"], "rb").read()
        assert zlib.crc32(data) == row["crc32"] and len(data) == row["records"] * 32
        stored += data
    stream, place_of = [], {}
    for doc, text, _ in rows:
        if text:
            place_of.setdefault(doc, set()).update(range(len(stream) // 16, (len(stream) + len(encoding.encode_ordinary(text))) // 16 + 1))
            stream += [*encoding.encode_ordinary(text), 50256]
    stream += [50256] * (-len(stream) % 16)
    slots = training_order.permute(np.arange(len(stream) // 16), len(stream) // 16)
    assert np.frombuffer(stored, "<u2").reshape(-1, 16)[slots].ravel().tolist() == stream
    for row in kept:
        assert sorted(row["doc_ids"], key=str) == sorted(
            (doc for doc, at in place_of.items() if any(slots[k] // 10 == row["shard"] for k in at)), key=str)
    assert training_order.write_training_shards(docs.limit(0), ranks, str(tmp_path)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    edges = [*chain, (100, 101), (103, 101), (103, 103), (7, None), (200, 200)]
    out = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, out)) == [*[(i, 0) for i in range(41)], (100, 100), (101, 100), (103, 100)]


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    assert 0 < docs.count() < 200
    shards = corpus_pipeline.run(spark, sf0001)
    written = {r[0] for r in shards.select(F.explode("doc_ids")).collect()}
    assert written == {r["doc_id"] for r in docs.where("text <> ''").collect()}
