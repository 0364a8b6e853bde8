"""Cuts and rearranged texts against plain splitting, and exact restoration."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from marketspark.llm.fill_in_middle import UnitIndex, fill_in_middle, restored


def test_places_equal_plain_sums():
    rng = random.Random(3)
    for n in (0, 1, 7, 8, 9, 63, 64, 65, 513, 1000):
        widths = [rng.choice([1, 2, 80, 5000]) for _ in range(n)]
        index = UnitIndex(widths)
        assert [index.place(rank) for rank in range(n + 1)] == [sum(widths[:rank]) for rank in range(n + 1)]


def rearranged(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_splitting_and_come_back(spark):
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "one line", "ends here\n", "\r\n\r\n", "a<P>b\nc", "<M>", "tail <\n<P\nS>\n", "x" * 300_000 + "\n" + "é\n" * 30_000]
    texts += ["".join(rng.choice(["\n", "a", "é", "漢", "😀", " ", "<", "P>", "S>"]) for _ in range(rng.randrange(200))) for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(12, texts[12], 0), (None, "no\nid", 0), (2**60 + 1, "a\nb\nc\n", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n int")
    out = fill_in_middle(documents).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:-1] for r in out))) == sorted(repr(rearranged(i, t)) for i, t, _ in rows)
    assert sorted(r["again"] for r in out) == sorted(t or "" for _, t, _ in rows)
    assert {r["form"] for r in fill_in_middle(documents, rate=0).collect()} == {"plain"}
    assert fill_in_middle(documents.limit(0)).count() == 0
