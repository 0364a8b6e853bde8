"""Packed sequences hold every token of every document once, and come close to the fewest possible."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketspark.llm.sequence_packing import best_fit, exchange, fill, pack_documents, places, sequences


def fewest(sizes: list[int], length: int) -> int:
    """The fewest sequences, by trying every arrangement of a few pieces."""
    best = len(sizes)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if at == len(sizes):
            best = min(best, len(rooms))
        elif len(rooms) < best:
            for i in {room: i for i, room in enumerate(rooms) if room >= sizes[at]}.values():
                rooms[i] -= sizes[at]
                place(at + 1, rooms)
                rooms[i] += sizes[at]
            place(at + 1, [*rooms, length - sizes[at]])

    sizes = sorted(sizes, reverse=True)
    place(0, [])
    return best


def test_plans_are_whole_and_nearly_the_fewest():
    rng = random.Random(2)
    extra = 0
    for _ in range(60):
        sizes = [rng.randint(2, 12) for _ in range(9)]
        plan = exchange(best_fit(Counter(sizes), 20), 20)
        assert Counter({s: n for s, n in sum((Counter(dict(c)) for c in plan.elements()), Counter()).items()}) == Counter(sizes)
        assert all(fill(c) <= 20 for c in plan)
        extra += plan.total() - fewest(sizes, 20)
    assert extra <= 2


def test_exchanges_empty_sequences():
    sizes = Counter(np.random.default_rng(1).integers(300, 900, 3000).tolist())
    before = best_fit(sizes, 2048)
    after = exchange(before, 2048)
    assert after.total() < before.total() - 10
    assert sum((Counter({s: n * m for s, n in c}) for c, m in after.items()), Counter()) == sizes


def test_work_does_not_grow_with_the_documents():
    sizes = Counter(np.random.default_rng(1).integers(1, 2049, 20_000).tolist())
    small, large = (best_fit(Counter({s: n * times for s, n in sizes.items()}), 2048) for times in (1, 1_000_000))
    assert len(large) < 3 * 2048 and len(places(large)) < 20 * len(small)


def test_every_token_lies_in_one_sequence(spark):
    rng = random.Random(8)
    words = ["the", "price", "of", "grain", "rose", "42", "漢字", "é", "\n", "<|endoftext|>", "  "]
    texts = [None, "", " ", "one"] + [" ".join(rng.choices(words, k=rng.choice([3, 20, 60, 400]))) for _ in range(200)]
    texts += [texts[9]] * 40
    rows = [(i if i != 7 else None, t, 0) for i, t in enumerate(texts)] + [(2**60 + 1, "large id", 0), (9, texts[9], 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, offset int").repartition(5)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    packed = pack_documents(documents, f"{vocabulary}.tiktoken", length=64)
    got = packed.collect()

    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    want, have = Counter(), defaultdict(list)
    for i, text, _ in rows:
        want[i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (0,)] += 1
    for r in got:
        assert r["length"] * 4 == len(r["tokens"]) and (r["length"] == 64 or r["piece"] == 0)
        have[r["doc_id"]].append((r["piece"], r["start"], tuple(np.frombuffer(r["tokens"], "<u4").tolist())))
    for (i, tokens), n in want.items():
        first = len(tokens) % 64 or 64
        starts = [0, *range(first, len(tokens), 64)]
        pieces = [(p, a, tokens[a:b]) for p, (a, b) in enumerate(zip(starts, [*starts[1:], len(tokens)]))]
        assert sorted(have[i]) == sorted(pieces * n)

    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"], r["tokens"]))
    for inside in by_sequence.values():
        end = 0
        for offset, size, _ in sorted(inside):
            assert offset == end
            end += size
        assert end <= 64
    assert len(by_sequence) == exchange(best_fit(Counter(r["length"] for r in got), 64), 64).total()
    assert {r["sequence_id"]: bytes(r["tokens"]) for r in sequences(packed).collect()} == {
        s: b"".join(t for _, _, t in sorted(inside)) for s, inside in by_sequence.items()}
    assert pack_documents(documents.limit(0), f"{vocabulary}.tiktoken").count() == 0
