"""Near-duplicate documents: a join of all texts on the similarity of their word 5-grams.

Two documents are linked if the Jaccard similarity of their sets of 5 successive
words (lower case, cut at white space) is at least ``THRESHOLD``.  Texts of 1 to 4 words count as
one such n-gram; texts without words are linked to nothing.

1. Documents with the same words in the same order form a class; only one of each goes on.
2. Each text gets ``HASHES`` MinHash values.  Texts that agree in all values of any of
   ``BANDS`` bands share a bucket; a pair at the threshold misses all of them once in 300,000.
3. Inside a bucket, values are compared a few at a time.  After each step the number of equal
   ones so far gives the posterior of the pair's similarity (uniform prior), and the pair is
   dropped as soon as reaching the threshold is less likely than ``TOLERANCE`` (Bayesian pruning,
   Satuluri and Parthasarathy, 2012).  The survivors are kept as a spanning forest, one link
   per text at most, not as all pairs; a text is never compared again with those it already hangs on.
4. Every true link lies inside a connected part of that forest.  Each part's n-gram sets are
   compared exactly, and only counts and one link per text leave the task.

Buckets and parts larger than a block are cut into blocks, and every pair of blocks is a task of
its own: no task holds more than two blocks, and no pair is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketspark.functions.text import WHITE_SPACE
from marketspark.llm.runs import runs
from marketspark.operators.graph import connected_components
from marketspark.plans.store import materialize

WORDS = 5
THRESHOLD = 0.8
BANDS = 32
ROWS = 5
HASHES = BANDS * ROWS
TOLERANCE = 1e-6
STEP = 32
BUCKET_BLOCK = 4_096
EXACT_BLOCK = 1_024

_WORD_FACTORS = np.random.default_rng(5).integers(0, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_HASH_FACTORS = np.random.default_rng(160).integers(0, 2**32, (HASHES, 2), dtype=np.uint32) | np.uint32(1)


def normal_text(text: Column) -> Column:
    """Lower case, one space between words, none around them; null as empty."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE + "+", " "))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word; empty for texts without words."""
    return F.transform(F.filter(F.split(normal_text(text), " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def ngram_hashes(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of several texts, and how many each text has.

    ``words`` holds the texts' word hashes one after the other, ``lengths`` their numbers of words.
    """
    padded = np.where(lengths > 0, np.maximum(lengths, WORDS), 0)
    place = np.arange(len(words)) + np.repeat(np.cumsum(padded) - padded - (np.cumsum(lengths) - lengths), lengths)
    row = np.zeros(int(padded.sum()) + WORDS - 1, dtype=np.uint64)
    row[place] = words.view(np.uint64)
    total = sum(row[k:len(row) - WORDS + 1 + k] * f for k, f in enumerate(_WORD_FACTORS))
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(29)
    starts = np.ones(len(total), dtype=bool)
    ends = np.cumsum(padded)[padded > 0]
    for k in range(1, WORDS):
        starts[ends - k] = False
    return total[starts], np.where(padded > 0, padded - WORDS + 1, 0)


def _minhash(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The low 16 bits of each text's smallest values under all hash functions; no text may be empty."""
    values, begins = (ngrams >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
    out = np.empty((len(counts), HASHES), dtype=np.uint16)
    for k, (a, b) in enumerate(_HASH_FACTORS):
        out[:, k] = np.minimum.reduceat(values * a + b, begins).astype(np.uint16)
    return out


@F.arrow_udf(BinaryType())
def signature(words: pa.Array) -> pa.Array:
    """``HASHES`` MinHash values of 2 bytes from a text's word hashes; null if there are no words."""
    lengths = np.diff(words.offsets.to_numpy()).astype(np.int64)
    values = words.flatten().to_numpy(zero_copy_only=False)
    out: list[bytes | None] = [None] * len(lengths)
    full = np.flatnonzero(lengths)
    ends = np.cumsum(lengths)
    # Some 250,000 words at a time stay in the processor's cache.
    for group in np.split(full, np.flatnonzero(np.diff(ends[full] // 250_000)) + 1) if len(full) else []:
        part = values[ends[group[0]] - lengths[group[0]]:ends[group[-1]]]
        for i, row in zip(group.tolist(), _minhash(*ngram_hashes(part, lengths[group]))):
            out[i] = row.tobytes()
    return pa.array(out, pa.binary())


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many compared values, the fewest equal ones with which a pair may still reach the threshold.

    With a uniform prior, ``P(similarity >= t | m of n equal)`` is the chance of at most ``m`` hits in ``n + 1`` trials of chance ``t``.
    """
    out = {}
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def _forest(n: int, linked) -> Iterator[tuple[int, int]]:
    """Links that connect ``0 .. n-1`` as far as ``linked(i, others)``, a mask over ``others``, does."""
    rest, queue = np.arange(n), []
    while len(rest):
        if queue:
            i = queue.pop()
        else:
            i, rest = int(rest[0]), rest[1:]
        found = linked(i, rest)
        for j in rest[found].tolist():
            yield i, j
            queue.append(j)
        rest = rest[~found]


def _blocks(size: Column, block: int, key: Column) -> Column:
    """The pairs of blocks that a row takes part in, in a group of ``size`` rows."""
    n = F.ceil(size / block)
    own = F.pmod(F.xxhash64(key), n)
    return F.transform(F.sequence(F.lit(0).cast("bigint"), n - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))


def _link_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A spanning forest of each bucket's pairs that the pruning leaves."""
    least = least_matches()
    links: list[tuple[int, int]] = []
    for ids, packed in runs(batches, ["key", "i", "j"], ["rep", "signature"]):
        values = np.frombuffer(b"".join(packed), dtype=np.uint16).reshape(len(ids), HASHES)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            alive, equal = np.arange(len(others)), np.zeros(len(others), dtype=np.int64)
            for n, needed in least.items():
                equal = equal + (values[others[alive], n - STEP:n] == values[i, n - STEP:n]).sum(axis=1)
                alive, equal = alive[equal >= needed], equal[equal >= needed]
            mask = np.zeros(len(others), dtype=bool)
            mask[alive] = True
            return mask

        links += [(ids[i], ids[j]) for i, j in _forest(len(ids), alike)]
        if len(links) > 50_000:
            yield pd.DataFrame(links, columns=["a", "b"])
            links = []
    yield pd.DataFrame(links, columns=["a", "b"])


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """For every two of the sets the number of elements they share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[element] > 1
    owner, element = owner[several], np.cumsum(times > 1)[element[several]] - 1
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    out = np.diag([float(len(s)) for s in sets])
    np.fill_diagonal(out, 0.0)
    width = 4_096
    for begin in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        lo, hi = np.searchsorted(element, [begin, begin + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[lo:hi], element[lo:hi] - begin] = 1.0
        out += held @ held.T
    return out


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text of a part its number of linked documents, and one linked text if the forest has one."""
    rows: list[tuple] = []
    for ids, copies, blocks, first, second, words in runs(
            batches, ["part", "i", "j"], ["rep", "copies", "own", "i", "j", "words"]):
        _, once = np.unique(ids, return_index=True)
        ids, copies, blocks = ids[once], copies[once], blocks[once]
        sets = [np.unique(ngram_hashes(np.asarray(w, np.int64), np.array([len(w)]))[0]) for w in words[once]]
        sizes = np.array([len(s) for s in sets], dtype=float)
        common = shared_ngrams(sets)
        linked = common >= THRESHOLD / (1 + THRESHOLD) * (sizes[:, None] + sizes[None, :]) - 1e-9
        np.fill_diagonal(linked, False)
        # A pair inside one block meets in several tasks; it counts in the block's own.
        counted = linked if first[0] == second[0] else linked & (blocks[:, None] != blocks[None, :])
        hangs_on = {j: ids[i] for i, j in _forest(len(ids), lambda i, others: linked[i, others])}
        rows += zip(ids, (counted @ copies.astype(np.int64)).tolist(), [hangs_on.get(i) for i in range(len(ids))])
        if len(rows) > 50_000:
            yield _verified(rows)
            rows = []
    yield _verified(rows)


def _verified(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["rep", "links", "other"]).astype({"other": "Int64"})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, links, copies`` for every row of ``documents``.

    ``class_id`` is the smallest ``doc_id`` that links lead to, ``links`` the number of other
    documents at the threshold or above, ``copies`` the number of documents with exactly these words.

    Texts are told apart by their digests, so ids may be null or repeated.  A class without any id has a
    negative ``class_id`` of its own; classes of different texts under one id may share theirs.
    """
    text = F.col("text")
    # Two hashes of the text as it is, by which a representative's text is found again.
    hashes = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("second"), "text").alias("h2")]
    signed = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *hashes,
        F.md5(normal_text(text)).alias("digest"), signature(word_hashes(text)).alias("signature")))
    reps = materialize(signed.where("signature is not null").groupBy("digest").agg(
        F.min("row").alias("rep"), F.min("doc_id").alias("first_id"),
        F.min_by(F.struct("h1", "h2"), "row").alias("h"), F.count("*").alias("copies"), F.first("signature").alias("signature")))

    width = 2 * ROWS
    keys = reps.select("rep", F.explode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width)) for band in range(BANDS)])).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = keys.join(shared, "key").join(reps.select("rep", "signature"), "rep").select(
        "key", "rep", "signature", F.explode(_blocks(F.col("size"), BUCKET_BLOCK, F.col("rep"))).alias("b"))
    candidates = buckets.select("key", "b.i", "b.j", "rep", "signature").repartition("key", "i", "j").sortWithinPartitions(
        "key", "i", "j").mapInPandas(_link_buckets, "a bigint, b bigint")

    parts = connected_components(candidates)
    sized = parts.join(parts.groupBy("component").agg(F.count("*").alias("size")), "component").join(
        reps.select(F.col("rep").alias("node"), "h.h1", "h.h2", "copies"), "node")
    texts = documents.select(*hashes, "text").join(sized.select("h1", "h2"), ["h1", "h2"], "left_semi").groupBy(
        "h1", "h2").agg(F.first("text").alias("text"))
    tasks = texts.join(sized, ["h1", "h2"]).select(
        F.col("component").alias("part"), F.col("node").alias("rep"), "copies", word_hashes(text).alias("words"),
        F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / EXACT_BLOCK)).alias("own"),
        F.explode(_blocks(F.col("size"), EXACT_BLOCK, F.col("node"))).alias("b"))
    verified = materialize(tasks.select("part", "b.i", "b.j", "rep", "copies", "own", "words").repartition(
        "part", "i", "j").sortWithinPartitions("part", "i", "j").mapInPandas(_verify, "rep bigint, links bigint, other bigint"))

    classes = connected_components(verified.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    known = reps.select("digest", "rep", "first_id", "copies").join(links, "rep", "left").join(
        classes.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    named = known.groupBy("component").agg(F.coalesce(F.min("first_id"), -1 - F.col("component")).alias("class_id"))
    known = known.join(named, "component")
    return signed.select("row", "doc_id", F.when(F.col("signature").isNotNull(), F.col("digest")).alias("digest")).join(
        known, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id", -1 - F.col("row")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("links"),
        F.coalesce("copies", F.lit(1)).alias("copies"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each class the row with the smallest ``doc_id`` stays.

    Rows are told apart by a key of their own, written once, so ids may be null or repeated.  Texts without words
    are in no class and all stay.
    """
    keyed = materialize(documents.select(F.monotonically_increasing_id().alias("key"), F.struct(*documents.columns).alias("row")))
    classes = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key"))
    kept = classes.join(keyed.select("key", "row.doc_id"), "key").groupBy("class_id").agg(first.alias("first")).select("first.key")
    return keyed.join(kept, "key").select("row.*")
