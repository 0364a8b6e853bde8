"""Near-duplicate stories: pairs whose bodies share most of their 5-word shingles.

A story's body is its text after the first blank line, lower-cased, with
white space runs made one space.  Its shingles are the distinct runs of 5
consecutive words; bodies under 5 words are skipped.  A pair is reported
when the Jaccard similarity of the shingle sets is at least the threshold,
with that similarity computed exactly.

How the work is spread
----------------------
1. Stories with identical shingle sets are grouped first; every pair inside
   a group is a pair with similarity 1, and only one representative of
   each group takes part in the search.
2. MinHash: each shingle is hashed once to 31 bits; the ``k``-th signature
   value of a set is ``min((a_k·x + b_k) mod p)`` over its shingles, computed
   as ordinary aggregates over the exploded shingles (no Python per row).
3. LSH: signatures are cut into bands; representatives sharing any band
   are candidates.  With 24 bands of 6 rows, a pair at similarity 0.8 is a
   candidate with probability 0.9993, one at 0.5 with 0.31.
4. Every candidate pair is checked exactly on its shingle sets.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import WHITE_SPACE
from marketspark.operators.graph import connected_components
from marketspark.operators.news import story_body
from marketspark.plans.store import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 24
ROWS = 6
# Stories of one bucket that are compared in one task.
BUCKET_BLOCK = 2_000
PRIME = 2147483647  # 2**31 - 1


def _coefficients(n: int, seed: int = 20240101) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(n)]


def shingle_sets(news_master: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``news_id`` and the sorted distinct shingles of its body (bodies of ``words``+ words).

    The shingles come from zipping the word list with itself shifted by one
    to ``words - 1`` places, so the lambda that joins a window sees only its
    own element and each body is split once.
    """
    body = F.lower(story_body(F.col("full_text")))
    spaced = F.regexp_replace(F.regexp_replace(body, WHITE_SPACE + "+", " "), "^ | $", "")
    tokens = F.when(spaced == "", F.array()).otherwise(F.split(spaced, " "))
    staged = news_master.select("news_id", tokens.alias("w")).where(F.size("w") >= words)
    n = F.size("w")
    shifted = [F.slice("w", k + 1, n).alias(str(k)) for k in range(words)]
    windows = F.slice(F.arrays_zip(*shifted), 1, n - (words - 1))
    shingles = F.transform(windows, lambda x: F.concat_ws(" ", *[x[str(k)] for k in range(words)]))
    return staged.select("news_id", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def _exact(a: DataFrame, b: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact Jaccard of candidate (rep_a, rep_b) pairs."""
    with_a = pairs.join(a.select(F.col("rep").alias("rep_a"), F.col("shingles").alias("sa")), "rep_a")
    both = with_a.join(b.select(F.col("rep").alias("rep_b"), F.col("shingles").alias("sb")), "rep_b")
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return both.select("rep_a", "rep_b", (inter / union).alias("jaccard"))


def bucket_pairs(band_keys: DataFrame, block: int = BUCKET_BLOCK) -> DataFrame:
    """Each two representatives that share a bucket (``band, key``), once, the smaller id first.

    A bucket of more than ``block`` rows is cut into blocks by a hash of the id, and every two blocks are
    joined apart, so the pairs of stories with common boilerplate are spread and none is left out.
    """
    sizes = band_keys.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    cut = band_keys.join(sizes, ["band", "key"]).withColumn("blocks", F.ceil(F.col("size") / block)).select(
        "band", "key", "rep", F.pmod(F.xxhash64("rep"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    left = cut.select("band", "key", F.col("own").alias("i"), F.col("other").alias("j"), F.col("rep").alias("rep_a"))
    right = cut.select("band", "key", F.col("other").alias("i"), F.col("own").alias("j"), F.col("rep").alias("rep_b"))
    return left.join(right, ["band", "key", "i", "j"]).where("rep_a < rep_b").select("rep_a", "rep_b").distinct()


def similar_texts(stories: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS,
                  block: int = BUCKET_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Pairs of different texts with Jaccard at least ``threshold``, and who has them.

    The first frame is ``rep_a, rep_b, jaccard``, the second ``rep, news_id``: a text is named by the smallest id
    of the stories that have its shingles.
    """
    # The shingle sets and their representatives each feed several branches,
    # so both are written once to the shared work folder.
    sets = materialize(shingle_sets(stories).withColumn(
        "set_key", F.xxhash64(F.array_join("shingles", "\u0001"))))
    # Identical sets: one representative (the smallest id) per set, found by a
    # partial aggregate; every story then joins its representative.
    reps = materialize(sets.groupBy("set_key", "shingles").agg(F.min("news_id").alias("rep")))
    members = sets.join(reps, ["set_key", "shingles"]).select("rep", "news_id")

    coeffs = _coefficients(bands * rows)
    hashed = reps.select("rep", F.explode("shingles").alias("s")).select(
        "rep", F.pmod(F.xxhash64("s"), F.lit(PRIME)).alias("x"))
    signature = hashed.groupBy("rep").agg(*[
        F.min(F.pmod(F.lit(a) * F.col("x") + F.lit(b), F.lit(PRIME))).alias(f"m{k}")
        for k, (a, b) in enumerate(coeffs)])
    band_keys = signature.select("rep", F.explode(F.array(*[
        F.struct(F.lit(j).alias("band"),
                 F.xxhash64(*[F.col(f"m{j * rows + r}") for r in range(rows)]).alias("key"))
        for j in range(bands)])).alias("b")).select("rep", "b.band", "b.key")
    candidates = bucket_pairs(materialize(band_keys), block)
    return _exact(reps, reps, candidates).where(F.col("jaccard") >= threshold), members


def near_duplicate_pairs(news_master: DataFrame, threshold: float = THRESHOLD,
                         bands: int = BANDS, rows: int = ROWS, block: int = BUCKET_BLOCK) -> DataFrame:
    """``news_id_a < news_id_b`` pairs with Jaccard at least ``threshold`` and that Jaccard."""
    similar, members = similar_texts(news_master, threshold, bands, rows, block)
    across = (similar.join(members.select(F.col("rep").alias("rep_a"), F.col("news_id").alias("x")), "rep_a")
              .join(members.select(F.col("rep").alias("rep_b"), F.col("news_id").alias("y")), "rep_b")
              .select(F.least("x", "y").alias("news_id_a"), F.greatest("x", "y").alias("news_id_b"), "jaccard"))
    inside = (members.select("rep", F.col("news_id").alias("news_id_a"))
              .join(members.select("rep", F.col("news_id").alias("news_id_b")), "rep")
              .where(F.col("news_id_a") < F.col("news_id_b"))
              .select("news_id_a", "news_id_b", F.lit(1.0).alias("jaccard")))
    return across.unionByName(inside)


def story_threads(stories: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``news_id, thread_id, n_stories``: stories connected by near copies, directly or through others.

    A thread is named by its earliest story, the smaller id among equals.  Copies of one text stay together through
    that text, so they are never paired.  Stories of under 5 words are threads of their own.  The 40 bands of 5
    hashes miss a pair at the threshold once in ten million.
    """
    similar, members = similar_texts(stories, threshold, bands=40, rows=5)
    components = connected_components(similar.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")))
    text = F.coalesce("component", "rep", "news_id")
    threaded = materialize(stories.select("news_id", "ts").join(members, "news_id", "left").join(
        components.withColumnRenamed("node", "rep"), "rep", "left").select("news_id", "ts", text.alias("thread")))
    threads = threaded.groupBy("thread").agg(
        F.min(F.struct("ts", "news_id"))["news_id"].alias("thread_id"), F.count("*").alias("n_stories"))
    return threaded.join(threads, "thread").select("news_id", "thread_id", "n_stories")
