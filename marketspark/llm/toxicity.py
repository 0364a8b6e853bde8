"""Toxic documents, found by the sentences that make them so.

Only whole documents are labelled, yet a document is toxic because of some
of its sentences.  So each document is a bag of sentences (multiple-instance
learning): a sentence ``s`` is offensive with probability
``p(s) = sigmoid(bias + sum of its features' weights)``, and the document is
toxic unless none of them is: ``P = 1 - product of (1 - p(s))``, the noisy-or.
The weights are fitted to the document labels through that formula; the
sentence scores they yield then locate the offending sentences.

Features are words and the first 3 to 6 letters of words, which also catches
inflected and compound forms.  Of these, the ``MAX_FEATURES`` that depend
most on the label by a likelihood-ratio test take part.  A sentence without
any of them is not offensive.

The model is fitted on at most about ``SAMPLE_DOCS`` labelled documents, drawn
by a hash of their id; feature counts of the sample are summed by Spark, and
only the chosen features' occurrences come to the driver.  Every document is
scored over its whole text.

Null and empty texts score 0.  Without labelled documents, or with labels of
one kind only, there is nothing to learn and every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.plans.store import materialize

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
PREFIXES = (3, 4, 5, 6)

SAMPLE_DOCS = 12_000
MAX_FEATURES = 1_024
#: Likelihood ratio that a feature unrelated to the label exceeds once in 1,000 times.
MIN_RATIO = 10.8
STEPS = 200

SCORED = "score double, sentences array<struct<start:int,end:int,score:double>>"


def features(word: str) -> list[str]:
    """The word itself, marked with ``=``, and its beginnings."""
    return ["=" + word, *(word[:n] for n in PREFIXES if len(word) >= n)]


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of the partition that hold each feature, and toxic ones among them."""
    docs, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            found = {f for word in set(WORD.findall(text.lower())) for f in features(word)}
            docs.update(found)
            if label:
                toxic.update(found)
    rows = [(feature, n, toxic[feature]) for feature, n in docs.items()]
    for at in range(0, len(rows), 50_000):
        yield pd.DataFrame(rows[at:at + 50_000], columns=["feature", "docs", "toxic"])


def _choose_features(sample: DataFrame, docs: int, toxic: int) -> list[str]:
    """The features that mark toxic documents most clearly, strongest first."""
    counts = sample.mapInPandas(_feature_counts, "feature string, docs bigint, toxic bigint").groupBy("feature").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).where("toxic > 0 and docs >= 3")
    clean, expected = F.col("docs") - F.col("toxic"), F.col("docs") * F.lit(toxic / docs)
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected)
                 + F.when(clean > 0, clean * F.log(clean / (F.col("docs") - expected))).otherwise(0.0))
    best = counts.where(F.col("toxic") > expected).select("feature", ratio.alias("ratio")).where(
        F.col("ratio") >= MIN_RATIO).orderBy(F.desc("ratio"), "feature").limit(MAX_FEATURES)
    return [row["feature"] for row in best.collect()]


def _fit(bags: list, labels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the labels' likelihood under the noisy-or, by Adam steps.

    ``bags`` holds for each document the list of its sentences' feature numbers.
    """
    sentences = [(doc, s) for doc, bag in enumerate(bags) for s in bag]
    doc = np.array([d for d, _ in sentences], dtype=np.int64)
    count = np.array([len(s) for _, s in sentences], dtype=np.int64)
    feature = np.concatenate([np.asarray(s, dtype=np.int64) for _, s in sentences])
    start = np.concatenate([[0], np.cumsum(count)[:-1]])
    theta = np.append(np.zeros(size), -4.0)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        p = _sigmoid(theta[-1] + np.add.reduceat(theta[feature], start))
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels))
        toxic = np.clip(1 - np.exp(clean), 1e-7, 1 - 1e-7)
        slope = -(labels / toxic * (1 - toxic) - (1 - labels))[doc] * p
        weights = np.bincount(feature, np.repeat(slope, count), size) / len(labels) + 1e-4 * theta[:-1]
        gradient = np.append(weights, slope.sum() / len(labels))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(documents: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[dict[str, float], float]:
    """Feature weights and bias, from ``labels`` (``doc_id, toxic``) of ``documents``.

    Labels other than 0 and 1 are ignored; a document labelled twice counts as toxic if either says so.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_docs / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
    sample = materialize(documents.where(drawn & F.col("text").isNotNull()).select("doc_id", "text").join(
        known.where(drawn), "doc_id").select("text", "toxic"))
    docs, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = _choose_features(sample, docs, toxic) if 0 < toxic < docs else []
    if not chosen:
        return {}, 0.0
    number = {f: i for i, f in enumerate(chosen)}

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [[found for sentence in SENTENCE.findall(text.lower())
                     if (found := [number[f] for w in WORD.findall(sentence) for f in features(w) if f in number])]
                    for text in batch["text"]]
            yield pd.DataFrame({"bag": bags, "toxic": batch["toxic"]})

    packed = sample.mapInPandas(occurrences, "bag array<array<int>>, toxic int").collect()
    weights, bias = _fit([row["bag"] for row in packed], np.array([row["toxic"] for row in packed], float), len(chosen))
    return dict(zip(chosen, weights.tolist())), bias


class _WordWeights(dict):
    """The summed feature weights of each word met so far."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = sum(self._weights.get(f, 0.0) for f in features(word))
        return value


def toxicity(text: Column, model: tuple[dict[str, float], float]) -> Column:
    """A struct of the document's ``score`` and its offending ``sentences``.

    Each sentence has its place in the text (``start``, exclusive ``end``,
    in characters) and its own score, which is at least 0.5.  A document that is
    toxic by many weaker sentences lists none.
    """
    weights, bias = model

    @F.pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _WordWeights(weights)
        weigh = words.__getitem__

        def chance(sentence: str) -> float:
            total = sum(map(weigh, WORD.findall(sentence.lower())))
            return float(_sigmoid(bias + total)) if total else 0.0

        for texts in batches:
            scores, located = [], []
            for whole in texts:
                chances = [chance(s) for s in SENTENCE.findall(whole)]
                p = 1.0 - float(np.prod([1.0 - c for c in chances if c])) if weights else 0.0
                scores.append(min(1.0, max(0.0, p)))
                located.append([{"start": m.start(), "end": m.end(), "score": c}
                                for m, c in zip(SENTENCE.finditer(whole), chances) if c >= 0.5] if p >= 0.5 else [])
            yield pd.DataFrame({"score": scores, "sentences": located})

    return score.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once, not once per use


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all that the model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, sentences`` for every row of ``documents``.

    The model learns from labelled documents outside the held-out fifth.
    """
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "t.score",
                         (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.sentences")


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score under 0.5, with their own columns."""
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select(F.struct(*documents.columns).alias("row"), toxicity(F.col("text"), model).alias("t"))
    return scored.where(F.col("t.score") < 0.5).select("row.*")
