"""Document rates that bring the domains of a corpus to target shares of its tokens.

Only some documents are labelled with their domain, so membership is soft:

1. Traits of style (repetition, symbols, capitals, word length) are cut into levels.  A naive Bayes
   classifier counts the levels per domain over all labelled documents and gives every document
   the posterior ``P(domain | document)``.
2. With ``n`` tokens in a document taken at rate ``r``, domain ``d`` is expected to hold
   ``sum(n * r * P(d | document))`` tokens.  The rates are fitted by least squares under ``r >= 0``: each
   projected-gradient step is one sum per domain over all documents, divided by the domain's tokens,
   and every rate then moves by its document's share of the differences.  The steps so far are the whole
   state, a few numbers per domain, from which each row works out its own rate; a lost
   executor costs nothing but its rows.
3. A document is taken ``floor(rate)`` times, and once more by the chance of the rest, decided by a
   hash of its id.

Everything is expressed in Spark's own functions.  The domain with the largest target keeps its tokens,
and the others are thinned or repeated around it.  Null and empty texts have no tokens and are taken once.
Repeated rows count each and are taken alike.  Without labels of a target domain every rate is 1.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.plans.store import materialize

#: Tokens of documents labelled good (1) and poor (0) in the mixture.
TARGETS = {1: 0.95, 0: 0.05}
LEVELS = 12
STEPS = 25
#: The fit ends when no domain is further from its target than this part of all tokens.
CLOSE = 1e-4
#: Documents of each domain that the classifier imagines at every level.
SMOOTHING = 0.5


def traits(text: Column) -> list[Column]:
    """Levels ``0 .. LEVELS-1`` of a text's traits of style."""
    words = F.split(text, " ")
    symbols = F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")
    length = F.greatest(F.length(text), F.lit(1))

    def level(share: Column) -> Column:
        """Finer for small shares: level ``LEVELS - 1 - k`` begins at ``2 ** -k``."""
        bits = F.when(share > 0, F.floor(-F.log2(share))).otherwise(LEVELS)
        return (LEVELS - 1 - F.least(F.greatest(bits, F.lit(0)), F.lit(LEVELS - 1))).cast("int")

    return [
        F.least(F.floor(LEVELS * F.size(F.array_distinct(words)) / F.size(words)), F.lit(LEVELS - 1)).cast("int"),
        level(F.length(symbols) / length),
        level(F.length(F.translate(symbols, ".,;:'\"-()", "")) / length),
        level(F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / length),
        F.least(F.floor(length / F.size(words)), F.lit(LEVELS - 1)).cast("int"),
    ]


def tokens(text: Column) -> Column:
    """Words between spaces, the measure of a domain's size; 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, " "))).cast("double")


def described(documents: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns with each document's ``levels``, ``tokens`` and ``draw``, a number hashed from id and text.

    So documents without ids, or with the same one, are drawn apart; only repeated rows share their fate.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(*kept, F.xxhash64("doc_id", "text").alias("draw"), F.array(*traits(text)).alias("levels"), tokens(F.col("text")).alias("tokens"))


def classifier(levels: DataFrame, labels: DataFrame, domains: list) -> Column | None:
    """``P(domain | levels)`` as an array in the order of ``domains``; None if one of them has no document.

    ``labels`` has ``doc_id, domain``; a document with several labels counts for each.
    """
    seen = levels.join(labels, "doc_id").where(F.col("domain").isin(domains))
    counts = {(row["domain"], row["trait"], row["level"]): row["count"] for row in seen.select(
        "domain", F.posexplode("levels").alias("trait", "level")).groupBy("domain", "trait", "level").count().collect()}
    sizes = [sum(n for (d, trait, _), n in counts.items() if d == domain and trait == 0) for domain in domains]
    if not all(sizes):
        return None
    n_traits = 1 + max(trait for _, trait, _ in counts)

    def log_odds(domain, size: int) -> Column:
        """The logarithm of ``P(domain) * P(levels | domain)``."""
        terms = [F.element_at(F.array(*[
            F.lit(math.log((counts.get((domain, trait, level), 0) + SMOOTHING) / (size + SMOOTHING * LEVELS)))
            for level in range(LEVELS)]), F.element_at("levels", trait + 1) + 1) for trait in range(n_traits)]
        return reduce(lambda a, b: a + b, terms, F.lit(math.log(size / sum(sizes))))

    odds = [log_odds(domain, size) for domain, size in zip(domains, sizes)]
    return F.array(*[1 / reduce(lambda a, b: a + b, [F.exp(F.least(other - own, F.lit(700.0))) for other in odds])
                     for own in odds])


def rate(steps: list[list[float]]) -> Column:
    """A document's rate after the ``steps``, each a number per domain, from its ``posterior``."""
    rate = F.lit(1.0)
    if steps:
        taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        rate = F.aggregate(taken, rate, lambda r, step: F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)))
    return F.when(F.col("tokens") > 0, rate).otherwise(1.0)


def fit(members: DataFrame, shares: list[float]) -> list[list[float]]:
    """The projected-gradient steps that bring ``members`` (``tokens, posterior``) to the ``shares`` of the domains."""
    steps: list[list[float]] = []
    available: list[float] = []
    while len(steps) < STEPS:
        held = members.select(*[F.coalesce(F.sum(F.col("tokens") * rate(steps) * F.element_at("posterior", d + 1)), F.lit(0.0))
                                for d in range(len(shares))]).first()
        available = available or list(held)
        if not all(available):
            return []
        main = max(range(len(shares)), key=shares.__getitem__)
        total = available[main] / shares[main]
        over = [h - total * s for h, s in zip(held, shares)]
        if max(map(abs, over)) <= CLOSE * total:
            break
        steps.append([o / a for o, a in zip(over, available)])
    return steps


def copies(draw: Column, rate: Column) -> Column:
    """How often a document is taken: its rate, rounded up or down by the chance of the fraction."""
    chance = F.pmod(draw, F.lit(1_000_003)) / 1_000_003
    return F.floor(rate + chance).cast("int")


def _fitted(documents: DataFrame, labels: DataFrame, targets: dict) -> tuple[DataFrame, Column, list[list[float]]]:
    domains = list(targets)
    whole = sum(targets.values())
    levels = materialize(described(documents, "doc_id"))
    posterior = classifier(levels, labels, domains)
    if posterior is None:
        return levels, F.array(*[F.lit(targets[d] / whole) for d in domains]), []
    steps = fit(levels.select("tokens", posterior.alias("posterior")), [targets[d] / whole for d in domains])
    return levels, posterior, steps


def document_rates(documents: DataFrame, labels: DataFrame, targets: dict = TARGETS) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` for every row; ``posterior`` follows the order of ``targets``."""
    levels, posterior, steps = _fitted(documents, labels, targets)
    rated = levels.select("doc_id", "tokens", "draw", posterior.alias("posterior")).withColumn("rate", rate(steps))
    return rated.withColumn("copies", copies(F.col("draw"), F.col("rate"))).withColumn(
        "tokens", F.col("tokens").cast("bigint")).drop("draw")


def mix(documents: DataFrame, labels: DataFrame, targets: dict = TARGETS) -> DataFrame:
    """The rows of ``documents``, each as often as its rate says, with their own columns."""
    _, posterior, steps = _fitted(documents, labels, targets)
    rated = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text").transform(
        described, "row").select("row", "draw", "tokens", posterior.alias("posterior")).select("row", "draw", rate(steps).alias("rate"))
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("draw"), F.col("rate"))))).select("row.*")
