"""Passwords, keys and tokens left in texts, and where they stand.

Three kinds of secrets have a known form: values assigned to a telling name
(``assign``), cloud access keys (``access``) and long hexadecimal digests
(``hex``).  Others show only by looking random.  Runs of at least ``WINDOW``
characters are candidates; a window of that length
slides over each, and the Shannon entropy of its characters follows from the
counts of the one character that enters and the one that leaves.  A candidate
is a secret (``entropy``) if its most random window reaches the limit of its
character class, unless the allow-list knows its form as harmless.

All of it is done by Spark's own functions in one pass over the rows: no
shuffle, no Python.  Places are counted in characters from 0, ends exclusive.
Null and empty texts hold no secrets; repeated rows are scanned each.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Character classes of candidates, narrowest first, and the entropy in bits that marks a secret.
#: 99 of 100 random strings of ``WINDOW`` characters of the class reach it.
CLASS_LIMITS = [
    (r"^[0-9a-fA-F]+$", 2.88),
    (r"^([A-Z0-9]+|[a-z0-9]+)$", 3.34),
    (r"^[A-Za-z0-9+/_=-]+$", 3.64),
]
#: Words of a name in any usual case, numbered at the end; a random string is hardly ever made up so.
NAME = r"(?:[A-Z]*+[a-z]{2,}+)*+[A-Z]*+[a-z]?+[0-9]*+"
#: Harmless strings that look random.
ALLOWED = [
    r"^[0-9a-f]{16,}$",  # reported as hex already
    r"^[0-9_/=+-]+$",  # numbers, dates
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",  # UUIDs
    rf"^(?!.*[A-Z0-9]{{{WINDOW}}}){NAME}(?:[+/_=-]++{NAME})*+$",  # names and paths
    r"(?i)example|sample|placeholder|changeme",  # documentation
]
KINDS = ["assign", "access", "hex", "entropy"]
SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"
#: Items whose results are gathered together.
SWEEP_BLOCK = 128


def _sweep(items: Column, state: Column, step, kept: str) -> Column:
    """What ``step`` gives for the items in order, carrying a state from one to the next.

    ``step(state, item)`` returns the next state and an array of results of type ``kept``.  An aggregate that appends
    to its result copies it each time, so results are gathered in blocks; the time then grows with the number of items.
    """
    none = F.array().cast(f"array<{kept}>")

    def one(carried: Column, item: Column) -> Column:
        after, results = step(carried["state"], item)
        return F.struct(after.alias("state"), F.concat(carried["out"], results).alias("out"))

    def block(items: Column, carried: Column, at: Column) -> Column:
        begin = F.struct(carried["state"].alias("state"), none.alias("out"))
        return F.aggregate(F.slice(items, at, SWEEP_BLOCK), begin, one, lambda done: F.struct(
            done["state"].alias("state"), F.concat(carried["out"], F.array(done["out"])).alias("out")))

    def sweep(items: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(items) + 1, F.lit(SWEEP_BLOCK)), lambda at: at <= F.size(items))
        begin = F.struct(state.alias("state"), F.array().cast(f"array<array<{kept}>>").alias("out"))
        return F.aggregate(starts, begin, lambda carried, at: block(items, carried, at), lambda carried: F.flatten(carried["out"]))

    return F.transform(F.array(items), sweep)[0]  # a lambda's argument is worked out once, an expression in it each time


def _matches(text: Column, pattern: str, kind: str, keep=lambda match: F.lit(True)) -> Column:
    """Structs ``start, kind_no, end, kind`` of the pattern's matches that ``keep`` accepts, in order.

    Spark returns matches without their places; these follow from the lengths of the texts between them.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + F.length(piece["0"])
        end = begin + F.coalesce(F.length(piece["1"]), F.lit(0))
        return end, F.array(F.struct(begin.alias("start"), end.alias("end"), piece["1"].alias("text")))

    pieces = F.arrays_zip(between.alias("0"), found.alias("1"))
    placed = F.filter(_sweep(pieces, F.lit(0), place, "struct<start:int,end:int,text:string>"), lambda m: m["text"].isNotNull())
    spans = F.transform(F.filter(placed, lambda m: keep(m["text"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def top_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring characters.

    With counts ``c`` of a window's characters, its entropy is ``log2(window) - sum(c * log2(c)) / window``.
    """
    def term(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)

    def count(characters: Column, one: Column) -> Column:
        return F.size(F.filter(characters, lambda x: x == one))

    def slide(state: Column, entering: Column) -> Column:
        full = F.size(state["seen"]) == window
        leaving = count(state["seen"], F.element_at(state["seen"], 1))
        kept = F.when(full, F.slice(state["seen"], 2, window - 1)).otherwise(state["seen"])
        before = state["sum"] - F.when(full, term(leaving) - term(leaving - 1)).otherwise(0.0)
        there = count(kept, entering)
        return F.struct(F.concat(kept, F.array(entering)).alias("seen"),
                        (before + term(there + 1) - term(there)).alias("sum"),
                        F.when(full, F.least(state["least"], state["sum"])).otherwise(state["least"]).alias("least"))

    # "least" lags one character behind, so the last window's sum joins at the end.
    start = F.struct(F.array().cast("array<string>").alias("seen"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))
    return F.aggregate(F.split(candidate, ""), start, slide,
                       lambda state: F.lit(math.log2(window)) - F.least(state["least"], state["sum"]) / window)


def _looks_random(candidate: Column) -> Column:
    limit = reduce(lambda rest, rule: F.when(candidate.rlike(rule[0]), rule[1]).otherwise(rest),
                   reversed(CLASS_LIMITS), F.lit(99.0))
    allowed = reduce(lambda a, b: a | b, [candidate.rlike(p) for p in ALLOWED])
    return ~allowed & (top_entropy(candidate) >= limit)


def _uncovered(spans: Column, known: Column) -> Column:
    """The ``spans`` that the ``known`` ones, which are in order, don't cover wholly."""
    def merge(run: Column, span: Column) -> tuple[Column, Column]:
        """Known spans that meet make one run; a run is done when the next span begins beyond it."""
        apart = span["start"] > run["end"]
        joined = F.struct(F.when(apart, span["start"]).otherwise(run["start"]).alias("start"),
                          F.when(apart, span["end"]).otherwise(F.greatest(run["end"], span["end"])).alias("end"))
        return joined, F.when(apart, F.array(run)).otherwise(F.array().cast("array<struct<start:int,end:int>>"))

    nowhere = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    beyond = F.struct(*[F.lit(2**31 - 1 if c != "kind" else "").alias(c) for c in ("start", "kind_no", "end", "kind")])
    covered = F.transform(_sweep(F.concat(known, F.array(beyond)), nowhere, merge, "struct<start:int,end:int>"), lambda run: F.struct(
        run["start"].alias("start"), F.lit(-1).alias("kind_no"), run["end"].alias("end"), F.lit("").alias("kind")))

    def judge(reached: Column, span: Column) -> tuple[Column, Column]:
        """Runs come before spans of the same start, so the last run is the only one that can cover a span."""
        is_run = span["kind_no"] < 0
        return F.when(is_run, span["end"]).otherwise(reached), F.when(is_run | (span["end"] <= reached), none).otherwise(F.array(span))

    none = F.array().cast(f"array<{SPAN}>")
    return _sweep(F.array_sort(F.concat(covered, spans)), F.lit(-1), judge, SPAN)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of secrets of each known form, their digest, and all spans.

    ``spans`` lists ``kind:start:end`` by start, then kind; ``base_sha256`` is the digest of that list
    without the ``entropy`` spans.  An ``entropy`` span is left out if spans of known forms cover all of it.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(
        "doc_id",
        _matches(text, ASSIGN, "assign",
                 lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= MIN_ASSIGNED).alias("assign"),
        _matches(text, ACCESS, "access").alias("access"),
        _matches(text, HEX, "hex").alias("hex"),
        _matches(text, CANDIDATE, "entropy", _looks_random).alias("random"))
    known = found.withColumn("known", F.array_sort(F.concat("assign", "access", "hex")))
    known = known.withColumn("entropy", F.when(F.size("random") > 0, _uncovered(F.col("random"), F.col("known"))).otherwise(F.col("random")))
    return known.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("known", "entropy"))).alias("spans"))
