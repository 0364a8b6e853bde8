"""Documents that are, or carry, a known licence text or notice.

A licence is copied with changes that don't matter: capitals, line breaks, quotes and dashes, the
holder's copyright line, British or American spelling.  The canonical form is free of them, so
equal texts have equal digests, and a hash join with the digests of known texts finds them all.
Both the entire document and each of its lines are looked up, as notices stand on lines of their own.
Licences and notices of several lines are also searched word for word inside longer documents, such as
readme files and source comments, however their lines and paragraphs are broken.
The text is compared as well as the digest, so a collision can't give a false match.

Only Spark's own functions are used, and the known texts are a short list of the library, so the join
sends them to every executor and moves no document.  Null and empty texts match nothing.  Repeated rows are
reported each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.license_texts import KNOWN, PASSAGES

#: Spellings that licences use for the same word.
SPELLINGS = [
    ("licence", "license"),
    ("organisation", "organization"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("redistributions", "redistribution"),
    ("copyright holder", "copyright owner"),
    ("per cent", "percent"),
    ("acknowledgement", "acknowledgment"),
    ("whilst", "while"),
]
#: Lines that name the holder or repeat the law, after punctuation is gone.
COPYRIGHT_LINE = r"^(copyright( c)?|c) ([0-9]|by |the |year|yyyy|name|holder|owner|all )|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The lines of a text as lower-case words with single spaces, without blank ones."""
    lowered = F.replace(F.lower(text), F.lit("©"), F.lit("copyright "))
    lowered = F.replace(lowered, F.lit("&"), F.lit(" and "))
    words = F.regexp_replace(lowered, r"[^\p{L}\p{N}\n]+", " ")
    spelled = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, words)
    return F.filter(F.transform(F.split(spelled, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical_text(lines: Column) -> Column:
    """The canonical lines as one text, without copyright lines."""
    return F.array_join(F.filter(lines, lambda line: ~line.rlike(COPYRIGHT_LINE)), " ")


def _passages(lines: Column, known: Column) -> Column:
    """Units for those of the ``known`` passages that stand in the lines, each where it first does."""
    def search(text: Column) -> Column:
        return F.transform(F.filter(known, lambda k: F.contains(text, F.concat(F.lit(" "), k, F.lit(" ")))), lambda k: F.struct(
            F.lit("passage").alias("scope"), line_at(F.position(F.concat(F.lit(" "), k, F.lit(" ")), text) - 1).alias("line"), k.alias("unit")))

    def line_at(place: Column) -> Column:
        start = F.struct(F.lit(0).alias("begin"), F.lit(0).alias("n"))
        return F.aggregate(lines, start, lambda state, line: F.struct(
            (state["begin"] + F.length(line) + 1).alias("begin"),
            (state["n"] + (state["begin"] <= place).cast("int")).alias("n")), lambda state: state["n"])

    # The joined text is an element of an array, so that it is made once and not once per passage.
    return F.flatten(F.transform(F.array(F.concat(F.lit(" "), F.array_join(lines, " "), F.lit(" "))), search))


def find_licenses(documents: DataFrame, known: list[tuple[str, str]] = KNOWN,
                  passages: list[tuple[str, str]] = PASSAGES) -> DataFrame:
    """``doc_id, license, scope, line`` for every match.

    ``scope`` is ``document``, ``line`` or ``passage``; ``line`` counts a document's canonical lines from 1, and is
    0 for entire documents.  ``known`` and ``passages`` list licence names and texts; only the latter are searched
    inside documents, and only in those that aren't a known text as a whole.
    """
    spark = documents.sparkSession
    texts = spark.createDataFrame([*known, *passages], "license string, text string").select(
        "license", canonical_lines(F.col("text")).alias("lines")).select(
        # A notice may be nothing but a copyright line.
        "license", F.explode(F.array(canonical_text(F.col("lines")), F.array_join("lines", " "))).alias("known")
    ).where("known <> ''").distinct().withColumn("digest", F.xxhash64("known")).collect()
    table = spark.createDataFrame(texts, "license string, known string, digest bigint")
    wanted = spark.createDataFrame(passages, "license string, text string").select(
        F.array_join(canonical_lines(F.col("text")), " ")).distinct().collect()
    searched = F.array(*[F.lit(row[0]) for row in wanted]).cast("array<string>")
    digests = [row["digest"] for row in texts]

    def units(lines: Column) -> Column:
        whole = F.array(canonical_text(lines))
        return F.flatten(F.transform(whole, lambda text: F.concat(
            F.array(F.struct(F.lit("document").alias("scope"), F.lit(0).alias("line"), text.alias("unit"))),
            F.transform(lines, lambda line, i: F.struct(F.lit("line").alias("scope"), (i + 1).alias("line"), line.alias("unit"))),
            F.when(F.xxhash64(text).isin(digests), F.array().cast("array<struct<scope:string,line:int,unit:string>>")).otherwise(
                _passages(lines, searched)))))

    lines = F.array(canonical_lines(F.coalesce("text", F.lit(""))))
    found = documents.select("doc_id", F.explode(F.flatten(F.transform(lines, units))).alias("u")).select("doc_id", "u.*")
    return found.withColumn("digest", F.xxhash64("unit")).join(F.broadcast(table), "digest").where(
        (F.col("unit") == F.col("known")) & (F.col("unit") != "")).select("doc_id", "license", "scope", "line")
