"""Raw story batches, taken in order, each whole or not at all.

A batch is refused if one of its rows has no id, an id that another row of the batch has, or an id that
is stored when the batch's turn comes.  What is stored then depends on the batches before it, yet they needn't
be taken one by one: a batch that is the first to claim each of its ids can't be refused for them any more.  All
such batches are accepted at once, those that claim an accepted id are refused, and the rest goes round again.
Most batches are settled in the first round; only chains of batches that resend each other's stories take more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.plans.store import materialize


def _accepted_ids(claims: DataFrame) -> DataFrame:
    """``news_id, owner``: the ids of the batches accepted among ``claims`` (``news_id, batch_id``)."""
    accepted = [claims.limit(0)]
    waiting = materialize(claims)
    while not waiting.isEmpty():
        ranked = waiting.join(waiting.groupBy("news_id").agg(F.min("batch_id").alias("first")), "news_id")
        leads = ranked.groupBy("batch_id").agg(F.bool_and(F.col("first") == F.col("batch_id")).alias("leads"))
        marked = materialize(waiting.join(leads, "batch_id"))
        won, rest = [marked.where(c).select("news_id", "batch_id") for c in ("leads", "not leads")]
        lost = rest.join(won, "news_id", "left_semi").select("batch_id").distinct()
        accepted.append(won)
        waiting = materialize(rest.join(lost, "batch_id", "left_anti"))
    return reduce(DataFrame.unionByName, accepted).withColumnRenamed("batch_id", "owner")


def review_story_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch whether it is accepted, its rows, and how many have no id, a repeated or a stored one."""
    known = stored.select("news_id").distinct().withColumn("known", F.lit(True))
    ids = materialize(batches.groupBy("batch_id", "news_id").agg(F.count("*").alias("n")).join(known, "news_id", "left"))
    flawed = F.col("news_id").isNull() | (F.col("n") > 1) | F.col("known").isNotNull()
    claims = ids.join(ids.where(flawed).select("batch_id").distinct(), "batch_id", "left_anti").select("news_id", "batch_id")

    def rows(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counted = ids.join(_accepted_ids(claims), "news_id", "left").groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"), rows(F.col("news_id").isNull()).alias("n_null"),
        rows(F.col("news_id").isNotNull() & (F.col("n") > 1)).alias("n_repeated"),
        rows(F.col("known") | (F.col("owner") < F.col("batch_id"))).alias("n_stored"))
    return counted.select("batch_id", "n_rows", (F.col("n_null") + F.col("n_repeated") + F.col("n_stored") == 0).alias("accepted"),
                          "n_null", "n_repeated", "n_stored")
