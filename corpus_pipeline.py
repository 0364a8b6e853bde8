"""From raw documents to training shards, in five stages.

``STAGES`` lists each stage's name and function.  A function takes the session, the documents that
the stage before it kept, and the folder of the other tables; it returns documents with the same columns,
except for the last one, which writes the shards and lists them.  ``run`` applies them in turn and writes each result to
the shared work folder, so a stage starts from files and never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.llm import benchmark_leaks, domain_mixing, ngram_join, toxicity
from marketspark.llm.queries import quality_labels, table, write_shards
from marketspark.plans.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled ones don't show to be toxic."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.drop_leaking(docs, table(spark, folder, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mixture of good and poor text takes them."""
    return domain_mixing.mix(docs, quality_labels(spark, folder))


def write_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard files of token records in training order, one row each."""
    return write_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("domain_mixing", mix_domains),
    ("training_order", write_training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training shards of the folder's documents."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
