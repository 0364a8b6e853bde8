"""The operators of this package applied to whole tables of a folder.

Each function takes the session and the folder that holds ``<table>.parquet``.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import (
    benchmark_leaks, domain_mixing, fill_in_middle, license_lookup, ngram_join, norm_topk, secret_scan,
    sequence_packing, token_counts, toxicity, training_order, url_filter, vector_codes,
)
from marketspark.plans.store import materialize, shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and its offending sentences."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def write_shards(documents: DataFrame) -> DataFrame:
    """Write ``documents`` in training order to ``training-shards`` in the shared folder, where a stopped run goes on."""
    spark = documents.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return training_order.write_training_shards(
        documents, vocabulary("byte_bpe_50k.tiktoken"), f"{shared.rstrip('/')}/training-shards")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token records in training order, written as shard files."""
    return write_shards(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document and where they stand."""
    return secret_scan.scan_secrets(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address, the rule that fits it and the verdict."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector its five best others by inner product."""
    return norm_topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return license_lookup.find_licenses(table(spark, folder, "documents"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, domain`` of the labelled documents, good (1) or poor (0)."""
    return table(spark, folder, "labels").select("doc_id", F.col("quality").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain membership and the rate at which a training mixture takes it."""
    return domain_mixing.document_rates(table(spark, folder, "documents"), quality_labels(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts for filling in the middle, and digests of the new text and of the text restored from it."""
    return fill_in_middle.fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code with its error, that of all vectors of its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(table(spark, folder, "embeddings"))
    coded = materialize(coded)
    # Written first, so that Spark knows the size of the totals when it chooses the join.
    totals = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error"))).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies among the packed training sequences, with a checksum of its tokens."""
    return sequence_packing.pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
