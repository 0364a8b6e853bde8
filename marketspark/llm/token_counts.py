"""Token counts of whole texts, without keeping the tokens.

The counts are those of the ``tokenizers`` library for a ``.json``
vocabulary file with byte-level pre-tokenizing: no begin, end or padding
tokens, no truncation, and a special token's own string inside a text
counts as that token, which is the library's default.

Only lengths come back from Python.  Texts are encoded in groups of equal
size in bytes, so one batch of long texts costs no more memory than
one of short texts, and long texts are cut where a cut can't change their
tokens (see ``pieces``).

Null and empty texts have 0 tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.pieces import PieceEncoder, cut_long, safe_cuts

#: Documents with more tokens than this are marked.
TOKEN_LIMIT = 512


@lru_cache(maxsize=2)
def _length_encoder(vocabulary: str) -> PieceEncoder:
    """One per Python worker, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    cuts = safe_cuts(token.content for token in tokenizer.get_added_tokens_decoder().values())

    def lengths(texts: list[str]) -> list[int]:
        parts = [cut_long(text, cuts) for text in texts]
        counts = map(len, tokenizer.encode_batch_fast(list(chain.from_iterable(parts)), add_special_tokens=False))
        return [sum(islice(counts, len(of_text))) for of_text in parts]

    return PieceEncoder(lengths)


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of ``text``; ``vocabulary`` is a path every executor can open."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _length_encoder(vocabulary)
        for texts in batches:
            yield pd.Series([sum(lengths) for lengths in encoder.groups(texts)], dtype="int64")

    return count.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once, not once per use


def token_counts(documents: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``."""
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
