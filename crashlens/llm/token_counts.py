"""Token counts with a cache of texts already counted.

The cache is a Parquet folder with one row per text and tokenizer: the digest
of the text, the digest of the tokenizer, and the count.  Documents are joined
to it by digest; texts that it lacks are encoded once each, however often they
occur, and appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tokens import encoder
from crashlens.llm.words import text_slices

CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens bigint"


def one_space(text: Column) -> Column:
    """White space as single spaces: the same count for tokenizers that drop it."""
    return F.regexp_replace(text, r"[\t\n\x0B\f\r]\s*| \s+", " ")


def tokenizer_digest(path: str) -> str:
    """Changes with the tokenizer's file and with the library's version."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()


def token_counts(
    docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048, normalise: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each document.

    ``cache`` is a folder that all executors reach; it is made if missing.
    ``normalise`` may change texts only in ways that keep their count.  A null
    text counts as empty, repeated rows come back as often as they occur, and a
    null ``doc_id`` is passed on.  Two jobs may append the same text to a cache
    at once; it is then read as one.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
        return rows.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, n = encoder(tokenizer).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array([version] * len(n)), pa.array(n)], names=["text_digest", "tokenizer_digest", "n_tokens"]
            )

    text = normalise(F.coalesce("text", F.lit("")))
    digest = F.unhex(F.sha2(text, 256)).alias("text_digest")
    misses = docs.select(digest, text.alias("text")).join(stored(), "text_digest", "left_anti")
    distinct = misses.groupBy("text_digest").agg(F.first("text").alias("text"))
    distinct.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), digest)
    counted = keyed.join(stored(), "text_digest", "left")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
