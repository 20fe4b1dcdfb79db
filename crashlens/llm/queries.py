"""The operators of this package applied to a folder of corpus tables.

Tokenizer files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names.  Each function returns one row per document, page or
match, with digests in place of long texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import benchmark_matches
from crashlens.llm.language import learn_languages, predict_languages
from crashlens.llm.main_text import learn_weights, main_text
from crashlens.llm.near_duplicates import near_duplicates
from crashlens.llm.packing import pack_sequences
from crashlens.llm.quality_rules import quality_rules
from crashlens.llm.repeated_passages import remove_repeated_passages
from crashlens.llm.sharding import shard_by_bytes
from crashlens.llm.token_counts import one_space, token_counts
from crashlens.llm.token_files import read_token_files, write_token_files
from crashlens.storage import run_scratch


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_by_bytes(_table(spark, folder, "documents"), 16)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read them back."""
    path = run_scratch(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, from an empty cache.  The tokenizer drops
    white space, so texts that differ in it alone are counted once."""
    cache = run_scratch(spark, "token-counts")
    return token_counts(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), cache, normalise=one_space)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    return quality_rules(_table(spark, folder, "documents"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"), run_scratch(spark, "near-duplicates"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each ended by id 0."""
    path = run_scratch(spark, "packing")
    return pack_sequences(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=0, size=2048)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of earlier ones."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages, with tag weights learned from marked articles."""
    pages = _table(spark, folder, "pages")
    return main_text(pages, learn_weights(pages))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  A quarter of the documents, by a checksum of
    their ids, is held out from learning, so that accuracy can be measured on it."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = learn_languages(docs.where(~held_out))
    predicted = predict_languages(docs, network)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
