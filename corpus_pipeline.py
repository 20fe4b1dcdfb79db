"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  All but the last return
documents with the columns they came with; the last says where each piece of each
document goes.  Between stages, documents are written as Parquet and read again,
so a lost executor costs no more than the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import benchmark_matches
from crashlens.llm.near_duplicates import near_duplicates
from crashlens.llm.packing import pack_sequences
from crashlens.llm.quality_rules import drop_rejected
from crashlens.llm.queries import tokenizer_file
from crashlens.llm.repeated_passages import remove_repeated_passages
from crashlens.storage import run_scratch


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, text, document``: the whole row beside a number that is its own.

    That is ``doc_id``, unless ids are missing or shared.  Rows with such an id are
    numbered by a negative hash of id and text, so only rows equal in both share it.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("bigint").alias("key"), F.col("text").alias("text"))
    shared = rows.groupBy("key").count().where("count > 1 or key is null").select(F.col("key").alias("shared"), F.lit(True).alias("is_shared"))
    if shared.isEmpty():
        return rows
    number = -F.shiftrightunsigned(F.xxhash64("key", "text"), 1) - 1
    rows = rows.join(shared, F.col("key").eqNullSafe(F.col("shared")), "left")
    return rows.select("document", F.when(F.col("is_shared"), number).otherwise(F.col("key")).alias("key"), "text")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves.

    Null and empty texts are too short.  Repeated rows are judged one by one.
    """
    return drop_rejected(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id.

    Null and empty texts are copies of each other.  Different texts that share an
    id, or have none, are documents of their own.  Of rows equal in id and text one
    stays.
    """
    rows = _keyed(docs)
    classes = near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), run_scratch(spark, "near-duplicates"))
    firsts = classes.where("doc_id = class_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which
    nothing is left.  Line breaks and indentation stay; ``n_chars`` is counted anew
    if there is such a column.

    Null and blank texts have nothing left.  Documents without id stay whole.
    """
    cleaned = remove_repeated_passages(docs, carry=True).where("n_removed < n_words")
    changed = {"text": F.col("cut_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("cut_text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(changed.get(x, F.col("carried")[x]).alias(x) for x in docs.columns))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts hold none.  Rows are told apart by id and text, so those
    without id are dropped too, and another text under the same id stays.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("doc_id", "text").alias("key"), F.col("text").alias("text"))
    matches = benchmark_matches(rows.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = matches.select(F.col("doc_id").alias("key")).distinct()
    return rows.join(leaked, "key", "left_anti").select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens.

    Null and empty texts take one token each; repeated rows are packed one by one.
    """
    return pack_sequences(docs, run_scratch(spark, "packing"), tokenizer_file("word_bpe_49k.json"), end_id=0, size=2048)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("repeated passages", repeats),
    ("benchmark leaks", benchmark_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of corpus tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = run_scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
