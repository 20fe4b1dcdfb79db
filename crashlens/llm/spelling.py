"""Words that differ in one letter, and the common spelling behind a rare one.

Words are looked up in a trie of all words, which exists only as tables.  A state
says how far a word has been read: its position, and the node that this leads to.
At each level, states that have spent no edit meet the edges that leave their node,
and spend it: on their own next letter, or on an extra letter of the other word.

After that edit everything has to match.  So edges are also filed by what follows
them, and a state meets only edges on which it ends as a neighbour; one node with
most words below it is not one large group.  States that are alone below their node
have no neighbour further down and are taken out on the way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import text_slices

_RUN = re.compile("[a-zÀ-ÿ]+")
# Levels of one pass.  Few words share a node below the last pass but one, which
# takes all the levels that are left.
LEVELS, PASSES = 4, 8


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 20):
        rows, words, counts = [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            # Bytes lower-case only A to Z.
            found = Counter(_RUN.findall((text or "").encode().lower().decode()))
            rows += [i] * len(found)
            words += found.keys()
            counts += found.values()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["doc_id", "word", "n"]
        )


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word, n``: how often each word occurs in each row of documents.

    A word is a longest run of A to Z, a to z and the characters U+00C0 to U+00FF,
    with A to Z in lower case.  A null text has none.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_count_words, "doc_id bigint, word string, n bigint")


def _neighbours(words: DataFrame, first: int, last: int | None) -> DataFrame:
    """``id, near, least``: how many words each word meets by an edit at the levels
    ``first`` to ``last``, and the lowest id among them and its own."""
    size = F.length("word")
    levels = F.sequence(F.lit(first), size if last is None else F.least(F.lit(last), size))
    states = words.where(size >= first).select("id", "word", F.explode(levels).alias("position"))
    node, left = F.xxhash64(F.left("word", F.col("position"))), F.substr("word", F.col("position") + 1)
    states = states.select("id", node.alias("node"), left.alias("left"))
    # Taking out any of several equal letters in a row gives the same word: the last counts.
    single = F.left("left", F.lit(1)) != F.substr("left", F.lit(2), F.lit(1))
    own = F.struct(F.xxhash64(F.substr("left", F.lit(2))).alias("follows"), F.lit(True).alias("own"), single.alias("single"))
    other = F.struct(F.xxhash64("left").alias("follows"), F.lit(False).alias("own"), F.lit(False).alias("single"))
    spent = states.select("id", "node", F.explode(F.when(F.col("left") == "", F.array(other)).otherwise(F.array(own, other))).alias("edit"))
    spent = spent.select("id", "node", "edit.*").repartition("node", "follows")
    # One edge per node and continuation: the letters it may have, and the word without any.
    edges = spent.groupBy("node", "follows").agg(
        F.count_if("own").alias("letters"), F.count_if("single").alias("singles"), F.count_if(~F.col("own")).alias("without"), F.min("id").alias("least")
    )
    met = spent.join(edges.where("letters + without > 1"), ["node", "follows"])
    near = F.when(~F.col("own"), F.col("singles")).otherwise(F.col("letters") - 1 + F.when(F.col("single"), F.col("without")).otherwise(0))
    return met.select("id", near.alias("near"), "least")


def _roots(forms: DataFrame, largest: int, ratio: int) -> DataFrame:
    """``id, root``: where following ``form`` from each id ends.  Each step is to a
    word at least ``ratio`` times as frequent, so a few doublings reach the end."""
    steps, longest = 1, 1
    while ratio**longest < largest:
        longest += 1
    roots = forms.select("id", F.col("form").alias("root"))
    while steps < longest:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return roots


def spelling_variants(words: DataFrame, folder: str, letters: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word with at least ``letters``
    characters and ``occurrences``.

    ``words`` has ``word`` and ``n``, with any number of rows per word.  Two words
    are near if one inserted, deleted or replaced character makes them equal;
    ``n_near`` counts a word's near ones.  ``form`` is the most frequent of them
    (of equals, the first in character order) if it occurs at least ``ratio`` (2 or
    more) times as often, else null; ``root`` is where following forms ends, the word
    itself if it has none.  Null words are left out.  Steps are written below
    ``folder``.
    """
    spark = words.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)
    # Ids rise from frequent words to rare ones, so the lowest id is the best form.
    ranked = counted.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("id"), "word", "n")
    ranked = written(ranked, "words")
    longest, largest = ranked.agg(F.max(F.length("word")), F.max("n")).first()
    left, found = ranked.select("id", "word"), []
    for number in range(PASSES):
        first = number * LEVELS
        if first > (longest or 0):
            break
        if number:
            node = F.xxhash64(F.left("word", F.lit(first)))
            shared = left.where(F.length("word") >= first).groupBy(node.alias("node")).count().where("count > 1")
            left = written(left.join(shared, node == F.col("node"), "left_semi"), f"left-{number}")
        last = first + LEVELS - 1 if number < PASSES - 1 else None
        found.append(written(_neighbours(left, first, last).groupBy("id").agg(F.sum("near").alias("near"), F.min("least").alias("least")), f"near-{number}"))
    near = found[0] if found else ranked.select("id", F.lit(0).alias("near"), "id").toDF("id", "near", "least")
    for more in found[1:]:
        near = near.union(more)
    near = near.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("least").alias("least"))
    rows = ranked.join(near, "id", "left")
    names = ranked.toDF("least", "form", "form_n")
    forms = rows.where("least < id").join(names, "least").where(F.col("form_n") >= ratio * F.col("n"))
    forms = written(forms.select("id", F.col("least").alias("form"), F.col("form").alias("form_word"), "form_n"), "forms")
    roots = _roots(forms.select("id", "form"), largest or 0, ratio).join(ranked.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    result = rows.join(forms.drop("form"), "id", "left").join(roots.drop("root"), "id", "left")
    return result.select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"
    )
