"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from crashlens.llm.spelling import document_words, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), words.get(form[w]))
    return out


def test_variants_against_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    counts: dict[str, int] = {}
    for size in [7, 7, 8, 9, 12, 20, 33, 70] * 6:
        base = "".join(rng.choices("aabcé", k=size))
        counts[base] = rng.choice([2, 50, 3000, 400_000])
        for _ in range(12):
            word, at = rng.choice(list(counts)[-5:]), 0
            at = rng.choice([0, len(word) - 1, len(word), rng.randrange(len(word))])
            word = word[:at] + rng.choice(["", "a", "b", "zz"]) + word[at + rng.randint(0, 1) :]
            counts.setdefault(word, rng.choice([1, 2, 3, 20, 200, 2000, 40_000]))
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 5)]
    words = spark.createDataFrame(rows, "word string, n bigint").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling_variants(words, str(tmp_path / "a")).collect()}
    expected = _expected(counts)
    assert got == expected
    assert sum(x[0] is not None for x in expected.values()) > 50
    assert any(x[0] != x[1] for x in expected.values() if x[0])
    assert spelling_variants(words.limit(0), str(tmp_path / "b")).count() == 0


def test_words_of_documents(spark, documents):
    expected = Counter()
    for r in documents.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            expected[r.doc_id, re.sub("[A-Z]", lambda x: x[0].lower(), word)] += 1
    got = Counter()
    for r in document_words(documents).collect():
        got[r.doc_id, r.word] += r.n
    assert got == expected
