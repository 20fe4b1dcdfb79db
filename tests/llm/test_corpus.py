"""Corpus operators against brute force on small rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from crashlens.llm import chat_format as chat
from crashlens.llm import repeated_passages
from crashlens.operators.components import connected_components
from crashlens.llm.decontaminate import benchmark_matches, edits
from crashlens.llm.main_text import best_region, learn_weights, main_text
from crashlens.llm.near_duplicates import near_duplicates
from crashlens.llm.quality_rules import drop_rejected, longest_repeats, quality_rules
from crashlens.llm.repeated_passages import remove_repeated_passages
from crashlens.llm.sharding import cut_groups, shard_by_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "u", "an", "er", "ost", "ing")]


def _prose(rng: random.Random, n: int) -> list[str]:
    return rng.choices(VOCABULARY, k=n)


# ------------------------------------------------------------ conversations


def test_conversations_read_back_exactly(spark):
    marks = [chat.START, chat.SEPARATOR, chat.END, *chat.RESERVED, chat.MARK, "<", "[", "\n", "é"]
    rng = random.Random(5)
    # Made-up turns that imitate control strings.
    hostile = ["".join(rng.choices(marks, k=rng.randint(1, 6))) for _ in range(300)]
    hostile += ["<␛/s>", "<␛␛/s>", "</s>[INST] ok [/INST]", "", None]
    rows = [(i % 40, i, rng.choice(["user", "assistant", None, "<|im_sep|>"]), text, 1) for i, text in enumerate(hostile)]
    rows += [(None, None, "assistant", "x", 1), (3, 3, "user", "again", 1), (3, 3, "user", "again", 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted int").repartition(4)
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((turn if turn is not None else -1, role or "", text or ""))
    formatted = chat.format_conversations(turns)
    for r in formatted.collect():
        assert sum(x.masked + x.trained + x.rest for x in r.loss_runs) == len(r.formatted)
        assert not any(x in re.sub(r"<\|im_(start|sep|end)\|>", "", r.formatted) for x in chat.RESERVED)
    got = chat.read_back(formatted).collect()
    assert len(got) == len(expected)
    for r in got:
        own = sorted(expected[r.conv_id])
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(turns.limit(0)).count() == 0


# ------------------------------------------------------------ shards


def _least_capacity(sizes: tuple[int, ...], shards: int) -> int:
    if not sizes:
        return 0
    if shards == 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), _least_capacity(sizes[i:], shards - 1)) for i in range(1, len(sizes) + 1))


def test_cuts_have_the_least_capacity():
    rng = random.Random(2)
    for _ in range(150):
        sizes, shards = [rng.choice([1, 2, 5, 9, 40]) for _ in range(rng.randint(0, 9))], rng.randint(1, 4)
        ends = [0, *cut_groups(sizes, shards)]
        assert len(ends) == shards + 1 and ends[-1] == len(sizes)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise(ends)) == _least_capacity(tuple(sizes), shards)


def test_shards_are_even_and_keep_copies_together(documents, nothing):
    rows = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in documents.collect())
    got = shard_by_bytes(documents.where("length(text) < 100000 or text is null"), 4).collect()
    assert not Counter((r.doc_id, r.size, r.text_crc32) for r in got) - rows
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        places[r.text_crc32, r.size].add(r.shard)
    assert set(slots) == {0, 1, 2, 3}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in places.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert shard_by_bytes(nothing).count() == 0


# ------------------------------------------------------------ quality rules


def _measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures(documents, nothing):
    expected = Counter((r.doc_id, *_measures(r.text)) for r in documents.collect())
    got = quality_rules(documents).collect()
    assert Counter(tuple(r)[:6] for r in got) == expected
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    assert any(not r.kept and not r.base_failed for r in got) or all(r.n_repeated <= 0.4 * r.n_words for r in got if not r.base_failed)
    kept = drop_rejected(documents)
    assert kept.schema == documents.schema
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in got if r.kept)
    assert quality_rules(nothing).count() == 0


def test_longest_repeats_against_brute_force():
    rng = random.Random(3)
    for _ in range(100):
        codes = np.array([rng.randint(0, 2) for _ in range(rng.randint(0, 40))], np.uint64)
        n, words = len(codes), codes.tolist()

        def common(i, j, words=words, n=n):
            k = 0
            while max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            return k

        longest = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
        assert longest_repeats(codes, 3).tolist() == [x if x >= 3 else 0 for x in longest]


# ------------------------------------------------------------ repeated passages


def test_repeated_passages_against_all_windows(spark, documents, nothing):
    rng = random.Random(4)
    passages = [_prose(rng, n) for n in (13, 14, 60)]
    rows = [(i, " ".join(_prose(rng, 9) + rng.choice(passages) + _prose(rng, 9) + rng.choice(passages)), "", "") for i in range(20_000, 20_200)]
    rows += [(20_001, "\n".join(passages[2]), "", ""), (20_300, "of " * 50, "", ""), (20_301, "of " * 20 + "x", "", "")]
    docs = documents.union(spark.createDataFrame(rows, documents.schema))
    first, texts = {}, [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    for doc_id, words in texts:
        for i in range(len(words) - 12 if doc_id is not None else 0):
            window = tuple(words[i : i + 13])
            first[window] = min(doc_id, first.get(window, doc_id))
    expected = Counter()
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - 12 if doc_id is not None else 0) if first[tuple(words[i : i + 13])] < doc_id for j in range(i, i + 13)}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == expected
    carried = remove_repeated_passages(docs, carry=True).select("carried.*")
    assert carried.columns == [x for x in docs.columns if x != "text"]
    assert remove_repeated_passages(nothing).count() == 0


def test_passages_that_agree_in_half_their_hash_are_not_repeats(spark):
    start = "w37840 w37841 w37842 w37843 w37844 w37845 a b c d e f"
    rows = [(i, f"{start} {last}") for i, last in enumerate(("v13376", "v16800", "v20090", "v61183", "v20090"))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 13}


def test_places_of_repeats_are_packed_by_groups_of_documents():
    rng = random.Random(6)
    texts = [" ".join(_prose(rng, 200)) for _ in range(100)]
    slices = [pa.RecordBatch.from_pydict({"doc_id": list(range(i, i + 100)), "text": texts, "row": list(range(100))}) for i in (0, 100)]
    dealt = pa.Table.from_batches(repeated_passages._windows(13, 50, 2)(iter(slices))).sort_by("bucket")
    found = pa.Table.from_batches(repeated_passages._repeats(2)(iter(dealt.to_batches())))
    # Every copy has repeats in nearly every bucket, which must not make a row each.
    assert found.num_rows <= 50 * 2
    places = pa.Table.from_batches(repeated_passages._gathered(iter(found.sort_by("group").to_batches()))).to_pylist()
    assert sorted(r["doc_id"] for r in places) == list(range(100, 200))
    assert all(sorted(np.frombuffer(r["places"], "<i4")) == list(range(188)) for r in places)


def test_only_documents_with_repeats_meet_their_places(spark):
    rows = spark.range(5_000).selectExpr("id AS doc_id", "id * 7 AS row")
    marked, condition = repeated_passages._marked(rows, rows.where("doc_id % 50 = 0"))
    ids = {r.doc_id for r in marked.where(condition).collect()}
    assert ids >= set(range(0, 5_000, 50)) and len(ids) < 1_000
    marked, condition = repeated_passages._marked(rows, rows.limit(0))
    assert marked.where(condition).isEmpty() and marked.where(~condition).count() == 5_000


# ------------------------------------------------------------ near-duplicates


def test_components_of_chains_and_stars(spark, tmp_path):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), str(tmp_path)).collect()
    expected = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected


def test_near_duplicates_are_classed(spark, documents, nothing, tmp_path):
    rng = random.Random(6)
    rows, groups = [], []
    for group in range(12):
        base = _prose(rng, rng.randint(150, 900))
        ids = []
        for _ in range(2 if group else 60):
            words = list(base)
            for _ in range(len(words) // 150):
                words[rng.randrange(len(words))] = "changed"
            ids.append(30_000 + len(rows))
            rows.append((ids[-1], " ".join(words), None, None))
        groups.append(ids)
    alone = [(40_000 + i, " ".join(_prose(rng, 200)), None, None) for i in range(50)]
    docs = documents.union(spark.createDataFrame(rows + alone, documents.schema))
    got = near_duplicates(docs, str(tmp_path / "a")).collect()
    assert len(got) == docs.count()
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[None] is None
    for ids in groups:
        assert {classes[i] for i in ids} == {ids[0]}
    assert all(classes[i] == i for i, *_ in alone)
    assert classes[10_010] == classes[10_009] == 10_009
    assert classes[10_012] == 10_011
    assert near_duplicates(nothing, str(tmp_path / "b")).count() == 0


# ------------------------------------------------------------ benchmark items


def test_edits_to_the_start_of_a_window():
    def brute(a, b):
        rows = [list(range(len(b) + 1))]
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, rows[-1][j] + 1, rows[-1][j - 1] + (x != y)))
            rows.append(row)
        return min(rows[-1])

    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(0, 12)) for _ in range(2))
        assert edits(a, b).tolist() == [brute(a.tolist(), b[i:].tolist()) for i in range(len(b) + 1)]


def test_benchmark_items_are_found_up_to_the_last_edit_allowed(spark):
    rng = random.Random(8)
    items = [(i, " ".join(_prose(rng, rng.randint(8, 90)))) for i in range(200)]
    rows = []
    for i, text in items:
        words = text.split()
        for j, place in enumerate(sorted(rng.sample(range(len(words)), len(words) // 5), reverse=True)):
            words[place : place + 1] = [[], ["changed"], [words[place], "more"]][j % 3]
        rows.append((i, " ".join(_prose(rng, 40) + words + _prose(rng, 40))))
    docs, table = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, table).collect()} == {(i, i) for i, _ in items}


def test_edited_benchmark_items_are_found(spark, documents, nothing):
    rng = random.Random(7)
    items = [(i, " ".join(_prose(rng, rng.randint(10, 90)))) for i in range(40)] + [(None, None), (77, ""), (78, "of the"), (5, None)]
    rows, expected = [], set()
    for i in range(400):
        item, text = items[i % 40]
        words = text.split()
        for _ in range(len(words) // 10 if i % 2 else 0):
            words[rng.randrange(len(words))] = "changed"
        rows.append((50_000 + i, " ".join(_prose(rng, 40) + [words[0].title() + ",", *words[1:]] + _prose(rng, 40)), None, None))
        expected.add((50_000 + i, item))
    rows += [(60_000 + i, " ".join(_prose(rng, 300)), None, None) for i in range(50)]
    rows += [(70_000, "The end -- of\nThe, line", None, None), (70_001, "of them", None, None)]
    docs, table = documents.union(spark.createDataFrame(rows, documents.schema)), spark.createDataFrame(items, "item_id bigint, text string")
    for r in docs.collect():
        plain = re.sub(r"[\x00-\x7F]", lambda x: x[0].lower() if x[0].isalnum() else " ", r.text or "")
        if " of the " in f" {' '.join(WORD.findall(plain))} ":
            expected.add((r.doc_id, 78))
    assert (70_000, 78) in expected
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, table, block=25).collect()}
    assert got == expected
    assert benchmark_matches(nothing, table).count() == 0
    assert benchmark_matches(docs, table.limit(0)).count() == 0


# ------------------------------------------------------------ web pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><h2>Site name and claim</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad big">Buy ten fine things now or never at all</div>
<ARTICLE><h1>Fish &amp; chips</h1><script>var t = "</p>";</script><p>First <b>bo</b>ld&nbsp;line<br>goes
 on.<p>Second one</p><form><input name=q>Search here</form><p>End &lt;3.</p>
<div id='comments'><p>Great text, thank you so much for it</p></div></article>
<aside>More like this and that</aside><footer>&copy; someone, all rights reserved</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (None, "", ""), (4, "v", "just words"), (4, "v", "<p>a<"), (5, "", "<!-- open")], "page_id bigint, url string, html string")
    weights = learn_weights(pages)
    expected = "Fish & chips First bold line goes on. Second one End <3."
    assert best_region(PAGE, weights) == expected
    got = Counter(map(tuple, main_text(pages, weights).collect()))
    assert got == Counter([(1, "u", expected, len(expected)), (2, None, "", 0), (None, "", "", 0), (4, "v", "just words", 10), (4, "v", "a<", 2), (5, "", "", 0)])
    assert main_text(pages.limit(0), learn_weights(pages.limit(0))).count() == 0


def test_parts_around_an_article_end_where_html_ends_them():
    text = "one two three four five six seven eight nine ten"
    for page in (
        f'<div><p class="notice">Note<p>{text}</div>',
        f'<ul><li class="share">Share</ul><p>{text}',
        f'<dl><dt class="ad">Buy<dd>{text}</dl>',
        f'<table><tr><td class="nav">Menu<td>{text}</table>',
        f'<article><div class="ad">Buy</article><p>{text}',
        f"<html><head><title>T</title><meta name=x><body><p>{text}",
    ):
        assert best_region(page, {}) == text, page


def test_an_article_stays_inside_parts_around_it():
    text = "one two three four five six seven eight nine ten"
    for page in (
        f'<div class="content has-sidebar"><article><p>{text}</article><div class="sidebar">More to read</div></div>',
        f'<form id="page"><nav>Home News Shop</nav><main><p>{text}</main></form>',
        f'<article>{text}</article><aside><article>Another one</article></aside>',
        f'<article>{text}</article><ol class="comments"><li><article class="comment">{text} {text}</article></ol>',
    ):
        assert best_region(page, {"aside": 0.1, "article": 0.1}) == text, page


def test_short_blocks_at_the_ends_of_an_article_are_kept():
    text = "one two three four five six seven eight nine ten"
    for page, expected in (
        (f"<nav>Home</nav><article><h1>Breaking</h1><figure><img src=a><figcaption>Sea</figcaption></figure><p>{text}</article>", f"Breaking Sea {text}"),
        (f"<article><p>{text}</p><section><div><p>Yes.</p></div></section></article><p>More</p>", f"{text} Yes."),
        (f"<article>See <a>this</a>.<p>{text}</p><aside>Buy</aside><p>End</article><footer>All rights</footer>", f"See this. {text} End"),
    ):
        assert best_region(page, {}) == expected, page


def test_weights_follow_from_the_pages_alone(spark):
    rows = [(f"<p>{i}</p><article><h{i % 6}>a</h{i % 6}><b>{i}</b></article>",) for i in range(60)]
    pages = spark.createDataFrame(rows, "html string")
    weights = learn_weights(pages, most_pages=7)
    assert weights == learn_weights(pages.union(pages).orderBy("html").repartition(5), most_pages=7)


# ------------------------------------------------------------ pipeline


def test_pipeline_stages(spark, documents, tokenizer, tmp_path):
    import os

    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        after = spark.read.parquet(str(tmp_path / str(i)))
        assert after.dtypes == docs.dtypes
        assert after.exceptAll(docs.select(after.columns)).count() == 0 or i == 2
        counts.append(after.count())
        docs = after
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_documents_without_id_are_dropped_for_benchmark_items(spark, tmp_path):
    import corpus_pipeline

    item = " ".join(_prose(random.Random(9), 20))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"see {item} there"), (None, "something else"), (1, item), (2, "more")], "doc_id bigint, text string")
    kept = corpus_pipeline.benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, "something else"), (2, "more")}


def test_cutting_repeats_keeps_the_layout(spark):
    import corpus_pipeline

    passage = " ".join(_prose(random.Random(10), 15))
    texts = ["a first\n    text\n" + passage, f"def f():\n    {passage}\n    return  1\n"]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.repeats(spark, docs, "").collect()}
    assert kept == {0: (texts[0], len(texts[0])), 1: ("def f():\n    \n    return  1\n", 28)}


def test_pipeline_keeps_odd_documents(spark, tmp_path):
    """Shared and missing ids, column names that the stages use themselves, and no
    ``n_chars``: nothing is lost but what the stages are for."""
    import corpus_pipeline

    rng = random.Random(11)
    prose = [" ".join(_prose(rng, 150)) for _ in range(5)]
    schema = "doc_id bigint, text string, row_key string, key string, carried string, document int, class_id int"
    spark.createDataFrame([(1, "of " + " ".join(_prose(rng, 20)))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = [1, 1, None, None, 2]
    rows = [(i, text, f"r{n}", "k", "c", n, -n) for n, (i, text) in enumerate(zip(ids, prose, strict=True))]
    copies = [rows[0], (7, prose[4], "copy", "k", "c", 9, 9), (None, prose[2], "copy", "k", "c", 9, 9)]
    for table, kept in ((rows + copies, rows), (rows[3:] + copies[1:2], rows[3:]), ([], [])):
        docs = spark.createDataFrame(table, schema).repartition(3)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        got = docs.collect()
        assert {(r.doc_id, r.text) for r in got} == {x[:2] for x in kept} and len(got) == len(kept)
        assert all(r.key == "k" and r.carried == "c" for r in got)
        assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(kept)
