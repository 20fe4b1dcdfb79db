"""Counts, files and sequences against whole texts encoded one by one."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashlens.llm import token_files
from crashlens.llm.packing import pack_sequences, plan_sequences
from crashlens.llm.token_counts import one_space, token_counts
from crashlens.llm.tokens import Encoder


def _ids(path: str, texts) -> list[list[int]]:
    return [x.ids for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_give_the_ids_of_whole_texts(tokenizer, name):
    # Made-up texts of pieces whose borders are hard to tell.
    pieces = [*"ab1.,'(- \n\t\0\x1c\x85\xa0éİΣ½«“—の。😀\u2003\u3000\u0301", " ", " ", "\n", "'s", "<|endoftext|>", "The"]
    random = np.random.default_rng(3)
    texts = [None, "", *("".join(random.choice(pieces, n)) for n in random.integers(1, 15, 5000))]
    made = Encoder(tokenizer(name))
    assert made.cuts
    for low in (0, 1, 2500):
        ids, n = made.encode(pa.array(texts).slice(low, 2500))
        whole = _ids(tokenizer(name), texts[low : low + 2500])
        assert n.tolist() == [len(x) for x in whole]
        assert ids.tolist() == [y for x in whole for y in x]


def test_known_words_are_not_encoded_again(tokenizer):
    made = Encoder(tokenizer("byte_bpe_50k.json"))
    made.encode(pa.array(["One two three, four.", "three\nfour\nOne\ntwo"]))
    known = len(made.parts)
    made.encode(pa.array(["One two.\n\nthree four,\n two\n\nfour", "four three\n\nOne."]))
    assert len(made.parts) == known


def test_counts_equal_whole_texts_and_cache_is_used(spark, documents, nothing, tokenizer, tmp_path):
    path, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "cache")
    rows = documents.collect()
    expected = Counter(
        (r.doc_id, len((r.text or "").encode()), len(x), len(x) > 2048) for r, x in zip(rows, _ids(path, [r.text for r in rows]), strict=True)
    )
    first = Counter(map(tuple, token_counts(documents, path, cache, normalise=one_space).collect()))
    assert first == expected
    stored = spark.read.parquet(cache)
    n = stored.count()
    assert n == stored.select("text_digest").distinct().count()
    assert Counter(map(tuple, token_counts(documents, path, cache, normalise=one_space).collect())) == expected
    assert spark.read.parquet(cache).count() == n
    # Another tokenizer counts anew, and without normalising.
    other = tokenizer("byte_bpe_50k.json")
    assert {r.doc_id: r.n_tokens for r in token_counts(documents, other, cache).collect()} == {
        r.doc_id: len(x) for r, x in zip(rows, _ids(other, [r.text for r in rows]), strict=True)
    }
    assert token_counts(nothing, path, cache).count() == 0


def test_token_files_round_trip(spark, documents, nothing, tokenizer, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text))
    expected, start = [], 0
    for r, ids in zip(rows, _ids(path, [r.text for r in rows]), strict=True):
        ids.append(2)
        expected.append((r.doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    token_files.write_token_files(documents, str(tmp_path / "files"), path, end_id=2, file_ids=5000)
    got = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected
    assert spark.read.parquet(str(tmp_path / "files")).count() > 5
    token_files.write_token_files(nothing, str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_ranges_of_a_packed_file():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    data = token_files.pack(ids, np.array([5, -7]), np.array([600, 400]), block=64)
    for start, stop in ((0, None), (0, 0), (63, 65), (64, 128), (990, 5000), (999, 1000)):
        assert (token_files.read_ids(data, start, stop) == ids[start:stop]).all()
    assert [x.tolist() for x in token_files.read_documents(data)] == [[5, -7], [600, 400]]
    with pytest.raises(ValueError):
        token_files.read_ids(b"else" + data)


def test_sequences_hold_every_piece_without_gaps(documents, nothing, tokenizer, tmp_path):
    path, size = tokenizer("word_bpe_49k.json"), 256
    rows = documents.collect()
    expected = Counter()
    for r, ids in zip(rows, _ids(path, [r.text for r in rows]), strict=True):
        ids.append(0)
        for piece, start in enumerate(range(0, len(ids), size)):
            part = ids[start : start + size]
            expected[r.doc_id, piece, start, len(part), _crc(part)] += 1
    got = pack_sequences(documents, str(tmp_path / "a"), path, end_id=0, size=size).collect()
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // size) * 1.02 + 1
    assert pack_sequences(nothing, str(tmp_path / "b"), path, end_id=0).count() == 0


@pytest.mark.parametrize("n", [0, 1, 50, 5000])
def test_plan_holds_the_histogram(n):
    lengths = np.minimum(128, np.random.default_rng(n).lognormal(3, 1, n).astype(int) + 1)
    histogram = np.bincount(lengths, minlength=129)
    made = Counter()
    for count, held in plan_sequences(histogram, 128):
        assert count > 0 and sum(held) <= 128
        for length in held:
            made[length] += count
    assert made == Counter(lengths.tolist())
