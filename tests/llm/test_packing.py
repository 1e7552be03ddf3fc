"""Packed sequences hold every document's tokens, whole and without gaps."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from sensorlake.llm.packing import END_ID, VOCABULARY, WordIds, configurations, pack

ODD = ["", " ", "don't he'll 12,5 x² ½ ... (a) b!? é, É. ﬁ", "İstanbul ΣΑΣ Ǆ 日本語。x", "naïve: «mot». ''s éx a\x85b", "under_score a_ _", "ééé,éé., ,,a ,"]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_word_by_word_equals_whole_texts(vocabulary):
    tokenizer, ids, rng = Tokenizer.from_file(vocabulary), WordIds(vocabulary), random.Random(9)
    for text in ODD + ["".join(rng.choices("ab'sé,. 1_#\n", k=30)) for _ in range(3000)]:
        assert np.frombuffer(ids.text(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name, by_word", [(VOCABULARY, True), ("byte_bpe_50k.json", False)])
def test_vocabularies_that_need_whole_texts_get_them(vocabulary, name, by_word):
    """The second vocabulary tells upper case apart and keeps white space."""
    path = os.path.join(os.path.dirname(vocabulary), name)
    tokenizer, ids = Tokenizer.from_file(path), WordIds(path)
    assert ids.by_word == by_word
    for text in [*ODD, "Two  words\n here"]:
        assert np.frombuffer(ids.text(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_any_model_and_no_normaliser(tmp_path):
    """A made-up vocabulary of whole words."""
    tokenizer = Tokenizer(WordLevel({"?": 0, "Big": 1, "big": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    assert np.frombuffer(WordIds(str(tmp_path / "words.json")).text(b"big Big x"), "<u4").tolist() == [2, 1, 0]


@pytest.mark.parametrize("pieces", [0, 1, 40, 3000, 60_000])
def test_configurations_place_everything_in_few_sequences(pieces):
    rng = np.random.default_rng(pieces)
    lengths = np.clip(rng.lognormal(5, 1, pieces).astype(int), 1, 1024)
    histogram = np.bincount(lengths, minlength=1025)
    placed, used = np.zeros(1025, dtype=int), configurations(histogram, 1024)
    for held, times in used:
        assert sum(held) <= 1024 and times > 0
        np.add.at(placed, list(held), times)
    assert (placed == histogram).all()
    assert sum(times for _, times in used) <= np.ceil(lengths.sum() / 1024) * 1.01 + 1


def test_lengths_that_never_fill_a_sequence():
    """Two ways to combine these four lengths, 4056 tokens each, serve all pieces; best fit alone takes 11,000 sequences."""
    histogram = np.zeros(4097, dtype=int)
    histogram[[2109, 1095, 1176, 852]] = 6000, 6000, 6000, 12_000
    assert sum(times for _, times in configurations(histogram, 4096)) <= 9010


def test_round_trip(spark, vocabulary):
    rng = random.Random(10)
    texts = ODD + [None, "same text"] + ["same text"] * 50 + [" ".join(rng.choices(["of", "the", "thonder", "é"], k=rng.randrange(900))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID] for i, t in enumerate(texts)}
    rows = pack(spark, docs, tokenizer=vocabulary, capacity=512).collect()
    sequences, covered = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = expected[r.doc_id][r.start : r.start + r.length]
        assert r.start == 512 * r.piece == covered[r.doc_id] and len(part) == r.length and r.ids_crc32 == crc32(np.array(part, "<u4").tobytes())
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(ids) for i, ids in expected.items()}
    for held in sequences.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    assert len(sequences) <= sum(covered.values()) / 512 * 1.02 + 2
    assert pack(spark, docs.where("false"), tokenizer=vocabulary).count() == 0
