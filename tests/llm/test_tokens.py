"""Token shards and packed sequences against whole-text encoding."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from custpulse.llm import packing, token_shards
from custpulse.llm.encoding import TextEncoder, tokenizer_text
from custpulse.llm.wavelet import WaveletMatrix

# Made up for the tests: odd white space, special tokens, other scripts.
TEXTS = ["Plain words, and more words.", "", None, " starts", "ends ", "two  spaces", "line.\nNext\n\nlast", "tab\tx\r\ny",
         "no break  space ", "it's they'LL 12345 ####", "<|endoftext|> inside<|endoftext|>x", "é ñ 漢字 emoji 🎉",
         "́ mark", "same same same", "same same same", "x" * 3000, "a\x1cb \x1c c"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_equals_whole_texts(name):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(tokenizer_text(name), max_words=20)
    for text in [*TEXTS, *TEXTS]:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


@pytest.mark.parametrize(("n", "bits"), [(0, 3), (1, 1), (511, 4), (512, 4), (5000, 16), (3000, 18)])
def test_wavelet_matrix(n, bits):
    values = np.random.default_rng(n).integers(0, min(2 ** bits, 300), n)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, bits).to_bytes())
    assert matrix.decode().tolist() == values.tolist()
    assert matrix.access(np.arange(n)).tolist() == values.tolist()
    for value in (0, 1, 7, 299, 2 ** bits):
        assert matrix.positions(value).tolist() == np.flatnonzero(values == value).tolist()
        for start, stop in ((0, n), (n // 3, n // 2), (n // 2, n)):
            assert matrix.count(value, start, stop) == int((values[start:stop] == value).sum())


def odd_documents(spark):
    ids = [5, 3, 3, None, 9, 1, 12, 14, 2, 20, 21, 22, 23, 7, 7, 30, 31]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in zip(ids, TEXTS)], "doc_id bigint, text string, part string, start int")


def test_shards_read_back(spark, tmp_path):
    docs = odd_documents(spark)
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, path, tokenizer_text("byte_bpe_50k.json"), end_id=2, shard_tokens=50)
    got = sorted(token_shards.read_token_shards(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter((r.doc_id, *plain.encode(r.text or "", add_special_tokens=False).ids, 2) for r in docs.collect())
    assert Counter((r.doc_id, *np.frombuffer(r.tokens, "<u4").tolist()) for r in got) == expected
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.tokens) // 4 for r in got)])[:-1].tolist()


def test_packed_sequences_are_gapless(spark):
    got = packing.pack_documents(odd_documents(spark), tokenizer_text("word_bpe_49k.json"), capacity=32).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = Counter()
    for r in odd_documents(spark).collect():
        own = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        ids.update((r.doc_id, k // 32, k, *own[k:k + 32]) for k in range(0, len(own), 32))
    assert Counter((r.doc_id, r.piece, r.start, *np.frombuffer(r.tokens, "<u4").tolist()) for r in got) == ids
    for sequence in {r.sequence_id for r in got}:
        end = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 32


def plain_best_two_fit(lengths, capacity):
    """One sequence at a time, from a plain list."""
    left, out = sorted(lengths), []
    while left:
        own, room = [], capacity
        while fits := [x for x in left if x <= room]:
            own.append(fits[-1])
            left.remove(fits[-1])
            room -= fits[-1]
        gap = room + own[-1]
        pairs = [a + b for i, a in enumerate(left) for b in left[:i] if a + b <= gap]
        if room and pairs and max(pairs) > own[-1]:
            a, b = next((a, b) for i, a in enumerate(left) for b in left[:i] if a + b == max(pairs))
            left.remove(a)
            left.remove(b)
            left = sorted([*left, own.pop()])
            own += [a, b]
        out.append(sum(own))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_plan_packs_every_piece_and_fills_like_one_at_a_time(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(40, rng.geometric(0.08, 400)).tolist()
    plan = packing.best_two_fit(Counter(lengths), 40)
    packed = Counter()
    for times, used in plan:
        assert sum(length * n for length, n in used) <= 40
        for length, n in used:
            packed[length] += times * n
    assert packed == Counter(lengths)
    assert abs(sum(times for times, _ in plan) - len(plain_best_two_fit(lengths, 40))) <= 1


def test_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(empty, tokenizer_text("word_bpe_49k.json")).count() == 0
    path = str(tmp_path / "none")
    token_shards.write_token_shards(empty, path, tokenizer_text("byte_bpe_50k.json"), 2)
    assert token_shards.read_token_shards(spark, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_punctuation_split_from_words_changes_no_ids(name):
    draw = random.Random(4)
    parts = ["a", "é", "ā", "×", "'s", "it's", "5", "½", ",", "_", "Σς", "́", " ", "É", " ", "\n"]
    encoder = TextEncoder(tokenizer_text(name), max_words=200)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert encoder.encode(text) == encoder._whole([text])[0], text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_in_one_call(name, monkeypatch):
    encoder, calls = TextEncoder(tokenizer_text(name)), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: calls.append(len(texts)) or whole(texts))
    words = [" plain", "\nline", ",", " é漢", "'s", "́x"]
    assert encoder._each(words) == whole(words)
    assert calls == [1]
    words.append(" a<|endoftext|>b")  # made up for the test
    assert encoder._each(words) == whole(words)
