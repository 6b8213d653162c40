"""Decontamination, secrets, language, quality, scoring and page texts on small rows.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from custpulse.llm.decontaminate import benchmark_matches, without_benchmark
from custpulse.llm.html import main_text, text_blocks
from custpulse.llm.language import _grams, _slices, identify, train
from custpulse.llm.quality import IsolationForest, judge, text_counts
from custpulse.llm.secrets import secret_findings, without_secrets

DOCS = "doc_id bigint, text string, lang string, source string, words string, start int"


def rows(spark, texts, langs=None):
    return spark.createDataFrame([(k, t, langs[k] if langs else None, f"s{k % 5}", "own", k) for k, t in enumerate(texts)], DOCS)


def prose(seed, words, letters="etaoinshr"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_benchmark_items_are_found_and_clean_documents_stay(spark):
    items = [prose(k, 30 + k) for k in range(5)] + [None, "", "four words are few"]
    bench = spark.createDataFrame([(k, t, 0) for k, t in enumerate(items)], "item_id bigint, text string, start int")
    edited = items[1].split()
    edited[0] = "changed"
    texts = [prose(50, 200), prose(51, 80) + " " + items[0] + " " + prose(52, 60), " ".join(edited).upper() + "!", items[2].replace(" ", ",  "),
             None, "", "four words are few", items[3][:60] + " " + prose(53, 40), items[4] + " " + items[4], items[4] + " " + items[4]]
    docs = rows(spark, texts)
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (8, 4), (9, 4)}
    kept = without_benchmark(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6, 7]
    assert without_benchmark(docs, bench.limit(0)).count() == len(texts)
    assert benchmark_matches(docs.limit(0), bench).count() == 0


def best_windows(texts, items, least=0.8):
    """Each pair's greatest similarity over all windows."""
    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]

    found = {}
    for k, text in enumerate(texts):
        for j, item in enumerate(items):
            own, other = shingles(text), shingles(item)
            n = min(len(own), len(other))
            shared = max(sum((Counter(own[s:s + n]) & Counter(other)).values()) for s in range(len(own) - n + 1))
            if shared / (n + len(other) - shared) >= least:
                found[k, j] = shared / (n + len(other) - shared)
    return found


def test_all_near_copies_at_the_least_similarity_are_found(spark):
    items = [prose(k, 104) for k in range(4)] + ["one two three one two three four " * 6]
    texts = []
    for k in range(160):
        words, n = items[k % 4].split(), 1 + k // 4 % 8
        at = random.Random(k).randrange(len(words) - n)
        words[at:at + n] = prose(1000 + k, n).split()
        texts.append(" ".join([prose(2000 + k, k % 30), *words, prose(3000 + k, k % 17)]))
    texts += [prose(8, 40) + " " + items[4][9:] + prose(9, 3), " ".join(items[1].split()[50:] + items[1].split()[:50]) + " " + prose(7, 20)]
    truth = best_windows(texts, items)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(rows(spark, texts), bench).collect()}
    assert len(truth) > 100 and found.keys() == truth.keys()
    assert all(abs(found[k] - truth[k]) < 1e-9 for k in truth)


def test_documents_that_are_cut_off_benchmark_items(spark):
    item = prose(5, 104)
    texts = [" ".join(item.split()[:n]) for n in (104, 89, 84, 83, 30)]
    bench = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    found = {r.doc_id: (r.first_word, r.n_words, round(r.similarity, 9)) for r in benchmark_matches(rows(spark, texts), bench).collect()}
    assert found == {0: (0, 104, 1.0), 1: (0, 89, 0.85), 2: (0, 84, 0.8)}


def test_secrets_and_their_owners(spark):
    own, copied, free = "a8Fk29xQz7Lm41Vb", "EXAMPLEexample1234", "Zk81mQp02LsvR7tYw3Xe9"
    texts = [f"é token = \"{own}\" and more", None, "", f"see {free} here", "token=short api_key: secret:", "AKIAABCDEFGHIJKLMN x AKIASHORT",
             f"🎉 PassWord:{copied}", f"password = {copied}", f"secret= {copied}", f"apikey={copied}", f"token='{copied}'",
             "token = \"0123456789abcdef0123456789abcdef\" 0123456789abcdef"]
    docs = rows(spark, texts)

    def digest(value):
        return hashlib.sha256(value.encode()).hexdigest()

    stored_rows, findings = secret_findings(docs, "doc_id", "source")
    ids = {r.row: r.doc_id for r in stored_rows.collect()}
    assert sorted(ids.values()) == list(range(len(texts)))
    found = {(ids[r.row], r.kind, r.digest): (r.start, r.end, r.verdict) for r in findings.collect()}
    assert found[0, "assign", digest(own)] == (2, 2 + len(f'token = "{own}'), "live")
    assert found[3, "value", digest(free)] == (4, 4 + len(free), "live")
    assert found[5, "access", digest("AKIAABCDEFGHIJKLMN")][:2] == (0, 18)
    assert {found[k, "assign", digest(copied)][2] for k in range(6, 11)} == {"example"}
    assert Counter(k for k, _, _ in found)[11] == 3 and len(found) == 11
    clean = {r.doc_id: r.text for r in without_secrets(docs, "doc_id", "source").collect()}
    assert clean[0] == 'é [SECRET]" and more' and clean[3] == "see [SECRET] here" and clean[6] == "🎉 [SECRET]"
    assert clean[1] is None and clean[2] == "" and clean[4] == texts[4]
    assert secret_findings(docs.limit(0), "doc_id", "source")[1].count() == 0


def test_language_of_held_out_texts(spark):
    texts = [prose(k, 60, "etaoinshr") for k in range(40)] + [prose(k, 60, "éàuxqileas") for k in range(40)]
    langs = ["en"] * 40 + ["fr"] * 40
    texts += [None, "", "123 !!", "Zażółć 漢字 𐐷", prose(1, 30_000)]
    langs += [None, "en", "fr", None, "en"]
    found = {r.doc_id: r for r in identify(rows(spark, texts, langs), "doc_id % 4 != 0").collect()}
    assert all(found[k].lang_pred == langs[k] and 0.9 < found[k].score <= 1 and not found[k].rejected for k in [*range(80), 84])
    assert [(found[k].lang_pred, found[k].score, found[k].rejected) for k in (80, 81, 82)] == [("und", 0.0, True)] * 3
    assert found[83].lang_pred in ("en", "fr")
    assert {r.lang_pred for r in identify(rows(spark, ["some text", None])).collect()} == {"und"}
    assert identify(rows(spark, texts, langs).limit(0)).count() == 0


def test_texts_are_read_in_parts_that_need_little_memory():
    texts = ["Some words made up for the test. " * 30] * 3000
    _grams(["a"])
    tracemalloc.start()
    read = sum(_grams(texts[own])[1].sum() for own in _slices(texts))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert read == _grams(texts[:1])[1].sum() * len(texts)
    assert most < 80e6


def test_a_small_language_keeps_its_model_beside_a_large_one(spark):
    rng = np.random.default_rng(3)
    # Made-up texts: 1.2 million different 4-grams of one language, each seen twice.
    large = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 60_000))) for _ in range(20)]
    small = [prose(1, 60, "éàuxqileas"), prose(2, 60, "etaoinshr")]
    docs = rows(spark, [*large, *large, *small, prose(3, 60, "éàuxqileas")], [*["zh"] * 40, "fr", "en", "fr"])
    models = train(docs.where("doc_id < 42"))
    assert {k: len(m.levels[0][0]) for k, m in models.items()} == {
        lang: len(np.unique(_grams(texts)[0])) for lang, texts in (("zh", large), ("fr", small[:1]), ("en", small[1:]))}
    assert identify(docs, "doc_id < 42").where("doc_id = 42").first().lang_pred == "fr"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    hit = {k + j for k, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(x in lines[:k] for k, x in enumerate(lines)), len(hit)


def test_quality_counts_and_verdict(spark):
    odd = [None, "", "a b c a b c", "x\nx\n \n\ny\nx", "#*$%&|<> é", "one two", "a a a a a"]
    assert [text_counts(t) for t in odd] == [plain_counts(t) for t in odd]
    good = [prose(k, 100 + k) for k in range(120)]
    junk = [" ".join(w + "###" for w in prose(k, 150).split()) for k in range(500, 530)]
    docs = rows(spark, [*good, *junk, *odd])
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(150) if k % 2] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in judge(docs, labels).collect()}
    assert sum(found[k].kept for k in range(120)) >= 117
    assert not any(found[k].kept for k in range(120, 157))
    assert all(found[150 + k].base_failed for k in range(len(odd)))
    assert judge(docs, labels.limit(0)).where("kept").count() == 150
    assert judge(docs.limit(0), labels).count() == 0


def test_isolated_rows_have_short_paths():
    rng = np.random.default_rng(0)
    forest = IsolationForest(rng.normal(size=(2000, 3)))
    assert forest.score(rng.normal(size=(200, 3))).max() < forest.score(np.full((1, 3), 9.0))[0]


def test_blocks_of_odd_markup():
    page = "<body><P>a &amp; b<br>c<p>d <b>e</b>\n f<script>x</p>'</script><div class='ad x'>g<!-- h --></div>i < j<unclosed"
    assert text_blocks(page) == [(("body", "p"), "a & b c"), (("body", "p"), "d e f"), (("body", "div", "ad", "x"), "g"), (("body",), "i < j<unclosed")]
    assert text_blocks(None) == text_blocks("") == text_blocks("<!-- open") == []


def test_main_text_of_held_out_layouts(spark):
    def page(k, box="article", after=""):
        body = [prose(100 * k + j, 20 + j) + "." for j in range(1 + k % 6)]
        return (f"<html><head><title>t</title></head><body><nav><a>home</a></nav><div class=ad>{prose(k, 9)}</div><{box}>"
                + "".join(f"<p>{b}</p>" for b in body) + after + f"</{box.split()[0]}><footer>{prose(k + 7, 5)}</footer></body></html>", "\n\n".join(body))

    learnt = [page(k) for k in range(150)]
    other = [page(k, 'div class="content"') for k in range(150, 170)]
    noted = [page(k, after=f'<div class="comments"><p>{prose(k, 15)}</p></div>') for k in range(170, 190)]
    every = [*learnt, *other, *noted, (None, ""), ("", ""), ("<nav>x</nav>", "")]
    pages = spark.createDataFrame([(k, h, "old") for k, (h, _) in enumerate(every)], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    right = [got[k] == text for k, (_, text) in enumerate(every)]
    assert all(right[:150]) and sum(right[150:190]) >= 34 and right[190:] == [True] * 3
    assert main_text(pages.limit(0)).count() == 0
