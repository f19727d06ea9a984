"""Toxicity, personal data and the language model on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from stockflow.llm import language_model, personal_data, toxicity
from stockflow.session import checkpoint_dir

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_toxicity_finds_the_offending_sentence(spark):
    pick = random.Random(1)
    words = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(1500):
        parts = [" ".join(pick.choices(words, k=8)) for _ in range(4)]
        if toxic := k % 5 == 0:
            parts[2] += pick.choice([" vilenasty", " vilemean"])
        rows.append((k, ". ".join(parts), int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, None, None), (9001, "", 0)], "doc_id long, text string, label int")
    model = toxicity.fit(docs.where("doc_id % 3 > 0"))
    found = toxicity.score(docs, model).collect()
    held = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 9000]
    assert all((r.toxicity >= 0.3) == bool(r.label) for r in held)
    for row in held:
        for span in row.toxic_sentences:
            assert "vile" in row.text[span.start:span.end] and "." not in row.text[span.start:span.end]
    assert all(r.toxicity == 0 for r in found if r.doc_id >= 9000)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0))).collect() == []


def test_toxicity_is_the_noisy_or_of_sentences(spark):
    # A made-up model: each word weighs what its hash says.
    weights = np.random.default_rng(5).normal(0, 2, toxicity.BUCKETS).astype(np.float32)
    model, pick = toxicity.Model(-3.0, weights), random.Random(5)
    texts = ["".join(pick.choices(["Bad", "word", "wordy", "x", " ", " ", ", ", ". ", "!", "\n", "é"], k=pick.randint(0, 25))) for _ in range(300)]

    def buckets(word):
        forms = {word.encode(), word.encode()[:4], word.encode()[:5]}
        spans = [(np.frombuffer(f, np.uint8), np.array([0]), np.array([len(f)])) for f in forms]
        return {int(toxicity.word_hashes(*s, fold=True)[0] % np.uint64(toxicity.BUCKETS)) for s in spans}

    def plain(text):
        clean = 1.0
        for sentence in re.split("[.!?\n]", text):
            if words := re.findall(r"[^\W_]+", sentence):
                clean *= 1 - 1 / (1 + math.exp(3.0 - float(sum(weights[b] for b in set().union(*map(buckets, words))))))
        return 1 - clean

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 AS toxicity")
    found = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert [found[k] for k in range(300)] == pytest.approx([plain(t) for t in texts], abs=1e-5)


def test_strict_spans_equal_the_plain_patterns():
    pick = random.Random(2)
    parts = ["@", ".", "a", "b-c", "1", "22", "+1", " ", "-", "(", "555", "4111111111111111", "8.8", "x@y.z", "é", "256", ".com"]
    for _ in range(20_000):
        text, wanted = "".join(pick.choices(parts, k=pick.randint(0, 12))), []
        for kind, pattern in PATTERNS.items():
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == "ip" and max(map(int, match[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                        or kind == "card" and not (12 <= len(digits) <= 19 and personal_data.luhn(digits))):
                    continue
                wanted.append((*match.span(), kind))
        assert personal_data.strict_spans(text) == sorted(wanted, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_is_redacted(spark):
    pick = random.Random(3)
    rows = [(k, f"call +1 (724) 555-{pick.randint(1000, 9999)} in {pick.randint(1900, 2030)}, version {k}.{k} of {pick.randint(10**8, 10**9)}x") for k in range(300)]
    rows += [(1000, "write to a@b.example, or call 724 555-3457."), (1001, None), (1002, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in personal_data.find(docs, personal_data.fit(docs), redact=True).collect()}
    assert out[1000].text.startswith("write to [EMAIL], or call ")
    assert out[1001].text is None and out[1002].text == "" and out[1001].personal_data == []
    assert "[PHONE]" in out[5].text and "version 5.5" in out[5].text


def test_loosely_written_personal_data_is_redacted(spark):
    # Numbers and addresses are made up for the test.
    pick = random.Random(4)
    rows = [(k, f"call +1 (724) 555-{pick.randint(1000, 9999)} or mail n{k}@site{k % 9}.example, order {pick.randint(10**9, 10**10)}") for k in range(300)]
    loose = {1000: ("call 724 555-3457.", "call [PHONE]."), 1001: ("mail ann (at) site.example. Thanks", "mail [EMAIL]. Thanks"),
             1002: ("due 2024-03-30, 12 @ 3.50 each", "due 2024-03-30, 12 @ 3.50 each")}
    docs = spark.createDataFrame([*rows, *((k, t) for k, (t, _) in loose.items())], "doc_id long, text string")
    out = {r.doc_id: r.text for r in personal_data.find(docs, personal_data.fit(docs), redact=True).collect()}
    assert {k: out[k] for k in loose} == {k: wanted for k, (_, wanted) in loose.items()}


def test_personal_data_is_learned_from_the_whole_table(spark):
    # Numbers are made up for the test; those to learn from stand at the end of the table.
    rows = [(k, f"nothing to see in text {k}") for k in range(3000)] + [(k, f"call +1 (724) 555-{k}") for k in range(3000, 6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    model = personal_data.fit(docs, most_docs=1000)
    assert [s["kind"] for s in personal_data.find_spans("call 724 555-3457.", model)] == ["phone"]


def test_personal_data_is_learned_from_every_text(spark, monkeypatch):
    # Numbers are made up for the test; few texts of many have any to learn from.
    rows = [(f"nothing to see in text {k}",) for k in range(25_000)]
    rows += [(f"call +1 (724) 555-{k}, due 2024-03-{k % 20 + 10}",) for k in range(1000, 1300)]
    docs, learned = spark.createDataFrame(rows + rows[-300:], "text string"), []
    fit = personal_data.BoostedTrees.fit
    monkeypatch.setattr(personal_data.BoostedTrees, "fit", lambda self, x, y, times: learned.append(times.sum()) or fit(self, x, y, times))
    model = personal_data.fit(docs)
    wanted = sum(len(personal_data.examples(t)) for t, in rows)
    assert 0.62 * wanted < learned[0] < 0.71 * wanted
    assert [s["kind"] for s in personal_data.find_spans("call 724 555-3457.", model)] == ["phone"]
    monkeypatch.setattr(personal_data, "MOST_CELLS", 10)
    personal_data.fit(docs)
    assert learned[1] == learned[0]


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(6)
    tongues = [[f"w{k}{tongue}" for k in range(40)] for tongue in ("aa", "bb")]
    texts = [" ".join(pick.choices(tongues[k % 2], k=30)) for k in range(400)] + [None, "", "Never Seen", texts_repeat := "w1aa w2aa", texts_repeat]
    return texts, spark.createDataFrame([(k % 404, t) for k, t in enumerate(texts)], "doc_id long, text string")


def test_language_model_counts_and_probabilities(spark, monkeypatch, corpus):
    monkeypatch.setattr(language_model, "SENT_WORDS", 20)
    texts, docs = corpus
    train = [t for k, t in enumerate(texts) if k < 300]
    model, counts = language_model.fit(docs.where("doc_id < 300 and text not like 'w1aa w2aa'"), rounds=6, stride=1)
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["END"]
    seen = Counter(w for t in train for w in tokens(t))
    total, kinds = sum(seen.values()), len(seen)
    named = docs.selectExpr("*", "1 AS row", "2 AS none", "3 AS at")
    rows = language_model.score(named, model, counts).collect()
    assert {(r.row, r.none, r["at"]) for r in rows} == {(1, 2, 3)}
    assert (model.tokens, model.vocabulary, len(rows)) == (total, kinds, len(texts))
    wanted = sorted((len(tokens(t)), sum(w in seen for w in tokens(t)), round(sum(
        math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens(t)), 6)) for t in texts)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == wanted
    held = [r for r in rows if 300 <= r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 100 * 30 * 0.15
    model, counts = language_model.fit(docs.limit(0))
    assert all(r.n_known == 0 for r in language_model.score(docs, model, counts).collect())


def test_language_model_learns_from_every_context(spark):
    text = " ".join(f"word{k}" for k in range(40))
    model, _ = language_model.fit(spark.createDataFrame([(text,)], "text string"))
    words, _, first = language_model.tokens_of(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert model.weights[language_model.features(words, first)].any(2).all()


def test_language_model_knows_which_word_follows(spark, monkeypatch):
    # All words end alike, so only pairs of neighbours tell what comes next.
    def text(k):
        return " ".join(f"w{(k := (7 * k + 3) % 300)}xx" for _ in range(20))

    train = spark.createDataFrame([(text(k),) for k in range(300)], "text string")
    docs = spark.createDataFrame([(k, text(k)[6:]) for k in range(0, 300, 9)] + [(-1, None)], "doc_id long, text string")
    model, pairs = language_model.fit(train)
    rows = {r.doc_id: r for r in language_model.score(docs, model, pairs).collect()}
    assert all(r.score > r.base_score + 0.8 * r.n_tokens for k, r in rows.items() if k >= 0)
    monkeypatch.setattr(language_model, "PAIRS_HELD", 500)
    dealt = {r.doc_id: r for r in language_model.score(docs, model, language_model.count_pairs(train, model)).collect()}
    assert [dealt[k].score for k in rows] == pytest.approx([r.score for r in rows.values()], abs=1e-4)


def test_language_model_stores_no_words_of_the_texts_to_score(spark):
    pick = random.Random(7)
    docs = spark.createDataFrame([(k, " ".join(f"w{pick.randrange(5000)}" for _ in range(300))) for k in range(300)], "doc_id long, text string")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    stored = lambda: {p: p.stat().st_size for p in folder.rglob("*") if p.is_file()}
    before = stored()
    model, pairs = language_model.fit(docs)
    assert len(language_model.score(docs, model, pairs).collect()) == 300
    assert sum(size for path, size in stored().items() if path not in before) < 300 * 300
