"""Benchmark passages planted in texts that are made up for the test."""

from __future__ import annotations

import random

import pytest

from stockflow.llm import decontamination


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(3000)] + ["the", "of"] * 400
    items = {k: pick.choices(words, k=n) for k, n in enumerate([12, 20, 40, 60, 5])}
    filler = lambda n: pick.choices(words, k=n)
    changed = list(items[2])
    for k in range(4, 40, 8):
        changed[k] = "other"
    texts = {
        1: filler(50) + items[0] + filler(9), 2: items[3] + filler(500), 3: filler(30) + changed,
        4: filler(20) + items[1][:9] + ["new"] + items[1][9:], 5: filler(300), 6: filler(40) + items[3][10:16] + filler(40),
        7: items[4] + filler(3), 8: [], 9: [w.upper() for w in items[2]],
    }
    docs = [(k, " ".join(t), "a") for k, t in texts.items()] + [(10, None, "a"), (None, " ".join(items[1]), "a"), (1, " ".join(texts[1]), "a")]
    return (spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
            spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()] + [(99, None), (0, " ".join(items[0]))], "item_id long, text string"))


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_finds_planted_passages_only(tables, monkeypatch, sent):
    monkeypatch.setattr(decontamination, "SENT_SEEDS", sent)
    found = decontamination.contained_items(*tables).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 3), (3, 2), (4, 1), (9, 2)}
    assert len(found) == 5
    whole = next(r for r in found if r.doc_id == 1)
    assert (whole.n_words, whole.n_matched, whole.first_word, whole.last_word) == (12, 12, 50, 61)


def test_clean_documents_keep_their_columns(tables):
    docs, benchmark = tables
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 5, 6, 7, 8, 10]


def test_empty_tables(tables):
    docs, benchmark = tables
    assert decontamination.contained_items(docs.limit(0), benchmark).collect() == []
    assert decontamination.contained_items(docs, benchmark.limit(0)).collect() == []


def test_finds_short_and_changed_items_wherever_they_stand(spark):
    short, long = [f"s{k}" for k in range(8)], [f"l{k}" for k in range(16)]
    changed = ["other" if k in (3, 4, 8, 9, 13, 14) else word for k, word in enumerate(long)]
    docs = [(10 * before + kind, " ".join(["x"] * before + words + ["y"] * 5)) for before in range(6) for kind, words in enumerate((short, changed))]
    items = spark.createDataFrame([(0, " ".join(short)), (1, " ".join(long))], "item_id long, text string")
    found = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(doc, doc % 10) for doc, _ in docs]
