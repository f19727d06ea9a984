"""The similarity join against all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from stockflow.llm import ngram_join


def brute_force(texts, width, percent):
    sets = {}
    for doc, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    near = {a: {b for b in sets if a != b and sets[a] and sets[b]
                and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])} for a in sets}
    out = {}
    for doc in sets:
        reached, todo = {doc}, [doc]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        out[doc] = (len(sets[doc]), min(reached), len(near[doc]))
    return out


def made_up_texts(seed):
    pick = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["The", "the", "of", "Ünd"]
    texts = {1: None, 2: "", 3: " \n ", 4: "one", 5: "ONE", 6: "one two", 7: "one two three", 8: "a " * 300}
    for _ in range(25):
        base = pick.choices(words, k=pick.choice([5, 9, 20, 60, 200]))
        for _ in range(pick.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, len(base) // 60, len(base) // 25])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts[len(texts) + pick.choice([1, 1000])] = pick.choice([" ", "\t"]).join(copy)
    return texts


@pytest.mark.parametrize(("width", "percent", "grams"), [(3, 90, 1_500_000), (5, 80, 1_500_000), (3, 80, 900)])
def test_matches_all_pairs(spark, monkeypatch, width, percent, grams):
    monkeypatch.setattr(ngram_join, "INDEXED_GRAMS", grams)
    texts = made_up_texts(width + percent)
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, size int").repartition(5)
    rows = ngram_join.similar_documents(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == brute_force(texts, width, percent)
    assert len(rows) == len(texts)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert ngram_join.similar_documents(docs).collect() == []


def test_repeated_rows_are_copies(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == [(7, 2, 7, 2), (7, 2, 7, 2), (9, 2, 7, 2)]


def test_links_grow_with_a_group_of_near_copies(spark, monkeypatch):
    # Tasks that each see a few keys must not each link the whole group again.
    made, link = [], ngram_join._candidate_links
    monkeypatch.setattr(ngram_join, "as_stars", lambda links: links)
    monkeypatch.setattr(ngram_join, "_candidate_links", lambda rows, percent: made.append(ngram_join.reliable(link(rows, percent))) or made[-1])
    pick = random.Random(9)
    base = [f"w{k}" for k in range(200)]
    for size in (100, 400):
        texts = [" ".join(f"x{pick.random()}" if k == changed else w for k, w in enumerate(base)) for changed in (pick.randrange(200) for _ in range(size))]
        found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.component_id for r in found.collect()} == {0}
    assert made[0].count() < 3 * 100 and made[1].count() < 3 * 400


def test_shared_keys_are_kept_once_a_document(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (2, 6), (3, 6)], "key long, doc long")
    assert sorted(map(tuple, ngram_join._shared_keys(rows).collect())) == [(2, 5), (2, 6)]
