"""Repeated windows against a count of all windows, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.llm import repeated_passages


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k + n for k in range(len(w) - window + 1) if times[tuple(w[k:k + window])] > 1 for n in range(window)}
        out.append((" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("window", [3, 35, 70])
def test_matches_count_of_all_windows(spark, window):
    pick = random.Random(window)
    words = [f"w{k}" for k in range(500)] + ["é", "Ab", "ab"]
    shared = [pick.choices(words, k=n) for n in (window - 1, window, window + 1, 3 * window)]
    texts = [None, "", " \n", "one", "x " * 200, " ".join(shared[1]), " ".join(shared[1])]
    for _ in range(60):
        parts = [pick.choices(words, k=pick.randint(0, 60)) if pick.random() < 0.6 else pick.choice(shared) for _ in range(5)]
        texts.append(pick.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("k")).repartition(4)
    rows = repeated_passages.remove_repeated(docs, window=window).orderBy("doc_id").collect()
    assert [(r.text, r.n_words, r.n_removed) for r in rows] == brute_force(texts, window)
    assert all(r.key == "k" for r in rows)




def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "q a b c")], "doc_id long, text string")
    assert repeated_passages.remove_repeated(docs.limit(0)).collect() == []
    rows = repeated_passages.remove_repeated(docs, window=3).collect()
    assert sorted((r.text, r.n_removed) for r in rows) == [("", 4), ("", 4), ("q", 3)]
