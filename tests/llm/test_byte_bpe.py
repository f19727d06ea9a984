"""Encoding against a reference library, and token attribution, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from stockflow.llm import byte_bpe, token_counts

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")


def made_up_texts():
    pick = random.Random(4)
    parts = ["'", "s", "t", "re", "ve", "ll", " ", "  ", "\n", "\t", "1", "é", "中", "!", "-", "a", "́", "😀", "\r\n", "'S", "٣", "word", "　"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(5000)] + [None, "", "ab" * 3000, " " * 500, "x'll'd''s 's\n's"]


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' AS token_ids").repartition(3)
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).orderBy("doc_id").collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.vocabulary(RANKS).ranks, special_tokens={})
    tokens = byte_bpe.vocabulary(RANKS).tokens
    for row, text in zip(rows, texts, strict=True):
        assert row.token_ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
        assert row.token_ends == np.cumsum([len(tokens[t]) for t in row.token_ids]).tolist()


def test_tokens_go_to_the_section_with_most_of_their_bytes():
    ends, spans = np.array([2, 6, 8, 12, 13]), np.array([[0, 3], [3, 8], [10, 12]])
    assert token_counts.attribute(ends, spans).tolist() == [0, 1, 1, 2, -1]
    assert token_counts.attribute(np.array([4]), np.array([[0, 2], [2, 4]])).tolist() == [0]
    assert token_counts.attribute(ends, spans[:0]).tolist() == [-1] * 5


def test_attribution_matches_counting_bytes():
    pick = random.Random(8)
    for _ in range(2000):
        ends = np.cumsum([pick.randint(1, 5) for _ in range(pick.randint(0, 9))])
        cuts = sorted(pick.sample(range(30), 2 * pick.randint(0, 4)))
        spans = np.array(cuts, int).reshape(-1, 2)
        wanted = []
        for start, end in zip([0, *ends], ends):
            shares = [len(set(range(start, end)) & set(range(*span))) for span in spans.tolist()]
            wanted.append(shares.index(max(shares)) if any(shares) else -1)
        assert token_counts.attribute(ends.astype(int), spans).tolist() == wanted


def test_section_counts_add_up(spark):
    docs = spark.createDataFrame([(1, "title", "one two\n\n\nthree"), (2, None, "é"), (3, None, None)], "id long, title string, body string")
    joined = token_counts.join_fields(docs, ["title", "body"])
    rows = byte_bpe.encode(token_counts.section_tokens(joined, RANKS, sections="sections"), RANKS).orderBy("id").collect()
    for row in rows:
        assert sum(s.n_tokens for s in row.section_tokens) == len(row.token_ids)
    assert [s.section for s in rows[0].section_tokens] == [-1, 0, 1]
    lines = token_counts.section_tokens(docs, RANKS, text="body").orderBy("id").collect()
    assert [[tuple(s) for s in r.section_tokens] for r in lines] == [[(0, 3), (1, 1), (2, 1), (3, 1)], [(0, 1)], []]
