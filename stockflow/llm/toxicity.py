"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet what makes one toxic is usually a sentence. Each
sentence gets a probability from the words in it, and a document's probability is their
noisy-or: it is clean only if every sentence is. Fitting the document labels through the
noisy-or teaches the word weights which sentences were to blame, so the model can also
point at them. A word counts with its first letters too, so that inflected forms of a stem
share what is learned.

Empty and null texts have no sentence and score 0. Rows with a null label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.words import text_slices, word_hashes, word_spans

SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())
SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)
BUCKETS = 1 << 20
PREFIXES = (4, 5)
#: Text taken at a time; what is held of its words takes many times as much.
SLICE_BYTES = 1 << 20
SPANS = "array<struct<start:int,end:int,score:double>>"


@dataclass
class Model:
    bias: float
    weights: np.ndarray


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words and word beginnings by sentence.

    Returns the bucket of each, where each sentence's words begin, where each text's
    sentences begin, and the byte span of each sentence's words.
    """
    starts, ends, _ = word_spans(data, offsets, SIGNS)
    stops = np.union1d(np.flatnonzero(np.isin(data, SENTENCE_ENDS)), offsets[1:] - 1)
    part = np.searchsorted(stops, starts)
    used, first = np.unique(part, return_index=True)
    last = np.append(first[1:], len(part))[:len(first)] - 1
    forms = [word_hashes(data, starts, stop, fold=True) for stop in (ends, *(np.minimum(ends, starts + n) for n in PREFIXES))]
    pairs = np.unique(np.concatenate([part * BUCKETS + (f % np.uint64(BUCKETS)).astype(np.int64) for f in forms]))
    return (pairs % BUCKETS, np.searchsorted(pairs // BUCKETS, used),
            np.searchsorted(starts[first], offsets), starts[first], ends[last])


def _sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs that begin at ``first`` and end at the next or at the end; empty runs give 0."""
    sums = np.append(0, np.cumsum(values, dtype=np.float64))
    return np.diff(sums[np.append(first, len(values))])


def fit(labelled: DataFrame, text: str = "text", label: str = "label", most_docs: int = 10_000, rounds: int = 120,
        rate: float = 0.3, l1: float = 0.5, least: int = 4, lift: float = 3.0) -> Model:
    """Learn word weights from at most ``most_docs`` labelled documents, chosen by the caller.

    The sentences' word buckets of those documents are gathered on the driver; the bound keeps
    them small whatever the size of the table. Words get a weight if they stand in ``least``
    sentences of toxic documents and ``lift`` times as often there as words do on the whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text, SLICE_BYTES):
                words, begin, of_text, _, _ = sentences(data, offsets)
                cuts = np.append(begin, len(words))[of_text]
                sizes = np.diff(np.append(begin, len(words)))
                yield pa.RecordBatch.from_arrays([
                    rows.column(label).cast(pa.float64()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(words, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.array(sizes, pa.int32()))], names=["y", "words", "sizes"])

    rows = (labelled.where(F.col(label).isNotNull()).select(text, label).limit(most_docs)
            .mapInArrow(run, "y double, words array<int>, sizes array<int>").toArrow().combine_chunks())
    if not rows.num_rows:
        return Model(-30.0, np.zeros(BUCKETS, np.float32))
    y, words, sizes = (rows.column(c).combine_chunks() for c in ("y", "words", "sizes"))
    y, in_text = y.to_numpy(zero_copy_only=False), sizes.value_lengths().to_numpy()
    of_text = np.cumsum(in_text) - in_text
    words, sizes = words.flatten().to_numpy(), sizes.flatten().to_numpy()
    text_of = np.repeat(np.arange(len(y)), in_text)

    in_toxic = np.repeat((y > 0)[text_of], sizes)
    toxic, every = np.bincount(words[in_toxic], minlength=BUCKETS), np.bincount(words, minlength=BUCKETS)
    telling = np.flatnonzero((toxic >= least) & (toxic * len(words) >= lift * every * in_toxic.sum()))
    index = np.full(BUCKETS, -1)
    index[telling] = np.arange(len(telling))
    held = index[words] >= 0
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)[held]
    words = index[words[held]]

    bias, weights = -7.0, np.zeros(len(telling))
    squares, bias_square = np.full(len(telling), 1e-6), 1e-6
    for _ in range(rounds):
        score = bias + np.bincount(sentence_of, weights[words], len(sizes))
        odds = 1 / (1 + np.exp(-score))
        chance = np.maximum(-np.expm1(-_sum(np.logaddexp(0, score), of_text)), 1e-6)
        slope = odds * (1 - y / chance)[text_of]
        by_word = np.bincount(words, slope[sentence_of], len(telling))
        squares += by_word ** 2
        bias_square += slope.sum() ** 2
        step = rate / np.sqrt(squares)
        moved = weights - step * by_word
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * l1, 0)
        bias -= rate / np.sqrt(bias_square) * slope.sum()
    table = np.zeros(BUCKETS, np.float32)
    table[telling] = weights
    return Model(float(bias), table)


def score(docs: DataFrame, model: Model, text: str = "text", score: str = "toxicity", spans: str = "toxic_sentences",
          at_least: float = 0.3) -> DataFrame:
    """Add each document's probability of being toxic and the sentences that reach ``at_least``.

    A sentence is given by the character offsets of its words in the text, end exclusive.
    """
    kept = [c for c in docs.columns if c not in (score, spans)]
    added = docs.sparkSession.createDataFrame([], f"`{score}` double, `{spans}` {SPANS}").schema
    schema = T.StructType([*docs.select(*kept).schema, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text, SLICE_BYTES):
                words, begin, of_text, start, end = sentences(data, offsets)
                logits = model.bias + _sum(model.weights[words], begin)
                toxic = -np.expm1(-_sum(np.logaddexp(0, logits), of_text[:-1]))
                odds = 1 / (1 + np.exp(-logits))
                bad = np.flatnonzero(odds >= at_least)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                base = chars[offsets[np.searchsorted(of_text, bad, "right") - 1]]
                found = pa.StructArray.from_arrays([
                    pa.array(chars[start[bad]] - base, pa.int32()), pa.array(chars[end[bad]] - base, pa.int32()),
                    pa.array(odds[bad])], names=["start", "end", "score"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, of_text), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(toxic), lists], names=[*kept, score, spans])

    return docs.select(*kept).mapInArrow(run, schema)
