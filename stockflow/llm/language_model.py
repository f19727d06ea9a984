"""A hashed maximum-entropy language model, trained and applied on Spark.

The probability of the next word is that of its class given the words before it, times that
of the word within its class given the word before it.

Classes come from a softmax over weights of hashed features: the last word, the one before it,
both together, and the last with the third to last (a skip). It starts from how often each class
follows the last word. The most frequent words have classes of their own, others share one by
their last two letters, so that any word, seen or not, has a class without a look-up.

Within a class every pair of neighbouring words seen in training has a weight, which raises the
smoothed frequency of the second word. Weights follow from counts: with a prior of ``m`` words
after the first word, n pairs multiply a word expected e times among those m by 1 + n / e. All
unseen words of a class share one half count. Probabilities sum to one over the known words and
one unseen event per class. As first word of a pair, the most frequent words stand for
themselves and others for their last two letters; as second word, every word for itself.

Counts of words and pairs cover the whole training text and grow with it. Pairs are never held
whole anywhere: they are dealt to partitions, and so are the pairs of the texts to score. Frequent
words, a bounded number, are sent to every task. Feature weights are fitted by gradient steps in every
partition and averaged after each round; unless ``stride`` says otherwise, steps use every token.

Null texts count as empty: an end of text and nothing before it. Repeated rows are scored alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.words import SLICE_BYTES, as_long, mix, text_slices, word_hashes, word_spans

CLASSES, OWN_CLASSES, ENDING_CLASSES = 32, 15, 13
FEATURE_BUCKETS, FEATURES = 1 << 14, 4
ENDINGS = 4093
# A text's begin, endings and frequent words are numbered with 16 bits as first words of pairs.
CONTEXT_BITS = np.uint64(16)
SENT_WORDS = (1 << 16) - 1 - ENDINGS
PAIRS_HELD = 1 << 21
BATCH = 4096
END, START = np.uint64(1), np.uint64(2)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)

# The small letter of each capital A-Z; other bytes stay as they are.
_SMALL = np.arange(256)
_SMALL[65:91] += 32


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, codes of the last two letters, and where texts begin."""
    begins, ends, first = word_spans(data, offsets)
    words = word_hashes(data, begins, ends, fold=True)
    endings = _SMALL[data[ends - 1]] << 8 | _SMALL[data[np.maximum(ends - 2, begins)]]
    return np.insert(words, first[1:], END), np.insert(endings, first[1:], 0), first + np.arange(len(first))


def features(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The feature buckets of each token's history."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    one, two, three = (np.where(place >= k, np.roll(words, k), START) for k in (1, 2, 3))
    a, b, c, d = _FACTORS
    mixed = np.stack([mix(one * a), mix(two * b), mix(one * c + two * b), mix(one * d + three * a)], 1)
    return (mixed & np.uint64(FEATURE_BUCKETS - 1)).astype(np.int64)


@dataclass
class Model:
    """Everything a task needs: bounded in size whatever the corpus."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    endings: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    tokens: int = 0
    vocabulary: int = 0
    followers: np.ndarray | None = None

    def classes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return np.where(self.own[at] == words, at, self.endings[endings])

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands among the frequent ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def contexts(self, at: np.ndarray, frequent: np.ndarray, endings: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What each token's last word stands for as first word of a pair; 0 where a text begins."""
        last = np.roll(np.where(frequent, at + 1 + ENDINGS, 1 + endings % ENDINGS), 1)
        last[first[:-1]] = 0
        return last

    @cached_property
    def prior(self) -> np.ndarray:
        """How many words the frequencies count for after each context; fitted to held-out text."""
        return 10 * self.followers.sum(1, dtype=np.float64) ** 0.7 + 20

    @cached_property
    def log_followers(self) -> np.ndarray:
        """Natural log frequencies of the classes after each context."""
        smooth = self.followers + (5 * self.totals / self.totals.sum()).astype(np.float32)
        return np.log(smooth / smooth.sum(1, keepdims=True))

    def log_classes(self, found: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Natural log probabilities of all classes for rows of feature buckets and their contexts."""
        scores = self.log_followers.take(contexts, 0)
        for k in range(FEATURES):
            scores += self.weights.take(found[:, k], 0)
        np.clip(scores, -80, 80, out=scores)  # keeps the sum below within single precision
        scores -= np.log(np.einsum("ij->i", np.exp(scores)))[:, None]
        return scores


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word hash occurs in the column ``text``, ends of text included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                words, endings, _ = tokens_of(data, offsets)
                values, at, times = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([as_long(values), pa.array(endings[at], pa.int32()), pa.array(times)], names=["word", "ending", "n"])

    return (texts.mapInArrow(run, "word long, ending int, n long").groupBy("word")
            .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the most frequent words and their counts, sorted by word."""
    level = F.floor(8 * F.log2("n"))
    least, total = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    else:
        least = 0
    rows = counts.where(level >= least).select("word", "n").limit(most).toArrow() if total else None
    if rows is None or not rows.num_rows:
        return np.array([END]), np.array([0])
    words, times = rows.column("word").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(words)
    return words[order], times[order]


def fit(texts: DataFrame, rounds: int = 1, stride: int = 1, rate: float = 0.15) -> tuple[Model, DataFrame]:
    """Learn from the column ``text``; returns the model and the counts of all pairs, for ``score``."""
    texts = texts.select("text")
    counts = count_words(texts).persist()
    total = counts.agg(F.sum("n"), F.count("*")).first()
    words, times = _frequent(counts, SENT_WORDS)

    own = np.sort(words[np.argsort(-times, kind="stable")[:OWN_CLASSES]])
    endings = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(CLASSES - OWN_CLASSES - ENDING_CLASSES)).astype(np.int64) + OWN_CLASSES + ENDING_CLASSES
    common = counts.groupBy("ending").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ENDING_CLASSES).collect()
    for k, row in enumerate(common):
        endings[row["ending"]] = OWN_CLASSES + k
    model = Model(words, times, own, endings, np.zeros((FEATURE_BUCKETS, CLASSES), np.float32), np.zeros(CLASSES), int(total[0] or 0), int(total[1]))

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES)
        for batch in batches:
            kind = model.classes(batch.column("word").to_numpy().view(np.uint64), batch.column("ending").to_numpy())
            sums += np.bincount(kind, batch.column("n").to_numpy() + 0.5, CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(sums)], names=["kind", "total"])

    model.totals[OWN_CLASSES:] = 0.5
    for row in counts.mapInArrow(by_class, "kind int, total double").groupBy("kind").agg(F.sum("total").alias("total")).collect():
        model.totals[row["kind"]] += row["total"]
    counts.unpersist()
    model.totals[model.totals == 0] = 0.5
    model.followers = _followers(texts, model)
    for number in range(rounds):
        model.weights = _round(texts, model, stride, rate / (1 + number), number)
    return model, count_pairs(texts, model)


def _sums(texts: DataFrame, learn: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the arrays that ``learn`` makes of the texts of each partition."""
    parts = 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = learn((data, offsets) for batch in batches for _, data, offsets in text_slices(batch, "text"))
        for part, rows in enumerate(np.array_split(found.astype(np.float32), parts)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([rows.tobytes()], pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, blob in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0.0) + np.frombuffer(blob.as_buffer(), np.float32).astype(np.float64)
        for part, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([values.astype(np.float32).tobytes()], pa.binary())], names=["part", "sums"])

    kind = "part int, sums binary"
    rows = texts.mapInArrow(run, kind).repartition(parts, "part").mapInArrow(add, kind).collect()
    return np.frombuffer(b"".join(r["sums"] for r in sorted(rows)), np.float32).reshape(shape) if rows else np.zeros(shape, np.float32)


def _followers(texts: DataFrame, model: Model) -> np.ndarray:
    """How often each class follows each context."""
    shape = len(model.words) + 1 + ENDINGS, CLASSES

    def count(slices: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        sums = np.zeros(shape[0] * CLASSES, np.int32)
        for data, offsets in slices:
            words, endings, first = tokens_of(data, offsets)
            cells, times = np.unique(model.contexts(*model.places(words), endings, first) * CLASSES + model.classes(words, endings), return_counts=True)
            sums[cells] += times.astype(np.int32)
        return sums.reshape(shape)

    return _sums(texts, count, shape)


def _round(texts: DataFrame, model: Model, stride: int, rate: float, number: int) -> np.ndarray:
    """One round: gradient steps from the same weights in every partition, then their mean by tokens seen."""
    def steps(slices: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        local = replace(model, weights=model.weights.copy())
        squares, seen = np.full(FEATURE_BUCKETS, 1e-2, np.float32), 0
        # Used again for every batch, since new memory of this size costs more than the sums.
        sums, space = np.zeros_like(local.weights), np.empty((BATCH, CLASSES // 2), np.int64)
        for data, offsets in slices:
            words, endings, first = tokens_of(data, offsets)
            chosen = np.arange((seen + number) % stride, len(words), stride)
            chosen = chosen[np.argsort(mix(words[chosen] + chosen.astype(np.uint64)))]
            found, kinds = features(words, first).take(chosen, 0), local.classes(words, endings)[chosen]
            contexts = local.contexts(*local.places(words), endings, first)[chosen]
            for at in range(0, len(chosen), BATCH):
                used, kind = found[at:at + BATCH], kinds[at:at + BATCH]
                slope = -np.exp(local.log_classes(used, contexts[at:at + BATCH]))
                slope[np.arange(len(kind)), kind] += 1
                sums[:] = 0
                for k in range(FEATURES):  # two classes are added at a time, as the parts of a complex number
                    cells = np.add(used[:, k, None] * (CLASSES // 2), np.arange(CLASSES // 2), out=space[:len(used)])
                    np.add.at(sums.reshape(-1).view(np.complex64), cells.reshape(-1), slope.reshape(-1).view(np.complex64))
                squares += np.einsum("ij,ij->i", sums, sums) / CLASSES
                sums *= (rate / np.sqrt(squares))[:, None]
                local.weights += sums
            seen += len(words)
        return local.weights * (seen / max(model.tokens, 1))

    return _sums(texts, steps, model.weights.shape)


def _parts(model: Model) -> int:
    """Into how many parts pairs are dealt, so that each can be held by a task."""
    return 1 << min(16, max(0, math.ceil(math.log2(max(model.tokens, 1) / PAIRS_HELD))))


def _pairs(model: Model, words: np.ndarray, contexts: np.ndarray, parts: int) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Deal the pairs that end in each token: part, whether their last words are rare, keys, and the tokens' places in order.

    All pairs that end in the same rare word go to one part, which so learns how often the word occurs.
    """
    at, frequent = model.places(words)
    for rare in (False, True):
        chosen = np.flatnonzero(frequent != rare)
        last = contexts[chosen].astype(np.uint64)
        if rare:
            keys = words[chosen] >> CONTEXT_BITS << CONTEXT_BITS | last
            part = words[chosen]
        else:
            keys = (at[chosen].astype(np.uint64) << CONTEXT_BITS | last).astype(np.uint32)
            part = mix(keys)
        part = (part & np.uint64(parts - 1)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        keys, chosen = keys[order], chosen[order]
        begins = np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
        for k in np.flatnonzero(np.diff(begins)):
            yield int(k), rare, keys[begins[k]:begins[k + 1]], chosen[begins[k]:begins[k + 1]]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _unpack(blob: pa.Scalar, count: int) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), f"u{len(blob.as_buffer()) // count}").astype(np.int64)


def _pack_owners(owners: np.ndarray) -> bytes:
    """Numbers of texts in order, as the steps between them."""
    return _pack(np.diff(owners, prepend=0))


def _unpack_owners(blob: pa.Scalar, count: int) -> np.ndarray:
    return np.cumsum(_unpack(blob, count))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def count_pairs(texts: DataFrame, model: Model) -> DataFrame:
    """(part, rare, keys, times): how often pairs of neighbours occur in ``text``, packed, and still to be summed by part."""
    parts = _parts(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text", 4 * SLICE_BYTES):
                words, endings, first = tokens_of(data, offsets)
                rows = []
                for part, rare, keys, _ in _pairs(model, words, model.contexts(*model.places(words), endings, first), parts):
                    keys, times = np.unique(keys, return_counts=True)
                    rows.append((part, rare, keys.tobytes(), _pack(times)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                                                     names=["part", "rare", "keys", "times"])

    return texts.mapInArrow(run, "part int, rare boolean, keys binary, times binary")


class PairWeights:
    """The weights of one part's pairs and, if their last words are rare, how often those occur."""

    def __init__(self, model: Model, rare: bool, counted: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.concatenate([k for k, _ in counted] or [np.zeros(0, np.uint64)])
        times = np.concatenate([n for _, n in counted] or [np.zeros(0, np.int64)])
        order = np.argsort(keys)
        begin = _changes(keys[order])
        self.keys, n = keys[order][begin].astype(np.uint64), np.add.reduceat(times[order], begin) if len(begin) else times
        words = self.keys >> CONTEXT_BITS
        begin = _changes(words)
        self.words = words[begin]
        self.counts = model.counts[self.words.astype(np.int64)] if not rare else np.add.reduceat(n, begin) if len(begin) else n
        contexts = (self.keys & np.uint64((1 << 16) - 1)).astype(np.int64)
        expected = model.prior[contexts] / model.totals.sum() * (np.repeat(self.counts, np.diff(np.append(begin, len(words)))) + 0.5)
        self.weights = np.log10(1 + n / expected)

    @staticmethod
    def _find(values: np.ndarray, among: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The value of each wanted key, 0 for those not there."""
        if not len(among):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
        return np.where(among[at] == wanted, values[at], 0)

    def of_pairs(self, keys: np.ndarray) -> np.ndarray:
        return self._find(self.weights, self.keys, keys)

    def of_words(self, keys: np.ndarray) -> np.ndarray:
        return self._find(self.counts, self.words, keys >> CONTEXT_BITS)


def score(docs: DataFrame, model: Model, pairs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score to ``docs``, without ``text``.

    ``score`` is the log10 probability of the text under the model, ``base_score`` that of its
    words by smoothed frequency alone. Columns of ``docs`` with these names are replaced.

    If an executor is lost, its part of ``docs`` is computed again and must give its rows in the
    same order, as stored tables do. Checkpoint ``docs`` first if it comes from a shuffle.
    """
    new = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c != text and c not in new]
    # The names stand in the struct by number, so that any may be used in ``docs``.
    row = docs.select(F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(f"kept_{k}") for k, c in enumerate(kept))).alias("row"), F.col(text).alias("text"),
                      F.monotonically_increasing_id().alias("at"))
    # Texts and pairs share their way through both shuffles, so that no pair is stored more than once.
    # Slices of texts are told apart by ``at``, texts of a slice by ``number``, which is -1 for pairs.
    ddl = T.StructType.fromDDL
    scored = T.StructType([T.StructField("row", row.schema["row"].dataType), *ddl("n_tokens long, known long, frequency double, context double")])
    asked = ddl("part int, at long, number int, rare boolean, keys binary, numbers binary").add("scored", scored)
    answers = ddl("at long, number int, owners binary, known binary, frequency binary, weight binary").add("scored", scored)
    parts = _parts(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_totals = np.log10(model.totals)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words, endings, first = tokens_of(data, offsets)
                found, kinds = features(words, first), model.classes(words, endings)
                at, frequent = model.places(words)
                last = model.contexts(at, frequent, endings, first)
                context = np.empty(len(words))
                for k in range(0, len(words), BATCH):
                    kind = kinds[k:k + BATCH]
                    context[k:k + BATCH] = model.log_classes(found[k:k + BATCH], last[k:k + BATCH])[np.arange(len(kind)), kind]
                context = context / math.log(10) - log_totals[kinds]
                context -= np.log10(1 + model.followers[last, kinds] / (model.prior[last] * (model.totals / model.totals.sum())[kinds]))
                times = np.where(frequent, model.counts[at], 0)
                texts = np.repeat(np.arange(len(rows)), np.diff(first))
                total = lambda values: np.bincount(texts, values, len(rows))
                sums = pa.StructArray.from_arrays([
                    rows.column("row"), pa.array(np.diff(first)), pa.array(total(times > 0).astype(np.int64)),
                    pa.array(total(np.where(frequent, np.log10(times + 0.5), 0))), pa.array(total(context))], names=scored.names)
                ids = rows.column("at").to_numpy()
                dealt = (mix(ids) & np.uint64(parts - 1)).astype(np.int32)
                none = pa.nulls(len(rows), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(dealt), pa.array(np.full(len(rows), ids[0])), pa.array(np.arange(len(rows), dtype=np.int32)),
                                                  pa.nulls(len(rows), pa.bool_()), none, none, sums], names=asked.names)
                pairs = [(part, ids[0], -1, rare, keys.tobytes(), _pack_owners(texts[places])) for part, rare, keys, places in _pairs(model, words, last, parts)]
                kinds = pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*pairs), kinds)), pa.nulls(len(pairs), sums.type)], names=asked.names)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
        weights: dict[bool, PairWeights] = {}
        for batch in batches:
            is_text = batch.column("number").to_numpy() >= 0
            texts, batch = batch.filter(pa.array(is_text)), batch.filter(pa.array(~is_text))
            none = pa.nulls(len(texts), pa.binary())
            yield pa.RecordBatch.from_arrays([texts.column("at"), texts.column("number"), none, none, none, none, texts.column("scored")], names=answers.names)
            found = []
            for at, rare, blob, numbers in zip(batch.column("at").to_pylist(), batch.column("rare").to_pylist(), batch.column("keys"), batch.column("numbers")):
                keys = np.frombuffer(blob.as_buffer(), np.uint64 if rare else np.uint32)
                if at < 0:  # counted pairs come before those asked for
                    counted[rare].append((keys.copy(), _unpack(numbers, len(keys))))
                    continue
                if not weights:
                    weights = {k: PairWeights(model, k, counted.pop(k)) for k in (False, True)}
                owners, keys = _unpack_owners(numbers, len(keys)), keys.astype(np.uint64)
                begin, known, frequency = _changes(owners), None, None
                if rare:
                    n = weights[rare].of_words(keys)
                    known = _pack(np.add.reduceat(n > 0, begin, dtype=np.int64))
                    frequency = np.add.reduceat(np.log10(n + 0.5), begin).tobytes()
                weight = np.add.reduceat(weights[rare].of_pairs(keys), begin).astype(np.float32)
                found.append((at, -1, _pack_owners(owners[begin]), known, frequency, weight.tobytes()))
            if found:
                kinds = pa.int64(), pa.int32(), *[pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*found), kinds)), pa.nulls(len(found), texts.column("scored").type)],
                                                 names=answers.names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            slices, numbers = batch.column("at").to_pylist(), batch.column("number").to_numpy()
            for k in np.flatnonzero(numbers < 0).tolist():  # a slice's pairs come before its texts
                owners, known, frequency, weight = (batch.column(c)[k] for c in ("owners", "known", "frequency", "weight"))
                weight = np.frombuffer(weight.as_buffer(), np.float32)
                owners = _unpack_owners(owners, len(weight))
                have = sums.get(slices[k], np.zeros((3, 0)))
                if have.shape[1] <= owners[-1]:
                    have = np.pad(have, ((0, 0), (0, owners[-1] + 1 - have.shape[1])))
                if known.is_valid:
                    have[0, owners] += _unpack(known, len(weight))
                    have[1, owners] += np.frombuffer(frequency.as_buffer(), np.float64)
                have[2, owners] += weight
                sums[slices[k]] = have
            is_text = numbers >= 0
            more = np.array([sums[slices[k]][:, numbers[k]] for k in np.flatnonzero(is_text)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("scored").filter(pa.array(is_text)), pa.array(more[:, 0].astype(np.int64)),
                                              pa.array(more[:, 1]), pa.array(more[:, 2])], names=["scored", "more", "rest", "weight"])
            sums = {at: have for at, have in sums.items() if at in slices[-1:]}

    counted = pairs.select("part", F.lit(-1).cast("long").alias("at"), F.lit(-1).alias("number"), "rare", "keys", F.col("times").alias("numbers"),
                           F.lit(None).cast(scored).alias("scored"))
    found = (counted.union(row.mapInArrow(run, asked)).repartitionById(parts, F.col("part")).sortWithinPartitions("at").mapInArrow(weigh, answers)
             .repartition("at").sortWithinPartitions("at", "number")
             .mapInArrow(add, T.StructType([T.StructField("scored", scored), *ddl("more long, rest double, weight double")]))
             .select("scored.*", "more", "rest", "weight"))
    frequency = F.col("frequency") + F.col("rest")
    each = math.log10(model.tokens + 0.5 * (model.vocabulary + 1))
    return found.select(
        *(F.col("row").getField(f"kept_{k}").alias(c) for k, c in enumerate(kept)), "n_tokens", (F.col("known") + F.col("more")).alias("n_known"),
        (frequency - F.col("n_tokens") * each).alias("base_score"), (frequency + F.col("context") + F.col("weight")).alias("score"))
