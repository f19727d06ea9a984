"""Similarity self-join of documents on their sets of word n-grams.

Two documents are linked when the Jaccard similarity of their sets reaches a threshold. Every
link is verified, and none is missed but for the tiny chance that sketches leave (step 2):

1. Each document's set is reduced to its size and a digest; documents with equal sets are
   represented by the one with the smallest id.
2. Blocking without loss. Similar sets differ in few members, so if the hash range is cut
   into more segments than there can be differences, the sets agree on a whole segment. Sets
   that agree on a segment fall into the same block, unless 128-bit sketches show that they
   differ widely: shared passages alone don't join blocks. (Sketches of similar sets differ
   in so many bits with a probability below 1e-10.)
3. Within a block, T-occurrence search: an inverted index lists the sets that hold each
   n-gram, and a set is similar to another only if it occurs in T of the other's lists. Short
   lists are merged and counted; the few longest are only probed, by binary search, for
   what the merge left over (DivideSkip). A block too large for one task is cut by set size,
   so that only neighbouring sizes meet; what is still too large is cut into chunks and
   every pair of chunks is searched on its own.
4. Links become components.

A document with fewer words than the n-gram length has its whole word sequence as its only
n-gram. Documents without words, null texts included, are linked with nothing. Rows without
an id are left out. Rows that repeat an id are each answered for their own text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.stages import reliable
from stockflow.llm.components import as_stars, components
from stockflow.llm.words import as_long, mix, text_slices, window_hashes, word_hashes, word_spans

#: N-grams that one task indexes at a time.
INDEXED_GRAMS = 1_500_000
#: Sets of fewer n-grams are not told apart by sketch, nor are keys with more documents.
SKETCHED_GRAMS, SKETCHED_RUN = 32, 4096
SKETCH_BITS = 128
#: What is known of a set beside its size: its sketch and its two smallest keys.
MARKS = ["left", "right", "low", "next"]
_NO_KEY = np.iinfo(np.int64).max
#: Candidate links that a task gathers before it reduces them to one link a document.
GATHERED_LINKS = 500_000
_LEVEL, _SEGMENT = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def gram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends, fold=True)
    grams = window_hashes(hashes, width)
    out = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(grams[a:b - width + 1]))
        else:
            out.append(window_hashes(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else hashes[:0])
    return out


def digest(grams: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit sums over a set, as signed numbers."""
    return tuple(int(x) for x in np.array([grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)]).view(np.int64))


def sketch(grams: np.ndarray) -> tuple[int, int]:
    """128 bits of which similar sets share most: each tells which value most n-gram hashes have there."""
    both = np.stack([grams, mix(grams ^ _SEGMENT)], 1)
    bits = np.unpackbits(both.view(np.uint8), axis=1).sum(0, dtype=np.int64) * 2 > len(grams)
    return tuple(int(x) for x in np.packbits(bits).view(np.int64))


def most_differing_bits(percent: int) -> int:
    """More sketch bits than this differ in sets of the given similarity only by a deviation of over seven sigma."""
    chance = np.arccos(2 * percent / (100 + percent)) / np.pi
    return int(SKETCH_BITS * chance + 7.2 * np.sqrt(SKETCH_BITS * chance * (1 - chance)) + 1)


def size_levels(most: int) -> list[int]:
    """Bounds of set sizes, each half as large again as the one before."""
    levels = [1]
    while levels[-1] <= most:
        levels.append(max(levels[-1] + 1, levels[-1] * 3 // 2))
    return levels


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which sets with a similarity of ``percent`` or more share at least one.

    A set whose partner may be so small that it lies in the size level below gets the keys of
    that level too. Segments empty in both sets agree as well; they only count where a set has
    so many of them that its other segments may all differ.
    """
    size = len(grams)
    levels = size_levels(size)
    level = len(levels) - 2
    keys, sums = [], np.append(np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64))
    for at in (level, level - 1):
        if at < 0 or at < level and -(-size * percent // 100) >= levels[level]:
            break
        differences = (levels[at + 1] - 1) * (100 - percent) // percent
        count = differences + 1 + differences // 8
        bounds = np.searchsorted((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), np.arange(count + 1))
        value = np.diff(sums[bounds])
        key = mix(value + _SEGMENT * np.arange(1, count + 1, dtype=np.uint64) + _LEVEL * np.arange(at + 1, at + 2, dtype=np.uint64))
        full = np.diff(bounds) > 0
        keys.append(key[full] if full.sum() > size * (100 - percent) // percent else key)
    return np.concatenate(keys)


def lowest_keys(grams: np.ndarray, percent: int) -> tuple[int, int]:
    """The two smallest segment keys of a set, as signed numbers; the largest number stands for none."""
    keys = np.append(segment_keys(grams, percent).view(np.int64), [_NO_KEY, _NO_KEY]) if len(grams) else np.array([_NO_KEY, _NO_KEY])
    return tuple(int(x) for x in np.partition(keys, 1)[:2])


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                sets = gram_sets(data, offsets, width)
                sums = np.array([digest(s) + sketch(s) + lowest_keys(s, percent) for s in sets], np.int64).reshape(-1, 6)
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums.T.copy())],
                                                 names=["doc", "size", "one", "two", *MARKS])

    return docs.mapInArrow(run, "doc long, size long, one long, two long, left long, right long, low long, next long")


def _segments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, doc) of all documents but those whose set a smaller id in the same slice has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                docs, sets = rows.column("doc").to_numpy(), gram_sets(data, offsets, width)
                first: dict[tuple[int, int], int] = {}
                for at in np.argsort(docs, kind="stable").tolist():
                    if len(sets[at]):
                        first.setdefault(digest(sets[at]), at)
                chosen = np.array(sorted(first.values()), np.int64)
                keys = [segment_keys(sets[at], percent) for at in chosen.tolist()]
                owners = np.repeat(docs[chosen], np.array([len(k) for k in keys], np.int64))
                yield pa.RecordBatch.from_arrays([as_long(np.concatenate([np.zeros(0, np.uint64), *keys])), pa.array(owners)], names=["key", "doc"])

    return docs.mapInArrow(run, "key long, doc long")


def _shared_keys(rows: DataFrame) -> DataFrame:
    """The distinct rows whose key has several documents; rows come sorted, so no key is ever held whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, given = None, False
        for batch in batches:
            keys, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if last is not None:
                keys, docs = np.append(last[0], keys), np.append(last[1], docs)
            if not len(keys):
                continue
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))
            keys, docs = keys[fresh], docs[fresh]
            same = np.append(keys[1:] == keys[:-1], False)
            kept = same | np.append(given, same[:-1])
            given, last = bool(len(same) > 1 and same[-2] or len(same) == 1 and given), (keys[-1], docs[-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][kept[:-1]]), pa.array(docs[:-1][kept[:-1]])], names=["key", "doc"])
        if given:
            yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]])], names=["key", "doc"])

    return rows.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(run, "key long, doc long")


def _near(bits: np.ndarray, size: np.ndarray, other_bits: np.ndarray, other_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches and sizes of sets allow the given similarity."""
    far = np.bitwise_count(bits ^ other_bits).sum(1)
    small = np.minimum(size, other_size)
    return (100 * small >= percent * np.maximum(size, other_size)) & ((far <= most_differing_bits(percent)) | (small < SKETCHED_GRAMS))


def _met_before(key: np.ndarray, low: np.ndarray, other_low: np.ndarray) -> np.ndarray:
    """Whether sets also share a smaller key, under which they are linked anyway."""
    return sum((low[:, k] == other_low[:, j]) & (low[:, k] < key) for k in (0, 1) for j in (0, 1)) > 0


def link_run(key: int, docs: np.ndarray, size: np.ndarray, bits: np.ndarray, low: np.ndarray, percent: int) -> np.ndarray:
    """Links that join near documents of one key, but for those that a smaller key joins."""
    group, out = np.arange(len(docs)), []
    for at in range(1, len(docs)):
        near = np.flatnonzero(_near(bits[:at], size[:at], bits[at], size[at], percent))
        if not len(near):
            continue
        joined = group[near]
        met = set(joined[_met_before(key, low[near], low[at:at + 1])].tolist())
        pieces = set(joined.tolist())
        out += [(piece, at) for piece in pieces - met]
        group[at] = least = min(pieces)
        for piece in pieces - {least}:
            group[:at][group[:at] == piece] = least
    return docs[np.array(out, np.int64).reshape(-1, 2)]


def _candidate_links(rows: DataFrame, percent: int) -> DataFrame:
    """Link documents of a key whose sketches are near; the documents of a very frequent key are all linked.

    Similar sets share most of their keys, yet one link is enough. So a pair is linked under its
    smallest common key, as far as two keys a set tell, and a task reduces what it found to stars
    around the smallest documents. That keeps the links in proportion to the documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, lead = None, [], None
        links = [np.zeros((0, 2), np.int64)]

        def close() -> np.ndarray:
            docs, size, *marks = (np.concatenate([h[k] for h in held]) for k in range(6))
            if lead is not None or len(docs) > SKETCHED_RUN:
                return np.stack([np.full(len(docs), docs[0] if lead is None else lead), docs], 1)
            return link_run(key, docs, size, np.stack(marks[:2], 1).view(np.uint64), np.stack(marks[2:], 1), percent)

        def reduced() -> pa.RecordBatch:
            both = as_stars(np.concatenate(links))
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], names=["a", "b"])

        for batch in batches:
            keys, *columns = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
            ends = np.append(cuts[1:], len(keys))
            # Most keys have two documents: these are compared all at once.
            twos = np.flatnonzero(ends - cuts == 2)
            twos = cuts[twos[(twos > 0) & (twos < len(cuts) - 1)]]
            docs, size, bits, low = columns[0], columns[1], np.stack(columns[2:4], 1).view(np.uint64), np.stack(columns[4:], 1)
            linked = twos[_near(bits[twos], size[twos], bits[twos + 1], size[twos + 1], percent) & ~_met_before(keys[twos], low[twos], low[twos + 1])]
            links.append(np.stack([docs[linked], docs[linked + 1]], 1))
            rest = ~np.isin(cuts, twos)
            for start, end in zip(cuts[rest].tolist(), ends[rest].tolist()):
                if held and keys[start] != key:
                    links.append(close())
                    held, lead = [], None
                key = keys[start]
                held.append([c[start:end] for c in columns])
                if sum(len(h[0]) for h in held) > SKETCHED_RUN:
                    links.append(close())
                    lead, held = (held[0][0][0] if lead is None else lead), [[c[:1] for c in held[-1]]]
            if sum(map(len, links)) > GATHERED_LINKS:
                yield reduced()
                links = links[:1]
        if held:
            links.append(close())
        yield reduced()

    return rows.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(run, "a long, b long").distinct()


class GramIndex:
    """Inverted lists over a group of sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.count = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        self.first = np.append(0, np.cumsum(self.sizes))
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        ordered = grams[order]
        begins = np.append(True, ordered[1:] != ordered[:-1])
        self.starts = np.flatnonzero(begins)
        self.lengths = np.diff(np.append(self.starts, len(grams)))
        self.holders = np.repeat(np.arange(self.count), self.sizes)[order]
        ranks = np.cumsum(begins) - 1
        self.lists = np.empty(len(grams), np.int64)
        self.lists[order] = ranks
        self.entries = ranks * self.count + self.holders

    def search(self, at: int, percent: int) -> np.ndarray:
        """Sets before ``at`` whose similarity with it reaches ``percent``."""
        size = int(self.sizes[at])
        needed = -(-size * percent // 100)
        lists = self.lists[self.first[at]:self.first[at + 1]]
        lengths = self.lengths[lists]
        if (lengths > 1).sum() < needed:
            return lists[:0]
        order = np.argsort(lengths, kind="stable")
        skipped = min(needed - 1, int(needed / (np.log2(lengths[order[-1]]) + 1)))
        short, long = lists[order[:size - skipped]], lists[order[size - skipped:]]
        spans = self.lengths[short]
        total = int(spans.sum())
        members = self.holders[np.arange(total) + np.repeat(self.starts[short] - np.cumsum(spans) + spans, spans)]
        if total > self.count:
            counts = np.bincount(members, minlength=self.count)
            found = np.flatnonzero(counts[:at] >= needed - skipped)
            shared = counts[found]
        else:
            found, shared = np.unique(members[members < at], return_counts=True)
            found, shared = found[shared >= needed - skipped], shared[shared >= needed - skipped]
        if len(found) and skipped:
            wanted = long[:, None] * self.count + found
            places = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            shared = shared + (self.entries[places] == wanted).sum(0)
        return found[100 * shared >= percent * (size + self.sizes[found] - shared)]


def _search_groups(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Search each group of (block, band, i, j) and link similar sets; small groups share an index.

    Two sets that are both ``upper`` meet in the next band and are left to it.
    """
    def links(docs: list, copies: list, groups: list, parts: list, uppers: list, sets: list) -> pa.RecordBatch:
        index, parts, uppers = GramIndex(sets), np.array(parts), np.array(uppers)
        weight, degree = np.array(copies), np.zeros(len(sets), np.int64)
        crossing = np.array([g[2] != g[3] for g in groups])
        root, parent = np.arange(len(sets)), list(range(len(sets)))

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for at in range(len(sets)):
            near = index.search(at, percent)
            if crossing[at]:
                near = near[parts[near] != parts[at]]
            if uppers[at]:
                near = near[~uppers[near]]
            if len(near):
                degree[at] += weight[near].sum()
                degree[near] += weight[at]
                tops = {top(x) for x in np.unique(root[near]).tolist()}
                root[at] = least = min(tops)
                for x in (at, *tops):
                    parent[x] = least
        linked = np.flatnonzero(degree)
        return pa.RecordBatch.from_arrays([pa.array([docs[x] for x in linked], pa.int64()),
                                           pa.array([docs[top(x)] for x in linked.tolist()], pa.int64()), pa.array(degree[linked])], names=["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [], [], [])
        grams = 0
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                columns = [rows.column(c).to_pylist() for c in ("doc", "copies", "block", "band", "i", "j", "part", "upper", "one")]
                for one_set, doc, copies, block, band, i, j, part, upper, one in zip(gram_sets(data, offsets, width), *columns):
                    group = (block, band, i, j)
                    if held[2] and held[2][-1] != group and grams >= INDEXED_GRAMS // 4:
                        yield links(*held)
                        held, grams = ([], [], [], [], [], []), 0
                    if digest(one_set)[0] == one:
                        salt = mix(np.array([hash(group) & (1 << 63) - 1], np.uint64))
                        for column, value in zip(held, (doc, copies, group, part, upper, one_set ^ salt)):
                            column.append(value)
                        grams += len(one_set)
        if held[0]:
            yield links(*held)

    return (rows.repartition("block", "band", "i", "j").sortWithinPartitions("block", "band", "i", "j", "part", "doc")
            .mapInArrow(run, "a long, b long, links long"))


def similar_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for every document.

    ``width`` is the n-gram length in words, ``percent`` the least similarity. ``component_id``
    is the smallest id that can be reached over links, ``n_links`` the number of other
    documents that a document is linked with.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")
    texts = docs.where(F.col(doc).isNotNull()).select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    profiles = reliable(_profiles(texts, width, percent))
    same = ["size", "one", "two"]
    leads = profiles.where("size > 0").groupBy(*same).agg(F.min("doc").alias("lead"), F.count("*").alias("copies"))
    members = reliable(profiles.join(leads, same, "left"))

    # Equal sets have equal keys, so those of the document that stands for them are enough.
    sketches = members.where("doc = lead").select("doc", "size", *MARKS).dropDuplicates(["doc"])
    shared = _shared_keys(_segments(texts, width, percent)).join(sketches, "doc")
    near = _candidate_links(shared.select("key", "doc", "size", *MARKS), percent)
    blocks = components(near).withColumnsRenamed({"node": "lead", "component": "block"})

    rows = members.where("doc = lead").dropDuplicates(["lead", *same]).join(blocks, "lead")
    # Similar sets lie in the same size level or in neighbouring ones; a band holds two levels.
    needed = F.ceil(2 * F.sum("size") / INDEXED_GRAMS).cast("int")
    # Only the few large blocks are cut, so these alone are joined back.
    large = rows.groupBy("block").agg(needed.alias("cuts")).where("cuts > 1")
    rows = reliable(rows.join(large, "block", "left").fillna(1, ["cuts"]))
    step = math.log(max(100 / percent, 1.01)) * 1.001
    rows = rows.withColumn("level", F.when(F.col("cuts") > 1, F.floor(F.log("size") / step)).otherwise(0).cast("int"))
    rows = rows.withColumn("band", F.explode(F.when(F.col("cuts") > 1, F.array(F.col("level") - 1, "level")).otherwise(F.array("level"))))
    large = rows.where("cuts > 1").groupBy("block", "band").agg(needed.alias("chunks")).where("chunks > 1")
    rows = rows.join(large, ["block", "band"], "left").fillna(1, ["chunks"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("lead"), F.col("chunks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    rows = rows.select(F.col("lead").alias("doc"), "copies", "block", "band", "one", "part", (F.col("level") > F.col("band")).alias("upper"),
                       F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    found = reliable(_search_groups(rows.join(texts, "doc"), width, percent))

    groups = components(found.select("a", "b")).withColumnRenamed("node", "lead")
    links = found.groupBy(F.col("a").alias("lead")).agg(F.sum("links").alias("links"))
    return (members.join(groups, "lead", "left").join(links, "lead", "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component", "lead", "doc").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))
