"""Removal of passages that repeat within or across documents.

Every word covered by a window of ``window`` consecutive words whose word sequence also starts
elsewhere is removed, in all places. Windows are judged on the input as it is.

Repeated windows are found level by level. The first level looks at short windows only; what is
repeated there is extended to twice the length, until the full length is reached. A long window
that repeats has the same short windows in the same places, so each one is represented by the
short window with the smallest hash in it, and neighbours mostly share theirs. That keeps a
level to a small part of the words, and loses nothing.

Hashes of a level are dealt to buckets and compared there. A hash met twice in one slice of
the input is known to repeat at once: one note of it goes to the bucket instead of all its
places, so passages that a large part of the documents share don't pile up in one task.

Null texts count as empty. Repeated rows are copies of each other, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.words import as_long, text_slices, window_hashes, word_hashes, word_spans

SHORTEST = 16
BUCKET_BYTES = 16 << 20
_PLACE = np.uint64(32)


def level_lengths(window: int) -> list[int]:
    """Window lengths from the shortest level up, each about half of the next."""
    lengths = [window]
    while (half := -(-lengths[0] // 2)) >= SHORTEST:
        lengths.insert(0, half)
    return lengths


def markers(hashes: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each long window, where its marker begins; and the hashes of all short windows."""
    short = window_hashes(hashes, length)
    best = short >> _PLACE << _PLACE | np.arange(len(short), dtype=np.uint64)
    width, done = window - length + 1, 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return (best & np.uint64((1 << 32) - 1)).astype(np.int64), short


def _lists(owner: np.ndarray, places: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Places gathered by owner; owners that stand together count as one."""
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner[:0]
    return pa.array(owner[first]), pa.ListArray.from_arrays(
        pa.array(np.append(first, len(owner)), pa.int32()), pa.array(places, pa.int32()))


def _runs(owner: np.ndarray, places: np.ndarray) -> list[pa.Array]:
    """Owner, first place and length of each run of consecutive places."""
    breaks = np.append(True, (owner[1:] != owner[:-1]) | (places[1:] != places[:-1] + 1))[:len(owner)]
    first = np.flatnonzero(breaks)
    return [pa.array(owner[first], pa.int64()), pa.array(places[first], pa.int32()), pa.array(np.diff(np.append(first, len(owner))), pa.int32())]


def _places(found: pa.Array, first: np.ndarray) -> np.ndarray:
    """All places of runs, counted from the first word of the slice."""
    lists = found.fill_null([])
    start, size = (lists.flatten().field(c).to_numpy().astype(np.int64) for c in (0, 1))
    start = start + np.repeat(first[:-1], lists.value_lengths().to_numpy())
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _candidates(hashes: np.ndarray, first: np.ndarray, found: pa.Array | None, length: int, window: int) -> np.ndarray:
    """Starts of long windows that lie in one text and whose marker of ``length`` is among ``found``."""
    count = np.diff(first)
    room = np.repeat(first[1:], count) - np.arange(len(hashes))
    starts = np.flatnonzero(room >= window)
    if found is None or not len(starts):
        return starts
    known = np.zeros(len(hashes) + 1, bool)
    known[_places(found, first)] = True
    return starts[known[markers(hashes, length, window)[0][starts]]]


def _windows(texts: DataFrame, length: int, before: int | None, window: int, buckets: int) -> DataFrame:
    """Hashes and places of a level's markers by bucket; runs known to repeat come with a key and no hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                begins, ends, first = word_spans(data, offsets)
                hashes = word_hashes(data, begins, ends)
                starts = _candidates(hashes, first, rows.column("found") if before else None, before or 0, window)
                if not len(starts):
                    continue
                marker, short = markers(hashes, length, window)
                at = np.unique(marker[starts])
                text = np.searchsorted(first, at, "right") - 1
                owner, place = rows.column("key").to_numpy()[text], at - first[text]
                _, back, times = np.unique(short[at], return_inverse=True, return_counts=True)
                known = times[back] > 1

                part = short[at]
                if before:
                    inner, smaller = markers(hashes, before, length)
                    part = smaller[inner[at]]
                bucket = (part % np.uint64(buckets)).astype(np.int64)

                keys, places, sizes = _runs(owner[known], place[known])
                none, no_places = pa.nulls(len(keys), pa.list_(pa.int64())), pa.nulls(len(keys), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(keys.to_numpy() % buckets, pa.int32()), none, none, no_places, keys, places, sizes], names=names)

                once = np.append(np.flatnonzero(~known), noted := np.flatnonzero(known)[np.unique(back[known], return_index=True)[1]])
                value, bucket, owner, place = short[at][once], bucket[once], owner[once], place[once]
                place[len(once) - len(noted):] = -1
                order = np.argsort(bucket, kind="stable")
                used, values = _lists(bucket[order], place[order])
                pack = lambda column: pa.ListArray.from_arrays(values.offsets, column)
                yield pa.RecordBatch.from_arrays([used.cast(pa.int32()), pack(as_long(value[order])), pack(pa.array(owner[order])), values,
                                                  pa.nulls(len(used), pa.int64()), *[pa.nulls(len(used), pa.int32())] * 2], names=names)

    names = ["bucket", "hashes", "keys", "places", "key", "place", "size"]
    return texts.mapInArrow(run, "bucket int, hashes array<long>, keys array<long>, places array<int>, key long, place int, size int")


def _repeated(windows: DataFrame) -> DataFrame:
    """(key, found): runs of places in each text whose hashes came up more than once."""
    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        hashes, owner, place = (np.concatenate([b.column(c).flatten().to_numpy() for b in held]) for c in ("hashes", "keys", "places"))
        _, back, times = np.unique(hashes, return_inverse=True, return_counts=True)
        noted = np.zeros(len(times), bool)
        noted[back[place < 0]] = True
        chosen = np.flatnonzero((place >= 0) & ((times > 1) | noted)[back])
        chosen = chosen[np.lexsort((place[chosen], owner[chosen]))]
        return pa.RecordBatch.from_arrays(_runs(owner[chosen], place[chosen]), names=["key", "place", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None
        for batch in batches:
            known = batch.filter(batch.column("key").is_valid())
            yield known.select(["key", "place", "size"])
            batch = batch.filter(batch.column("key").is_null())
            numbers = batch.column("bucket").to_numpy()
            cuts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])) if len(numbers) else []
            for start, end in zip(cuts, [*cuts[1:], len(numbers)]):
                if held and numbers[start] != bucket:
                    yield compare(held)
                    held = []
                bucket = numbers[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield compare(held)

    found = windows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "key long, place int, size int")
    return found.groupBy("key").agg(F.collect_list(F.struct("place", "size")).alias("found"))


def remove_repeated(docs: DataFrame, text: str = "text", window: int = 35, n_words: str = "n_words", n_removed: str = "n_removed"
                    ) -> DataFrame:
    """Replace ``text`` by its kept words, joined by single spaces, and add both word counts.

    Columns of ``docs`` named like the counts are replaced.
    """
    kept = [c for c in docs.columns if c not in (n_words, n_removed)]
    fields = [T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.select(*kept).schema]
    schema = T.StructType([*fields, T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType())])
    value = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct(*kept).alias("row"), value.alias("text"), F.xxhash64(value, *(
        c for c, kind in docs.select(*kept).dtypes if c != text and not kind.startswith(("map", "variant")))).alias("key"))
    texts = keyed.select("key", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    found, before = None, None
    for length in level_lengths(window):
        level = texts if found is None else texts.join(found, "key")
        found, before = _repeated(_windows(level, length, before, window, buckets)), length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                begins, ends, first = word_spans(data, offsets)
                starts = _places(rows.column("found"), first)
                cover = np.zeros(len(begins) + window + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + window, -1)
                stay = np.flatnonzero(np.cumsum(cover)[:len(begins)] == 0)

                # Each kept word brings the separator behind it as a space, but the last of a text.
                of_text = np.searchsorted(first, stay, "right") - 1
                last = np.append(of_text[1:] != of_text[:-1], True) if len(stay) else np.zeros(0, bool)
                edges = np.zeros(len(data) + 2, np.int8)
                edges[begins[stay]] += 1
                edges[ends[stay] + ~last] -= 1
                held = np.cumsum(edges, dtype=np.int8)[:len(data)] > 0
                spaced = data.copy()
                spaced[ends[stay[~last]]] = ord(" ")
                cuts = np.append(0, np.cumsum(held))[offsets].astype(np.int32)
                text_column = pa.StringArray.from_buffers(len(rows), pa.py_buffer(cuts), pa.py_buffer(spaced[held]))
                columns = dict(zip(kept, rows.column("row").flatten()))
                columns[text] = text_column
                total = np.diff(first)
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(total), pa.array(
                    total - np.bincount(of_text, minlength=len(total)))], names=[*kept, n_words, n_removed])

    return keyed.join(found, "key", "left").drop("key").mapInArrow(run, schema)
