"""Byte-level BPE encoding and decoding with offsets, for rank files of public tokenizers.

Texts are cut into pieces by the usual rule for this family of vocabularies: contractions
(``'s 't 're 've 'm 'll 'd``), letters, numbers or other signs with one leading space, and
white space. The rule is applied to whole batches at once: every character has a class, and
acts on the state "where the current run began" either by resetting it or by leaving it.
Such functions compose associatively, so a running maximum gives the state after every
character, and the few context rules are comparisons with neighbours.

Each piece is merged on its own, pair of lowest rank first, and the result is kept in a
bounded cache. New pieces of a batch are merged side by side, one pair of each per step. Null texts count as empty and give no tokens. Repeated rows, repeated keys and
columns beside the text pass through unchanged.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stockflow.llm.words import text_slices

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
#: Code points that count as white space.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
CACHED_PIECES = 150_000
#: Texts are encoded in slices of about this many bytes, and decoded this many tokens at a time.
SLICE_BYTES, SLICE_TOKENS = 1 << 20, 1 << 17
#: Longer pieces are merged one at a time with a heap, so that their cost stays near linear.
SHORT_PIECE = 48
_NONE = np.int64(1) << 40


@lru_cache(1)
def char_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[SPACES] = SPACE
    return table


def piece_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``chars`` (code points); ``texts``: where each text begins, and the end."""
    size = len(chars)
    if not size:
        return np.zeros(0, np.int64)
    kind = char_classes()[chars]
    edge = np.zeros(size + 3, bool)
    edge[texts] = True
    edge[size:] = True
    at = np.arange(size, dtype=np.int32)
    resets = edge[:size].copy()
    resets[1:] |= kind[1:] != kind[:-1]
    run = np.maximum.accumulate(at * resets)
    begins = run == at

    # White space before a sign: its last character stands alone, and a blank joins the sign.
    last = np.flatnonzero((kind[:-1] == SPACE) & begins[1:] & ~edge[1:size])
    begins[last] = True
    begins[last[chars[last] == ord(" ")] + 1] = False

    # Contractions: an apostrophe that begins a piece takes the ending behind it.
    mark = np.flatnonzero((chars == ord("'")) & begins)
    ahead = np.append(chars, [0, 0, 0])
    one, two = ahead[mark + 1], ahead[mark + 2]
    short = np.isin(one, [ord(c) for c in SHORT_ENDINGS]) & ~edge[mark + 1]
    long = np.zeros(len(mark), bool)
    for a, b in LONG_ENDINGS:
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~edge[mark + 1] & ~edge[mark + 2]
    begins[mark[short | long] + 1] = False
    after = np.concatenate([mark[short] + 2, mark[long] + 3])
    begins[after[after < size]] = True
    return np.flatnonzero(begins)


class Vocabulary:
    """Token bytes and ranks of a rank file, with a cache of merged pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:k]] << 20 | ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens joined, or a large number where no token has their bytes."""
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], _NONE)

    def merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of many short pieces: every step joins the best pair of each unfinished piece."""
        out: list[tuple[int, ...]] = [()] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        open_pieces, begin = np.arange(len(pieces)), np.cumsum(sizes) - sizes
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(len(ids), _NONE)
        ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        ranks[begin + sizes - 1] = _NONE
        while len(open_pieces):
            best = np.minimum.reduceat(ranks << 22 | np.arange(len(ids)), begin)
            done = best >> 22 >= _NONE
            if done.any():
                sizes = np.diff(np.append(begin, len(ids)))
                ended, of_done = ids[np.repeat(done, sizes)].tolist(), np.cumsum(sizes[done]).tolist()
                for piece, start, end in zip(open_pieces[done].tolist(), [0, *of_done], of_done):
                    out[piece] = tuple(ended[start:end])
                rest, shift = np.repeat(~done, sizes), np.cumsum(np.where(done, sizes, 0))
                ids, ranks = ids[rest], ranks[rest]
                open_pieces, begin, best = open_pieces[~done], (begin - shift)[~done], (best - shift)[~done]
                if not len(open_pieces):
                    break
            at = best & (1 << 22) - 1
            ids[at] = best >> 22
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            ids, ranks = ids[left], ranks[left]
            fewer = np.arange(len(begin))
            at, begin = at - fewer, begin - fewer
            inner = at[at + 1 < np.append(begin[1:], len(ids))]
            ranks[at] = _NONE
            ranks[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
            inner = at[at > begin]
            ranks[inner - 1] = self.pair_ranks(ids[inner - 1], ids[inner])
        return out

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece: the adjacent pair of lowest rank is joined first, leftmost on ties."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        ends = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        heap = [(rank, i, i + 2) for i in range(len(piece) - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle == len(piece) or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
                if (rank := ranks.get(piece[start:ends[end]])) is not None:
                    heapq.heappush(heap, (rank, start, ends[end]))
            if start and (rank := ranks.get(piece[before[start]:end])) is not None:
                heapq.heappush(heap, (rank, before[start], end))
        return tuple(ranks[piece[start:end]] for start, end in enumerate(ends) if end)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in turn, where each token ends in ``data``, and where each text's tokens begin."""
        raw = data.tobytes()
        char_at = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        cuts = np.append(char_at[piece_starts(chars, np.searchsorted(char_at, offsets))], len(raw)).tolist()
        pieces = [raw[start:end] for start, end in zip(cuts, cuts[1:])]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = set(pieces).difference(self.known)
        short = [p for p in new if len(p) <= SHORT_PIECE and p not in self.ranks]
        for at in range(0, len(short), 1 << 16):
            self.known.update(zip(short[at:at + (1 << 16)], self.merge_all(short[at:at + (1 << 16)]), strict=True))
        self.known.update((p, self.merge(p)) for p in new.difference(short))
        tokens = np.fromiter(chain.from_iterable(map(self.known.__getitem__, pieces)), np.int32)
        ends = np.cumsum(self.lengths[tokens])
        return tokens, ends, np.searchsorted(ends, offsets, "right")


@lru_cache(2)
def vocabulary(ranks_file: str) -> Vocabulary:
    """Read a rank file: a token in base 64 and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class TokenBytes:
    """The bytes of all tokens of a rank file in one row, and where each token's begin."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.lengths = np.array([len(tokens.get(k, b"")) for k in range(max(tokens) + 1)], np.int32)
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        self.data = np.frombuffer(b"".join(tokens[k] for k in sorted(tokens)), np.uint8)

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in turn."""
        out = []
        for at in range(0, len(tokens), SLICE_TOKENS):
            part = tokens[at:at + SLICE_TOKENS]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths, dtype=np.int32)
            places = np.repeat(self.starts[part] - ends + lengths, lengths)
            places += np.arange(len(places), dtype=np.int32)
            out.append(self.data[places])
        return np.concatenate(out) if out else self.data[:0]


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a rank file: a token in base 64 and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def vocabulary(ranks_file: str) -> Vocabulary:
    return Vocabulary(read_ranks(ranks_file))


@lru_cache(2)
def token_bytes(ranks_file: str) -> TokenBytes:
    return TokenBytes(read_ranks(ranks_file))


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids", ends: str | None = "token_ends"
           ) -> DataFrame:
    """Add the token ids of ``text`` and the byte offset in its UTF-8 form at which each token ends.

    ``ranks_file`` is a path that every executor can read. A column of ``docs`` named like
    a new one is replaced. Without a name for ``ends``, offsets are left out.
    """
    kept = [c for c in docs.columns if c not in (ids, ends)]
    added = [ids] if ends is None else [ids, ends]
    schema = T.StructType([*docs.select(*kept).schema, *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_file)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text, SLICE_BYTES):
                tokens, stops, first = words.encode(data, offsets)
                values = [tokens] if ends is None else [tokens, stops - np.repeat(offsets[:-1], np.diff(first))]
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int32())) for x in values]
                yield pa.RecordBatch.from_arrays([*rows.columns, *lists], names=[*kept, *added])

    return docs.select(*kept).mapInArrow(run, schema)


def decode(docs: DataFrame, ranks_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null for a null list."""
    kept = [c for c in docs.columns if c != out]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField(out, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_file)
        for batch in batches:
            lists = batch.column(ids)
            first = lists.offsets.to_numpy()
            at = 0
            while at < len(lists):
                to = max(at + 1, int(np.searchsorted(first, first[at] + SLICE_TOKENS, "right")) - 1)
                values = lists.values[first[at]:first[to]].to_numpy()
                ends = np.append(0, np.cumsum(tokens.lengths[values], dtype=np.int64))[first[at:to + 1] - first[at]]
                null = lists[at:to].is_null()
                column = pa.Array.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(ends), pa.py_buffer(tokens.decode(values))]).cast(pa.binary())
                column = pc.if_else(null, pa.scalar(None, pa.binary()), column)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, column], names=[*kept, out])
                at = to

    return docs.select(*kept).mapInArrow(run, schema)
