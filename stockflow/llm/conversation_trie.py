"""A trie of conversations: which beginnings they share, and what encoding each once would save.

A node is a distinct sequence of first turns (role and text). It is known by a hash that runs
over the turns, so any beginning of a conversation can be looked up at once.

Tasks insert conversations into z-fast tries. Chains of nodes without a branch are one compacted
node there, stored in a hash table under its handle: the beginning whose length is the number
in the node's range of depths that the largest power of two divides. A conversation's exit node,
where it leaves the trie, is found by fat binary search over such lengths, in a number of
look-ups that grows with the logarithm of its length. Then the exit node's edge is split or
a leaf is added. Each batch's edges are expanded to one row a node, and equal nodes of all
batches are merged. So a beginning that a third of all conversations share leaves a batch once.

Sums over subtrees need no walk up the trie. Each node belongs to the smallest conversation that
passes it; a conversation's nodes form the lower end of its path. It hands their totals
to the nodes above them, which makes at most one row a turn.

Null roles and texts count as empty, rows without a conversation id are left out. Turns are taken
by number, nulls first, then by role and digest. Long conversations are inserted in segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.stages import reliable
from stockflow.llm.ordered import joined_digests

ROOT = bytes(16)
#: Turns that one segment of a conversation holds, and that one batch of a task inserts.
SEGMENT_TURNS, BATCH_TURNS = 1024, 200_000
_EMPTY_DIGEST = hashlib.sha256().hexdigest()


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Path:
    """One segment of a conversation: the hashes of its beginnings of ``base`` + 1 turns and more."""

    __slots__ = ("base", "conv", "end", "prefixes", "start", "weights")

    def __init__(self, conv: int, base: int, start: bytes, prefixes: list[bytes], weights: list[int]):
        self.conv, self.base, self.start, self.prefixes, self.weights = conv, base, start, prefixes, weights
        self.end = base + len(prefixes)

    def at(self, depth: int) -> bytes:
        return self.prefixes[depth - self.base - 1] if depth > self.base else self.start


class Node:
    """A compacted node: the beginnings of ``low`` + 1 to ``high`` turns on a path."""

    __slots__ = ("above", "children", "ends", "high", "least", "low", "path")

    def __init__(self, above: Node | None, low: int, high: int, path: Path):
        self.above, self.low, self.high, self.path = above, low, high, path
        self.children: dict[bytes, Node] = {}
        self.ends, self.least = 0, path.conv

    def handle(self) -> bytes:
        return self.path.at(fattest(self.low, self.high))


class ZFastTrie:
    """A forest of compacted tries; segments that begin with the same turns share a root."""

    def __init__(self) -> None:
        self.roots: dict[bytes, Node] = {}
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, path: Path) -> tuple[Node, Node | None]:
        """The deepest node that lies whole on ``path``, and the node inside which the path leaves the trie."""
        deepest = self.roots.setdefault(path.start, Node(None, path.base, path.base, path))
        low, high = path.base, path.end
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(path.at(length))
            if found is None:
                high = length - 1
            elif found.high <= path.end and path.at(found.high) == found.path.at(found.high):
                deepest, low = found, found.high
            else:
                return found.above, found
        return deepest, deepest.children.get(path.at(deepest.high + 1)) if deepest.high < path.end else None

    def _hang(self, above: Node, node: Node) -> Node:
        node.above = above
        above.children[node.path.at(node.low + 1)] = node
        self.handles[node.handle()] = node
        return node

    def insert(self, path: Path) -> None:
        end, leaving = self.exit_node(path)
        if leaving is not None:
            same, other = leaving.low + 1, min(leaving.high, path.end)
            while same < other:
                middle = (same + other + 1) // 2
                same, other = (middle, other) if path.at(middle) == leaving.path.at(middle) else (same, middle - 1)
            del self.handles[leaving.handle()]
            end = self._hang(end, Node(None, leaving.low, same, leaving.path))
            leaving.low = same
            self._hang(end, leaving)
        if end.high < path.end:
            end = self._hang(end, Node(None, end.high, path.end, path))
        end.ends += 1
        end.least = min(end.least, path.conv) if end.ends > 1 else path.conv

    def expanded(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """(prefix, parent, depth, weight, smallest conversation, conversations) of every beginning."""
        order = list(self.roots.values())
        for node in order:
            order.extend(node.children.values())
        totals: dict[int, tuple[int, int]] = {}
        for node in reversed(order):
            below = [totals.pop(id(child)) for child in node.children.values()]
            if node.ends:
                below.append((node.least, node.ends))
            least, count = totals[id(node)] = min(b[0] for b in below), sum(b[1] for b in below)
            path = node.path
            for depth in range(node.low + 1, node.high + 1):
                yield path.at(depth), path.at(depth - 1), depth, path.weights[depth - path.base - 1], least, count
            if node.high == 0:
                yield ROOT, None, 0, 0, least, count


def _paths(turns: DataFrame) -> DataFrame:
    """Segments of conversations with the running hashes of their turns."""
    names = ["conv", "base", "start", "prefixes", "weights", "last"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, base, start, prefixes, weights = None, 0, ROOT, [], []
        for batch in batches:
            done = []
            for key, unit, weight in zip(*(c.to_pylist() for c in batch.columns)):
                if key != conv:
                    if conv is not None:
                        done.append((conv, base, start, prefixes, weights, True))
                    conv, base, start, prefixes, weights = key, 0, ROOT, [], []
                if unit is None:
                    continue
                if len(prefixes) == SEGMENT_TURNS:
                    done.append((conv, base, start, prefixes, weights, False))
                    base, start, prefixes, weights = base + SEGMENT_TURNS, prefixes[-1], [], []
                before = prefixes[-1] if prefixes else start
                prefixes.append(hashlib.blake2b(before + unit, digest_size=16).digest())
                weights.append(weight)
            yield batch_of(done)
        if conv is not None:
            yield batch_of([(conv, base, start, prefixes, weights, True)])

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(kinds)], names=names)

    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "unit").select("conv", "unit", "weight")
    return ordered.mapInArrow(run, "conv long, base long, start binary, prefixes array<binary>, weights array<long>, last boolean")


def _nodes(paths: DataFrame) -> DataFrame:
    """All nodes: prefix, parent, depth, weight, conv and n_convs."""
    names = ["prefix", "parent", "depth", "weight", "conv", "n_convs"]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, turns = ZFastTrie(), 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(Path(*row))
                turns += len(row[3]) + 1
                if turns > BATCH_TURNS:
                    yield from expanded(trie)
                    trie, turns = ZFastTrie(), 0
        yield from expanded(trie)

    def expanded(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows = list(trie.expanded())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

    parts = paths.select("conv", "base", "start", "prefixes", "weights").mapInArrow(
        run, "prefix binary, parent binary, depth long, weight long, conv long, n_convs long")
    return parts.groupBy("prefix", "parent", "depth", "weight").agg(F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"))


def shared_beginnings(rows: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", weight: str | None = None) -> DataFrame:
    """Return a row per distinct beginning of conversations, the empty one included.

    - conv_id, depth: the smallest conversation that begins so, and the number of turns
    - parent_conv_id: conv_id of the beginning that is one turn shorter
    - n_convs, n_children, n_leaves: conversations that begin so, beginnings that are one turn
      longer, and beginnings in the subtree that none continues
    - saved_tokens: over the subtree, the weight of each last turn times the conversations that
      share it beyond the first. ``weight`` names a column of whole numbers, such as token
      counts; without it, characters count.
    - ends_sha256: digest of the ids, ascending and joined by commas, of conversations that end here

    Conversation ids are whole numbers. ``conversations`` may name more of them, in a column
    ``conversation``, that have no turns. Without any conversation the result is empty.
    """
    said = F.coalesce(F.col(text).cast("string"), F.lit(""))
    speaker = F.coalesce(role, F.lit(""))
    turns = rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), speaker.alias("role"),
        F.unhex(F.sha2(F.concat(F.char_length(speaker).cast("string"), F.lit(":"), speaker, said).cast("binary"), 256)).alias("unit"),
        (F.coalesce(F.col(weight).cast("long"), F.lit(0)) if weight else F.char_length(said).cast("long")).alias("weight"))
    if conversations is not None:
        ids = conversations.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("conv")).distinct()
        turns = turns.unionByName(ids, allowMissingColumns=True)
    paths = reliable(_paths(turns))
    nodes = reliable(_nodes(paths))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    below = Window.partitionBy("conv").orderBy(F.desc("depth"))
    saved = (F.col("n_convs") - 1) * F.col("weight")
    nodes = (nodes.join(children, "prefix", "left").fillna(0, ["n_children"])
             .withColumn("own_saved", F.sum(saved).over(below)).withColumn("own_leaves", F.sum((F.col("n_children") == 0).cast("long")).over(below)))
    nodes = reliable(nodes)

    # What each conversation's own nodes come to, for all beginnings of it that others own.
    chains = nodes.groupBy("conv").agg(F.min("depth").alias("top"), F.max("own_saved").alias("saved"), F.max("own_leaves").alias("leaves"))
    foreign = F.expr("slice(if(base = 0, concat(array(start), prefixes), prefixes), 1, cast(greatest(top - base - if(base = 0, 0, 1), 0) as int))")
    handed = (paths.join(chains, "conv").select(F.explode(foreign).alias("prefix"), "saved", "leaves")
              .groupBy("prefix").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    ends = paths.where("last").select(F.coalesce(F.try_element_at("prefixes", F.lit(-1)), "start").alias("prefix"), "conv")
    ends = ends.repartition("prefix").sortWithinPartitions("prefix", "conv").withColumn("id", F.col("conv").cast("string"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return (nodes.join(handed, "prefix", "left").join(joined_digests(ends, "prefix", "id", ",", "ends"), "prefix", "left")
            .join(parents, "parent", "left").select(
                F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                (F.col("own_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                (F.col("own_saved") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
                F.coalesce("ends", F.lit(_EMPTY_DIGEST)).alias("ends_sha256")))
