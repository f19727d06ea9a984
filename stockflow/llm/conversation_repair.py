"""Find faults in conversations and repair their structure at the least cost.

A repaired conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, beginning with the user and ending with the assistant. Turns are judged
in order; the first fault that applies counts:

- blank: nothing but white space,
- duplicate: the same role and text stood earlier in the conversation,
- truncated: the last character that is not white space is none of ``. ! ?``.

Edits have costs: Keep 0, Rerole (to user or assistant) 1, Delete 2, Insert (an empty user or
assistant turn) 5. Blank and duplicate turns must go. A truncated turn that stays adds 5.

What the cheapest edits of the rest of a conversation are depends only on the roles and faults
ahead, one letter a turn, and on the state of the grammar. Conversations share most of their
endings, so all signatures are sorted by their reversed form and merged from the end into an
automaton: a node stands for one ending, and its costs and best edits are worked out once for
each grammar state, however many conversations pass through it.

Null roles and texts count as empty. Turns are taken by number, nulls first; equal numbers by
role, the first 64 characters of the text and its digest. Rows without a conversation id are left out. Texts are only ever streamed; a
task holds one letter a turn of the conversation at hand.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.stages import reliable
from stockflow.llm.words import WHITE_SPACE

DELETE, INSERT, TRUNCATED, REROLE = 2, 5, 5, 1
#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The turn that a new or renamed one must be in each state.
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
LEGAL = {"su", "ua", "au"}
#: A turn that must be deleted. Others are written s, u, a or o (any other role), in capitals if truncated.
GONE = "-"
_FAR = 1 << 60


class Ending(NamedTuple):
    """What it costs to finish from each grammar state, and the first edit: its initial and the state behind it."""

    costs: tuple[int, ...]
    edits: tuple[tuple[str, int], ...]


def _with_inserts(best: list[tuple[int, str, int]]) -> Ending:
    """Let an inserted turn come first where that is cheaper, or as cheap and earlier in the alphabet."""
    user, assistant = best[USER], best[ASSISTANT]
    best[USER] = min(user, (INSERT + assistant[0], "I", ASSISTANT))
    best[ASSISTANT] = min(assistant, (INSERT + user[0], "I", USER))
    for state in (START, SYSTEM):
        best[state] = min(best[state], (INSERT + best[USER][0], "I", USER))
    return Ending(tuple(b[0] for b in best), tuple(b[1:] for b in best))


END = _with_inserts([(0, "", START), (_FAR, "", SYSTEM), (_FAR, "", USER), (0, "", ASSISTANT)])


def before(ending: Ending, turn: str) -> Ending:
    """The ending that begins one turn earlier. Edits with one initial never compete, so ties need no look ahead."""
    best, stays = [], TRUNCATED if turn.isupper() else 0
    for state in range(4):
        options = [(DELETE + ending.costs[state], "D", state)]
        if turn != GONE:
            for role, edit, cost in ((turn.lower(), "K", 0), (EXPECTED[state], "R", REROLE)):
                if role in NEXT[state]:
                    options.append((cost + stays + ending.costs[NEXT[state][role]], edit, NEXT[state][role]))
        best.append(min(options))
    return _with_inserts(best)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature; signatures come reversed and sorted, so that endings are shared."""
    nodes, last, answer = [END], None, (0, "")
    for signature in signatures:
        if signature != last:
            shared = len(os.path.commonprefix([signature, last or ""]))
            del nodes[shared + 1:]
            for turn in signature[shared:]:
                nodes.append(before(nodes[-1], turn))
            at, state, audit = len(nodes) - 1, START, []
            while nodes[at].edits[state][0]:
                edit, state = nodes[at].edits[state]
                audit.append(edit)
                at -= edit != "I"
            last, answer = signature, (nodes[-1].costs[START], "".join(audit))
        yield answer


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        whole.alias("text"), F.substring(whole, 1, 64).alias("head"), F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest"))


def _signatures(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and its turns as letters."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE.decode()))
    same = ["conv", "role", "head", "digest"]
    place = F.struct(F.col("turn").isNotNull().alias("given"), "turn")
    kinds = (turns.select(*same, "turn", (bare == "").alias("blank"), (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut"))
             .groupBy(*same, "turn", "blank", "cut").agg(F.count("*").alias("copies")).withColumn("place", place))
    earliest = kinds.groupBy(*same).agg(F.min("place").alias("earliest"))
    kinds = kinds.join(earliest, same).select("conv", "turn", "role", "head", "digest", "blank", "cut", "copies", (F.col("place") != F.col("earliest")).alias("seen"))
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, initial, letters = None, "", []
        blanks = repeats = cuts = illegal = numbers = 0
        first = last = None

        def closed() -> tuple:
            return conv, (last - first + 1 - numbers if numbers else 0), blanks, repeats, cuts, illegal, "".join(letters)

        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != conv:
                    if letters:
                        done.append(closed())
                    conv, initial, letters = row[0], "", []
                    blanks = repeats = cuts = illegal = numbers = 0
                    first = last = None
                _, turn, role, blank, cut, copies, seen = row
                if turn is not None and turn != last:
                    first, last, numbers = (turn if first is None else first), turn, numbers + 1
                if letters:
                    illegal += initial + role[:1] not in LEGAL
                illegal += copies - 1
                initial = role[:1]
                if blank:
                    blanks += copies
                else:
                    repeats += copies - 1 + seen
                    cuts += cut and not seen
                letter = initial if initial in ("s", "u", "a") else "o"
                letters.append((GONE if blank or seen else letter.upper() if cut else letter) + GONE * (copies - 1))
            yield batch_of(done, batch.column(0).type)
            kind = batch.column(0).type
        if letters:
            yield batch_of([closed()], kind)

    def batch_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 5, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(kinds)], names=names)

    counts = ", ".join(f"{c} long" for c in names[1:-1])
    ordered = kinds.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "head", "digest").drop("head", "digest")
    return ordered.mapInArrow(run, f"conv {kinds.schema['conv'].dataType.simpleString()}, {counts}, signature string")


def plan_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Return per conversation its id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``gaps`` counts turn numbers missing between the least and the largest, ``illegal`` adjacent
    turns whose roles may not follow each other. ``audit`` has the initials of the cheapest
    edits in order; of equally cheap ones the first in the alphabet.
    """
    found = reliable(_signatures(_turns(rows, conversation, turn, role, text)))
    kept = found.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def signatures() -> Iterator[str]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.column("ending").to_pylist()

        answers, costs, audits = cheapest_edits(signatures()), [], []
        for cost, audit in answers:
            costs.append(cost)
            audits.append(audit)
            if len(costs) == len(waiting[0]):
                yield pa.RecordBatch.from_arrays([*(waiting[0].column(c) for c in kept), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                                 names=[*kept, "cost", "audit"])
                waiting.clear()
                costs, audits = [], []

    schema = found.select(*kept).schema.add("cost", "long").add("audit", "string")
    ordered = found.select(*kept, F.reverse("signature").alias("ending"))
    return ordered.repartitionByRange("ending", "conv").sortWithinPartitions("ending").mapInArrow(run, schema).withColumnRenamed("conv", conversation)


def apply_repairs(rows: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Return the repaired turns: conversation id, position from 0, role, text and the initial of the edit.

    The turns of a conversation lie together in one partition and in order. Conversations
    without a plan are left out.
    """
    turns = _turns(rows, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    leads = plans.select(F.col(conversation).alias("conv"), *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "head", "digest")), "audit")
    ordered = (leads.unionByName(turns).repartition("conv")
               .sortWithinPartitions("conv", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "head", "digest")
               .select("conv", "role", "text", "audit"))
    names = [conversation, "position", "role", "text", "edit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, position, turns = None, "", 0, 0, 0
        out: list[tuple] = []

        def put(name: str | None, words: str) -> None:
            nonlocal position, turns
            system = name is not None and position == 0 and name.startswith("s")
            out.append((conv, position, ("user", "assistant")[turns % 2] if name is None else name, words, audit[at]))
            position, turns = position + 1, turns + (not system)

        def inserts() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put(None, "")
                at += 1

        for batch in batches:
            for key, name, words, plan in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    inserts()
                    conv, audit, at, position, turns = key, plan, 0, 0, 0
                elif key == conv:
                    inserts()
                    if audit[at] != "D":
                        put(name if audit[at] == "K" else None, words)
                    at += 1
            yield batch_of(out, batch.column(0).type)
            kind, out[:] = batch.column(0).type, []
        inserts()
        if out:
            yield batch_of(out, kind)

    def batch_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(kinds)], names=names)

    return ordered.mapInArrow(run, f"`{conversation}` {turns.schema['conv'].dataType.simpleString()}, position long, role string, text string, edit string")
