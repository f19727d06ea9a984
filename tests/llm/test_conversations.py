"""Repair and the trie of conversations against plain versions. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from stockflow.llm import conversation_repair, conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_conversations(seed, count=150):
    pick = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(pick.choice([1, 2, 3, 4, 5, 8, 8, 40 if conv % 50 == 0 else 3])):
            role = pick.choice([("user", "assistant")[turn % 2]] * 6 + ["system", "user", "assistant", "tool", None, ""])
            text = pick.choice(["Yes.", "No!", "Why?", "cut off", "Fine. \n", " \t", "", None, f"{pick.random()}.", f"{pick.random()}."])
            number = pick.choice([turn] * 12 + [turn + 3, None])
            rows += [(conv, number, role, text)] * pick.choice([1, 1, 1, 1, 1, 2])
    pick.shuffle(rows)
    return rows


def in_order(rows):
    def key(row):
        text = row[3] or ""
        return (row[1] is not None, row[1] or 0, (row[2] or "").encode(), text[:64].encode(), hashlib.sha256(text.encode()).digest())
    out = {}
    for row in sorted(rows, key=key):
        out.setdefault(row[0], []).append((row[1], row[2] or "", row[3] or ""))
    return out


def plain_repair(turns):
    """Try all edits of one conversation, comparing whole edit strings."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, done, inserted):
        # done: initials so far, reduced to what the grammar needs to know
        options = []
        if at == len(turns) and done in ("", "a"):
            options.append((0, "", ()))
        follow = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[done]
        if inserted < 3:
            new = follow[-1]
            cost, audit, out = best(at, new, inserted + 1)
            options.append((cost + 5, "I" + audit, ((new, None, ""), *out)))
        if at < len(turns):
            cost, audit, out = best(at + 1, done, 0)
            options.append((cost + 2, "D" + audit, out))
            if faults[at] not in ("blank", "duplicate"):
                stays = 5 * (faults[at] == "truncated")
                _, role, text = turns[at]
                if role[:1] in follow:
                    cost, audit, out = best(at + 1, role[0], 0)
                    options.append((cost + stays, "K" + audit, ((role[0], role, text), *out)))
                cost, audit, out = best(at + 1, follow[-1], 0)
                options.append((cost + stays + 1, "R" + audit, ((follow[-1], None, text), *out)))
        return min(options) if options else (10**9, "", ())

    cost, audit, out = best(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    lines = "\n".join(f"{names[kind] if role is None else role}:{text}" for kind, role, text in out)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_match_trying_all_edits(spark, seed):
    rows = made_up_conversations(seed)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS conv", "'x' AS audit").repartition(5)
    ids = spark.range(155).withColumnRenamed("id", "conv_id")
    found = {r[0]: tuple(r[1:]) for r in queries.repair_report(turns, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
    wanted = {conv: plain_repair(tuple(t)) for conv, t in in_order(rows).items()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: wanted.get(c, nothing) for c in range(155)}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes."), (1, 4, "assistant", "cut"), (None, 0, "user", "Lost.")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = conversation_repair.plan_repairs(turns)
    assert [(r.cost, r.audit) for r in plans.collect()] == [(4, "KDKKD")]
    assert [tuple(r)[1:] for r in conversation_repair.apply_repairs(turns, plans).collect()] == [
        (0, "system", "Be kind.", "K"), (1, "user", "Still there?", "K"), (2, "assistant", "Yes.", "K")]
    assert conversation_repair.plan_repairs(turns.limit(0)).collect() == []
    assert conversation_repair.apply_repairs(turns, plans.limit(0)).collect() == []


def plain_trie(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    parents = {n[:-1] for n in members if n}
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
                    sum(n not in parents for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n), digest))
    return sorted(out, key=str)


@pytest.mark.parametrize(("segment", "batch"), [(1024, 200_000), (3, 20)])
def test_trie_matches_all_beginnings(spark, monkeypatch, segment, batch):
    monkeypatch.setattr(conversation_trie, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(conversation_trie, "BATCH_TURNS", batch)
    pick = random.Random(segment)
    texts = ["a", "bb", "ccc", None, "é"]
    rows, wanted = [], {5000: [], 5001: []}
    for conv in range(300):
        said = [(("user", None)[pick.random() < 0.1], pick.choices(texts, [8, 3, 1, 1, 1])[0]) for _ in range(pick.choice([1, 2, 3, 5, 9, 17]))]
        rows += [(conv, turn, *t) for turn, t in enumerate(said)]
        wanted[conv] = [(r or "", t or "") for r, t in said]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x")], SCHEMA).selectExpr("*", "2 AS depth").repartition(4)
    ids = spark.createDataFrame([(5000,), (5001,), (3,)], "conv_id long")
    found = conversation_trie.shared_beginnings(turns, ids)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_trie(wanted)


def test_trie_of_no_conversations_and_of_given_weights(spark):
    turns = spark.createDataFrame([(1, 0, "user", "same", 7), (2, 0, "user", "same", 7)], SCHEMA + ", tokens int")
    assert conversation_trie.shared_beginnings(turns.limit(0)).collect() == []
    found = conversation_trie.shared_beginnings(turns, weight="tokens").orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.saved_tokens) for r in found] == [(0, 2, 7), (1, 2, 7)]
