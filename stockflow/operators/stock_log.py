"""Settle stock movements of all kinds in the order of their requests.

A stock count overwrites what came before it, and a transfer draws on what earlier counts,
receipts and transfers left. Applying requests one at a time would do, but hardly any of them
depends on another:

- Shelf stock never decides anything. A row's final shelf stock is its last count, or what it
  had, plus everything that moved since: a filter and a sum.
- Which stock rows exist changes only where a row is deleted, or where the first receipt after
  that makes a new one. Two numbers per product and store say so.
- Transfers need the warehouse stock left by earlier ones. Each is placed at the store it draws
  on; those that can't fit the stock since the last count are refused by a running count. What is
  left is bounded by the stock. It is folded in order per product and store, together with
  the counts, received batches and batch status changes there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.keys import assign_keys
from stockflow.functions.scan import block, running
from stockflow.functions.stages import Materialize, lazy
from stockflow.operators.transfers import TOO_LITTLE, MaxTree, could_fit

#: Before and after all requests.
ALWAYS, NEVER = -(2 ** 62), 2 ** 62
PAIR = ["product_id", "store_id"]
_BATCH, _ARRIVE, _SET, _MOVE, _EXPIRE, _DEPLETE = range(6)
_EVENT = "product_id long, store_id long, op int, seq long, batch_id long, expiry_date timestamp_ntz, amount long, active boolean"


@dataclass
class Movements:
    """What requests move; every table has one row per request or line."""

    sold: DataFrame       # seq, product_id, store_id, quantity
    returned: DataFrame   # seq, product_id, store_id, quantity
    received: DataFrame   # seq, ts, product_id, store_id, quantity, batch_id
    counts: DataFrame     # requests: seq, ts, product_id, store_id, quantity_on_hand, quantity_stored
    transfers: DataFrame  # requests: seq, ts, product_id, quantity, notes, user_id
    statuses: DataFrame   # requests: seq, kind, target_id
    deleted: DataFrame    # inventory_id, deleted_at: stock rows removed, and by which request


@dataclass
class Settled:
    inventory: DataFrame   # the whole inventory afterwards
    batches: DataFrame     # the whole batch table afterwards
    transfers: DataFrame   # accepted transfers with their store and batch
    rejects: DataFrame     # (seq, reason)


def _exists(seq: str) -> F.Column:
    return (F.col(seq) < F.col("until")) | (F.col(seq) >= F.col("born"))


def stock_rows(inventory: DataFrame, deleted: DataFrame, received: DataFrame) -> DataFrame:
    """Per product and store: rows exist before ``until`` and from ``born`` on; ``first_stored`` is what they begin with."""
    given = (inventory.join(deleted, "inventory_id", "left").groupBy(*PAIR).agg(
        F.max(F.coalesce("deleted_at", F.lit(NEVER))).alias("until"),
        F.min_by(F.coalesce("quantity_stored", F.lit(0)), "inventory_id").cast("long").alias("first_stored")))
    born = (received.select(*PAIR, "seq").join(given, PAIR, "left").filter(F.col("seq") > F.coalesce("until", F.lit(ALWAYS)))
            .groupBy(*PAIR).agg(F.min("seq").alias("born")))
    return given.join(born, PAIR, "full").fillna({"until": ALWAYS, "born": NEVER, "first_stored": 0})


def _placed(transfers: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the lowest store that stocks the product when the request applies, null if none does."""
    near = rows.join(transfers.select("product_id").distinct(), "product_id", "left_semi")
    # A row that is never deleted hides all higher stores, so hardly any product keeps several.
    always = near.filter(F.col("until") == NEVER).groupBy("product_id").agg(F.min("store_id").alias("_always"))
    near = near.join(always, "product_id", "left").filter(F.col("store_id") <= F.coalesce("_always", "store_id"))
    stores = (transfers.select("seq", "product_id").join(near, "product_id").filter(_exists("seq"))
              .groupBy("seq").agg(F.min("store_id").alias("store_id")))
    return transfers.join(stores, "seq", "left")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the events of each product and store; its batches come first, in first-expiry order."""
    pair, stored, tree = None, 0, None
    places: dict[int, int] = {}
    ids: list[int] = []
    left: list[int] = []
    open_now: list[bool] = []
    for rows in batches:
        out: list[tuple[int, str | None, int]] = []
        for product, store, op, seq, batch, amount, active in zip(*(rows[c].to_numpy().tolist() for c in rows.columns)):
            if (product, store) != pair:
                pair, stored, tree = (product, store), 0, None
                places, ids, left, open_now = {}, [], [], []
            if op == _BATCH:
                places[batch] = len(ids)
                ids.append(batch)
                left.append(amount)
                open_now.append(active)
                continue
            if tree is None:
                tree = MaxTree([n if is_open else -1 for n, is_open in zip(left, open_now)])
            if op == _SET:
                stored = amount
            elif op == _ARRIVE:
                tree.put(places[batch], left[places[batch]])
            elif op == _MOVE:
                if amount > stored:
                    out.append((seq, TOO_LITTLE, -1))
                    continue
                stored -= amount
                at = tree.first_at_least(amount)
                if at >= 0:
                    tree.take(at, amount)
                    left[at] -= amount
                out.append((seq, None, ids[at] if at >= 0 else -1))
            elif op == _DEPLETE and left[places[batch]] != 0:
                out.append((seq, "stock remains", batch))
            else:
                tree.put(places[batch], -1)
                out.append((seq, None, batch))
        seqs, reasons, picked = zip(*out) if out else ((), (), ())
        yield pd.DataFrame({"seq": np.array(seqs, np.int64), "reason": pd.array(reasons, dtype="object"), "batch_id": np.array(picked, np.int64)})


def settle(moves: Movements, inventory: DataFrame, batches: DataFrame, new_batches: DataFrame,
           materialize: Materialize = lazy) -> Settled:
    """Apply all movements in ``seq`` order; ``new_batches`` are the batches that ``received`` names."""
    rows = materialize(stock_rows(inventory, moves.deleted, moves.received))

    invalid = (F.col("product_id").isNull() | F.col("store_id").isNull() | F.col("quantity_on_hand").isNull()
               | F.col("quantity_stored").isNull() | (F.col("quantity_on_hand") < 0) | (F.col("quantity_stored") < 0))
    counts = materialize(moves.counts.select("seq", "ts", *PAIR, "quantity_on_hand", "quantity_stored").join(rows, PAIR, "left").withColumn(
        "reason", F.when(invalid, "invalid count").when(~F.coalesce(_exists("seq"), F.lit(False)), "unknown stock row")))
    counted = counts.filter("reason is null")

    asked = moves.transfers.select("seq", "ts", "product_id", "quantity", "notes", "user_id")
    asked = materialize(_placed(asked, rows).withColumn("reason", F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad quantity")
                                                        .when(F.col("store_id").isNull(), "no inventory")))
    fitting = asked.filter("reason is null").select("seq", *PAIR, F.col("quantity").cast("long").alias("quantity"))
    places = fitting.select(*PAIR).distinct()
    levels = rows.join(places, PAIR, "left_semi")
    sets = (levels.select(*PAIR, F.lit(ALWAYS).alias("seq"), "first_stored")
            .unionByName(levels.filter(F.col("born") < NEVER).select(*PAIR, F.col("born").alias("seq"), F.lit(0).cast("long").alias("first_stored")))
            .unionByName(counted.join(places, PAIR, "left_semi").select(*PAIR, "seq", F.col("quantity_stored").cast("long").alias("first_stored"))))
    timeline = fitting.withColumn("level", F.lit(None).cast("struct<at:long,stored:long>")).unionByName(
        sets.select("seq", *PAIR, F.lit(None).cast("long").alias("quantity"), F.struct(F.col("seq").alias("at"), F.col("first_stored").alias("stored")).alias("level")))
    timeline = running(timeline, PAIR, [F.col("seq")], [block("seq")], "level", "last", out="_level").filter("quantity is not null")
    fitting = materialize(could_fit(timeline.select("seq", *PAIR, "quantity", F.col("_level.at").alias("at"), F.col("_level.stored").alias("stored")),
                                    [*PAIR, "at"], F.col("stored")))

    named = moves.statuses.select("seq", "kind", F.col("target_id").alias("batch_id")).join(
        batches.select("batch_id", *PAIR, F.lit(True).alias("known")), "batch_id", "left")
    named = materialize(named)
    live = fitting.select(*PAIR).distinct()
    folded = materialize(_events(fitting, live, named, sets, batches, moves.received).mapInPandas(_fold, "seq long, reason string, batch_id long"))

    moved = materialize(asked.filter("reason is null").drop("reason").join(
        folded.filter("reason is null").select("seq", F.when(F.col("batch_id") >= 0, F.col("batch_id")).alias("batch_id")), "seq"))
    rejects = (counts.filter("reason is not null").select("seq", "reason")
               .unionByName(asked.filter("reason is not null").select("seq", "reason"))
               .unionByName(asked.filter("reason is null").join(moved.select("seq"), "seq", "left_anti").select("seq", F.lit(TOO_LITTLE).alias("reason")))
               .unionByName(named.filter("known is null").select("seq", F.lit("unknown batch").alias("reason")))
               .unionByName(named.join(folded.filter("reason is not null").select("seq", "reason"), "seq").select("seq", "reason")))
    return Settled(_inventory_after(inventory, moves, rows, counted, moved), _batches_after(batches.unionByName(new_batches), moved, named, folded), moved, rejects)


def _events(fitting: DataFrame, live: DataFrame, named: DataFrame, sets: DataFrame, batches: DataFrame, received: DataFrame) -> DataFrame:
    """Batches and events of every product and store that has any to fold, sorted for it."""
    def event(rows: DataFrame, op: int | F.Column, **columns: F.Column) -> DataFrame:
        values = {"product_id": F.col("product_id"), "store_id": F.col("store_id"), "op": op if isinstance(op, F.Column) else F.lit(op), "seq": F.lit(0),
                  "batch_id": F.lit(0), "expiry_date": F.lit(None), "amount": F.lit(0), "active": F.lit(False)} | columns
        kinds = dict(c.split(" ") for c in _EVENT.split(", "))
        return rows.select(*(v.cast(kinds[c]).alias(c) for c, v in values.items()))

    active = F.coalesce(F.col("status") == "Active", F.lit(False))
    useful = (batches.filter(active & (F.col("remaining_quantity") >= 1)).join(live, PAIR, "left_semi")
              .unionByName(batches.join(named.select("batch_id").distinct(), "batch_id", "left_semi")).dropDuplicates(["batch_id"]))
    arriving = received.join(live, PAIR, "left_semi")
    changes = named.filter("known")
    number, amount = F.col("batch_id"), F.col("quantity")
    parts = [
        event(useful, _BATCH, batch_id=number, expiry_date=F.col("expiry_date"), amount=F.coalesce("remaining_quantity", F.lit(0)), active=active),
        event(arriving, _BATCH, batch_id=number, amount=amount),
        event(arriving, _ARRIVE, seq=F.col("seq"), batch_id=number),
        event(sets.join(live, PAIR, "left_semi"), _SET, seq=F.col("seq"), amount=F.col("first_stored")),
        event(fitting, _MOVE, seq=F.col("seq"), amount=amount),
        event(changes, F.when(F.col("kind") == "batch_expire", _EXPIRE).otherwise(_DEPLETE), seq=F.col("seq"), batch_id=number),
    ]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    first = F.col("op") != _BATCH
    # A receipt that makes a stock row sets its warehouse stock to 0 under the same seq; either may go first.
    return (events.repartition(*PAIR).sortWithinPartitions(*PAIR, first, F.asc_nulls_first("expiry_date"), "seq", "batch_id")
            .drop("expiry_date"))


def _inventory_after(inventory: DataFrame, moves: Movements, rows: DataFrame, counted: DataFrame, moved: DataFrame) -> DataFrame:
    def shifts(table: DataFrame, on_hand: F.Column, stored: F.Column, ts: F.Column) -> DataFrame:
        return table.select("seq", *PAIR, on_hand.cast("long").alias("on_hand"), stored.cast("long").alias("stored"), ts.cast("timestamp_ntz").alias("ts"))

    amount, none = F.col("quantity"), F.lit(None)
    shifted = (shifts(moves.sold, -amount, F.lit(0), none).unionByName(shifts(moves.returned, amount, F.lit(0), none))
               .unionByName(shifts(moves.received, amount, F.lit(0), F.col("ts"))).unionByName(shifts(moved, amount, -amount, F.col("ts"))))
    # What happened before a row's last count, or before it was made anew, no longer matters.
    last = (counted.filter((F.col("born") == NEVER) | (F.col("seq") > F.col("born"))).groupBy(*PAIR)
            .agg(F.max(F.struct("seq", "quantity_on_hand", "quantity_stored", "ts")).alias("count")))
    born = rows.filter(F.col("born") < NEVER).select(*PAIR, "born")
    resets = last.join(born, PAIR, "full").withColumn("since", F.coalesce("count.seq", F.col("born") - 1))
    sums = (shifted.join(resets.select(*PAIR, "since"), PAIR, "left").filter(F.col("seq") > F.coalesce("since", F.lit(ALWAYS))).groupBy(*PAIR)
            .agg(F.sum("on_hand").alias("on_hand"), F.sum("stored").alias("stored"), F.max_by("ts", F.when(F.col("ts").isNotNull(), F.col("seq"))).alias("ts")))

    made = assign_keys(born.withColumnRenamed("born", "seq"), "inventory_id", inventory, order=["seq", *PAIR], writer="purchase").select(
        "inventory_id", *PAIR, F.lit(0).alias("quantity_on_hand"), F.lit(0).alias("quantity_stored"), F.lit(None).cast("timestamp_ntz").alias("last_updated"))
    current = inventory.join(moves.deleted, "inventory_id", "left_anti").select(*made.columns).unionByName(made)

    def level(name: str, change: str) -> F.Column:
        start = F.when(F.col("count").isNotNull(), F.col(f"count.{name}")).otherwise(F.col(name))
        return (start + F.coalesce(change, F.lit(0))).cast("int").alias(name)

    return (current.join(sums, PAIR, "left").join(last, PAIR, "left").select(
        "inventory_id", *PAIR, level("quantity_on_hand", "on_hand"), level("quantity_stored", "stored"),
        F.coalesce("ts", "count.ts", "last_updated").alias("last_updated")).select(*inventory.columns))


def _batches_after(batches: DataFrame, moved: DataFrame, named: DataFrame, folded: DataFrame) -> DataFrame:
    drawn = moved.filter("batch_id is not null").groupBy("batch_id").agg(F.sum("quantity").alias("_drawn"))
    accepted = named.filter("known").join(folded.filter("reason is null").select("seq"), "seq", "left_semi")
    last = accepted.groupBy("batch_id").agg(F.max_by("kind", "seq").alias("_last"))
    status = F.when(F.col("_last") == "batch_expire", "Expired").when(F.col("_last") == "batch_deplete", "Depleted").otherwise(F.col("status"))
    return (batches.join(drawn, "batch_id", "left").join(last, "batch_id", "left")
            .withColumn("remaining_quantity", (F.col("remaining_quantity") - F.coalesce("_drawn", F.lit(0))).cast("int"))
            .withColumn("status", status).select(*batches.columns))
