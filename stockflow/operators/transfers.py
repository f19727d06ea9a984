"""Warehouse-to-shelf transfers, applied per product in request order.

A transfer is accepted only if the product's primary store (lowest store id)
still has enough stored after the product's earlier transfers, so requests of
one product form a chain: with 10 stored, requests for 6, 6 and 3 are
accepted, rejected and accepted. A running sum cannot express that, so each
product's requests are folded in ``seq`` order.

Plan shape: the stateless rejects (bad quantity, no inventory) are settled
with joins. So are most requests of a product that is asked for far more often than it has
stock: of its requests for the same quantity, the first that does not fit ends all later
ones, so at most stored / quantity of them can be accepted. The rest, together with each product's starting stock and its
Active batches in first-expiry order, are hash-partitioned by product, sorted
within partitions, and streamed through ``mapInPandas``. The fold keeps only
the current product's state (stored, on hand, a max tree over its batches'
remaining quantities), never a whole group, so memory does not grow with the
number of requests. Everything after the fold is joins and aggregates.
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
from stockflow.operators.listings import primary_inventory

FOLD_SCHEMA = ("seq long, status string, reason string, batch_id long, "
               "stored_after int, on_hand_after int")
RESULT_COLUMNS = ["seq", "status", "reason", "product_id", "store_id", "quantity", "batch_id",
                  "stored_after", "on_hand_after"]
_STATE, _BATCH, _REQUEST = 0, 1, 2
TOO_LITTLE = "too little stored"


class MaxTree:
    """Max segment tree over batch balances in first-expiry order.

    ``first_at_least(q)`` finds the earliest batch whose balance covers ``q``
    in O(log n); ``take`` lowers one balance, ``put`` sets it.
    """

    def __init__(self, balances: list[int]):
        n = 1
        while n < max(1, len(balances)):
            n *= 2
        self.n = n
        self.t = np.full(2 * n, -1, dtype=np.int64)
        self.t[n:n + len(balances)] = balances
        for i in range(n - 1, 0, -1):
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])

    def first_at_least(self, q: int) -> int:
        if self.t[1] < q:
            return -1
        i = 1
        while i < self.n:
            i = 2 * i if self.t[2 * i] >= q else 2 * i + 1
        return i - self.n

    def take(self, pos: int, q: int) -> None:
        self.put(pos, self.t[pos + self.n] - q)

    def put(self, pos: int, balance: int) -> None:
        i = pos + self.n
        self.t[i] = balance
        i //= 2
        while i:
            self.t[i] = max(self.t[2 * i], self.t[2 * i + 1])
            i //= 2


def _nullable(values: np.ndarray, valid: np.ndarray, dtype: str) -> pd.Series:
    return pd.Series(values, dtype=dtype).mask(~valid)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply sorted (state, batches, requests) rows of each product in order.

    Rows arrive sorted by product, then kind (starting stock, batches in
    first-expiry order, requests in seq order). Stored stock only falls, so
    only requests that fit the stock at the start of a slice can ever be
    accepted, and once stock is below the smallest remaining candidate all
    later requests are rejected: rejections are settled in bulk with numpy
    and the Python loop runs over live candidates only.
    """
    product = None
    stored = 0
    on_hand = None
    batch_ids: list[int] = []
    balances: list[int] = []
    tree = None
    for pdf in batches:
        n = len(pdf)
        if not n:
            continue
        prod, kind = pdf["product_id"].to_numpy(), pdf["kind"].to_numpy()
        seq, qty = pdf["seq"].to_numpy(), pdf["quantity"].to_numpy().astype(np.int64)
        bid, rem = pdf["batch_id"].to_numpy(), pdf["remaining"].to_numpy()
        st, oh, oh_null = pdf["stored"].to_numpy(), pdf["on_hand"].to_numpy(), pdf["on_hand_null"].to_numpy()
        is_req = kind == _REQUEST
        accepted = np.zeros(n, dtype=bool)
        picked = np.full(n, -1, dtype=np.int64)
        stored_after = np.zeros(n, dtype=np.int64)
        on_hand_after = np.zeros(n, dtype=np.int64)
        has_on_hand = np.zeros(n, dtype=bool)
        bounds = np.r_[0, np.flatnonzero(prod[1:] != prod[:-1]) + 1, n]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if prod[a] != product:
                product, stored, on_hand = prod[a], 0, None
                batch_ids, balances, tree = [], [], None
            k = kind[a:b]
            for i in np.flatnonzero(k == _STATE).tolist():
                stored = int(st[a + i])
                on_hand = None if oh_null[a + i] else int(oh[a + i])
            bi = np.flatnonzero(k == _BATCH) + a
            if len(bi):
                batch_ids.extend(bid[bi].tolist())
                balances.extend(rem[bi].tolist())
                tree = None
            ri = np.flatnonzero(k == _REQUEST) + a
            if not len(ri):
                continue
            has_on_hand[ri] = on_hand is not None
            q = qty[ri]
            cand = np.flatnonzero(q <= stored)
            if not len(cand):
                continue
            if tree is None:
                tree = MaxTree(balances)
            least_after = np.minimum.accumulate(q[cand][::-1])[::-1]
            for j, c in enumerate(cand.tolist()):
                if stored < least_after[j]:
                    break
                qc = int(q[c])
                if qc > stored:
                    continue
                row = ri[c]
                pos = tree.first_at_least(qc)
                if pos >= 0:
                    tree.take(pos, qc)
                    picked[row] = batch_ids[pos]
                stored -= qc
                if on_hand is not None:
                    on_hand += qc
                    on_hand_after[row] = on_hand
                accepted[row] = True
                stored_after[row] = stored
        acc = accepted[is_req]
        yield pd.DataFrame({
            "seq": seq[is_req],
            "status": np.where(acc, "accepted", "rejected").astype(object),
            "reason": pd.array(np.where(acc, None, TOO_LITTLE), dtype="object"),
            "batch_id": _nullable(picked[is_req], picked[is_req] >= 0, "Int64"),
            "stored_after": _nullable(stored_after[is_req], acc, "Int32"),
            "on_hand_after": _nullable(on_hand_after[is_req], acc & has_on_hand[is_req], "Int32"),
        })


def could_fit(requests: DataFrame, stock: list[str], stored: F.Column) -> DataFrame:
    """The requests that may still be accepted when stock only falls from ``stored``.

    ``stock`` names the columns that requests for the same stock share. What is left grows
    with the stock, not with the number of requests.
    """
    fitting = requests.withColumn("_start", stored).filter(F.col("quantity") <= F.col("_start"))
    ranked = running(fitting, [*stock, "quantity"], [F.col("seq")], [block("seq")], "seq", "count", out="_rank")
    return ranked.filter(F.col("_rank") <= F.floor(F.col("_start") / F.col("quantity"))).drop("_rank", "_start")


@dataclass
class TransferPosting:
    results: DataFrame     # one row per request
    inventory: DataFrame   # the whole inventory after the moves
    batches: DataFrame     # the whole batch table with drawn-down balances
    ledger: DataFrame      # new Transfer ledger rows
    rejects: DataFrame     # (seq, reason)


def transfer_ledger(accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """New ledger rows for accepted moves: seq, ts, product_id, quantity, batch_id, notes, user_id."""
    note = F.when(F.col("notes").isNull() | (F.col("notes") == ""),
                  F.concat(F.lit("Moved "), F.col("quantity").cast("string"),
                           F.lit(" items from warehouse to shelf"))).otherwise(F.col("notes"))
    rows = accepted.select(
        F.lit("Transfer").alias("transaction_type"), "product_id", "batch_id",
        F.col("quantity").cast("int").alias("quantity"), F.lit(None).cast("long").alias("reference_id"),
        F.col("user_id").alias("created_by_id"), F.col("ts").alias("created_at"),
        note.alias("notes"), "seq")
    return assign_keys(rows, "transaction_id", ledger, writer="transfer").select(*ledger.columns)


def post_shelf_transfers(transfers: DataFrame, inventory: DataFrame, batches: DataFrame,
                         ledger: DataFrame, materialize: Materialize = lazy) -> TransferPosting:
    """Post de-duplicated transfer requests (one row per seq)."""
    req = transfers.select("seq", "ts", "product_id", "quantity", "notes", "user_id")
    primary = primary_inventory(inventory.join(req.select("product_id").distinct(),
                                               "product_id", "left_semi"))
    req = req.join(primary.select("product_id", "store_id", "quantity_on_hand",
                                  F.col("quantity_stored").alias("_stored")), "product_id", "left")
    pre = (F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad quantity"))
           .when(F.col("store_id").isNull(), F.lit("no inventory")))
    req = req.withColumn("_pre", pre)
    live = could_fit(req.filter(F.col("_pre").isNull()), ["product_id"], F.coalesce("_stored", F.lit(0)))

    live_products = live.select("product_id", "store_id").distinct()
    state = (primary.join(live_products.select("product_id"), "product_id", "left_semi")
             .select("product_id", F.lit(_STATE).alias("kind"), F.lit(None).cast("long").alias("seq"),
                     F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("long").alias("batch_id"),
                     F.lit(None).cast("timestamp_ntz").alias("expiry_date"),
                     F.lit(None).cast("int").alias("remaining"),
                     F.coalesce("quantity_stored", F.lit(0)).cast("int").alias("stored"),
                     F.col("quantity_on_hand").cast("int").alias("on_hand")))
    cand = (batches.filter((F.col("status") == "Active") & (F.col("remaining_quantity") >= 1))
            .join(live_products, ["product_id", "store_id"], "left_semi")
            .select("product_id", F.lit(_BATCH).alias("kind"), F.lit(None).cast("long").alias("seq"),
                    F.lit(None).cast("int").alias("quantity"), "batch_id", "expiry_date",
                    F.col("remaining_quantity").alias("remaining"),
                    F.lit(None).cast("int").alias("stored"), F.lit(None).cast("int").alias("on_hand")))
    asks = live.select("product_id", F.lit(_REQUEST).alias("kind"), "seq", "quantity",
                       F.lit(None).cast("long").alias("batch_id"),
                       F.lit(None).cast("timestamp_ntz").alias("expiry_date"),
                       F.lit(None).cast("int").alias("remaining"),
                       F.lit(None).cast("int").alias("stored"), F.lit(None).cast("int").alias("on_hand"))
    events = (state.unionByName(cand).unionByName(asks)
              .repartition("product_id")
              .sortWithinPartitions("product_id", "kind", F.col("expiry_date").asc_nulls_first(),
                                    "batch_id", "seq")
              # Non-null integers only, so pandas keeps them as int64.
              .select("product_id", "kind",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("seq", "quantity", "batch_id", "remaining", "stored", "on_hand")],
                      F.col("on_hand").isNull().alias("on_hand_null")))
    folded = events.mapInPandas(_fold, FOLD_SCHEMA)

    results = materialize(req.join(folded, "seq", "left")
               .select("seq",
                       F.when(F.col("_pre").isNotNull(), F.lit("rejected"))
                       .otherwise(F.coalesce("status", F.lit("rejected"))).alias("status"),
                       F.coalesce("_pre", F.when(F.col("status").isNull(), F.lit(TOO_LITTLE)), "reason").alias("reason"),
                       "product_id", "store_id", "quantity", "batch_id", "stored_after",
                       "on_hand_after", "ts", "notes", "user_id"))
    accepted = results.filter(F.col("status") == "accepted")

    moved = (accepted.groupBy("product_id", "store_id")
             .agg(F.sum(F.col("quantity").cast("long")).alias("_moved"), F.max_by("ts", "seq").alias("_ts")))
    inventory_out = (inventory.join(moved, ["product_id", "store_id"], "left")
                     .select("inventory_id", "product_id", "store_id",
                             (F.col("quantity_on_hand") + F.coalesce("_moved", F.lit(0)))
                             .cast("int").alias("quantity_on_hand"),
                             F.when(F.col("_moved").isNotNull(),
                                    F.coalesce("quantity_stored", F.lit(0)) - F.col("_moved"))
                             .otherwise(F.col("quantity_stored")).cast("int").alias("quantity_stored"),
                             F.coalesce("_ts", "last_updated").alias("last_updated")))
    drawn = (accepted.filter(F.col("batch_id").isNotNull()).groupBy("batch_id")
             .agg(F.sum(F.col("quantity").cast("long")).alias("_drawn")))
    batches_out = (batches.join(drawn, "batch_id", "left")
                   .withColumn("remaining_quantity",
                               (F.col("remaining_quantity") - F.coalesce("_drawn", F.lit(0))).cast("int"))
                   .select(*batches.columns))
    ledger_out = transfer_ledger(accepted, ledger)
    rejects = results.filter(F.col("status") == "rejected").select("seq", "reason")
    return TransferPosting(results.select(*RESULT_COLUMNS), inventory_out, batches_out,
                           ledger_out, rejects)
