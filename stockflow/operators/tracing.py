"""Recall tracing: which sales were served from which received batch.

Sales take their units one after another, each from the batch that expires first among those
that are in the store and still good. Every sale prefers the same batch, so the history can be
settled batch by batch instead of sale by sale: lay all units that a store sold of a product on
one line, in the order of sale. A batch may serve the stretch of that line that was sold between
its receipt and its expiry, and takes the first units of it that no batch before it has taken.

Positions on the line are running sums and the sales under a batch's stretches an ordered
lookup; both split a busy product over many tasks. Only the batches are dealt with in sequence.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.scan import block, running
from stockflow.functions.stages import Materialize, lazy

SHELF = ["product_id", "store_id"]
ENDLESS = (1 << 63) - 1
RECEIPT, EXPIRY, SALE = 0, 1, 2


class Line:
    """The parts of a line that are taken, as separate stretches in order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def take(self, start: int, end: int, units: int) -> list[tuple[int, int]]:
        """Take the first ``units`` free places between ``start`` and ``end``; return them as stretches."""
        first = at = bisect_left(self.ends, start)
        taken, place = [], start
        while units and place < end:
            free = min(end, self.starts[at] if at < len(self.starts) else ENDLESS) - place
            if free > 0:
                taken.append((place, place + min(free, units)))
                units -= min(free, units)
                place = taken[-1][1]
            if at == len(self.starts) or self.starts[at] > place:
                break
            place, at = max(place, self.ends[at]), at + 1
        if taken:
            # Everything from the first stretch touched up to the last place taken is now in one piece.
            last = bisect_right(self.starts, taken[-1][1])
            low = min([taken[0][0], *self.starts[first:last][:1]])
            high = max([taken[-1][1], *self.ends[first:last][-1:]])
            self.starts[first:last], self.ends[first:last] = [low], [high]
        return taken


def _serve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each batch its stretches; rows come by shelf and, within it, in the order of preference."""
    shelf, line = None, Line()
    for frame in frames:
        out = []
        for product, store, batch, start, end, units in frame.itertuples(index=False, name=None):
            if (product, store) != shelf:
                shelf, line = (product, store), Line()
            out += [(product, store, batch, a, b) for a, b in line.take(start, end, units)]
        yield pd.DataFrame(out, columns=[*SHELF, "batch_id", "start", "end"])


def sold_units(invoices: DataFrame) -> DataFrame:
    """Units per sale and product; lines without a product or with less than one unit don't count."""
    lines = (invoices.filter(F.col("invoice_type") == "Sale")
             .select("invoice_id", "invoice_date", "store_id", "customer_id", F.explode("lines").alias("l"))
             .filter(F.col("l.product_id").isNotNull() & (F.col("l.quantity") >= 1)))
    return (lines.groupBy("invoice_id", F.col("l.product_id").alias("product_id"), "store_id", "invoice_date", "customer_id")
            .agg(F.sum(F.col("l.quantity").cast("long")).alias("units")))


def trace_batches(batches: DataFrame, invoices: DataFrame, materialize: Materialize = lazy) -> DataFrame:
    """One row per sale, product and batch that served it, with the units taken.

    Sales go by date, then invoice id. Batches without an expiry date are used up first, ties go
    to the lowest batch id. Units that no batch can serve are in no row.
    """
    none = F.lit(None).cast("long")
    received = batches.filter((F.col("received_quantity") >= 1) & F.col("received_date").isNotNull())
    mark = lambda kind, when: received.select(
        *SHELF, F.col(when).alias("at"), F.lit(kind).alias("kind"), F.col("batch_id").alias("id"), none.alias("units"), none.alias("customer_id"))
    sales = sold_units(invoices).join(received.select(*SHELF).distinct(), SHELF, "left_semi").select(
        *SHELF, F.col("invoice_date").alias("at"), F.lit(SALE).alias("kind"), F.col("invoice_id").alias("id"), "units", "customer_id")
    history = sales.unionByName(mark(RECEIPT, "received_date")).unionByName(mark(EXPIRY, "expiry_date").filter("at is not null"))
    # ``sold``: units sold up to and with a sale, or before a batch came or expired.
    line = materialize(running(history, SHELF, [F.col("at"), F.col("kind"), F.col("id")], [F.date_trunc("month", "at")],
                               "units", "sum", out="sold"))

    spans = line.filter(F.col("kind") != SALE).groupBy(F.col("id").alias("batch_id")).agg(
        F.max(F.when(F.col("kind") == RECEIPT, F.col("sold"))).alias("start"),
        F.coalesce(F.max(F.when(F.col("kind") == EXPIRY, F.col("sold"))), F.lit(ENDLESS)).alias("end"))
    waiting = (received.join(spans.filter(F.col("start") < F.col("end")), "batch_id").repartition(*SHELF)
               .sortWithinPartitions(*SHELF, F.col("expiry_date").asc_nulls_first(), "batch_id")
               .select(*SHELF, "batch_id", "start", "end", F.col("received_quantity").cast("long").alias("units")))
    served = materialize(waiting.mapInPandas(_serve, "product_id long, store_id long, batch_id long, start long, end long"))

    # A sale and a stretch overlap from where the later of them starts to where the first of them ends.
    sale = F.struct(F.col("sold").alias("end"), F.col("id").alias("invoice_id"), "customer_id")
    stretch = F.struct("end", "batch_id")
    starts = (line.filter(F.col("kind") == SALE).select(*SHELF, (F.col("sold") - F.col("units")).alias("at"), "kind", sale.alias("sale"))
              .unionByName(served.select(*SHELF, F.col("start").alias("at"), F.lit(SALE + 1).alias("kind"), stretch.alias("stretch")),
                           allowMissingColumns=True))
    order = [F.col("at"), F.col("kind")]
    for item in ("sale", "stretch"):
        starts = running(starts, SHELF, order, [block("at")], item, "last", out=f"latest_{item}")
    units = F.least("latest_sale.end", "latest_stretch.end") - F.col("at")
    return (starts.filter(F.col("latest_sale").isNotNull() & F.col("latest_stretch").isNotNull()).withColumn("units", units).filter("units > 0")
            .groupBy(F.col("latest_sale.invoice_id").alias("invoice_id"), "product_id", F.col("latest_stretch.batch_id").alias("batch_id"),
                     "store_id", F.col("latest_sale.customer_id").alias("customer_id"))
            .agg(F.sum("units").alias("units"))
            .select("invoice_id", "product_id", "batch_id", "store_id", "customer_id", "units"))
