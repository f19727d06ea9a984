"""The written reference check against its own counts, and baskets on small rows."""

from __future__ import annotations

from stockflow.operators import analysis
from stockflow.plans import reporting
from stockflow.schemas import INVOICES


def test_written_orphans_agree_with_counts(spark, odd, tmp_path):
    reporting.write_reference_check(spark, odd, str(tmp_path))
    counts = {r.reference: r for r in spark.read.parquet(f"{tmp_path}/references").collect()}
    assert len(counts) == len(analysis.REFERENCES)
    orphans = spark.read.parquet(f"{tmp_path}/orphans").collect()
    assert orphans
    for name, row in counts.items():
        mine = [o.missing_key for o in orphans if o.reference == name]
        assert (len(mine), len(set(mine))) == (row.orphan_rows, row.orphan_keys)


def test_baskets_ignore_repeated_and_null_products(spark):
    def invoice(number, products, kind="Sale"):
        lines = None if products is None else [{"product_id": p} for p in products]
        return {"invoice_id": number, "invoice_type": kind, "lines": lines}

    rows = [invoice(1, [2, 1, 2, None]), invoice(2, [1]), invoice(3, None), invoice(4, []), invoice(5, [1, 2], "Return")]
    padded = [tuple(r.get(name) if name != "lines" or not r["lines"] else
                    [(None, x["product_id"], None, None, None, None) for x in r["lines"]] for name in INVOICES.names) for r in rows]
    out = analysis.products_bought_together(spark.createDataFrame(padded, INVOICES)).collect()
    assert [tuple(r) for r in out] == [(1, 2, 1, 2, 1, 1 * 4 / (2 * 1))]
