"""All postings of one log written together: every id stands once, and the ledger refers to its documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockflow.plans import posting
from stockflow.sources.tables import Tables


def test_no_two_documents_share_an_id(spark, sf0001, tmp_path):
    out = str(tmp_path / "books")
    posting.write_all_documents(spark, sf0001, out)
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in ("invoices", "ledger", "returns", "return_lines", "rejects")}
    for name, key in (("invoices", "invoice_id"), ("ledger", "transaction_id"), ("returns", "return_id")):
        assert tables[name].groupBy(key).count().filter("count > 1").isEmpty()

    given = Tables(spark, sf0001)
    summary = posting.post_all_documents(spark, sf0001)
    new_invoices = tables["invoices"].join(given.invoices.select("invoice_id"), "invoice_id", "left_anti")
    assert summary.filter("kind <> 'return'").count() == new_invoices.count() > 0
    rows = tables["ledger"].join(given.ledger.select("transaction_id"), "transaction_id", "left_anti")
    booked = rows.groupBy(F.lower("transaction_type").alias("kind"), F.col("reference_id").alias("document_id")).agg(
        F.count("*").alias("ledger_rows"), F.sum("quantity").alias("units"))
    wanted = summary.select(F.when(F.col("kind") == "purchase", "receipt").otherwise(F.col("kind")).alias("kind"), "document_id", "ledger_rows", "units")
    assert sorted(map(tuple, booked.collect())) == sorted(map(tuple, wanted.collect()))
    kinds = {"sale", "purchase", "return"}
    assert summary.count() + tables["rejects"].count() == given.requests.filter(F.col("kind").isin(*kinds)).select("seq").distinct().count()
