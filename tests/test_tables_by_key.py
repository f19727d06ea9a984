"""Tables stored by key: an update rewrites the parts it changes and no others."""

from __future__ import annotations

from pathlib import Path

from stockflow.plans import posting
from stockflow.sources.tables import Tables, update_by_key, write_by_key


def files(folder: Path) -> dict[str, set[str]]:
    """Data files of each part."""
    return {part.name: {f.name for f in part.glob("*.parquet")} for part in folder.glob("key_parts=*/key_part=*")}


def test_one_row_rewrites_one_part(spark, tmp_path):
    path = tmp_path / "table"
    rows = spark.range(500).selectExpr("id", "id * 2 as amount")
    write_by_key(rows, str(path), "id", parts=16)
    before = files(path)
    update_by_key(str(path), spark.createDataFrame([(7, None)], "id long, amount long"), "id")
    after = files(path)
    assert len(before) == len(after) == 16
    assert sum(before[part] != after[part] for part in before) == 1
    update_by_key(str(path), spark.createDataFrame([(500, 1), (8, 3)], "id long, amount long"), "id")
    stored = sorted(tuple(r) for r in spark.read.parquet(str(path)).select("id", "amount").collect())
    assert stored == [(k, {7: None, 8: 3, 500: 1}.get(k, 2 * k)) for k in range(501)]


def test_no_table_and_no_changes(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.createDataFrame([(1, 2)], "id long, amount long")
    update_by_key(path, rows, "id")
    before = files(Path(path))
    update_by_key(path, rows.limit(0), "id")
    assert files(Path(path)) == before
    assert [tuple(r)[:2] for r in spark.read.parquet(path).collect()] == [(1, 2)]


def test_stock_after_sales_equals_the_whole_table(spark, sf0001, tmp_path):
    stock, given = str(tmp_path / "stock"), Tables(spark, sf0001).inventory
    write_by_key(given, stock, "inventory_id", parts=8)
    wanted = posting.inventory_after_sales(spark, sf0001)
    for _ in range(2):
        posting.update_stock_after_sales(spark, sf0001, stock)
        stored = spark.read.parquet(stock).select(*wanted.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, wanted.collect()))
