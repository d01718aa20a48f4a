"""The stored totals table: each batch counts once and rewrites only what it touches."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from growthlens.streaming.upsert import TotalsTable


def batch(spark, rows):
    return spark.createDataFrame(rows, "user_id string, kind string")


def totals(table):
    return {(r.user_id, r.kind): r.n for r in table.read().collect()}


def test_batches_add_up_and_count_once(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path / "t"), n_parts=8)
    assert totals(table) == {}
    # One user holds a third of all rows.
    first = [(f"U{i % 40}", "post") for i in range(200)] + [("U0", "browse")] * 100
    second = [(f"U{i}", "post") for i in range(30, 60)]
    assert table.apply("a", batch(spark, first)) and table.apply("b", batch(spark, second))
    assert not table.apply("a", batch(spark, first)) and not table.apply("b", batch(spark, first))
    assert totals(table) == Counter(first + second)


def test_a_batch_of_one_user_rewrites_one_part(spark, tmp_path):
    root = tmp_path / "t"
    table = TotalsTable(spark, str(root), n_parts=8)
    rows = [(f"U{i}", "post") for i in range(100)]
    table.apply("all", batch(spark, rows))
    before = set(root.glob("data/*/part=*"))
    assert len(before) == 8
    # The stored number of parts holds, whatever a later job asks for.
    TotalsTable(spark, str(root), n_parts=3).apply("one", batch(spark, [("U7", "post")] * 5))
    assert len(set(root.glob("data/*/part=*")) - before) == 1
    assert totals(table) == Counter(rows + [("U7", "post")] * 5)


def test_an_empty_batch_and_an_unfinished_one_change_nothing(spark, tmp_path):
    root = tmp_path / "t"
    table = TotalsTable(spark, str(root), n_parts=4)
    assert table.apply("none", batch(spark, []))
    assert not table.apply("none", batch(spark, [("U1", "post")]))
    assert totals(table) == {}
    table.apply("a", batch(spark, [("U1", "post")]))
    # What a job leaves that stopped before its log row.
    part = next(Path(root).glob("data/*/part=*")).name
    spark.createDataFrame([("U1", "post", 99)], "user_id string, kind string, n long").write.parquet(
        f"{root}/data/v000003-stopped/{part}")
    assert totals(table) == {("U1", "post"): 1}
    table.apply("b", batch(spark, [("U1", "post")]))
    assert totals(table) == {("U1", "post"): 2}
