"""Exports of attribute rows parse the attribute lines once and report on them."""

from __future__ import annotations

import pytest

from growthlens.plans import attributes
from growthlens.sources.attributes import EXPECTED_WIDTH


def tables(spark, folder, lines, growth):
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{folder}/attribute_lines.parquet")
    spark.createDataFrame(growth, "user_id string, growth double").write.parquet(f"{folder}/growth_targets.parquet")
    return str(folder)


FULL = " ".join(["1"] * EXPECTED_WIDTH)


def test_training_export_reports_odd_widths(spark, tmp_path):
    data = tables(spark, tmp_path, [f"A {FULL}", "B 1 2 3", "B 1 2", "B 1 2", "C 5", "D 5"],
                  [("A", 0.001), ("B", 0.005), ("C", None)])
    rows = attributes.export_training_attributes(spark, data, str(tmp_path / "out"))
    assert {r.user_id: len(r.features) for r in rows.collect()} == {"A": EXPECTED_WIDTH, "B": 3}
    report = spark.read.parquet(str(tmp_path / "out/width_report")).collect()
    assert [(r.user_id, r.width, r.bad_lines) for r in report] == [("B", 2, 3)]
    assert spark.read.text(str(tmp_path / "out/libsvm")).count() == 2


@pytest.mark.parametrize("export", [attributes.export_training_attributes, attributes.export_tier_attributes])
def test_returned_rows_are_not_parsed_again(spark, tmp_path, export):
    data = tables(spark, tmp_path, ["A 1 2"], [("A", 0.001)])
    assert not any("attribute_lines" in path for path in export(spark, data, str(tmp_path / "out")).inputFiles())


@pytest.mark.parametrize("growth, expected", [
    ([("A", 0.002), ("B", 0.01), ("C", 0.02)], [(0, 0, None, None), (1, 2, 0.002, 0.01), (2, 1, 0.02, 0.02)]),
    ([], [(t, 0, None, None) for t in range(3)])])
def test_tiers_are_counted_while_written(spark, tmp_path, growth, expected):
    data = tables(spark, tmp_path, ["A 1", "B 2", "C 3"], growth)
    found = attributes.split_by_tier(spark, data, str(tmp_path / "out"))
    assert [tuple(r) for r in found.orderBy("tier").collect()] == expected
