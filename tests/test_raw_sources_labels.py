"""Raw text readers and the label helpers, on small files and frames written
here (all ids and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthlens.operators import labels


def _write(path, lines):
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return str(path)


def test_time_bucket_grains(spark):
    df = spark.createDataFrame([(dt.datetime(2015, 3, 17, 9, 0), "20150317 09:00")], "t timestamp, raw string")
    row = (labels.time_bucket(labels.time_bucket(labels.time_bucket(df, "t", "month", "m"), "t", "day", "d"),
                              "raw", 8, "p").collect()[0])
    assert (row.m, row.d, row.p) == ("2015-03", "2015-03-17", "20150317")


def test_tier_filters_and_relabelling(spark):
    df = spark.createDataFrame([(g,) for g in (0.0019, 0.002, 0.005, 0.01, 0.0101, float("nan"))], "growth double")
    assert [r.growth for r in labels.filter_tier(df, 1).collect()] == [0.002, 0.005, 0.01]
    assert [r.growth for r in labels.filter_tier(df, 2).collect()] == [0.0101]
    relabelled = labels.relabel_by_tier(df).collect()
    assert [(r.growth, r.label) for r in relabelled] == [(0.0019, 0.0), (0.005, 1.0), (0.01, 2.0), (0.0101, 2.0)]
    assert [r.label for r in labels.shift_labels(spark.createDataFrame([(1.0,), (3.0,)], "label double")).collect()] \
        == [0.0, 2.0]


def test_check_width_and_labeled_vectors(spark):
    df = spark.createDataFrame([("U1", 1.0, [1.0, 2.0, 3.0]), ("U2", 0.0, [1.0] * 11), ("U3", 0.0, None)],
                               "user_id string, label double, f array<double>")
    assert sorted((r.user_id, r.width) for r in labels.check_width(df, "f", 3).collect()) == \
        [("U2", 11), ("U3", None)]
    ok = labels.to_labeled_vectors(df.filter("user_id = 'U1'"), "label", "f", width=3).collect()[0]
    assert list(ok.features.toArray()) == [1.0, 2.0, 3.0]
    with pytest.raises(Exception):
        labels.to_labeled_vectors(df.filter("user_id = 'U2'"), "label", "f", width=3).collect()
    cols = spark.createDataFrame([("U1", 2.0, 1, 5)], "user_id string, growth double, a long, b long")
    vec = labels.to_labeled_vectors(cols, "growth", ["a", "b"]).collect()[0]
    assert list(vec.features.toArray()) == [1.0, 5.0] and vec.label == 2.0
    assert labels.with_tier(cols).select(F.col("tier")).collect()[0].tier == 2


def test_command_line_lists_every_job():
    from growthlens.__main__ import jobs
    names = jobs()
    assert {"user_feature_table", "activity_totals", "stream_activity_totals",
            "incremental_activity_upsert", "document_similarity"} <= set(names)
