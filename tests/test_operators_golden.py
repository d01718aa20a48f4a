"""Boundary and malformed-input cases for the operators, on small frames
built here (ids, stamps and values are made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from growthlens.functions.numeric import format4, round4, round_half_up_ratio
from growthlens.functions.periods import COMPACT, ISO, parse_wall_clock, written_day, written_month
from growthlens.functions.tiers import export_label, growth_tier
from growthlens.functions.vectors import cosine
from growthlens.operators import activity as act
from growthlens.operators import profile as prof
from growthlens.sources.activity import normalize_log
from growthlens.sources.attributes import parse_attribute_lines, width_report


def test_growth_tiers_and_export_rule(spark):
    df = spark.createDataFrame([(0.0019,), (0.002,), (0.005,), (0.01,), (0.0101,), (None,), (float("nan"),)],
                               "g double")
    rows = df.select(growth_tier("g").alias("t"), export_label("g").alias("e")).collect()
    assert [r.t for r in rows] == [0, 1, 1, 1, 2, None, None]
    assert [r.e for r in rows] == [0.0, None, 1.0, 2.0, 2.0, None, None]


def test_written_periods_both_layouts(spark):
    df = spark.createDataFrame([("2015-03-17 09:00:00", "20150317 09:00:00"), (None, None)], "iso string, c string")
    rows = df.select(written_month("iso", ISO).alias("m1"), written_day("iso", ISO).alias("d1"),
                     written_month("c", COMPACT).alias("m2"), written_day("c", COMPACT).alias("d2")).collect()
    assert tuple(rows[0]) == ("2015-03", "2015-03-17", "2015-03", "2015-03-17")
    assert tuple(rows[1]) == (None, None, None, None)


def test_wall_clock_parsing_rejects_bad_stamps(spark):
    df = spark.createDataFrame([("2015-02-28 23:59:59",), ("2015-02-30 00:00:00",), ("garbage",), (None,),
                                ("20150228 23:59:59",)], "ts string")
    got = [r[0] for r in df.select(parse_wall_clock("ts", ISO)).collect()]
    assert got[0].isoformat() == "2015-02-28T23:59:59"
    assert got[1:] == [None, None, None, None]
    compact = df.select(parse_wall_clock("ts", COMPACT)).collect()
    assert compact[4][0].isoformat() == "2015-02-28T23:59:59"


def test_four_decimal_rounding_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(0.00015,), (0.00025,), (0.03125,), (-0.00001,), (2.123456,)], "x double")
    rows = df.select(format4("x").alias("s"), round4("x").alias("r")).collect()
    assert [r.s for r in rows] == ["0.0001", "0.0003", "0.0312", "-0", "2.1235"]
    assert [r.r for r in rows][:3] == [0.0001, 0.0003, 0.0312]


def test_round_half_up_ratio(spark):
    df = spark.createDataFrame([(5, 2), (4, 3), (0, 1), (7, 0)], "t long, c long")
    assert [r[0] for r in df.select(round_half_up_ratio("t", "c")).collect()] == [3, 1, 0, None]


def _posts(spark, rows):
    raw = spark.createDataFrame(rows, "user_id string, blog_id string, ts string")
    return normalize_log(raw, "post_log")


def test_active_months_and_monthly_series(spark):
    rows = [("U1", f"D{i}", f"2015-01-0{i % 9 + 1} 10:00:00") for i in range(3)]
    rows += [("U1", f"D1{i}", f"2015-02-0{i % 9 + 1} 10:00:00") for i in range(4)]
    rows += [("U1", f"D2{i}", f"2015-03-0{i % 9 + 1} 10:00:00") for i in range(5)]
    rows += [("U1", "D99", None)]
    activity = _posts(spark, rows)
    active = act.active_periods(activity).collect()
    assert sorted(r.period for r in active) == ["2015-02", "2015-03"]
    assert act.active_period_counts(act.active_periods(activity)).collect()[0].active_post_months == 2
    series = act.monthly_series(activity).collect()[0]
    assert series.months == [3, 4, 5] + [0] * 9


def test_social_rows_are_credited_to_the_second_field(spark):
    raw = spark.createDataFrame([("follow", "U0000002", "U0000001", None)],
                                "kind string, src_user string, dst_user string, ts string")
    totals = act.activity_totals(normalize_log(raw, "social_log")).collect()
    assert [(r.user_id, r.kind, r.n) for r in totals] == [("U0000001", "follow", 1)]


def test_post_lengths_drop_unmatched_rows_and_round_half_up(spark):
    posts = spark.createDataFrame([("U1", "D1"), ("U1", "D2"), ("U1", "D3")], "user_id string, blog_id string")
    lengths = spark.createDataFrame([("D1", 2), ("D2", 3), ("D9", 100), ("D3", None)], "blog_id string, words long")
    assert sorted(r.blog_id for r in prof.post_word_pairs(posts, lengths).collect()) == ["D1", "D2", "D3"]
    stats = prof.post_word_stats(posts, lengths).collect()[0]
    assert (stats.posts, stats.total_words, stats.avg_words) == (2, 5, 3)


def test_feature_table_fills_zeros_and_keeps_each_kind_series(spark):
    users = spark.createDataFrame([("U1", 0.005), ("U2", 0.02)], "user_id string, growth double")
    posts_raw = spark.createDataFrame([("U1", "D1", "2015-01-05 10:00:00")], "user_id string, blog_id string, ts string")
    views_raw = spark.createDataFrame([("U1", "D1", "20150203 10:00:00"), ("U1", "D1", "20150204 10:00:00")],
                                      "user_id string, blog_id string, ts string")
    activity = normalize_log(posts_raw, "post_log").unionByName(normalize_log(views_raw, "browse_log"))
    lengths = spark.createDataFrame([("D1", 10)], "blog_id string, words long")
    table = {r.user_id: r for r in prof.user_summary(users, activity, posts_raw, lengths, with_series=True).collect()}
    assert table["U1"].post_m01 == 1 and table["U1"].browse_m01 == 0 and table["U1"].browse_m02 == 2
    assert table["U1"].avg_words == 10
    assert all(table["U2"][c] == 0 for c in prof.FEATURE_COLUMNS)
    assert len(prof.FEATURE_COLUMNS) == 93


def test_attribute_parsing_drops_empty_tokens_and_repeated_id(spark):
    lines = spark.createDataFrame([("U0000001 1  2 U0000001 3 ",), ("U2 " + " ".join(["1"] * 11),)], "line string")
    rows = parse_attribute_lines(lines).collect()
    assert rows[0].user_id == "U0000001" and rows[0].features == [1.0, 2.0, 3.0] and rows[0].width == 3
    report = width_report(parse_attribute_lines(lines), expected=3).collect()
    assert [(r.user_id, r.width, r.bad_lines) for r in report] == [("U2", 11, 1)]


def test_cosine_edge_cases(spark):
    df = spark.createDataFrame([([1.0, 0.0], [2.0, 0.0]), ([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [-1.0, 0.0]),
                                ([1.0, 0.0], [0.0, 0.0]), ([1.0, 0.0], [1.0, 0.0, 1.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(cosine("a", "b")).collect()]
    assert got[:3] == [1.0, 0.0, -1.0] and got[3] is None and got[4] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in got if v is not None)
