"""Inputs at the edge of what the jobs promise."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from growthlens.functions.numeric import round4, round_half_up_ratio
from growthlens.functions.periods import parse_wall_clock
from growthlens.functions.vectors import cosine
from growthlens.operators.activity import quality_report
from growthlens.operators.features import scale_features
from growthlens.plans import activity, attributes
from growthlens.sources.activity import SOURCES
from growthlens.sources.tables import SCHEMAS, read_table
from growthlens.streaming import activity_streams as streams


def value(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


def test_half_up_ratio_of_millions(spark):
    assert value(spark, round_half_up_ratio(F.lit(2_499_999), F.lit(5_000_000))) == 0
    assert value(spark, round_half_up_ratio(F.lit(2_500_000), F.lit(5_000_000))) == 1


def test_infinite_values_stay(spark):
    assert value(spark, round4(F.lit(float("-inf")))) == float("-inf")
    assert value(spark, round4(F.lit(0.5))) == 0.5


def test_cosine_stays_in_range(spark):
    v = F.array(F.rand(1), F.rand(2), F.rand(3))
    rows = spark.range(20_000).select(v.alias("v")).select(cosine("v", "v").alias("c"))
    assert rows.agg(F.max("c")).first()[0] <= 1
    assert value(spark, cosine(F.array(F.lit(1.0)), F.array(F.lit(1.0), F.lit(2.0)))) is None


def test_no_second_sixty(spark):
    assert value(spark, parse_wall_clock(F.lit("2015-01-01 00:00:60"))) is None
    assert value(spark, parse_wall_clock(F.lit("2015-01-01 00:00:59"))) == datetime.datetime(2015, 1, 1, 0, 0, 59)


def activity_logs(spark, folder, **rows):
    for name in SOURCES:
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_unreadable_times_have_folders_of_their_own(spark, tmp_path):
    """Invented rows: missing, malformed and impossible times, a repeated row, and kinds that look like numbers or are missing."""
    good, bad = "2015-03-01 10:00:00", "2015-02-30 10:00:00"
    logs = {"post_log": [("u1", "b1", good), ("u1", "b1", good), ("u1", "b2", None)],
            "browse_log": [("u2", "b1", "20150301 10:00:00"), ("u2", "b1", good)],
            "reaction_log": [("01", "u1", "b1", good), ("01", "u3", "b1", bad), (None, "u3", "b1", "soon")],
            "social_log": [("2", "u1", "u2", good)]}
    data = activity_logs(spark, tmp_path / "logs", **logs)
    found = activity.load_activity_logs(spark, data, str(tmp_path / "out"))
    assert dict(found.dtypes) == {"kind": "string", "user_id": "string", "object_id": "string", "ts": "string", "event_time": "timestamp_ntz"}
    assert sorted((r.kind or "", r.user_id, r.object_id, r.ts or "", r.event_time is None) for r in found.collect()) == [
        ("", "u3", "b1", "soon", True), ("01", "u1", "b1", good, False), ("01", "u3", "b1", bad, True), ("2", "u2", "u1", good, False),
        ("browse", "u2", "b1", good, True), ("browse", "u2", "b1", "20150301 10:00:00", False),
        ("post", "u1", "b1", good, False), ("post", "u1", "b1", good, False), ("post", "u1", "b2", "", True)]
    quarantine = sorted((r.source, r.ts or "") for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect())
    assert quarantine == [("browse_log", good), ("post_log", ""), ("reaction_log", bad), ("reaction_log", "soon")]
    files = list((tmp_path / "out/activity").glob("kind=*/readable=false/*.parquet"))
    assert spark.read.parquet(*map(str, files)).count() == len(quarantine)


def test_quality_report_of_odd_rows(spark):
    """Invented rows: repeats, missing values, and a log and kinds that the site doesn't have."""
    good = "2015-03-01 10:00:00"
    rows = [("post_log", "post", "u1", "b1", good), ("post_log", "post", "u1", "b1", good), ("post_log", "draft", "u1", "b1", good),
            ("browse_log", "browse", None, "b9", None), ("browse_log", "browse", None, "b9", None), ("browse_log", "browse", "u1", None, "2014"),
            ("reaction_log", "browse", "u1", "b1", good), ("reaction_log", None, "u1", "b1", good), ("social_log", "follow", "u1", "u2", ""),
            ("other_log", "post", "u1", "b2", good), (None, "post", "u1", "b1", good)]
    logs = spark.createDataFrame(rows, "source string, kind string, user_id string, object_id string, ts string")
    found = quality_report(logs, spark.createDataFrame([("b1",), ("b1",), (None,)], "blog_id string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("post_log", "post", 2, 1, 0, 0, 0), ("post_log", "draft", 1, 0, 0, 0, 0), ("browse_log", "browse", 3, 1, 2, 1, 3),
        ("reaction_log", "browse", 1, 0, 0, 0, 0), ("reaction_log", None, 1, 0, 0, 0, 0), ("social_log", "follow", 1, 0, 0, 1, None),
        ("other_log", "post", 1, 0, 0, 0, 1), (None, "post", 1, 0, 0, 0, None)], key=repr)


def test_loading_empty_logs(spark, tmp_path):
    found = activity.load_activity_logs(spark, activity_logs(spark, tmp_path / "logs"), str(tmp_path / "out"))
    assert found.isEmpty() and spark.read.parquet(f"{tmp_path}/out/quarantine").isEmpty()


def test_scaling_an_empty_table(spark):
    assert scale_features(spark.createDataFrame([], "features array<double>")).isEmpty()


def test_scoring_export_is_in_list_order(spark, sf01):
    lines = [r.line_no for r in attributes.export_scoring_attributes(spark, sf01).collect()]
    assert lines == sorted(lines) and len(lines) > 1


def test_all_missing_scoring_ids_are_listed(spark, tmp_path):
    ids = [(i, f"U{i:03}") for i in range(25)]
    spark.createDataFrame(ids, "line_no bigint, user_id string").write.parquet(str(tmp_path / "scoring_ids.parquet"))
    spark.createDataFrame([("U999 1 2",)], "line string").write.parquet(str(tmp_path / "attribute_lines.parquet"))
    with pytest.raises(ValueError, match="25 scoring ids") as error:
        attributes.scoring_rows(spark, str(tmp_path))
    assert spark.read.parquet(str(error.value).split("listed in ")[1].split(";")[0]).count() == 25


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_part_files(spark, sf001, tmp_path, parts):
    for name in ("post_log", "browse_log", "reaction_log", "social_log"):
        read_table(spark, sf001, name).repartition(parts).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = streams.stream_activity_totals(spark, str(tmp_path))
    expected = activity.activity_totals(spark, sf001)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected.select(*found.columns)).isEmpty()
    assert not streams.stream_active_browse_days(spark, str(tmp_path)).isEmpty()
    assert not streams.stream_monthly_post_series(spark, str(tmp_path)).isEmpty()


def test_missing_logs_raise(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.stream_activity_totals(spark, str(tmp_path))
