"""Physical-plan properties the jobs rely on at scale: scans read only the
columns used, aggregations combine map-side before shuffling, and the
feature table joins the cohort without reshuffling the rollup."""

from __future__ import annotations

import re

from growthlens.plans import activity, profiles


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_totals_prune_columns_and_aggregate_before_the_shuffle(spark, sf01, capsys):
    plan = _plan(activity.activity_totals(spark, sf01), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("ts" not in s and "blog_id" not in s for s in schemas)
    assert "partial_count" in plan


def test_feature_table_reads_no_object_ids(spark, sf01, capsys):
    plan = _plan(profiles.user_feature_table(spark, sf01), capsys)
    blocks = [b for b in plan.split("\n\n") if "browse_log" in b and "ReadSchema" in b]
    schemas = [re.search(r"ReadSchema: (struct<[^>]*>)", b).group(1) for b in blocks]
    assert schemas and all("blog_id" not in s for s in schemas)
    assert plan.count("partial_sum") >= 1


def test_quality_report_scans_each_log_once(spark, sf01, capsys):
    plan = _plan(activity.activity_quality_report(spark, sf01), capsys)
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)
    assert len(scans) == 5


def test_quality_report_holds_narrow_rows_of_logs_with_one_kind(spark, sf01, capsys):
    plan = _plan(activity.activity_quality_report(spark, sf01), capsys)
    narrow = re.findall(r"^Keys \[3\]: \[user_id#\d+, object_id#\d+, ts#\d+\]", plan, flags=re.M)
    assert len(narrow) == 4  # before and after the shuffle, for posts and page views
