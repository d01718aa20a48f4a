"""Text formats, blog-text operators and the streaming and incremental jobs
(all small inputs are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthlens.operators import text as txt
from growthlens.plans import activity, attributes, roundtrips
from growthlens.session import scratch_path
from growthlens.sources.activity import activity_rows
from growthlens.sources.tables import read_table
from growthlens.sources.textformats import read_libsvm, read_dense_lines, write_libsvm
from growthlens.streaming import activity_streams as streams
from growthlens.streaming.upsert import TotalsTable
from tests.compare import rows_of
from tests.conftest import duck


def test_libsvm_line_has_every_index_and_four_decimals(spark):
    df = spark.createDataFrame([(1.0, [0.5, 0.0, 2.123456])], "label double, features array<double>")
    path = scratch_path(spark, "libsvm-test")
    write_libsvm(df, path, decimals=4)
    assert spark.read.text(path).collect()[0].value == "1.0 1:0.5 2:0 3:2.1235"
    back = read_libsvm(spark, path, num_features=3).collect()[0]
    assert back.label == 1.0 and back.features == [0.5, 0.0, 2.1235]
    with pytest.raises(Exception):
        write_libsvm(df, path, decimals=4)


def test_dense_lines_accept_runs_of_spaces(spark):
    path = scratch_path(spark, "dense-test")
    spark.createDataFrame([("0.0031, 1250  1 0 ",)], "value string").write.text(path)
    row = read_dense_lines(spark, path).collect()[0]
    assert row.label == 0.0031 and row.features == [1250.0, 1.0, 0.0]


def test_dense_round_trip_returns_the_feature_table(spark, sf01):
    back = roundtrips.dense_lines_round_trip(spark, sf01)
    assert back.count() == 203
    assert all(len(r.features) == 93 for r in back.collect())


def test_scoring_export_fails_naming_missing_ids(spark, tmp_path):
    src = tmp_path / "tables"
    src.mkdir()
    # Three scoring lines (one id twice) and one id without attributes.
    spark.createDataFrame([(1, "U3"), (2, "U1"), (3, "U3"), (4, "U9")], "line_no long, user_id string") \
        .write.parquet(str(src / "scoring_ids.parquet"))
    spark.createDataFrame([("U1 1 2",), ("U3 4 5",)], "line string").write.parquet(str(src / "attribute_lines.parquet"))
    with pytest.raises(ValueError, match="U9"):
        attributes.scoring_rows(spark, str(src))
    spark.createDataFrame([(1, "U3"), (2, "U1"), (3, "U3")], "line_no long, user_id string") \
        .write.mode("overwrite").parquet(str(src / "scoring_ids.parquet"))
    rows = attributes.export_scoring_attributes(spark, str(src)).orderBy("line_no").collect()
    assert [(r.line_no, r.user_id, r.label) for r in rows] == [(1, "U3", 0.0), (2, "U1", 0.0), (3, "U3", 0.0)]


def test_tokens_skip_the_title_and_keep_case(spark):
    df = spark.createDataFrame([("a", "Title\nA b\n\nc"), ("b", "Only a title"), ("c", "T\n x\tY  é")],
                               "id string, text string")
    got = {r.id: r.tokens for r in txt.tokenize(df, "id").collect()}
    assert got == {"a": ["A", "b", "c"], "b": [], "c": ["x\tY", "é"]}


def test_mean_vectors_count_unknown_tokens(spark):
    docs = spark.createDataFrame([("d1", ["a", "zz"]), ("d2", [])], "id string, tokens array<string>")
    vectors = spark.createDataFrame([("a", [2.0, 0.0, 4.0])], "word string, vector array<double>")
    got = {r.id: r.vector for r in txt.mean_token_vectors(docs, vectors, "id", 3).collect()}
    assert got == {"d1": [1.0, 0.0, 2.0], "d2": [0.0, 0.0, 0.0]}


def test_cosine_against_query_skips_the_query(spark):
    docs = spark.createDataFrame([("a", [1.0, 0.0], 1), ("b", [2.0, 0.0], 1), ("c", [0.0, 1.0], 1),
                                  ("d", [-1.0, 0.0], 1), ("e", [0.0, 0.0], 0)],
                                 "id string, vector array<double>, n_tokens int")
    got = {r.id: r.cosine for r in txt.cosine_against_query(docs, "id", query_filter=F.col("n_tokens") > 0).collect()}
    assert got == {"b": 1.0, "c": 0.0, "d": -1.0, "e": None}


def test_stream_survives_restart_with_new_files(spark, sf01):
    landing = scratch_path(spark, "landing")
    work = scratch_path(spark, "stream-work")
    posts = read_table(spark, sf01, "post_log")
    first = F.abs(F.hash("blog_id", "ts")) % 2 == 0
    posts.filter(first).write.parquet(f"{landing}/part1")
    folders = {"post_log": (f"{landing}/*", None)}
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    streams.run_to_end(streams.totals_aggregate(streams.activity_stream(spark, folders)), table, ckpt, "t1")
    posts.filter(~first | first.isNull()).write.parquet(f"{landing}/part2")
    streams.run_to_end(streams.totals_aggregate(streams.activity_stream(spark, folders)), table, ckpt, "t2")
    streams.run_to_end(streams.totals_aggregate(streams.activity_stream(spark, folders)), table, ckpt, "t3")
    got = streams.totals_table(spark, table)
    want = duck(sf01).execute("SELECT user_id, 'post', count(*) FROM post_log GROUP BY user_id").fetchall()
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(want)


def test_streamed_browse_days_equal_batch(spark, sf01):
    streamed = streams.stream_active_browse_days(spark, sf01)
    batch = (activity.active_period_counts(spark, sf01).filter("active_browse_days > 0")
             .select("user_id", F.col("active_browse_days").alias("active_days")))
    assert rows_of([tuple(r) for r in streamed.collect()]) == rows_of([tuple(r) for r in batch.collect()])


def test_upsert_ignores_a_reapplied_batch(spark, sf01):
    table = TotalsTable(spark, scratch_path(spark, "totals"))
    rows = activity_rows(spark, sf01, kinds=["post"])
    assert table.apply("b1", rows) is True
    first = table.read().agg(F.sum("n")).collect()[0][0]
    assert table.apply("b1", rows) is False
    assert table.read().agg(F.sum("n")).collect()[0][0] == first == rows.count()
