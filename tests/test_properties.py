"""Properties that must hold whatever the data or the partitioning."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthlens.functions.numeric import round_half_up_ratio
from growthlens.functions.vectors import cosine
from growthlens.plans import activity, profiles
from tests.compare import rows_of


def test_feature_table_does_not_depend_on_shuffle_partitions(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of([tuple(r) for r in profiles.user_feature_table(spark, sf01).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of([tuple(r) for r in profiles.user_feature_table(spark, sf01).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_monthly_series_add_up_to_the_year(spark, sf01):
    series = activity.monthly_activity_series(spark, sf01).select(
        "user_id", "kind", F.aggregate("months", F.lit(0).cast("bigint"), lambda a, v: a + v).alias("total"))
    months = (activity.monthly_period_counts(spark, sf01)
              .filter(F.substring("month", 1, 4) == "2015").filter(F.col("kind") != "follow")
              .groupBy("user_id", "kind").agg(F.sum("n").alias("total")))
    assert rows_of([tuple(r) for r in series.collect()]) == rows_of([tuple(r) for r in months.collect()])


vectors = st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=3, max_size=3)


@settings(max_examples=25, deadline=None)
@given(vectors, vectors)
def test_cosine_is_symmetric_and_bounded(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
    ab, ba = df.select(cosine("a", "b"), cosine("b", "a")).first()
    if all(x == 0 for x in a) or all(x == 0 for x in b):
        assert ab is None and ba is None
    elif ab is not None:
        assert math.isclose(ab, ba, rel_tol=1e-12, abs_tol=1e-12) and -1 - 1e-9 <= ab <= 1 + 1e-9


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "t long, c long")
    got = [r[0] for r in df.select(round_half_up_ratio("t", "c")).collect()]
    want = [int((Decimal(t) / Decimal(c)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for t, c in pairs]
    assert got == want
