"""Growth predicted in two stages: first a user's tier, then the growth by a
regression of that tier; and a comparison with simpler and other models."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.functions.tiers import growth_tier
from growthlens.functions.vectors import dot
from growthlens.operators import models as mdl
from growthlens.operators.features import keyed_split
from growthlens.plans.attributes import fail_on_missing, growth_labelled_rows
from growthlens.plans.modelling import SEED
from growthlens.session import scratch_path
from growthlens.sources.attributes import EXPECTED_WIDTH, read_attribute_rows, width_report
from growthlens.sources.cohorts import scoring_lines


class TieredModel(NamedTuple):
    classifier: Any
    weights: DataFrame    # tier, weights: one row per tier of the training rows


def fit_tiered_growth(train: DataFrame, width: int = EXPECTED_WIDTH) -> TieredModel:
    """A tier classifier on all rows of (label = growth, features), and for each
    tier a regression on its rows alone."""
    train = train.withColumn("tier", growth_tier("label"))
    groups = mdl.grouped_gram_statistics(train, width, "tier")
    weights = mdl.weights_frame(train.sparkSession, [(tier, mdl.ridge_weights(stats)) for tier, stats in sorted(groups.items())], "tier int")
    return TieredModel(mdl.fit_decision_tree(train.withColumn("label", F.col("tier").cast("double")), seed=SEED), weights)


def predict_tiered_growth(model: TieredModel, rows: DataFrame) -> DataFrame:
    """Adds ``tier`` and ``prediction`` to rows with features."""
    tiers = mdl.predict(model.classifier, rows).withColumn("tier", F.col("prediction").cast("int")).drop("prediction")
    return tiers.join(F.broadcast(model.weights), "tier").withColumn("prediction", dot("features", "weights")).drop("weights")


def predict_growth_by_tier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tier and growth of every scoring line, in list order.

    Only attribute lines of the expected width are used, on both sides, and
    never cut or padded: a listed user without such a line gets nulls.  Listed
    users with a line of another width are reported under ``out_dir``.  A listed
    user without any attribute line fails the job.
    """
    out_dir = out_dir or scratch_path(spark, "growth-by-tier")
    lines = scoring_lines(spark, data_dir)
    listed = read_attribute_rows(spark, data_dir).join(lines.select("user_id"), "user_id", "left_semi")
    attrs = listed.groupBy("user_id").agg(F.max(F.when(F.col("width") == EXPECTED_WIDTH, F.col("features"))).alias("features")).persist()
    fail_on_missing(lines, attrs)
    width_report(listed).write.mode("errorifexists").parquet(f"{out_dir}/width_report")

    train = growth_labelled_rows(spark, data_dir, EXPECTED_WIDTH).persist()
    model = fit_tiered_growth(train)
    predict_tiered_growth(model, attrs.where("features is not null")).select("user_id", "tier", "prediction").write.parquet(f"{out_dir}/users")
    train.unpersist()
    attrs.unpersist()
    return (lines.join(spark.read.parquet(f"{out_dir}/users"), "user_id", "left")
            .select("line_no", "user_id", "tier", "prediction").orderBy("line_no"))


def compare_growth_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and hits on the same held-out 40% of users of a constant, one
    regression, one regression per predicted tier, and boosted trees; all learn
    from the other 60%."""
    rows = keyed_split(growth_labelled_rows(spark, data_dir, EXPECTED_WIDTH), "user_id", weights=(0.6, 0.4), seed=SEED).persist()
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    mean = train.agg(F.avg("label")).first()[0] or 0.0
    one = mdl.weights_frame(spark, [(0, mdl.ridge_weights(mdl.gram_statistics(train, EXPECTED_WIDTH)))], "setting int")
    scored = {
        "constant": test.withColumn("prediction", F.lit(mean)),
        "linear": mdl.score_with_weights(test, one),
        "tiered": predict_tiered_growth(fit_tiered_growth(train), test),
        "boosted": mdl.predict(mdl.fit_boosted_trees(train), test),
    }
    report = None
    for name, predictions in scored.items():
        part = predictions.agg(F.count(F.lit(1)).alias("n_test"), F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"),
                               F.count_if(mdl.tolerance_hit()).alias("hits")).select(F.lit(name).alias("model"), "*")
        report = part if report is None else report.unionByName(part)
    rank = F.row_number().over(Window.orderBy("mse", "model"))
    result = report.select("model", "n_test", "mse", "hits", (F.col("hits") / F.col("n_test")).alias("hit_rate"), rank.alias("rank"))
    found = spark.createDataFrame(result.collect(), result.schema)
    rows.unpersist()
    return found
