"""Modelling jobs: relabelled exports, classifiers, growth regression and
scoring of the scoring list."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.numeric import format4
from growthlens.functions.tiers import LOW, export_label
from growthlens.operators import features as feat
from growthlens.operators import metrics
from growthlens.operators import models as mdl
from growthlens.operators.labels import shift_labels
from growthlens.operators.profile import FEATURE_COLUMNS
from growthlens.plans.attributes import middle_tier_rows, scoring_rows, tier_labelled_rows
from growthlens.plans.profiles import user_feature_table
from growthlens.session import scratch_path
from growthlens.sources.attributes import EXPECTED_WIDTH, fit_width
from growthlens.sources.textformats import write_libsvm

SEED = 1234
ITERATIONS = 200
STEP = 0.1
SWEEP_ITERATIONS = (5, 10, 25, 50, 100, 150, 200)
SWEEP_STEPS = (0.1, 0.15, 0.5, 0.7, 0.8, 0.01, 0.02)


def _keep(df: DataFrame, held: list | None) -> DataFrame:
    """Persists ``df`` (read more than once by the job) and records it in
    ``held`` so the job can release it once its result is computed."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held.append(df)
    return df


def _small_result(spark: SparkSession, df: DataFrame, held: list) -> DataFrame:
    """Computes a result bounded by construction (one row per class, setting
    or feature), releases the job's persisted tables and returns the rows as
    a frame of their own."""
    rows = df.collect()
    _release(held)
    return spark.createDataFrame(rows, df.schema)


def _release(held: list) -> None:
    for cached in held:
        cached.unpersist()


def relabelled_feature_rows(spark: SparkSession, data_dir: str, held: list | None = None) -> DataFrame:
    """``(user_id, label, features)``: the 93-feature table relabelled by the
    export rule (growth exactly ``LOW`` or null dropped) and scaled to unit
    sample deviation over the kept rows."""
    table = user_feature_table(spark, data_dir)
    kept = (table.withColumn("label", export_label("growth"))
            .filter(F.col("label").isNotNull() & (F.col("growth") != LOW)))
    rows = kept.select("user_id", "label",
                       F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))
    # Read twice (deviations, then scaling): keep it instead of rebuilding the
    # feature table from the logs a second time.
    return feat.scale_features(_keep(rows, held))


def relabel_scale_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relabelled, scaled feature rows, exported as four-decimal LIBSVM."""
    out_dir = out_dir or scratch_path(spark, "relabelled-export")
    held: list = []
    rows = relabelled_feature_rows(spark, data_dir, held).cache()
    write_libsvm(rows, out_dir, decimals=4)
    _release(held)
    return rows


def tree_training_rows(classed: DataFrame, features: list[str], label_col: str = "label",
                       out_dir: str | None = None) -> DataFrame:
    """``(user_id, label, features)`` for training trees, which count classes from
    0: ``classed`` has labels from 1.  Features are scaled to unit sample
    deviation, and the rows are written as four-decimal LIBSVM."""
    out_dir = out_dir or scratch_path(classed.sparkSession, "tree-training")
    rows = classed.select("user_id", F.col(label_col).cast("double").alias("label"),
                          F.array(*(F.col(c).cast("double") for c in features)).alias("features"))
    held: list = []
    rows = shift_labels(feat.scale_features(_keep(rows, held))).select("user_id", "label", "features").cache()
    write_libsvm(rows, out_dir, decimals=4)
    _release(held)
    return rows


def chi_square_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 of the 93 features most associated with the three-class label."""
    held: list = []
    rows = relabelled_feature_rows(spark, data_dir, held)
    ranked = feat.rank_by_statistic(feat.chi_square_scores(rows, with_p_value=False), 50)
    names = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])
    return _small_result(spark, ranked.select(
        "feature_index", F.element_at(names, F.col("feature_index")).alias("feature"),
        "statistic", "dof", "rank"), held)


def decision_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree on a keyed 70/30 split of the relabelled rows;
    accuracy on the held-out part."""
    held: list = []
    rows = _keep(feat.keyed_split(relabelled_feature_rows(spark, data_dir, held), "user_id",
                                  weights=(0.7, 0.3), seed=SEED), held)
    model = mdl.fit_decision_tree(rows.filter("part = 'train'"), seed=SEED)
    scored = mdl.predict(model, rows.filter("part = 'test'"))
    return _small_result(spark, metrics.accuracy(scored).withColumnRenamed("n_rows", "n_test"), held)


def tier_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the depth-5 tree on the held-out
    30% of the relabelled rows (the split and tree of the accuracy job)."""
    held: list = []
    rows = _keep(feat.keyed_split(relabelled_feature_rows(spark, data_dir, held), "user_id",
                                  weights=(0.7, 0.3), seed=SEED), held)
    model = mdl.fit_decision_tree(rows.filter("part = 'train'"), seed=SEED)
    scored = mdl.predict(model, rows.filter("part = 'test'"))
    return _small_result(spark, metrics.per_class_report(scored).withColumnRenamed("class", "label"), held)


def mlp_tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron [75, 5, 4, 3] on attribute rows; scaling and the chi-square
    selection of 75 positions are fitted on the training part only."""
    held: list = []
    rows = _keep(feat.keyed_split(tier_labelled_rows(spark, data_dir, EXPECTED_WIDTH), "user_id",
                                  weights=(0.6, 0.4), seed=SEED), held)
    train, test = rows.filter("part = 'train'"), rows.filter("part = 'test'")
    scaler = feat.fit_scaler(train)
    train, test = feat.apply_scaler(scaler, train), feat.apply_scaler(scaler, test)
    scores = feat.chi_square_scores(train, with_p_value=False)
    positions = feat.kept_positions(feat.rank_by_statistic(scores, 75))
    train = _keep(feat.slice_features(train, positions), held)
    test = feat.slice_features(test, positions)
    model = mdl.fit_mlp(train, hidden=(5, 4), classes=3, block_size=128, seed=SEED, max_iter=100)
    f1 = metrics.weighted_f1(mdl.predict(model, test))
    return _small_result(spark, f1.select("weighted_f1", F.col("n_rows").alias("n_test")), held)


def _scaled_middle_rows(spark: SparkSession, data_dir: str, held: list):
    rows = _keep(middle_tier_rows(spark, data_dir), held)
    scaler = feat.fit_scaler(rows)
    return scaler, feat.apply_scaler(scaler, rows)


def gd_tier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Middle-tier growth fitted by 200 full-batch steps of size 0.1 (with the
    usual stopping rule); one row per attribute position."""
    held: list = []
    _, rows = _scaled_middle_rows(spark, data_dir, held)
    run = mdl.gradient_descent(mdl.gram_statistics(rows, EXPECTED_WIDTH), STEP, ITERATIONS)
    _release(held)
    data = [(i + 1, float(w), run.steps) for i, w in enumerate(run.weights)]
    return spark.createDataFrame(data, "feature_index int, weight double, steps int")


def gd_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error, step size of the weights and their norm at each of 200
    descent steps, with the stopping test evaluated but not applied."""
    held: list = []
    _, rows = _scaled_middle_rows(spark, data_dir, held)
    run = mdl.gradient_descent(mdl.gram_statistics(rows, EXPECTED_WIDTH), STEP, ITERATIONS,
                               stop_early=False)
    _release(held)
    data = [(r["t"], r["mse"], r["delta"], r["w_norm"], r["converged"]) for r in run.trace]
    return spark.createDataFrame(data, "t int, mse double, delta double, w_norm double, converged boolean")


def least_squares_tier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least-squares weights (no intercept, no penalty) of middle-tier
    growth on scaled attributes."""
    held: list = []
    _, rows = _scaled_middle_rows(spark, data_dir, held)
    model = mdl.fit_least_squares(rows)
    _release(held)
    data = [(i + 1, w) for i, w in enumerate(mdl.model_weights(model))]
    return spark.createDataFrame(data, "feature_index int, weight double")


def _split_middle_rows(spark: SparkSession, data_dir: str, held: list) -> DataFrame:
    _, rows = _scaled_middle_rows(spark, data_dir, held)
    return _keep(feat.keyed_split(rows, "user_id", weights=(0.6, 0.4), seed=SEED), held)


def tier_regression_hit_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gradient-descent regression on 60% of the scaled middle tier; hits of
    the held-out predictions within 0.0005 after four-decimal rounding.  Each
    held-out prediction is written beside its label as a text report."""
    out_dir = out_dir or scratch_path(spark, "regression-report")
    held: list = []
    rows = _split_middle_rows(spark, data_dir, held)
    run = mdl.gradient_descent(mdl.gram_statistics(rows.filter("part = 'train'"), EXPECTED_WIDTH),
                               STEP, ITERATIONS)
    weights = mdl.weights_frame(spark, [(0, run.weights)], "setting int")
    scored = mdl.score_with_weights(rows.filter("part = 'test'"), weights)
    (scored.select(F.concat_ws("    ", format4("prediction"), format4("label")).alias("value"))
     .write.mode("errorifexists").text(out_dir))
    return _small_result(spark, metrics.tolerance_hit_rate(scored).withColumnRenamed("n_rows", "n_test"),
                         held)


def regression_step_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of the descent regression for each iteration count at step 0.1
    and each step size at 100 iterations (13 distinct settings, one split).
    Every step size is one run; fewer iterations are snapshots of it."""
    held: list = []
    rows = _split_middle_rows(spark, data_dir, held)
    stats = mdl.gram_statistics(rows.filter("part = 'train'"), EXPECTED_WIDTH)
    settings = []
    for step in dict.fromkeys(SWEEP_STEPS):
        counts = SWEEP_ITERATIONS if step == STEP else (100,)
        run = mdl.gradient_descent(stats, step, max(counts), snapshot_at=counts)
        for it in counts:
            w = run.snapshots[it]
            diverged = not bool(np.all(np.isfinite(w)))
            settings.append((it, float(step), diverged, np.where(np.isfinite(w), w, 0.0)))
    frame = mdl.weights_frame(spark, settings, "iterations int, step double, diverged boolean")
    scored = mdl.score_with_weights(rows.filter("part = 'test'"), frame)
    hit = mdl.tolerance_hit() & ~F.col("diverged")
    result = (scored.groupBy("iterations", "step", "diverged")
              .agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("n_test"))
              .select("iterations", "step", "hits", "n_test",
                      (F.col("hits") / F.col("n_test")).alias("hit_rate"), "diverged"))
    return _small_result(spark, result, held)


def _fitted_scoring_rows(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    """Scoring rows brought to the models' width.  Rows of another width are
    reported first, as parquet in ``out_dir``."""
    rows = scoring_rows(spark, data_dir)
    (rows.where(F.col("width") != EXPECTED_WIDTH).select("line_no", "user_id", "width")
     .write.mode("errorifexists").parquet(out_dir or scratch_path(spark, "scoring-widths")))
    return rows.select("line_no", "user_id", fit_width("features").alias("features"))


def predict_scoring_growth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least-squares growth model of the scaled middle tier applied to every
    scoring line (same scaling), in list order.  Rows with fewer or more numbers
    than the model are padded or cut, and reported in ``out_dir``."""
    held: list = []
    scaler, train = _scaled_middle_rows(spark, data_dir, held)
    model = mdl.fit_least_squares(train)
    _release(held)
    scored = mdl.predict(model, feat.apply_scaler(scaler, _fitted_scoring_rows(spark, data_dir, out_dir)))
    return scored.select("line_no", "user_id", "prediction").orderBy("line_no")


def classify_scoring_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A Gini tree (depth 5, 32 bins) trained on tier-labelled attribute rows
    predicts a tier for every scoring line, in list order.  Rows with fewer or
    more numbers than the tree are padded or cut, and reported in ``out_dir``."""
    train = tier_labelled_rows(spark, data_dir, EXPECTED_WIDTH)
    model = mdl.fit_decision_tree(train, seed=SEED)
    scored = mdl.predict(model, _fitted_scoring_rows(spark, data_dir, out_dir))
    return scored.select("line_no", "user_id", F.col("prediction").cast("int").alias("tier")) \
        .orderBy("line_no")

