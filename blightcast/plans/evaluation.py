"""Evaluation and feature-analysis jobs over the feature table.

The baseline forecast throughout is persistence: the next visit's severity
equals the previous visit's (``prev_brown_rust``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightcast.operators import distributions as dist
from blightcast.operators import features as feat
from blightcast.operators import metrics, splits, stats
from blightcast.plans import params as P
from blightcast.plans.features import (FEATURE_COLUMNS, stored_feature_table, label_rows)

NUMERIC_VARIABLES = (*FEATURE_COLUMNS, "target")


def persistence_baseline_cv(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Persistence forecast scored per fold (0-9) and pooled over all rows (fold -1)."""
    table = splits.group_kfold(stored_feature_table(spark, root), "doc_id", k, P.SPLIT_SEED)
    return persistence_scores(table)


def persistence_scores(table: DataFrame) -> DataFrame:
    per_fold = metrics.regression_metrics(table, "target", "prev_brown_rust", ["fold"])
    pooled = metrics.regression_metrics(table, "target", "prev_brown_rust").withColumn(
        "fold", F.lit(-1))
    cols = ["fold", "n", "r2", "mae", "mse", "rmse"]
    out = per_fold.select(*cols).unionByName(pooled.select(*cols))
    return out.withColumn("fold", F.col("fold").cast("int")).where(F.col("n") > 0)


def loss_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean Huber, smooth-L1, log-cosh, pinball, spike and squared loss of persistence."""
    table = stored_feature_table(spark, root)
    return metrics.loss_table(table, F.col("target") / 100.0, F.col("prev_brown_rust") / 100.0)


def residual_analysis(spark: SparkSession, root: str, threshold: float = 30.0,
                      bins: int = 30) -> DataFrame:
    """Histogram of persistence residuals on visits with severity above 30."""
    table = stored_feature_table(spark, root).where(F.col("target") > threshold)
    res = table.select((F.col("prev_brown_rust") - F.col("target")).alias("residual"))
    return dist.equal_width_counts(res, "residual", bins)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rising-severity labels against the rule 'rises when it was present last visit'."""
    labelled = label_rows(stored_feature_table(spark, root)).withColumn(
        "predicted", F.when(F.col("prev_brown_rust") > 0, 1).otherwise(0))
    return metrics.confusion_counts(labelled, "label", "predicted", [0, 1]).select(
        "label", "predicted", "count", "accuracy")


def _scored_classes(spark: SparkSession, root: str) -> DataFrame:
    labelled = label_rows(stored_feature_table(spark, root))
    s = F.col("prev_brown_rust")
    return labelled.select(F.explode(F.array(
        F.struct(F.lit(1).alias("cls"), s.alias("score"), (F.col("label") == 1).alias("pos")),
        F.struct(F.lit(0).alias("cls"), (-s).alias("score"), (F.col("label") == 0).alias("pos")),
    )).alias("_r")).select("_r.*")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest ROC points per class with the trapezoid AUC."""
    out = metrics.roc_points(_scored_classes(spark, root))
    return out.select(F.col("cls").cast("int"), "threshold", "fpr", "tpr", "auc")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall per class at every distinct score threshold."""
    out = metrics.pr_points(_scored_classes(spark, root))
    return out.select(F.col("cls").cast("int"), "threshold", "precision", "recall")


def feature_correlation(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Pearson correlation of every variable pair; flags features tied to the target."""
    table = stored_feature_table(spark, root)
    r = stats.pairwise_correlation(table, NUMERIC_VARIABLES)
    flag = ((F.col("var_b") == "target") & (F.col("var_a") != "target")
            & F.coalesce(F.abs("r") >= threshold, F.lit(False)))
    return r.withColumn("flagged", flag)


def mutual_information(spark: SparkSession, root: str, k: int = 10, bins: int = 10) -> DataFrame:
    """Binned MI of each feature with the target, averaged over ten training folds."""
    table = splits.group_kfold(stored_feature_table(spark, root), "doc_id", k, P.SPLIT_SEED)
    mi = stats.binned_mutual_information(table, FEATURE_COLUMNS, "target", "fold", k, bins)
    band = (F.when(F.col("mi") >= 0.35, "strong").when(F.col("mi") >= 0.1, "moderate")
            .otherwise("weak"))
    return mi.withColumn("band", band)


def _scaled_train(spark: SparkSession, root: str) -> DataFrame:
    train = stored_feature_table(spark, root).where(~F.col("is_test"))
    cols = [*FEATURE_COLUMNS, "target"]
    return feat.apply_minmax(train, feat.minmax_bounds(train, cols))


def linear_coefficients(spark: SparkSession, root: str, keep: float = 0.02) -> DataFrame:
    """Least-squares coefficients on min-max scaled training rows; notable ones kept."""
    train = _scaled_train(spark, root)
    rows = []
    if train.limit(1).count():
        coef, b0 = stats.least_squares(train, FEATURE_COLUMNS, "target")
        rows = [(f, float(c), b0, bool(abs(c) >= keep)) for f, c in zip(FEATURE_COLUMNS, coef)]
    return spark.createDataFrame(
        rows, "feature string, coefficient double, intercept double, kept boolean")


def pls_coefficients(spark: SparkSession, root: str, keep: float = 0.02) -> DataFrame:
    """Two-component PLS coefficients on standardised training rows; notable ones kept."""
    train = _scaled_train(spark, root)
    rows = []
    if train.limit(1).count():
        coef = stats.pls1_coefficients(train, FEATURE_COLUMNS, "target", 2)
        rows = [(f, float(c), bool(abs(c) >= keep)) for f, c in zip(FEATURE_COLUMNS, coef)]
    return spark.createDataFrame(rows, "feature string, coefficient double, kept boolean")
