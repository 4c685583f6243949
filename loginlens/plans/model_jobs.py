"""The takeover classifier's jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.operators import model, normalize, staging
from loginlens.plans import inputs
from loginlens.plans.sql import CLEAN_LOGINS_SQL
from loginlens.sources import read_login_attempts

METRICS = ("auc", "accuracy", "f1", "weighted_precision", "weighted_recall")


def prepare(rows: DataFrame):
    """Index categories on all rows, assemble, and split: ``(indexer, train, test)``."""
    indexer = model.indexer_from(model.category_index(rows))
    assembled = model.assemble(rows, indexer)
    train_flag = model.is_training(F.col("login_id"))
    return indexer, assembled.where(train_flag), assembled.where(~train_flag)


def fit_compact(rows: DataFrame):
    """Fit from one pass over the logins: ``(pipeline model, compact table)``.

    The compact table (distinct inputs, label and split with a weight) is
    kept in memory for the caller, who releases it; the indexes are counted
    on all of its rows and the regression is fitted on its training rows.
    """
    compact = model.compact_rows(rows).persist()
    indexer = model.indexer_from(model.category_index(compact, weight="weight"))
    train = indexer.transform(compact.where(F.col("train")))
    return model.fit_takeover_model(train, indexer, weight="weight"), compact


def fit_and_score(rows: DataFrame):
    """Fit, then score every test login: ``(pipeline model, predictions)``."""
    fitted, compact = fit_compact(rows)
    compact.unpersist()
    test = rows.where(~model.is_training(F.col("login_id")))
    return fitted, model.scored(fitted, model.assemble(test, fitted.stages[0]))


def _test_scores(fitted, compact: DataFrame) -> DataFrame:
    return model.score_compact(fitted, compact.where(~F.col("train")))


def takeover_report(rows: DataFrame, save_to: str | None = None) -> DataFrame:
    """One row: split sizes, confusion counts on the test rows and the five metrics.

    With ``save_to`` the fitted pipeline (indexes, assembler, regression) is
    saved there, replacing what is there, for scoring streams to load.
    """
    fitted, compact = fit_compact(rows)
    if save_to:
        fitted.write().overwrite().save(save_to)
    scores = _test_scores(fitted, compact).persist()
    try:
        sizes = compact.agg(
            F.sum(F.when(F.col("train"), F.col("weight")).otherwise(0)).alias("train_rows"),
            F.sum(F.when(~F.col("train"), F.col("weight")).otherwise(0)).alias("test_rows")).first()
        auc = model.area_under_roc(scores, "weight")
        values = model.with_metrics(model.confusion_row(scores, "weight")).first().asDict()
    finally:
        scores.unpersist()
        compact.unpersist()
    return rows.sparkSession.createDataFrame(
        [(int(sizes["train_rows"]), int(sizes["test_rows"]),
          values["tp"], values["fp"], values["fn"], values["tn"], auc, values["accuracy"],
          values["f1"], values["weighted_precision"], values["weighted_recall"])],
        "train_rows bigint, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "auc double, accuracy double, f1 double, weighted_precision double, "
        "weighted_recall double")


def run_takeover_model(spark: SparkSession, input_path: str,
                       model_path: str | None = None) -> DataFrame:
    """Train and evaluate from a raw login table, printing the five metrics;
    optionally save the fitted pipeline to ``model_path``."""
    rows = normalize.ml_preprocess(staging.clean_logins(read_login_attempts(spark, input_path)))
    report = takeover_report(rows, save_to=model_path)
    row = report.first()
    for name in METRICS:
        print(name, row[name])
    return report


def _metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    fitted, compact = fit_compact(inputs.classification(spark, folder))
    try:
        value = model.with_metrics(model.confusion_row(_test_scores(fitted, compact), "weight")).first()[name]
    finally:
        compact.unpersist()
    return spark.createDataFrame([(value,)], f"{name} double")


# --- jobs over a folder -------------------------------------------------------

def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indexes of country and device values, fitted on all rows."""
    return model.category_index(inputs.classification(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each login's five-number feature vector and 0/1 label."""
    rows = inputs.classification(spark, folder)
    indexer = model.indexer_from(model.category_index(rows))
    return model.features_as_array(model.assemble(rows, indexer))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each login's side of the keyed 80/20 split."""
    return model.split_of(inputs.raw_logins(spark, folder))


def logreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted coefficients, intercept first, on the original feature scale."""
    fitted, compact = fit_compact(inputs.classification(spark, folder))
    compact.unpersist()
    return spark.createDataFrame(model.coefficients(fitted), "term string, coefficient double")


def logreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and prediction for every test login."""
    return fit_and_score(inputs.classification(spark, folder))[1]


def actual_takeovers_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for the test logins that really were takeovers."""
    return logreg_predict(spark, folder).where(F.col("label") == 1)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per (label, prediction) pair."""
    fitted, compact = fit_compact(inputs.classification(spark, folder))
    try:
        cells = (_test_scores(fitted, compact).groupBy("label", "prediction")
                 .agg(F.sum("weight").cast("bigint").alias("n")).collect())
    finally:
        compact.unpersist()
    return spark.createDataFrame([tuple(c) for c in cells], "label int, prediction double, n bigint")


def eval_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve on the test rows."""
    fitted, compact = fit_compact(inputs.classification(spark, folder))
    try:
        auc = model.area_under_roc(_test_scores(fitted, compact), "weight")
    finally:
        compact.unpersist()
    return spark.createDataFrame([(auc,)], "auc double")


def eval_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on the test rows."""
    return _metric(spark, folder, "accuracy")


def eval_f1(spark: SparkSession, folder: str) -> DataFrame:
    """F1 averaged over both classes, weighted by class size."""
    return _metric(spark, folder, "f1")


def eval_weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision averaged over both classes, weighted by class size."""
    return _metric(spark, folder, "weighted_precision")


def eval_weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall averaged over both classes, weighted by class size."""
    return _metric(spark, folder, "weighted_recall")


def takeover_model(spark: SparkSession, folder: str) -> DataFrame:
    """Split sizes, confusion counts and the five metrics in one row."""
    return takeover_report(inputs.classification(spark, folder))


def takeover_rate_model_attack_only(spark: SparkSession, folder: str) -> DataFrame:
    """Regression on the attack flag alone: its fitted probability per flag value
    equals the training takeover rate of that value."""
    rows = model.with_label(inputs.classification(spark, folder))
    train = rows.where(model.is_training(F.col("login_id"))).select("is_attack_ip", "label")
    flag = VectorAssembler(inputCols=["is_attack_ip"], outputCol="features")
    weighted = flag.transform(model.weighted_rows(train, ("is_attack_ip",))).persist()
    try:
        model.require_both_classes(weighted, "weight")
        fitted = model.logistic_regression(tol=1e-12, weight="weight").fit(weighted)
        counts = weighted.groupBy("is_attack_ip").agg(
            F.sum("weight").cast("bigint").alias("train_rows"),
            (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("takeover_rate")).collect()
    finally:
        weighted.unpersist()
    groups = spark.createDataFrame(counts, "is_attack_ip boolean, train_rows bigint, takeover_rate double")
    return (fitted.transform(flag.transform(groups))
            .select("is_attack_ip", "train_rows", "takeover_rate",
                    vector_to_array("probability")[1].alias("probability")))


_LABELLED_SQL = f"""
SELECT login_id, coalesce(country, 'unknown') AS country, asn,
       coalesce(device_type, 'unknown') AS device_type, login_successful, is_attack_ip,
       is_account_takeover
FROM ({CLEAN_LOGINS_SQL}) l
"""

STRING_INDEX_SQL = f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx
FROM (SELECT 'country' AS column_name, country AS value, count(*) AS n FROM ({_LABELLED_SQL}) c GROUP BY 2
      UNION ALL
      SELECT 'device_type', device_type, count(*) FROM ({_LABELLED_SQL}) d GROUP BY 2) t
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT login_id, CASE WHEN substr(md5('42:' || CAST(login_id AS VARCHAR)), 1, 8) < 'cccccccd'
                      THEN 'train' ELSE 'test' END AS split
FROM login_attempts
"""

# Feature vectors: ASN, flags as 0/1, and the category indexes as plain numbers.
ASSEMBLE_FEATURES_SQL = f"""
SELECT l.login_id,
       [CAST(l.asn AS DOUBLE), CAST(l.login_successful AS INT)::DOUBLE,
        CAST(l.is_attack_ip AS INT)::DOUBLE, c.idx, d.idx] AS features,
       CAST(l.is_account_takeover AS INT) AS label
FROM ({_LABELLED_SQL}) l
JOIN ({STRING_INDEX_SQL}) c ON c.column_name = 'country' AND c.value = l.country
JOIN ({STRING_INDEX_SQL}) d ON d.column_name = 'device_type' AND d.value = l.device_type
"""
