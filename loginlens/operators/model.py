"""The account-takeover classifier.

Features are the ASN, the success and attack flags as 0/1, and frequency
indexes of country and device type; the label is the takeover flag as 0/1.
The category indexes are fitted once on all rows, before the split, and
enter the model as plain numbers.  The model is an unpenalised binary
logistic regression with an intercept (Spark ML ``LogisticRegression``), and
everything needed to score new rows is kept in one ``PipelineModel``:
indexes, assembler and regression.

Rows are split into training and test sets by a hash of their ``login_id``,
so the split does not depend on partitioning and repeated deliveries of a
login fall on the same side.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions import label_of

INDEXED_COLUMNS = ("country", "device_type")
FEATURE_COLUMNS = ("asn", "login_successful", "is_attack_ip", "country_index", "device_type_index")
# Names of the fitted terms, intercept first, in feature order.
TERMS = ("intercept", "asn", "login_successful", "is_attack_ip", "country_index",
         "device_type_index")
# Model inputs taken as they are (the categories are indexed first).
NUMERIC_INPUTS = ("asn", "login_successful", "is_attack_ip")
# Columns that must not be null for a row to be assembled and labelled.
REQUIRED_FOR_MODEL = NUMERIC_INPUTS + ("is_account_takeover",)

# Keyed split: a row trains when the first 8 hex digits of md5("42:" + login_id)
# are below "cccccccd" (about 80% of ids).
SPLIT_SALT = "42:"
SPLIT_BOUND = "cccccccd"

DEFAULT_MAX_ITER = 200
DEFAULT_TOL = 1e-10


# --- category indexes ---------------------------------------------------------

def category_index(rows: DataFrame, columns=INDEXED_COLUMNS, weight: str | None = None) -> DataFrame:
    """``column_name, value, idx``: values numbered from 0 by descending frequency.

    Equal counts are ordered by value in code-point order.  The columns are
    stacked so that one scan and one aggregation count them all; the ranking
    window then runs per column over its distinct values only.  With
    ``weight``, each row counts as that many rows (a compacted table).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in columns])
    w = F.col(weight) if weight else F.lit(1)
    counts = (rows.select(F.explode(pairs).alias("p"), w.alias("_w")).select("p.*", "_w")
              .groupBy("column_name", "value").agg(F.sum("_w").alias("n")))
    order = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value",
                         (F.row_number().over(order) - 1).cast("double").alias("idx"))


def indexer_from(index: DataFrame, columns=INDEXED_COLUMNS) -> StringIndexerModel:
    """A ``StringIndexerModel`` reproducing ``index``; unseen values get one extra index.

    Only the distinct values of the indexed columns reach the driver.
    """
    labels = {c: [] for c in columns}
    for row in index.orderBy("column_name", "idx").collect():
        labels[row["column_name"]].append(row["value"])
    return StringIndexerModel.from_arrays_of_labels(
        [labels[c] for c in columns], inputCols=list(columns),
        outputCols=[f"{c}_index" for c in columns], handleInvalid="keep")


# --- features, label and split ------------------------------------------------

def _required(c: str) -> Column:
    message = F.concat(F.lit(f"cannot assemble features: {c} is null for login_id "),
                       F.coalesce(F.col("login_id").cast("string"), F.lit("null")))
    return F.when(F.col(c).isNull(), F.raise_error(message)).otherwise(F.col(c)).alias(c)


def checked(rows: DataFrame, required=REQUIRED_FOR_MODEL) -> DataFrame:
    """Rows whose ``required`` columns fail the job, naming column and login, when null."""
    return rows.select(*[_required(c) if c in required else F.col(c) for c in rows.columns])


def with_label(rows: DataFrame) -> DataFrame:
    """Checked rows with ``label``, the takeover flag as 0/1."""
    return checked(rows).withColumn("label", label_of(F.col("is_account_takeover")))


def is_training(login_id: Column) -> Column:
    """True for logins in the training set: the first eight hex digits of
    md5("42:" + login_id) are below ``cccccccd``, about 80% of ids."""
    digest = F.md5(F.concat(F.lit(SPLIT_SALT), login_id.cast("string")))
    return F.substring(digest, 1, 8) < F.lit(SPLIT_BOUND)


def split_of(rows: DataFrame) -> DataFrame:
    """``login_id, split`` with split ``train`` or ``test``."""
    return rows.select("login_id", F.when(is_training(F.col("login_id")), "train")
                       .otherwise("test").alias("split"))


def random_split(rows: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Unkeyed random split, as ``DataFrame.randomSplit``.

    The assignment depends on how the input is partitioned, so the same seed
    can split differently on another cluster; ``is_training`` does not.
    """
    return rows.randomSplit(list(weights), seed)


def compact_rows(rows: DataFrame) -> DataFrame:
    """Classification rows reduced to distinct (inputs, label, split) with a ``weight``.

    One pass over the logins; every later step of fitting and evaluating
    works on this table, whose size is bounded by the distinct combinations of
    ASN, flags, country and device rather than by the number of logins.
    Nulls in model inputs fail here, naming the column and login.
    """
    labelled = with_label(rows).withColumn("train", is_training(F.col("login_id")))
    return labelled.groupBy(*INDEXED_COLUMNS, *NUMERIC_INPUTS, "label", "train").agg(
        F.count("*").cast("double").alias("weight"))


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features",
                           handleInvalid="error")


def assemble(rows: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Rows with ``features`` (a vector) and ``label``; other columns kept."""
    return assembler().transform(indexer.transform(with_label(rows)))


def features_as_array(assembled: DataFrame) -> DataFrame:
    return assembled.select("login_id", vector_to_array("features").alias("features"), "label")


# --- fitting and scoring ------------------------------------------------------

def class_counts(rows: DataFrame, weight: str | None = None) -> tuple[int, int]:
    """Rows (or total weight) with label 1 and with label 0."""
    w = F.col(weight) if weight else F.lit(1)
    row = rows.agg(F.sum(F.when(F.col("label") == 1, w).otherwise(0)).alias("pos"),
                   F.sum(F.when(F.col("label") == 0, w).otherwise(0)).alias("neg")).first()
    return int(row["pos"] or 0), int(row["neg"] or 0)


def require_both_classes(train: DataFrame, weight: str | None = None) -> tuple[int, int]:
    """Count training rows per class; fail clearly when one class is missing."""
    pos, neg = class_counts(train, weight)
    if pos == 0 or neg == 0:
        raise ValueError(
            f"training rows hold one class only ({pos} takeovers, {neg} others); "
            "a logistic regression cannot be fitted")
    return pos, neg


def logistic_regression(features: str = "features", max_iter: int = DEFAULT_MAX_ITER,
                        tol: float = DEFAULT_TOL, weight: str | None = None) -> LogisticRegression:
    """Unpenalised binomial regression with intercept, no class weights."""
    regression = LogisticRegression(featuresCol=features, labelCol="label", regParam=0.0,
                                    elasticNetParam=0.0, fitIntercept=True, standardization=True,
                                    family="binomial", maxIter=max_iter, tol=tol)
    return regression.setWeightCol(weight) if weight else regression


def weighted_rows(rows: DataFrame, inputs=FEATURE_COLUMNS) -> DataFrame:
    """Identical (features, label) rows merged into one row with their count as ``weight``.

    The features are discrete (an ASN, two flags, two small indexes), so the
    training set shrinks to its distinct combinations; the weighted
    log-likelihood equals the row-by-row one, so the fit is the same.  The
    merge is a hash aggregation with a map-side partial step, so a hot ASN
    collapses inside each task.
    """
    return rows.groupBy(*inputs, "label").agg(F.count("*").cast("double").alias("weight"))


def fit_takeover_model(train: DataFrame, indexer: StringIndexerModel,
                       max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
                       weight: str | None = None, must_converge: bool = True) -> PipelineModel:
    """Fit on indexed training rows; returns indexes + assembler + regression.

    Rows are first merged into weighted distinct rows (already done when
    ``weight`` names their count column), kept in memory for the optimiser's
    iterations and released afterwards.  Adaptive execution sizes their
    partitions by bytes.  A fit that has not converged after ``max_iter``
    iterations is an error, unless ``must_converge`` is false: rows that the
    inputs separate completely have no finite best fit.
    """
    distinct = (weighted_rows(train) if weight is None
                else train.select(*FEATURE_COLUMNS, "label", F.col(weight).alias("weight")))
    weighted = assembler().transform(distinct).persist()
    try:
        require_both_classes(weighted, "weight")
        regression = logistic_regression(max_iter=max_iter, tol=tol, weight="weight").fit(weighted)
        if must_converge and regression.summary.totalIterations >= max_iter:
            raise RuntimeError(f"the fit has not converged after {max_iter} iterations")
    finally:
        weighted.unpersist()
    return PipelineModel(stages=[indexer, assembler(), regression])


def regression_of(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = regression_of(model)
    return list(zip(TERMS, [float(lr.intercept)] + [float(v) for v in lr.coefficients]))


def scored(model: PipelineModel, assembled: DataFrame) -> DataFrame:
    """``login_id, label, probability, prediction`` for assembled rows."""
    return regression_of(model).transform(assembled).select(
        "login_id", "label", vector_to_array("probability")[1].alias("probability"),
        "prediction")


def score_compact(model: PipelineModel, compact: DataFrame) -> DataFrame:
    """``label, probability, prediction, weight`` for compacted rows."""
    return model.transform(compact).select(
        "label", vector_to_array("probability")[1].alias("probability"), "prediction", "weight")


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score classification rows (not yet indexed) with a complete pipeline model.

    Only the feature inputs must be present; the takeover flag is not needed.
    """
    inputs = checked(rows, NUMERIC_INPUTS)
    return model.transform(inputs).select(
        "login_id", vector_to_array("probability")[1].alias("probability"), "prediction")


# --- evaluation ---------------------------------------------------------------

def confusion_counts(predictions: DataFrame) -> DataFrame:
    """One row per (label, prediction) pair that occurs, with its row count ``n``."""
    return predictions.groupBy("label", "prediction").agg(F.count("*").alias("n"))


def confusion_row(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """One row: ``tp, fp, fn, tn`` from a single aggregation (weighted rows count
    as many rows as their weight)."""
    label, pred = F.col("label"), F.col("prediction")
    w = F.col(weight) if weight else F.lit(1)

    def cell(condition):
        return F.coalesce(F.sum(F.when(condition, w).otherwise(0)), F.lit(0)).cast("bigint")

    return predictions.agg(
        cell((label == 1) & (pred == 1.0)).alias("tp"),
        cell((label == 0) & (pred == 1.0)).alias("fp"),
        cell((label == 1) & (pred == 0.0)).alias("fn"),
        cell((label == 0) & (pred == 0.0)).alias("tn"))


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy, class-size weighted precision, recall and F1 to a confusion row.

    For class c with n_c true rows, p_c predicted rows and t_c correct rows
    out of N: precision sums (n_c/N)(t_c/p_c), 0 for a class never predicted;
    recall sums (n_c/N)(t_c/n_c), which is the accuracy; F1 sums
    (n_c/N)(2 t_c/(n_c + p_c)).
    """
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    classes = [(tp + fn, tp + fp, tp), (tn + fp, tn + fn, tn)]

    def weighted(term):
        return sum((n / total) * term(n, p, t) for n, p, t in classes)

    return confusion.select(
        "*",
        ((tp + tn) / total).alias("accuracy"),
        weighted(lambda n, p, t: F.when(n + p > 0, 2 * t / (n + p)).otherwise(0.0)).alias("f1"),
        weighted(lambda n, p, t: F.when(p > 0, t / p).otherwise(0.0)).alias("weighted_precision"),
        weighted(lambda n, p, t: F.when(n > 0, t / n).otherwise(0.0)).alias("weighted_recall"))


def area_under_roc(predictions: DataFrame, weight: str | None = None) -> float:
    """Exact area under the ROC curve of ``probability``; ties count one half.

    Scores are a function of the discrete features, so the curve has one
    point per distinct score and needs no down-sampling.  Weighted rows count
    as many rows as their weight.  Fails clearly when the rows hold one class
    only.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    scores = predictions.select("probability", F.col("label").cast("double").alias("label"),
                                w.cast("double").alias("weight")).persist()
    try:
        pos, neg = class_counts(scores, "weight")
        if pos == 0 or neg == 0:
            raise ValueError(
                f"the scored rows hold one class only ({pos} takeovers, {neg} "
                "others); the area under the ROC curve is undefined")
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                                  weightCol="weight", metricName="areaUnderROC",
                                                  numBins=0)
        return float(evaluator.evaluate(scores))
    finally:
        scores.unpersist()
