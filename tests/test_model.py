"""The takeover classifier: metrics by hand, the fit against a direct solver, failures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginlens.operators import model
from loginlens.plans import inputs, model_jobs, stream_jobs
from tests.conftest import folder, rows_of
from tests.fixtures import EDGE_LOGINS, write_tables


def test_metrics_by_hand(spark):
    # Scores made up so that every metric has a known fraction.
    pos = [0.9, 0.6, 0.5, 0.4]
    neg = [0.6, 0.3, 0.3, 0.2, 0.1, 0.1]
    rows = [(i, 1, p, 1.0 if p > 0.5 else 0.0) for i, p in enumerate(pos)]
    rows += [(10 + i, 0, p, 1.0 if p > 0.5 else 0.0) for i, p in enumerate(neg)]
    preds = spark.createDataFrame(rows, "login_id bigint, label int, probability double, prediction double")
    m = model.with_metrics(model.confusion_row(preds)).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 1, 2, 5)
    assert m["accuracy"] == pytest.approx(7 / 10)
    assert m["weighted_recall"] == pytest.approx(7 / 10)
    assert m["weighted_precision"] == pytest.approx(73 / 105)
    assert m["f1"] == pytest.approx(314 / 455)
    assert model.area_under_roc(preds) == pytest.approx(43 / 48)


def test_class_never_predicted_contributes_zero_precision(spark):
    rows = [(1, 1, 0.1, 0.0), (2, 0, 0.2, 0.0), (3, 0, 0.3, 0.0)]
    preds = spark.createDataFrame(rows, "login_id bigint, label int, probability double, prediction double")
    m = model.with_metrics(model.confusion_row(preds)).first()
    assert m["weighted_precision"] == pytest.approx((2 / 3) * (2 / 3))


def _direct_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Unpenalised logistic regression by Newton's method on standardised columns."""
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1.0
    z = np.hstack([np.ones((len(x), 1)), (x - mean) / std])
    beta = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (y - p)
        hess = (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    coef = beta[1:] / std
    return np.concatenate([[beta[0] - (coef * mean).sum()], coef])


def test_fit_matches_direct_solver(spark, data_root):
    rows = inputs.classification(spark, folder(data_root, "sf0.01"))
    indexer, train, _ = model_jobs.prepare(rows)
    fitted = model.fit_takeover_model(train, indexer)
    got = np.array([c for _, c in model.coefficients(fitted)])
    data = model.features_as_array(train).toPandas()
    x = np.array(data["features"].tolist(), dtype=float)
    y = data["label"].to_numpy(dtype=float)
    want = _direct_fit(x, y)
    for g, w in zip(got, want):
        assert abs(g - w) <= max(0.01 * abs(w), 1e-4)
    # the job fits on the compacted table; it must reach the same optimum
    job = [r["coefficient"] for r in model_jobs.logreg_fit(spark, folder(data_root, "sf0.01")).collect()]
    for g, w in zip(job, want):
        assert abs(g - w) <= max(0.01 * abs(w), 1e-4)
    # At the optimum the fitted probabilities sum to the positive count.
    probs = model.scored(fitted, train).agg(F.sum("probability")).first()[0]
    assert probs == pytest.approx(y.sum(), rel=1e-3)


def test_takeover_report_laws(spark, data_root):
    row = model_jobs.takeover_model(spark, folder(data_root, "odd")).first()
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["test_rows"]
    assert row["weighted_recall"] == pytest.approx(row["accuracy"])
    total = inputs.raw_logins(spark, folder(data_root, "odd")).count()
    assert row["train_rows"] + row["test_rows"] == total
    assert 0.5 <= row["auc"] <= 1.0


def test_attack_only_model_reproduces_rates(spark, data_root):
    for r in model_jobs.takeover_rate_model_attack_only(spark, folder(data_root, "sf0.01")).collect():
        assert r["probability"] == pytest.approx(r["takeover_rate"], rel=1e-4)


def test_split_is_by_login_and_about_four_fifths(spark, data_root):
    split = model_jobs.train_test_split(spark, folder(data_root, "odd"))
    sides = split.groupBy("login_id").agg(F.countDistinct("split").alias("k"))
    assert sides.where("k > 1").count() == 0
    share = split.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.75 < share < 0.85


def test_one_class_fails_clearly(spark):
    only_negative = [r[:-1] + (False,) for r in EDGE_LOGINS if r[8] is not None]
    fixed = [r[:13] + (True if r[13] is None else r[13], r[14] if r[14] is not None else False, False)
             for r in only_negative]
    with pytest.raises(ValueError, match="one class only"):
        model_jobs.takeover_model(spark, write_tables(spark, logins=fixed))


def test_null_feature_fails_naming_column(spark):
    with pytest.raises(Exception, match=r"cannot assemble features: \w+ is null for login_id \d+"):
        model_jobs.assemble_features(spark, write_tables(spark)).collect()


def test_stream_scoring_matches_batch_scores(spark, data_root):
    path = folder(data_root, "odd")
    streamed = stream_jobs.stream_takeover_scoring(spark, path)
    batch = model_jobs.logreg_predict(spark, path)
    assert streamed.count() == inputs.raw_logins(spark, path).count()
    joined = (batch.dropDuplicates(["login_id"]).alias("b")
              .join(streamed.dropDuplicates(["login_id"]).alias("s"), "login_id"))
    worst = joined.agg(F.max(F.abs(F.col("b.probability") - F.col("s.probability")))).first()[0]
    assert worst < 1e-9


def test_compact_evaluation_equals_row_by_row(spark, data_root):
    path = folder(data_root, "sf0.01")
    predictions = model_jobs.logreg_predict(spark, path)
    by_rows = {(r["label"], r["prediction"]): r["n"]
               for r in model.confusion_counts(predictions).collect()}
    compact = {(r["label"], r["prediction"]): r["n"]
               for r in model_jobs.confusion_counts(spark, path).collect()}
    assert compact == by_rows
    auc_rows = model.area_under_roc(predictions)
    assert model_jobs.eval_auc(spark, path).first()["auc"] == pytest.approx(auc_rows, abs=1e-12)
    report = model_jobs.takeover_model(spark, path).first()
    assert report["auc"] == pytest.approx(auc_rows, abs=1e-12)
    assert report["test_rows"] == predictions.count()


def test_auc_equals_rank_statistic(spark, data_root):
    path = folder(data_root, "sf0.01")
    scores = model_jobs.logreg_predict(spark, path).select("label", "probability").toPandas()
    ranks = scores["probability"].rank(method="average")
    pos = int((scores["label"] == 1).sum())
    neg = len(scores) - pos
    expected = (ranks[scores["label"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert model_jobs.eval_auc(spark, path).first()["auc"] == pytest.approx(expected, abs=1e-9)


def test_unseen_categories_get_one_extra_index(spark, data_root):
    rows = inputs.classification(spark, folder(data_root, "sf0.01"))
    fitted, compact = model_jobs.fit_compact(rows)
    compact.unpersist()
    indexer = fitted.stages[0]
    countries, devices = indexer.labelsArray
    # A made-up login from a country and device never seen when fitting.
    fresh = spark.createDataFrame(
        [(1, "ZZ-unseen", 64512, "holo-lens", True, False, None)],
        "login_id bigint, country string, asn bigint, device_type string, "
        "login_successful boolean, is_attack_ip boolean, is_account_takeover boolean")
    indexed = indexer.transform(fresh).first()
    assert indexed["country_index"] == float(len(countries))
    assert indexed["device_type_index"] == float(len(devices))
    scored = model.score_rows(fitted, fresh).first()
    assert 0.0 < scored["probability"] < 1.0


def test_prediction_laws(spark, data_root):
    path = folder(data_root, "odd")
    predictions = model_jobs.logreg_predict(spark, path)
    assert predictions.where(
        "(prediction = 1.0) != (probability > 0.5) OR probability <= 0 OR probability >= 1"
    ).count() == 0
    split = model_jobs.train_test_split(spark, path)
    tests = split.where("split = 'test'").select("login_id")
    assert rows_of(predictions.select("login_id")) == rows_of(tests)
    labels = inputs.raw_logins(spark, path).join(tests.distinct(), "login_id").select(
        "login_id", F.col("is_account_takeover").cast("int").alias("label"))
    assert rows_of(predictions.select("login_id", "label")) == rows_of(labels)
    actual = model_jobs.actual_takeovers_scored(spark, path)
    assert rows_of(actual.select("login_id")) == rows_of(labels.where("label = 1").select("login_id"))
    assert actual.columns == predictions.columns


def test_random_split_is_disjoint_complete_and_repeatable(spark, data_root):
    rows = inputs.classification(spark, folder(data_root, "odd")).coalesce(2)
    train, test = model.random_split(rows)
    again_train, _ = model.random_split(rows)
    assert train.count() + test.count() == rows.count()
    assert rows_of(train.unionAll(test)) == rows_of(rows)
    assert rows_of(train) == rows_of(again_train)
    assert 0.75 < train.count() / rows.count() < 0.85


def test_fit_that_stops_at_its_limit_is_an_error(spark, data_root):
    rows = model.with_label(inputs.classification(spark, folder(data_root, "sf0.001")))
    indexer = model.indexer_from(model.category_index(rows))
    with pytest.raises(RuntimeError, match="not converged after 1 iteration"):
        model.fit_takeover_model(indexer.transform(rows), indexer, max_iter=1)


def test_metric_queries_follow_from_the_predictions(spark, data_root):
    path = folder(data_root, "sf0.01")
    rows = [(r.label, int(r.prediction)) for r in model_jobs.logreg_predict(spark, path).collect()]
    n = len(rows)
    expected = dict.fromkeys(("accuracy", "f1", "weighted_precision", "weighted_recall"), 0.0)
    expected["accuracy"] = sum(a == b for a, b in rows) / n
    for c in (0, 1):
        true, told = sum(a == c for a, _ in rows), sum(b == c for _, b in rows)
        right = sum(a == b == c for a, b in rows)
        expected["weighted_recall"] += right / n
        expected["weighted_precision"] += true / n * (right / told if told else 0)
        expected["f1"] += true / n * 2 * right / (true + told) if true + told else 0
    for name, value in expected.items():
        got = getattr(model_jobs, f"eval_{name}")(spark, path).first()[0]
        assert got == pytest.approx(value, abs=1e-12), name
