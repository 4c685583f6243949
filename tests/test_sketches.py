"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from loginlens.operators import sketches
from loginlens.plans import inputs, network_jobs, session_jobs
from tests.conftest import folder


def _within(estimate, exact):
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates_exact_when_small_and_close_when_large(spark):
    # Group g holds g distinct values (1..400), each repeated three times.
    rows = (spark.range(1, 401).withColumnRenamed("id", "g")
            .select("g", F.explode(F.sequence(F.lit(1), F.col("g"))).alias("v"))
            .select("g", F.explode(F.array_repeat(F.col("v"), 3)).alias("v")))
    est = sketches.approx_distinct(rows, "g", "v", "e").collect()
    assert len(est) == 400
    assert all(_within(r["e"], r["g"]) for r in est)


def test_users_by_country_estimate(spark, data_root):
    path = folder(data_root, "odd")
    exact = {r[0]: r[1] for r in inputs.logins(spark, path).groupBy("country")
             .agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in session_jobs.approx_distinct_users_by_country(spark, path).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[c], exact[c]) for c in exact)


def test_attack_addresses_estimate(spark, data_root):
    path = folder(data_root, "sf0.01")
    exact = {r[0]: r[1] for r in network_jobs.distinct_attack_ips_by_os(spark, path).collect()}
    est = {r[0]: r[1] for r in network_jobs.approx_distinct_attack_ips_by_os(spark, path).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[o], exact[o]) for o in exact)


def test_approx_top_countries_bounds(spark, data_root):
    path = folder(data_root, "odd")
    logins = inputs.logins(spark, path)
    n = logins.count()
    exact = {r[0]: r[1] for r in logins.groupBy("country").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r[0]: r[1] for r in session_jobs.approx_top_countries(spark, path).collect()}
    assert len(got) == min(10, len(exact))
    for country, estimate in got.items():
        assert abs(estimate - exact[country]) <= 0.001 * n
        assert exact[country] >= tenth - 0.002 * n
    for country, count in exact.items():
        if count > tenth + 0.002 * n:
            assert country in got


def test_round_trip_percentiles_are_close_in_rank(spark, data_root):
    path = folder(data_root, "sf0.1")
    got = session_jobs.round_trip_percentiles_by_country(spark, path).collect()
    logins = inputs.logins(spark, path).select("country", "round_trip_ms").toPandas()
    assert sum(r["logins"] for r in got) == len(logins)
    assert len(got) == logins["country"].nunique(dropna=False)
    for row in got:
        group = (logins[logins["country"].isna()] if row["country"] is None
                 else logins[logins["country"] == row["country"]])
        values = group["round_trip_ms"].dropna().sort_values().to_numpy()
        assert row["logins"] == len(group) and row["measured_logins"] == len(values)
        if len(values) < 50:
            continue
        for name, q in session_jobs.ROUND_TRIP_QUANTILES.items():
            rank = (values <= row[name]).mean()
            assert abs(rank - q) <= 0.02 + 1.0 / len(values), (row["country"], name)


def test_quantiles_are_null_without_measurements(spark):
    from loginlens.operators import sketches
    # Made-up rows: group "a" has measurements, group "b" none.
    rows = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30), ("b", None), (None, 5)],
                                 "country string, rtt int")
    got = {r["country"]: r for r in sketches.approx_quantiles(
        rows, "country", "rtt", {"p50": 0.5}).collect()}
    assert (got["a"]["rows"], got["a"]["measured"], got["a"]["p50"]) == (3, 3, 20)
    assert (got["b"]["rows"], got["b"]["measured"], got["b"]["p50"]) == (1, 0, None)
    assert got[None]["p50"] == 5


def test_null_competes_in_top_values(spark):
    from loginlens.operators import sketches
    # Made-up skew: null is the most frequent value, a third of the rows.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None).cast("string"))
         .otherwise((F.col("id") % 7).cast("string")).alias("country"))
    got = [tuple(r) for r in sketches.approx_top_values(rows, "country", 3, alias="n").collect()]
    assert got[0] == (None, 1000)
    assert len(got) == 3


def test_most_frequent_values_of_an_empty_table(spark):
    from loginlens.operators import sketches
    empty = spark.createDataFrame([], "country string")
    assert sketches.approx_top_values(empty, "country").collect() == []
