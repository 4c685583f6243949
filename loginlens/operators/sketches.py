"""Bounded-memory estimates: distinct counts and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task keeps
one fixed-size sketch per group and sketches merge across tasks, so memory
does not follow the number of distinct values.  With ``lg_k = 14`` the
relative standard error is about 0.8%; below a few hundred distinct values
the sketch still lists its hashed values and the estimate is exact.

Heavy hitters use ``approx_top_k``, a frequent-items sketch whose count error
is at most a small fraction of the row count (far below 0.1% with the default
10,000 tracked items) and zero while fewer distinct items than that are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.ranking import ranked

DEFAULT_LG_K = 14
DEFAULT_TRACKED_ITEMS = 10_000
# Groups of tasks whose sketches are merged before the final merge.
DEFAULT_MERGE_BUCKETS = 64


def approx_distinct(df: DataFrame, key: str, value: str, alias: str,
                    lg_k: int = DEFAULT_LG_K,
                    merge_buckets: int = DEFAULT_MERGE_BUCKETS) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``key`` (null key is a group).

    Sketches are built per task and merged in two levels, first per key and
    group of tasks, then per key, so a key holding a large share of the rows
    never has one sketch per input split merged in a single task.
    """
    bucket = F.pmod(F.spark_partition_id(), F.lit(merge_buckets)).alias("_bucket")
    partial = df.groupBy(key, bucket).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))
    return partial.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(alias))


def approx_top_values(df: DataFrame, column: str, k: int = 10,
                      tracked: int = DEFAULT_TRACKED_ITEMS,
                      alias: str = "count_estimate",
                      merge_buckets: int = DEFAULT_MERGE_BUCKETS) -> DataFrame:
    """The ``k`` most frequent values of ``column`` and their estimated counts, in one pass.

    Every task builds a frequent-items sketch of its rows; the sketches are
    merged in two levels (first within ``merge_buckets`` groups of tasks,
    then once), so no single task receives one sketch per input split.  Null
    is tracked as an item like any other value.  Ties are broken by value,
    null last.
    """
    bucket = F.pmod(F.spark_partition_id(), F.lit(merge_buckets)).alias("_bucket")
    partial = df.groupBy(bucket).agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {tracked})").alias("sketch"))
    # Grouped by a constant, an empty table gives no row instead of an invalid sketch.
    summary = partial.groupBy(F.lit(1)).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {k})").alias("items"))
    return (summary.select(F.explode("items").alias("c"))
            .select(F.col("c.item").alias(column), F.col("c.count").cast("bigint").alias(alias))
            .orderBy(*ranked(alias, column)).limit(k))


# Items kept by each quantile sketch; the rank error is about 1.65 / k**0.965,
# a little over 0.2% for k = 1000.
DEFAULT_QUANTILE_K = 1000


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float],
                     k: int = DEFAULT_QUANTILE_K,
                     merge_buckets: int = DEFAULT_MERGE_BUCKETS) -> DataFrame:
    """Per ``key``: all rows (``rows``), rows with a value (``measured``), and the
    estimated quantiles of the integer column ``value``, named by ``quantiles``.

    KLL sketches are built per task and merged in two levels like the other
    sketches, so memory stays bounded whatever the size of a group.  A group
    without any value gets null quantiles.
    """
    bucket = F.pmod(F.spark_partition_id(), F.lit(merge_buckets)).alias("_bucket")
    number = F.col(value).cast("bigint")
    partial = df.groupBy(key, bucket).agg(
        F.count("*").alias("rows"), F.count(number).alias("measured"),
        F.expr(f"kll_sketch_agg_bigint(CAST(`{value}` AS BIGINT), {k})").alias("sketch"))
    merged = partial.groupBy(key).agg(
        F.sum("rows").alias("rows"), F.sum("measured").alias("measured"),
        F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"))
    return merged.select(
        key, "rows", "measured",
        *[F.when(F.col("measured") > 0,
                 F.expr(f"kll_sketch_get_quantile_bigint(sketch, {q})")).alias(name)
          for name, q in quantiles.items()])
