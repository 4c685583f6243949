"""Generic counting blocks the reports are composed of.

All are single hash aggregations with a map-side partial step: a key that
holds a large share of the rows is summed inside every task before the
shuffle, so skew never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, *keys: Column | str, alias: str = "count") -> DataFrame:
    """Rows per key combination; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count("*").alias(alias))


def flag_breakdown(df: DataFrame, key: Column | str, flag: str, total: str = "total",
                   flagged: str = "flagged", rest: str = "rest") -> DataFrame:
    """Per key: all rows, rows whose ``flag`` is true, and the rest (false or null)."""
    return (df.groupBy(key)
            .agg(F.count("*").alias(total), F.count_if(F.col(flag)).alias(flagged))
            .withColumn(rest, F.col(total) - F.col(flagged)))


def pivot_counts(df: DataFrame, key: Column | str, column: Column | str,
                 values: Sequence[tuple[object, str]]) -> DataFrame:
    """One count column per listed value of ``column``, named by ``values``' second item.

    Rows with an unlisted value count in no column, but their key still gets a
    row.  Equivalent to pivoting a grouped count on the listed values, in one
    aggregation instead of a count followed by a pivot.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(key).agg(*[F.count_if(c == F.lit(v)).alias(name) for v, name in values])
