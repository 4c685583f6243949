"""Top-k selection and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(measure: str, key: str) -> list[Column]:
    """Order by ``measure`` descending, ties by ``key`` ascending with null last.

    Text compares by code point, so ``US`` sorts before ``us``.
    """
    return [F.col(measure).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The first ``k`` rows by ``ranked(measure, key)``.

    Planned as a per-partition top-k followed by a merge of at most ``k`` rows
    per partition, never a full sort.
    """
    return df.orderBy(*ranked(measure, key)).limit(k)


def share_of_rows(measure: str) -> Column:
    """``measure`` as an unrounded percentage of its sum over all rows of the frame.

    Used on already aggregated, bounded frames (a top-k, one row per country).
    """
    return F.col(measure) / F.sum(measure).over(Window.partitionBy()) * 100
