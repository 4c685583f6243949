"""Word counting over a text column.

Lines split at every single space once trailing spaces are removed.  Empty
text gives one empty word; a line made only of spaces gives none; leading
and inner empty pieces are (empty) words.  Only the space character
separates, so tabs stay inside words, and words compare by exact characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.operators.ranking import top_k


def words_of(text: Column) -> Column:
    """The array of words of a line; null for a null line or a line of spaces only."""
    stripped = F.rtrim(text)
    keep = (text == "") | (stripped != "")
    return F.when(keep, F.split(stripped, " "))


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct word with ``n``, its number of occurrences.

    Counting is a hash aggregation with a map-side partial step, so a very
    common word is summed inside each task before the shuffle.
    """
    return (lines.select(F.explode(words_of(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words; ties by word ascending."""
    return top_k(counts, "n", "word", k)


def word_split_stats(lines: DataFrame, text: str = "text") -> DataFrame:
    """Lines, null lines, words and empty words, without materialising the words."""
    words = words_of(F.col(text))

    def total(sizes: Column) -> Column:
        per_line = F.when(words.isNotNull(), sizes).otherwise(F.lit(0))
        return F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint")

    return lines.agg(
        F.count("*").alias("lines"),
        F.count_if(F.col(text).isNull()).alias("null_lines"),
        total(F.size(words)).alias("words"),
        total(F.size(F.filter(words, lambda w: w == ""))).alias("empty_words"))
