"""Word counts over the text lines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loginlens.operators import words
from loginlens.plans import inputs


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word across all text lines."""
    return words.word_count(inputs.text_lines(spark, folder))


def word_count_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words."""
    return words.top_words(word_count(spark, folder))


def word_count_per_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, null lines, words and empty words."""
    return words.word_split_stats(inputs.text_lines(spark, folder))


# Words of every line: trailing spaces removed, empty text one empty word,
# lines of spaces only none, split at single spaces.
_WORDS_SQL = """
SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word FROM text_lines
WHERE text = '' OR rtrim(text, ' ') <> ''
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS_SQL}) w GROUP BY 1"

WORD_COUNT_TOP_WORDS_SQL = f"{WORD_COUNT_SQL} ORDER BY n DESC, word LIMIT 20"

WORD_COUNT_PER_LINE_STATS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM text_lines WHERE text IS NULL) AS null_lines,
       (SELECT count(*) FROM ({_WORDS_SQL}) w) AS words,
       (SELECT count(*) FROM ({_WORDS_SQL}) w WHERE word = '') AS empty_words
"""
