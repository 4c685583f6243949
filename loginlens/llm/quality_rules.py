"""Quality rules and n-gram likelihood ratios, in Spark's built-in functions.

Plain counts reject what is too short or repeats itself.  The remaining texts
are judged by how much more likely their words and word pairs are under a
trusted target than under the raw corpus: both are multinomials over hashed
n-grams, and a text's log-likelihood ratio is divided by its number of n-grams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.operators.enrich import bounded_broadcast

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 10_000
MIN_RATIO = -0.035

FEW_REPEATS = 32

_SPACE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    """The runs between ASCII white space; an empty array for null and blank texts."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{_SPACE}]+")).otherwise(
        F.array().cast("array<string>"))


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def _pair_buckets() -> Column:
    """Hash buckets of the word pairs of the column ``words``; the last word stands alone."""
    return F.transform("words", lambda w, i: _bucket(w, F.get(F.col("words"), i + 1)))


def likelihood_ratios(documents: DataFrame, targets: DataFrame) -> list[float]:
    """The log of each bucket's probability in the target over that in all texts.

    ``documents`` has ``doc`` and ``text``; ``targets`` has distinct ids in
    ``target``.  Both counts cover all documents and are smoothed by one.  The
    ids are broadcast while they are few; otherwise the texts are shuffled once.
    """
    flagged = documents.join(bounded_broadcast(targets), F.col("doc") == F.col("target"), "left").select(
        F.col("target").isNotNull().alias("trusted"), _words(F.col("text")).alias("words"))
    grams = flagged.select("trusted", F.explode("words").alias("word")).select(
        "trusted", _bucket(F.col("word")).alias("bucket")).unionByName(
        flagged.select("trusted", F.explode(_pair_buckets()).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("k")).collect()
    n, k = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        n[row.bucket] += row.n
        k[row.bucket] += row.k
    if sum(k) == BUCKETS:  # no target: no preference
        return [0.0] * BUCKETS

    total = math.log(sum(n) / sum(k))
    return [math.log(a / b) + total for a, b in zip(k, n)]


def judge_documents(documents: DataFrame, targets: DataFrame, doc_column: str = "doc_id",
                    text_column: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts, likelihood ratio and verdict for every document row.

    ``targets`` lists the ids of the trusted documents.  Returns the id,
    ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words inside three-word windows that occur again),
    ``base_failed``, ``ratio`` (null without words) and ``kept``.  A null text
    counts as empty and fails.
    """
    chosen = targets.select(F.col(doc_column).alias("target")).where("target is not null").distinct()
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = documents.select(F.col(doc_column).alias("doc"), text.alias("text"))
    texts = source.withColumn("words", _words(F.col("text")))
    ratios = F.split(F.lit(",".join(map(repr, likelihood_ratios(source, chosen)))), ",").cast("array<double>")

    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACE))) > 0)
    words = F.col("words")
    alone = F.aggregate("words", F.lit(0.0), lambda s, w: s + F.get(ratios, _bucket(w)))
    pairs = F.aggregate(_pair_buckets(), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
    counted = texts.select(
        "doc", F.size("words").alias("n"),
        (F.length("text") - F.length(F.regexp_replace("text", f"[^{_SPACE}]+", ""))).alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        lines.alias("lines"), F.try_divide(alone + pairs, 2 * F.size("words")).alias("ratio"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    result = counted.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array("windows")))
    result = result.withColumn("repeated", F.filter(
        "sorted", lambda h, i: (i > 0) & (h == F.get(F.col("sorted"), i - 1))))
    # Places of repeated windows: by look-up where few hashes repeat, else by sorting hashes with places.
    result = result.withColumn("ordered", F.when(F.size("repeated") > FEW_REPEATS, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    every = F.col("ordered")
    found = F.when(F.col("ordered").isNotNull(), F.sort_array(F.array_compact(F.transform(
        every, lambda w, i: F.when((F.get(every, i + 1)["h"] == w["h"]) | (
            F.when(i > 0, F.get(every, i - 1)["h"]) == w["h"]), w["i"]))))).when(
        F.size("repeated") > 0, F.array_compact(F.transform(
            "windows", lambda h, i: F.when(F.array_contains(F.col("repeated"), h), i))))
    covered = F.aggregate(
        found, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["total"] + i + 3 - F.greatest(i, s["end"])).alias("total"),
                              (i + 3).alias("end")), lambda s: s["total"])
    result = result.select(
        F.col("doc").alias(doc_column), F.col("n").cast("bigint").alias("n_words"),
        F.col("word_chars").cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.when(F.col("n") > 0, F.col("ratio")).alias("ratio"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return result.select(
        doc_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "ratio",
        (~failed & F.coalesce(F.col("ratio") >= min_ratio, F.lit(False))).alias("kept"))
