"""Document quality with site priors: a hierarchical empirical-Bayes classifier.

A logistic model of plain text statistics gives each document its own evidence.
How much of a site's content is good adds to it: the rate of good documents is
estimated for all documents, for each site and for each section of a site, and
every level is shrunk toward the one above it, the more so the fewer documents
it has.  A document is kept when its evidence and its section's rate together
make it more likely good than bad.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm import words
from loginlens.llm.workers import map_batches
from loginlens.session import checkpoint_root

TRAIN_ROWS = 20_000
FEATURES = ("log_words", "upper_share", "symbol_share", "digit_share", "exclamation_share",
            "word_length", "distinct_words", "repeated_trigrams", "short_word_share", "no_words")

_UPPER, _LETTER, _SYMBOL, _DIGIT, _BANG = (np.zeros(256, bool) for _ in range(5))
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER |= _UPPER
_SYMBOL[list(b"#*$%&|<>")] = True
_DIGIT[ord("0"):ord("9") + 1] = True
_BANG[ord("!")] = True


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of distinct hashes of each row."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    first = np.unique(words.mix(hashes + rows * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    return np.bincount(rows[first].astype(np.int64), minlength=len(offsets) - 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null counts as empty."""
    data, at = words.text_bytes(texts)
    starts, ends, offsets = words.word_spans(data, at)
    n = np.diff(offsets)
    some = np.maximum(n, 1)
    chars = np.maximum(words.sums(~words.SPACE[data], at), 1)
    letters = np.maximum(words.sums(_LETTER[data], at), 1)
    hashed, _ = words.word_hashes(texts)
    grams, gram_offsets = words.ngram_hashes(hashed, offsets, 3, short=False)
    n_grams = np.diff(gram_offsets)
    return np.stack([
        np.log1p(n), words.sums(_UPPER[data], at) / letters, words.sums(_SYMBOL[data], at) / chars,
        words.sums(_DIGIT[data], at) / chars, words.sums(_BANG[data], at) / chars,
        np.log(chars / some), _distinct(hashed, offsets) / some,
        1 - (_distinct(grams, gram_offsets) + (n_grams == 0)) / np.maximum(n_grams, 1),
        words.sums(ends - starts <= 3, offsets) / some, n == 0], 1).astype(np.float64)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0,
                 steps: int = 50) -> tuple[float, np.ndarray]:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    ridge = np.full(z.shape[1], penalty)
    ridge[0] = 1e-3
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge),
                               z.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    weights = w[1:] / scale
    return float(w[0] - weights @ mean), weights


def _logit(p):
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def with_section_rates(rows: DataFrame) -> DataFrame:
    """Adds ``rate``: the part of good documents in a row's section, without the row itself, shrunk level by level.

    A section is pulled towards its site and a site towards all documents.  The
    strength of each pull is that of a beta prior whose spread matches the
    spread of the rates found below it.
    """
    sections = rows.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("good").alias("k")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("k").alias("site_k"))
    total = sites.agg(F.sum("site_n"), F.sum("site_k")).first()
    if not total[0]:
        return rows.withColumn("rate", F.lit(0.5))
    overall = min(max(total[1] / total[0], 1e-6), 1 - 1e-6)

    def strength(groups, n, k, centre):
        spread = groups.agg(F.sum(n * (k / n - centre) ** 2) / F.sum(n)).first()[0] or 0.0
        return min(max(overall * (1 - overall) / max(spread, 1e-9) - 1, 1.0), 1e4)

    def shrunk(n, k, pull, centre):
        return (k + pull * centre) / (n + pull)

    n, k, site_n, site_k = map(F.col, ("n", "k", "site_n", "site_k"))
    a = strength(sites, site_n, site_k, F.lit(overall))
    both = sections.join(sites.withColumnRenamed("site", "whole_site"), F.col("site").eqNullSafe(F.col("whole_site")))
    b = strength(both, n, k, shrunk(site_n, site_k, a, overall))
    both = both.withColumnsRenamed({"site": "rated_site", "section": "rated_section"}).drop("whole_site")
    good = F.col("good")
    return rows.join(both, F.col("site").eqNullSafe(F.col("rated_site"))
                     & F.col("section").eqNullSafe(F.col("rated_section"))).withColumn(
        "rate", shrunk(n - 1, k - good, b, shrunk(site_n - 1, site_k - good, a, overall)))


def score_documents(documents: DataFrame, labels: DataFrame, doc_column: str = "doc_id",
                    text_column: str = "text", site_column: str = "source",
                    section_column: str = "lang", label_column: str = "quality",
                    train_rows: int = TRAIN_ROWS) -> DataFrame:
    """The probability that each document row is good, and whether it is kept.

    ``labels`` holds ids with 1 for good and 0 for bad; the text model is fitted
    to at most ``train_rows`` labelled rows, those whose ids have the smallest
    hashes.  Returns the id, ``text_hash`` (which tells rows of one id apart),
    ``evidence`` (log-odds from the text alone), ``section_rate`` and ``score``,
    the probability from both, and ``kept``.  ``site_column`` and ``section_column``
    stand for the host and the path that a document comes from; name columns made from its
    URL where there is one.  Null sites and sections are groups of their own.
    Without both kinds of labels every document is kept.
    """
    checkpoint_root(documents.sparkSession)
    id_type = documents.schema[doc_column].dataType.simpleString()
    source = documents.select(
        F.col(doc_column).alias("doc"), F.col(site_column).cast("string").alias("site"),
        F.col(section_column).cast("string").alias("section"), F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_hash"))

    def measure(batches):
        for batch in batches:
            for part in words.slices(batch):
                x = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("doc", "site", "section", "text_hash")]
                    + [pa.array(c) for c in x.T], ["doc", "site", "section", "text_hash", *FEATURES])

    rows = map_batches(source, measure, f"doc {id_type}, site string, section string, text_hash bigint, "
                       + ", ".join(f"{f} double" for f in FEATURES)).checkpoint()
    known = labels.select(F.col(doc_column).alias("doc"), F.col(label_column).cast("double").alias("y"))
    labelled = rows.join(known.where("y is not null"), "doc")
    # Only about as many rows as are used reach the driver, however many have labels.
    highest = min(6 * train_rows * 2**64 // (5 * max(labelled.count(), 1)), 2**64) - 2**63 - 1
    train = (labelled.where(F.xxhash64("doc") <= highest)
             .orderBy(F.xxhash64("doc"), "text_hash", "y").limit(train_rows)
             .select("y", *FEATURES).toPandas().to_numpy(float))
    y = train[:, 0]
    if len(set(y.tolist())) < 2:
        return rows.select(F.col("doc").alias(doc_column), "text_hash", F.lit(0.0).alias("evidence"),
                           F.lit(1.0).alias("section_rate"), F.lit(1.0).alias("score"),
                           F.lit(True).alias("kept"))
    intercept, weights = fit_logistic(train[:, 1:], y)
    base = float(np.log(y.mean() / (1 - y.mean())))
    odds = F.lit(intercept)
    for name, weight in zip(FEATURES, weights.tolist()):
        odds = odds + F.col(name) * weight
    rows = rows.select("doc", "site", "section", "text_hash", (odds - base).alias("evidence"),
                       (1 / (1 + F.exp(-odds))).alias("good"))
    joined = with_section_rates(rows)
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("rate")))))
    return joined.select(F.col("doc").alias(doc_column), "text_hash", "evidence",
                         F.col("rate").alias("section_rate"), score.alias("score"),
                         (score >= 0.5).alias("kept"))


def drop_bad(documents: DataFrame, labels: DataFrame, doc_column: str = "doc_id",
             text_column: str = "text", **options) -> DataFrame:
    """The document rows that ``score_documents`` keeps, with all their columns."""
    bad = score_documents(documents, labels, doc_column, text_column, **options).where(~F.col("kept"))
    bad = bad.select(F.col(doc_column).alias("_bad_doc"), F.col("text_hash").alias("_bad_text")).distinct()
    return documents.join(
        bad.hint("shuffle_hash"), documents[doc_column].eqNullSafe(F.col("_bad_doc"))
        & (F.xxhash64(documents[text_column]) == F.col("_bad_text")), "left_anti")
