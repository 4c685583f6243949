"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm import (
    alignment, contamination, cross_entropy, licences, main_text, pieces, pii, quality, quality_rules,
    shuffled_shards, similarity, token_files,
)
from loginlens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people have judged to be good."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of the pattern spans, all spans."""
    return pii.span_digest(pii.personal_data(_table(spark, folder, "documents")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, likelihood ratio against the trusted documents, and verdict for every document."""
    return quality_rules.judge_documents(
        _table(spark, folder, "documents"), _good_documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate class and its number of links."""
    return similarity.near_duplicates(_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, by line."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_text(_table(spark, folder, "pages"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to token files and read back: place, number and checksum of their ids."""
    documents = _table(spark, folder, "documents")
    files = token_files.write_token_files(documents, token_files.read_tokenizer())
    return token_files.read_token_files(files, documents.schema["doc_id"].dataType.simpleString())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, given its text, site and section."""
    return quality.score_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "labels")).drop("text_hash")


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good documents predicts each document than one of all documents."""
    return cross_entropy.score_documents(
        _table(spark, folder, "documents"), _good_documents(spark, folder))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and the text decoded from them."""
    model = pieces.read_model()
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), model)
    return pieces.decode_documents(encoded, model).withColumn("n_tokens", F.size("ids").cast("bigint"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item's shingles found."""
    return contamination.find_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def shuffled_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Each document's place in shards of equally many documents in random order, read back from them."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards.write_shards(_table(spark, folder, "documents"), shards).select(
        "doc_id", shuffled_shards.record_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return alignment.link_documents(_table(spark, folder, "documents"), alignment.read_vocabularies())
