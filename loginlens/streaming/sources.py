"""Streaming readers of the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loginlens.sources.tables import LOGIN_ATTEMPTS_SCHEMA, TEXT_LINES_SCHEMA


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` in arrival (modification) order.

    ``path`` is a folder that files are added to, or a single Parquet file,
    which is then streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def login_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, path, LOGIN_ATTEMPTS_SCHEMA, max_files_per_trigger)


def text_stream(spark: SparkSession, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, path, TEXT_LINES_SCHEMA, max_files_per_trigger)
