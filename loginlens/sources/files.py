"""Writers and readers of output folders and single report files.

* ``write_csv_folder`` – a folder of CSV part files, each with a header,
  replacing the folder (the format every intermediate table is exchanged in).
* ``write_spread`` – the same rows spread evenly over ``n`` files without a
  key.
* ``export_single_csv`` – one ordered CSV file for a small report.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.sources.tables import CSV_READ_OPTIONS, cast_by_name

# CSV writing options: header in every part file, quotes doubled inside
# quoted fields, white space kept as data, timestamps with six fraction
# digits so that microseconds survive.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header, replacing the folder.

    Empty text is written like null and reads back as null, so callers pass
    cleaned rows, where empty text is already null.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder by header name and cast every column to ``schema``."""
    return cast_by_name(spark.read.options(**CSV_READ_OPTIONS).csv(path), schema)


def write_spread(df: DataFrame, path: str, n: int, fmt: str = "parquet") -> None:
    """Spread rows over ``n`` files of about equal size with no key, replacing the folder.

    Round-robin repartitioning sorts each input partition first, so a retried
    task sends every row to the same file again and a rerun gives the same
    files up to their names.  Parquet keeps every value exactly, including
    the difference between empty text and null; ``fmt="csv"`` writes CSV with
    a header instead.
    """
    spread = df.repartition(n)
    if fmt == "csv":
        write_csv_folder(spread, path)
    else:
        spread.write.mode("overwrite").format(fmt).save(path)


def _hadoop_fs(spark: SparkSession, path: str):
    """A private (not shared) Hadoop file system for ``path``; the caller closes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.FileSystem.newInstance(hpath.toUri(), conf)
    return jvm, fs, hpath, conf


def export_single_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write a small ordered report as the single file ``<folder>/tables/<name>.csv``.

    The report is written by one task, in its own row order, to a new staging
    folder beside the target; the part file is then moved into place and the
    staging folder removed.  Reports are bounded (a few thousand rows at most),
    so one writer task is the right shape for them.  Several reports may be
    exported at once from different threads.
    """
    spark = df.sparkSession
    tables = os.path.join(folder, "tables")
    staging = os.path.join(tables, f"_staging-{name}-{uuid.uuid4().hex}")
    target = os.path.join(tables, f"{name}.csv")
    df.coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(staging)
    jvm, fs, staging_path, conf = _hadoop_fs(spark, staging)
    try:
        parts = [s.getPath() for s in fs.listStatus(staging_path)
                 if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        # Only the report file itself lands in tables/, no checksum side file;
        # the setting belongs to this private file system instance.
        fs.setWriteChecksum(False)
        target_path = jvm.org.apache.hadoop.fs.Path(target)
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target_path, True, True, conf)
        fs.delete(staging_path, True)
    finally:
        fs.close()
    return target


def read_single_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one CSV file back in file order, numbering its data lines from 1.

    A multi-line CSV file is parsed by a single task from its first byte, so
    the ids given in that task follow the file's line order.
    """
    rows = cast_by_name(spark.read.options(**CSV_READ_OPTIONS).csv(path), schema)
    return rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), *rows.columns)
