"""Per-batch sinks that make replays harmless.

``UpsertLog`` keeps the rows an ``update``-mode aggregation emits: every
batch writes the keys it changed, with their new totals, to its own
``batch_id=<n>`` folder, replacing that folder if the batch is replayed.  The
current table is the latest row per key.  Every ``compact_every`` batches the
current table is also written whole as a compacted snapshot, so a reader
needs only the newest snapshot and the batches after it, however long the
stream has run.

``SnapshotLog`` keeps finished results of a ``complete``-mode aggregation
whose key set is bounded (countries, organisations): every batch publishes
the finished report in its own folder, and the current report is the one of
the highest batch id.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_COMPACT_EVERY = 50


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the finished ``<prefix>=<n>`` folders directly under ``path``.

    A folder is finished when its writer has left the ``_SUCCESS`` file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    numbers = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            value = name.split("=", 1)[1]
            if value.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                numbers.append(int(value))
    return sorted(numbers)


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


class UpsertLog:
    def __init__(self, path: str, keys: list[str], compact_every: int = DEFAULT_COMPACT_EVERY):
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def _log(self) -> str:
        return os.path.join(self.path, "log")

    @property
    def _compacted(self) -> str:
        return os.path.join(self.path, "compacted")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self._log, f"batch_id={batch_id}"))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = batch.sparkSession
            current = self._current_up_to(spark, batch_id)
            current.write.mode("overwrite").parquet(os.path.join(self._compacted, f"upto={batch_id}"))

    def _current_up_to(self, spark: SparkSession, last: int | None) -> DataFrame:
        batches = [b for b in _numbered_folders(spark, self._log, "batch_id") if last is None or b <= last]
        if not batches:
            raise RuntimeError(f"no micro-batch has been written to {self.path} yet")
        snapshots = [s for s in _numbered_folders(spark, self._compacted, "upto")
                     if last is None or s < last]
        base = snapshots[-1] if snapshots else -1
        parts = []
        if snapshots:
            parts.append(spark.read.parquet(os.path.join(self._compacted, f"upto={base}"))
                         .withColumn("batch_id", F.lit(base)))
        later = [os.path.join(self._log, f"batch_id={b}") for b in batches if b > base]
        if later:
            parts.append(spark.read.option("basePath", self._log).parquet(*later))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return _latest_per_key(rows, self.keys)

    def current(self, spark: SparkSession) -> DataFrame:
        return self._current_up_to(spark, None)


class SnapshotLog:
    def __init__(self, path: str, finish: Callable[[DataFrame], DataFrame] | None):
        self.path = path
        self.finish = finish

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # The finished report is ordered; its position is stored with each row
        # because Parquet files do not keep row order.
        finished = self.finish(batch).withColumn("_position", F.monotonically_increasing_id())
        finished.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def current(self, spark: SparkSession) -> DataFrame:
        """The report published by the latest batch, in its published order."""
        batches = _numbered_folders(spark, self.path, "batch_id")
        if not batches:
            raise RuntimeError(f"no micro-batch has been written to {self.path} yet")
        last = batches[-1]
        published = spark.read.parquet(os.path.join(self.path, f"batch_id={last}"))
        return published.orderBy("_position").drop("_position")
