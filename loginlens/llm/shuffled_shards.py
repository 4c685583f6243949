"""Records in random order, dealt to equal shards, by an external shuffle in two passes.

The first pass scatters the records over buckets by a seeded hash, so many that
a task can hold each of them in memory.  The second pass shuffles every bucket
by itself and writes it.  The buckets' sizes are counted before, so each bucket
knows its place in the whole order and writes only to the one or two shards there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loginlens.llm.workers import map_batches
from loginlens.session import job_folder

BUCKET_BYTES = 1 << 25


def record_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end; a null text has only that one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def fisher_yates(rows: int, random: np.random.Generator) -> np.ndarray:
    """A random order: each place in turn, from the last, gets one of the rows not yet placed."""
    order = list(range(rows))
    picks = random.integers(0, np.arange(rows, 0, -1)).tolist()
    for last, pick in zip(range(rows - 1, -1, -1), picks):
        order[last], order[pick] = order[pick], order[last]
    return np.array(order, np.int64)


def write_shards(documents: DataFrame, shards: int, folder: str | None = None, seed: int = 42,
                 bucket_bytes: int = BUCKET_BYTES, text_column: str = "text") -> DataFrame:
    """Write all records in random order to ``shards`` shards whose numbers of rows differ by at most one.

    The shards are the Parquet folders ``shard=0`` and so on in ``folder``, by
    default a new one under the checkpoint folder.  Returns the records read
    back, with ``shard`` and ``slot``, the place in it from 0; columns of the
    records with these names are left out.

    The order depends on the seed and the records, not on how they are split
    over files and machines.  Nulls count as values.  Rows that are equal in
    all columns fall into one bucket.  If they crowd it, all records are
    scattered by their places in the input instead, which then also decide the order.
    A single record of more than ``bucket_bytes`` is held whole.  An empty table
    gives empty shards.
    """
    spark = documents.sparkSession
    folder = folder or job_folder(spark, "shards")
    names = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    rows = documents.select(F.struct(*names).alias("record"), record_size(F.col(text_column)).alias("size"))
    buckets = (rows.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    key = F.xxhash64(F.lit(seed), "record")
    bucket = F.pmod(key, F.lit(buckets)).cast("int")

    def counted(bucket: Column) -> list:
        return rows.groupBy(bucket.alias("bucket")).agg(
            F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()

    sizes = counted(bucket)
    if any(r.n > 1 and r.bytes > 4 * bucket_bytes for r in sizes):
        bucket = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("int")
        sizes = counted(bucket)
    held = np.zeros(buckets, np.int64)
    held[[r.bucket for r in sizes]] = [r.n for r in sizes]
    before = np.concatenate([[0], np.cumsum(held)])
    starts = before[-1] * np.arange(shards + 1) // shards

    def shuffle(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        whole = pa.Table.from_batches(batches)
        number = batches[0].column("bucket")[0].as_py()
        batches.clear()
        # Records arrive in any order; from that of their hashes the same seed always leads to the same one.
        order = np.argsort(whole["key"].to_numpy(), kind="stable")
        order = order[fisher_yates(len(order), np.random.default_rng([seed, number]))]
        places = before[number] + np.arange(len(order))
        shard = np.searchsorted(starts, places, "right") - 1
        for at in range(0, len(order), 1000):
            some = slice(at, at + 1000)
            yield pa.RecordBatch.from_arrays(
                [whole["record"].take(pa.array(order[some])).combine_chunks(), pa.array(places[some] - starts[shard[some]]),
                 pa.array(shard[some].astype(np.int32))], ["record", "slot", "shard"])

    record = rows.schema["record"]
    schema = T.StructType([record, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    scattered = rows.select("record", key.alias("key"), bucket.alias("bucket")).repartitionById(buckets, F.col("bucket"))
    (map_batches(scattered, shuffle, schema).select("record.*", "slot", "shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
    return spark.read.schema(T.StructType([*record.dataType.fields, *schema.fields[1:]])).parquet(folder)
