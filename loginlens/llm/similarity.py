"""Near duplicates by word n-gram Jaccard similarity, found with a chosen-path join.

Every text is a set of word shingles.  The join splits the sets recursively on
sampled tokens: in each node of a random tree two of a set's MinHash values are
chosen, and the sets that share a value go to the same child.  Small buckets
are compared by brute force on their MinHash sketches; larger ones are split
again.  A bucket that is still large at the last level holds a large group of
near copies and becomes a candidate group as it is.  The whole descent is
repeated so often that a pair at the threshold is found with the wanted
probability.

Candidate groups are then verified exactly: their texts are read again, and
the similarity of every pair in a group comes from the full shingle sets.
Large groups are cut into blocks, so that a task holds two blocks at a time.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm import words
from loginlens.llm.workers import map_batches, runs
from loginlens.operators.components import connected_components
from loginlens.session import checkpoint_root

MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.998
SKETCH_SIZE = 64
CHOSEN_TOKENS = 2
MAX_DEPTH = 3
SMALL_BUCKET = 1000
BLOCK_TEXTS = 3000
BLOCK_CHARS = 12_000_000

_FACTORS = words.mix(np.arange(101, 101 + SKETCH_SIZE, dtype=np.uint64)) | np.uint64(1)


def repeats_for(recall: float, similarity: float = MIN_SIMILARITY,
                tokens: int = CHOSEN_TOKENS, depth: int = MAX_DEPTH) -> int:
    """Descents after which a pair of the given similarity shares a bucket with probability ``recall``.

    A pair misses one descent with probability m(d) = (1 - s (1 - m(d-1)))^tokens, m(0) = 0.
    The last level is reached only by pairs in large buckets, so this is the worst case.
    """
    miss = 0.0
    for _ in range(depth):
        miss = (1 - similarity * (1 - miss)) ** tokens
    return max(1, math.ceil(math.log(1 - recall) / math.log(miss)))


def _node(hashed_words: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashed_words.tobytes(), digest_size=8).digest(),
                          "little", signed=True)


def _sketch(batches):
    """For each text with a word: the hash of its word sequence, its length and MinHash values."""
    for batch in batches:
        for part in words.slices(batch):
            hashed, offsets = words.word_hashes(part.column("text"))
            full = np.flatnonzero(np.diff(offsets))
            nodes = pa.nulls(part.num_rows, pa.int64())
            sketches = pa.nulls(part.num_rows, pa.binary())
            if len(full):
                grams, starts = words.ngram_hashes(hashed, offsets, words.SHINGLE_WORDS)
                minima = np.empty((len(full), SKETCH_SIZE), np.uint32)
                for k, factor in enumerate(_FACTORS):
                    low = np.minimum.reduceat(grams * factor, starts[full])
                    minima[:, k] = words.mix(low) >> np.uint64(32)
                keys, values = [None] * part.num_rows, [None] * part.num_rows
                for i, row in zip(full.tolist(), minima):
                    keys[i] = _node(hashed[offsets[i]:offsets[i + 1]])
                    values[i] = row.tobytes()
                nodes, sketches = pa.array(keys, pa.int64()), pa.array(values, pa.binary())
            sizes = np.diff(words.text_bytes(part.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), part.column("text_hash"), nodes, pa.array(sizes, pa.int64()), sketches],
                ["doc", "text_hash", "node", "size", "sketch"])


def _stars(nodes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest node of its component in an adjacency matrix."""
    label = np.arange(len(nodes))
    np.fill_diagonal(linked, True)
    while True:
        rows, cols = np.nonzero(linked) if len(nodes) < 64 else (None, None)
        if rows is None:
            new = np.array([label[row].min() for row in linked])
        else:
            new = np.minimum.reduceat(label[cols], np.searchsorted(rows, label * 0 + np.arange(len(nodes))))
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    away = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[away], nodes[label[away]]


def _compare_buckets(batches):
    """Edges between the sets of each small bucket whose sketches agree closely enough."""
    least = SKETCH_SIZE * (MIN_SIMILARITY - 4 * math.sqrt(
        MIN_SIMILARITY * (1 - MIN_SIMILARITY) / SKETCH_SIZE))
    a, b = [], []
    for bucket in runs(batches, 1):
        nodes = bucket.column("node").to_numpy()
        if len(nodes) < 2:
            continue
        sketch = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), np.uint32)
        sketch = sketch.reshape(len(nodes), SKETCH_SIZE)
        if len(nodes) == 2:
            if (sketch[0] == sketch[1]).sum() >= least:
                a.append(nodes[:1])
                b.append(nodes[1:])
        else:
            alike = np.zeros((len(nodes), len(nodes)), np.uint8)
            for column in sketch.T:
                alike += column[:, None] == column
            x, y = _stars(nodes, alike >= least)
            a.append(x)
            b.append(y)
        if len(a) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _candidates(sets: DataFrame, repeats: int) -> DataFrame:
    """Edges that join all sets of a candidate group, by recursive splitting on chosen tokens."""
    def child(pick: int):
        place = F.pmod(F.xxhash64("path", F.lit(pick)), F.lit(SKETCH_SIZE)).cast("int")
        token = F.substring(F.col("sketch"), place * 4 + 1, F.lit(4))
        return F.xxhash64("path", F.lit(pick), token)

    rows = sets.select("node", "sketch", F.explode(F.array(
        *[F.lit(i).cast("bigint") for i in range(repeats)])).alias("path"))
    small, edges = [], []
    for depth in range(MAX_DEPTH):
        rows = rows.select("node", "sketch", F.explode(F.array(
            *[child(i) for i in range(CHOSEN_TOKENS)])).alias("path"))
        buckets = rows.groupBy("path").agg(
            F.count("*").alias("members"), F.min("node").alias("first")).where("members > 1")
        rows = rows.join(buckets, "path").checkpoint()
        small.append(rows.where(F.col("members") <= SMALL_BUCKET).select("path", "node", "sketch"))
        rows = rows.where(F.col("members") > SMALL_BUCKET)
        if rows.isEmpty():
            break
    else:
        edges.append(rows.select(F.col("node").alias("a"), F.col("first").alias("b")))
    compared = small[0]
    for more in small[1:]:
        compared = compared.unionByName(more)
    compared = compared.repartition("path").sortWithinPartitions("path")
    out = map_batches(compared, _compare_buckets, "a bigint, b bigint")
    for more in edges:
        out = out.unionByName(more)
    return out


def _shared(sets_a: list[np.ndarray], sets_b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of one list with every set of the other."""
    rows = np.repeat(np.arange(len(sets_a) + len(sets_b)), [len(s) for s in sets_a + sets_b])
    column, count = np.unique(np.concatenate(sets_a + sets_b), return_inverse=True, return_counts=True)[1:]
    keep = count[column] > 1
    rows, column = rows[keep], column[keep]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    sizes = np.diff(np.append(starts, len(column)))
    out = np.zeros((len(sets_a), len(sets_b)), np.float32)
    split = len(sets_a)
    for size in range(2, 16):  # rare shingles: count their pairs one by one
        at = starts[sizes == size]
        for i in range(size):
            for j in range(i + 1, size):
                x, y = rows[at + i], rows[at + j]
                cross = (x < split) & (y >= split)
                np.add.at(out, (x[cross], y[cross] - split), 1)
    common = np.flatnonzero(sizes >= 16)
    for at in range(0, len(common), 1024):  # frequent ones: products of incidence matrices
        some = common[at:at + 1024]
        incidence = np.zeros((len(sets_a) + len(sets_b), len(some)), np.float32)
        for k, c in enumerate(some):
            incidence[rows[starts[c]:starts[c] + sizes[c]], k] = 1
        out += incidence[:split] @ incidence[split:].T
    return out


def _verify(batches):
    """Links and components inside each pair of blocks, from the full shingle sets."""
    for group in runs(batches, 3):
        first, second = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        sets, nodes, block, copies = [], [], [], []
        seen = set()
        at = 0
        for part in words.slices(group):
            hashed, offsets = words.word_hashes(part.column("text"))
            grams, starts = words.ngram_hashes(hashed, offsets, words.SHINGLE_WORDS)
            for row in range(part.num_rows):
                node = group.column("node")[at].as_py()
                if node not in seen and node == _node(hashed[offsets[row]:offsets[row + 1]]):
                    seen.add(node)
                    sets.append(np.unique(grams[starts[row]:starts[row + 1]]))
                    nodes.append(node)
                    block.append(group.column("block")[at].as_py())
                    copies.append(group.column("copies")[at].as_py())
                at += 1
        nodes, block = np.array(nodes, np.int64), np.array(block)
        copies, sizes = np.array(copies, np.int64), np.array([len(s) for s in sets])
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        if not len(left) or not len(right):
            continue
        shared = _shared([sets[i] for i in left], [sets[i] for i in right])
        union = sizes[left][:, None] + sizes[right] - shared
        near = shared >= MIN_SIMILARITY * union - 1e-3
        if first == second:
            np.fill_diagonal(near, False)
            links = near @ copies
            a, b = _stars(nodes, near)
        else:
            links = np.zeros(len(nodes), np.int64)
            links[left], links[right] = near @ copies[right], copies[left] @ near
            both = np.zeros((len(nodes), len(nodes)), bool)
            both[np.ix_(left, right)] = near
            both[np.ix_(right, left)] = near.T
            a, b = _stars(nodes, both)
        leader = dict(zip(a.tolist(), b.tolist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(links.astype(np.int64)),
             pa.array([leader.get(n, n) for n in nodes.tolist()], pa.int64())],
            ["node", "links", "leader"])


def near_duplicates(documents: DataFrame, doc_column: str = "doc_id", text_column: str = "text",
                    recall: float = TARGET_RECALL) -> DataFrame:
    """The near-duplicate class of every document row.

    Returns the document's id, ``class_id``, the smallest id in its class, and
    ``n_links``, the number of other rows whose set of five-word shingles has a
    Jaccard similarity of at least 0.8 with its own; equal texts count as
    links.  A class is a connected component of those links.  Texts that are
    null or hold no word are in a class of their own.  Rows with a null id take
    part, and a class with no other id has a null ``class_id``.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    doc_type = documents.schema[doc_column].dataType.simpleString()
    source = documents.select(F.col(doc_column).alias("doc"), F.xxhash64(text_column).alias("text_hash"),
                              F.col(text_column).alias("text"))
    rows = map_batches(source, _sketch, f"doc {doc_type}, text_hash bigint, node bigint, size bigint, sketch binary"
                       ).checkpoint()
    sets = rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "text_hash")).alias("row"),
        F.count("*").alias("copies"), F.max("size").alias("size"), F.first("sketch").alias("sketch")).select(
        "node", "row.doc", "row.text_hash", "copies", "size", "sketch")
    groups = connected_components(_candidates(sets, repeats_for(recall)))
    member = groups.unionByName(groups.select(F.col("leader").alias("node"), "leader").distinct())
    found = sets.drop("sketch").join(member, "node")
    blocks = found.groupBy("leader").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_CHARS)).alias("blocks"))
    found = found.join(blocks, "leader").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")).checkpoint()
    # By id and text, so that rows with a null or repeated id meet only their own copies.
    texts = (source.join(found.hint("shuffle_hash"), source["doc"].eqNullSafe(found["doc"])
                         & (source["text_hash"] == found["text_hash"]))
             .select("leader", "block", "blocks", "node", "copies", "text"))
    paired = texts.select(
        "leader", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"),
        "block", "node", "copies", "text").select(
        "leader", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "node", "copies", "text")
    paired = paired.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
    verified = map_batches(paired, _verify, "node bigint, links bigint, leader bigint").checkpoint()
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    known = (sets.select("node", "doc", "copies").join(links, "node", "left")
             .join(classes, "node", "left")
             .select("node", F.coalesce("leader", "node").alias("leader"), "doc",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = known.groupBy("leader").agg(F.min("doc").alias("class_id"))
    known = known.join(smallest, "leader").select("node", "class_id", "n_links")
    return rows.select("doc", "node").join(known, "node", "left").select(
        F.col("doc").alias(doc_column),
        F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def drop_duplicates(documents: DataFrame, doc_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate class, that of the smallest id, with all columns.

    Rows that share one id stay or go together.
    """
    copies = near_duplicates(documents, doc_column, text_column).where(
        F.col(doc_column) != F.col("class_id")).select(F.col(doc_column).alias("_copy")).distinct()
    return documents.join(copies.hint("shuffle_hash"), documents[doc_column] == F.col("_copy"), "left_anti")
