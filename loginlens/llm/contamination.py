"""Benchmark passages inside documents, found by size-partitioned MinHash search.

Test items are short and documents can be long, so the similarity of the two
says little.  The items are therefore partitioned by size, and every document
is cut, for each partition, into overlapping windows only little longer than
the partition's items; some window holds a contained item whole.  A window
that agrees with an item in any of its MinHash values makes the pair a
candidate, and the candidate is verified by the exact share of the item's
shingles that the whole document holds.

A pair with a share of 0.8 agrees with its window at a rate of at least 0.33
for each of 24 hash functions, so that fewer than 1 in 10,000 such pairs are missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loginlens.llm import words
from loginlens.llm.workers import map_batches

MIN_CONTAINMENT = 0.8
HASH_FUNCTIONS = 24
SIZE_RATIO = 1.5
BLOCK_CHARS = 20_000_000
# Items with fewer words than a shingle, but at least so many, are searched as they are.
SHORT_WORDS = 3

_FACTORS = words.mix(np.arange(1, HASH_FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """MinHash values of test items by size partition, with the items' shingles."""

    def __init__(self, texts: list[str | None]):
        hashed, ends = words.word_hashes(pa.array(texts, pa.string()))
        grams, offsets = words.ngram_hashes(hashed, ends, words.SHINGLE_WORDS)
        # Short items by their number of words and their hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for n in range(SHORT_WORDS, words.SHINGLE_WORDS):
            whole, before = words.ngram_hashes(hashed, ends, n, short=False)
            for item in np.flatnonzero(np.diff(ends) == n).tolist():
                self.short.setdefault(n, {}).setdefault(int(whole[before[item]]), []).append(item)
        self.sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        sizes = np.diff(offsets)
        self.partitions = []
        longest = int(sizes.max()) if len(sizes) else 0
        while longest > 0:
            members = np.flatnonzero((sizes <= longest) & (sizes > longest / SIZE_RATIO))
            minima = [np.array([(self.sets[i] * f).min() for i in members]) for f in _FACTORS]
            order = [np.argsort(m) for m in minima]
            self.partitions.append((longest, [m[o] for m, o in zip(minima, order)],
                                    [members[o] for o in order]))
            rest = sizes[sizes <= longest / SIZE_RATIO]
            longest = int(rest.max()) if len(rest) else 0

    def candidates(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pairs (row, item) of which a window and the item share a MinHash value."""
        found = [np.zeros((0, 2), np.int64)]
        sizes = np.diff(offsets)
        if not len(grams):
            return found[0]
        cuts = []
        for longest, _, _ in self.partitions:
            step = max(1, -(-longest // 2))
            blocks = -(-sizes // step)
            row = np.repeat(np.arange(len(sizes)), blocks)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            cuts.append((offsets[row] + nth * step, row))
        for k, factor in enumerate(_FACTORS):
            hashed = grams * factor
            for (_, minima, members), (starts, row) in zip(self.partitions, cuts):
                low = np.minimum.reduceat(hashed, starts)
                window = low.copy()
                for ahead in (1, 2):
                    same = row[ahead:] == row[:-ahead]
                    np.minimum(window[:-ahead], low[ahead:], out=window[:-ahead], where=same)
                keys = minima[k]
                left = np.searchsorted(keys, window)
                hit = np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == window)
                while len(hit):
                    found.append(np.stack([row[hit], members[k][left[hit]]], 1))
                    left[hit] += 1
                    hit = hit[left[hit] < len(keys)]
                    hit = hit[keys[left[hit]] == window[hit]]
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, int]]:
        """Verified (row, item, number of the item's shingles in the text)."""
        hashed, ends = words.word_hashes(texts)
        short = {item for items in self.short.values() for same in items.values() for item in same}
        for n, items in self.short.items():
            found, before = words.ngram_hashes(hashed, ends, n, short=False)
            places = np.flatnonzero(np.isin(found, np.array(list(items), np.uint64)))
            rows = np.searchsorted(before, places, "right") - 1
            for row, key in sorted(set(zip(rows.tolist(), found[places].tolist()))):
                yield from ((row, item, 1) for item in items[key])
        grams, offsets = words.ngram_hashes(hashed, ends, words.SHINGLE_WORDS)
        for row, item in self.candidates(grams, offsets).tolist():
            shared = int(np.isin(self.sets[item], grams[offsets[row]:offsets[row + 1]]).sum())
            if item not in short and shared >= least * len(self.sets[item]) - 1e-9:
                yield row, item, shared


def _in_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list]:
    """The benchmark's rows, in blocks of limited text size."""
    items = benchmark.select(F.col(id_column).alias("item"), F.col(text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield sorted(map(tuple, part.collect()), key=repr)


def find_passages(documents: DataFrame, benchmark: DataFrame, doc_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text",
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row for each document row and benchmark row that it contains.

    Returns the document's id, the item's id, ``n_shingles`` (distinct five-word
    shingles of the item), ``n_shared`` (those that the document holds) and
    ``containment``, their ratio.  Null and empty texts match nothing; repeated
    rows each give their own result.  An item of three or four words is one shingle, found wherever these words
    follow one another; one of one or two words only matches a text of just these words.  The benchmark is matched in
    blocks of limited size, each against all documents.
    """
    source = documents.select(F.col(doc_column).alias("doc"), F.col(text_column).alias("text"))
    doc_type = source.schema["doc"].dataType.simpleString()
    item_type = benchmark.schema[item_column].dataType.simpleString()
    schema = (f"doc {doc_type}, item {item_type}, n_shingles bigint, n_shared bigint, "
              "containment double")
    arrow_type = to_arrow_type(benchmark.schema[item_column].dataType)
    out = None
    for rows in _in_blocks(benchmark, item_column, item_text_column):
        shared = source.sparkSession.sparkContext.broadcast(
            ([r[0] for r in rows], ItemIndex([r[1] for r in rows])))
        part = map_batches(source, _finder(shared, min_containment, arrow_type), schema)
        out = part if out is None else out.unionByName(part)
    return out.withColumnsRenamed({"doc": doc_column, "item": item_column})


def _finder(shared, least: float, item_type: pa.DataType) -> Callable:
    def find(batches):
        ids, index = shared.value
        for batch in batches:
            for part in words.slices(batch):
                hits = list(index.matches(part.column("text"), least))
                if hits:
                    rows, items, counts = map(list, zip(*hits))
                    sizes = [len(index.sets[i]) for i in items]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc").take(pa.array(rows)), pa.array([ids[i] for i in items], item_type),
                         pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                         pa.array([c / n for c, n in zip(counts, sizes)], pa.float64())],
                        ["doc", "item", "n_shingles", "n_shared", "containment"])
    return find


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text",
                      min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The document rows that contain no benchmark item, with all their columns."""
    def keep(shared):
        def run(batches):
            index = shared.value
            for batch in batches:
                for part in words.slices(batch, text_column):
                    clean = np.ones(part.num_rows, bool)
                    for row, _, _ in index.matches(part.column(text_column), min_containment):
                        clean[row] = False
                    yield part.filter(pa.array(clean))
        return run

    for rows in _in_blocks(benchmark, item_column, item_text_column):
        shared = documents.sparkSession.sparkContext.broadcast(ItemIndex([r[1] for r in rows]))
        documents = map_batches(documents, keep(shared), documents.schema)
    return documents
