"""The trie of conversations: who shares which beginning, and what that saves.

Every distinct beginning of a conversation is a node.  Conversations are sorted
by their turns, so those that share a beginning are neighbours, and how far two
neighbours agree says where they part.  These edges between neighbours are
taken from the deepest to the shallowest, and a union-find merges what they
connect: every merge makes a node at which conversations branch.

The sorted conversations are split into ranges, and each range builds its own
forest.  A node can continue in the next range only if it lies on the first or
last conversation of its own.  These open nodes are all that the ranges have to
exchange: they are contracted to one row each, added up and merged by depth.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.workers import map_batches
from loginlens.session import checkpoint_root

# Conversations that differ in their turns, in one range.
RANGE_PATHS = 200_000
# Ids are packed by blocks of so many, so that a frequent conversation is few rows.
ID_BLOCK = 1 << 16
DIGEST = 16
WORD = r"[^\x20\x09-\x0D]+"

NODE = ("depth int, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends_sha256 string, parent_conv_id bigint")
# Open nodes also have the key of their turns and that of their parent, and their last turn's words.
OPEN = "key binary, parent binary, words bigint"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``path, words, block, n, first_id, ids``: equal conversations packed together, by block of ids.

    ``path`` is the sequence of 16-byte digests of role and text, ``words`` the
    number of words of each turn, ``ids`` the ids in ascending order with commas.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    return paths.groupBy("path", "words", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        "path", "words", "block", F.size("ids").alias("n"), F.get("ids", F.lit(0)).alias("first_id"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))


def _distinct(batches):
    """``path, words, n, first_id, ends`` of each conversation that occurs, from rows sorted by path and block."""
    path = None
    for batch in batches:
        columns = (batch.column(c) for c in ("path", "n", "first_id", "ids"))
        words = batch.column("words")
        for i, (now, n, first, ids) in enumerate(zip(*(c.to_pylist() for c in columns))):
            if now != path:
                if path is not None:
                    yield path, sizes, total, lowest, ends.hexdigest()
                path, sizes, total, lowest, ends = now, words[i].as_py(), 0, first, hashlib.sha256()
            if total:
                ends.update(b",")
            ends.update(ids.encode())
            total, lowest = total + n, min(lowest, first)
    if path is not None:
        yield path, sizes, total, lowest, ends.hexdigest()


def _common_turns(a: bytes, b: bytes) -> int:
    """How many whole turns two paths share from their beginning."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST:middle * DIGEST] == b[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _key(path: bytes) -> bytes:
    return hashlib.md5(path).digest()


class Forest:
    """The nodes of one range of sorted, distinct conversations, by union-find.

    A component is a run of neighbouring conversations, and its top the deepest node that
    all of them share.  Nodes on the first or last conversation are open: they
    leave out what their open children add.
    """

    def __init__(self, rows):
        self.paths, self.sizes, self.n, self.first, self.ends = (list(c) for c in zip(*rows))
        count = len(self.paths)
        self.parent = list(range(count))
        self.top = [len(p) // DIGEST for p in self.paths]
        self.children, self.leaves, self.saved = [0] * count, [0] * count, [0] * count
        # Components whose top still waits for its parent, and nodes whose parent is known by then.
        self.below: list[list[int]] = [[] for _ in range(count)]
        self.closed: list[list] = []
        self.open: list[tuple] = []
        # Where a component begins and ends, to see whether it is open.
        self.low, self.high = list(range(count)), list(range(count))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _emit(self, i: int) -> bool:
        """Write the top node of a component; true if it is open."""
        depth, path = self.top[i], self.paths[i]
        words = self.sizes[i][depth - 1] if depth else 0
        is_open = self.low[i] == 0 or self.high[i] == len(self.paths) - 1
        ends = self.ends[i]
        if is_open:
            self.open.append((depth, self.first[i], self.n[i], self.children[i], self.leaves[i], self.saved[i], ends,
                              None, _key(path[:depth * DIGEST]), _key(path[:(depth - 1) * DIGEST]) if depth else None, words))
            parent, key = None, self.open[-1][8]
        else:
            self.leaves[i] = self.leaves[i] or 1
            self.saved[i] += (self.n[i] - 1) * words
            self.closed.append([depth, self.first[i], self.n[i], self.children[i], self.leaves[i], self.saved[i],
                                ends or _NO_ENDS, None, None, None, None])
            parent, key = self.first[i], None
        for node in self.below[i]:
            self.closed[node][7], self.closed[node][9] = parent, key
        self.below[i] = [] if is_open else [len(self.closed) - 1]
        return is_open

    def raise_to(self, i: int, depth: int) -> None:
        """Write a component's nodes that are deeper than ``depth``, so that its top is there."""
        while self.top[i] > depth:
            is_open = self._emit(i)
            self.top[i] -= 1
            self.ends[i] = None
            self.children[i] = 0 if is_open else 1
            if is_open:
                self.leaves[i] = self.saved[i] = 0

    def merge(self, i: int, j: int, depth: int) -> None:
        """Join two neighbouring components at the node where they part."""
        i, j = self.find(i), self.find(j)
        self.raise_to(i, depth)
        self.raise_to(j, depth)
        if len(self.below[i]) < len(self.below[j]):
            i, j = j, i
        self.parent[j] = i
        self.below[i] += self.below[j]
        self.below[j] = []
        self.low[i], self.high[i] = min(self.low[i], self.low[j]), max(self.high[i], self.high[j])
        self.first[i] = min(self.first[i], self.first[j])
        self.ends[i] = self.ends[i] or self.ends[j]
        for values in (self.n, self.children, self.leaves, self.saved):
            values[i] += values[j]

    def nodes(self) -> list:
        """All nodes of the range, the open ones last."""
        depths = np.array([_common_turns(a, b) for a, b in zip(self.paths, self.paths[1:])], np.int64)
        for edge in np.argsort(-depths, kind="stable").tolist():
            self.merge(edge, edge + 1, int(depths[edge]))
        root = self.find(0)
        self.raise_to(root, 0)
        self._emit(root)
        return self.closed + self.open


_COLUMNS = ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_conv_id",
            "key", "parent", "words")
_TYPES = (pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.int64())


def _batches(nodes: list):
    for at in range(0, len(nodes), 10_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*nodes[at:at + 10_000]), _TYPES)], _COLUMNS)


def _range_nodes(batches):
    rows = list(_distinct(batches))
    if rows:
        yield from _batches(Forest(rows).nodes())


def _merge_open(batches):
    """Finish the open nodes of all ranges, whose sums are given, from the deepest to the root."""
    nodes = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    added: dict[bytes, list[int]] = {}
    out = []
    for depth, first, n, children, leaves, saved, ends, _, key, parent, words in sorted(nodes, key=lambda r: -r[0]):
        more = added.pop(key, (0, 0, 0))
        children, leaves = children + more[0], leaves + more[1] or 1
        saved += more[2] + (n - 1) * words
        above = added.setdefault(parent, [0, 0, 0])
        for i, value in enumerate((1, leaves, saved)):
            above[i] += value
        out.append([depth, first, n, children, leaves, saved, ends or _NO_ENDS, None, key, parent, words])
    lowest = {node[8]: node[1] for node in out}
    for node in out:
        node[7] = lowest.get(node[9])
    yield from _batches(out)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_paths: int = RANGE_PATHS) -> DataFrame:
    """The nodes of the trie of all conversations, one row for each distinct beginning.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's turns are
    ordered by ``turn``, null first, then by role and a digest of the text; a null
    role or text is empty.  ``conversations`` may list more ``conv_id``, which have no turns.  Repeated
    rows are repeated turns.  Without conversations there are no nodes.

    Returns ``conv_id``, the smallest id that begins this way; ``depth``, the number of turns;
    ``parent_conv_id``, the parent's ``conv_id``, null for the root; ``n_convs``, the
    conversations that begin this way; ``n_children``; ``n_leaves``, the childless nodes at or
    below it; ``saved_tokens``, the words that need not be read again when each node at or
    below it is read once; and ``ends_sha256``, a digest of the ascending ids that end here.

    A conversation's digests, 16 bytes a turn, are held together; its texts are not.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    packed = conversation_paths(turns, conversations).checkpoint()
    ranges = packed.count() // range_paths + 1
    ordered = packed.repartitionByRange(ranges, "path").sortWithinPartitions("path", "block")
    nodes = map_batches(ordered, _range_nodes, f"{NODE}, {OPEN}").checkpoint()

    # Two conversations for each range have open nodes, so these are few.
    first = {"conv_id": F.min, "n_convs": F.sum, "n_children": F.sum, "n_leaves": F.sum, "saved_tokens": F.sum,
             "ends_sha256": F.max, "parent_conv_id": F.max}
    summed = nodes.where("key is not null").groupBy("depth", "key", "parent", "words").agg(
        *[how(c).alias(c) for c, how in first.items()]).select(*_COLUMNS)
    opened = map_batches(summed.coalesce(1), _merge_open, f"{NODE}, {OPEN}").checkpoint()
    parents = opened.select(F.col("key").alias("parent"), F.col("conv_id").alias("open_parent"))
    closed = nodes.where("key is null").join(F.broadcast(parents), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "open_parent"))
    return closed.unionByName(opened, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
