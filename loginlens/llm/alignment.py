"""Two tokenizers' tokens of the same texts, aligned by the bytes they stand for.

Both token sequences of a text spell the same bytes, so a token is placed by
where its bytes end.  A batch's tokens are flattened with the index of their
document, running sums of their lengths give the ends, and a hash join of both
sides on document and end gives every cut between tokens.  Between two neighbouring
cuts lie one token of each side: a link.  Cuts that both sides share part the
text into groups, the smallest stretches that both spell with whole tokens.

How often two ids are linked in all documents is counted by chunks of documents.
Spark adds up the chunks' counts and sends each chunk the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm import words
from loginlens.llm.token_files import byte_letters
from loginlens.llm.workers import map_batches, ship_package
from loginlens.session import job_folder

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 21
PART_CHARS = 1 << 16

# How byte-level vocabularies part a text into words.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# A token of neither vocabulary goes on over the start of a word.
_WORD_START = re.compile(r"(?<=[a-z]) (?=[a-z])")
_DOCUMENT_BITS = 40


class ByteLevel:
    """A byte-level vocabulary from a file of the ``tokenizers`` library; texts get a space before them.

    The faster ``tiktoken`` merges by the tokens' ids, so these must rise in the order of the file's merges.
    """

    def __init__(self, definition: bytes):
        import tiktoken

        file = json.loads(definition)
        special = {t["id"] for t in file["added_tokens"]}
        letters = {letter: b for b, letter in byte_letters().items()}
        ranks = {bytes(letters[c] for c in t): i for t, i in file["model"]["vocab"].items() if i not in special}
        merged = [file["model"]["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")]
                  for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary are not in the order of its merges")
        self.encoding = tiktoken.Encoding("byte level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: t for t, i in ranks.items()}
        self.bytes_of = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece vocabulary, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = pa.array(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _text_parts(text: str | None) -> list[str]:
    """A long text cut before words, so that an encoder never has all of it; the spaces at the cuts are left out."""
    if not text:
        return []
    parts, start = [], 0
    while len(text) - start > PART_CHARS:
        cut = _WORD_START.search(text, start + PART_CHARS)
        if not cut:
            break
        parts.append(text[start:cut.start()])
        start = cut.end()
    return [*parts, text[start:]]


def encode(texts: list[str | None], side: ByteLevel | Pieces) -> list[np.ndarray]:
    """The ids of every text with a space before it; those that don't spell it exactly become empty."""
    parts = [_text_parts(t) for t in texts]
    found = iter(side.encode([p for of_text in parts for p in of_text]))
    ids = [np.array([i for _ in of_text for i in next(found)], np.int32) for of_text in parts]
    data, ends = words.text_bytes(side.bytes_of.take(pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))))
    data, ends = memoryview(data), ends[np.cumsum([0, *map(len, ids)])].tolist()
    return [i if t and data[a:b] == b" " + t.encode() else i[:0] for i, a, b, t in zip(ids, ends[:-1], ends[1:], texts)]


def read_vocabularies(first: str | None = None, second: str | None = None) -> tuple[bytes, bytes]:
    """The content of both vocabulary files; by default those named here in the folder TOKENIZER_DIR."""
    out = []
    for path, name in ((first, FIRST_FILE), (second, SECOND_FILE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return tuple(out)


_encoders: dict[int, tuple[ByteLevel, Pieces]] = {}


def encoders(files: tuple[bytes, bytes]) -> tuple[ByteLevel, Pieces]:
    """The encoders of two vocabularies, kept between the tasks of a worker process."""
    key = hash(files)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteLevel(files[0]), Pieces(files[1])
    return _encoders[key]


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))


def _token_ends(ids: pa.ListArray, bytes_of: pa.Array) -> pa.Array:
    """For every token a key of its document in the batch and the place where its bytes end there."""
    parents = pc.list_parent_indices(ids).to_numpy()
    sizes = pc.binary_length(bytes_of).take(pc.list_flatten(ids)).cast(pa.int64())
    total = np.concatenate([[0], pc.cumulative_sum(sizes).to_numpy()])
    before = total[ids.offsets.to_numpy()[:-1]]
    return pa.array((parents << _DOCUMENT_BITS) + total[1:] - before[parents])


def align(first: pa.ListArray, second: pa.ListArray, first_bytes: pa.Array, second_bytes: pa.Array) -> pa.ListArray:
    """The cuts of every document in order: 1 where a token of the first side ends, 2 of the second, 3 of both."""
    sides = [pa.table({"end": _token_ends(ids, known), name: pa.array(np.full(len(ids.flatten()), code, np.int8))})
             for ids, known, name, code in ((first, first_bytes, "a", 1), (second, second_bytes, "b", 2))]
    cuts = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    codes = pc.add(cuts["a"].fill_null(0), cuts["b"].fill_null(0)).to_numpy()
    per_document = np.bincount(cuts["end"].to_numpy() >> _DOCUMENT_BITS, minlength=len(first))
    offsets = np.concatenate([[0], np.cumsum(per_document)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes))


def _links(first: pa.Array, second: pa.Array, cuts: pa.Array) -> np.ndarray:
    """The pair of ids of every link, the first side's in the upper half of a 64-bit integer."""
    codes = cuts.flatten().to_numpy()
    a, b = (np.cumsum(codes & bit != 0) - (codes & bit != 0) for bit in (1, 2))
    return (first.flatten().to_numpy()[a].astype(np.int64) << 32) + second.flatten().to_numpy()[b]


def _aligned(part: pa.RecordBatch, sides: tuple[ByteLevel, Pieces]) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
    """Both sides' ids of a batch's texts, and their cuts; a text that either side can't spell has none."""
    texts = part.column("text").to_pylist()
    both = [encode(texts, side) for side in sides]
    first, second = (_lists([i if len(a) and len(b) else i[:0] for i, a, b in zip(ids, *both)]) for ids in both)
    return first, second, align(first, second, *(side.bytes_of for side in sides))


def align_documents(documents: DataFrame, vocabularies: tuple[bytes, bytes], doc_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Both sides' ids of every document row, and where their tokens end.

    Returns the id, ``first`` and ``second``, the ids, and ``cuts``: for every place
    where a token ends, 1, 2 or 3 for the first side, the second or both.  Texts
    that are null, empty or not spelled exactly by both vocabularies have no
    tokens.  Repeated rows are aligned each by itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)
    id_type = documents.schema[doc_column].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in words.slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc"), *_aligned(part, encoders(shared.value))],
                                                 ["doc", "first", "second", "cuts"])

    return map_batches(documents.select(F.col(doc_column).alias("doc"), F.col(text_column).alias("text")), run,
                       f"doc {id_type}, first array<int>, second array<int>, cuts array<tinyint>"
                       ).withColumnRenamed("doc", doc_column)


_group_texts = pa.array([], pa.string())


def group_digest(first: np.ndarray, second: np.ndarray, cuts: np.ndarray) -> str:
    """SHA-256 of a document's ids by group: ids joined by commas, the sides by | and the groups by ;.

    Without tokens it is empty.
    """
    global _group_texts
    if not len(cuts):
        return ""
    both = cuts == 3
    # How many groups end before each token, and from that each token's place among all.
    groups = np.cumsum(both) - both
    a, b = groups[cuts & 1 != 0], groups[cuts & 2 != 0]
    n_a, n_b = (np.concatenate([[0], np.cumsum(np.bincount(g))]) for g in (a, b))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + n_b[a]] = first * 4 + both[cuts & 1 != 0]
    codes[np.arange(len(b)) + n_a[b + 1]] = second * 4 + 2 * both[cuts & 2 != 0]
    codes[-1] += 1
    if codes.max() >= len(_group_texts):
        _group_texts = pa.array([f"{i}{mark}" for i in range(int(codes.max()) // 4 + 1) for mark in (",", "|", ";", "")])
    return hashlib.sha256(words.text_bytes(_group_texts.take(pa.array(codes)))[0]).hexdigest()


def link_documents(documents: DataFrame, vocabularies: tuple[bytes, bytes], doc_column: str = "doc_id",
                   text_column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """How well both sides of each document row fit, judged by the links of all documents.

    Returns the id, the numbers of tokens of both sides (``n_a``, ``n_b``), of
    groups and of links; ``n_best``, the links to which their second id is
    joined most often; ``count_sum``, the links' counts added up; and
    ``groups_sha256``, the ``group_digest``.  Documents without tokens, as in
    ``align_documents``, have zeros and an empty digest.

    Texts are encoded once.  Of each chunk of about ``chunk_bytes`` of text, or
    a longer document, a table in the checkpoint folder keeps the distinct pairs with their
    counts and, for each document, the numbers of its links' pairs among them.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabularies)
    id_type = documents.schema[doc_column].dataType.simpleString()
    figures = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"

    def count(batches):
        chunk = TaskContext.get().partitionId() << 33
        for part in words.gathered(batches, chunk_bytes):
            first, second, cuts = _aligned(part, encoders(shared.value))
            links = _links(first, second, cuts)
            pairs = pa.table({"pair": links}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]).sort_by("pair").combine_chunks()
            places = np.searchsorted(pairs["pair"].to_numpy(), links).astype("<u4")
            sizes = [pc.list_value_length(c).cast(pa.int64()) for c in (first, second, cuts)]
            offsets = cuts.offsets.to_numpy()
            both = words.sums(cuts.values.to_numpy() == 3, offsets)
            digests = [group_digest(*(x.values.to_numpy() for x in row)) for row in zip(first, second, cuts)]
            rows = part.num_rows
            # The pairs stand in a row of their own.
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * rows, pa.int64()), part.column("doc"), *sizes[:2], pa.array(both), sizes[2],
                 pa.array(digests, pa.string()),
                 pa.array([_planes(places[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                 pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int64()))], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int64()), pa.nulls(1, part.schema.field("doc").type), *[pa.nulls(1, pa.int64())] * 4,
                 pa.nulls(1, pa.string()), pa.nulls(1, pa.binary()),
                 *[pa.ListArray.from_arrays(pa.array([0, pairs.num_rows], pa.int32()), pairs[c].combine_chunks())
                   for c in ("pair", "count_all")]], names)
            chunk += 1

    names = ["chunk", "doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "pairs", "counts"]
    path = job_folder(spark, "alignment")
    map_batches(documents.select(F.col(doc_column).alias("doc"), F.col(text_column).alias("text")), count,
                f"chunk bigint, doc {id_type}, {figures}, groups_sha256 string, places binary, pairs array<bigint>, "
                "counts array<bigint>").write.parquet(path)
    rows = spark.read.parquet(path).where("pairs is null").drop("pairs", "counts")
    chunks = spark.read.parquet(path).where("pairs is not null").select(
        "chunk", F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("chunk", "p.pairs", "p.counts")

    second_id = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))
    totals = chunks.groupBy("pairs").agg(F.sum("counts").alias("n"))
    totals = totals.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(second_id)))
    totals = chunks.select("chunk", "pairs").join(totals, "pairs")

    def score(documents: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("pairs")
        n, best = totals["n"].to_numpy(), totals["best"].to_numpy()
        places = [_from_planes(p) for p in documents["places"].to_pylist()]
        found = [pa.array([int(values[p].sum()) for p in places], pa.int64()) for values in (best, n)]
        return pa.table([documents[c] for c in names[1:6]] + found + [documents["groups_sha256"]],
                        [*names[1:6], "n_best", "count_sum", "groups_sha256"])

    ship_package(spark)
    return rows.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        score, f"doc {id_type}, {figures}, n_best bigint, count_sum bigint, groups_sha256 string"
    ).withColumnRenamed("doc", doc_column)


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers as their lowest bytes, then their second bytes and so on, which compress well."""
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)
