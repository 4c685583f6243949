"""Token ids in files of directly addressable codes.

Every id is cut into bytes, lowest first, and the bytes of one place form a
level.  A level keeps, besides its bytes, a bitmap that says which ids go on in
the next level, and a directory with the number of set bits before every
512th, so that the place of any id in the next level is found without reading
what stands before it.  Any token can be read alone.

A file holds whole documents: ``DACT``, the number of levels, documents and
tokens, the documents' offsets, their ids as an Arrow stream, and the levels.
"""

from __future__ import annotations

import json
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm import words
from loginlens.llm.pieces import Segments
from loginlens.llm.workers import map_batches
from loginlens.session import checkpoint_root, job_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FILE_TOKENS = 4_000_000
RANK_BITS = 512
SLICE_BYTES = 1 << 23

_MAGIC = b"DACT"
_WORD_END = b"\0"
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The levels (bytes, continuation bitmap, rank directory) of non-negative ids."""
    out = []
    rest = ids.astype(np.uint64)
    while len(rest) or not out:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.concatenate([bitmap, np.zeros(-len(bitmap) % (RANK_BITS // 8), np.uint8)])
        blocks = _ONES[bitmap].reshape(-1, RANK_BITS // 8).sum(1, dtype=np.uint64)
        ranks = np.concatenate([np.zeros(1, np.uint64), np.cumsum(blocks, dtype=np.uint64)])
        out.append(((rest & np.uint64(0xFF)).astype(np.uint8), bitmap, ranks))
        rest = rest[more] >> np.uint64(8)
    return out


class TokenFile:
    """Random access to the tokens of one file's content."""

    def __init__(self, content: bytes):
        magic, levels, self.n_docs, self.n_tokens, id_bytes = struct.unpack_from("<4sIQQQ", content)
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        at = struct.calcsize("<4sIQQQ")
        self.offsets = np.frombuffer(content, "<i8", self.n_docs + 1, at)
        at += self.offsets.nbytes
        self.doc_ids = pa.ipc.open_stream(content[at:at + id_bytes]).read_all().column(0).combine_chunks()
        at += id_bytes
        self.levels = []
        for _ in range(levels):
            sizes = struct.unpack_from("<QQQ", content, at)
            at += 24
            parts = []
            for size, kind in zip(sizes, ("u1", "u1", "<u8")):
                parts.append(np.frombuffer(content, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    @staticmethod
    def build(doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> bytes:
        sink = pa.BufferOutputStream()
        table = pa.table({"doc": doc_ids})
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        named = sink.getvalue().to_pybytes()
        levels = pack_levels(ids)
        out = [struct.pack("<4sIQQQ", _MAGIC, len(levels), len(offsets) - 1, len(ids), len(named)),
               offsets.astype("<i8").tobytes(), named]
        for parts in levels:
            out += [struct.pack("<QQQ", *map(len, parts)), *(p.tobytes() for p in parts)]
        return b"".join(out)

    def _rank(self, level: int, place: int) -> int:
        """Number of ids before a place of a level that go on in the next one."""
        _, bitmap, ranks = self.levels[level]
        block = place // RANK_BITS
        before = int(ranks[block]) + int(_ONES[bitmap[block * RANK_BITS // 8:place // 8]].sum())
        return before + int(_ONES[int(bitmap[place // 8]) & ((1 << place % 8) - 1)]) if place % 8 else before

    def token(self, place: int) -> int:
        """The id at one place."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = 0
        for level, (codes, bitmap, _) in enumerate(self.levels):
            value |= int(codes[place]) << 8 * level
            if not bitmap[place // 8] >> place % 8 & 1:
                break
            place = self._rank(level, place)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids of a range of places."""
        out = np.zeros(end - start, np.uint32)
        where = np.arange(end - start)
        for level, (codes, bitmap, _) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= codes[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            bits = np.unpackbits(bitmap[first:-(-end // 8)], bitorder="little")
            more = bits[start - 8 * first:end - 8 * first].astype(bool)
            start = self._rank(level, start) if more.any() else 0
            where = where[more]
            end = start + len(where)
        return out


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """A ``tokenizers`` encoder that merges every distinct word of many texts once.

    For vocabularies whose pre-tokenizer never joins words across white space
    and which lower the case.  Plain words are merged by ``tiktoken``, which is
    faster, all in one call.  It merges by the tokens' ids, so these must rise
    in the order of the definition's merges.  The end of a word is written as a
    zero byte, which no plain word holds.
    """

    _PLAIN = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)$"

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokens' ids don't rise in the order of the merges")
        suffix = model["end_of_word_suffix"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in special:
                body = token.removesuffix(suffix)
                data = bytes(map(byte_of.__getitem__, body))
                if len(data) == 1 or 0 not in data:
                    ranks[data + (b"" if body == token else _WORD_END)] = i
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for data, i in ranks.items() if data.endswith(_WORD_END)]] = True
        self.other_words = Segments(lambda w: self.tokenizer.encode(w, add_special_tokens=False).ids if w else [])

    def _merge_plain(self, plain: pa.Array) -> pa.Array:
        """The ids of plain words: those of the letters, then those of the marks."""
        end = _WORD_END.decode()
        marked = pc.replace_substring_regex(pc.utf8_lower(plain), self._PLAIN, rf"\1{end}\2{end}")
        ids = self.encoding.encode_to_numpy(words.text_bytes(marked)[0].tobytes().decode(), disallowed_special=())
        parts = 2 - pc.ends_with(marked, 2 * end).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(self.ends_word[ids])[np.cumsum(parts) - 1] + 1
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(plain), [
            None, pa.py_buffer(4 * np.concatenate([[0], ends])), pa.py_buffer(ids.astype("<u4"))])

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text as 32-bit little-endian integers; a null text has none."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        found = split.flatten().dictionary_encode()
        plain = pc.match_substring_regex(found.dictionary, self._PLAIN)
        others = found.dictionary.filter(pc.invert(plain)).to_pylist()
        ids = pa.array([self.other_words[w] for w in others], pa.large_binary())
        if len(others) < len(plain):
            ids = pa.concat_arrays([ids, self._merge_plain(found.dictionary.filter(plain))])
        place = np.argsort(np.argsort(plain.to_numpy(zero_copy_only=False), kind="stable"))
        ids = ids.take(pa.array(place[found.indices.to_numpy()]))
        data = (ids.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        cuts = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The encoder of a definition, kept between the tasks of a worker process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's definition; by default that of ``TOKENIZER_FILE`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def write_token_files(documents: DataFrame, tokenizer: str, folder: str | None = None,
                      doc_column: str = "doc_id", text_column: str = "text",
                      end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts and write their ids, in ascending document order, to token files.

    Each document's ids end with ``end_id``; a null or empty text has only that.
    ``folder`` must be reachable from all executors and is by default a new one
    under the checkpoint folder.  Returns one row for each file, in an order
    given by ``part`` and ``seq``: ``path``, ``n_docs``, ``n_tokens`` and
    ``first``, the number of tokens before it in its part.  A repeated task
    writes files of its own, and only those of the finished attempt are listed.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    folder = folder or job_folder(spark, "tokens")
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = _encoder(shared.value)
        task = TaskContext.get()
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        docs, found, tokens, seq, first = [], [], 0, 0, 0

        def write():
            name = f"part-{task.partitionId():06d}-{seq:06d}-{task.taskAttemptId()}.dac"
            offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int64)
            ids = pa.concat_arrays(docs)
            with target.open_output_stream(f"{root}/{name}") as out:
                out.write(TokenFile.build(ids, offsets, np.frombuffer(b"".join(found), "<u4")))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([task.partitionId()], pa.int64()), "seq": pa.array([seq], pa.int64()),
                "path": [f"{folder}/{name}"], "n_docs": pa.array([len(found)], pa.int64()),
                "n_tokens": pa.array([tokens], pa.int64()), "first": pa.array([first], pa.int64())})

        for batch in batches:
            for part in words.slices(batch, max_bytes=SLICE_BYTES):
                codes = [ids + end for ids in encoder.encode_all(part.column("text"))]
                docs.append(part.column("doc"))
                found += codes
                tokens += sum(map(len, codes)) // 4
                if tokens >= file_tokens:
                    yield write()
                    docs, found, first, tokens, seq = [], [], first + tokens, 0, seq + 1
        if found:
            yield write()

    ordered = (documents.select(F.col(doc_column).alias("doc"), F.col(text_column).alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc", F.xxhash64("text")))
    return map_batches(ordered, run, "part bigint, seq bigint, path string, n_docs bigint, "
                       "n_tokens bigint, first bigint").checkpoint()


def read_token_files(files: DataFrame, doc_type: str, doc_column: str = "doc_id") -> DataFrame:
    """Documents read back from token files, with a checksum of their ids.

    Takes the result of ``write_token_files``.  Returns the document's id,
    ``start`` (tokens of all documents before it), ``n_tokens`` with the end id,
    and ``ids_crc32``, the CRC-32 of its ids as 32-bit little-endian integers.
    """
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = dict(zip([p.part for p in parts], np.cumsum([0, *(p.n for p in parts)]).tolist()))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                source, path = fs.FileSystem.from_uri(row["path"])
                with source.open_input_stream(path) as stream:
                    file = TokenFile(stream.read())
                ids = file.tokens(0, file.n_tokens).astype("<u4")
                cuts = file.offsets.tolist()
                sums = [zlib.crc32(ids[a:b].data) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [file.doc_ids, pa.array(file.offsets[:-1] + row["first"] + before[row["part"]]),
                     pa.array(np.diff(file.offsets)), pa.array(sums, pa.int64())],
                    ["doc", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, min(files.count(), 100_000)), "path")
    return map_batches(spread, run, f"doc {doc_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
                       ).withColumnRenamed("doc", doc_column)
