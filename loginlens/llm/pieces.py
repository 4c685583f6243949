"""SentencePiece encoding and decoding by a parallel scan over the piece lattice.

A BPE encoding is the one path through the lattice of vocabulary pieces on
which every two neighbours are compatible, that is, on which the pair's own
text encodes to just that pair.  With weight 0 for a compatible pair and minus
infinity for any other, encoding is a search for the best path in the max-plus
algebra.

No piece crosses the start of a word, so a text falls into segments with a
single boundary state.  Short segments are searched from left to right.  Long
ones are cut into chunks: each chunk yields the transfer matrix between the
pieces that can lie across its two ends, the matrices are combined
associatively into the states at all cuts, and each chunk is then traced back
on its own.  Vocabularies are read from a model file; nothing is trained.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm import words
from loginlens.llm.workers import map_batches

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 1024
CACHED_SEGMENTS = 400_000
BEGINNING = 4
KEPT_BEGINNINGS = 200_000
SPACE = "▁"


class Segments(dict):
    """Encoded segments as 32-bit little-endian ids.

    When it is half full, the entries move to an older generation, which
    replaces the one before; what is still in use comes back from there.
    """

    def __init__(self, encode: Callable[[str], list[int]], limit: int = CACHED_SEGMENTS):
        super().__init__()
        self.encode, self.half, self.older = encode, limit // 2, {}

    def __missing__(self, segment: str) -> bytes:
        value = self.older.get(segment)
        if value is None:
            value = array("i", self.encode(segment)).tobytes()
        if len(segment) <= 64:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[segment] = value
        return value


class Beginnings(dict):
    """The pieces that can begin with ``BEGINNING`` given characters, or with fewer at a text's end, longest first.

    Each is its length and its id, or None for lengths that only the characters after these decide.
    """

    def __init__(self, ids: dict[str, int]):
        super().__init__()
        self.sized = {piece: (len(piece), i) for piece, i in ids.items()}
        self.longer: dict[str, set[int]] = {}
        for piece in ids:
            if len(piece) > BEGINNING:
                self.longer.setdefault(piece[:BEGINNING], set()).add(len(piece))

    def __missing__(self, beginning: str) -> tuple[tuple[int, int | None], ...]:
        found = [(n, None) for n in sorted(self.longer.get(beginning, ()), reverse=True)]
        found += [self.sized[beginning[:n]] for n in range(len(beginning), 0, -1) if beginning[:n] in self.sized]
        if len(self) < KEPT_BEGINNINGS:
            self[beginning] = tuple(found)
        return tuple(found)


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                bytes_of.append(b"")
            else:
                self.ids[piece] = i
                bytes_of.append(piece.replace(SPACE, " ").encode())
        self.bytes_of = pa.array(bytes_of, pa.binary())
        self.text_of = {i: p for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.size_of = {i: len(p) for p, i in self.ids.items()}
        self.by_beginning = Beginnings(self.ids)
        self.characters = {p for p in self.ids if len(p) == 1}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.segments = Segments(self.encode_segment)

    def compatible(self, left: int, right: int) -> bool:
        """Whether the text of two pieces encodes to just these two."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 1_000_000:
                self.pairs.clear()
            # A line break is no part of any piece, so what follows it is encoded by itself.
            text = "\n" + (self.text_of[left] + self.text_of[right]).replace(SPACE, " ")
            known = self.model.encode(text)[2:] == [left, right]
            self.pairs[left, right] = known
        return known

    def encode_segment(self, segment: str) -> list[int]:
        """Ids of a text that no piece enters from outside; unknown characters become bytes."""
        if self.characters.issuperset(segment):
            return self._best_path(segment)
        out: list[int] = []
        start = 0
        for at, char in enumerate(segment):
            if char not in self.ids:
                out += self._best_path(segment[start:at])
                out += [self.byte_ids[b] for b in char.encode("utf-8", "replace")]
                start = at + 1
        return out + self._best_path(segment[start:])

    def _best_path(self, text: str) -> list[int]:
        if len(text) > 2 * CHUNK_CHARS:
            return self._scan_chunks(text)
        # There is one feasible path; long pieces first, it is found almost without turning back.
        ids, beginnings, pairs, size_of = self.ids, self.by_beginning, self.pairs, self.size_of
        path, dead, at, before, end = [], set(), 0, -1, len(text)
        options = [iter(beginnings[text[:BEGINNING]])] if text else []
        while at < end:
            for size, piece in options[-1]:
                stop = at + size
                if piece is None:
                    piece = ids.get(text[at:stop])
                    if piece is None or stop > end:
                        continue
                if dead and (at, piece) in dead:
                    continue
                if before >= 0:
                    fits = pairs.get((before, piece))
                    if not (self.compatible(before, piece) if fits is None else fits):
                        continue
                path.append(piece)
                at, before = stop, piece
                if at < end:
                    options.append(iter(beginnings[text[at:at + BEGINNING]]))
                break
            else:
                options.pop()
                before = path.pop()
                at -= size_of[before]
                dead.add((at, before))
                before = path[-1] if path else -1
        return path

    def _states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces (start, id) that begin before a cut and reach it or cross it."""
        if cut == 0:
            return [(0, -1)]
        return [(s, self.ids[text[s:e]]) for s in range(max(0, cut - self.longest), cut)
                for e in range(cut, min(len(text), s + self.longest) + 1) if text[s:e] in self.ids]

    def _walk(self, text: str, states: list[tuple[int, int]], cut: int, end: int):
        """For each piece that begins in a chunk: the entry states that lead to it, and its predecessors."""
        ending: dict[int, list[tuple[int, int]]] = {}
        reached: dict[tuple[int, int], int] = {}
        before: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for i, (start, piece) in enumerate(states):
            reached[start, piece] = 1 << i
            ending.setdefault(start + len(self.text_of.get(piece, "")), []).append((start, piece))
        for start in range(cut, end):
            for stop in range(start + 1, min(len(text), start + self.longest) + 1):
                piece = self.ids.get(text[start:stop])
                if piece is None:
                    continue
                fits = [s for s in ending.get(start, ()) if s[1] < 0 or self.compatible(s[1], piece)]
                if fits:
                    node = (start, piece)
                    before[node] = fits
                    mask = 0
                    for s in fits:
                        mask |= reached[s]
                    reached[node] = mask
                    ending.setdefault(stop, []).append(node)
        return reached, before

    def _scan_chunks(self, text: str) -> list[int]:
        cuts = [*range(0, len(text) - self.longest, CHUNK_CHARS), len(text)]
        states = [self._states(text, c) for c in cuts]
        matrices = []
        for k in range(len(cuts) - 1):
            reached, _ = self._walk(text, states[k], cuts[k], cuts[k + 1])
            matrices.append(np.array([[reached.get(s, 0) >> i & 1 for s in states[k + 1]]
                                      for i in range(len(states[k]))], np.float32))
        # A path exists where a product is positive; products may be grouped in any way.
        ahead, behind = [np.ones(1, np.float32)], [np.array(
            [s + len(self.text_of[p]) == len(text) for s, p in states[-1]], np.float32)]
        for matrix in matrices:
            ahead.append(np.minimum(ahead[-1] @ matrix, 1))
        for matrix in reversed(matrices):
            behind.append(np.minimum(matrix @ behind[-1], 1))
        chosen = [s[int((a * b).argmax())] for s, a, b in zip(states, ahead, reversed(behind))]
        out: list[int] = []
        for k in range(len(cuts) - 1):
            _, before = self._walk(text, [chosen[k]], cuts[k], cuts[k + 1])
            path, node = [], chosen[k + 1]
            while node != chosen[k]:
                path.append(node[1])
                node = before[node][0]
            out += path[::-1]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, as the model's own library gives them."""
        return self.encode_all(pa.array([text], pa.string())).flatten().to_numpy()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; each distinct segment of them is looked up once."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, rows = words.text_bytes(marked)
        space, line = data == 0x20, data == 0x0A
        first = space | line
        first[1:] &= ~space[:-1] | line[1:]
        first[1:] |= line[:-1]
        first[rows[:-1][rows[:-1] < len(data)]] = True
        cuts = np.flatnonzero(first)
        segments = pa.LargeStringArray.from_buffers(
            len(cuts), pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)).dictionary_encode()
        distinct = pc.replace_substring(segments.dictionary, " ", SPACE).to_pylist()
        ids = pa.array(map(self.segments.__getitem__, distinct), pa.large_binary()).take(segments.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, rows)] // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(ids.buffers()[2] or b"", "<i4")))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The texts of sequences of ids; null stays null.

        The bytes of all ids, taken in one go, follow one another as the texts do.
        """
        taken = self.bytes_of.take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        starts = np.frombuffer(taken.buffers()[1], np.int32)[np.cumsum([0, *lengths])] if len(taken) else np.zeros(
            len(ids) + 1, np.int32)
        data = taken.buffers()[2] or pa.py_buffer(b"")
        texts = pa.StringArray.from_buffers(len(ids), pa.py_buffer(starts), data)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # bytes that are no UTF-8
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
        texts = pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
        return pc.if_else(ids.is_valid(), texts, None)


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The codec of a model, kept between the tasks of a worker process."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of ``MODEL_FILE`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model: bytes, doc_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The id of every document row and ``ids``, its token ids; null and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    id_type = documents.schema[doc_column].dataType.simpleString()

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            for part in words.slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc"), codec.encode_all(part.column("text"))],
                                                 ["doc", "ids"])

    source = documents.select(F.col(doc_column).alias("doc"), F.col(text_column).alias("text"))
    return map_batches(source, run, f"doc {id_type}, ids array<int>").withColumnRenamed("doc", doc_column)


def decode_documents(encoded: DataFrame, model: bytes, doc_column: str = "doc_id") -> DataFrame:
    """Adds ``text``, the decoded text of ``ids``, to the result of ``encode_documents``.

    It equals the encoded text, but for the character U+2581, which the model
    uses for the space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = f"doc {encoded.schema[doc_column].dataType.simpleString()}, ids array<int>, text string"

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, codec.decode_all(part.column("ids"))],
                                                 ["doc", "ids", "text"])

    return map_batches(encoded.select(F.col(doc_column).alias("doc"), "ids"), run, schema
                       ).withColumnRenamed("doc", doc_column)
