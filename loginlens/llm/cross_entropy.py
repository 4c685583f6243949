"""Language-model scores by cross-entropy difference.

Two bigram models with one vocabulary, one of trusted target documents and one
of the whole corpus, give each token a loss; a document's score is the mean
difference.  A text that reads like the target has a low score.

The models hold every word and every word pair, so they grow with the corpus
and no machine has them whole.  Documents are dealt into chunks of limited size.
Each chunk counts its own words and pairs, the counts are summed over all chunks,
one range of hashes at a time, and the sums return to the chunks that have the
words.  A frequent pair is therefore one entry a chunk, however often it occurs.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm import words
from loginlens.llm.workers import map_batches

PAIR_WEIGHT = 0.7
CHUNK_TOKENS = 2_000_000
RANGE_KEYS = 500_000
HELD_WORDS = 2_000_000
# Keys have so many bits more than their number needs, so that one in a million meets another.
SPARE_BITS = 20

# Keys of what is counted: a word is its hash, and all tokens together are 0.
_ALL = np.zeros(1, np.uint64)
_START = np.uint64(0x5851F42D4C957F2D)
_AS_CONTEXT, _FIRST, _SECOND = (np.uint64(x) for x in (
    0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _distinct_words(batches):
    """The distinct words of a partition; the word 0 has the number of its tokens."""
    found, held, tokens = [], 0, 0
    for batch in batches:
        for part in words.slices(batch):
            hashed, _ = words.word_hashes(part.column("text"))
            tokens += len(hashed)
            found.append(np.unique(hashed))
            held += len(found[-1])
            if held > HELD_WORDS:
                found = [np.unique(np.concatenate(found))]
                held = len(found[0]) // 2
    keys = np.unique(np.concatenate([_ALL, *found]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(np.where(keys == 0, tokens, 0))], ["word", "tokens"])


def _before(now: np.ndarray, offsets: np.ndarray, start) -> np.ndarray:
    """What stands for the word before each token; ``start`` stands for the beginning of a text."""
    before = np.concatenate([np.array([start], now.dtype), now[:-1]])[:len(now)]
    before[offsets[:-1][np.diff(offsets) > 0]] = start
    return before


def _pair_keys(now: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    return (_before(now, offsets, _START) * _FIRST + now * _SECOND) >> np.uint64(64 - bits)


def _keys(now: np.ndarray, offsets: np.ndarray, bits: int) -> list[np.ndarray]:
    """The keys, of so many ``bits``, of every token's word, its context and the pair of both.

    The context is the word before, or the beginning of the text.
    """
    shift = np.uint64(64 - bits)
    return [now >> shift, (_before(now, offsets, _START) * _AS_CONTEXT) >> shift, _pair_keys(now, offsets, bits)]


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and their counts; empties ``parts`` to save memory."""
    keys = np.concatenate([_ALL, *parts])
    parts.clear()
    keys.sort()
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.diff(starts, append=len(keys))


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers as their lowest bytes, then their second bytes and so on, compressed after their size."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return struct.pack("<q", len(planes)) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], struct.unpack_from("<q", packed)[0], "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _parts(texts: pa.Table):
    for batch in texts.to_batches():
        yield from words.slices(batch)


def _count(texts: pa.Table, targets: pa.Table, ranges: int, bits: int) -> pa.Table:
    """How often a chunk has each of its words, contexts and pairs, in target and in all documents.

    There is a row for each of the equal ``ranges`` of keys; its keys ascend and are written as differences.
    """
    every, trusted = [], []
    for part in _parts(texts):
        now, offsets = words.word_hashes(part.column("text"))
        kinds = _keys(now, offsets, bits)
        target = pc.is_in(part.column("doc"), value_set=targets.column("doc").combine_chunks())
        target = np.repeat(target.to_numpy(zero_copy_only=False), np.diff(offsets))
        every += kinds
        trusted += [keys[target] for keys in kinds]
    tokens = [sum(map(len, x)) // 3 for x in (trusted, every)]  # each has three keys
    (keys, n), (found, n_found) = _counted(every), _counted(trusted)
    n_target = np.zeros(len(keys), np.int64)
    n_target[np.searchsorted(keys, found)] = n_found
    n_target[0], n[0] = tokens
    edges = [0, *np.searchsorted(keys, np.array([(i << bits) // ranges for i in range(1, ranges)], np.uint64)), len(keys)]
    chunk = texts.column("chunk")[0].as_py() if texts.num_rows else None
    rows = [(chunk, i, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(n_target[a:b]), _pack(n[a:b]))
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b and texts.num_rows]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
        (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["chunk", "range", "keys", "target", "n"])


def _sum_over_chunks(rows: pa.Table) -> pa.Table:
    """The counts of one range of keys, summed over all chunks, in the order of each chunk's own keys."""
    keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in rows.column("keys").to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    out = [rows.column("chunk"), rows.column("range")]
    for name in "target", "n":
        counts = np.concatenate([_unpack(c, np.int64) for c in rows.column(name).to_pylist()])
        total = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
        out.append(pa.array([_pack(c) for c in np.split(total, ends)], pa.binary()))
    return pa.table(out, ["chunk", "range", "target", "n"])


def score_documents(documents: DataFrame, targets: DataFrame, doc_column: str = "doc_id",
                    text_column: str = "text", chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Cross-entropies of every document row under both models, in nats a token.

    ``targets`` lists the ids of the documents that form the target.  Returns
    the id, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``, the
    first loss less the second.  Null and empty texts have no tokens and null
    losses.  Without a target document every score rests on the smoothing alone.
    ``chunk_tokens`` is the usual size of a chunk and does not change the scores.
    """
    id_type = documents.schema[doc_column].dataType.simpleString()
    size = map_batches(documents.select(F.col(text_column).alias("text")), _distinct_words,
                       "word bigint, tokens bigint").groupBy("word").agg(F.sum("tokens").alias("tokens")).agg(
        F.sum("tokens").alias("tokens"), F.count_if(F.col("word") != 0).alias("words")).first()
    vocabulary, chunks = size.words, (size.tokens or 0) // chunk_tokens + 1
    ranges = (size.tokens or 0) // RANGE_KEYS + 1
    bits = min(64, (3 * (size.tokens or 0)).bit_length() + SPARE_BITS)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        parts = [(part.column("doc"), *words.word_hashes(part.column("text"))) for part in _parts(texts)]
        keys, _ = _counted([k for _, now, offsets in parts for k in _keys(now, offsets, bits)])
        counts = counts.sort_by("range")
        n = np.stack([np.concatenate([_unpack(c, np.int64) for c in counts.column(name).to_pylist()])
                      for name in ("target", "n")], 1).astype(np.float64)

        # What depends on one word is found once for each; only pairs are looked up for every token.
        known = np.unique(np.concatenate([np.array([_START]), *(now for _, now, _ in parts)]))
        word, context = (np.searchsorted(keys, k >> np.uint64(64 - bits)) for k in (known, known * _AS_CONTEXT))
        # A word that only ends texts is no context and is not asked for as one.
        word, context = (n[np.minimum(places, len(n) - 1)] for places in (word, context))
        alone = (1 - PAIR_WEIGHT) * (word + 1) / (n[0] + vocabulary)
        share = PAIR_WEIGHT / np.maximum(context, 1)
        start = np.searchsorted(known, _START)
        out = []
        for doc, now, offsets in parts:
            place = np.searchsorted(known, now)
            pair = n[np.searchsorted(keys, _pair_keys(now, offsets, bits))]
            losses = -np.log(share[_before(place, offsets, start)] * pair + alone[place])
            sizes = np.diff(offsets)
            total = np.concatenate([np.zeros((1, 2)), np.cumsum(losses, 0)])
            mean = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(sizes, 1)[:, None]
            none = sizes == 0
            out.append(pa.RecordBatch.from_arrays(
                [doc, pa.array(sizes), pa.array(mean[:, 0], mask=none),
                 pa.array(mean[:, 1], mask=none), pa.array(mean[:, 0] - mean[:, 1], mask=none)],
                ["doc", "n_tokens", "target_loss", "background_loss", "score"]))
        return pa.Table.from_batches(out)

    def chunk(key):
        return F.pmod(F.xxhash64(key), F.lit(chunks)).alias("chunk")

    doc = F.col(doc_column)
    texts = documents.select(
        F.when(doc.isNull(), chunk(text_column)).otherwise(chunk(doc)).alias("chunk"),
        doc.alias("doc"), F.col(text_column).alias("text"))
    chosen = targets.select(doc.try_cast(id_type).alias("doc")).where("doc is not null").distinct().select(
        chunk("doc"), "doc")
    counts = texts.groupBy("chunk").cogroup(chosen.groupBy("chunk")).applyInArrow(
        lambda texts, targets: _count(texts, targets, ranges, bits),
        "chunk bigint, range bigint, keys binary, target binary, n binary")
    counts = counts.groupBy("range").applyInArrow(
        _sum_over_chunks, "chunk bigint, range bigint, target binary, n binary")
    return texts.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        score, f"doc {id_type}, n_tokens bigint, target_loss double, background_loss double, score double"
    ).withColumnRenamed("doc", doc_column)
