"""Aligned tokens against a direct comparison of byte ranges; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from loginlens.llm import alignment

SCHEMA = "doc_id bigint, text string, n_a string"
WORDS = ["the", "Über", "naïve", "don't", "x", "1,234", "日本語", "🙂", "re-entry", "\n", "  ", "<|endoftext|>", "</s>", "a\tb", "é"]


def encoded(text, tokenizer, pieces):
    """Both sides' tokens of a whole text as (id, start, end)."""
    from loginlens.llm.token_files import byte_letters
    back = {letter: b for b, letter in byte_letters().items()}
    sides, spelled = [], []
    ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
    other = pieces.encode(text)
    of = [[bytes(back[c] for c in tokenizer.id_to_token(i)) for i in ids],
          [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
           for i, p in zip(other, map(pieces.id_to_piece, other))]]
    for side, parts in zip((ids, other), of):
        at, tokens = 0, []
        for i, part in zip(side, parts):
            tokens.append((i, at, at + len(part)))
            at += len(part)
        sides.append(tokens)
        spelled.append(b"".join(parts))
    return sides if text and all(s == b" " + text.encode() for s in spelled) else ([], [])


def by_hand(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, alignment.FIRST_FILE))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.SECOND_FILE))
    both = [encoded(t or "", tokenizer, pieces) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in both]
    counts = Counter(pair for found in links for pair in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    out = []
    for (a, b), found in zip(both, links):
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ";".join("|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b))
                          for start, end in zip([0, *cuts], cuts))
        out.append((len(a), len(b), len(cuts), len(found), sum(counts[p] == most[p[1]] for p in found),
                    sum(counts[p] for p in found), hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    return out


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 22])
def test_links_equal_overlapping_byte_ranges(spark, chunk_bytes):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(60))) for _ in range(80)] + [None, "", " ", "a ▁ b", "same", "same"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    files = alignment.read_vocabularies()
    got = {r.doc_id: tuple(r)[1:] for r in alignment.link_documents(documents, files, chunk_bytes=chunk_bytes).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)
    for r in alignment.align_documents(documents, files).collect():
        assert (len(r.first), len(r.second), r.cuts.count(3), len(r.cuts)) == got[r.doc_id][:4]
        assert alignment.group_digest(*map(np.array, (r.first, r.second, r.cuts))) == got[r.doc_id][6]
    assert alignment.link_documents(documents.limit(0), files).collect() == []


def test_long_texts_are_encoded_in_parts_with_the_same_ids(monkeypatch):
    rng = random.Random(2)
    text = " ".join(rng.choices(WORDS, k=4000))
    sides = alignment.encoders(alignment.read_vocabularies())
    whole = [alignment.encode([text], side)[0].tolist() for side in sides]
    monkeypatch.setattr(alignment, "PART_CHARS", 50)
    assert len(alignment._text_parts(text)) > 20
    assert [alignment.encode([text], side)[0].tolist() for side in sides] == whole


def test_byte_level_ids_equal_those_of_the_tokenizer_library():
    """Also with white space of every kind and in every combination."""
    from tokenizers import Tokenizer
    rng = random.Random(3)
    spaces = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x1c", "\x85", "\u2028"]
    texts = ["".join(rng.choice(WORDS + spaces * 2) for _ in range(rng.randrange(1, 40))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.FIRST_FILE))
    tokenizer.encode_special_tokens = True
    side = alignment.encoders(alignment.read_vocabularies())[0]
    assert side.encode(texts) == [e.ids for e in tokenizer.encode_batch([" " + t for t in texts], add_special_tokens=False)]
