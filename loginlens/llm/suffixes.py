"""Suffix arrays of word sequences, and the runs of words that several texts share.

Texts are sequences of word ids with a gap of zeros after each, so that no run
of ``RUN_WORDS`` words reaches into the next text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loginlens.llm import words

RUN_WORDS = 8
GAP = RUN_WORDS - 1

_U64 = np.uint64
_FACTORS = np.array([pow(0xD1342543DE82EF95, j + 1, 1 << 64) for j in range(RUN_WORDS)], _U64)


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit word ids of all texts of a column, and each text's offset in them; null counts as empty."""
    hashes, before = words.word_hashes(column)
    texts = np.repeat(np.arange(len(column)), np.diff(before))
    ids = np.zeros(len(hashes) + GAP * len(column), np.uint32)
    ids[np.arange(len(hashes)) + GAP * texts] = np.maximum(hashes >> _U64(32), _U64(1))
    return ids, before + GAP * np.arange(len(before))


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """The places of a sequence in the order of the suffixes that begin there.

    Suffixes are sorted by their first two ids, and those that are still equal
    by twice as many each time, for which the ranks found before serve as keys.
    A suffix comes before those that it begins.
    """
    n = len(ids)
    key = ids.astype(_U64) << _U64(32)
    key[:-1] |= ids[1:]
    rank = np.zeros(n, np.int64)
    order = np.zeros(n, np.int64)
    tied, at, size = np.arange(n), np.arange(n), 2
    while len(tied):
        by_key = np.argsort(key)
        key, at = key[by_key], at[by_key]
        order[tied] = at
        new = np.ones(len(tied) + 1, bool)
        np.not_equal(key[1:], key[:-1], out=new[1:-1])
        rank[at] = tied[np.maximum.accumulate(np.where(new[:-1], np.arange(len(tied)), 0))]
        equal = ~(new[:-1] & new[1:])
        tied, at = tied[equal], at[equal]
        after = np.where(at + size < n, rank[np.minimum(at + size, n - 1)] + size + 1, n - at)
        key = (rank[at] << 32 | after).view(_U64)
        size *= 2
    return order


def run_starts(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a run of ``RUN_WORDS`` words begins, or a shorter text, which is one run."""
    begins = np.zeros(len(ids), bool)
    begins[:len(ids) - GAP] = ids[GAP:] != 0
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins & (ids != 0))


def run_hashes(ids: np.ndarray, starts: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each run; runs with different salts are different."""
    total = words.mix((np.zeros(len(starts), np.int64) + salt).view(_U64))
    for j in range(RUN_WORDS):
        total += ids[starts + j] * _FACTORS[j]
    return words.mix(total).view(np.int64)


def shared_runs(ids: np.ndarray, offsets: np.ndarray, pages: np.ndarray,
                least: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of every run that texts of at least so many different pages have, and the number of those pages.

    ``pages`` has the number of each text's page.  Equal runs are neighbours in the suffix array.
    """
    begins = np.zeros(len(ids), bool)
    begins[run_starts(ids, offsets)] = True
    order = suffix_array(ids)
    order = order[begins[order]]
    same = np.arange(1, len(order))
    for j in range(RUN_WORDS):
        same = same[ids[order[same] + j] == ids[order[same - 1] + j]]
    first = np.ones(len(order), bool)
    first[same] = False
    firsts = np.flatnonzero(first)
    sizes = np.diff(firsts, append=len(order))
    many = sizes >= least
    members = order[np.repeat(many, sizes)]
    group = np.repeat(np.arange(many.sum()), sizes[many])
    page = pages[np.searchsorted(offsets, members, "right") - 1]
    found = np.unique(group << 32 | page) >> 32
    counts = np.bincount(found, minlength=many.sum())
    return order[firsts[many]][counts >= least], counts[counts >= least]


def words_in_runs(starts: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many words of each text are in the runs that begin at the given places."""
    steps = np.zeros(len(ids) + RUN_WORDS, np.int64)
    steps[starts] += 1
    steps[starts + RUN_WORDS] -= 1
    return words.sums((np.cumsum(steps)[:len(ids)] > 0) & (ids != 0), offsets)
