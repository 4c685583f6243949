"""The prefix trie against one that is built turn by turn; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from loginlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int"


def by_hand(conversations):
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[b] for b in children.get(node, [])]
        saved = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(b[6] for b in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below), sum(b[5] for b in below) or 1, saved, hashlib.sha256(ends.encode()).hexdigest())
        if node:
            children.setdefault(node[:-1], []).append(node)
    return sorted(out.values(), key=str)


def nodes(df):
    return sorted((tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "saved_tokens", "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("range_paths", [3, 40, 100_000])
def test_nodes_equal_a_trie_built_by_hand(spark, range_paths):
    rng = random.Random(range_paths)
    whole = {}
    for c in rng.sample(range(200_000), 300):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["", "yes please", "no"])) for _ in range(rng.randrange(7))]
        whole[c] = tuple([("user", "good  day\n")] + turns if rng.random() < 0.7 else turns)
    whole |= {c: (("user", "good  day\n"), ("bot", "no")) for c in range(400_000, 400_200)}
    rows = [(c, i, r or None, t or None, 1) for c, turns in whole.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*whole, *whole]], "conv_id bigint")
    assert nodes(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, range_paths)) == by_hand(whole)


def test_missing_and_repeated_turns(spark):
    rows = [(1, None, "user", "first", None), (1, 0, "bot", "second", None), (2, 5, None, None, None), (2, 5, None, None, None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert nodes(got) == by_hand({1: (("user", "first"), ("bot", "second")), 2: (("", ""), ("", ""))})
    assert nodes(prefix_trie(spark.createDataFrame([], SCHEMA))) == []
