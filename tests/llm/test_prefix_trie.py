"""The prefix trie against a dictionary of all prefixes; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from perivox.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth string"


def nodes_of(conversations):
    """Every prefix with its members, by smallest member and depth."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    below, found = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        parts = [below[child] for child in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(leaves for leaves, _ in parts) or 1, own + sum(saved for _, saved in parts))
        listed = ",".join(map(str, sorted(ends[prefix])))
        found[min(members[prefix]), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children[prefix]),
            *below[prefix], hashlib.sha256(listed.encode()).hexdigest())
    return found


@pytest.mark.parametrize("block_turns", [1, 40, 100_000])
def test_every_prefix(spark, block_turns):
    draw = random.Random(7)
    said = [("user", "hi"), ("user", "héllo 😀"), ("assistant", ""), ("", "yes"), ("assistant", "yes" * 50)]
    conversations = {conv: tuple(draw.choice(said[:2 + turn % 4]) for turn in range(draw.randint(0, 6)))
                     for conv in range(-3, 250)}
    conversations |= {conv: tuple(said[:3]) for conv in range(300, 420)}  # copies over many blocks
    conversations[500] = tuple(said[:3] * 60)
    rows = [(conv, place or None, role or None, text or None, "x", "x")
            for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", "x")], SCHEMA).repartition(7)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie(turns, ids, block_turns).collect()
    expected = nodes_of(conversations)
    assert len(found) == len(expected)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == expected


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
