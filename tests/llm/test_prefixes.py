"""The prefix trie equals one built turn by turn in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import prefixes


def brute_trie(conversations):
    """Expected rows from a dictionary of lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    rows = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(found), len(node), parent, len(found), children[node], leaves[node], saved[node], digest))
    return rows


def random_conversations(seed):
    # Made-up turns; many conversations share their beginning.
    rng = random.Random(seed)
    found = {}
    for c in range(-3, 300 if seed else 12):
        base = rng.choice([*found.values(), []])
        turns = base[: rng.randrange(len(base) + 1)]
        for _ in range(rng.choice((0, 1, 2, 3, 9))):
            turns = [*turns, (rng.choice(("user", "assistant", "")), rng.choice(("", "yes", "né", "no")))]
        found[c * rng.choice((1, 1, 1000)) if seed else c] = turns
    return found


@pytest.mark.parametrize("seed", [0, 1])
def test_trie_equals_brute_force(spark, seed):
    conversations = random_conversations(seed)
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, name string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefixes.prefix_trie(prefixes.signed_turns(turns), members)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in found.collect()]
    expected = brute_trie(conversations)
    assert len(rows) == len(expected) and set(rows) == expected


def test_equal_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")], "conv_id bigint, turn int, role string, text string")
    signed = prefixes.signed_turns(turns)
    assert {tuple(r) for r in prefixes.prefix_trie(signed).collect()} == brute_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert prefixes.prefix_trie(signed.limit(0)).collect() == []
    alone = prefixes.prefix_trie(signed.limit(0), turns.select("conv_id")).collect()
    assert {tuple(r) for r in alone} == brute_trie({1: [], 2: []})
