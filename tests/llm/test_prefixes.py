"""The tree of beginnings equals one built from all beginnings of all conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from xmlflux.llm.prefixes import prefix_tree


def _built(chats):
    """Nodes of {conv_id: [(role, text)]}, by listing every beginning."""
    members = defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(
        (own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(children[node]), *below(node),
         hashlib.sha256(",".join(str(c) for c in own if len(chats[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


def _found(tree):
    return sorted(tuple(-1 if x is None else x for x in r) for r in tree.collect())


@pytest.mark.parametrize("stretch", [1, 7, 100_000])
def test_tree_equals_one_of_all_beginnings(spark, stretch):
    draw = random.Random(stretch)
    said = [("user", "a b"), ("user", ""), ("assistant", "c"), ("", "d e  f"), ("user", "a b c")]
    chats = {c: [draw.choice(said[: 2 + c % 4]) for _ in range(draw.choice([0, 1, 2, 3, 6]))] for c in range(300)}
    chats |= {c: [("user", "hot")] * 4 for c in range(300, 420)}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many partitions, some of them empty
    try:
        assert _found(prefix_tree(table, ids, stretch_turns=stretch)) == _built(chats)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(none).collect() == []
    assert _found(prefix_tree(none, spark.createDataFrame([(5,), (4,)], "conv_id long"))) == _built({5: [], 4: []})
