"""The tree of conversation beginnings against a plain version, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from swellgrade.llm import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * (len(node[-1][1]) if node else 0)
    rows = []
    for node, found in members.items():
        ends = ",".join(str(conv_id) for conv_id in sorted(found) if tuple(conversations[conv_id]) == node)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(found), len(node), parent, len(found), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "wind?", "5 knots", "waves ✓"]))
    made = {i: [turn() for _ in range(draw.randint(1, 6))] for i in range(150)}
    made |= {i: made[3] for i in range(200, 290)}  # a large group of copies
    made[500] = [("user", "again")] * 70  # deep, with equal turns
    made[501] = [*made[500][:40], ("user", "stop")]
    return made


def test_tree_equals_a_plain_version(spark, monkeypatch):
    made = made_up_conversations()
    rows = [(i, at, role or None, text or None, "x") for i, turns in made.items() for at, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "user", "no id", "x")], TURNS).repartition(5)
    ids = spark.createDataFrame([(7,), (900,)], "conv_id long")  # 900 has no turn
    expected = plain_tree(made | {900: []})
    assert sorted(map(tuple, conversation_tree.conversation_tree(table, ids).collect())) == expected


def test_shards_may_end_anywhere():
    """Parts of small shards, long conversations cut in between, add up to the whole tree."""
    made = made_up_conversations()
    whole, merged = conversation_tree.Shard(), defaultdict(lambda: [0, 0, 10**9, []])
    rows = []
    for conv_id, turns in made.items():
        shard = conversation_tree.Shard()
        shard.start(conv_id)
        whole.start(conv_id)
        for at, (role, text) in enumerate(turns):
            if at and at % 4 == 0:
                found, reached = shard.nodes(unfinished=True)
                rows += found
                shard = conversation_tree.Shard()
                shard.start(conv_id, *reached)
            for each in (shard, whole):
                each.add(f"{role}:{text}".encode(), len(text))
        rows += shard.nodes()[0]
    for node, _, depth, conv_id, n_convs, _, n_ends, ends in rows:
        part = merged[node, depth]
        merged[node, depth] = [part[0] + n_convs, part[1] + n_ends, min(part[2], conv_id), sorted(part[3] + ends)]
    for node, _, depth, conv_id, n_convs, _, n_ends, ends in whole.nodes()[0]:
        assert merged.pop((node, depth)) == [n_convs, n_ends, conv_id, ends]
    assert not merged


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    rows = [(1, None, "user", "a", ""), (1, 0, "user", "b", ""), (1, 0, "user", "b", "")]
    found = conversation_tree.conversation_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, found)) == plain_tree({1: [("user", "a"), ("user", "b"), ("user", "b")]})
    assert conversation_tree.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
