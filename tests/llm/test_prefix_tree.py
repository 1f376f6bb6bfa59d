"""The prefix tree against one built from all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from fjord.llm import prefix_tree
from fjord.llm.prefix_tree import Trie, fattest

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_tree(conversations: list[tuple]) -> dict[tuple, dict]:
    """Each node by its smallest conversation and depth, from all prefixes."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns, _ in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    rows, below = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = [below[x] for x in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below[path] = (sum(x[0] for x in own) or 1, saved + sum(x[1] for x in own))
        first = min(members[path])
        rows[first, len(path)] = {
            "conv_id": first, "depth": len(path), "parent_conv_id": min(members[path[:-1]]) if path else None,
            "n_convs": len(members[path]), "n_children": len(own), "n_leaves": below[path][0], "saved_tokens": below[path][1],
            "ends_sha256": sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()}
    return rows


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Made-up conversations of 0 to 40 turns that part at any turn, some repeated or inside others."""
    draw, rows = random.Random(6), []
    for _ in range(250):
        turns = list(rows[draw.randrange(len(rows))][1]) if rows and draw.random() < 0.8 else []
        turns = turns[:draw.randrange(len(turns) + 1)] if draw.random() < 0.7 else turns
        turns += [(draw.choice(["user", "assistant", None]), draw.choice(["hi", "straße", "", None, "no " * 9]))
                  for _ in range(draw.choice([0, 1, 2, 12]))]
        rows.append((draw.randrange(10_000) * 250 + len(rows), turns, "x"))
    return rows


@pytest.mark.parametrize("limits", [(200_000, 50_000), (60, 3)])
def test_tree_matches_one_built_from_all_prefixes(spark, conversations, monkeypatch, limits):
    monkeypatch.setattr(prefix_tree, "TRIE_TURNS", limits[0])
    monkeypatch.setattr(prefix_tree, "CHUNK", limits[1])
    found = prefix_tree.prefix_tree(spark.createDataFrame(conversations, SCHEMA).repartition(3)).collect()
    assert {(r["conv_id"], r["depth"]): r.asDict() for r in found} == plain_tree(conversations)
    assert len(found) == len(plain_tree(conversations))


def test_turnless_null_and_repeated_conversations(spark):
    rows = [(5, None, "x"), (5, [], "x"), (None, [("user", "a")], "x"), (7, [("user", "a")], "x"), (7, [("user", "a")], "x")]
    found = {r["depth"]: r for r in prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[0]["conv_id"], found[0]["n_convs"], found[0]["saved_tokens"]) == (5, 5, 2)
    assert found[0]["ends_sha256"] == sha256(b"5,5").hexdigest()
    assert (found[1]["conv_id"], found[1]["n_convs"], found[1]["ends_sha256"]) == (7, 3, sha256(b"7,7").hexdigest())
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (2, 0, "b", "x"), (2, 0, "a", "y"), (2, 0, "a", "y")]
    found = prefix_tree.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("", "a"), ("user", ""), ("user", "c")], 2: [("a", "y"), ("a", "y"), ("b", "x")]}


def test_search_finds_where_paths_leave_the_trie():
    assert [fattest(0, 5), fattest(4, 7), fattest(5, 6), fattest(7, 8), fattest(3, 12)] == [4, 6, 6, 8, 8]
    draw, trie, paths = random.Random(1), Trie(), []
    for row in range(300):
        path = draw.choice(paths)[:draw.randrange(20)] if paths else []
        path = [*path, *(b"%d" % draw.randrange(2) + b"".join(path[-1:]) for _ in range(draw.randrange(9)))]
        for i in range(1, len(path)):  # a name stands for all turns up to it
            path[i] = path[i - 1] + path[i][:1]
        trie.insert(path, [0] * len(path), row, row)
        paths.append(path)
    prefixes = {tuple(p[:i]) for p in paths for i in range(len(p) + 1)}
    assert len(list(trie.expand())) == len(prefixes)
