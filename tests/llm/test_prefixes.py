"""The prefix tree against one built turn by turn; all conversations are made up."""

import random
from hashlib import sha256

import pytest

from daily_events.llm import prefixes

ROWS = "conv_id long, turn long, role string, text string, depth string, node_a string, key string"


def plain(conversations):
    """conv_id: [(role, text), ...] as the rows of its prefix tree."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows[min(members), len(path)] = (
            min(nodes[path[:-1]]) if path else None,
            len(members),
            sum(len(p) == len(path) + 1 for p in below),
            len(leaves),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return rows


def tree(df):
    rows = df.collect()
    found = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def table(spark, conversations):
    rows = [(c, i, r, t, "x", "y", "z") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("longest", [3, 30])
def test_tree_matches_one_built_turn_by_turn(spark, longest):
    rng = random.Random(longest)
    stem = [(rng.choice("ua"), rng.choice(["hi", "no", "é\U0001f600"])) for _ in range(longest)]
    conversations = {}
    for c in range(80):
        kept = rng.randint(0, longest)
        tail = [(rng.choice("ua"), rng.choice(["x", "yy", ""])) for _ in range(rng.randint(0 if kept else 1, 3))]
        conversations[c * 7] = stem[:kept] + tail
    conversations |= {1000 + c: stem for c in range(40)}
    assert tree(prefixes.prefix_nodes(prefixes.turn_keys(table(spark, conversations)).repartition(5))) == plain(conversations)


def test_many_members_are_folded_in_parts(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "FOLDED", 20)
    monkeypatch.setattr(prefixes, "HOT_SHARE", 3)
    conversations = {c: [("u", "same")] for c in range(300)} | {c: [("u", "same"), ("a", str(c))] for c in range(300, 340)}
    assert tree(prefixes.prefix_nodes(prefixes.turn_keys(table(spark, conversations)))) == plain(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, "u", "first"), (1, 0, None, None), (1, 0, None, None), (2, None, "u", "first"), (2, 5, "", ""),
        (None, 0, "u", "no conversation"), (3, 1, "uf", "irst"), (4, 0, "u", "long " * 50_000),
    ]
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], ROWS)
    want = {1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first"), ("", "")], 3: [("uf", "irst")], 4: [("u", "long " * 50_000)]}
    assert tree(prefixes.prefix_nodes(prefixes.turn_keys(df))) == plain(want)


def test_conversations_without_turns_and_empty_tables(spark):
    keys = prefixes.turn_keys(table(spark, {1: [("u", "a")]}))
    bare = spark.createDataFrame([(7, None, None), (0, None, None)], "conv_id long, place int, key struct<digest: binary, chars: int>")
    assert tree(prefixes.prefix_nodes(keys.unionByName(bare))) == plain({1: [("u", "a")], 7: [], 0: []})
    assert prefixes.prefix_nodes(keys.limit(0)).count() == 0
