"""The prefix trie against grouping all prefixes of all conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from cohortflow.llm.prefix_trie import ZFastTrie, numbered_turns, prefix_trie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, x string, depth string, piece string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            up = node[:-1]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


def rows_of(table) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in table.collect())


def table(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [(c, n, role, text, "x", "x", "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_rows_equal_grouping_all_prefixes(spark):
    # made-up turns, few enough for many common beginnings
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "b c", "", "b  c\n"]))
    conversations = {c: [turn() for _ in range(rng.randrange(1, 9))] for c in range(300)}
    conversations |= {c: conversations[7] for c in range(300, 9000, 17)}
    long = [turn() for _ in range(1500)]
    conversations |= {9001: long, 9002: long[:1100] + [turn()] * 200, 9003: long[:512], 9004: long[:511], 9005: long, 9006: [long[0]] + long}
    assert rows_of(prefix_trie(table(spark, conversations))) == expected(conversations)


def test_turnless_conversations_and_odd_rows(spark):
    rows = [(5, None, "user", "first"), (5, 2, None, "x"), (5, 2, "a", None), (5, 2, "a", None), (None, 1, "user", "left out"), (6, 1, "user", "first")]
    turns = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(5,), (4,), (4,), (None,)], "conv_id long")
    known = {4: [], 5: [("user", "first"), ("", "x"), ("a", ""), ("a", "")], 6: [("user", "first")]}
    assert rows_of(prefix_trie(turns, ids)) == expected(known)
    assert rows_of(prefix_trie(turns.limit(0), ids)) == expected({4: [], 5: []})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_turns_are_numbered_across_ranges(spark):
    turns = spark.range(5000).selectExpr("CAST(id % 3 = 0 AS long) AS conv_id", "5000 - id AS turn", "'user' AS role", "CAST(id AS string) AS text")
    found = numbered_turns(turns).collect()
    for conv_id in (0, 1):
        texts = [int(r.text) for r in sorted((r for r in found if r.conv_id == conv_id), key=lambda r: r.place)]
        assert texts == sorted(texts, reverse=True) and {r.place for r in found if r.conv_id == conv_id} == set(range(1, len(texts) + 1))


def test_fat_search_finds_the_deepest_node():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
    rng = random.Random(2)
    trie, paths = ZFastTrie(), []
    for n in range(800):
        letters = rng.choices("ab", k=rng.randrange(1, 30))
        paths.append(["".join(letters[: d + 1]) for d in range(len(letters))])
        trie.insert(paths[-1], n)
        known = {trie.paths[i][trie.ends[i] - 1] for i in range(len(trie.paths))}
        path = paths[rng.randrange(len(paths))]
        found = trie.deepest(path)
        assert trie.paths[found][trie.ends[found] - 1] == max((k for k in path if k in known), key=len)
    prefixes = [key for path, above, end, _, _ in trie.expand() for key in path[above:end]]
    assert sorted(prefixes) == sorted({key for path in paths for key in path})
