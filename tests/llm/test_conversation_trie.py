import collections
import hashlib
import random

import pytest

from framelab.llm import conversation_trie as t


def brute_force(conversations):
    members = collections.defaultdict(list)
    for c, turns in conversations:
        turns = [(r or "", x or "") for r, x in turns or []]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    ends = collections.defaultdict(list)
    for c, turns in conversations:
        ends[tuple((r or "", x or "") for r, x in turns or [])].append(c)
    children = collections.Counter(n[:-1] for n in members if n)
    leaves, saved = collections.Counter(), collections.Counter()
    for n, cs in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(cs) - 1) * len(n[-1][1].encode().split()) if n else 0
    return sorted((min(cs), len(n), min(members[n[:-1]]) if n else None, len(cs), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, cs in members.items())


def conversations():
    """Made-up chat turns with many common openings."""
    draw = random.Random(8)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a b", "a b c", "", None, "d", "e f g"]))
    rows = [(i, [turn() for _ in range(draw.randint(0, 5))]) for i in range(-5, 200)]
    rows += [(i, [("user", "hello there")] * 3) for i in range(200, 260)]
    return rows + [(300, None), (301, [("user", "x")] * 40), (302, [("user", "x")] * 41), (303, [("us", "erx")])]


@pytest.mark.parametrize("cells", [64, t.CELLS])
def test_nodes_match_brute_force(spark, cells):
    rows = conversations()
    table = spark.createDataFrame([(c, x, "n") for c, x in rows],
                                  "conv_id long, turns array<struct<role:string,text:string>>, node string").repartition(5)
    assert sorted(map(tuple, t.opening_nodes(table, cells).collect())) == brute_force(rows)


def test_no_conversation_gives_no_node(spark):
    assert t.opening_nodes(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")).count() == 0
