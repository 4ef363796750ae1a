"""The conversation tree against a plain tree over small made-up conversations."""

import hashlib
import random
from collections import defaultdict

from tsindicators.llm import conversation_tree as tree


def expected(conversations):
    """Rows of the tree of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.add(
            (
                own[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(own),
                sum(len(n) == len(node) + 1 for n in below),
                len(leaves),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def made_up(rng, n):
    texts = ["", "yes", "no", "très bien", "why?" * 50]
    found = {c * 3 - 50: [("user", rng.choice(texts)) for _ in range(rng.randrange(7))] for c in range(n)}
    same = [("user", "hello"), ("assistant", "hi")]
    return found | {c: list(same) for c in range(5000, 5000 + n // 2)}


def test_equal_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(tree, "SHARD_CONVERSATIONS", 7)
    rng = random.Random(1)
    conversations = made_up(rng, 90)
    rows = [(c, t, None if r == "user" else r, x or None, 0) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    expected_tree = expected({c: [(r.replace("user", ""), x) for r, x in turns] for c, turns in conversations.items()})
    rows = spark.createDataFrame(rows + [(None, 1, "user", "no id", 0)], "conv_id long, turn long, role string, text string, depth int")
    listed = tree.described_turns(rows.repartition(6))
    empty = [(c, [], []) for c, turns in conversations.items() if not turns]
    listed = listed.unionAll(spark.createDataFrame(empty, listed.schema))
    got = [tuple(r) for r in tree.conversation_tree(listed).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_tree
    assert tree.conversation_tree(listed.limit(0)).count() == 0


def test_order_of_turns(spark):
    rows = [(1, 2, "a", "last"), (1, None, "a", "first"), (1, 1, "b", "x"), (1, 1, "a", "y"), (1, 1, "a", "y")]
    listed = tree.described_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert listed.first().sizes == [5, 1, 1, 1, 4]
