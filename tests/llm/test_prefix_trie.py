"""The trie of conversation openings against a plain walk over all prefixes."""

import random
from hashlib import sha256

import pytest

from attainment.llm import jobs, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string, high string"


def made_up_conversations():
    """Turns made up for the test: few texts, so that many conversations begin alike."""
    pick, rows = random.Random(4), []
    for conv in range(60):
        for turn in range(pick.randrange(1, 7)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], pick.choice(["yes", "nö"]) if turn < 4 else f"own {conv}"))
    rows += [(90, 0, "user", "yes")] * 3                      # repeated rows are turns
    rows += [(91, 5, None, None), (91, None, "user", "yes")]  # null turn first, null role and text empty
    rows += [(92, t, "user", "yes") for t in range(40)]       # a long conversation
    rows += [(i, 0, "user", "the same start") for i in range(100, 140)]
    return rows


def by_walking(rows, conversations):
    turns = {c: [] for c in conversations}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found, len(members)


@pytest.mark.parametrize("few, in_memory", [(1000, 500_000), (3, 4)])
def test_trie(spark, monkeypatch, few, in_memory):
    """Also with many busy nodes, and queues that hold four messages and spill the others."""
    rows = made_up_conversations()
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS)
    conversations = spark.createDataFrame([(c,) for c in [500, 501, *{r[0] for r in rows}]], "conv_id long")  # two without turns
    build = prefix_trie.build_trie
    monkeypatch.setattr(prefix_trie, "build_trie", lambda t, c: build(t, c, few, in_memory))
    found = [tuple(r) for r in jobs.shared_openings(turns, conversations).collect()]
    expected, n = by_walking(rows, [500, 501])
    assert set(found) == expected and len(found) == n


def test_no_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert jobs.shared_openings(none, none.select("conv_id")).count() == 0
    only = spark.createDataFrame([(None, 1, "user", "left out", "", "")], COLUMNS)
    assert prefix_trie.build_trie(only).nodes.count() == 0


def test_queue_returns_messages_in_order():
    queue, pick = prefix_trie.SpillingQueue(limit=7), random.Random(1)
    messages = [(pick.randrange(-5, 0), pick.randrange(4), pick.randrange(4), n, n) for n in range(300)]
    for message in messages:
        queue.push(message)
    places = sorted({m[:3] for m in messages})
    found = [(place, sorted(queue.pop_for(place))) for place in places]
    assert queue.spilled > 30 and found == [(p, sorted(m for m in messages if m[:3] == p)) for p in places]
