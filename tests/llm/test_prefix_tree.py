import hashlib
import random
from collections import defaultdict

from demandlake.llm.prefix_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, size int, key string"


def brute_force(conversations):
    """The rows for conversations given as {id: [(role, text), ...]}, from the set of members of every beginning."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    # The turns are made up for the test; the further columns have names that the operator uses itself.
    rows = [(c, n, role, text, 1, 2, "k") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_every_beginning_is_counted_once(spark):
    rng = random.Random(1)
    texts = ["", "hi", "é日本", "x" * 5000, "a:b"]
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 6]))] for c in range(300)}
    conversations |= {c: conversations[0] for c in range(1000, 1400)}  # one large group of copies
    conversations |= {2000: [("user", str(n)) for n in range(700)], 2001: [("user", str(n)) for n in range(650)], 2002: [], 2003: []}
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = conversation_tree(table(spark, conversations), listed)
    rows = [tuple(r) for r in tree.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(conversations)
    assert tree.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, 5, "", "a"), (2, 9, "user", ""), (None, 1, "user", "a"), (3, 1, "x", "b"), (3, 1, "x", "b")]
    tree = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    wanted = {1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("x", "b"), ("x", "b")]}
    assert {tuple(r) for r in tree.collect()} == brute_force(wanted)


def test_no_rows(spark):
    assert conversation_tree(table(spark, {1: [("user", "a")]}).limit(0)).count() == 0
