"""The prefix tree against a plain one; conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from headway.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, path string, key long"


def plain_tree(turns, ids):
    """All nodes by their openings."""
    talks = {i: [] for i in ids}
    for conv_id, turn, role, text in turns:
        talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple((r, t) for _, _, r, t in sorted(own)) for i, own in talks.items()}
    members = defaultdict(list)
    for i, own in talks.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(i)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode().split()) if node else 0
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node],
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(str(i) for i in sorted(own) if talks[i] == node).encode()).hexdigest())
                  for node, own in members.items())


def talks(rng):
    """Few different turns, so that openings repeat; many equal talks, one long, some without turns."""
    rows = []
    for i in range(300):
        for turn in range(rng.randrange(6)):
            rows.append((i, turn or None, rng.choice(["user", None]), rng.choice(["a b", "c", "", None, "d é f"])))
    rows += [(i, t, "user", f"same {t}") for i in range(300, 500) for t in range(3)]
    rows += [(500, t, "user", f"same {t}") for t in range(400)]
    return rows


@pytest.mark.parametrize("tree_turns", [7, 100, 100_000])
def test_matches_a_plain_tree(spark, tree_turns):
    rows = talks(random.Random(tree_turns))
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, 1, "user", "lost", "x", 1)], TURNS)
    ids = spark.createDataFrame([(i,) for i in range(510)], "conv_id long")
    got = sorted((tuple(r) for r in conversation_trie.prefix_tree(turns.repartition(5), ids, tree_turns).collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == plain_tree(rows, range(510))


def test_seams_of_small_trees():
    """Trees of a few conversations each, merged by hand, equal one tree of all."""
    rng = random.Random(3)
    item = [bytes([i] * 16) + (i + 1).to_bytes(4, "big") for i in range(3)]
    for _ in range(200):
        paths = sorted(b"".join(rng.choices(item, k=rng.randrange(4))) for _ in range(8))
        cuts = sorted({0, 8, *rng.choices(range(9), k=3)})
        totals = defaultdict(lambda: [0] * 4)
        inside = 0

        def add(columns):
            for key, *stats in zip(columns["key"], *(columns.get(c, [0] * len(columns["key"])) for c in (
                    "n_convs", "n_children", "n_leaves", "saved_tokens"))):
                if key is not None:
                    totals[key] = [a + b for a, b in zip(totals[key], stats)]

        for a, b in zip(cuts, cuts[1:]):
            nodes = conversation_trie.tree_nodes(conversation_trie.np.arange(a, b), paths[a:b])
            inside += nodes["key"].count(None)
            add(nodes)
            if a:
                add(conversation_trie.seam(paths[a - 1], paths[a]))
        whole = conversation_trie.tree_nodes(conversation_trie.np.arange(8), paths)
        assert inside + len(totals) == len(whole["key"])
        root = conversation_trie._keys(b"")[0]
        assert totals[root] == [whole[c][0] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]


def test_no_conversations(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
