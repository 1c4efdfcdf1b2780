"""Formatted conversations read back as they were; branches are found by brute force too."""

import hashlib
import random

import pytest

from martkit.llm import chat

# Made-up turns; several imitate the template's own control strings.
CONVERSATIONS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<s>[\\INST]<\\\\/s> [TURN]x[AS]y[/TURN]"),
    (2, 0, "user", None),
    (2, 1, "assistant", "a" * 50_000 + "ö😀<"),
    (2, 1, "assistant", "the same turn again"),
    (3, 0, None, "no role"),
    (3, 1, "tool [AS] result", "| < [ \\ \n\n"),
    (4, 0, "assistant", ""),
    (None, 0, "user", "no id"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_unchanged(spark):
    rows = chat.format_threads(
        spark.createDataFrame(CONVERSATIONS, "conv_id long, turn long, role string, text string")
    ).collect()
    found = {row.conv_id: row for row in rows}
    assert set(found) == {1, 2, 3, 4}
    for conv_id, row in found.items():
        turns = sorted((turn, role or "", text or "") for c, turn, role, text in CONVERSATIONS if c == conv_id)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))


def brute_force_branches(nodes, per_tree):
    """Walk up from every leaf of every tree."""
    chosen = {}
    trees = {tree for tree, *_ in nodes}
    for tree in trees:
        own = {node: (parent, score) for t, node, parent, score in nodes if t == tree}
        parents = {n: p if p in own and p < n else None for n, (p, _) in own.items() if p is not None}
        branches = []
        for leaf in set(own) - {p for p in parents.values() if p is not None}:
            path = [leaf]
            while parents.get(path[-1]) is not None:
                path.append(parents[path[-1]])
            branches.append((sum(own[n][1] or 0 for n in path) / len(path), leaf, path[::-1]))
        for _, leaf, path in sorted(branches, reverse=True)[:per_tree]:
            chosen[tree, leaf] = path
    return chosen


@pytest.mark.parametrize("per_tree", [1, 3])
def test_best_branches_match_brute_force(spark, per_tree):
    random_ = random.Random(4)
    nodes = []
    for tree in range(6):
        for node in range(random_.choice([1, 9, 40])):
            parent = None if node == 0 else random_.choice([node - 1, node - 1, random_.randrange(node), node + 5, 999])
            nodes.append((tree, node, parent, random_.choice([None, 0.25, 0.5, 1.0])))
    frame = spark.createDataFrame(
        [(*n, "user", f"text {n[1]}", "extra") for n in nodes],
        "tree long, node long, parent long, score double, role string, text string, up string",
    )
    found = {}
    for row in chat.best_branches(frame, per_tree).orderBy("position").collect():
        found.setdefault((row.tree, row.leaf), []).append(int(row.text.split()[1]))
    assert found == brute_force_branches(nodes, per_tree)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_threads(empty).collect() == []
