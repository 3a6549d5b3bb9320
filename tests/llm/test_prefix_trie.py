"""The trie of conversation beginnings, against a plain version in Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import jobs, prefix_trie
from tidepool.sources.tables import read_table

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows):
    """Nodes of the rebuilt conversations as tuples, from (conv_id, turn, role, text) rows."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [one[2:] for one in sorted(found)] for conv, found in turns.items()}
    rebuilt = {}
    for conv, own in turns.items():
        head = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(turns.get(conv - conv % 5, [])[:head] + own[head:])
    members = defaultdict(set)
    for conv, sequence in rebuilt.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, sums = [], {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(leaves for leaves, _ in below) or 1, sum(saved for _, saved in below) + (len(members[node]) - 1) * size)
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(rebuilt[conv]) == len(node))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def rows_of(frame):
    return sorted((tuple(row) for row in frame.select(COLUMNS).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_trie(spark, data_dir, folder, monkeypatch):
    # Small components, so that subtrees, and the nodes above them, are summed apart.
    monkeypatch.setattr(prefix_trie, "FEWEST_MEMBERS", 3)
    source = f"{data_dir}/{folder}"
    rows = read_table(spark, source, "conversations").select("conv_id", "turn", "role", "text").collect()
    assert rows_of(jobs.conversation_prefixes(spark, source)) == plain_trie(rows)


def test_odd_conversations(spark, scratch_dir):
    # Made-up turns: copies of one conversation, a very long one, nulls, repeated rows and clashing columns.
    rows = [(conv, turn, "user", f"turn {turn}") for conv in range(100, 160) for turn in range(3)]
    rows += [(7, turn, None, "again and again") for turn in range(3000)]
    rows += [(8, None, "user", None), (8, None, "user", None), (9, 1, None, "ö" * 100), (12, 0, "", ""), (-3, 5, "a", "b")]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                  "conv_id long, turn long, role string, text string, place long, depth string")
    frame.repartition(5).write.parquet(f"{scratch_dir}/conversations.parquet")
    assert rows_of(jobs.conversation_prefixes(spark, scratch_dir)) == plain_trie(rows)


def test_no_conversations(spark, scratch_dir):
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(f"{scratch_dir}/conversations.parquet")
    assert jobs.conversation_prefixes(spark, scratch_dir).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-1, 10**6), min_size=1, max_size=60))
def test_subtree_totals_of_any_forest(links):
    parents = np.array([link % (node + 1) - 1 for node, link in enumerate(links)])
    values = np.arange(2 * len(links)).reshape(-1, 2)
    expected = values.copy()
    for node in reversed(range(len(links))):
        if parents[node] >= 0:
            expected[parents[node]] += expected[node]
    assert (prefix_trie.subtree_totals(parents, values) == expected).all()
