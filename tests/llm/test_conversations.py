"""The prefix trie of conversations against one built from all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clickmart.llm import conversations


def expected(talks: dict) -> list:
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = members[node[:-1]][0] if node else -1
        rows.append((convs[0], len(node), parent, len(convs), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def found(turns) -> list:
    trie = conversations.prefix_trie(conversations.turn_lists(turns))
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", *conversations.SUMS, "ends_sha256"]
    return sorted(tuple(r) for r in trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").na.fill(-1).collect())


def as_rows(talks: dict) -> list:
    return [(c, i, role, text) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]


SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("rows_at_once", [1, 3, 10_000])
def test_trie_matches_all_prefixes(spark, rows_at_once):
    # Made-up turns from few texts, so that many conversations share openings or are equal.
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "help"), ("bot", "yes?"), ("bot", ""), ("user", "é")]
    talks = {c: rng.choices(turns, k=rng.randrange(1, 6)) for c in range(-5, 200)}
    talks |= {c: [("user", "hi"), ("bot", "yes?")] for c in range(300, 400)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        docs = spark.createDataFrame(as_rows(talks), SCHEMA).repartition(5)
        assert found(docs) == expected(talks)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_turns(spark):
    # Made-up turns: no number, no role, no text, a repeated row, no conversation.
    rows = [(1, 0, "user", "b"), (1, None, None, "a"), (2, 3, "", "a"), (2, 3, "", "a"), (3, 1, "user", None), (None, 1, "user", "x")]
    talks = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("", "a")], 3: [("user", "")]}
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(docs) == expected(talks)
    assert found(docs.limit(0)) == []


def test_conversations_without_turns_end_at_the_root(spark):
    lists = spark.createDataFrame([(4, [], []), (2, [], []), (7, [5], [3])], "conv_id long, marks array<long>, sizes array<long>")
    rows = sorted(tuple(r) for r in conversations.prefix_trie(lists).drop("ends_sha256").na.fill(-1).collect())
    assert rows == [(2, 0, -1, 3, 1, 1, 0), (7, 1, 2, 1, 0, 1, 0)]
    rows = conversations.prefix_trie(lists.where("conv_id < 7")).collect()
    assert [(r.n_convs, r.n_leaves, r.ends_sha256) for r in rows] == [(2, 1, hashlib.sha256(b"2,4").hexdigest())]
