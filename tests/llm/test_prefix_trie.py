"""The prefix trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from custpulse.llm.prefix_trie import NODE_COLUMNS, conversation_trie, node_digests, turn_key, turn_size


def by_dictionary(conversations):
    """conversations: {conv_id: [(role, text), ...]}; rows as the trie's nodes with digests."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        repeated = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += repeated
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, convs in members.items())


def found(spark, conversations):
    rows = [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 0) for c in conversations]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, position int, role string, text string, depth int").select(
        "conv_id", "position", "depth", turn_key(F.col("role"), F.col("text")).alias("key"), turn_size(F.col("text")).alias("size"))
    nodes = node_digests(conversation_trie(turns))
    assert nodes.columns == [*NODE_COLUMNS, "ends_sha256"]
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


# Turns made up for the test: few different ones, so that conversations begin alike.
TURNS = [("user", "hé"), ("user", ""), ("assistant", "hé"), ("", "user"), ("a", "b" * 100)]


@pytest.mark.parametrize("longest", [2, 6])
def test_trie_equals_a_dictionary(spark, longest):
    draw = random.Random(longest)
    conversations = {draw.randint(-5, 5_000): draw.choices(TURNS, k=draw.randint(0, longest)) for _ in range(600)}
    assert found(spark, conversations) == by_dictionary(conversations)


def test_copies_that_fill_most_ranges(spark):
    """The shared turns reach over several ranges, to the very end of the conversations."""
    conversations = {i: TURNS * 8 if i % 3 else TURNS * 7 + TURNS[i % 4:] for i in range(500)}
    assert found(spark, conversations) == by_dictionary(conversations)


def test_one_conversation_without_turns_and_none_at_all(spark):
    assert found(spark, {7: []}) == by_dictionary({7: []})
    assert found(spark, {}) == []


def test_rows_without_id_are_left_out_and_long_texts_count_whole(spark):
    turns = spark.createDataFrame([(None, 0, "x"), (1, 0, "ü" * 1_000_000), (2, 0, "ü" * 1_000_000)],
                                  "conv_id bigint, position int, text string")
    nodes = conversation_trie(turns.select("conv_id", "position", turn_key(F.lit(None).cast("string"), F.col("text")).alias("key"),
                                           turn_size(F.col("text")).alias("size"))).nodes
    assert sorted(r.saved_tokens for r in nodes.collect()) == [2_000_000] * 2
