"""Test the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, split

from pulseward.llm.prefix_trie import TernarySearchTree, build_trie
from pulseward.llm.queries import summarize_trie
from pulseward.operators.timeline import MIN_SLICE_SETTING
from pulseward.sources.tables import SMALL_INPUT_SETTING
from tests.llm.support import load_sample_rows, sort_rows, sha256, with_clashing_columns
from tests.support import apply_settings

side_by_side = pytest.mark.side_by_side
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force_report(conversations):
    """Return the expected report rows for a mapping of conversation IDs to lists of (role, text)."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, ids in members.items()
    ]


def create_conversation_dfs(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA), spark.createDataFrame(
        [(key,) for key in conversations], "conv_id long"
    )


def assert_matches_brute_force(trie, conversations):
    assert sort_rows(map(tuple, summarize_trie(trie).collect())) == sort_rows(
        brute_force_report(conversations)
    )


@side_by_side
@pytest.mark.parametrize(
    ("shard_turns", "band_turns"), [(100_000, 4096), (20, 4096), (60, 2), (100_000, 1)]
)
def test_result_is_independent_of_shard_and_band_boundaries(
    spark, shard_turns, band_turns
):
    rng = random.Random(shard_turns)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "größe"), ("", "")]
    conversations = {
        key: rng.choices(messages, [6, 2, 1, 1], k=rng.randrange(7))
        for key in range(-90, 120)
    }
    trie = build_trie(
        *create_conversation_dfs(spark, conversations),
        shard_turns=shard_turns,
        band_turns=band_turns,
    )
    assert_matches_brute_force(trie, conversations)


@side_by_side
def test_duplicate_conversations_are_distributed_across_shards(spark):
    shared_prefix = [("system", "Be brief."), ("user", "Hello")]
    conversations = {
        key: shared_prefix + [("user", f"question {key}")] * (key % 3 == 0)
        for key in range(600)
    }
    trie = build_trie(*create_conversation_dfs(spark, conversations), shard_turns=200)
    assert_matches_brute_force(trie, conversations)
    assert trie.endings.agg(F.max(size("members"))).first()[0] < 150


@side_by_side
def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 9, "user", long_text),
        (2, 9, "user", long_text),
    ]
    rows += [
        (3, 0, "us", "er"),
        (4, 0, "use", "r"),
        (5, 0, "", ""),
        (5, 1, "user", f"{long_text}."),
        (None, 0, "user", "x"),
    ]
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
    }
    expected |= {
        3: [("us", "er")],
        4: [("use", "r")],
        5: [("", ""), ("user", f"{long_text}.")],
    }
    turns = with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert_matches_brute_force(
        build_trie(
            turns.withColumns(dict.fromkeys(["path", "shard", "said", "depth"], lit(1)))
        ),
        expected,
    )


@side_by_side
def test_breaks_ties_deterministically_and_accepts_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c"),
        (2, 0, "user", "c"),
        (2, 0, "user", "a b"),
    ]
    nodes = build_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), tokens=size(split("text", " "))
    ).nodes
    assert (nodes.count(), nodes.where("depth = 0").first().saved_tokens) == (3, 3)


@side_by_side
@pytest.mark.parametrize(
    "conversations", [{}, {4: [], 2: []}], ids=["none", "turnless"]
)
def test_input_without_turns_yields_at_most_a_root_node(spark, conversations):
    assert_matches_brute_force(
        build_trie(*create_conversation_dfs(spark, conversations)), conversations
    )


@side_by_side
def test_long_conversations_are_numbered_in_slices_and_split_into_bands(spark):
    apply_settings(spark, {SMALL_INPUT_SETTING: "0", MIN_SLICE_SETTING: "3000"})
    turns = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'ok' AS text"
    )
    root = build_trie(turns).nodes.where("depth = 0").first()
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (
        2,
        1,
        1,
        40_000,
    )


@side_by_side
def test_matches_brute_force_on_sample_conversations(spark):
    conversations = defaultdict(list)
    for row in sorted(
        load_sample_rows("conversations", "sf0.01"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_matches_brute_force(
        build_trie(*create_conversation_dfs(spark, conversations)), conversations
    )


def test_median_insertion_balances_sibling_nodes():
    tree = TernarySearchTree([(symbol,) for symbol in range(1023)])
    level, height = [tree.equal[0]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10
