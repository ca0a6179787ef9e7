"""Test the prefix trie against an in-memory reference, plus the list ranking and running totals it relies on."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df, to_records, values
from touchline.llm import list_ranking, prefix_trie, stages

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPARED_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return one row per node, with `end` listing the conversations that end there. Aggregates subtrees bottom-up."""
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    nodes = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        nodes[prefix] = {
            "conv_id": conv_ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(conv_ids),
            "n_children": len(children),
            "n_leaves": sum(child["n_leaves"] for child in children) or 1,
            "saved_tokens": sum(child["saved_tokens"] for child in children),
            "end": [
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(prefix)
            ],
        }
        if prefix:
            nodes[prefix]["saved_tokens"] += (len(conv_ids) - 1) * len(prefix[-1][1])
            children_by_prefix[prefix[:-1]].append(nodes[prefix])
    return list(nodes.values())


def assert_trie_matches_reference(
    trie: prefix_trie.Trie, conversations: dict
) -> list[dict]:
    nodes = to_records(trie.nodes)
    expected = reference_trie_nodes(conversations)
    assert_same_rows(
        *(
            [{name: node[name] for name in COMPARED_COLUMNS} for node in rows]
            for rows in (nodes, expected)
        )
    )
    node_keys = {
        tuple(node["prefix"].values()): (node["conv_id"], node["depth"])
        for node in nodes
    }
    ends = sorted(
        (end["conv_id"], *node_keys[tuple(end["prefix"].values())])
        for end in to_records(trie.ends)
    )
    assert ends == sorted(
        (conv_id, node["conv_id"], node["depth"])
        for node in expected
        for conv_id in node["end"]
    )
    return nodes


def test_branching_wide_and_deep_subtrees_across_multiple_levels_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(list_ranking, "MAX_RUNS_IN_TASK", 100)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 7)
    # Synthetic conversations.
    rng = random.Random(0)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("hi", "😀 ok")
    ]
    branching = [rng.choices(messages, k=rng.randrange(1, 7)) for _ in range(200)]
    wide = [[messages[0], ("assistant", f"answer {i}")] for i in range(300)]
    deep = [[messages[1]] * 250, [messages[1]] * 120 + [messages[2]]]
    conversations = dict(
        zip(
            rng.sample(range(-900, 900), 802),
            branching + wide + deep + [messages] * 300,
        )
    )
    rows = [
        (conv_id, 3 * i - 40, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    nodes = assert_trie_matches_reference(
        prefix_trie.build(make_df(spark, TURNS_SCHEMA, rows)), conversations
    )
    assert sorted(
        node[column] for node in nodes for column in ("enter", "exit")
    ) == list(range(2 * len(nodes)))
    assert all(
        (node["exit"] == node["enter"] + 1) == (node["n_children"] == 0)
        for node in nodes
    )


def test_handles_nulls_duplicates_long_texts_empty_conversations_and_conflicting_columns(
    spark,
):
    # Synthetic turns.
    long_text = "x" * 300_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, "a"),
        (2, 0, "", "a"),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "a", None),
        (4, 0, "", "a"),
        (4, 1, "user", f"{long_text}y"),
        (None, 0, "user", "nobody"),
    ]
    turns_df = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "depth", "prefix", "node", "high", "tokens"
    )
    trie = prefix_trie.build(
        turns_df, make_df(spark, "conv_id bigint", [(0,), (1,), (1,), (None,)])
    )
    first_turn, reply = ("", "a"), ("user", long_text)
    expected = {
        1: [first_turn, reply],
        2: [first_turn, reply, reply],
        3: [("a", "")],
        4: [first_turn, ("user", f"{long_text}y")],
    }
    assert_trie_matches_reference(trie, expected | {0: []})


def test_tied_turns_sort_deterministically_and_token_count_is_configurable(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(("abc", "cab", "bca"))
        for text in texts
    ]
    nodes_df = prefix_trie.build(
        make_df(spark, TURNS_SCHEMA, rows), tokens=lit(10)
    ).nodes
    assert values(nodes_df, "depth", "n_convs", "saved_tokens") == [
        (0, 3, 60),
        (1, 3, 60),
        (2, 3, 40),
        (3, 3, 20),
    ]


def test_empty_input_returns_empty_trie(spark):
    assert [
        df.collect() for df in prefix_trie.build(make_df(spark, TURNS_SCHEMA, []))
    ] == [[], []]


def test_ranks_shuffled_list_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "MAX_RUNS_IN_TASK", 30)
    ordered_ids = random.Random(1).sample(range(-(10**12), 10**12), 5000)
    elements_df = make_df(
        spark,
        "id bigint, next bigint",
        sorted(zip(ordered_ids, [*ordered_ids[1:], None])),
    )
    assert values(list_ranking.rank(elements_df), "position", "id") == list(
        enumerate(ordered_ids)
    )


def test_ranking_rejects_multiple_lists(spark):
    with pytest.raises(Exception, match="single list"):
        list_ranking.rank(
            make_df(spark, "id bigint, next bigint", [(1, 2), (2, None), (3, None)])
        ).collect()


def test_running_totals_accumulate_across_blocks_per_key(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key", "id div 9 AS block")
    actual = values(
        stages.with_running_aggregate(
            df, ["key"], "block", ["id"], {"total": col("id")}
        ),
        "key",
        "total",
    )
    assert actual == [
        (key, total) for key in (0, 1) for total in accumulate(range(key, 100, 2))
    ]


def test_large_group_digest_is_computed_in_chunks(spark, settings, monkeypatch):
    monkeypatch.setattr(stages, "IDS_PER_PIECE", 16)
    df = spark.range(-500, 500).selectExpr("id", "IF(id % 7 = 0, id, 1) AS key")
    groups = {key: [key] for key in range(-497, 500, 7)} | {
        1: [n for n in range(-500, 500) if n % 7]
    }
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual = dict(
            values(stages.compute_id_digests(df, "key", "id"), "key", "sha256")
        )
    assert actual == {
        key: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for key, ids in groups.items()
    }
