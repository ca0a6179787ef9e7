"""Build a prefix trie over conversation turns, with subtree totals computed from an Euler tour.

Each node is a distinct prefix of turns, and its members are the conversations that start with that prefix.
The tour has one enter arc and one exit arc per node (Tarjan and Vishkin, 1985). After list ranking,
a subtree is the range between the two arcs of its root, so any subtree total is a difference of
prefix sums. The number of passes is logarithmic in the node count and independent of the depth.

Texts are hashed on read and never shuffled, so long texts only add hashing cost. Prefixes are identified
by a 128-bit hash. Very long conversations, very common conversations and nodes with high fan-out do not
cause skew: member counts are pre-aggregated before the shuffle, and turns and children are split into blocks.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from touchline.functions.expressions import exprs
from touchline.llm import list_ranking
from touchline.llm.stages import with_running_aggregate, stage
from touchline.session import get_task_count

TURNS_PER_BLOCK = 10_000

_HASH_HALVES = ("high", "low")


class Trie(NamedTuple):
    """The trie's nodes, and a `(conv_id, prefix)` mapping from each conversation to its terminal node.

    Each node has a `prefix` hash, `conv_id` (its smallest member ID), `depth`, `parent_conv_id` (null for the root),
    `n_convs`, `n_children`, and the `tokens` of its last turn. `n_leaves` and `saved_tokens` (tokens saved if members
    share the computation of each turn) are subtree totals that include the node itself. `enter` and `exit` are its
    Euler tour positions, so sorting by `enter` makes conversations with a common prefix adjacent.
    """

    nodes: DataFrame
    ends: DataFrame


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text: str = "text",
) -> Trie:
    """Build the trie of `turns`. Any `conversations` that have an ID but no turns end at the root.

    Turns are ordered by their integer turn number, nulls first, with ties broken by content hash. Duplicate rows
    count as repeated turns. A null role or text is treated as empty, and rows with a null ID are ignored.
    `tokens` is the cost of a turn and defaults to its text length in code points; it should depend only on role and text.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    content = [coalesce(name, lit("")) for name in (role_column, text)]
    turn_hashes = turns.filter(col(id_column).isNotNull()).select(
        col(id_column).alias("conv_id"),
        col(turn_column).alias("turn"),
        *(xxhash64(lit(half), *content).alias(half) for half in _HASH_HALVES),
        coalesce(length(text) if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("tokens"),
    )
    prefixes = stage(_with_prefix_hashes(stage(turn_hashes)))
    conversation_prefixes = prefixes.select("conv_id", "depth", "prefix")
    if conversations is not None:
        conversation_ids = conversations.select(
            col(id_column).alias("conv_id")
        ).dropna()
        conversation_prefixes = conversation_prefixes.unionByName(
            conversation_ids, allowMissingColumns=True
        )
    last_prefix_expr = _hash("coalesce(max_by(prefix.{lane}, depth), 0)")
    ends = stage(
        conversation_prefixes.groupBy("conv_id").agg(
            expr(last_prefix_expr).alias("prefix")
        )
    )

    roots = ends.selectExpr(
        "conv_id", "0L AS depth", f"{_hash('0L')} AS prefix", "0L AS tokens"
    )
    nodes = prefixes.unionByName(roots, allowMissingColumns=True).groupBy(
        "prefix", "parent", "depth"
    )
    nodes = nodes.agg(
        *exprs(
            "min(conv_id) AS conv_id", "count(*) AS n_convs", "max(tokens) AS tokens"
        )
    )
    # Node IDs are only read from the materialized table, so task retries cannot change them.
    nodes_with_ids = stage(nodes.withColumn("node", monotonically_increasing_id()))
    return Trie(_with_subtree_totals(stage(_with_tree_pointers(nodes_with_ids))), ends)


def _hash(sql_template: str) -> str:
    """Return SQL for a prefix hash struct, substituting each hash half for `{lane}` in `sql_template`."""
    return f"struct({', '.join(f'{sql_template.format(lane=half)} AS {half}' for half in _HASH_HALVES)})"


def _with_prefix_hashes(turn_hashes: DataFrame) -> DataFrame:
    """Add each turn's depth and its prefix and parent hashes, computed as a running XOR of per-turn terms."""
    block_expr = f"coalesce(floor(turn / {TURNS_PER_BLOCK}), {-(2**63)}) AS block"
    depth_df = with_running_aggregate(
        turn_hashes.selectExpr("*", block_expr),
        ["conv_id"],
        "block",
        ["turn", *_HASH_HALVES],
        {"depth": lit(1)},
    )
    terms_df = depth_df.withColumns(
        {half: xxhash64(half, "depth") for half in _HASH_HALVES}
    )
    hashed_df = with_running_aggregate(
        terms_df,
        ["conv_id"],
        "block",
        ["depth"],
        {f"all_{half}": col(half) for half in _HASH_HALVES},
        "bit_xor",
    )
    prefix_expr = _hash("all_{lane}")
    parent_expr = _hash("all_{lane} ^ {lane}")
    return hashed_df.selectExpr(
        "conv_id",
        "depth",
        f"{prefix_expr} AS prefix",
        f"{parent_expr} AS parent",
        "tokens",
    )


def _with_tree_pointers(nodes: DataFrame) -> DataFrame:
    """Add each node's parent, first-child and next-sibling pointers, and its child count.

    Siblings are hashed into one bucket (`brood`) per task and linked within each bucket. Each bucket is
    then reduced to one row, and the buckets are linked in order after their parent.
    """
    bucketed_df = nodes.withColumn(
        "brood", pmod(xxhash64("prefix"), lit(get_task_count(nodes.sparkSession)))
    )
    buckets = bucketed_df.filter("depth > 0").groupBy("parent", "brood")
    buckets = buckets.agg(
        *exprs("min_by(node, conv_id) AS node", "count(*) AS children")
    )
    parents = nodes.selectExpr("prefix AS parent", "node", "conv_id")
    parent_window = "OVER (PARTITION BY parent ORDER BY brood NULLS FIRST)"
    links = parents.unionByName(buckets, allowMissingColumns=True).selectExpr(
        "parent",
        "brood",
        f"first(node) {parent_window} AS parent_node",
        f"first(conv_id) {parent_window} AS parent_conv_id",
        f"lead(node) {parent_window} AS following",
        "coalesce(sum(children) OVER (PARTITION BY parent), 0) AS n_children",
    )
    links = stage(links.filter("n_children > 0"))
    parent_links = links.filter("brood IS NOT NULL").drop("n_children")
    child_links = links.filter("brood IS NULL").selectExpr(
        "parent_node node", "following first_child", "n_children"
    )
    next_sibling_expr = "coalesce(lead(node) OVER (PARTITION BY parent, brood ORDER BY conv_id), following) AS next_sibling"
    linked_df = bucketed_df.join(parent_links, ["parent", "brood"], "left").selectExpr(
        "* EXCEPT (parent, brood, following)", next_sibling_expr
    )
    return linked_df.join(child_links, "node", "left").fillna({"n_children": 0})


def _with_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Rank the Euler tour and sum between each node's arcs. Arc 2n enters node n and arc 2n + 1 exits it."""
    arcs_expr = """stack(2, 2 * node, coalesce(2 * first_child, 2 * node + 1),
        2 * node + 1, coalesce(2 * next_sibling, 2 * parent_node + 1)) AS (id, next)"""
    tour = list_ranking.rank(nodes.selectExpr(arcs_expr)).selectExpr(
        "id div 2 AS node", "id % 2 = 1 AS is_exit", "position"
    )

    # Add a node's values at its exit arc, which comes after its own enter arc and those of all its ancestors.
    node_metrics = {
        "n_leaves": "IF(n_children = 0, 1, 0)",
        "saved_tokens": "(n_convs - 1) * tokens",
    }
    weighted_df = tour.join(
        nodes.selectExpr(
            "node", *(f"{value} AS own_{name}" for name, value in node_metrics.items())
        ),
        "node",
    )
    arcs_per_block = math.ceil(
        (2 * nodes.count() + 1) / get_task_count(nodes.sparkSession)
    )
    blocked_df = stage(weighted_df).selectExpr(
        "*", f"position div {arcs_per_block} AS block"
    )
    prefix_sums = with_running_aggregate(
        blocked_df,
        [],
        "block",
        ["position"],
        {name: expr(f"IF(is_exit, own_{name}, 0)") for name in node_metrics},
    )
    subtree_totals = prefix_sums.groupBy("node").agg(
        *exprs(
            *(f"sum(IF(is_exit, {name}, -{name})) AS {name}" for name in node_metrics)
        ),
        *exprs("min(position) AS enter", "max(position) AS exit"),
    )
    node_attributes = nodes.select(
        "node",
        "prefix",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "tokens",
    )
    return node_attributes.join(subtree_totals, "node").drop("node")
