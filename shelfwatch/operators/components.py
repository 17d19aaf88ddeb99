"""Connected components of members linked, directly or transitively, by shared tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfwatch.operators.joins import lookup_join
from shelfwatch.runtime import materialize

# Number of passes that merge each node into its smallest neighbour before randomizing the choice.
_ORDERED_PASSES = 2


def connected_groups(
    member_tokens: DataFrame, member_col: str, token_col: str
) -> DataFrame:
    """Return each member with its component's smallest member (``group_id``) and ``group_size``.

    Null tokens create no edges. Members are linked to the smallest member with the same token
    rather than pairwise, so a token shared by a million members creates only a million edges.
    """
    member_tokens = materialize(
        member_tokens.select(col(member_col).alias("node"), token_col).distinct()
    )
    non_null_tokens = member_tokens.filter(col(token_col).isNotNull())
    hubs = non_null_tokens.groupBy(token_col).agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = lookup_join(
        non_null_tokens, hubs.filter("holders > 1"), [token_col]
    ).select("node", "other")
    roots = component_roots(edges)
    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        member_tokens.select("node")
        .distinct()
        .join(lookup_join(roots, groups, ["root"]), "node", "left")
        .selectExpr(
            f"node as {member_col}",
            "coalesce(group_id, node) as group_id",
            "coalesce(group_size, 1) as group_size",
        )
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each endpoint of a (node, other) edge; connected nodes share a root.

    The graph is contracted until no edges remain. The first passes merge each node into its
    smallest neighbour, which collapses a star centred on its smallest member in one pass. Later
    passes pick the neighbour with the smallest hash, reseeded in each pass (Bögeholz, Brand and
    Todor, 2020). This randomized contraction shrinks any graph by a constant factor, so a long
    chain takes a logarithmic number of passes.
    """
    leader_maps = []
    while (edges := _deduplicate_edges(edges)).count():
        leaders = materialize(_choose_leaders(edges, len(leader_maps)))
        edges = edges.join(leaders, "node").join(
            leaders.toDF("other", "other_leader"), "other"
        )
        edges = edges.selectExpr("leader as node", "other_leader as other")
        leader_maps.append(leaders)
    roots = (leader_maps.pop() if leader_maps else edges).toDF("node", "root")
    for leaders in reversed(leader_maps):
        roots = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = roots.selectExpr("node", "coalesce(root, leader) as root")
    return materialize(roots) if leader_maps else roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    )
    return materialize(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = (
            lit(0) if pass_no < _ORDERED_PASSES else xxhash64(lit(pass_no), node_col)
        )
        return struct(priority.alias("draw"), col(node_col).alias("leader"))

    endpoints = edges.select(
        explode(array("node", "other")).alias("node"),
        least(build_sort_key("node"), build_sort_key("other")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["leader"].alias("leader"))
