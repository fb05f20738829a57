"""The trading graph of suspicious relationships: edges, nodes, degree centrality,
rankings and connected components.

The graph is undirected with one node per company and one edge per unordered
pair, following the usual simple-graph rules: A->B and B->A merge into one edge
(keeping the smaller weight), a self-pair is one loop that adds 2 to its node's
degree, and rows with a null end are dropped. Every operator here takes any
relationship table, so the same code ranks the top-50 subgraph and the whole
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.operators.network import blacklisted_ids

PAIR = ["buyer_id", "seller_id"]


def relationship_order() -> list[Column]:
    """Most flagged first, then most payments, then ids ascending with nulls first."""
    return [
        F.col("flagged_transaction_count").desc(),
        F.col("transaction_count").desc(),
        F.col("buyer_id").asc_nulls_first(),
        F.col("seller_id").asc_nulls_first(),
    ]


def top_relationships(relationships: DataFrame, k: int = 50) -> DataFrame:
    """The first k relationships in relationship_order (all if fewer); null ids are kept.

    Planned as a take-ordered: each task keeps its own k best rows, so only
    k rows per task reach the final merge.
    """
    return relationships.orderBy(*relationship_order()).limit(k)


def preview_relationships(top: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of the top relationships, in their order."""
    return top.orderBy(*relationship_order()).limit(n)


def _null_free(relationships: DataFrame) -> DataFrame:
    return relationships.where(F.col("buyer_id").isNotNull() & F.col("seller_id").isNotNull())


def graph_edges(relationships: DataFrame) -> DataFrame:
    """One undirected edge per unordered pair; weight is the smallest flagged count of the pair."""
    return (
        _null_free(relationships)
        .groupBy(
            F.least("buyer_id", "seller_id").alias("src"),
            F.greatest("buyer_id", "seller_id").alias("dst"),
        )
        .agg(F.min("flagged_transaction_count").alias("weight"))
    )


def graph_nodes(relationships: DataFrame) -> DataFrame:
    """Distinct ends of null-free rows; is_blacklisted marks both ends of any row that
    involves a blacklisted company, so a clean partner is marked too."""
    ends = _null_free(relationships).select(
        F.explode(F.array("buyer_id", "seller_id")).alias("user_id"),
        F.col("involves_blacklisted_user").alias("_bad"),
    )
    return ends.groupBy("user_id").agg(
        F.coalesce(F.max(F.when(F.col("_bad") == 1, 1).otherwise(0)), F.lit(0)).cast("int").alias("is_blacklisted")
    )


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Per node: degree (edge ends, loops count twice) and degree / (nodes - 1).

    A one-node graph has centrality 1 and an empty graph gives no rows. The node
    count enters as a scalar subquery, which Spark evaluates once.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("user_id"))
    degrees = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    nodes = degrees.select(F.count(F.lit(1))).scalar()
    centrality = F.when(nodes == 1, F.lit(1.0)).otherwise(
        F.try_divide(F.col("degree").cast("double"), (nodes - 1).cast("double"))
    )
    return degrees.select("user_id", "degree", centrality.alias("centrality"))


def first_seen(relationships: DataFrame) -> DataFrame:
    """Per node, its position in a walk over the null-free rows in relationship_order,
    buyer before seller: the key that breaks centrality ties by first appearance."""
    rows = _null_free(relationships)
    row_key = F.struct(
        (-F.col("flagged_transaction_count")).alias("f"),
        (-F.col("transaction_count")).alias("t"),
        F.col("buyer_id").alias("b"),
        F.col("seller_id").alias("s"),
    )
    ends = rows.select(
        F.explode(
            F.array(
                F.struct(F.col("buyer_id").alias("user_id"), F.struct(row_key.alias("row"), F.lit(0).alias("side")).alias("pos")),
                F.struct(F.col("seller_id").alias("user_id"), F.struct(row_key.alias("row"), F.lit(1).alias("side")).alias("pos")),
            )
        ).alias("e")
    ).select("e.user_id", "e.pos")
    return ends.groupBy("user_id").agg(F.min("pos").alias("first_seen"))


def rank_central_users(relationships: DataFrame, centrality: DataFrame, k: int) -> DataFrame:
    """The k most central nodes, ties going to the node seen first; rank 1 to k."""
    ranked = centrality.join(first_seen(relationships), "user_id", "inner")
    order = [F.col("centrality").desc(), F.col("first_seen").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "centrality",
    )


def top_central_users(top: DataFrame, k: int = 5) -> DataFrame:
    """The k most central companies of the graph built from `top`."""
    return rank_central_users(top, degree_centrality(graph_edges(top)), k)


def node_styles(nodes: DataFrame, centrality: DataFrame) -> DataFrame:
    """Display attributes: red for a blacklist mark, else blue; size 500 + 3000 x centrality."""
    joined = nodes.join(centrality.select("user_id", "centrality"), "user_id", "left")
    return joined.select(
        "user_id",
        "is_blacklisted",
        "centrality",
        F.when(F.col("is_blacklisted") == 1, "red").otherwise("blue").alias("color"),
        (F.lit(500.0) + F.lit(3000.0) * F.col("centrality")).alias("size"),
    )


def graph_nodes_direct_blacklist(nodes: DataFrame, companies: DataFrame) -> DataFrame:
    """Graph nodes with the pair-derived mark and the company's own blacklist status."""
    bad = blacklisted_ids(companies)
    own = bad.select(F.col("company_id").alias("user_id"), F.lit(1).alias("_own"))
    return nodes.join(own, "user_id", "left").select(
        "user_id",
        "is_blacklisted",
        F.coalesce(F.col("_own"), F.lit(0)).cast("int").alias("directly_blacklisted"),
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's shared checkpoint folder."""
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest id in its component.

    `links` holds (src, dst) pairs; self-pairs add a node but no link. The
    alternating large-star / small-star algorithm (Kiveris et al., 2014) shrinks
    every component to a star around its smallest node in O(log^2 n) rounds;
    each round is a few joins and aggregations, with no group collected into one
    task, and lineage is cut by a checkpoint per round.

    Returns (user_id, component_id).
    """
    spark: SparkSession = links.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        raise ValueError("connected_components needs spark.checkpoint.dir (a shared folder)")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
    edges = links.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).distinct()
    edges = _checkpoint(edges)

    def both_ways(e: DataFrame) -> DataFrame:
        return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def large_star(e: DataFrame) -> DataFrame:
        adj = both_ways(e)
        low = adj.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("_mv", "u").alias("m"))
        out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(
            F.col("u") != F.col("v")
        ).distinct()

    def small_star(e: DataFrame) -> DataFrame:
        # e holds u < v, so each row is a smaller neighbour u of node v.
        low = e.groupBy("v").agg(F.min("u").alias("m"))
        out = e.join(low, "v").select(F.col("u").alias("a"), F.col("m").alias("b")).unionByName(
            low.select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
        return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(
            F.col("u") != F.col("v")
        ).distinct()

    def is_star_forest(e: DataFrame) -> bool:
        # Converged when no node is both a centre (u) and a leaf (v), and every leaf has one centre.
        centres = e.select(F.col("u").alias("x")).distinct()
        leaves = e.groupBy(F.col("v").alias("x")).agg(F.count(F.lit(1)).alias("n"))
        bad = leaves.where(F.col("n") > 1).select("x").unionByName(leaves.join(centres, "x", "left_semi").select("x"))
        return bad.isEmpty()

    while not is_star_forest(edges):
        edges = _checkpoint(small_star(large_star(edges)))

    leaf_labels = edges.select(F.col("v").alias("user_id"), F.col("u").alias("component_id"))
    return nodes.join(leaf_labels, "user_id", "left").select(
        "user_id", F.coalesce("component_id", "user_id").alias("component_id")
    )


def suspicious_network_components(relationships: DataFrame, companies: DataFrame) -> DataFrame:
    """Connected groups of companies in the graph of the given relationships (null ends dropped),
    with each group's size and number of blacklisted members."""
    links = _null_free(relationships).select(F.col("buyer_id").alias("src"), F.col("seller_id").alias("dst"))
    labels = connected_components(links)
    bad = blacklisted_ids(companies)
    bad = bad.select(F.col("company_id").alias("user_id"), F.lit(1).alias("_bad"))
    marked = labels.join(bad, "user_id", "left")
    per_component = marked.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("component_size"),
        F.count("_bad").alias("blacklisted_in_component"),
    )
    return labels.join(per_component, "component_id").select(
        "user_id", "component_id", "component_size", "blacklisted_in_component"
    )
