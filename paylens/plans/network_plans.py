"""Relationship, connection, blacklist and graph queries over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import activity, classifier, graph, network
from paylens.sources.tables import read_companies, read_payments


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, data_dir)


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_companies(spark, data_dir)


def _once(df: DataFrame) -> DataFrame:
    """Compute df once and read it back, so the several graph steps built on it do not
    each re-aggregate the payments. Uses a reliable checkpoint in the session's
    shared checkpoint folder."""
    return df.checkpoint(eager=True)


def _top(spark, data_dir):
    return _once(top_relationships(spark, data_dir))


def _all_suspicious(spark, data_dir):
    return _once(suspicious_relationships(spark, data_dir))


def with_blacklist_flag(spark, data_dir):
    return network.with_blacklist_flag(_tx(spark, data_dir), _companies(spark, data_dir))


def pair_relationships(spark, data_dir):
    return network.pair_relationships(_tx(spark, data_dir), _companies(spark, data_dir))


def suspicious_relationships(spark, data_dir):
    return network.suspicious_relationships(_tx(spark, data_dir), _companies(spark, data_dir))


def buyer_connections(spark, data_dir):
    return network.buyer_connections(_tx(spark, data_dir))


def seller_connections(spark, data_dir):
    return network.seller_connections(_tx(spark, data_dir))


def role_connections(spark, data_dir):
    return network.role_connections(_tx(spark, data_dir))


def user_connections(spark, data_dir):
    return network.user_connections(_tx(spark, data_dir))


def approx_user_connections(spark, data_dir):
    return network.approx_user_connections(_tx(spark, data_dir))


def blacklist_exposure(spark, data_dir):
    return network.blacklist_exposure(_tx(spark, data_dir), _companies(spark, data_dir))


def top_relationships(spark, data_dir):
    return graph.top_relationships(suspicious_relationships(spark, data_dir))


def preview_relationships(spark, data_dir):
    return graph.preview_relationships(top_relationships(spark, data_dir))


def graph_edges(spark, data_dir):
    return graph.graph_edges(top_relationships(spark, data_dir))


def graph_nodes(spark, data_dir):
    return graph.graph_nodes(top_relationships(spark, data_dir))


def degree_centrality(spark, data_dir):
    return graph.degree_centrality(graph.graph_edges(_top(spark, data_dir)))


def top_central_users(spark, data_dir):
    return graph.top_central_users(_top(spark, data_dir))


def node_styles(spark, data_dir):
    top = _top(spark, data_dir)
    return graph.node_styles(graph.graph_nodes(top), graph.degree_centrality(graph.graph_edges(top)))


def graph_nodes_direct_blacklist(spark, data_dir):
    return graph.graph_nodes_direct_blacklist(graph_nodes(spark, data_dir), _companies(spark, data_dir))


def full_network_degree_centrality(spark, data_dir):
    return graph.degree_centrality(graph.graph_edges(_all_suspicious(spark, data_dir)))


def full_network_top_central_users(spark, data_dir):
    rel = _all_suspicious(spark, data_dir)
    return graph.rank_central_users(rel, graph.degree_centrality(graph.graph_edges(rel)), 20)


def suspicious_network_components(spark, data_dir):
    return graph.suspicious_network_components(_all_suspicious(spark, data_dir), _companies(spark, data_dir))


def anomaly_classifier(spark, data_dir):
    return classifier.anomaly_classifier(_tx(spark, data_dir), _companies(spark, data_dir))


def seller_concentration(spark, data_dir):
    return activity.seller_concentration(_tx(spark, data_dir))


def buyer_review_queue(spark, data_dir):
    tx = _tx(spark, data_dir)
    scored = classifier.anomaly_classifier(tx, _companies(spark, data_dir))
    return activity.buyer_review_queue(scored, activity.payment_velocity(tx))
