"""End-to-end jobs: read stored tables, compute reports, write them, return the main result.

Every job writes into a fresh run folder (paylens.plans.output) and returns its
main result read back from what it wrote, so the returned rows are exactly the
stored ones. A result that feeds several outputs is written once and read
back, which cuts the lineage instead of recomputing it per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schema
from paylens.operators import cohorts, graph, network, pairs, promotions
from paylens.plans.output import new_run_dir
from paylens.sources.csv import read_csv_by_header, write_csv
from paylens.sources.feed import ParsedFeed, check_feed
from paylens.sources.tables import read_companies, read_payment_feed, read_payments


# Values of the outcome partition column of an ingest run's lines folder.
PAYMENT_ROWS = "payments"
QUARANTINE = "quarantine"


def _struct(df: DataFrame) -> T.StructType:
    return df.schema


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def offsets_of(cells: DataFrame) -> list[int]:
    """The month offsets that occur among cohort cells, in order: at most one per month of the data."""
    offset = F.col("months_since_first_transaction")
    return sorted(r[0] for r in cells.where(offset.isNotNull()).select(offset).distinct().collect())


def cohort_analysis_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cohort cells, their matrix (plain and in millions), the per-cohort summary and the
    one-row pair fraud summary, each written as a table."""
    out = output_dir or new_run_dir(spark, "cohort_analysis")
    tx = read_payments(spark, data_dir)
    cells = _stored(spark, cohorts.cohort_metrics(tx), f"{out}/cohort_metrics")
    matrix = _stored(spark, cohorts.cohort_matrix(cells, offsets_of(cells)), f"{out}/cohort_matrix")
    cohorts.cohort_matrix_millions(matrix).write.parquet(f"{out}/cohort_matrix_millions")
    cohorts.cohort_summary(cells).write.parquet(f"{out}/cohort_summary")
    pairs.fraud_summary(pairs.clean_fraud_pairs(pairs.fraudulent_pairs(tx))).write.parquet(f"{out}/fraud_summary")
    return cells


def promotion_fraud_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fraud per cohort and promotion use, its percent matrix and the promoted-only series."""
    out = output_dir or new_run_dir(spark, "promotion_fraud")
    tx = read_payments(spark, data_dir)
    cells = _stored(spark, promotions.cohort_promotion_fraud(tx), f"{out}/cohort_promotion_fraud")
    promotions.fraud_rate_matrix_percent(promotions.fraud_rate_matrix(cells)).write.parquet(
        f"{out}/fraud_rate_matrix_percent"
    )
    promoted = cells.where(F.col("used_promotion") == 1).select(
        "cohort_month", F.col("fraud_rate").alias("promo_fraud_rate")
    )
    promotions.promotion_fraud_series(promoted).write.parquet(f"{out}/promotion_fraud_series")
    return cells


def _export(spark: SparkSession, df: DataFrame, path: str, order_by=None) -> DataFrame:
    struct = _struct(df)
    write_csv(df, path, order_by)
    return read_csv_by_header(spark, path, struct)


def first_transactions_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each buyer's first payment time, as a headed CSV folder."""
    path = path or new_run_dir(spark, "cohort_first_transaction")
    return _export(spark, cohorts.first_transactions(read_payments(spark, data_dir)), path)


def activity_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One activity row per buyer, ordered by first time, then month difference."""
    path = path or new_run_dir(spark, "cohort_activity_over_time")
    df = cohorts.buyer_activity(read_payments(spark, data_dir))
    return _export(spark, df, path, [F.col("first_transaction_date").asc(), F.col("month_diff").asc(), "buyer_id"])


def late_flagged_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Late payments and late flagged payments per buyer, most flagged first."""
    path = path or new_run_dir(spark, "flagged_transactions")
    df = cohorts.late_flagged_activity(read_payments(spark, data_dir))
    return _export(spark, df, path, [F.col("flagged_transactions").desc(), "buyer_id"])


def repeat_pairs_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Repeat buyer-seller pairs, most frequent first."""
    path = path or new_run_dir(spark, "repeated_seller_interactions")
    df = pairs.repeat_pairs(read_payments(spark, data_dir))
    return _export(spark, df, path, [F.col("total_transactions_with_seller").desc(), "buyer_id", "seller_id"])


def relationship_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Suspicious directed relationships, most flagged then most payments first."""
    path = path or new_run_dir(spark, "buyer_seller_relationships")
    df = network.suspicious_relationships(read_payments(spark, data_dir), read_companies(spark, data_dir))
    order = [F.col("flagged_transaction_count").desc(), F.col("transaction_count").desc(), "buyer_id", "seller_id"]
    return _export(spark, df, path, order)


def user_connections_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Partners and flagged payments per company over both roles, most flagged first."""
    path = path or new_run_dir(spark, "user_connections")
    df = network.user_connections(read_payments(spark, data_dir))
    return _export(spark, df, path, [F.col("total_flagged").desc(), F.col("total_partners").desc(), "user_id"])


def read_relationships_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported relationship CSV folder as typed graph input, bound by header name."""
    return read_csv_by_header(spark, path, schema.RELATIONSHIPS)


def payments_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write payments as a headed CSV folder and read it back with the declared types."""
    path = path or new_run_dir(spark, "payments_csv")
    write_csv(read_payments(spark, data_dir), path)
    return read_csv_by_header(spark, path, schema.PAYMENTS)


def network_centrality(relationships: DataFrame, k: int = 50) -> tuple[DataFrame, DataFrame]:
    """Nodes of the graph of the k top relationships with degree, centrality, blacklist mark
    and display attributes, plus the five most central nodes."""
    top = graph.top_relationships(relationships, k)
    centrality = graph.degree_centrality(graph.graph_edges(top))
    styles = graph.node_styles(graph.graph_nodes(top), centrality)
    nodes = styles.join(centrality.select("user_id", "degree"), "user_id").select(
        "user_id", "degree", "centrality", "is_blacklisted", "color", "size"
    )
    return nodes, graph.rank_central_users(top, centrality, 5)


def network_centrality_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the suspicious relationships, read the file back by header name, and rank the
    graph of its 50 most flagged rows; writes the node table and the top five."""
    out = output_dir or new_run_dir(spark, "network_centrality")
    relationship_export(spark, data_dir, f"{out}/buyer_seller_relationships")
    exported = read_relationships_csv(spark, f"{out}/buyer_seller_relationships")
    top = _stored(spark, graph.top_relationships(exported), f"{out}/top_relationships")
    nodes, ranking = network_centrality(top)
    ranking.write.parquet(f"{out}/top_central_users")
    return _stored(spark, nodes, f"{out}/nodes")


def payment_feed_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the raw export lines; write typed payment rows and the quarantine with reasons.

    Every line is parsed once and written once, into lines/outcome=payments or
    lines/outcome=quarantine; the raw line text is kept only for quarantined lines.
    Returns the stored payment rows, read back with the quarantine pruned away.
    """
    out = output_dir or new_run_dir(spark, "payment_feed_ingest")
    checked = check_feed(read_payment_feed(spark, data_dir))
    bad = F.col("reason").isNotNull()
    checked.select(
        "source_file",
        "line_number",
        *schema.FEED_PAYMENT_COLUMNS,
        F.when(bad, F.col("line")).alias("line"),
        "reason",
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(PAYMENT_ROWS)).alias("outcome"),
    ).write.partitionBy("outcome").parquet(f"{out}/lines")
    return stored_feed(spark, out).rows


def stored_feed(spark: SparkSession, out: str) -> ParsedFeed:
    """The typed rows and the quarantine an ingest run wrote under `out`."""
    lines = spark.read.parquet(f"{out}/lines")
    return ParsedFeed(
        lines.where(F.col("outcome") == PAYMENT_ROWS).select("source_file", "line_number", *schema.FEED_PAYMENT_COLUMNS),
        lines.where(F.col("outcome") == QUARANTINE).select("source_file", "line_number", "line", "reason"),
    )
