"""Reference SQL (DuckDB dialect) stating what the pair queries return."""

TS = "transaction_created_datetime"
DAY_US = 86400000000

REPEAT_PAIRS_SQL = """
SELECT buyer_id, seller_id, count(dpt_id) AS total_transactions_with_seller
FROM payments GROUP BY buyer_id, seller_id HAVING count(dpt_id) > 1
"""

PAIR_PROFILE_SQL = f"""
SELECT buyer_id, seller_id, count(transaction_amount) AS total_transactions,
       CAST(coalesce(sum(anomaly), 0) AS BIGINT) AS flagged_fraud,
       max({TS}) AS last_transaction,
       (epoch_us(max({TS})) - epoch_us(min({TS}))) // {DAY_US} AS days_inactive
FROM payments WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY buyer_id, seller_id
"""

PAIR_FRAUD_FLAGS_SQL = f"""
SELECT *, CASE WHEN flagged_fraud > 0 AND days_inactive > 30 THEN 1 ELSE 0 END AS fraud_flag
FROM ({PAIR_PROFILE_SQL})
"""

FRAUDULENT_PAIRS_SQL = f"SELECT * FROM ({PAIR_FRAUD_FLAGS_SQL}) WHERE fraud_flag = 1"

CLEAN_FRAUD_PAIRS_SQL = f"""
SELECT buyer_id, seller_id, total_transactions,
       CAST(coalesce(flagged_fraud, 0) AS DOUBLE) AS flagged_fraud, last_transaction,
       CAST(coalesce(days_inactive, 0) AS DOUBLE) AS days_inactive, fraud_flag
FROM ({FRAUDULENT_PAIRS_SQL})
"""

FRAUD_SUMMARY_SQL = f"""
SELECT CAST(coalesce(sum(flagged_fraud), 0.0) AS DOUBLE) AS total_fraud_transactions,
       avg(days_inactive) AS avg_days_inactive, count(DISTINCT buyer_id) AS total_fraud_buyers
FROM ({CLEAN_FRAUD_PAIRS_SQL})
"""

PAIR_LONGEST_GAP_SQL = f"""
WITH r AS (
  SELECT buyer_id, seller_id, {TS} AS ts,
         lag({TS}) OVER (PARTITION BY buyer_id, seller_id ORDER BY {TS}) AS prev
  FROM payments WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND {TS} IS NOT NULL)
SELECT buyer_id, seller_id, count(*) AS payments,
       CAST(coalesce(max((epoch_us(ts) - epoch_us(prev)) // {DAY_US}), 0) AS BIGINT) AS longest_gap_days
FROM r GROUP BY buyer_id, seller_id
"""
