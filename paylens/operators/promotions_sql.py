"""Reference SQL (DuckDB dialect) stating what the promotion queries return."""

from paylens.operators.cohorts_sql import KNOWN_BUYER_FIRSTS

# Payments of buyers that have a cohort, with that cohort.
_WITH_COHORT = f"""
WITH f AS ({KNOWN_BUYER_FIRSTS})
SELECT p.*, CAST(date_trunc('month', f.first_transaction_date) AS DATE) AS cohort_month
FROM payments p JOIN f ON p.buyer_id = f.buyer_id WHERE f.first_transaction_date IS NOT NULL
"""

PROMOTED_TRANSACTIONS_SQL = f"SELECT * FROM ({_WITH_COHORT}) WHERE dpt_promotion_id IS NOT NULL"

COHORT_PROMOTION_FRAUD_SQL = f"""
SELECT cohort_month, CASE WHEN dpt_promotion_id IS NOT NULL THEN 1 ELSE 0 END AS used_promotion,
       count(transaction_amount) AS total_transactions,
       CAST(sum(CASE WHEN anomaly > 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_fraud,
       CAST(sum(CASE WHEN anomaly > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS fraud_rate
FROM ({_WITH_COHORT}) GROUP BY 1, 2
"""

PROMOTION_FRAUD_SQL = f"""
SELECT cohort_month, count(transaction_amount) AS promo_transactions,
       CAST(sum(CASE WHEN anomaly > 0 THEN 1 ELSE 0 END) AS BIGINT) AS promo_fraud,
       CAST(sum(CASE WHEN anomaly > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS promo_fraud_rate
FROM ({PROMOTED_TRANSACTIONS_SQL}) GROUP BY 1
"""

FRAUD_RATE_MATRIX_SQL = f"""
SELECT cohort_month,
       max(CASE WHEN used_promotion = 0 THEN fraud_rate END) AS no_promotion,
       max(CASE WHEN used_promotion = 1 THEN fraud_rate END) AS promotion
FROM ({COHORT_PROMOTION_FRAUD_SQL}) GROUP BY cohort_month
"""

FRAUD_RATE_MATRIX_PERCENT_SQL = f"""
SELECT cohort_month, no_promotion * 100 AS no_promotion, promotion * 100 AS promotion
FROM ({FRAUD_RATE_MATRIX_SQL})
"""

PROMOTION_FRAUD_SERIES_SQL = f"""
SELECT strftime(cohort_month, '%Y-%m') AS cohort_label, promo_fraud_rate * 100 AS promo_fraud_rate_percent
FROM ({PROMOTION_FRAUD_SQL})
"""

PROMOTION_USAGE_SQL = """
WITH b AS (
  SELECT dpt_promotion_id, buyer_id, count(*) AS n,
         sum(CASE WHEN anomaly > 0 THEN 1 ELSE 0 END) AS fraud
  FROM payments WHERE dpt_promotion_id IS NOT NULL GROUP BY dpt_promotion_id, buyer_id)
SELECT dpt_promotion_id, CAST(sum(n) AS BIGINT) AS payments, count(buyer_id) AS buyers,
       CAST(sum(fraud) AS BIGINT) AS fraud_payments,
       CAST(sum(fraud) AS DOUBLE) / sum(n) AS fraud_rate,
       CAST(max(CASE WHEN buyer_id IS NOT NULL THEN n END) AS BIGINT) AS top_buyer_payments,
       CAST(max(CASE WHEN buyer_id IS NOT NULL THEN n END) AS DOUBLE) / sum(n) AS top_buyer_share
FROM b GROUP BY dpt_promotion_id
"""

FRAUD_AFTER_PROMOTION_SQL = """
WITH known AS (SELECT * FROM payments WHERE buyer_id IS NOT NULL AND transaction_created_datetime IS NOT NULL),
starts AS (
  SELECT buyer_id, min(transaction_created_datetime) AS started FROM known WHERE dpt_promotion_id IS NOT NULL GROUP BY buyer_id)
SELECT CAST(date_diff('month', started, transaction_created_datetime) AS INTEGER) AS months_since_first_promotion,
       count(DISTINCT buyer_id) AS buyers, count(*) AS payments, count(*) FILTER (anomaly > 0) AS fraud_payments,
       count(*) FILTER (anomaly > 0) / count(*) AS fraud_rate
FROM known LEFT JOIN starts USING (buyer_id) GROUP BY 1
"""
