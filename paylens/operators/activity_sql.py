"""Reference SQL (DuckDB dialect) stating what the activity queries return."""

TS = "transaction_created_datetime"

PAYMENT_VELOCITY_SQL = f"""
WITH daily AS (
  SELECT buyer_id, CAST({TS} AS DATE) AS payment_day, count(*) AS payments,
         sum(transaction_amount) AS amount
  FROM payments WHERE buyer_id IS NOT NULL AND {TS} IS NOT NULL
  GROUP BY buyer_id, CAST({TS} AS DATE)),
prior AS (
  SELECT d.buyer_id, d.payment_day, d.payments, d.amount,
         coalesce(sum(p.payments), 0) AS prior_payments, coalesce(sum(p.amount), 0) AS prior_amount
  FROM daily d LEFT JOIN daily p
    ON p.buyer_id = d.buyer_id
   AND p.payment_day BETWEEN d.payment_day - INTERVAL 30 DAY AND d.payment_day - INTERVAL 1 DAY
  GROUP BY d.buyer_id, d.payment_day, d.payments, d.amount)
SELECT buyer_id, payment_day, CAST(payments AS BIGINT) AS payments, amount,
       prior_payments / 30.0 AS trailing_mean_payments,
       CAST(prior_amount AS DOUBLE) / 30.0 AS trailing_mean_amount,
       CASE WHEN prior_payments > 0 AND payments > 3.0 * (prior_payments / 30.0) THEN 1 ELSE 0 END
         AS is_spike
FROM prior
"""

SELLER_CONCENTRATION_SQL = """
WITH pair AS (
  SELECT seller_id, buyer_id, sum(transaction_amount) AS money
  FROM payments WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL
  GROUP BY seller_id, buyer_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY money DESC NULLS LAST, buyer_id) AS rn
  FROM pair)
SELECT seller_id, sum(money) AS received_amount, count(*) AS buyers,
       max(CASE WHEN rn = 1 AND money IS NOT NULL THEN buyer_id END) AS top_buyer_id,
       max(CASE WHEN rn = 1 THEN money END) AS top_buyer_amount,
       CASE WHEN sum(money) > 0
            THEN CAST(max(CASE WHEN rn = 1 THEN money END) AS DOUBLE) / CAST(sum(money) AS DOUBLE) END
         AS top_buyer_share
FROM ranked GROUP BY seller_id
"""
