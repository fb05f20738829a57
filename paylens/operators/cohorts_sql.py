"""Reference SQL (DuckDB dialect) stating what the cohort and activity queries return.

Each statement reads the views `payments` and `companies` and computes its
answer the plain row-by-row way, as an independent check on the DataFrame plans.
"""

TS = "transaction_created_datetime"

# Each known buyer's earliest payment time.
KNOWN_BUYER_FIRSTS = f"""
SELECT buyer_id, min({TS}) AS first_transaction_date
FROM payments WHERE buyer_id IS NOT NULL GROUP BY buyer_id
"""


def _complete_months(first: str, ts: str) -> str:
    into_month = "(epoch_us({x}) - epoch_us(date_trunc('month', {x})))"
    return (
        f"(12 * (year({ts}) - year({first})) + month({ts}) - month({first}) - "
        f"CASE WHEN {into_month.format(x=ts)} < {into_month.format(x=first)} THEN 1 ELSE 0 END)"
    )


FLAGGED = "CASE WHEN is_outlier_iqr = 1 OR anomaly = 1 THEN 1 ELSE 0 END"

WITH_IS_FLAGGED_SQL = f"SELECT *, {FLAGGED} AS is_flagged FROM payments"

WITH_IS_FRAUD_SQL = "SELECT *, CASE WHEN anomaly > 0 THEN 1 ELSE 0 END AS is_fraud FROM payments"

WITH_USED_PROMOTION_SQL = (
    "SELECT *, CASE WHEN dpt_promotion_id IS NOT NULL THEN 1 ELSE 0 END AS used_promotion FROM payments"
)

MONTH_BUCKET_SQL = f"""
SELECT dpt_id, {TS}, CAST(date_trunc('month', {TS}) AS DATE) AS transaction_month FROM payments
"""

FIRST_TRANSACTIONS_SQL = f"""
SELECT buyer_id, min({TS}) AS first_transaction_date FROM payments GROUP BY buyer_id
"""

WITH_FIRST_TRANSACTION_SQL = f"""
WITH f AS ({KNOWN_BUYER_FIRSTS})
SELECT p.*, f.first_transaction_date FROM payments p JOIN f ON p.buyer_id = f.buyer_id
"""

WITH_COHORT_MONTH_SQL = f"""
WITH f AS ({KNOWN_BUYER_FIRSTS})
SELECT p.*, CAST(date_trunc('month', f.first_transaction_date) AS DATE) AS cohort_month
FROM payments p LEFT JOIN f ON p.buyer_id = f.buyer_id
"""

PAYMENT_MONTH_OFFSETS_SQL = f"""
WITH c AS ({WITH_COHORT_MONTH_SQL})
SELECT dpt_id, buyer_id, {TS}, cohort_month,
       CAST(12 * (year({TS}) - year(cohort_month)) + month({TS}) - month(cohort_month) AS INTEGER)
         AS months_since_first_transaction
FROM c
"""

YEAR_MONTH_DIFF_SQL = f"""
WITH w AS ({WITH_FIRST_TRANSACTION_SQL})
SELECT dpt_id, buyer_id, first_transaction_date, {TS},
       CAST(year({TS}) - year(first_transaction_date) AS INTEGER) AS year_diff,
       CAST(month({TS}) - month(first_transaction_date) AS INTEGER) AS month_diff
FROM w
"""

COMPLETE_MONTHS_BETWEEN_SQL = f"""
WITH w AS ({WITH_FIRST_TRANSACTION_SQL})
SELECT dpt_id, buyer_id, first_transaction_date, {TS},
       CAST({_complete_months("first_transaction_date", TS)} AS INTEGER) AS complete_months
FROM w
"""

LATE_TRANSACTIONS_SQL = f"""
WITH w AS ({WITH_FIRST_TRANSACTION_SQL})
SELECT * FROM w
WHERE {TS} > first_transaction_date AND {_complete_months("first_transaction_date", TS)} > 3
"""

LATE_FLAGGED_ACTIVITY_SQL = f"""
WITH l AS ({LATE_TRANSACTIONS_SQL})
SELECT buyer_id, count(dpt_id) AS total_transactions, CAST(sum({FLAGGED}) AS BIGINT) AS flagged_transactions
FROM l GROUP BY buyer_id
"""

BUYER_ACTIVITY_SQL = f"""
SELECT buyer_id, min({TS}) AS first_transaction_date, count(dpt_id) AS total_transactions,
       CAST(year(max({TS})) - year(min({TS})) AS INTEGER) AS year_diff,
       CAST(month(max({TS})) - month(min({TS})) AS INTEGER) AS month_diff
FROM payments WHERE buyer_id IS NOT NULL GROUP BY buyer_id
"""

BUYER_MONTHLY_ACTIVITY_SQL = f"""
WITH f AS ({KNOWN_BUYER_FIRSTS}),
r AS (
  SELECT p.buyer_id, f.first_transaction_date, p.dpt_id,
         CAST(year(p.{TS}) - year(f.first_transaction_date) AS INTEGER) AS year_diff,
         CAST(month(p.{TS}) - month(f.first_transaction_date) AS INTEGER) AS month_diff
  FROM payments p JOIN f ON p.buyer_id = f.buyer_id WHERE p.{TS} IS NOT NULL)
SELECT buyer_id, first_transaction_date, year_diff, month_diff, count(dpt_id) AS total_transactions
FROM r GROUP BY buyer_id, first_transaction_date, year_diff, month_diff
"""

# Dated payments of known buyers with their cohort month and month offset.
_COHORT_ROWS = f"""
WITH f AS ({KNOWN_BUYER_FIRSTS})
SELECT p.buyer_id, p.transaction_amount AS amount,
       CAST(date_trunc('month', f.first_transaction_date) AS DATE) AS cohort_month,
       CAST(12 * (year(p.{TS}) - year(f.first_transaction_date))
            + month(p.{TS}) - month(f.first_transaction_date) AS INTEGER) AS months_since_first_transaction
FROM payments p JOIN f ON p.buyer_id = f.buyer_id WHERE p.{TS} IS NOT NULL
"""

COHORT_METRICS_SQL = f"""
WITH r AS ({_COHORT_ROWS})
SELECT cohort_month, months_since_first_transaction,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_transactions,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_transaction,
       count(DISTINCT buyer_id) AS unique_buyers
FROM r GROUP BY cohort_month, months_since_first_transaction
"""

COHORT_SUMMARY_SQL = f"""
WITH m AS ({COHORT_METRICS_SQL})
SELECT cohort_month, CAST(sum(total_transactions) AS DECIMAL(28,2)) AS total_transactions,
       avg(avg_transaction) AS avg_transaction, CAST(sum(unique_buyers) AS BIGINT) AS unique_buyers
FROM m GROUP BY cohort_month
"""

COHORT_TRUE_SUMMARY_SQL = f"""
WITH r AS ({_COHORT_ROWS})
SELECT cohort_month, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_transaction,
       count(DISTINCT buyer_id) AS buyers
FROM r GROUP BY cohort_month
"""

COHORT_RETENTION_SQL = f"""
WITH r AS ({_COHORT_ROWS}),
cells AS (SELECT cohort_month, months_since_first_transaction, count(DISTINCT buyer_id) AS active_buyers
          FROM r GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_size FROM r GROUP BY 1)
SELECT c.cohort_month, c.months_since_first_transaction, s.cohort_size, c.active_buyers,
       CAST(c.active_buyers AS DOUBLE) / s.cohort_size AS retention
FROM cells c JOIN sizes s ON c.cohort_month = s.cohort_month
"""

COHORT_FRAUD_RATES_SQL = f"""
WITH f AS ({KNOWN_BUYER_FIRSTS}),
r AS (
  SELECT p.anomaly,
         CAST(date_trunc('month', f.first_transaction_date) AS DATE) AS cohort_month,
         CAST(12 * (year(p.{TS}) - year(f.first_transaction_date))
              + month(p.{TS}) - month(f.first_transaction_date) AS INTEGER) AS months_since_first_transaction
  FROM payments p JOIN f ON p.buyer_id = f.buyer_id WHERE p.{TS} IS NOT NULL)
SELECT cohort_month, months_since_first_transaction, count(*) AS payments,
       count(*) FILTER (WHERE anomaly > 0) AS fraud_payments,
       CAST(count(*) FILTER (WHERE anomaly > 0) AS DOUBLE) / count(*) AS fraud_rate
FROM r GROUP BY cohort_month, months_since_first_transaction
"""

_MATRIX_CELLS = ",\n".join(
    f"max(CASE WHEN months_since_first_transaction = {k} THEN total_transactions END) AS m{k}" for k in range(36)
)

COHORT_MATRIX_SQL = f"""
WITH m AS ({COHORT_METRICS_SQL})
SELECT cohort_month, {_MATRIX_CELLS} FROM m GROUP BY cohort_month
"""

_MILLION_CELLS = ", ".join(f"CAST(m{k} AS DOUBLE) / 1000000 AS m{k}" for k in range(36))

COHORT_MATRIX_MILLIONS_SQL = f"""
WITH x AS ({COHORT_MATRIX_SQL})
SELECT cohort_month, {_MILLION_CELLS} FROM x
"""

MONTHLY_FLAG_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {TS}) AS DATE) AS transaction_month, count(*) AS payments,
       count(*) FILTER (WHERE anomaly > 0) AS anomaly_rows,
       count(*) FILTER (WHERE is_outlier_iqr = 1) AS outlier_rows,
       count(*) FILTER (WHERE is_burst = 1) AS burst_rows,
       count(*) FILTER (WHERE is_outlier_iqr = 1 OR anomaly = 1) AS flagged_rows
FROM payments WHERE {TS} IS NOT NULL GROUP BY 1
"""
