"""Reference SQL (DuckDB dialect) stating what the screening queries return."""

_STATUSES = """
  SELECT company_id, updated_at, max(CASE WHEN blacklist_account_flag = 1 THEN 1 ELSE 0 END) AS bad
  FROM companies
  WHERE company_id IS NOT NULL AND updated_at IS NOT NULL AND blacklist_account_flag IS NOT NULL
  GROUP BY company_id, updated_at"""

BLACKLIST_BREACHES_SQL = f"""
WITH statuses AS ({_STATUSES})
SELECT dpt_id, buyer_id, seller_id, transaction_amount, transaction_created_datetime,
       coalesce(b.bad, 0) AS buyer_blacklisted, coalesce(s.bad, 0) AS seller_blacklisted
FROM payments p
ASOF LEFT JOIN statuses b ON p.buyer_id = b.company_id AND p.transaction_created_datetime >= b.updated_at
ASOF LEFT JOIN statuses s ON p.seller_id = s.company_id AND p.transaction_created_datetime >= s.updated_at
WHERE p.transaction_created_datetime IS NOT NULL AND (b.bad = 1 OR s.bad = 1)
"""

_MOVES = """
  SELECT DISTINCT buyer_id AS a, seller_id AS b, transaction_created_datetime AS t FROM payments
  WHERE buyer_id <> seller_id AND transaction_created_datetime IS NOT NULL"""

ROUND_TRIPS_SQL = f"""
WITH moves AS ({_MOVES}),
trips AS (
  SELECT x.a, x.b, CAST(NULL AS BIGINT) AS c, x.t AS started, y.t AS ended
  FROM moves x JOIN moves y ON y.a = x.b AND y.b = x.a AND y.t >= x.t AND y.t <= x.t + INTERVAL 30 DAY
  UNION ALL
  SELECT x.a, x.b, y.b, x.t, z.t
  FROM moves x
  JOIN moves y ON y.a = x.b AND y.b <> x.a AND y.t >= x.t AND y.t <= x.t + INTERVAL 30 DAY
  JOIN moves z ON z.a = y.b AND z.b = x.a AND z.t >= y.t AND z.t <= x.t + INTERVAL 30 DAY),
turned AS (
  SELECT least(a, b, coalesce(c, a)) AS company_1,
         CASE least(a, b, coalesce(c, a)) WHEN a THEN b WHEN b THEN coalesce(c, a) ELSE a END AS company_2,
         CASE WHEN c IS NOT NULL THEN CASE least(a, b, c) WHEN a THEN c WHEN b THEN a ELSE b END END AS company_3,
         started, ended
  FROM trips)
SELECT company_1, company_2, company_3, min(started) AS first_start,
       CAST(floor(min(epoch_us(ended) - epoch_us(started)) / 1000000) AS BIGINT) AS fastest_return_seconds
FROM turned GROUP BY ALL
"""

COMPANY_NAMESAKES_SQL = r"""
WITH names AS (
  SELECT DISTINCT company_id, trim(regexp_replace(lower(company_name), '\s+', ' ', 'g')) AS name
  FROM companies WHERE company_id IS NOT NULL),
bad AS (SELECT DISTINCT company_id FROM companies WHERE blacklist_account_flag = 1),
pairs AS (
  SELECT DISTINCT x.company_id, y.company_id AS other
  FROM names x JOIN names y ON x.name = y.name AND x.company_id <> y.company_id WHERE x.name <> '')
SELECT company_id, CASE WHEN company_id IN (FROM bad) THEN 1 ELSE 0 END AS is_blacklisted,
       count(*) AS namesakes, count(*) FILTER (other IN (FROM bad)) AS blacklisted_namesakes
FROM pairs GROUP BY company_id
"""

_CONTENT = """dpt_id, buyer_id, seller_id, transaction_amount, transaction_created_datetime, dpt_promotion_id,
         anomaly, is_outlier_iqr, is_burst"""

_CHECKS = {
    "missing_id": "dpt_id IS NULL",
    "missing_time": "transaction_created_datetime IS NULL",
    "missing_amount": "transaction_amount IS NULL",
    "missing_party": "buyer_id IS NULL OR seller_id IS NULL",
    "nonpositive_amount": "transaction_amount <= 0",
    "self_payment": "buyer_id = seller_id",
    "created_after_ingested": "transaction_created_datetime > ingested_at",
    "unknown_party": "buyer_id NOT IN (FROM known) OR seller_id NOT IN (FROM known)",
    "repeated_row": "nth > 1",
    "conflicting_id": "dpt_id IN (FROM conflicts)",
}

PAYMENT_CHECKS_SQL = f"""
WITH known AS (SELECT company_id FROM companies WHERE company_id IS NOT NULL),
conflicts AS (
  SELECT dpt_id FROM (SELECT DISTINCT {_CONTENT} FROM payments) WHERE dpt_id IS NOT NULL
  GROUP BY dpt_id HAVING count(*) > 1),
numbered AS (
  SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS load_month,
         row_number() OVER (PARTITION BY {_CONTENT} ORDER BY ingested_at) AS nth
  FROM payments)
{" UNION ALL ".join(
    f"SELECT load_month, '{name}' AS check, count(*) AS total_rows, count(*) FILTER ({condition}) AS failed_rows "
    "FROM numbered GROUP BY load_month"
    for name, condition in _CHECKS.items()
)}
"""

# The export lines that parse stand in a view named feed.
CLEAN_PAYMENTS_SQL = f"""
WITH combined AS (
  SELECT {_CONTENT}, count(*) AS copies
  FROM (SELECT {_CONTENT} FROM payments UNION ALL SELECT {_CONTENT} FROM feed) GROUP BY ALL)
SELECT * FROM combined
WHERE dpt_id IS NULL OR dpt_id NOT IN (SELECT dpt_id FROM combined WHERE dpt_id IS NOT NULL GROUP BY dpt_id HAVING count(*) > 1)
"""

PROMOTION_RUSHES_SQL = """
WITH known AS (
  SELECT DISTINCT dpt_promotion_id, seller_id, buyer_id, transaction_created_datetime AS t FROM payments
  WHERE dpt_promotion_id IS NOT NULL AND seller_id IS NOT NULL AND buyer_id IS NOT NULL
    AND transaction_created_datetime IS NOT NULL),
days AS (
  SELECT x.dpt_promotion_id, x.seller_id, x.t, count(DISTINCT y.buyer_id) AS n
  FROM (SELECT DISTINCT dpt_promotion_id, seller_id, t FROM known) x
  JOIN known y ON x.dpt_promotion_id = y.dpt_promotion_id AND x.seller_id = y.seller_id
    AND y.t >= x.t AND y.t <= x.t + INTERVAL 24 HOUR
  GROUP BY ALL),
peaks AS (SELECT dpt_promotion_id, seller_id, max(n) AS peak FROM days GROUP BY ALL),
buyers AS (SELECT dpt_promotion_id, seller_id, count(DISTINCT buyer_id) AS buyers FROM known GROUP BY ALL)
SELECT dpt_promotion_id, seller_id, any_value(buyers) AS buyers, any_value(peak) AS peak_buyers, min(t) AS peak_start
FROM days JOIN peaks USING (dpt_promotion_id, seller_id) JOIN buyers USING (dpt_promotion_id, seller_id)
WHERE n = peak GROUP BY ALL
"""
