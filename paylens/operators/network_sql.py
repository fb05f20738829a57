"""Reference SQL (DuckDB dialect) stating what the blacklist and graph queries return."""

BLACKLISTED = (
    "SELECT DISTINCT company_id FROM companies WHERE blacklist_account_flag = 1 AND company_id IS NOT NULL"
)

_INVOLVES = f"""CASE WHEN buyer_id IN ({BLACKLISTED}) OR seller_id IN ({BLACKLISTED}) THEN 1 ELSE 0 END"""

WITH_BLACKLIST_FLAG_SQL = f"SELECT *, {_INVOLVES} AS involves_blacklisted_user FROM payments"

# The graph queries start from a view of the suspicious relationships.
SUSPICIOUS = "SELECT * FROM suspicious_relationships"

BLACKLIST_EXPOSURE_SQL = f"""
WITH x AS (
  SELECT buyer_id AS company_id, seller_id AS partner_id, transaction_amount AS amount FROM payments
  WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND buyer_id <> seller_id
    AND seller_id IN ({BLACKLISTED})
  UNION ALL
  SELECT seller_id, buyer_id, transaction_amount FROM payments
  WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND buyer_id <> seller_id
    AND buyer_id IN ({BLACKLISTED}))
SELECT company_id,
       CASE WHEN company_id IN ({BLACKLISTED}) THEN 1 ELSE 0 END AS is_blacklisted,
       count(DISTINCT partner_id) AS blacklisted_partners,
       count(*) AS exposed_transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS exposed_amount
FROM x GROUP BY company_id
"""

_ORDER = (
    "flagged_transaction_count DESC, transaction_count DESC, buyer_id ASC NULLS FIRST, seller_id ASC NULLS FIRST"
)

TOP_RELATIONSHIPS_SQL = f"SELECT * FROM ({SUSPICIOUS}) ORDER BY {_ORDER} LIMIT 50"

PREVIEW_RELATIONSHIPS_SQL = f"SELECT * FROM ({TOP_RELATIONSHIPS_SQL}) ORDER BY {_ORDER} LIMIT 5"


def _graph(relationships: str) -> str:
    """CTEs rel, edges, deg and cent (user_id, degree, centrality) over a relationship query."""
    return f"""
rel AS (SELECT * FROM ({relationships}) WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL),
edges AS (SELECT least(buyer_id, seller_id) AS src, greatest(buyer_id, seller_id) AS dst,
                 min(flagged_transaction_count) AS weight FROM rel GROUP BY 1, 2),
deg AS (SELECT user_id, count(*) AS degree
        FROM (SELECT src AS user_id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY user_id),
n AS (SELECT count(*) AS nodes FROM deg),
cent AS (SELECT user_id, degree,
                CASE WHEN nodes = 1 THEN 1.0 ELSE CAST(degree AS DOUBLE) / (nodes - 1) END AS centrality
         FROM deg, n),
walk AS (SELECT user_id, min(pos) AS first_pos FROM (
           SELECT buyer_id AS user_id, 2 * rn AS pos FROM
             (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS rn FROM rel)
           UNION ALL
           SELECT seller_id, 2 * rn + 1 FROM
             (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS rn FROM rel))
         GROUP BY user_id),
nodes AS (SELECT user_id, max(bad) AS is_blacklisted FROM (
            SELECT buyer_id AS user_id, CASE WHEN involves_blacklisted_user = 1 THEN 1 ELSE 0 END AS bad FROM rel
            UNION ALL
            SELECT seller_id, CASE WHEN involves_blacklisted_user = 1 THEN 1 ELSE 0 END FROM rel)
          GROUP BY user_id)
"""


GRAPH_EDGES_SQL = f"WITH {_graph(TOP_RELATIONSHIPS_SQL)} SELECT src, dst, weight FROM edges"

GRAPH_NODES_SQL = f"WITH {_graph(TOP_RELATIONSHIPS_SQL)} SELECT user_id, is_blacklisted FROM nodes"

DEGREE_CENTRALITY_SQL = f"WITH {_graph(TOP_RELATIONSHIPS_SQL)} SELECT user_id, degree, centrality FROM cent"

TOP_CENTRAL_USERS_SQL = f"""
WITH {_graph(TOP_RELATIONSHIPS_SQL)}
SELECT CAST(row_number() OVER (ORDER BY centrality DESC, first_pos) AS INTEGER) AS rank, user_id, centrality
FROM cent JOIN walk USING (user_id) ORDER BY rank LIMIT 5
"""

NODE_STYLES_SQL = f"""
WITH {_graph(TOP_RELATIONSHIPS_SQL)}
SELECT user_id, is_blacklisted, centrality,
       CASE WHEN is_blacklisted = 1 THEN 'red' ELSE 'blue' END AS color,
       500 + 3000 * centrality AS size
FROM nodes JOIN cent USING (user_id)
"""

GRAPH_NODES_DIRECT_BLACKLIST_SQL = f"""
WITH {_graph(TOP_RELATIONSHIPS_SQL)}
SELECT user_id, is_blacklisted,
       CASE WHEN user_id IN ({BLACKLISTED}) THEN 1 ELSE 0 END AS directly_blacklisted
FROM nodes
"""

FULL_NETWORK_DEGREE_CENTRALITY_SQL = (
    f"WITH {_graph(SUSPICIOUS)} SELECT user_id, degree, centrality FROM cent"
)

FULL_NETWORK_TOP_CENTRAL_USERS_SQL = f"""
WITH {_graph(SUSPICIOUS)}
SELECT CAST(row_number() OVER (ORDER BY centrality DESC, first_pos) AS INTEGER) AS rank, user_id, centrality
FROM cent JOIN walk USING (user_id) ORDER BY rank LIMIT 20
"""

SUSPICIOUS_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE
rel AS (SELECT * FROM ({SUSPICIOUS}) WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL),
links AS (SELECT buyer_id AS a, seller_id AS b FROM rel WHERE buyer_id <> seller_id
          UNION SELECT seller_id, buyer_id FROM rel WHERE buyer_id <> seller_id),
nodes AS (SELECT buyer_id AS u FROM rel UNION SELECT seller_id FROM rel),
reach(u, v) AS (SELECT u, u FROM nodes UNION SELECT r.u, l.b FROM reach r JOIN links l ON r.v = l.a),
comp AS (SELECT u AS user_id, min(v) AS component_id FROM reach GROUP BY u),
sizes AS (SELECT component_id, count(*) AS component_size,
                 count(*) FILTER (WHERE user_id IN ({BLACKLISTED})) AS blacklisted_in_component
          FROM comp GROUP BY component_id)
SELECT user_id, component_id, component_size, blacklisted_in_component FROM comp JOIN sizes USING (component_id)
"""
