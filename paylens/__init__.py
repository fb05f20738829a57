"""paylens: Spark analytics for buyer-to-seller payment data.

Cohort spend, buyer activity, pair-level fraud screening, fraud under
promotions and trading-network analysis, written as lazy DataFrame
operators that Catalyst plans and Spark runs at cluster scale.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming"]
