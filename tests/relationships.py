"""Relationships and connections counted one payment at a time, to compare the queries with."""

from collections import defaultdict
from functools import lru_cache

import pyarrow as pa

from tests.conftest import duck_for

COLUMNS = {
    "buyer_id": pa.int64(),
    "seller_id": pa.int64(),
    "transaction_count": pa.int64(),
    "flagged_transaction_count": pa.int64(),
    "burst_flag": pa.int32(),
    "involves_blacklisted_user": pa.int32(),
}


@lru_cache
def counted(data_dir):
    """Expected rows of each relationship and connection query over the tables in a folder."""
    duck = duck_for(data_dir)
    blacklist = {c for c, flag in duck.sql("SELECT company_id, blacklist_account_flag FROM companies").fetchall() if flag == 1}
    blacklist.discard(None)
    pairs = defaultdict(lambda: [0, 0, 0])
    partners, flags = {"buyer": defaultdict(set), "seller": defaultdict(set)}, {"buyer": defaultdict(int), "seller": defaultdict(int)}
    rows = duck.sql("SELECT buyer_id, seller_id, dpt_id, is_outlier_iqr, anomaly, is_burst FROM payments").fetchall()
    for buyer, seller, payment, outlier, anomaly, burst in rows:
        flagged = outlier == 1 or anomaly == 1
        pair = pairs[buyer, seller]
        pair[0] += payment is not None
        pair[1] += flagged
        pair[2] |= burst == 1
        for role, own, other in (("buyer", buyer, seller), ("seller", seller, buyer)):
            partners[role][own].update([] if other is None else [other])
            flags[role][own] += flagged
    found = {"pair_relationships": [(*k, *map(int, v), int(bool(blacklist & set(k)))) for k, v in pairs.items()]}
    found["suspicious_relationships"] = [r for r in found["pair_relationships"] if r[3] or r[5]]
    for role in partners:
        found[f"{role}_connections"] = [(u, len(p), flags[role][u]) for u, p in partners[role].items()]
    found["role_connections"] = found["buyer_connections"] + found["seller_connections"]
    total = defaultdict(lambda: [0, 0])
    for user, n, flagged in found["role_connections"]:
        total[user][0] += n
        total[user][1] += flagged
    found["user_connections"] = [(u, *t) for u, t in total.items()]
    return found


def duck_with_relationships(data_dir):
    """The stored tables in DuckDB, with the counted suspicious relationships as a view."""
    duck = duck_for(data_dir)
    columns = zip(*counted(data_dir)["suspicious_relationships"])
    table = pa.table([pa.array(c, t) for c, t in zip(columns, COLUMNS.values())], names=list(COLUMNS))
    duck.register("suspicious_relationships", table)
    return duck
