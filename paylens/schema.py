"""Declared column types of the tables the operators read.

Every operator selects columns by name and relies on these types, so sources
cast once, by name, when they load a table.
"""

from pyspark.sql import types as T

PAYMENTS = T.StructType(
    [
        T.StructField("dpt_id", T.StringType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("transaction_created_datetime", T.TimestampNTZType()),
        T.StructField("dpt_promotion_id", T.StringType()),
        T.StructField("anomaly", T.IntegerType()),
        T.StructField("is_outlier_iqr", T.IntegerType()),
        T.StructField("is_burst", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# The payment columns an export file carries (no arrival time).
FEED_PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields if f.name != "ingested_at"]

COMPANIES = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_type", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("blacklist_account_flag", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RELATIONSHIPS = T.StructType(
    [
        T.StructField("buyer_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("flagged_transaction_count", T.LongType()),
        T.StructField("burst_flag", T.IntegerType()),
        T.StructField("involves_blacklisted_user", T.IntegerType()),
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]

# Money sums keep two decimals with ten more digits of headroom.
MONEY_SUM = T.DecimalType(28, 2)
