"""Test a fraud model on later months than it learned from.

Each payment is judged by its own values and by how often its buyer and seller had been in
fraud before. What the model learns from is split in time as its later use is: the history of
examples comes from months before theirs, so no example's own label is among its features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.dates import month_bucket
from paylens.functions.flags import used_promotion
from paylens.operators.roc import area_under_roc
from paylens.plans.output import stored

TS = "transaction_created_datetime"
PARTIES = ("buyer_id", "seller_id")

#: Months whose payments are the examples to learn from; those before them are their history.
EXAMPLE_MONTHS = 6

#: A company's fraud rate counts as many payments at the overall rate besides its own.
PRIOR_PAYMENTS = 20


def _own_features() -> dict[str, Column]:
    amount = F.coalesce(F.col("transaction_amount").cast("double"), F.lit(0.0))
    return {
        "log_amount": F.log1p(F.abs(amount)),
        "reversal": (amount < 0).cast("double"),
        "outlier": F.coalesce("is_outlier_iqr", F.lit(0)).cast("double"),
        "burst": F.coalesce("is_burst", F.lit(0)).cast("double"),
        "promoted": used_promotion().cast("double"),
        "night": (F.hour(TS) < 6).cast("double"),
        "to_itself": F.coalesce((F.col("buyer_id") == F.col("seller_id")).cast("double"), F.lit(0.0)),
    }


def with_features(rows: DataFrame, history: DataFrame) -> DataFrame:
    """`rows` (with month and fraud) plus the model's features; history gives each party's past fraud rate."""
    rate = history.agg(F.coalesce(F.avg("fraud"), F.lit(0.0))).first()[0]
    for party in PARTIES:
        past = history.where(F.col(party).isNotNull()).groupBy(party).agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("frauds"))
        past = past.select(
            party,
            ((F.col("frauds") + PRIOR_PAYMENTS * rate) / (F.col("n") + PRIOR_PAYMENTS)).alias(f"{party}_rate"),
            F.log1p("n").alias(f"{party}_payments"),
        )
        rows = rows.join(stored(past, f"past-{party}"), party, "left")
        rows = rows.fillna({f"{party}_rate": rate, f"{party}_payments": 0.0})
    past_columns = [f"{party}_{x}" for party in PARTIES for x in ("rate", "payments")]
    return rows.select("month", "fraud", *past_columns, *[c.alias(name) for name, c in _own_features().items()])


def scored_test_months(tx: DataFrame, months: int = 6) -> DataFrame:
    """(test_month, score, fraud) of the payments in the last `months` calendar months, scored by a model of all earlier ones.

    Payments without a time or anomaly label are left out; fraud is 1 when anomaly is above 0. If no
    earlier month has examples of both kinds, every score is the earlier fraud rate.
    """
    known = tx.where(F.col(TS).isNotNull() & F.col("anomaly").isNotNull())
    known = known.withColumns({"month": month_bucket(TS), "fraud": (F.col("anomaly") > 0).cast("int")})
    first_test = F.add_months(F.lit(known.agg(F.max("month")).first()[0]), 1 - months)
    first_example = F.add_months(first_test, -EXAMPLE_MONTHS)
    earlier, test = known.where(F.col("month") < first_test), known.where(F.col("month") >= first_test)

    older = earlier.where(F.col("month") < first_example)
    examples = stored(with_features(earlier.where(F.col("month") >= first_example), older), "fraud-examples")
    rows = with_features(test, earlier)
    if examples.select("fraud").distinct().count() < 2:
        rate = earlier.agg(F.coalesce(F.avg("fraud"), F.lit(0.0))).first()[0]
        return rows.select(F.col("month").alias("test_month"), F.lit(rate).alias("score"), "fraud")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=[c for c in examples.columns if c not in ("month", "fraud")], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(labelCol="fraud", regParam=0.01),
        ]
    ).fit(examples)
    return model.transform(rows).select(F.col("month").alias("test_month"), vector_to_array("probability")[1].alias("score"), "fraud")


def monthly_results(scored: DataFrame) -> DataFrame:
    """(test_month, payments, fraud_payments, mean_probability, area_under_roc) per month of scored rows."""
    months = scored.groupBy("test_month").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("fraud").cast("long").alias("fraud_payments"), F.avg("score").alias("mean_probability")
    )
    return months.join(area_under_roc(scored, "test_month", "score", "fraud"), "test_month")
