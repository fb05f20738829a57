"""A fraud-probability model trained on the upstream anomaly label.

Features come from the payment itself (amount size and sign, hour, weekday,
promotion use) and from its context: the buyer-seller pair's and the buyer's
activity, and whether a blacklisted company is involved. Context features are
per-key aggregates, stored and then joined back to the payments, so that Spark
splits the payments of a hot key across tasks. Training and scoring run on Spark MLlib, distributed over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.flags import used_promotion
from paylens.operators.network import with_blacklist_flag
from paylens.plans.output import stored

TS = "transaction_created_datetime"
AMOUNT = "transaction_amount"

FEATURES = [
    "log_amount",
    "negative_amount",
    "zero_amount",
    "hour",
    "weekday",
    "promoted",
    "pair_log_payments",
    "pair_log_mean_amount",
    "pair_amount_ratio",
    "buyer_log_payments",
    "buyer_log_sellers",
    "self_payment",
    "blacklisted_party",
]


def payment_features(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Every payment plus the model's feature columns (nulls replaced by neutral values)."""
    amount = F.coalesce(F.col(AMOUNT).cast("double"), F.lit(0.0))
    pair = tx.groupBy("buyer_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_pair_n"), F.avg(F.abs(F.col(AMOUNT).cast("double"))).alias("_pair_mean")
    )
    buyer = tx.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("_buyer_n"), F.count_distinct("seller_id").alias("_buyer_sellers")
    )
    joined = (
        with_blacklist_flag(tx, companies, "_bad")
        .join(stored(pair, "pair-activity"), ["buyer_id", "seller_id"], "left")
        .join(stored(buyer, "buyer-activity"), "buyer_id", "left")
    )
    hour = F.coalesce(F.hour(TS).cast("double"), F.lit(12.0))
    return joined.select(
        *tx.columns,
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount < 0).cast("double").alias("negative_amount"),
        (amount == 0).cast("double").alias("zero_amount"),
        hour.alias("hour"),
        F.coalesce(F.dayofweek(TS).cast("double"), F.lit(4.0)).alias("weekday"),
        used_promotion().cast("double").alias("promoted"),
        F.log1p(F.coalesce(F.col("_pair_n"), F.lit(0)).cast("double")).alias("pair_log_payments"),
        F.log1p(F.coalesce(F.col("_pair_mean"), F.lit(0.0))).alias("pair_log_mean_amount"),
        F.coalesce(F.abs(amount) / F.greatest(F.col("_pair_mean"), F.lit(1.0)), F.lit(1.0)).alias("pair_amount_ratio"),
        F.log1p(F.coalesce(F.col("_buyer_n"), F.lit(0)).cast("double")).alias("buyer_log_payments"),
        F.log1p(F.coalesce(F.col("_buyer_sellers"), F.lit(0)).cast("double")).alias("buyer_log_sellers"),
        F.coalesce((F.col("buyer_id") == F.col("seller_id")).cast("double"), F.lit(0.0)).alias("self_payment"),
        F.col("_bad").cast("double").alias("blacklisted_party"),
    )


def train_anomaly_model(features: DataFrame, max_iter: int = 50, reg_param: float = 0.01) -> PipelineModel:
    """Fit a standardised logistic regression on rows with a known anomaly label (anomaly > 0 is 1)."""
    labelled = features.where(F.col("anomaly").isNotNull()).withColumn(
        "label", (F.col("anomaly") > 0).cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )
    return pipeline.fit(labelled)


def score_payments(model: PipelineModel, features: DataFrame, columns: list[str]) -> DataFrame:
    """The given payment columns plus fraud_probability from the model."""
    scored = model.transform(features)
    return scored.select(*columns, vector_to_array("probability")[1].alias("fraud_probability"))


def anomaly_classifier(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Train on all labelled payments, then score every payment with a fraud probability."""
    features = stored(payment_features(tx, companies), "payment-features")
    model = train_anomaly_model(features)
    return score_payments(model, features, tx.columns)
