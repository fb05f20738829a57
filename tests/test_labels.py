"""Derived labels against brute force, and the classifier on held-out payments."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paylens import schema
from paylens.operators import classifier, labels
from paylens.sources.tables import read_companies, read_payments
from tests.fixture import ARRIVED


def _made_up_payments(spark, n=400, seed=7):
    # Made-up payments for the test: a hot buyer, ties in time, nulls and extreme amounts.
    rnd = random.Random(seed)
    start = dt.datetime(2023, 3, 1)
    rows = []
    for i in range(n):
        buyer = 1 if i % 3 == 0 else rnd.randint(2, 9)
        t = start + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        if i % 17 == 0:
            t = rows[-1][4] if rows and rows[-1][4] else t
        amount = Decimal(rnd.choice(["10.00", "12.50", "99.99", "-40.00", "0.00", "250000.00"])) if i % 11 else None
        rows.append((f"p{i}", buyer if i % 29 else None, 100, amount, None if i % 31 == 0 else t, None, 0, 0, 0, ARRIVED))
    return spark.createDataFrame(rows, schema.PAYMENTS), rows


def test_burst_counts_match_brute_force(spark):
    df, rows = _made_up_payments(spark)
    got = {r["dpt_id"]: (r["burst_count"], r["burst"]) for r in labels.burst_labels(df, 600, 5).collect()}
    assert len(got) == len(rows)
    for dpt, buyer, _, _, t, *_ in rows:
        if buyer is None or t is None:
            assert got[dpt] == (None, 0)
            continue
        n = sum(1 for r in rows if r[1] == buyer and r[4] is not None and t - dt.timedelta(seconds=600) <= r[4] <= t)
        assert got[dpt] == (n, int(n >= 5)), dpt


def test_iqr_fences_match_nearest_rank_quartiles(spark):
    df, rows = _made_up_payments(spark)
    amounts = sorted(float(r[3]) for r in rows if r[3] is not None)

    def rank_quantile(p):
        return amounts[max(0, math.ceil(p * len(amounts)) - 1)]

    q1, q3 = rank_quantile(0.25), rank_quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    out = labels.iqr_outlier_labels(df).collect()
    assert len(out) == len(rows)
    for r in out:
        a = r["transaction_amount"]
        expected = 0 if a is None else int(float(a) < lo or float(a) > hi)
        assert r["iqr_outlier"] == expected
        assert (r["lower_fence"], r["upper_fence"]) == (lo, hi)


def test_iqr_labels_agree_with_upstream_mostly(spark, sf001):
    out = labels.iqr_outlier_labels(read_payments(spark, sf001)).where(F.col("is_outlier_iqr").isNotNull())
    agree = out.select(F.avg((F.col("iqr_outlier") == F.col("is_outlier_iqr")).cast("double"))).collect()[0][0]
    assert agree > 0.9


def test_classifier_beats_chance_on_held_out_payments(spark, sf001):
    features = classifier.payment_features(read_payments(spark, sf001), read_companies(spark, sf001))
    bucket = F.abs(F.xxhash64("dpt_id", "ingested_at")) % 5
    train, held_out = features.where(bucket != 0), features.where(bucket == 0)
    model = classifier.train_anomaly_model(train)
    scored = model.transform(held_out.where(F.col("anomaly").isNotNull()).withColumn(
        "label", (F.col("anomaly") > 0).cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.6, auc
    probabilities = np.array([r[0] for r in classifier.score_payments(model, held_out, ["dpt_id"]).select("fraud_probability").collect()])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
