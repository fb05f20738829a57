"""CSV round trips, export ordering and the jobs' written outputs."""

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schema
from paylens.operators import cohorts, network
from paylens.plans import cohort_plans, jobs, network_plans
from paylens.sources.csv import RECORDS_PER_FILE, read_csv_by_header, write_csv
from paylens.sources.feed import parse_feed
from paylens.sources.tables import read_payment_feed, read_payments
from tests.compare import assert_same_rows, spark_rows
from tests.fixture import ARRIVED


def _scratch(spark, name):
    return f"{spark.conf.get('spark.paylens.output.dir')}/{name}-{os.urandom(6).hex()}"


def test_roundtrip_keeps_awkward_text(spark):
    # Made-up rows for the test: edge spaces, quotes, commas, a line break, empty text and nulls.
    rows = [
        ("  lead", 1, 2, Decimal("12.34"), dt.datetime(2023, 1, 2, 3, 4, 5, 123456), ' "q", x ', 0, 1, None, ARRIVED),
        ("", None, 3, Decimal("-0.01"), None, "", None, 0, 0, ARRIVED),
        (None, 4, 5, Decimal("9999999999999999.99"), dt.datetime(2024, 12, 31, 23, 59, 59), "two\nlines", 2, 0, 1, ARRIVED),
        (None, 4, 5, Decimal("9999999999999999.99"), dt.datetime(2024, 12, 31, 23, 59, 59), "two\nlines", 2, 0, 1, ARRIVED),
    ]
    df = spark.createDataFrame(rows, schema.PAYMENTS)
    path = write_csv(df, _scratch(spark, "roundtrip"))
    back = read_csv_by_header(spark, path, schema.PAYMENTS)
    assert back.schema == schema.PAYMENTS
    assert_same_rows(spark_rows(back), rows)


def test_long_parts_are_cut_into_files(spark):
    path = _scratch(spark, "long_part")
    write_csv(spark.range(2 * RECORDS_PER_FILE + 1).coalesce(1), path)
    assert len(glob.glob(os.path.join(path.removeprefix("file:"), "part-*.csv"))) == 3
    back = read_csv_by_header(spark, path, T.StructType.fromDDL("id bigint"))
    assert back.distinct().count() == back.count() == 2 * RECORDS_PER_FILE + 1


def test_payments_roundtrip_on_dirty_table(spark, odd):
    back = jobs.payments_csv_roundtrip(spark, odd)
    assert back.schema == schema.PAYMENTS
    assert_same_rows(spark_rows(back), spark_rows(read_payments(spark, odd)))


def test_reader_binds_by_header_name(spark):
    path = _scratch(spark, "reordered")
    text = spark.createDataFrame(
        [("1.0", "2.0", "7", "2", "True", "0", "extra")],
        "involves_blacklisted_user string, burst_flag string, seller_id string, flagged_transaction_count string,"
        " transaction_count string, buyer_id string, note string",
    )
    write_csv(text, path)
    got = spark_rows(jobs.read_relationships_csv(spark, path))
    assert got == [(0, 7, 1, 2, 2, 1)]


def _part_rows(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part) as f:
            lines.extend(f.read().splitlines()[1:])
    return lines


def test_exports_are_ordered_and_complete(spark, sf001):
    path = _scratch(spark, "repeat_pairs")
    back = jobs.repeat_pairs_export(spark, sf001, path)
    counts = [int(line.split(",")[2]) for line in _part_rows(path)]
    assert counts == sorted(counts, reverse=True) and len(counts) == back.count()
    assert_same_rows(spark_rows(back), spark_rows(cohort_plans.repeat_pairs(spark, sf001)))

    path = _scratch(spark, "activity")
    back = jobs.activity_export(spark, sf001, path)
    firsts = [line.split(",")[1] for line in _part_rows(path)]
    assert firsts == sorted(firsts, key=lambda s: (s == "", s))
    assert_same_rows(spark_rows(back), spark_rows(cohort_plans.buyer_activity(spark, sf001)))


def test_relationship_export_feeds_network_job(spark, sf001):
    nodes = jobs.network_centrality_job(spark, sf001)
    direct = network_plans.node_styles(spark, sf001)
    degree = network_plans.degree_centrality(spark, sf001).select("user_id", "degree")
    expected = direct.join(degree, "user_id").select(
        "user_id", "degree", "centrality", "is_blacklisted", "color", "size"
    )
    assert_same_rows(spark_rows(nodes), spark_rows(expected))


def test_cohort_job_outputs(spark, sf001):
    out = _scratch(spark, "cohort_job")
    cells = jobs.cohort_analysis_job(spark, sf001, out)
    assert_same_rows(spark_rows(cells), spark_rows(cohort_plans.cohort_metrics(spark, sf001)))
    for name in ("cohort_matrix", "cohort_matrix_millions", "cohort_summary", "fraud_summary"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert spark.read.parquet(f"{out}/fraud_summary").count() == 1


def test_promotion_job_outputs(spark, sf001):
    out = _scratch(spark, "promotion_job")
    cells = jobs.promotion_fraud_job(spark, sf001, out)
    assert_same_rows(spark_rows(cells), spark_rows(cohort_plans.cohort_promotion_fraud(spark, sf001)))
    series = spark.read.parquet(f"{out}/promotion_fraud_series")
    assert_same_rows(spark_rows(series), spark_rows(cohort_plans.promotion_fraud_series(spark, sf001)))


def test_feed_job_writes_rows_and_quarantine(spark, sf001):
    out = _scratch(spark, "feed_job")
    rows = jobs.payment_feed_ingest_job(spark, sf001, out)
    quarantine = jobs.stored_feed(spark, out).quarantine
    assert rows.count() > 0 and quarantine.count() > 0
    assert rows.join(quarantine, ["source_file", "line_number"]).count() == 0
    parsed = parse_feed(read_payment_feed(spark, sf001))
    assert_same_rows(spark_rows(rows), spark_rows(parsed.rows), "stored rows")
    assert_same_rows(spark_rows(quarantine), spark_rows(parsed.quarantine), "stored quarantine")
