"""Fraud scores against disputes that were held back, and odd inputs."""

from pyspark.sql import functions as F

from tessera.operators.fraud import settled_frauds
from tessera.operators.risk import score_new
from tessera.plans import txns as jobs


def test_frauds_score_higher(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = jobs.fraud_scores(spark, base)
    reports = spark.read.parquet(f"{base}/fraud_reports.parquet")
    rows = scores.join(settled_frauds(reports).withColumn("fraud", F.lit(1)), "txn_id", "left").groupBy("score").agg(
        F.count("fraud").alias("bad"), F.count_if(F.col("fraud").isNull()).alias("good")).orderBy("score").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    below = right = 0.0
    for r in rows:
        right += r.bad * (below + r.good / 2)
        below += r.good
    assert right / below / sum(r.bad for r in rows) > 0.9


def test_later_reports_change_nothing_and_no_fraud_is_fine(spark):
    rows = [(i, i % 3, i * 1000, None if i % 7 == 0 else i % 11) for i in range(200)]
    txns = spark.createDataFrame(rows, "txn_id bigint, account_id bigint, ts_ms bigint, amount int")
    reports = spark.createDataFrame([(1, 5, "fraud", 300), (2, 7, "cleared", 10)], "report_id bigint, txn_id bigint, outcome string, at int").withColumn(
        "reported_at", F.timestamp_seconds("at"))
    found = score_new(txns, reports, 100_000).collect()
    assert sorted(r.txn_id for r in found) == list(range(100, 200)) and {r.score for r in found} == {1 / 102}
    assert score_new(txns, reports, 0).count() == 200
