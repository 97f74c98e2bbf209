"""Scoring card transactions by how much they resemble confirmed frauds.

A forest of decision trees learns from past transactions and the disputes
that were settled about them.  It sees a transaction's amount, the one before
on the same account and the time between them; transactions that nobody
disputed count as honest.  Training and scoring both run on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .fraud import in_time_buckets, settled_frauds

LOOK_BACK_MS = 60_000
FEATURES = ("known", "size", "known_before", "size_before", "gap_ms")
TREES = 20
DEPTH = 6
SEED = 1


def with_features(txns: DataFrame, key: str = "account_id", look_back_ms: int = LOOK_BACK_MS) -> DataFrame:
    """De-duplicated transactions with the columns ``FEATURES``, none of them
    null: the amount, the amount of the account's transaction before and the
    time since then.  One that is ``look_back_ms`` ago or more counts as none,
    so a busy account is spread over tasks by time."""
    rows = in_time_buckets(txns.select("txn_id", key, "ts_ms", F.col("amount").cast("double").alias("amount")), "ts_ms", look_back_ms, 1)
    in_order = Window.partitionBy(key, "__bucket").orderBy("ts_ms", "txn_id")
    rows = rows.withColumn("last", F.lag(F.struct("ts_ms", "amount")).over(in_order)).where("__home")
    gap = F.col("ts_ms") - F.col("last.ts_ms")
    before = F.when(gap < look_back_ms, F.col("last.amount"))
    return rows.select(
        "txn_id", key, "ts_ms", F.col("amount").isNotNull().cast("double").alias("known"), F.coalesce("amount", F.lit(0.0)).alias("size"),
        before.isNotNull().cast("double").alias("known_before"), F.coalesce(before, F.lit(0.0)).alias("size_before"),
        F.least(F.coalesce(gap, F.lit(look_back_ms)), F.lit(look_back_ms)).cast("double").alias("gap_ms"),
    )


def score_new(txns: DataFrame, reports: DataFrame, cut_ms: int, key: str = "account_id") -> DataFrame:
    """``txn_id, account_id, ts_ms, score`` of every transaction at or after
    ``cut_ms``; the score (0 to 1) is higher where fraud is likelier.

    Only transactions and reports before that time are learnt from.  If these
    name no fraud, or nothing else, all scores are the smoothed share of frauds.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(txns, key))
    known = settled_frauds(reports.where(F.col("reported_at") < F.timestamp_millis(F.lit(cut_ms)))).withColumn("label", F.lit(1.0))
    past = rows.where(F.col("ts_ms") < cut_ms).join(known, "txn_id", "left").select("features", F.coalesce("label", F.lit(0.0)).alias("label"))
    total, frauds = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    new = rows.where(F.col("ts_ms") >= cut_ms)
    if frauds in (0, total):
        return new.select("txn_id", key, "ts_ms", F.lit((frauds + 1) / (total + 2)).alias("score"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="all", subsamplingRate=0.7)
    judged = forest.fit(past).transform(new)
    return judged.select("txn_id", key, "ts_ms", vector_to_array("probability")[1].alias("score"))
