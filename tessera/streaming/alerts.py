"""Streaming fraud alerts and sequence-pattern alerts in event time.

Transactions arrive late and out of order, and a late one can add an alert
or take back one that was written long ago.  Nothing is held back for that:
an alert is written by the micro-batch that completes it, and each batch
corrects what it changes, however late its rows are.

1. The stream is de-duplicated by a streaming aggregation, so the state
   store knows the delivery that counts for every transaction.
2. Each micro-batch puts the transactions it changed into a table in parts
   by event time.
3. Only time slots near a change are computed again, by the same rule as in
   the batch job.  Alerts found there and not yet standing are added;
   standing alerts that no longer hold are removed.

Transactions and alerts are committed together, and only the parts near a
change are read and written.  So the work of a batch doesn't grow with the
history, and a stop and restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fraud, patterns
from ..operators.txns import first_delivery
from ..sources.parted import Parted, PartedTables
from ..workspace import cut_lineage
from .runner import run_stream

PART_MS = 21_600_000  # six hours of event time
EVENT_SCHEMA = "txn_id bigint, ts_ms bigint, account_id bigint, amount int"
FRAUD_SCHEMA = "account_id bigint, txn_id bigint, ts_ms bigint, amount int, detail string"
PATTERN_SCHEMA = (
    "start_txn bigint, middle_txn bigint, end_txn bigint, account_id bigint, start_ts_ms bigint, end_ts_ms bigint"
)


class AlertStream:
    """Keeps an alert table equal to ``rule`` over all transactions so far.

    ``rule`` maps de-duplicated transactions to alerts with the columns of
    ``schema``.  ``time`` names an alert's event time; the alert may depend
    only on transactions less than ``reach_ms`` away from it.
    """

    def __init__(self, spark: SparkSession, root: str, rule: Callable[[DataFrame], DataFrame],
                 schema: str, time: str, reach_ms: int):
        self.spark = spark
        self.rule = rule
        self.columns = [field.split()[0] for field in schema.split(", ")]
        self.time = time
        self.reach_ms = reach_ms
        self.tables = PartedTables(spark, f"{root}/tables", {
            "events": Parted(EVENT_SCHEMA, F.floor(F.col("ts_ms") / PART_MS)),
            "alerts": Parted(f"{schema}, emitted_at timestamp", F.floor(F.col(time) / PART_MS)),
        })

    def run(self, txns: DataFrame, checkpoint: str, **kw):
        """Process the stream ``txns``; ``kw`` as in ``run_stream``."""
        # Copies of a transaction may differ in their event time; a copy that
        # no longer counts must vanish from where it stood.
        latest = txns.groupBy("txn_id").agg(first_delivery().alias("first"), F.collect_set("ts_ms").alias("times"))
        return run_stream(latest, self.process, checkpoint, output_mode="update", **kw)

    def process(self, latest: DataFrame, batch_id: int) -> None:
        """foreachBatch body over the transactions that got a delivery."""
        if self.tables.has(batch_id):
            return
        placed = cut_lineage(latest.select("txn_id", F.explode("times").alias("ts_ms"), "first").select(
            "txn_id", "ts_ms", "first.account_id", "first.amount", (F.col("ts_ms") == F.col("first.ts_ms")).alias("holds")
        ), self.spark)
        changed = placed.select(self._slot("ts_ms").alias("slot")).distinct()

        def near(rows: DataFrame, time: str, steps: int) -> DataFrame:
            """Rows at most ``steps`` slots from a change."""
            slots = changed.select(F.explode(F.sequence(F.col("slot") - steps, F.col("slot") + steps)).alias("__slot")).distinct()
            return rows.withColumn("__slot", self._slot(time)).join(slots, "__slot", "left_semi").drop("__slot")

        # One number for each part near a change; the files of others are not read.
        first, last = (F.floor((F.col("slot") + n) * self.reach_ms / F.lit(PART_MS)).cast("int") for n in (-2, 3))
        near_parts = {r[0] for r in changed.select(F.explode(F.sequence(first, last))).distinct().collect()}
        events, alerts = (
            self.tables.rows_of(name, [p for p in self.tables.parts(name, batch_id - 1) if p.part in near_parts])
            for name in ("events", "alerts")
        )
        kept = events.join(placed, ["txn_id", "ts_ms"], "left_anti")
        events = cut_lineage(kept.unionByName(placed.where("holds").drop("holds")), self.spark)
        found = near(self.rule(near(events, "ts_ms", 2)).select(*self.columns), self.time, 1)
        # Alerts that stood before keep the time at which they were written.
        known = alerts.withColumn("__slot", self._slot(self.time)).join(
            changed.select(F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias("__slot")).distinct(), "__slot", "left_anti"
        ).drop("__slot")
        both = found.withColumns({"__now": F.lit(True), "emitted_at": F.current_timestamp()}).unionByName(
            near(alerts, self.time, 1).withColumn("__now", F.lit(False)))
        standing = both.groupBy(*self.columns).agg(F.bool_or("__now").alias("__now"), F.min("emitted_at").alias("emitted_at"))
        alerts = known.unionByName(standing.where("__now").drop("__now"))
        self.tables.commit(batch_id, {"events": events, "alerts": alerts}, {"events": near_parts, "alerts": near_parts})

    def _slot(self, time: str) -> Column:
        return F.floor(F.col(time) / F.lit(self.reach_ms))

    def alerts(self) -> DataFrame:
        """The alerts that stand, with ``emitted_at``, when each was written."""
        return self.tables.read("alerts")


def fraud_stream(spark: SparkSession, root: str, ttl_ms: int = fraud.TTL_MS) -> AlertStream:
    """Small-then-large alerts, kept under ``root``."""
    return AlertStream(spark, root, lambda txns: fraud.fraud_alerts(txns, ttl_ms=ttl_ms),
                       FRAUD_SCHEMA, "ts_ms", ttl_ms)


def pattern_stream(spark: SparkSession, root: str, within_ms: int = patterns.WITHIN_MS) -> AlertStream:
    """Three-step pattern matches, kept under ``root``."""
    return AlertStream(spark, root, lambda txns: patterns.pattern_matches(txns, within_ms=within_ms),
                       PATTERN_SCHEMA, "start_ts_ms", within_ms)
