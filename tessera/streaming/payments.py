"""Payment totals per account, kept current from the payments log.

Producers send messages again, at times much later.  What counts is each
distinct message of a partition, so the table remembers all it has read, by
the day of the message; a batch only looks at the days that it brings.
Totals, remembered messages and the group's offsets are committed together,
so a stop at any point neither loses a payment nor counts one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logs as log_ops
from ..sources.json_lines import json_integer, parse_json_lines
from ..sources.parted import Parted, PartedTables
from ..workspace import cut_lineage
from .runner import write_batch

BUCKETS = 64
FIELDS = ("account_id", "amount", "ts")
TOTALS = "account_id bigint, payments bigint, total bigint, last_ts bigint"
#: A message's digest stands for its key and value.
SEEN = "partition int, timestamp timestamp, digest binary"
OFFSETS = "topic string, partition int, committed bigint"


def read_payments(messages: DataFrame) -> DataFrame:
    """``messages`` with the fields of a payment, null where ``value`` isn't one
    JSON object that has all of them as whole numbers."""
    parsed = parse_json_lines(messages, list(FIELDS), "value")
    whole = [json_integer(F.col(f)) for f in FIELDS]
    good = ~F.col("blank") & ~F.col("corrupt") & whole[0].isNotNull() & whole[1].isNotNull() & whole[2].isNotNull()
    return parsed.select(*messages.columns, *[F.when(good, w).alias(f) for f, w in zip(FIELDS, whole)])


class PaymentTotals:
    """foreachBatch body that adds a topic's messages to the totals under ``root``."""

    def __init__(self, spark: SparkSession, root: str, group: str, topic: str):
        self.spark = spark
        self.root = root
        self.group = group
        self.topic = topic
        self.tables = PartedTables(spark, f"{root}/totals", {
            "totals": Parted(TOTALS, F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS))),
            "seen": Parted(SEEN, F.floor(F.unix_seconds("timestamp") / 86_400)),
            "offsets": Parted(OFFSETS, F.lit(0)),
        })

    def totals(self) -> DataFrame:
        """``account_id, payments, total, last_ts``, one row per account."""
        return self.tables.read("totals")

    def offsets(self) -> DataFrame:
        """The next offset to read of each partition."""
        return self.tables.read("offsets")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.has(batch_id):
            return
        before = batch_id - 1
        messages = batch.where(F.col("topic") == self.topic)
        digest = F.unhex(F.sha2(F.to_json(F.struct("key", "value"), {"ignoreNullFields": "false"}), 256))
        read = cut_lineage(read_payments(messages.where(F.col("value").isNotNull())).withColumn("digest", digest), self.spark)
        unreadable = read.where(F.col("account_id").isNull()).select("partition", "offset", "timestamp", "key", "value")
        write_batch(unreadable, f"{self.root}/rejects", batch_id)

        payments = read.where(F.col("account_id").isNotNull())
        same = ["partition", "timestamp", "digest"]
        new = payments.groupBy(*same).agg(*[F.first(f).alias(f) for f in FIELDS])
        part = self.tables.tables["seen"].part
        days = {r[0] for r in new.select(part).distinct().collect()}  # one number a day
        seen = self.tables.rows_of("seen", [r for r in self.tables.parts("seen", before) if r.part in days])
        new = cut_lineage(new.join(seen, same, "left_anti"), self.spark)

        added = new.groupBy("account_id").agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"), F.max("ts").alias("last_ts"))
        buckets = {r[0] for r in added.select(self.tables.tables["totals"].part).distinct().collect()}
        held = self.tables.rows_of("totals", [r for r in self.tables.parts("totals", before) if r.part in buckets])
        totals = held.unionByName(added).groupBy("account_id").agg(
            F.sum("payments").alias("payments"), F.sum("total").alias("total"), F.max("last_ts").alias("last_ts"))
        ends = log_ops.commit_offsets(messages.select("partition", "offset"), self.group, self.topic).select("topic", "partition", "committed")
        offsets = self.tables.read("offsets", before).unionByName(ends).groupBy("topic", "partition").agg(F.max("committed").alias("committed"))
        self.tables.commit(batch_id, {"totals": totals, "seen": seen.unionByName(new.select(*same)), "offsets": offsets})
