"""Fraud alerts, sequence patterns and transaction aggregates."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import fraud, patterns
from tessera.operators import txns as ops

SCHEMA = "txn_id long, account_id long, ts_ms long, amount int"


def _txns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _alert_seconds(spark, events):
    rows = [(i, 7, s * 1000, a) for i, (s, a) in enumerate(events)]
    return sorted(r.ts_ms // 1000 for r in fraud.fraud_alerts(_txns(spark, rows)).collect())


FRAUD_CASES = [
    ("basic", [(0, 1), (10, 6)], [10]),
    ("middling keeps armed", [(0, 1), (10, 3), (20, 7)], [20]),
    ("alert disarms", [(0, 1), (10, 6), (20, 7)], [10]),
    ("re-arming", [(0, 1), (10, 6), (20, 0), (30, 7)], [10, 30]),
    ("exactly at the limit", [(0, 1), (60, 7)], []),
    ("2 is not small", [(0, 2), (10, 7)], []),
    ("5 is not large", [(0, 1), (10, 5)], []),
    ("timer restart", [(0, 1), (50, 0), (70, 7)], [70]),
    ("null amount changes nothing", [(0, 1), (5, None), (10, 6)], [10]),
]


@pytest.mark.parametrize("name,events,want", FRAUD_CASES, ids=[c[0] for c in FRAUD_CASES])
def test_fraud_cases(spark, name, events, want):
    assert _alert_seconds(spark, events) == want


def _brute_fraud(rows, small=2, large=5, ttl=60_000):
    alerts = []
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r[1], []).append(r)
    for acct, txs in by_acct.items():
        armed_at = None
        for txn_id, _, ts, amount in sorted(txs, key=lambda r: (r[2], r[0])):
            if armed_at is not None and ts - armed_at >= ttl:
                armed_at = None
            if amount is None:
                continue
            if amount < small:
                armed_at = ts
            elif amount > large and armed_at is not None:
                alerts.append(txn_id)
                armed_at = None
    return sorted(alerts)


@pytest.mark.parametrize("seed", [5, 6])
def test_fraud_matches_a_state_machine(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([1, 2, 3, 1000]), rnd.randint(0, 600_000), rnd.choice([0, 1, 3, 6, 9, None]))
            for i in range(600)]
    got = sorted(r.txn_id for r in fraud.fraud_alerts(_txns(spark, rows)).collect())
    assert got == _brute_fraud(rows)


def _brute_pattern(rows, within=10_000):
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    out = []
    for i, s in enumerate(order[:-1]):
        m = order[i + 1]
        if m[3] is None or m[3] >= 10:
            continue
        e = next((x for x in order[i + 2:] if x[3] is not None and x[3] > 1), None)
        if e is not None and e[2] - s[2] < within:
            out.append((s[0], m[0], e[0]))
    return sorted(out)


def test_pattern_example(spark):
    secs = [0, 1, 2, 3, 12, 13, 14]
    amounts = [5, 0, 1, 4, 7, 12, 3]
    rows = [(i + 1, 100 + i, s * 1000, a) for i, (s, a) in enumerate(zip(secs, amounts))]
    got = patterns.pattern_matches(_txns(spark, rows)).collect()
    assert sorted((r.start_txn, r.middle_txn, r.end_txn) for r in got) == [(1, 2, 4), (2, 3, 4)]
    keyed = patterns.pattern_matches(_txns(spark, rows), keys=["account_id"]).collect()
    assert keyed == []


@pytest.mark.parametrize("seed", [11, 12])
def test_pattern_matches_a_sequential_scan(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(1, 3), rnd.randint(0, 120_000), rnd.choice([0, 1, 2, 5, 11, 30, None]))
            for i in range(500)]
    got = patterns.pattern_matches(_txns(spark, rows)).collect()
    assert sorted((r.start_txn, r.middle_txn, r.end_txn) for r in got) == _brute_pattern(rows)
    keyed = patterns.pattern_matches(_txns(spark, rows), keys=["account_id"]).collect()
    want = []
    for acct in {r[1] for r in rows}:
        want += _brute_pattern([r for r in rows if r[1] == acct])
    assert sorted((r.start_txn, r.middle_txn, r.end_txn) for r in keyed) == sorted(want)


def test_dedupe_prefers_first_delivery(spark):
    df = spark.createDataFrame(
        [(1, 7, 100, 5, "2025-01-01 00:00:02"), (1, 7, 100, 3, "2025-01-01 00:00:01"),
         (2, 7, 200, None, "2025-01-01 00:00:01"), (2, 7, 200, 9, "2025-01-01 00:00:01")],
        "txn_id long, account_id long, ts_ms long, amount int, received_at string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    got = sorted((r.txn_id, r.amount) for r in ops.dedupe_transactions(df).collect())
    assert got == [(1, 3), (2, 9)]


def test_concat_orders_by_event_time(spark):
    rows = [(1, 7, 30, 10), (2, 7, 10, 1), (3, 7, 20, 2), (4, 8, 5, None), (5, 7, 25, None), (6, 9, 1, -4)]
    out = ops.concat_by_key(_txns(spark, rows), "account_id", "amount", ["ts_ms", "txn_id"], "ts_ms", 15,
                            "_", "amounts")
    assert {r.account_id: r.amounts for r in out.collect()} == {7: "1_2_10", 8: "", 9: "-4"}


def test_sum_is_64_bit_and_fails_on_overflow(spark):
    df = spark.createDataFrame([(1, 2147483647), (1, 1), (2, None)], "k long, v int")
    got = {r.k: r.total for r in ops.sum_by_key(df, "k", "v").collect()}
    assert got == {1: 2147483648, 2: None}
    big = spark.createDataFrame([(1, 9223372036854775807), (1, 1)], "k long, v long")
    with pytest.raises(PySparkException):
        ops.sum_by_key(big, "k", "v").collect()


def test_hit_ratio(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (None,)], "amount int")
    r = ops.hit_ratio(df, F.col("amount") < 2).first()
    assert (r.hits, r.n, r.ratio) == (2, 4, 0.5)
    empty = ops.hit_ratio(df.limit(0), F.col("amount") < 2).first()
    assert (empty.hits, empty.n, empty.ratio) == (0, 0, None)


def test_arrival_delay_bands(spark):
    import datetime as dt

    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    ms = int(base.timestamp() * 1000)
    rows = [(1, 7, ms, 1, base + dt.timedelta(seconds=5)), (2, 7, ms, 1, base + dt.timedelta(minutes=5)),
            (3, 7, ms, 1, base + dt.timedelta(hours=5)), (4, 7, ms, 1, base + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, SCHEMA + ", received_at timestamp")
    r = ops.arrival_delays(df).first()
    assert (str(r.day), r.deliveries, r.under_minute, r.under_hour, r.under_day, r.over_day) == (
        "2025-03-01", 4, 1, 1, 1, 1)
    assert r.max_delay_ms == 2 * 86_400_000
