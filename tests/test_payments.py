"""Payment totals over batches, restarts and repeated messages.  All payments are made up."""

import datetime as dt

import pytest

from tessera.sources.streams import MESSAGE_SCHEMA, stream_folder
from tessera.streaming.payments import PaymentTotals
from tessera.streaming.runner import run_stream

T = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def message(offset, value, partition=0, minutes=0, topic="payments", key="k"):
    return (topic, partition, offset, T + dt.timedelta(minutes=minutes), key, value)


def paid(account, amount, ts):
    return f'{{"account_id":{account},"amount":{amount},"ts":{ts}}}'


BATCHES = [
    [message(5, paid(1, 10, 100)), message(6, paid(1, 10, 100)), message(7, paid(2, -3, 50)), message(8, None)],
    # Sent again days later; the same value from another partition or minute is a payment of its own.
    [message(9, paid(1, 10, 100)), message(1, paid(1, 10, 100), partition=1), message(10, paid(1, 10, 90), minutes=1)],
    [message(11, v, minutes=2) for v in ('{"account_id":"1","amount":1,"ts":1}', paid(1, "1.0", 1), paid(1, "1e2", 1), paid(1, 2**63, 1), "[]", "")]
    + [message(12, paid(9, 9, 9), topic="other")],
    [message(13, paid(3, 4, 5), key=None, minutes=3), message(14, paid(3, 4, 5), key=None, minutes=3), message(15, paid(1, 1, 300), minutes=9000)],
]
WANT = [(1, 4, 31, 300), (2, 1, -3, 50), (3, 1, 4, 5)]


def test_messages_sent_again_count_once(spark, tmp_path):
    ledger = PaymentTotals(spark, f"{tmp_path}/root", "ledger", "payments")
    for rows in BATCHES:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        for _ in range(2):  # the second run finds nothing new
            run_stream(stream_folder(spark, f"{tmp_path}/in", MESSAGE_SCHEMA), ledger.process, f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, ledger.totals().collect())) == WANT
    assert {r.partition: r.committed for r in ledger.offsets().collect()} == {0: 16, 1: 2}
    assert spark.read.parquet(f"{tmp_path}/root/rejects").count() == 6


def test_a_batch_that_broke_off_is_repeated(spark, tmp_path, monkeypatch):
    ledger = PaymentTotals(spark, f"{tmp_path}", "ledger", "payments")
    batches = [spark.createDataFrame(rows, MESSAGE_SCHEMA) for rows in BATCHES]
    ledger.process(batches[0], 0)
    written = ledger.tables._written

    def stop(name, *rest):
        if name == "offsets":
            raise RuntimeError("stopped by the test")
        return written(name, *rest)

    monkeypatch.setattr(ledger.tables, "_written", stop)
    with pytest.raises(RuntimeError):
        ledger.process(batches[1], 1)
    monkeypatch.undo()
    for i in (1, 1, 2, 3):
        ledger.process(batches[i], i)
    assert sorted(map(tuple, ledger.totals().collect())) == WANT
