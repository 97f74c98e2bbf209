"""Streams equal their batch form across micro-batches and restarts."""

import datetime as dt
import os
import tempfile


from tessera.operators import fraud, patterns
from tessera.operators import stays as stay_ops
from tessera.operators.txns import dedupe_transactions
from tessera.sources.streams import LINE_SCHEMA, STAY_LINE_SCHEMA, TXN_SCHEMA, stream_folder
from tessera.streaming import alerts, words
from tessera.streaming.runner import run_stream
from tessera.streaming.stays import StayMerger, merged_stays


def _drop(spark, folder, name, rows, schema):
    """Write one input file into a streamed folder."""
    tmp = tempfile.mkdtemp(prefix="drop-")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp}/d")
    part = [f for f in os.listdir(f"{tmp}/d") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(f"{tmp}/d/{part}", f"{folder}/{name}.parquet")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_late_stays_bridge_islands_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stays-")
    src = f"{root}/src"
    day = "2025-03-01"
    batches = [
        [("a", 1, f"u,l,{day} 08:00:00,60"), ("a", 2, f"u,l,{day} 10:00:00,30"), ("a", 3, "bad")],
        [("b", 1, f"u,l,{day} 12:00:00,10"), ("b", 2, f"v,l,{day} 08:00:00,5")],
        # Arrives late and bridges 08:00-09:00 with 10:00-10:30.
        [("c", 1, f"u,l,{day} 09:00:00,60"), ("c", 2, f"u,l,{day} 08:00:00,60")],
    ]
    merger = StayMerger(spark, f"{root}/islands", f"{root}/rejects")
    all_rows = []
    for i, rows in enumerate(batches):
        _drop(spark, src, f"stay_lines-{i}", rows, STAY_LINE_SCHEMA)
        all_rows += rows
        stream = stream_folder(spark, src, STAY_LINE_SCHEMA, max_files_per_trigger=1)
        run_stream(stream, merger.process, f"{root}/checkpoint")
    got = _rows(merged_stays(spark, f"{root}/islands"), ["user", "location", "start_text", "minutes"])
    lines = spark.createDataFrame(all_rows, STAY_LINE_SCHEMA)
    want = _rows(stay_ops.merge_stays(stay_ops.parse_stay_lines(lines), "sum"),
                 ["user", "location", "start_text", "minutes"])
    assert got == want
    assert ("u", "l", "2025-03-01T08:00", 210) in got
    assert spark.read.parquet(f"{root}/rejects").count() == 1


def test_a_batch_rewrites_only_the_days_it_touches(spark, tmp_path):
    merger = StayMerger(spark, f"{tmp_path}/islands", f"{tmp_path}/rejects")
    lines = [[f"u,l,2025-03-{d:02} 08:00:00,60" for d in range(1, 10)] + ["v,l,2025-03-01 08:00:00,5760"],
             ["u,l,2025-03-07 09:00:00,5"], ["w,l,2025-03-04 08:00:00,5"], ["broken"]]
    rows = [(f"f{i}", n, line) for i, batch in enumerate(lines) for n, line in enumerate(batch)]
    folders = []
    for i in range(len(lines)):
        merger.process(spark.createDataFrame([r for r in rows if r[0] == f"f{i}"], STAY_LINE_SCHEMA), i)
        folders.append({p.part: p.folder for p in merger.tables.parts("islands")})
    changed = [{day for day in b if a.get(day) != b[day]} for a, b in zip(folders, folders[1:])]
    first = min(folders[0])
    # The visit that lasts from the first day to the fifth is a neighbour of the fourth.
    assert [{day - first + 1 for day in days} for days in changed] == [{7}, {1, 4}, set()]
    want = stay_ops.merge_stays(stay_ops.parse_stay_lines(spark.createDataFrame(rows, STAY_LINE_SCHEMA)), "sum")
    columns = ["user", "location", "start_text", "minutes"]
    assert _rows(merged_stays(spark, f"{tmp_path}/islands"), columns) == _rows(want, columns)


def test_word_counts_per_second_survive_batching(spark):
    root = tempfile.mkdtemp(prefix="words-")
    src = f"{root}/src"
    t0 = dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    first = [(t0, "a a"), (t0 + dt.timedelta(milliseconds=300), "b")]
    second = [(t0 + dt.timedelta(milliseconds=900), "a"), (t0 + dt.timedelta(seconds=1), "a")]
    for i, rows in enumerate([first, second]):
        _drop(spark, src, f"lines-{i}", rows, LINE_SCHEMA)
        words.run_word_count(stream_folder(spark, src, LINE_SCHEMA, max_files_per_trigger=1),
                             f"{root}/counts", f"{root}/checkpoint")
    got = {(r.batch_start.second, r.word): r.n for r in words.current_counts(spark, f"{root}/counts").collect()}
    assert got == {(0, "a"): 3, (0, "b"): 1, (1, "a"): 1}


def _txn_rows(n, seed):
    import random

    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        ts = rnd.randint(0, 3_600_000)
        late = rnd.choice([0, 0, 0, 5_000, 600_000])
        rows.append((i, rnd.choice([1, 2, 3]), ts, rnd.choice([0, 1, 3, 7, 9, None]),
                     base + dt.timedelta(milliseconds=ts + late)))
    # A redelivery of an early transaction, arriving last.
    rows.append((0, rows[0][1], rows[0][2], rows[0][3], base + dt.timedelta(hours=3)))
    return sorted(rows, key=lambda r: r[4])


def test_fraud_and_pattern_streams_equal_batch_across_restarts(spark):
    rows = _txn_rows(400, 9)
    # A delivery that came first but arrives last, with another event time.
    rows.append((7, 2, 1_000, 9, rows[0][4] - dt.timedelta(hours=1)))
    root = tempfile.mkdtemp(prefix="alerts-")
    src = f"{root}/src"
    step = 135
    for i in range(0, len(rows), step):
        _drop(spark, src, f"txns-{i:04d}", rows[i:i + step], TXN_SCHEMA)
        found = alerts.fraud_stream(spark, f"{root}/fraud")
        matched = alerts.pattern_stream(spark, f"{root}/pattern")
        found.run(stream_folder(spark, src, TXN_SCHEMA, max_files_per_trigger=1), f"{root}/fraud-checkpoint")
        matched.run(stream_folder(spark, src, TXN_SCHEMA, max_files_per_trigger=1), f"{root}/pattern-checkpoint")
        # Alerts are complete after every batch, not only at the end.
        txns = dedupe_transactions(spark.createDataFrame(rows[:i + step], TXN_SCHEMA))
        cols = ["account_id", "txn_id", "ts_ms", "amount", "detail"]
        assert _rows(found.alerts(), cols) == _rows(fraud.fraud_alerts(txns), cols)
        pcols = ["start_txn", "middle_txn", "end_txn", "account_id", "start_ts_ms", "end_ts_ms"]
        assert _rows(matched.alerts(), pcols) == _rows(patterns.pattern_matches(txns), pcols)


def test_late_transactions_add_and_withdraw_alerts_once(spark):
    root = tempfile.mkdtemp(prefix="late-")
    src = f"{root}/src"
    t = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    day = 86_400_000
    batches = [
        # Small then large within a minute: transaction 2 alerts at once.
        [(1, 1, 10 * day, 0, t), (2, 1, 10 * day + 50_000, 9, t), (3, 1, 5 * day + 20_000, 8, t)],
        # Five days late: a small amount before transaction 3.
        [(4, 1, 5 * day + 10_000, 1, t + dt.timedelta(days=5))],
        # A large amount between 1 and 2 takes the alert over.
        [(5, 1, 10 * day + 30_000, 7, t + dt.timedelta(days=6))],
        # A second delivery changes nothing.
        [(2, 1, 10 * day + 50_000, 9, t + dt.timedelta(days=7))],
    ]
    seen, emitted = [], []
    for i, rows in enumerate(batches):
        _drop(spark, src, f"txns-{i}", rows, TXN_SCHEMA)
        found = alerts.fraud_stream(spark, f"{root}/fraud")
        found.run(stream_folder(spark, src, TXN_SCHEMA), f"{root}/checkpoint")
        now = {r.txn_id: r.emitted_at for r in found.alerts().collect()}
        seen.append(sorted(now))
        emitted.append(now)
    assert seen == [[2], [2, 3], [3, 5], [3, 5]]
    assert emitted[1][2] == emitted[0][2] and emitted[3] == emitted[2]
    # A batch writes the parts near its changes and no others.
    folders = [{p.part: p.folder for p in found.tables.parts("events", i)} for i in range(4)]
    assert {h for h in folders[0] if folders[1][h] == folders[0][h]} == {40} and set(folders[3]) == {20, 40}


MSG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def test_log_consumers_resume_without_loss_or_repeats(spark):
    from tessera.operators import logs as log_ops
    from tessera.sources.streams import MESSAGE_SCHEMA
    from tessera.streaming.logs import GroupConsumer
    from tessera.streaming.stays import LogStayMerger

    root = tempfile.mkdtemp(prefix="log-")
    src = f"{root}/src"
    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    day = "2025-03-01"
    batches = [
        [("checkins", 0, 10, t, "u", f"u,l,{day} 08:00:00,60"), ("checkins", 1, 5, t, "v", f"v,l,{day} 08:00:00,5"),
         ("payments", 0, 3, t, "acct-1", "{}")],
        [("checkins", 0, 11, t, "u", f"u,l,{day} 10:00:00,30"), ("checkins", 0, 12, t, "u", None),
         ("checkins", 1, 6, t, "v", "garbage")],
        [("checkins", 0, 13, t, "u", f"u,l,{day} 09:00:00,60")],
    ]
    commits = spark.createDataFrame([("g", "checkins", 0, 11, None, t)],
                                    "group_id string, topic string, partition int, committed long, "
                                    "metadata string, commit_ts timestamp")
    for i, rows in enumerate(batches):
        _drop(spark, src, f"log_messages-{i}", rows, MSG_SCHEMA)
        starts = log_ops.group_positions(commits, "g", "checkins")
        consumer = GroupConsumer(spark, starts, f"{root}/read", f"{root}/commits", "g", "checkins")
        run_stream(stream_folder(spark, src, MESSAGE_SCHEMA, max_files_per_trigger=1), consumer.process,
                   f"{root}/consumer-checkpoint")
        merger = LogStayMerger(spark, f"{root}/islands", f"{root}/rejects", f"{root}/stay-commits", "m", "checkins")
        run_stream(stream_folder(spark, src, MESSAGE_SCHEMA, max_files_per_trigger=2), merger.process,
                   f"{root}/merger-checkpoint")
    read = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{root}/read").collect())
    assert read == [(0, 11), (0, 12), (0, 13), (1, 5), (1, 6)]
    last = log_ops.latest_commits(spark.read.parquet(f"{root}/commits").drop("batch_id")).collect()
    assert sorted((r.partition, r.committed) for r in last) == [(0, 14), (1, 7)]
    got = sorted((r.user, r.start_text, r.minutes) for r in merged_stays(spark, f"{root}/islands").collect())
    assert got == [("u", "2025-03-01T08:00", 150), ("v", "2025-03-01T08:00", 5)]
    assert [r.reason for r in spark.read.parquet(f"{root}/rejects").collect()] == ["too_few_fields"]
