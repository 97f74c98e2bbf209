"""Jobs that add to logs and histories continue where the last run stopped;
rejected rows are set aside."""

from pyspark.sql import functions as F

from tessera.plans import keyed, logs, stays, streams


def test_commits_move_the_next_start(spark, data_root, tmp_path):
    base, history = f"{data_root}/sf0.001", str(tmp_path / "history")
    first = logs.log_commit_offsets(spark, base, history)
    ends = {r.partition: r.position for r in logs.log_progress(spark, base).where("topic = 'checkins'").collect()}
    new = {r.partition: r.committed for r in first.collect()}
    assert new and new.items() <= ends.items()
    assert logs.log_commit_offsets(spark, base, history).count() == 0
    lag = logs.consumer_lag(spark, base, history).where("topic = 'checkins' and group_id = 'stay-merger'")
    assert lag.agg(F.max("lag")).first()[0] == 0


def test_produced_messages_are_read_later(spark, data_root, tmp_path):
    base, history, store = f"{data_root}/sf0.001", str(tmp_path / "history"), str(tmp_path / "store")
    logs.log_commit_offsets(spark, base, history)
    first = logs.log_produce(spark, base, store)
    second = logs.log_produce(spark, base, store)
    n = first.count()
    assert n == second.count() > 0
    end = "partition", F.max("offset").alias("last"), F.min("offset").alias("first")
    before = {r.partition: r.last for r in first.groupBy(end[0]).agg(*end[1:]).collect()}
    after = {r.partition: r.first for r in second.groupBy(end[0]).agg(*end[1:]).collect()}
    assert after == {p: last + 1 for p, last in before.items()}
    assert logs.log_latest_per_key(spark, base, store).where("topic = 'checkins'").count() > 0
    added = logs.log_commit_offsets(spark, base, history, store).collect()
    assert {r.partition for r in added} == set(before)


def test_consumer_continues_and_hands_over(spark, data_root, tmp_path):
    base, history = f"{data_root}/sf0.001", str(tmp_path / "history")
    first = streams.log_consume_group(spark, base, str(tmp_path / "a"), history).count()
    assert first > 0
    assert streams.log_consume_group(spark, base, str(tmp_path / "a"), history).count() == first
    assert streams.log_consume_group(spark, base, str(tmp_path / "b"), history).count() == 0


def test_rejects_are_set_aside_with_their_reason(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    want = sorted(map(str, stays.stay_line_quarantine(spark, base).collect()))
    for job in (stays.parse_stay_lines, stays.merge_stays_sum, stays.merge_stays_span):
        path = str(tmp_path / job.__name__)
        job(spark, base, rejects=path)
        assert sorted(map(str, spark.read.parquet(path).collect())) == want
    path = str(tmp_path / "changes")
    keyed.keyed_apply_changes(spark, base, rejects=path)
    assert spark.read.parquet(path).count() == keyed.keyed_change_rejects(spark, base).count() > 0
