"""Wide-column cells, keyed tables and partitioned logs."""

from pyspark.sql import functions as F

from tessera.operators import cells, keyed, logs

CELL_SCHEMA = "row_key string, family string, qualifier string, version long, op string, value binary"


def test_newest_put_wins_then_family_delete(spark):
    rows = [("r", "info", "city", 1, "Put", b"old"), ("r", "info", "city", 2, "Put", b"new"),
            ("r", "stats", "n", 1, "Put", b"\x01"), ("r", "info", "name", 2, "Put", b"a"),
            ("r", "info", "name", 2, "Put", b"b")]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    vis = {(r.family, r.qualifier): bytes(r.value) for r in cells.visible_cells(df).collect()}
    assert vis == {("info", "city"): b"new", ("stats", "n"): b"\x01", ("info", "name"): b"b"}
    deletions = spark.createDataFrame([("r", "info", 5)], "row_key string, family string, version long")
    left = cells.delete_families(df, deletions).collect()
    assert [(r.family, r.qualifier) for r in left] == [("stats", "n")]


def test_deletes_mask_older_versions_only(spark):
    rows = [("r", "f", "q", 1, "Put", b"a"), ("r", "f", "q", 3, "DeleteColumn", None),
            ("r", "f", "q2", 5, "Put", b"x"), ("r", "f", None, 4, "DeleteFamily", None),
            ("r", "f", "q3", 4, "Put", b"y")]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    assert [(r.qualifier, r.version) for r in cells.visible_cells(df).collect()] == [("q2", 5)]
    got = cells.get_column(df, spark.createDataFrame([("r",), ("s",)], "row_key string"), "f", "q")
    assert sorted((r.row_key, r.value) for r in got.collect()) == [("r", None), ("s", None)]


CHANGE_SCHEMA = "seq long, op string, pk string, col string"


def test_apply_changes_order_and_rejects(spark):
    base = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "pk string, col string")
    changes = spark.createDataFrame(
        [(1, "UPSERT", "a", "x"), (2, "delete ", "a", None), (3, "DELETE", "b", None),
         (4, "upsert", "b", "y"), (5, "MERGE", "c", "z"), (6, "UPSERT", None, "n"),
         (7, "UPSERT", "d", None), (7, "UPSERT", "d", None)], CHANGE_SCHEMA)
    out = {r.pk: r.col for r in keyed.apply_changes(base, changes, "pk", ["col"]).collect()}
    assert out == {"b": "y", "c": "3", "d": None}
    rejects = sorted((r.seq, r.reason) for r in keyed.rejected_changes(changes).collect())
    assert rejects == [(5, "bad_op"), (6, "null_pk")]
    again = keyed.apply_changes(keyed.apply_changes(base, changes, "pk", ["col"]), changes, "pk", ["col"])
    assert {r.pk: r.col for r in again.collect()} == out
    ups = {r.pk: r.col for r in keyed.upsert(base, changes, "pk", ["col"]).collect()}
    assert ups == {"a": "x", "b": "y", "c": "3", "d": None}
    dels = {r.pk for r in keyed.delete_where_named(base, changes, "pk").collect()}
    assert dels == {"c"}


LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def test_progress_and_commit(spark):
    log = spark.createDataFrame(
        [("t", 0, o, None, "k", str(o)) for o in range(10)], LOG_SCHEMA)
    processed = log.where(F.col("offset") <= 3)
    commits = logs.commit_offsets(processed, "g", "t")
    assert [(r.partition, r.committed) for r in commits.collect()] == [(0, 4)]
    prog = logs.progress(log, commits, "g").collect()
    assert [(r.position, r.committed) for r in prog] == [(10, 4)]


def test_produce_keeps_keys_together_and_offsets_dense(spark, data_root):
    base = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{base}/log_messages.parquet")
    msgs = spark.createDataFrame(
        [("f1", i, f"k{i % 7}", f"v{i}") for i in range(200)], "file_name string, line_no long, key string, value string")
    parts = logs.topic_partitions(log, "checkins")
    placed = logs.append_offsets(logs.assign_partitions(msgs, parts), log, "checkins", ["file_name", "line_no"])
    rows = placed.collect()
    assert len(rows) == 200
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    ends = {r.partition: r[1] for r in log.where("topic = 'checkins'").groupBy("partition").agg(F.max("offset")).collect()}
    for p in {r.partition for r in rows}:
        mine = sorted((r.offset, r.line_no) for r in rows if r.partition == p)
        assert [o for o, _ in mine] == list(range(ends[p] + 1, ends[p] + 1 + len(mine)))
        assert [n for _, n in mine] == sorted(n for _, n in mine)


def test_replay_from_offsets(spark):
    log = spark.createDataFrame([("t", p, o, None, None, None) for p in range(3) for o in range(5, 9)], LOG_SCHEMA)
    got = logs.replay(log, "t", {0: 7, 2: 0}, partitions=[0, 2]).collect()
    assert sorted((r.partition, r.offset) for r in got) == [(0, 7), (0, 8), (2, 5), (2, 6), (2, 7), (2, 8)]


def test_delete_where_keeps_rows_with_null_outcome(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "pk string, n int")
    left = keyed.delete_where(df, F.col("n") > 2)
    assert sorted(r.pk for r in left.collect()) == ["a", "b"]


def test_secondary_sort_clusters_keys(spark):
    from tessera.operators.relational import secondary_sort

    df = spark.createDataFrame([(k, v) for k in "abc" for v in (3, 1, 2)], "k string, v int")
    parts = secondary_sort(df, ["k"], ["v"], 2).rdd.glom().collect()
    for part in parts:
        for k in {r.k for r in part}:
            vs = [r.v for r in part if r.k == k]
            assert vs == [1, 2, 3]
