"""Flat profiles, value histories, alert limits and numbered lines, traced by hand.  All values are made up."""

import struct

from pyspark.sql import functions as F

from tessera.operators import cells, fraud, keyed
from tessera.plans.cells import PROFILE
from tessera.sources.text import read_numbered_lines


def test_cells_become_typed_columns(spark):
    n = lambda x: struct.pack("<q", x)
    rows = [("a", "info", "name", 3, "Put", " Zoë ".encode()), ("a", "info", "city", 9, "Put", b"\xff\xfe"), ("a", "info", "tier", 1, "Put", b""),
            ("a", "stats", "visits", 4, "Put", n(-5)), ("a", "stats", "minutes", 4, "Put", b"123"), ("a", "stats", "last_seen", 4, "Put", n(-(1 << 63))),
            ("b", "stats", "visits", 4, "Put", n((1 << 63) - 1)), ("b", "info", "name", 4, "Put", b"x"), ("b", "info", None, 5, "DeleteFamily", None),
            ("c", "raw", "name", 4, "Put", b"x"), ("c", "info", "visits", 4, "Put", b"x"), ("c", "info", None, 4, "Put", b"x"),
            ("d", "info", "name", 4, "Put", None)]
    table = spark.createDataFrame(rows + rows[:3], "row_key string, family string, qualifier string, version bigint, op string, value binary")
    found = sorted(map(tuple, cells.profiles(table, PROFILE).collect()))
    assert found == [
        ("a", " Zoë ", None, "", None, -5, None, -(1 << 63), 9),
        ("b", None, None, None, None, (1 << 63) - 1, None, None, 4),
        ("d", None, None, None, None, None, None, None, 4),
    ]


def test_history_of_values(spark):
    base = spark.createDataFrame([("k", "a"), ("still", None)], "pk string, col string")
    changes = [(1, "upsert ", "k", "b"), (2, "DELETE", "k", None), (3, "DELETE", "k", "x"), (4, "UPSERT", "k", "b"), (5000, "UPSERT", "k", None), (6, "MERGE", "k", "z"), (7, "UPSERT", None, "z")]
    log = spark.createDataFrame(changes + changes[:1], "seq bigint, op string, pk string, col string")
    found = {tuple(r) for r in keyed.history(base, log, "pk", ["col"]).collect()}
    assert found == {("k", "a", None, 1), ("k", "b", 1, 2), ("k", "b", 4, 5000), ("k", None, 5000, None), ("still", None, None, None)}


def test_alerts_under_several_limits(spark):
    rows = [(1, 7, 0, 1), (2, 7, 9_999, 9), (3, 7, 20_000, 1), (4, 7, 50_000, 9), (5, 8, 0, 1), (6, 8, 299_999, 9)]
    txns = spark.createDataFrame(rows, "txn_id bigint, account_id bigint, ts_ms bigint, amount int")
    reports = [(1, 2, "cleared"), (3, 2, "fraud"), (4, 2, None), (2, 6, "fraud"), (5, 6, "cleared"), (9, 99, "fraud")]
    table = spark.createDataFrame(reports, "report_id bigint, txn_id bigint, outcome string")
    found = [tuple(r) for r in fraud.precision_by_ttl(txns, table, [5_000, 10_000, 30_000, 30_001, 300_000]).collect()]
    assert found == [(5_000, 0, 0, None), (10_000, 1, 1, 1.0), (30_000, 1, 1, 1.0), (30_001, 2, 1, 0.5), (300_000, 3, 1, 1 / 3)]


def test_large_files_are_numbered_in_pieces(spark, tmp_path):
    texts = {"a b/dt=1+1/x.csv": "".join(f"line {i}\r\n" for i in range(500)), "y": "\n\nno end", "z": "", "w": "é\n" * 300}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("700", before["spark.sql.files.maxPartitionBytes"]):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            found = read_numbered_lines(spark, str(tmp_path))
            assert size != "700" or found.select(F.spark_partition_id()).distinct().count() > 5
            want = [(n, i, line) for n, t in texts.items() for i, line in enumerate(t.removesuffix("\n").split("\n") if t else [], 1)]
            assert sorted(map(tuple, found.collect())) == sorted(want)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
