"""Tables stored as folders, catalog tables and odd input."""

import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import tokenize
from tessera.operators.cells import scan_rows, visible_cells
from tessera.plans import keyed, kv
from tessera.sources.json_lines import parse_json_lines
from tessera.sources.streams import TXN_SCHEMA, stream_table


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_files_and_folders(spark, data_root, tmp_path, files):
    txns = spark.read.parquet(f"{data_root}/sf0.001/txns.parquet")
    txns.repartition(files).write.parquet(f"{tmp_path}/txns.parquet")
    name = f"streamed_{files}"
    query = stream_table(spark, str(tmp_path), "txns", TXN_SCHEMA).writeStream.format("memory").queryName(name).start()
    query.processAllAvailable()
    query.stop()
    assert spark.table(name).count() == txns.count()


def test_users_tables_survive(spark, data_root):
    spark.sql("CREATE TABLE IF NOT EXISTS kv_pairs (key INT) USING parquet")
    spark.sql("INSERT OVERWRITE kv_pairs VALUES (7)")
    assert kv.kv_count_rows(spark, f"{data_root}/sf0.001").first()[0] > 1
    assert [r[0] for r in spark.table("kv_pairs").collect()] == [7]


def test_keyed_table_keeps_other_commits(spark, data_root, tmp_path):
    for table in ("keyed_base", "keyed_changes"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    base, name = str(tmp_path), "kept_keyed_table"
    first = keyed.keyed_apply_changes(spark, base, table=name).count()
    added = spark.createDataFrame([(1, "UPSERT", "added-later", "x")], "seq bigint, op string, pk string, col string")
    keyed.apply_changes_to_table(spark, name, added.withColumn("changed_at", F.current_timestamp()))
    again = keyed.keyed_apply_changes(spark, base, table=name)
    assert again.count() == first + 1
    assert again.where("pk = 'added-later'").count() == 1


def test_null_qualifier_is_a_column(spark):
    rows = [("r", "f", None, 1, "Put", b"a"), ("r", "f", None, 2, "Put", b"b"), ("r", "f", "q", 1, "Put", b"c")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, op string, value binary")
    assert {(r.qualifier, bytes(r.value)) for r in visible_cells(cells).collect()} == {(None, b"b"), ("q", b"c")}


def test_only_single_json_objects_are_valid(spark):
    # Deliberately broken records, made up for this test.
    good = ['{"name":"a"}', ' {"name":"a","x":{"y":[1]}} ', '{"name":"a","name":"b"}', '{"x":{"a":1,"a":2}}', "{}"]
    bad = ['{"a":1},"x":{"b":2}', '{"a":1}] [1', '{"a":1}], "r":[{"b":1}', '{"a":01}', '{"a":1,}', '{"name":"a"} trailing', '{"name":"a"}{"name":"b"}', "{'name':'b'}", "NaN", '{"name":"a"},{"name":"b"}', "[1]", '{"name":']
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert {r.line for r in parse_json_lines(lines, ["name"]).where("corrupt").collect()} == set(bad)


def test_row_without_named_cells_is_scanned(spark):
    rows = [("r", "f", None, 1, "Put", b"a"), ("s", "f", "q", 1, "Put", b"c"), ("t", "f", "q", 1, "DeleteColumn", None)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, op string, value binary")
    assert [(r.row_key, r.cells) for r in scan_rows(cells).collect()] == [("r", {"f": {}}), ("s", {"f": {"q": b"c"}})]


def test_catalog_tables_see_added_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", None), (2, "b", None)], "key int, value string, payload binary")
    for n in (2, 4):
        rows.write.mode("append").parquet(f"{tmp_path}/kv_pairs.parquet")
        assert kv.kv_count_rows(spark, str(tmp_path)).first()[0] == n
        assert kv.kv_small_keys_report(spark, str(tmp_path)).count() == n


def test_keyed_job_sees_a_changed_input(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/sf0.001/keyed_changes.parquet").write.parquet(f"{tmp_path}/keyed_changes.parquet")
    base = spark.read.parquet(f"{data_root}/sf0.001/keyed_base.parquet")
    base.write.parquet(f"{tmp_path}/keyed_base.parquet")
    first = keyed.keyed_apply_changes(spark, str(tmp_path)).count()
    spark.createDataFrame([("new-key", "x")], base.schema).write.mode("append").parquet(f"{tmp_path}/keyed_base.parquet")
    again = keyed.keyed_apply_changes(spark, str(tmp_path))
    assert again.count() == first + 1 and again.where("pk = 'new-key'").count() == 1


@pytest.mark.parametrize("mode", ["space", "whitespace"])
def test_long_runs_of_blanks_split_fast(spark, mode):
    lines = spark.createDataFrame([("a" + " " * 20_000 + "b  ",)], "line string")
    start = time.monotonic()
    words = lines.select(tokenize("line", mode)).first()[0]
    assert (words[0], words[-1]) == ("a", "b")
    assert time.monotonic() - start < 5
