"""Jobs that promise a row order return their rows in that order."""

import os

from tessera.plans import cells, kv, logs, stays, text


def _base(data_root):
    return os.path.join(data_root, "odd")


def test_sort_by_key_puts_nulls_first_then_ascending(spark, data_root):
    keys = [r.key for r in kv.sort_by_key(spark, _base(data_root)).collect()]
    nulls = [k for k in keys if k is None]
    assert keys[: len(nulls)] == nulls
    rest = keys[len(nulls):]
    assert rest == sorted(rest)


def test_small_keys_report_in_key_order(spark, data_root):
    keys = [r.key for r in kv.kv_small_keys_report(spark, _base(data_root)).collect()]
    assert keys == sorted(keys) and all(k < 10 for k in keys)


def test_words_by_count_in_position_order(spark, data_root):
    rows = text.sort_words_by_count(spark, _base(data_root)).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r.n, r.word) for r in rows] == sorted((-r.n, r.word) for r in rows)


def test_sequenced_stays_clustered_in_seq_order(spark, data_root):
    rows = stays.sequence_stays_per_key(spark, _base(data_root)).collect()
    seen, prev = set(), None
    for r in rows:
        key = (r.user, r.location)
        if key != prev:
            assert key not in seen
            seen.add(key)
            assert r.seq == 1
        else:
            assert r.seq == last + 1 and (r.start_s, r.minutes) >= last_val
        prev, last, last_val = key, r.seq, (r.start_s, r.minutes)


def test_log_merge_in_position_order(spark, data_root):
    rows = logs.log_merge_by_time(spark, _base(data_root)).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    order = [(r.timestamp, r.partition, r.offset) for r in rows]
    assert order == sorted(order)


def test_cells_scan_in_row_key_order(spark, data_root):
    keys = [r.row_key for r in cells.cells_scan(spark, _base(data_root)).collect()]
    assert keys == sorted(keys)


def test_range_partitions_hold_sorted_disjoint_ranges(spark, data_root):
    from tessera.operators import stays as ops

    parsed = ops.parse_stay_lines(spark.read.parquet(os.path.join(data_root, "sf0.01", "stay_lines.parquet")))
    stays_df = parsed.select("user", "location", "start_s", "minutes")
    parts = ops.range_partition_stays(stays_df, 6).rdd.glom().collect()
    keys = [[(r.user, r.location, r.start_s) for r in p] for p in parts]
    assert sum(len(p) for p in keys) == stays_df.count()
    non_empty = [p for p in keys if p]
    assert len(non_empty) > 1
    for p in non_empty:
        assert p == sorted(p)
    for a, b in zip(non_empty, non_empty[1:]):
        assert a[-1] <= b[0]
