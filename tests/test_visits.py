"""Peaks, moves and the lasting stay table, traced by hand.  All stays are made up."""

import datetime as dt
import random

from tessera.operators import stays as ops
from tessera.operators import visits
from tessera.operators.stay_table import StayTable

DAY = "2025-03-01"


def visited(spark, rows):
    lines = spark.createDataFrame([(f"{u},{l},{start},{minutes}",) for u, l, start, minutes in rows], "line string")
    return visits.visits(ops.parse_stay_lines(lines, keep=()))


def second(text):
    return int(dt.datetime.fromisoformat(f"{text}+08:00").timestamp())


def test_touching_visits_meet_and_nights_carry_over(spark):
    rows = [("A", "x", f"{DAY} 08:00:00", 60), ("B", "x", f"{DAY} 09:00:00", 60),
            ("A", "y", f"{DAY} 23:00:00", 120), ("B", "y", "2025-03-02 08:00:00", 60),
            # Left a second before midnight.
            ("C", "z", f"{DAY} 22:59:59", 60), ("D", "z", "2025-03-02 05:00:00", 5), ("E", "z", "2025-03-02 05:00:00", 2_000_000_000)]
    found = {(r.location, str(r.day)): (r.peak, r.peak_s) for r in visits.peak_occupancy(visited(spark, rows + rows[:2])).collect()}
    assert found == {
        ("x", DAY): (2, second(f"{DAY} 09:00:00")),
        ("y", DAY): (1, second(f"{DAY} 23:00:00")), ("y", "2025-03-02"): (1, second("2025-03-02 00:00:00")),
        ("z", DAY): (1, second(f"{DAY} 22:59:59")), ("z", "2025-03-02"): (2, second("2025-03-02 05:00:00")),
    }


def test_moves_between_places(spark):
    rows = [("u", "A", f"{DAY} 08:00:00", 120), ("u", "B", f"{DAY} 10:00:00", 60), ("u", "A", f"{DAY} 11:30:00", 30),
            ("v", "A", f"{DAY} 08:00:00", 10), ("v", "B", "2025-03-09 08:10:00", 10)]
    found = {(r.from_location, r.to_location): (r.moves, r.users, r.avg_gap_s) for r in visits.moves(visited(spark, rows)).collect()}
    week = 8 * 86_400
    assert found == {("A", "B"): (2, 2, week / 2), ("B", "A"): (1, 1, 1800.0)}


def test_moves_match_a_sequential_scan(spark):
    rng = random.Random(4)
    rows = [("u", rng.choice("ABC"), f"2025-03-{rng.randint(1, 9):02} {rng.randint(0, 23):02}:{rng.randint(0, 59):02}:00", rng.randint(0, 90)) for _ in range(300)]
    seen = visited(spark, rows)
    order = sorted(seen.collect(), key=lambda r: (r.start_s, r.location))
    want = {}
    for a, b in zip(order, order[1:]):
        if a.location != b.location:
            want.setdefault((a.location, b.location), []).append(b.start_s - a.end_s)
    for chunk in (600, 86_400):
        found = {(r.from_location, r.to_location): (r.moves, round(r.avg_gap_s, 6)) for r in visits.moves(seen, chunk).collect()}
        assert found == {k: (len(v), round(sum(v) / len(v), 6)) for k, v in want.items()}


def test_loads_add_up(spark, tmp_path):
    schema = "file_name string, line_no bigint, line string"
    a, b = f"u,l,{DAY} 08:00:00,60", f"v,l,{DAY} 08:00:00,60"
    first = [("f2", 1, a), ("f2", 2, a), ("f2", 3, "broken")]
    second_ = [("f1", 1, a), ("f1", 2, b), ("f3", 1, "only broken lines"), ("f4", 1, "u,l,2025-03-05 08:00:00,60")]
    runs = [first, first + second_, first + second_, []]
    table = StayTable(spark, f"{tmp_path}/several")
    results = []
    for i, rows in enumerate(runs):
        table.load(spark.createDataFrame(rows, schema), f"{tmp_path}/rejects-{i}")
        results.append(sorted(map(tuple, table.read().collect())))
    assert len(results[0]) == 1 and results[0][0][5:] == (2, "f2")
    assert results[1] == results[2] == results[3]
    assert [(r[0], r[5], r[6]) for r in results[1]] == [("u", 3, "f1"), ("u", 1, "f4"), ("v", 1, "f1")]
    assert [spark.read.parquet(f"{tmp_path}/rejects-{i}").count() for i in range(4)] == [1, 1, 0, 0]
    once = StayTable(spark, f"{tmp_path}/once")
    once.load(spark.createDataFrame(first + second_, schema), f"{tmp_path}/rejects")
    assert sorted(map(tuple, once.read().collect())) == results[1]
    # The second load only rewrote the days that it brought.
    assert table.tables.newest() == 1
