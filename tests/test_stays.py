"""Stay parsing and merging: hand-traced cases and properties."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.functions.localtime import format_local_time, parse_local_time
from tessera.operators import stay_table, visits
from tessera.operators import stays as ops
from tessera.operators.intervals import merge_intervals
from tessera.sources.text import read_numbered_lines

DAY = "2018-01-01"


def _lines(spark, rows):
    data = [(f"f{i // 50}", i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no long, line string")


def _merged(spark, rows, measure, chunk=3600):
    stays = ops.parse_stay_lines(_lines(spark, rows))
    out = ops.merge_stays(stays, measure, chunk_size=chunk)
    return sorted((r.user, r.location, r.start_text, r.minutes) for r in out.collect())


def _stay(user, loc, hhmm, minutes):
    return f"{user},{loc},{DAY} {hhmm}:00,{minutes}"


def test_worked_example(spark):
    rows = [_stay("UserA", "LocationA", "08:00", 60), _stay("UserA", "LocationA", "09:00", 60),
            _stay("UserA", "LocationB", "10:00", 60), _stay("UserA", "LocationA", "11:00", 60)]
    assert _merged(spark, rows, "sum") == [
        ("UserA", "LocationA", "2018-01-01T08:00", 120),
        ("UserA", "LocationA", "2018-01-01T11:00", 60),
        ("UserA", "LocationB", "2018-01-01T10:00", 60),
    ]


def test_ten_stay_sample(spark):
    a = [("08:00"), ("09:00"), ("11:00"), ("12:00"), ("14:00"), ("15:00")]
    c = [("10:00"), ("11:00"), ("12:00"), ("14:00")]
    rows = [_stay("UserA", "LocationA", t, 60) for t in a] + [_stay("UserA", "LocationC", t, 60) for t in c]
    got = {(r[1], r[2][-5:], r[3]) for r in _merged(spark, rows, "sum")}
    assert got == {("LocationA", "08:00", 120), ("LocationA", "11:00", 120), ("LocationA", "14:00", 120),
                   ("LocationC", "10:00", 180), ("LocationC", "14:00", 60)}


CASES = [
    ("unequal", [("08:00", 30), ("08:30", 60)], [("08:00", 90)], [("08:00", 90)]),
    ("overlap", [("08:00", 60), ("08:30", 60)], [("08:00", 120)], [("08:00", 90)]),
    ("nested", [("08:00", 180), ("08:30", 30), ("10:00", 30)], [("08:00", 240)], [("08:00", 180)]),
    ("gap", [("08:00", 10), ("09:00", 60), ("10:00", 60)], [("08:00", 10), ("09:00", 120)],
     [("08:00", 10), ("09:00", 120)]),
    ("zero", [("08:00", 0)], [("08:00", 0)], [("08:00", 0)]),
]


@pytest.mark.parametrize("name,stays,want_sum,want_span", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("chunk", [3600, 60, 86400])
def test_edge_cases(spark, name, stays, want_sum, want_span, chunk):
    rows = [_stay("U", "L", t, m) for t, m in stays]
    got_sum = [(r[2][-5:], r[3]) for r in _merged(spark, rows, "sum", chunk)]
    got_span = [(r[2][-5:], r[3]) for r in _merged(spark, rows, "span", chunk)]
    assert got_sum == want_sum
    assert got_span == want_span


def test_empty_input_and_identical_times_of_two_users(spark):
    assert _merged(spark, [], "sum") == []
    rows = [_stay("U1", "L", "08:00", 60), _stay("U2", "L", "08:00", 60), _stay("U1", "L", "08:30", 10)]
    assert _merged(spark, rows, "sum") == [("U1", "L", "2018-01-01T08:00", 70), ("U2", "L", "2018-01-01T08:00", 60)]


def test_parse_rules_and_quarantine_reasons(spark):
    # Made-up stay lines covering each parsing rule.
    rows = [
        "u,l,2025-03-01 08:00:00,60",        # ok
        "u,l,2025-03-01  08:00,60",          # two spaces, no seconds: ok
        "u,l,2025-03-01\t08:00:01.250,5",    # tab and fraction: ok, fraction dropped
        "u,l,2025-03-01 08:00:00,60,extra",  # extra field ignored
        " u,l,2025-03-01 08:00:00,+7",       # leading space kept in user; sign allowed
        "u,l,2025-03-01 08:00:00,",          # trailing comma: three fields
        "",                                  # one empty field
        "u,l,2025-02-30 08:00:00,60",        # impossible date
        "u,l,2025-03-01,60",                 # date without time
        "u,l,2025-03-01 08:00.5,60",         # fraction without seconds
        "u,l,2025-03-01 08:00:00,abc",       # minutes text
        "u,l,2025-03-01 08:00:00, 60",       # minutes with a leading space
        "u,l,2025-03-01 08:00:00,-5",        # negative minutes
        "u,l,2025-03-01 08:00:00,99999999999",  # beyond 32 bits
    ]
    lines = _lines(spark, rows)
    good = ops.parse_stay_lines(lines).orderBy("line_no").collect()
    bad = ops.quarantine_stay_lines(lines).orderBy("line_no").collect()
    assert [r.line_no for r in good] == [1, 2, 3, 4, 5]
    assert good[2].start_s == good[0].start_s + 1 and good[2].minutes == 5
    assert good[4].user == " u" and good[4].minutes == 7
    assert [(r.line_no, r.reason) for r in bad] == [
        (6, "too_few_fields"), (7, "too_few_fields"), (8, "bad_start"), (9, "bad_start"),
        (10, "bad_start"), (11, "bad_minutes"), (12, "bad_minutes"), (13, "bad_minutes"), (14, "bad_minutes"),
    ]
    assert len(good) + len(bad) == len(rows)


def test_local_time_round_trip(spark):
    df = spark.createDataFrame([("2018-01-01 08:00:00",), ("2018-01-01 08:00:01",)], "t string")
    out = df.select(parse_local_time("t").alias("s")).select("s", format_local_time("s").alias("x")).collect()
    assert [(r.s, r.x) for r in out] == [(1514764800, "2018-01-01T08:00"), (1514764801, "2018-01-01T08:00:01")]


def _brute_islands(rows):
    """Sequential merge per key: rows are (key, start, end)."""
    out = {}
    by_key = {}
    for k, s, e in rows:
        by_key.setdefault(k, []).append((s, e))
    for k, ivs in by_key.items():
        ivs.sort()
        cur_s, cur_e = None, None
        for s, e in ivs:
            if cur_s is None or s > cur_e:
                cur_s, cur_e = s, e
            else:
                cur_e = max(cur_e, e)
            out.setdefault((k, cur_s), []).append((s, e))
    return {(k, s): (max(e for _, e in m), len(m)) for (k, s), m in out.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [7, 50, 1000])
def test_islands_match_a_sequential_merge(spark, seed, chunk):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        k = rnd.choice(["a", "b", "c"]) if rnd.random() < 0.9 else "hot"
        s = rnd.randint(0, 2000)
        rows.append((k, s, s + rnd.choice([0, 0, 3, 10, 40, 200])))
    df = spark.createDataFrame(rows, "k string, s long, e long").repartition(5)
    got = merge_intervals(df.withColumn("n", F.lit(1)), ["k"], "s", "e", ["n"], chunk_size=chunk)
    assert {(r.k, r.s): (r.e, r.n) for r in got.collect()} == _brute_islands(rows)


def test_sum_conserves_minutes_and_span_is_idempotent(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/stay_lines.parquet")
    stays = ops.parse_stay_lines(lines)
    merged = ops.merge_stays(stays, "sum")
    assert merged.agg(F.sum("minutes")).first()[0] == stays.agg(F.sum("minutes")).first()[0]
    span = ops.merge_stays(stays, "span")
    again = ops.merge_stays(span.select("user", "location", "start_s", "minutes"), "span")
    key = lambda df: sorted(df.select("user", "location", "start_s", "minutes").collect())
    assert key(span) == key(again)


def test_merge_job_writes_text_once(spark, data_root, tmp_path):
    from pyspark.errors import PySparkException

    from tessera.plans import stays as jobs

    out = str(tmp_path / "merged")
    merged = jobs.merge_stays_sum(spark, f"{data_root}/sf0.001", out=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == merged.count()
    first = merged.orderBy("user", "location", "start_s").first()
    assert f"{first.user},{first.location},{first.start_text}\t{first.minutes}" in lines
    with pytest.raises(PySparkException):
        jobs.merge_stays_sum(spark, f"{data_root}/sf0.001", out=out)


def test_merge_job_over_raw_files(spark, tmp_path):
    from tessera.plans import stays as jobs

    folder = tmp_path / "stays" / "dt=2018-01-01"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text(
        "UserA,LocationA,2018-01-01 08:00:00,60\nUserA,LocationA,2018-01-01 09:00:00,60\nbad line\n")
    (folder / "part-1.csv").write_text("UserA,LocationB,2018-01-01 10:00:00,60\nUserA,LocationA,2018-01-01 11:00:00,60\n")
    out = str(tmp_path / "out")
    merged = jobs.merge_stay_files(spark, str(tmp_path / "stays"), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "UserA,LocationA,2018-01-01T08:00\t120",
        "UserA,LocationA,2018-01-01T11:00\t60",
        "UserA,LocationB,2018-01-01T10:00\t60",
    ]
    assert merged.count() == 3
    numbered = sorted((r.file_name.split("/")[-1], r.line_no)
                      for r in read_numbered_lines(spark, str(tmp_path / "stays")).collect())
    assert numbered == [("part-0.csv", 1), ("part-0.csv", 2), ("part-0.csv", 3),
                        ("part-1.csv", 1), ("part-1.csv", 2)]


def test_stay_gaps(spark):
    rows = [_stay("U", "L", "08:00", 60), _stay("U", "L", "10:00", 30), _stay("U", "L", "11:00", 60),
            _stay("U", "L", "10:15", 5), _stay("V", "L", "08:00", 10)]
    got = {(r.user, r.location): (r.islands, r.gaps, r.total_gap_s, r.max_gap_s)
           for r in ops.stay_gaps(ops.parse_stay_lines(_lines(spark, rows)), chunk_size=1800).collect()}
    assert got == {("U", "L"): (3, 2, 5400, 3600), ("V", "L"): (1, 0, 0, None)}



def test_moves_merge_the_visits_once(spark):
    stays = spark.createDataFrame([("u", "a", 0, 1), ("u", "b", 90, 1)], "user string, location string, start_s long, minutes long")
    moved = visits.moves(visits.visits(stays))
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("LogicalRDD|LocalRelation", plan)
    assert [tuple(r) for r in moved.collect()] == [("a", "b", 1, 1, 30.0)]


def test_stay_table_sorts_few_rows_in_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stay_table, "TASK_ROWS", 20)
    plans = []
    commit = stay_table.PartedTables.commit

    def seen(self, number, rows, *more):
        plans.append(rows["stays"]._jdf.queryExecution().executedPlan().toString())
        commit(self, number, rows, *more)

    monkeypatch.setattr(stay_table.PartedTables, "commit", seen)
    table = stay_table.StayTable(spark, str(tmp_path / "stays"))
    for file in ("b", "a"):
        lines = [(file, i, f"u{i % 300},l,2025-03-01 10:00:00,5") for i in range(600)]
        table.load(spark.createDataFrame(lines, "file_name string, line_no long, line string"), str(tmp_path / f"rejects-{file}"))
    tasks = [[int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", p)] for p in plans]
    assert 31 in tasks[0] and {16, 31} <= set(tasks[1])
    assert {(r.copies, r.first_file) for r in table.read().collect()} == {(4, "a")} and table.read().count() == 300
