"""Physical plans stay on the JVM and read only what they need."""

import contextlib
import io
import os

import pytest

from tessera.plans import cells, keyed, kv, logs, parties, people, readings, stays, text, txns

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "AggregateInPandas", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow", "ArrowAggregatePython")

JOBS = [
    stays.parse_stay_lines, stays.stay_line_quarantine, stays.merged_stays_sum, stays.location_daily_dwell,
    stays.user_top_locations, txns.fraud_alerts, txns.pattern_matches, txns.pattern_matches_per_account,
    txns.concat_amounts_by_account, kv.collect_set_by_key, kv.sort_by_key, text.token_counts, text.top_words,
    text.tokenize_lines, parties.join_union_parties, readings.station_monthly_stats, people.json_names,
    people.average_salary_by_dept, logs.log_latest_per_key, logs.consumer_lag, logs.merge_stays_from_log,
    cells.cells_scan, keyed.keyed_change_rejects, cells.cells_to_profiles, keyed.keyed_history, txns.alert_precision_by_ttl,
    logs.service_health_hourly, stays.location_moves, stays.location_peak_occupancy,
]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_registered_mean_sees_only_buffers(spark, data_root):
    plan = _plan(people.average_salary(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_scans_are_pruned_and_filtered(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(logs.log_replay(spark, base))
    assert "EqualTo(topic,payments)" in plan and "PushedFilters" in plan
    plan = _plan(stays.count_rows(spark, base))
    assert "ReadSchema: struct<>" in plan
    plan = _plan(kv.kv_small_keys_report(spark, base))
    assert "LessThan(key,10)" in plan


def test_interval_windows_are_split_by_time_chunk(spark, data_root):
    plan = _plan(stays.merged_stays_sum(spark, os.path.join(data_root, "sf0.001")))
    assert "windowspecdefinition(user" in plan and "__chunk" in plan
    for line in plan.splitlines():
        if "windowspecdefinition(user" in line and "unboundedpreceding$(), currentrow$()" in line:
            assert "__chunk" in line.split("windowspecdefinition(")[1].split("ASC")[0]
