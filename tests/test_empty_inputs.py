"""Every job runs on empty tables and returns an empty (or one-row) result."""

import glob
import importlib
import inspect
import os

import pyarrow.parquet as pq
import pytest

MODULES = ["stays", "txns", "kv", "text", "parties", "readings", "people", "logs", "cells", "keyed", "streams"]
ONE_ROW = {"count_rows", "kv_count_rows", "count_groups", "small_txn_ratio", "total_line_length",
           "average_salary"}
SEVERAL_ROWS = {"count_lines_containing": 2, "alert_precision_by_ttl": 5}


def _jobs():
    for m in MODULES:
        mod = importlib.import_module(f"tessera.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "base"] and \
                    all(p.default is not inspect.Parameter.empty
                        for p in list(inspect.signature(fn).parameters.values())[2:]):
                yield name, fn


@pytest.fixture(scope="module")
def empty_base(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for f in glob.glob(os.path.join(data_root, "sf0.001", "*.parquet")):
        table = pq.read_table(f)
        if os.path.basename(f) != "nation.parquet":
            table = table.slice(0, 0)
        pq.write_table(table, str(folder / os.path.basename(f)))
    return str(folder)


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_job_on_empty_tables(spark, empty_base, name, job):
    n = job(spark, empty_base).count()
    if name in SEVERAL_ROWS:
        assert n == SEVERAL_ROWS[name]
    elif name in ONE_ROW:
        assert n == 1
    else:
        assert n == 0
