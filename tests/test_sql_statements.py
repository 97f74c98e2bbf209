"""Every job with a SQL statement returns exactly the statement's rows."""

import importlib
import os

import pytest

from tessera.plans import sql as statements
from tests.compare import assert_same_rows

MODULES = ["stays", "txns", "kv", "text", "parties", "readings", "people", "logs", "cells", "keyed", "streams"]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(f"tessera.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", statements.available())
def test_job_matches_statement(spark, data_root, table_set, name):
    base = os.path.join(data_root, table_set)
    n = assert_same_rows(_job(name)(spark, base), base, statements.statement(name))
    if name not in {"keyed_change_rejects", "json_corrupt_lines", "stay_line_quarantine"} or table_set == "odd":
        assert n > 0
