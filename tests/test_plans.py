"""Physical plans: native expressions only, filters and column pruning at the scan."""

from __future__ import annotations

import re

import pytest

from test_oracle import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
CHEAP = sorted(n for n in CASES if not n.startswith(("build_", "export_", "unpack_", "incremental_", "upsert_",
                                                      "audit_log_", "rerun_", "land_", "quarantine_")))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_evaluation(spark, sf001, name):
    job, _ = CASES[name]
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_child_table_reads_only_its_array(spark, sf001):
    from issuemart.plans import issues as I

    plan = _plan(I.src_owners(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)(?:,|$| )", plan)
    assert schemas and all("events" not in s and "Details" not in s for s in schemas)


def test_mark_filter_reaches_the_scan(spark, sf001):
    from issuemart.plans import incremental as INC
    from issuemart.sources.tables import read_table

    marks = read_table(spark, sf001, "load_marks", raw=True)
    mark = INC.stored_mark(marks, "issue_records")
    records = read_table(spark, sf001, "issue_records", raw=True)
    plan = _plan(INC.after_mark(records, "received_at", mark).select("Id"))
    assert "PushedFilters: [IsNotNull(received_at), GreaterThan(received_at," in plan


def test_dense_key_has_no_single_partition_window_over_rows(spark, sf001):
    from issuemart.plans import issues as I

    plan = _plan(I.issue_surrogate_keys(spark, sf001))
    windows = plan.count("Window [")
    single = plan.count("SinglePartition")
    assert windows <= 1 and single <= 1
