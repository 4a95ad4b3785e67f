"""Physical plans of the report, rollup and view jobs: no Python, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from chainlens.plans import reports as P

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_report_pushes_its_filters_and_reads_few_columns(spark, sf001):
    plan = _plan(P.daily_token_transfers(spark, sf001))
    assert "PushedFilters: [" in plan and "block_month" in plan and "block_time" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("nonce" not in line and "gas_price" not in line for line in scan)
