"""Views, contracts, corrections and coverage over the stored tables, checked against SQL."""

from __future__ import annotations

import pytest

from chainlens.plans import contracts as PC
from chainlens.plans import coverage as PG
from chainlens.plans import views as PV
from oracle import assert_same, duck

JOBS = [
    (PV, "tx_view"), (PV, "tx_view_n"), (PV, "tx_params_view"), (PV, "log_view"), (PV, "log_view_n"),
    (PV, "log_params_view"), (PV, "block_view"), (PV, "contract_view"), (PV, "wide_transactions"),
    (PV, "wide_logs"), (PV, "wide_contracts"), (PV, "transactions_between"),
    (PC, "upsert_contracts"), (PC, "recent_contracts"), (PC, "lookup_contracts"), (PC, "token_contracts"),
    (PC, "register_contracts"), (PC, "enrich_token_metadata"), (PC, "update_contract_activity"),
    (PC, "reject_transactions"), (PC, "collapse_signed"),
    (PG, "block_intervals"), (PG, "block_gaps"), (PG, "blocks_outside_progress"),
    (PG, "adjacent_blocks"), (PG, "advance_progress"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from table_folders import table_folder

    return table_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, folder, con, module, name):
    df = getattr(module, name)(spark, folder)
    assert_same(df, con, getattr(module, name.upper() + "_SQL"))


def test_wide_blocks_matches_sql(spark, folder, con):
    # Repeated live rows of a hash may differ in gas_used; any one of them may be kept.
    df = PV.wide_blocks(spark, folder).drop("gas_used")
    sql = PV.WIDE_BLOCKS_SQL.replace("any_value(gas_used) AS gas_used, ", "")
    assert_same(df, con, sql)
