"""Rollups and reports over the stored tables, checked against plain SQL run by DuckDB."""

from __future__ import annotations

import pytest

from chainlens.plans import reports as P
from oracle import assert_same, duck

REPORTS = [
    ("block_count", False),
    ("monthly_block_stats", False),
    ("daily_miner_blocks", False),
    ("monthly_transactions", False),
    ("daily_contract_transactions", False),
    ("daily_token_transfers", False),
    ("monthly_token_senders", False),
    ("monthly_token_recipients", False),
    ("monthly_events", False),
    ("daily_event_counts", False),
    ("daily_transfer_events", False),
    ("monthly_event_senders", False),
    ("monthly_event_recipients", False),
    ("token_daily_volume", False),
    ("rejected_transactions_by_day", True),
    ("contracts_by_last_event", True),
    ("method_call_counts", True),
    ("miner_block_series", True),
    ("token_transfer_details", False),
    ("top_daily_token_transfers", False),
    ("token_transfers_by_symbol", False),
    ("transfer_events_by_symbol", False),
    ("top_transfer_accounts", False),
    ("top_event_accounts", False),
    ("token_top_accounts", False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from table_folders import table_folder

    return table_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,ordered", REPORTS)
def test_report_matches_sql(spark, folder, con, name, ordered):
    df = getattr(P, name)(spark, folder)
    n = assert_same(df, con, getattr(P, name.upper() + "_SQL"), ordered=ordered)
    assert n > 0
