"""Loading raw blocks into the warehouse tables, against the decoded rows."""

from __future__ import annotations

import tempfile

import pytest

from chainlens.plans import decoding as PD
from chainlens.plans import raw as PR
from chainlens.plans import warehouse as PW
from chainlens.plans._common import Tables
from chainlens.sources import commits
from chainlens.sources import raw as S


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_transactions_keep_what_the_slots_do_not_hold(spark, sf001, odd, name):
    folder = sf001 if name == "sf0.01" else odd
    t = Tables(spark, folder)
    payload = {r["hash"]: r["input"] for r in S.read_transactions(t.raw_blocks).select("hash", "input").collect()}
    decoded = {r["hash"]: r for r in PD.decode_transactions(spark, folder).collect()}
    got = PW.load_warehouse(spark, folder).collect()
    assert sorted(r["hash"] for r in got) == sorted(r["hash"] for r in PR.successful_transactions(spark, folder).collect())
    for r in got:
        d, raw = decoded[r["hash"]], payload[r["hash"]]
        n = len(d["params"])
        assert (r["method"], r["args_len"]) == (d["method"], n)
        assert r["input"] == (raw if (n == 0 or n > 5) and len(raw) <= 32_768 else "")
        assert [r[f"arg_{i + 1}"] for i in range(5)] == [p["name"] for p in d["params"][:5]] + [None] * (5 - min(n, 5))
    assert any(r["input"] for r in got) and any(r["args_len"] for r in got)


def test_loading_again_changes_nothing(spark, odd):
    t, root = Tables(spark, odd), tempfile.mkdtemp(prefix="run-")
    tables = PW.warehouse_tables(PD.raw_batch(t), t.contract_versions)
    assert PW.load_tables(spark, tables, f"{root}/staged", f"{root}/warehouse", "one")
    assert not PW.load_tables(spark, tables, f"{root}/again", f"{root}/warehouse", "one")
    for name, df in tables.items():
        assert commits.read_committed(spark, f"{root}/warehouse", name).count() == df.count()
