"""Tests for the tables written by the constraint gate."""

from __future__ import annotations

from tests.support import assert_same_rows, collect_rows
from tillwise.quality.gate import run_constraint_gate
from tillwise.sources.schemas import SHOP_TABLES
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources


def test_rows_are_admitted_or_quarantined_and_admitted_rows_pass_revalidation(
    spark, without_broadcasts, awkward_shop, tmp_path
):
    violations = collect_rows(run_constraint_gate(spark, awkward_shop, str(tmp_path)))
    store = Store(spark, str(tmp_path))
    admitted_sources = Sources(spark, str(tmp_path / "admitted"))
    report = {name: counts for name, *counts in collect_rows(store.read("gate_report"))}
    for name in SHOP_TABLES:
        admitted, quarantined = collect_rows(admitted_sources[name]), collect_rows(
            store.read(f"quarantined_{name}")
        )
        assert_same_rows(
            admitted + [row[:-1] for row in quarantined],
            Sources(spark, awkward_shop)[name],
        )
        table_violations = [row for row in violations if row.table_name == name]
        assert {(r[0], r.reason) for r in quarantined} == {
            r[1:3] for r in table_violations if r.quarantined
        }
        assert report[name] == [
            len(admitted),
            len(table_violations) - len(quarantined),
            len(quarantined),
        ]
    assert (
        run_constraint_gate(spark, admitted_sources.folder.path)
        .where("quarantined")
        .isEmpty()
    )
