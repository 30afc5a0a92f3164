"""Physical plans: filters and column pruning reach the scan, the core jobs stay
JVM-side, and the stored-totals gold shares its shuffles."""

from __future__ import annotations

import pytest

from pagetide.operators.rollup import daily_totals, merge_repeated_days
from pagetide.operators.serving import normalize_serving
from pagetide.operators.trends import score_gold
from pagetide.plans.silver import month_totals
from pagetide.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_month_scan_pushes_filters_and_prunes_columns(spark, small_dir, capsys):
    plan = _plan(month_totals(tables.dump_lines(spark, small_dir), 2026, 3), capsys)
    assert "StringContains(file_path,2026)" in plan and "StringContains(file_path,3)" in plan
    assert "In(domain_code, [en,en.m])" in plan
    assert "Not(StringStartsWith(page_title,Special:))" in plan
    assert "ReadSchema: struct<file_path:string,domain_code:string,page_title:string,count_views:string>" in plan
    assert "partial_try_sum" in plan


@pytest.mark.parametrize("build", ["silver", "gold", "serving"])
def test_core_jobs_have_no_python_evaluation(spark, small_dir, capsys, build):
    lines = tables.dump_lines(spark, small_dir)
    df = {"silver": lambda: daily_totals(lines),
          "gold": lambda: score_gold(daily_totals(lines)),
          "serving": lambda: normalize_serving(tables.report_feed(spark, small_dir))}[build]()
    plan = _plan(df, capsys, "simple")
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "WholeStageCodegen subtrees" in _plan(df, capsys, "codegen")


def test_stored_totals_merge_and_lag_share_a_shuffle(spark, small_dir, capsys):
    daily = merge_repeated_days(tables.silver_days(spark, small_dir), cluster_by_title=True)
    plan = _plan(score_gold(daily), capsys, "simple")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert any("page_title" in e for e in exchanges) and any("(date" in e for e in exchanges)
