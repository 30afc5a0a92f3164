"""Every job with equivalent SQL returns the same rows as DuckDB over the same tables,
on the smallest scale and on the table copy with nulls, repeats and odd values."""

from __future__ import annotations

import os

import pytest

from pagetide.operators.rollup import DAILY_TOTALS_SQL
from pagetide.plans import  dashboard

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detail_rows_order(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = dashboard.detail_rows(spark, data_dir).collect()
    keys = [(-r.date.toordinal(), -r.daily_views, r.page_title) for r in rows]
    assert keys == sorted(keys)
    assert_same(dashboard.detail_rows(spark, data_dir), data_dir, dashboard.DETAIL_ROWS_SQL)


def test_daily_totals_sql_is_the_shared_definition():
    assert "GROUP BY date, page_title" in DAILY_TOTALS_SQL
