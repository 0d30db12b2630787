"""Every query with a DuckDB statement of its result agrees with it on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from custlake.operators import  products, profiles, summary
from custlake.plans import daily, summary_job
from oracle import assert_same

EXTRA = [
    ("job_view_toggle", summary_job.job_view_toggle_from_tables, summary.CUSTOMER_SUMMARY_SQL),
    ("customer_summary_for_month", summary_job.customer_summary_for_month_from_tables,
     summary.CUSTOMER_SUMMARY_FOR_MONTH_SQL),
    ("daily_unified_customer_job", daily.daily_unified_customer_job_from_tables,
     profiles.UNIFIED_CUSTOMER_VIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", EXTRA, ids=[e[0] for e in EXTRA])
def test_job_matches_duckdb_statement(spark, folder, name, fn, sql):
    import os

    from oracle import data_root

    tables_dir = os.path.join(data_root(), folder)
    assert_same(fn(spark, tables_dir), tables_dir, sql)
