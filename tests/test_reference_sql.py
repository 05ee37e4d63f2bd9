"""Every query with reference SQL returns the same rows as DuckDB on two inputs.

Jobs that write are run in fresh folders and compared on what they report
or read back.  ``sf0.01`` is ordinary delivered data; ``odd`` adds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from marketlake.plans import jobs, queries
from marketlake.plans.reference_sql import REFERENCE_SQL
from marketlake.plans.trend_sql import TREND_SQL
from oracle import assert_same_rows, duck


ALL_SQL = REFERENCE_SQL | TREND_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_matches_reference(spark, tables, name):
    base, con = tables
    df = getattr(queries, name, None) or getattr(jobs, name)
    df = df(spark, base)
    assert_same_rows(df, con, ALL_SQL[name])


AS_OF_QUERIES = ["latest_product_snapshot", "product_verdicts", "silver_products", "reject_products", "quote_verdicts",
                 "silver_quotes", "pricing_yearly_exact", "product_stock_yearly", "load_audit", "catalogue_history",
                 "product_price_changes", "late_quote_revisions", "category_spellings", "top_products"]


@pytest.mark.parametrize("name", AS_OF_QUERIES)
def test_matches_reference_at_an_earlier_run_date(spark, data_dir, name):
    base = f"{data_dir}/sf0.01"
    df = getattr(queries, name)(spark, base, run_date="2024-12-16")
    assert_same_rows(df, duck(base), REFERENCE_SQL[name].replace("DATE '2025-01-15'", "DATE '2024-12-16'"))
