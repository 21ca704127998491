"""Reports whose exact rows are open (ties, limits) checked by their properties."""

import math
from collections import defaultdict

import duckdb
import pytest

from strata.plans import documents


def _annual(folder):
    con = duckdb.connect()
    return [r[0] for r in con.execute(
        f"SELECT salary * 12 FROM read_parquet('{folder}/hr_employees.parquet')").fetchall()]


def test_top_k_sales_reports(spark, tiny):
    totals = {r.productname: r.total_sales
              for r in documents._sales_by(spark, tiny, "productname").collect()}
    got = documents.top_products_by_sales(spark, tiny).collect()
    assert len(got) == min(5, len(totals))
    cut = min(float("inf") if r.total_sales is None else r.total_sales for r in got)
    others = [v for k, v in totals.items() if k not in {r.productname for r in got}]
    assert all(v is not None and v <= cut for v in others)
    largest = documents.largest_purchase(spark, tiny).first()
    best = max(r.totalsales for r in documents.customer_sales(spark, tiny).collect() if r.totalsales is not None)
    assert largest.totalsales == best


# Report, its keys, measure, ascending order, rows at most, and product if it is about one.
COMPANY_REPORTS = [
    (documents.top_companies_by_revenue, ["company"], "revenue", False, 3, None),
    (documents.bottom_regions_by_units, ["region"], "units_sold", True, 2, None),
    (documents.top_product_by_revenue, ["product"], "revenue", False, 1, None),
    (documents.bottom_products_by_units, ["product"], "units_sold", True, 5, None),
    (documents.product_units_by_region, ["region"], "units_sold", False, None, "laptop"),
    (documents.weakest_product_markets, ["company", "region"], "revenue", True, 3, "smartphone"),
]


@pytest.fixture(scope="module")
def company_rows(spark, tiny):
    return documents.company_sales(spark, tiny).collect()


@pytest.mark.parametrize("report, keys, measure, ascending, most, product", COMPANY_REPORTS,
                         ids=[r[0].__name__ for r in COMPANY_REPORTS])
def test_company_reports(spark, tiny, company_rows, report, keys, measure, ascending, most, product):
    amounts = defaultdict(list)
    for r in company_rows:
        if product is None or r["product"] == product:
            amounts[tuple(r[k] for k in keys)].append(r[measure])
    totals = {k: math.fsum(known) if (known := [v for v in values if v is not None]) else None
              for k, values in amounts.items()}
    best = sorted(totals.values(), key=lambda v: (v is None, 0 if v is None else v if ascending else -v))[:most]
    got = report(spark, tiny).collect()
    assert got and [r[-1] for r in got] == pytest.approx(best)
    assert [r[-1] for r in got] == pytest.approx([totals[tuple(r)[:-1]] for r in got])


def test_cheapest_product_and_weakest_countries(spark, tiny):
    sales = documents.customer_sales(spark, tiny).collect()
    cheapest = documents.cheapest_product(spark, tiny).first()
    assert cheapest.priceperunit == min(r.priceperunit for r in sales if r.priceperunit is not None)
    totals = defaultdict(float)
    for r in sales:
        totals[r.country] += r.totalsales or 0
    got = documents.bottom_countries_by_sales(spark, tiny).collect()
    assert [r.total_sales for r in got] == pytest.approx(sorted(totals.values())[:5])
