"""Staffing levels and year-over-year sales on small made-up rows with known results."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import retail


def test_year_over_year(spark):
    first = dt.date(2024, 1, 5)
    weeks = {d: first + dt.timedelta(days=d) for d in (0, 7, 364, 378)}
    dates = spark.createDataFrame([(i, d, i == 7) for i, d in weeks.items()], "date_id int, report_date date, is_holiday boolean")
    # Made-up sales: two departments, a NULL amount, a NULL department, and a gap a year before the last week.
    rows = [(0, 1, 1, 100), (0, 1, 2, 100), (7, 1, 1, None), (0, 1, None, 999), (364, 1, 1, 250), (378, 1, 1, 5), (364, 2, 1, 7)]
    fact = spark.createDataFrame(rows, "date_id int, store_id long, dept_id long, n long").withColumn(
        "store_weekly_sales", F.col("n").cast("decimal(38,0)"))
    stores = spark.createDataFrame([(1, 1, "A"), (1, 2, "A"), (2, 1, None)], "store_id long, dept_id long, store_type string")
    got = {(r.store_id, r.report_date): tuple(r)[2:] for r in retail.year_over_year(fact, stores, dates).collect()}
    assert got == {(1, weeks[0]): ("A", False, 2, 200, None, None), (1, weeks[7]): ("A", True, 1, None, None, None),
                   (1, weeks[364]): ("A", False, 1, 250, 200, 0.25), (1, weeks[378]): ("A", False, 1, 5, None, None),
                   (2, weeks[364]): (None, False, 1, 7, None, None)}
