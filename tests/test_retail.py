"""The two-run versioned fact, and the star schema's data tests, against builds in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from strata.plans import retail
from tests.helpers import duckdb_rows, norm_rows

FACT_SQL = (Path(retail.__file__).parent / "retail_weekly_fact.sql").read_text()
RAW = ("dept_sales_raw", "store_info_raw", "store_features_raw")


def _batch(folder, cutoff=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        where = f" WHERE loaded_at < TIMESTAMP '{cutoff}'" if cutoff else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet'){where}")
    res = con.execute(FACT_SQL)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def test_rerun_closes_changed_versions(spark, tiny):
    first = {(r["date_id"], r["store_id"], r["dept_id"]): r for r in _batch(tiny, retail.FIRST_RUN_AS_OF)}
    second = {(r["date_id"], r["store_id"], r["dept_id"]): r for r in _batch(tiny)}
    import datetime as dt
    t1 = dt.datetime.fromisoformat(retail.FIRST_RUN_AS_OF)
    t2 = dt.datetime.fromisoformat(retail.AS_OF)
    expected = []
    for key, row in first.items():
        new = second.get(key)
        if new is None or new["row_hash"] == row["row_hash"]:
            expected.append({**row, "vrsn_start_date": t1, "insert_date": t1, "update_date": t1})
        else:
            expected.append({**row, "vrsn_start_date": t1, "vrsn_end_date": t2,
                             "insert_date": t1, "update_date": t1})
            expected.append(new)
    expected += [r for k, r in second.items() if k not in first]
    got = retail.retail_weekly_fact_rerun(spark, tiny)
    cols = got.columns
    assert norm_rows(got.collect()) == norm_rows([tuple(r[c] for c in cols) for r in expected])
    opens = got.where("vrsn_end_date IS NULL").groupBy("date_id", "store_id", "dept_id").count()
    assert opens.where("count <> 1").count() == 0


def _failures(folder):
    """The gold and silver tests' failures, counted in plain Python over tables that DuckDB builds."""
    tables = {}
    for name in ("dept_sales_silver", "retail_date_dim", "retail_store_dim", "retail_weekly_fact"):
        cols, rows = duckdb_rows((Path(retail.__file__).parent / f"{name}.sql").read_text(), folder)
        tables[name] = [dict(zip(cols, r)) for r in rows]

    def nulls(table, column):
        return sum(row[column] is None for row in tables[table])

    def repeated(table, *columns):
        keys = Counter(tuple(row[c] for c in columns) for row in tables[table])
        return sum(n > 1 for n in keys.values())

    silver = {f"sales_{c}_not_null": nulls("dept_sales_silver", c) for c in ("store_id", "department_id", "report_date")}
    gold = {"date_dim_date_id_not_null": nulls("retail_date_dim", "date_id"),
            **{f"store_dim_{c}_not_null": nulls("retail_store_dim", c) for c in ("store_id", "dept_id", "insert_date", "update_date")},
            "store_dim_store_dept_unique": repeated("retail_store_dim", "store_id", "dept_id"),
            **{f"fact_{c}_not_null": nulls("retail_weekly_fact", c) for c in ("date_id", "store_id", "dept_id")},
            "fact_version_unique": repeated("retail_weekly_fact", "date_id", "store_id", "dept_id", "vrsn_start_date")}
    return silver, gold


@pytest.mark.parametrize("rows", ["tiny", "odd"])
def test_reports_of_the_star_build(spark, request, rows):
    folder = request.getfixturevalue(rows)
    silver, gold = _failures(folder)
    assert any({**silver, **gold}.values()) == (rows == "odd")
    for job, expected in ((retail.retail_gold_checks, gold), (retail.retail_star_build, {**silver, **gold})):
        got = job(spark, folder).collect()
        assert len(got) == len(expected) and {r["test_name"]: r["failures"] for r in got} == expected
        assert all((r["status"] == "pass") == (r["failures"] == 0) for r in got)
