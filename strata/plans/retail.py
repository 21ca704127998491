"""Retail star schema: weekly store-department sales with store and date dimensions.

Bronze tables are the landed CSV lines (all text, with file lineage). Silver
types them. Gold holds a date dimension and a store-department dimension,
both upserted, and a weekly fact kept as SCD2 versions detected by a row hash.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import date_key, run_clock
from strata.functions.hashing import row_hash
from strata.functions.parsing import (
    plain_number, rounded_whole, strict_date, strict_long, try_boolean,
)
from strata.operators import quality as Q
from strata.operators.aggregate import any_true
from strata.operators.history import changed_rows, scd2_hash_apply
from strata.operators.incremental import (
    fit_columns, high_water_filter, high_water_mark, merge_upsert, running_high_water,
)
from strata.operators.relational import latest_per_key
from strata.session import run_folder
from strata.sources.landing import read_table
from strata.sources.sinks import PartitionedTable, VersionedTable, path_exists, write_table

# Run times of the standard builds.
AS_OF = "2026-06-01 00:00:00"
FIRST_RUN_AS_OF = "2025-07-01 00:00:00"

LINEAGE = ("source_file_name", "source_file_row_number")
FACT_KEYS = ("date_id", "store_id", "dept_id")
# Measures fingerprinted by the fact's row hash, in hash order.
FACT_HASH_COLUMNS = ("store_size", "store_weekly_sales", "fuel_price", "store_temperature",
                     "unemployment", "cpi", "markdown1", "markdown2", "markdown3",
                     "markdown4", "markdown5")
FEATURE_MEASURES = {"store_temperature": "temperature", "fuel_price": "fuel_price",
                    "cpi": "cpi", "unemployment": "unemployment",
                    "markdown1": "markdown_1", "markdown2": "markdown_2",
                    "markdown3": "markdown_3", "markdown4": "markdown_4",
                    "markdown5": "markdown_5"}


def _newest_first() -> list[Column]:
    return [F.col("loaded_at").desc_nulls_last(), F.col("source_file_name").desc_nulls_last(),
            F.col("source_file_row_number").desc_nulls_last()]


# ---------------------------------------------------------------- silver


def sales_silver(bronze: DataFrame, as_of: Column) -> DataFrame:
    """Typed weekly sales lines; one row per bronze row.

    Ids and dates are strict (bad text fails the job); sales are rounded to a
    whole number and kept as DECIMAL(18,2); holiday flags accept the usual
    spellings. ``loaded_at`` is kept for deduplication downstream.
    """
    return bronze.select(
        strict_long("store_id").alias("store_id"),
        strict_long("department_id").alias("department_id"),
        strict_date("report_date").alias("report_date"),
        rounded_whole(plain_number("weekly_sales"), "decimal(18,2)").alias("weekly_sales"),
        try_boolean("is_holiday").alias("is_holiday"),
        *LINEAGE, "loaded_at",
        as_of.alias("insert_dts"), as_of.alias("update_dts"),
    )


def stores_silver(bronze: DataFrame) -> DataFrame:
    """Typed store attributes; the type text is kept exactly as landed."""
    return bronze.select(
        strict_long("store_id").alias("store_id"),
        F.col("store_type"),
        rounded_whole(plain_number("store_size"), "bigint").alias("store_size"),
        *LINEAGE, "loaded_at",
    )


def _feature_measures() -> list[Column]:
    return [strict_long("store_id").alias("store_id"), strict_date("report_date").alias("report_date"),
            rounded_whole(plain_number("temperature")).alias("temperature"),
            rounded_whole(plain_number("fuel_price")).alias("fuel_price")]


def features_silver(bronze: DataFrame) -> DataFrame:
    """Typed weekly store features; markdowns, CPI, unemployment and holiday stay text."""
    return bronze.select(
        *_feature_measures(), "markdown_1", "markdown_2", "markdown_3", "markdown_4", "markdown_5",
        "cpi", "unemployment", "is_holiday", *LINEAGE, "loaded_at",
    )


# What the merged features table takes from its source; it was made before markdowns were recorded.
MERGED_FEATURES = ("store_id", "report_date", "temperature", "fuel_price", "cpi", "unemployment", "is_holiday")


def merge_features(table: VersionedTable, batch: DataFrame, as_of: Column) -> DataFrame:
    """Merge one load of raw store features into ``table``, one row per store and week.

    Source columns that the table lacks are ignored. A load without one of the
    table's own columns fails, and the table stays as it was.
    """
    fitted = fit_columns(batch, [*MERGED_FEATURES, *LINEAGE, "loaded_at"])
    typed = fitted.select(*_feature_measures(), *MERGED_FEATURES[4:], *LINEAGE, "loaded_at")
    keys = ["store_id", "report_date"]
    latest = latest_per_key(typed.dropna(subset=keys), keys, _newest_first()).select(*MERGED_FEATURES)
    current = table.read()
    if current is None:
        return table.commit(latest.select("*", as_of.alias("insert_dts"), as_of.alias("update_dts")))
    return table.commit(merge_upsert(current, latest, keys, as_of))


def store_features_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The merged features table after every load, in load order."""
    raw = read_table(spark, folder, "store_features_raw")
    table = VersionedTable(spark, f"{run_folder(spark, 'retail')}/features_merged")
    for load in raw.select("loaded_at").distinct().orderBy("loaded_at").collect():
        time = F.lit(load["loaded_at"]).cast("timestamp_ntz")
        merge_features(table, raw.where(F.col("loaded_at") == time), time)
    merged = table.read()
    return merged if merged is not None else merge_features(table, raw, F.lit(None).cast("timestamp_ntz"))


def silver_checks(sales: DataFrame) -> DataFrame:
    return Q.check_report(sales, [Q.not_null("sales_store_id_not_null", "store_id"),
                                  Q.not_null("sales_department_id_not_null", "department_id"),
                                  Q.not_null("sales_report_date_not_null", "report_date")],
                          fail_status="fail")


# ---------------------------------------------------------------- gold: dimensions


def date_dim_batch(sales: DataFrame) -> DataFrame:
    """One row per sales date: its yyyyMMdd key and whether any line calls it a holiday."""
    return (sales.where(F.col("report_date").isNotNull())
            .groupBy("report_date")
            .agg(any_true("is_holiday").alias("is_holiday"))
            .select(date_key("report_date").alias("date_id"), "report_date", "is_holiday"))


def upsert_date_dim(target: DataFrame | None, sales: DataFrame, as_of: Column) -> DataFrame:
    """Next state of the date dimension: every sales date upserted on ``date_id``,
    keeping each existing date's first ``insert_date``."""
    batch = date_dim_batch(sales)
    if target is None:
        return batch.withColumn("insert_date", as_of).withColumn("update_date", as_of)
    return merge_upsert(target, batch, ["date_id"], as_of, "insert_date", "update_date")


def latest_stores(stores: DataFrame) -> DataFrame:
    """Each store's newest attributes (by load time, then file, then line)."""
    return latest_per_key(stores, ["store_id"], _newest_first())


def store_dim_batch(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per (store, department) that sells, with the store's latest type
    and size; unknown stores keep NULL attributes."""
    pairs = sales.select("store_id", F.col("department_id").alias("dept_id")).distinct()
    attrs = latest_stores(stores).select("store_id", "store_type", "store_size")
    return pairs.join(attrs, "store_id", "left")


def upsert_store_dim(target: DataFrame | None, sales: DataFrame, stores: DataFrame,
                     as_of: Column) -> DataFrame:
    """Next state of the store dimension, upserted on (store_id, dept_id)."""
    batch = store_dim_batch(sales, stores)
    cols = ["store_id", "dept_id", "store_type", "store_size", "insert_date", "update_date"]
    if target is None:
        return batch.withColumn("insert_date", as_of).withColumn("update_date", as_of).select(*cols)
    return merge_upsert(target, batch, ["store_id", "dept_id"], as_of,
                        "insert_date", "update_date", null_keys_match=True).select(*cols)


# ---------------------------------------------------------------- gold: fact


def fact_batch(sales: DataFrame, stores: DataFrame, features: DataFrame) -> DataFrame:
    """One row per (date_id, store_id, dept_id) with the eleven tracked measures.

    Sales, features and stores are each reduced to their newest line per
    business key. Sales are shuffled once by (store, date), which serves both
    their deduplication and the join with features. Stores come last: adaptive
    execution broadcasts them if they measure small, and splits busy stores if
    not. A sale needs a known store and a date, whose ``date_id`` follows from
    the date itself; features are optional.
    """
    dated = sales.where(F.col("report_date").isNotNull()).repartition("store_id", "report_date")
    s = latest_per_key(dated, ["store_id", "report_date", "department_id"], _newest_first())
    f = latest_per_key(features, ["store_id", "report_date"], _newest_first())
    f = f.select("store_id", "report_date",
                 *[rounded_whole(plain_number(F.col(src).cast("string"))).alias(dst)
                   for dst, src in FEATURE_MEASURES.items()])
    st = latest_stores(stores).select("store_id", "store_size")
    joined = s.join(f, ["store_id", "report_date"], "left").join(st, "store_id", "inner")
    return joined.select(
        date_key("report_date").alias("date_id"), "store_id", F.col("department_id").alias("dept_id"), "store_size",
        F.col("weekly_sales").cast("decimal(38,0)").alias("store_weekly_sales"),
        "fuel_price", "store_temperature", "unemployment", "cpi",
        "markdown1", "markdown2", "markdown3", "markdown4", "markdown5")


FACT_COLUMNS = ["date_id", "store_id", "dept_id", "store_size", "store_weekly_sales",
                "fuel_price", "store_temperature", "unemployment", "cpi", "markdown1",
                "markdown2", "markdown3", "markdown4", "markdown5", "vrsn_start_date",
                "vrsn_end_date", "insert_date", "update_date", "row_hash"]


def apply_fact_run(history: DataFrame | None, batch: DataFrame, as_of: Column, only_changes: bool = False) -> DataFrame:
    """Next state of the versioned fact: close changed versions, open new ones,
    in one result so they are written together under one timestamp."""
    if history is None:
        return (batch.withColumn("vrsn_start_date", as_of)
                .withColumn("vrsn_end_date", F.lit(None).cast("timestamp_ntz"))
                .withColumn("insert_date", as_of).withColumn("update_date", as_of)
                .withColumn("row_hash", row_hash(FACT_HASH_COLUMNS))
                .select(*FACT_COLUMNS))
    return scd2_hash_apply(history.select(*FACT_COLUMNS), batch, list(FACT_KEYS),
                           FACT_HASH_COLUMNS, as_of, only_changes=only_changes).select(*FACT_COLUMNS)


def gold_checks(date_dim: DataFrame, store_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The gold-layer tests, one row each: test_name, failures, status."""
    parts = [
        Q.check_report(date_dim, [Q.not_null("date_dim_date_id_not_null", "date_id")], "fail"),
        Q.check_report(store_dim, [
            Q.not_null("store_dim_store_id_not_null", "store_id"),
            Q.not_null("store_dim_dept_id_not_null", "dept_id"),
            Q.not_null("store_dim_insert_date_not_null", "insert_date"),
            Q.not_null("store_dim_update_date_not_null", "update_date"),
            Q.unique("store_dim_store_dept_unique", ["store_id", "dept_id"])], "fail"),
        Q.check_report(fact, [
            Q.not_null("fact_date_id_not_null", "date_id"),
            Q.not_null("fact_store_id_not_null", "store_id"),
            Q.not_null("fact_dept_id_not_null", "dept_id"),
            Q.unique("fact_version_unique",
                     ["date_id", "store_id", "dept_id", "vrsn_start_date"])], "fail"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", "failures", "status")


# ---------------------------------------------------------------- the build


class RetailWarehouse:
    """The retail layers of one warehouse folder, built run by run.

    Bronze and silver are fully rebuilt on every run; the dimensions are
    versioned tables whose next state is computed from their last committed
    one. The fact is partitioned by month, and a run replaces only the months in
    which a row is new or changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.date_dim = VersionedTable(spark, f"{self.root}/gold/date_dim")
        self.store_dim = VersionedTable(spark, f"{self.root}/gold/store_dim")
        self.fact = PartitionedTable(spark, f"{self.root}/gold/weekly_fact", F.expr("date_id div 100"))

    def load_bronze(self, sales_raw: DataFrame, stores_raw: DataFrame | None = None,
                    features_raw: DataFrame | None = None) -> dict[str, DataFrame]:
        """Full reload of the bronze tables from every landed file (written concurrently)."""
        jobs = {"sales": (sales_raw, "department"), "stores": (stores_raw, "stores"),
                "features": (features_raw, "features")}
        return _concurrently({k: (lambda df=df, name=name: write_table(df, f"{self.root}/bronze/{name}"))
                              for k, (df, name) in jobs.items() if df is not None})

    def build_silver(self, bronze: dict[str, DataFrame], as_of: Column) -> dict[str, DataFrame]:
        """Typed silver tables, one independent job per table, run concurrently."""
        builders = {"sales": lambda b: sales_silver(b, as_of), "stores": stores_silver,
                    "features": features_silver}
        names = {"sales": "department", "stores": "stores", "features": "features"}
        return _concurrently({
            k: (lambda k=k: write_table(builders[k](bronze[k]), f"{self.root}/silver/{names[k]}"))
            for k in bronze})

    def build_date_dim(self, silver: dict[str, DataFrame], as_of: Column) -> DataFrame:
        return self.date_dim.commit(upsert_date_dim(self.date_dim.read(), silver["sales"], as_of))

    def build_store_dim(self, silver: dict[str, DataFrame], as_of: Column) -> DataFrame:
        return self.store_dim.commit(
            upsert_store_dim(self.store_dim.read(), silver["sales"], silver["stores"], as_of))

    def build_fact(self, silver: dict[str, DataFrame], as_of: Column) -> DataFrame:
        batch = fact_batch(silver["sales"], silver["stores"], silver["features"])
        history = self.fact.read()
        if history is None:
            return self.fact.write(apply_fact_run(None, batch, as_of))
        fresh = write_table(changed_rows(history, batch, FACT_KEYS, FACT_HASH_COLUMNS), f"{self.root}/gold/changed_facts")
        months = self.fact.parts_of(fresh)
        if not months:
            return history
        return self.fact.write(apply_fact_run(self.fact.read(months), fresh, as_of, only_changes=True))

    def run(self, sales_raw: DataFrame, stores_raw: DataFrame, features_raw: DataFrame,
            as_of: Column) -> dict[str, DataFrame]:
        """One full build: bronze, silver, both dimensions and the fact."""
        bronze = self.load_bronze(sales_raw, stores_raw, features_raw)
        silver = self.build_silver(bronze, as_of)
        dims = _concurrently({"dates": lambda: self.build_date_dim(silver, as_of),
                              "stores": lambda: self.build_store_dim(silver, as_of)})
        dates, stores = dims["dates"], dims["stores"]
        fact = self.build_fact(silver, as_of)
        return {"silver_sales": silver["sales"], "date_dim": dates,
                "store_dim": stores, "fact": fact}


def _concurrently(tasks: dict) -> dict:
    """Run independent Spark jobs from separate threads so their stages share
    the cluster instead of queueing; returns each task's result by key."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def _raw(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "dept_sales_raw"),
            read_table(spark, folder, "store_info_raw"),
            read_table(spark, folder, "store_features_raw"))


def _loaded_before(df: DataFrame, cutoff: str) -> DataFrame:
    return df.where(F.col("loaded_at") < run_clock(cutoff))


# ---------------------------------------------------------------- jobs


def dept_sales_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reload and typed silver sales table, with its not-null checks run."""
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    bronze = wh.load_bronze(read_table(spark, folder, "dept_sales_raw"))
    silver = wh.build_silver(bronze, run_clock(AS_OF))["sales"]
    Q.warn_on_failures(silver_checks(silver))
    return silver.drop("loaded_at")


def store_info_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reload and typed silver stores table."""
    root = run_folder(spark, "retail")
    bronze = write_table(read_table(spark, folder, "store_info_raw"), f"{root}/bronze/stores")
    return write_table(stores_silver(bronze), f"{root}/silver/stores")


def store_features_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze reload and typed silver features table."""
    root = run_folder(spark, "retail")
    bronze = write_table(read_table(spark, folder, "store_features_raw"), f"{root}/bronze/features")
    return write_table(features_silver(bronze), f"{root}/silver/features")


def retail_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension after one build into an empty target."""
    as_of = run_clock(AS_OF)
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    silver = wh.build_silver(wh.load_bronze(read_table(spark, folder, "dept_sales_raw")), as_of)
    dates = wh.build_date_dim(silver, as_of)
    Q.warn_on_failures(Q.check_report(dates, [Q.not_null("date_id_not_null", "date_id")], "fail"))
    return dates


def retail_store_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The store-department dimension after one build into an empty target."""
    as_of = run_clock(AS_OF)
    sales_raw, stores_raw, _ = _raw(spark, folder)
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    silver = wh.build_silver(wh.load_bronze(sales_raw, stores_raw), as_of)
    dim = wh.build_store_dim(silver, as_of)
    Q.warn_on_failures(Q.check_report(dim, [
        Q.not_null("store_id_not_null", "store_id"), Q.not_null("dept_id_not_null", "dept_id"),
        Q.unique("store_dept_unique", ["store_id", "dept_id"])], "fail"))
    return dim


def retail_weekly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the versioned weekly fact (layers built in order)."""
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    built = wh.run(*_raw(spark, folder), run_clock(AS_OF))
    Q.warn_on_failures(gold_checks(built["date_dim"], built["store_dim"], built["fact"]))
    return built["fact"]


def retail_weekly_fact_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after two runs: one over rows landed before mid-2025, one over all."""
    sales_raw, stores_raw, features_raw = _raw(spark, folder)
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    wh.run(_loaded_before(sales_raw, FIRST_RUN_AS_OF), _loaded_before(stores_raw, FIRST_RUN_AS_OF),
           _loaded_before(features_raw, FIRST_RUN_AS_OF), run_clock(FIRST_RUN_AS_OF))
    return wh.run(sales_raw, stores_raw, features_raw, run_clock(AS_OF))["fact"]


def retail_gold_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold tables and report every gold-layer test."""
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    built = wh.run(*_raw(spark, folder), run_clock(AS_OF))
    return gold_checks(built["date_dim"], built["store_dim"], built["fact"])


def retail_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end build of the star schema; returns every layer's test results."""
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    built = wh.run(*_raw(spark, folder), run_clock(AS_OF))
    report = silver_checks(built["silver_sales"]).select("test_name", "failures", "status")
    return report.unionByName(gold_checks(built["date_dim"], built["store_dim"], built["fact"]))


def year_over_year(fact: DataFrame, store_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per store and week: sales of all departments against the week 364 days before.

    The fact is summed before it meets the dimensions. The earlier week is
    looked up by its date, so gaps do not shift the comparison. Fact rows with
    a NULL key do not count; growth needs earlier sales above 0.
    """
    weekly = (fact.dropna(subset=list(FACT_KEYS)).groupBy("store_id", "date_id")
              .agg(F.count(F.lit(1)).alias("departments"),
                   F.sum("store_weekly_sales").cast("decimal(38,0)").alias("sales")))
    types = store_dim.groupBy("store_id").agg(F.max("store_type").alias("store_type"))
    a_year_ago = (Window.partitionBy("store_id").orderBy(F.unix_date("report_date")).rangeBetween(-364, -364))
    before = F.col("sales_year_ago")
    return (weekly.join(date_dim.select("date_id", "report_date", "is_holiday"), "date_id")
            .join(types, "store_id", "left")
            .withColumn("sales_year_ago", F.max("sales").over(a_year_ago))
            .select("store_id", "report_date", "store_type", "is_holiday", "departments", "sales", "sales_year_ago",
                    F.when(before > 0, (F.col("sales") - before).cast("double") / before.cast("double")).alias("growth")))


def retail_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales per store against the year before, read from a freshly built star schema."""
    wh = RetailWarehouse(spark, run_folder(spark, "retail"))
    built = wh.run(*_raw(spark, folder), run_clock(AS_OF))
    return year_over_year(built["fact"], built["store_dim"], built["date_dim"])


def high_water_appends(sales: DataFrame, run_col: str = "loaded_at") -> DataFrame:
    """Rows a high-water append job admits when run once per ``run_col`` value in order.

    Each run appends its rows whose report date is after the greatest date
    already in the target (all rows while the target has no date). The mark
    a run sees is derived for all runs at once from the per-run maxima (a
    table with one row per run), so the admitted rows come out of one pass
    instead of one job per run. ``insert_dts`` is the run's time.
    """
    marks = running_high_water(sales, run_col, "report_date")
    admitted = (sales.join(marks, run_col)
                .where(F.col("_mark").isNull() | (F.col("report_date") > F.col("_mark"))))
    return admitted.select("store_id", "department_id", "report_date", "weekly_sales", "is_holiday",
                           *LINEAGE, F.col(run_col).alias("insert_dts"))


def append_run(spark: SparkSession, target_path: str, batch: DataFrame, run_time) -> None:
    """One run of the high-water append: admit the batch's rows after the
    target's mark (all rows into an empty target) and append them; an empty
    batch appends nothing."""
    target = spark.read.parquet(target_path) if path_exists(spark, target_path) else None
    rows = high_water_filter(batch, high_water_mark(target, "report_date"), "report_date")
    rows = rows.select("store_id", "department_id", "report_date", "weekly_sales", "is_holiday",
                       *LINEAGE, F.lit(run_time).cast("timestamp_ntz").alias("insert_dts"))
    if not rows.isEmpty():
        rows.write.mode("append").parquet(target_path)


def dept_sales_high_water_append(spark: SparkSession, folder: str) -> DataFrame:
    """The target after one append run per distinct load time, written append-only."""
    sales = sales_silver(read_table(spark, folder, "dept_sales_raw"), run_clock(AS_OF))
    target = f"{run_folder(spark, 'retail')}/sales_high_water"
    high_water_appends(sales).write.mode("append").parquet(target)
    return spark.read.parquet(target)
