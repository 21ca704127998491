"""Landed JSON documents: the semi-structured document table and its flattenings.

``json_landing`` holds one JSON text per landed line. Customer sales files
hold flat purchases, company sales files nested company/region/product
totals, and country files one JSON array of countries per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import run_clock
from strata.functions.json import json_elements, json_entries, json_text, json_value
from strata.operators import quality as Q
from strata.session import run_folder
from strata.sources.files import load_json, write_files
from strata.sources.landing import read_table, table_stream
from strata.sources.sinks import write_table
from strata.streaming.jobs import FileOnceIngest

CUSTOMER_SALES_PREFIX = "customer_sales_"
COMPANY_SALES_PREFIX = "company_sales_"

# Flat purchase fields and their types.
CUSTOMER_SALES_FIELDS = {
    "customerid": "long", "name": "string", "email": "string", "region": "string",
    "country": "string", "productname": "string", "productbrand": "string",
    "quantity": "long", "priceperunit": "double", "totalsales": "double",
    "purchasemode": "string", "modeofpayment": "string", "purchasedate": "date",
}


def parse_documents(landed: DataFrame) -> DataFrame:
    """One VARIANT document per landed line; text that is not JSON fails the job."""
    return landed.withColumn("doc", F.parse_json("doc"))


def document_text(docs: DataFrame) -> DataFrame:
    """Documents written back as compact JSON with sorted keys (JSON null kept)."""
    return docs.select("file_name", "line_no", F.to_json("doc").alias("doc_text"), "landed_at")


def document_checks(docs: DataFrame) -> DataFrame:
    text = docs.select(F.to_json("doc").alias("doc_text"))
    return Q.check_report(text, [Q.not_null("doc_not_null", "doc_text"),
                                 Q.unique("doc_unique", ["doc_text"], skip_null_keys=True)])


def json_document_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload of the document table from JSON files, which stay in place."""
    root = run_folder(spark, "documents")
    landed = read_table(spark, folder, "json_landing")
    one_line = F.translate("doc", "\r\n", "  ").alias("doc")  # JSON strings hold no bare line ends
    write_files(landed.select(one_line, "file_name", "line_no", "landed_at"), f"{root}/files", "file_name", "line_no", "landed_at")
    docs = load_json(spark, f"{root}/files", f"{root}/documents").withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    Q.warn_on_failures(document_checks(docs))
    return document_text(docs)


def json_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The document table after streaming every landed file in once."""
    ingest = FileOnceIngest(spark, f"{run_folder(spark, 'documents')}/documents_stream",
                            "file_name", "landed_at", transform=parse_documents)
    ingest.start(table_stream(spark, folder, "json_landing"))
    return document_text(ingest.read())


def _docs_with_prefix(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    landed = read_table(spark, folder, "json_landing").where(F.col("file_name").startswith(prefix))
    return parse_documents(landed)


# ---------------------------------------------------------------- customer sales


def flatten_customer_sales(docs: DataFrame) -> DataFrame:
    """Thirteen typed purchase columns read from top-level keys (case-sensitive)."""
    return docs.select("file_name", "line_no",
                       *[json_value("doc", f"$.{k}", kind).alias(k)
                         for k, kind in CUSTOMER_SALES_FIELDS.items()])


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_customer_sales(_docs_with_prefix(spark, folder, CUSTOMER_SALES_PREFIX))


def customer_sales_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return customer_sales(spark, folder)


def _sales_by(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return customer_sales(spark, folder).groupBy(key).agg(F.sum("totalsales").alias("total_sales"))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return _sales_by(spark, folder, "region").orderBy(F.col("total_sales").desc_nulls_last())


def sales_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return _sales_by(spark, folder, "productbrand").orderBy(F.col("total_sales").asc_nulls_last())


def largest_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return (customer_sales(spark, folder).where(F.col("totalsales").isNotNull())
            .orderBy(F.col("totalsales").desc()).select("name", "totalsales").limit(1))


def cheapest_product(spark: SparkSession, folder: str) -> DataFrame:
    return (customer_sales(spark, folder).where(F.col("priceperunit").isNotNull())
            .orderBy(F.col("priceperunit").asc())
            .select("productname", "productbrand", "priceperunit").limit(1))


def top_products_by_sales(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return (_sales_by(spark, folder, "productname")
            .orderBy(F.col("total_sales").desc_nulls_first()).limit(k))


def bottom_countries_by_sales(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return (_sales_by(spark, folder, "country")
            .orderBy(F.col("total_sales").asc_nulls_last()).limit(k))


# ---------------------------------------------------------------- company sales


def flatten_company_sales(docs: DataFrame) -> DataFrame:
    """One row per company, region and product; parents repeat on each leaf.

    Three chained generators over the document's objects; a company without
    regions or a region without products yields nothing.
    """
    companies = docs.select("file_name", "line_no",
                            F.explode(json_entries("doc", "$.companies")).alias("company", "c"))
    regions = companies.select("*", F.explode(json_entries("c", "$.regions")).alias("region", "r"))
    products = regions.select("*", F.explode(json_entries("r", "$.products")).alias("product", "p"))
    return products.select(
        "file_name", "line_no", "company",
        json_value("c", "$.sales_period", "string").alias("sales_period"),
        json_value("c", "$.total_revenue", "double").alias("total_revenue"),
        json_value("c", "$.total_units_sold", "long").alias("total_units_sold"),
        "region",
        json_value("r", "$.total_sales", "double").alias("total_sales"),
        "product",
        json_value("p", "$.units_sold", "long").alias("units_sold"),
        json_value("p", "$.revenue", "double").alias("revenue"),
    )


def company_sales(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_company_sales(_docs_with_prefix(spark, folder, COMPANY_SALES_PREFIX))


def company_sales_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened company sales table, written."""
    return write_table(company_sales(spark, folder),
                       f"{run_folder(spark, 'documents')}/company_sales")


def _ranked(spark, folder, keys, measure, out, ascending, k=None, product=None):
    df = company_sales(spark, folder)
    if product is not None:
        df = df.where(F.col("product") == F.lit(product))
    agg = df.groupBy(*keys).agg(F.sum(measure).alias(out))
    order = F.col(out).asc_nulls_last() if ascending else F.col(out).desc_nulls_last()
    agg = agg.orderBy(order)
    return agg.limit(k) if k is not None else agg


def top_companies_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder, ["company"], "revenue", "total_revenue", False, 3)


def bottom_regions_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder, ["region"], "units_sold", "total_units", True, 2)


def top_product_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder, ["product"], "revenue", "total_revenue", False, 1)


def bottom_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder, ["product"], "units_sold", "total_units", True, 5)


def product_units_by_region(spark: SparkSession, folder: str, product: str = "laptop") -> DataFrame:
    return _ranked(spark, folder, ["region"], "units_sold", "total_units", False, product=product)


def weakest_product_markets(spark: SparkSession, folder: str,
                            product: str = "smartphone") -> DataFrame:
    return _ranked(spark, folder, ["company", "region"], "revenue", "total_revenue", True, 3,
                   product=product)
