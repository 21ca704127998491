"""Customer contacts: file-once ingestion, SCD1 customer table, SCD2 contact
history, a per-country view and data tests.

Contact files arrive daily; a file can arrive late or twice. The business key
is (contactfirstname, contactlastname), compared exactly; a row with a NULL
key part never matches another row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import run_clock
from strata.functions.parsing import NULL_TOKENS_TEXT, nullify_tokens
from strata.functions.text import create_dash_concat
from strata.operators import quality as Q
from strata.operators.history import scd2_replay
from strata.operators.relational import latest_per_key
from strata.session import run_folder
from strata.sources.files import csv_stream, number_lines, with_place, write_files
from strata.sources.landing import read_table, table_stream
from strata.sources.sinks import create_view, hashed_part, write_table
from strata.streaming.jobs import FileOnceIngest, PartitionMerge

AS_OF = "2026-01-01 00:00:00"
VIEW_COUNTRY = "Renjo"
KEY = ("contactfirstname", "contactlastname")
ATTRIBUTES = ("customername", "phone", "addressline1", "addressline2", "city", "state",
              "postalcode", "country", "territory")
FIELDS = KEY + ATTRIBUTES
# The order of the fields in a contact file.
FILE_FIELDS = ATTRIBUTES + KEY
TRACKED = ("phone", "city", "addressline1")
# Accepted sales territories ('NA' is a territory, not a missing value).
TERRITORIES = ("NA", "EMEA", "APAC", "Japan")


def clean_rows(rows: DataFrame) -> DataFrame:
    """Source-table rows: the eleven fields ('NULL', 'null', '' as NULL), lineage
    and the file's arrival time as ``loaded_at``."""
    return rows.select(*[nullify_tokens(c, NULL_TOKENS_TEXT).alias(c) for c in FIELDS],
                       "source_file_name", "source_file_row_number",
                       F.col("arrived_at").alias("loaded_at"))


def taken_rows(files: DataFrame) -> DataFrame:
    """Rows of each file name's first arrival only (what the ingestion keeps)."""
    first = files.groupBy("source_file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return files.join(first, ["source_file_name", "arrived_at"], "left_semi")


def _key_known() -> Column:
    return F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()


def scd1_merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge source rows into the customer table (SCD1), order-independently.

    Per key the latest arrival wins (``loaded_at``, then line number), even
    when an older file arrives late; its attributes replace the stored ones,
    NULLs included. ``insert_dts`` is the key's first arrival and
    ``update_dts`` the winner's. Rows with a NULL key part are kept as rows
    of their own, one per file and line, however often a batch is read again.
    ``_win_file`` and ``_win_row`` say which line a row comes from.
    """
    keyed = batch.where(_key_known())
    loose = (batch.where(~_key_known())
             .select(*FIELDS, F.col("loaded_at").alias("insert_dts"),
                     F.col("loaded_at").alias("update_dts"),
                     F.col("source_file_name").alias("_win_file"),
                     F.col("source_file_row_number").alias("_win_row")))
    others = [*ATTRIBUTES, "source_file_name", "source_file_row_number", "loaded_at"]
    newest = F.max_by(F.struct(*others), F.struct("loaded_at", "source_file_row_number", "source_file_name"))
    incoming = (keyed.groupBy(*KEY).agg(newest.alias("w"), F.min("loaded_at").alias("insert_dts"))
                .select(*KEY, *[f"w.{c}" for c in ATTRIBUTES], "insert_dts", F.col("w.loaded_at").alias("update_dts"),
                        F.col("w.source_file_name").alias("_win_file"), F.col("w.source_file_row_number").alias("_win_row")))
    if current is not None:
        loose = current.where(~_key_known()).unionByName(loose)
    loose = loose.dropDuplicates(["_win_file", "_win_row"])
    if current is None:
        return incoming.unionByName(loose)
    t = current.where(_key_known()).alias("t")
    b = incoming.alias("b")
    joined = t.join(b, [F.col(f"t.{k}") == F.col(f"b.{k}") for k in KEY], "full_outer")
    t_in, b_in = F.col(f"t.{KEY[0]}").isNotNull(), F.col(f"b.{KEY[0]}").isNotNull()
    newer = ((F.col("b.update_dts") > F.col("t.update_dts"))
             | ((F.col("b.update_dts") == F.col("t.update_dts"))
                & (F.col("b._win_row") > F.col("t._win_row"))))
    take_b = b_in & (~t_in | newer)
    merged = joined.select(
        *[F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          for c in FIELDS + ("update_dts", "_win_file", "_win_row")],
        F.least(F.col("t.insert_dts"), F.col("b.insert_dts")).alias("insert_dts"))
    return merged.unionByName(loose).select(*incoming.columns)


def history(rows: DataFrame) -> DataFrame:
    """SCD2 over the taken files in arrival order, tracking phone, city and
    first address line exactly; each file is one snapshot run."""
    keyed = rows.where(_key_known())
    snaps = latest_per_key(keyed, ["source_file_name", *KEY],
                           [F.col("source_file_row_number").desc()])
    return scd2_replay(snaps.select(*FIELDS, F.col("loaded_at").alias("_run")),
                       list(KEY), list(TRACKED), "_run")


def _ingest(spark: SparkSession, folder: str, root: str) -> FileOnceIngest:
    ingest = FileOnceIngest(spark, f"{root}/contact_source", "source_file_name", "arrived_at",
                            transform=clean_rows)
    ingest.start(table_stream(spark, folder, "contact_files"))
    return ingest


def ingest_contact_files(spark: SparkSession, files: str, root: str) -> FileOnceIngest:
    """Take in the CSV files that have come to ``files/arrived_at=<time>/`` since the last call with this ``root``.

    Spark's log of the stream names the files already read, so a call opens new
    ones only; one that was sent before under the same name is left out.
    """
    ingest = FileOnceIngest(spark, f"{root}/contact_source", "source_file_name", "arrived_at",
                            transform=clean_rows, prepare=lambda batch: number_lines(
                                write_table(with_place(batch), f"{root}/parsed"), files))
    ingest.start(csv_stream(spark, files, ", ".join(f"{c} string" for c in FILE_FIELDS) + ", arrived_at timestamp_ntz"))
    return ingest


def contact_file_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only contact source table after streaming in every arrived CSV file once."""
    root = run_folder(spark, "contacts")
    landed = read_table(spark, folder, "contact_files").select(*FILE_FIELDS, "source_file_name", "source_file_row_number", "arrived_at")
    write_files(landed, f"{root}/files", "source_file_name", "source_file_row_number", "arrived_at")
    ingest = ingest_contact_files(spark, f"{root}/files", root)
    return ingest.read().select(*FIELDS, "source_file_name", "source_file_row_number", "loaded_at")


def contact_scd1_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after merging the ingested contact stream (SCD1)."""
    root = run_folder(spark, "contacts")
    ingest = _ingest(spark, folder, root)
    merge = PartitionMerge(spark, f"{root}/customer", scd1_merge, hashed_part(*KEY))
    arrived = ingest.read_stream()
    if arrived is None:
        merge.table.write(scd1_merge(None, ingest.read()))
    else:
        merge.start(arrived)
    return merge.read().select(*FIELDS, "insert_dts", "update_dts")


def customer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Name and address labels of the current customers."""
    create_dash_concat(spark)
    return contact_scd1_stream_upsert(spark, folder).selectExpr(
        "dash_concat(contactfirstname, contactlastname) AS name", "dash_concat(addressline1, city) AS address", "insert_dts")


def contact_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_rows(taken_rows(read_table(spark, folder, "contact_files")))
    return history(rows).select(*FIELDS, "valid_from", "valid_to")


def customer_country_view(spark: SparkSession, folder: str,
                          country: str = VIEW_COUNTRY) -> DataFrame:
    """A stamped copy of every contact row, and a view of one country over it."""
    copy = read_table(spark, folder, "contact_files").select(
        *FIELDS, run_clock(AS_OF).alias("insert_dts"))
    stored = write_table(copy, f"{run_folder(spark, 'contacts')}/customer_copy")
    return create_view(stored.where(F.col("country") == F.lit(country)), "customer_country_view")


def contact_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "contact_files")
    return Q.check_report(files, [
        Q.not_null("contactfirstname_not_null", "contactfirstname", "error"),
        Q.not_null("contactlastname_not_null", "contactlastname", "error"),
        Q.accepted_values("territory_accepted", "territory", TERRITORIES, "warn"),
        Q.unique("contact_key_unique_per_file",
                 ["source_file_name", "arrived_at", *KEY], "warn", skip_null_keys=True),
    ])
