"""Patient history over monthly appended change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import scd2_replay
from strata.operators.relational import latest_per_key
from strata.session import run_folder
from strata.sources.landing import read_table
from strata.sources.sinks import write_table

TRACKED = ("patient_name", "patient_contact_number", "patient_email_id", "patient_address")


def patient_versions(changes: DataFrame) -> DataFrame:
    """SCD2 versions of each patient; every append is one run, its last row per patient stands."""
    runs = latest_per_key(changes, ["created_at", "patient_id"], [F.desc("change_id")])
    return scd2_replay(runs.select("patient_id", *TRACKED, "created_at"), ["patient_id"], TRACKED, "created_at")


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history. It follows from the change rows alone, so a rerun on the same rows changes nothing."""
    versions = patient_versions(read_table(spark, folder, "patient_changes"))
    return write_table(versions.select("patient_id", *TRACKED, "valid_from", "valid_to"),
                       f"{run_folder(spark, 'patients')}/history")
