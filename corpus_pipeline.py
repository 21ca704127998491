"""Turn a table of documents into token ids for training.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. Between stages the documents are written and read again, so a lost
executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.benchmark_overlap import without_benchmark_passages
from strata.llm.byte_pairs import encode_texts, rank_file, read_ranks
from strata.llm.language import in_known_language, learn_from
from strata.llm.personal_data import mask_personal_data
from strata.llm.simhash import one_per_group
from strata.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name each document's language from its text, and drop documents without text in any."""
    return in_known_language(docs, learn_from(docs), lang_col="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    clean = mask_personal_data(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level BPE ids of each document."""
    return encode_texts(docs, read_ranks(rank_file()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", mask_people),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last stage's table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
