"""Small chains of stored tables, each layer filtering the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.session import run_folder
from strata.sources.landing import read_table
from strata.sources.sinks import write_table


def layered_filter_chain(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the three chains' layers, with the chain and layer they belong to."""
    source, root = read_table(spark, folder, "layer_ids"), run_folder(spark, "layers")
    chains = {
        "starter": (source.select("id"), [F.col("id") == 1]),
        "numbers": (source.select("id").distinct(), [F.col("id") == 1]),
        "names": (source.select("name").distinct(), [F.col("name").isin("xyz", "abc"), F.col("name") == "abc"]),
    }
    rows = []
    for chain, (layer, filters) in chains.items():
        for number, keep in enumerate([F.lit(True), *filters], 1):
            layer = write_table(layer.where(keep), f"{root}/{chain}_{number}")
            if chain == "starter":
                Q.warn_on_failures(Q.check_report(layer, [
                    Q.not_null(f"layer_{number}_id_not_null", "id"), Q.unique(f"layer_{number}_id_unique", ["id"])]))
            rows.append(layer.select(F.lit(chain).alias("chain"), F.lit(number).alias("layer"), *[
                F.col(c) if c in layer.columns else F.lit(None).cast(kind).alias(c) for c, kind in (("id", "bigint"), ("name", "string"))]))
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out
