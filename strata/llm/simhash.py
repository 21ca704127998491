"""Near-duplicate groups by SimHash fingerprints a few bits apart.

A text's words (runs of anything but ASCII white space, A-Z lower-cased) form
shingles; each shingle is hashed with XXH64, and a fingerprint bit is set when
more than half of the hashes have it. Two texts are linked when their
fingerprints differ in at most ``max_bits`` bits.

Linked pairs are found by deletion-variant signatures. With 64 bits cut into
``max_bits // 2 + 1`` segments, two linked fingerprints differ by at most one
bit in some segment. So each fingerprint is indexed under every segment with
each single bit of it blanked; equality joins on these signatures meet every
linked pair, and the bit distance verifies it. For an even ``max_bits``, two
differing bits in every other segment leave none for the last, so the last
segment is indexed once, as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graph import component_labels
from strata.llm.tables import map_batches, read_table, stored

HASH_SEED = 42
BITS = 64
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text; 0 if it is null or has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, bits) of every row: a hash of its exact text, and its fingerprint as a signed 64-bit integer."""
    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits, pa.int64())], ["doc_id", "text_key", "bits"])

    source = docs.select(*_row_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    return map_batches(source, fn, "doc_id long, text_key long, bits long")


def _row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """What tells rows apart that share an id."""
    return F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(text_col).cast("string")).alias("text_key")


def signature_masks(max_bits: int) -> list[int]:
    """The bits each signature keeps, as signed integers; linked fingerprints agree on those of at least one.

    A segment with single bits blanked has many signatures by which strangers
    can meet, so it is wider than one kept whole.
    """
    count, last_whole = max_bits // 2 + 1, max_bits % 2 == 0
    edges = [4 * BITS * i // (4 * count - last_whole) for i in range(count)] + [BITS]
    segments = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    whole = [segments.pop()] if last_whole else []
    blanked = [segment ^ 1 << bit for segment in segments for bit in range(BITS) if segment >> bit & 1]
    return [_signed(mask) for mask in blanked + whole]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def signatures(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(bits, rest, slot, copies): what each signature, numbered by ``slot``, keeps of each fingerprint.

    Fingerprints equal in a segment share the rows of all its bits, so a segment
    with bits blanked needs no further row as a whole.
    """
    masks = F.array(*map(F.lit, signature_masks(max_bits)))
    return distinct.select("bits", "copies", F.posexplode(masks).alias("slot", "mask")).select(
        "bits", F.col("bits").bitwiseAND(F.col("mask")).alias("rest"), "slot", "copies")


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def fingerprint_groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(bits, component): the exact groups of ``distinct`` (bits, copies) under links of at most ``max_bits``.

    The pairs within a group are never listed. First each fingerprint is linked
    to at most two leaders that share a signature with it: one with the most
    copies, one with the least value. That joins all but a few members of a
    large group. Then fingerprints that share a signature but are in different
    groups so far are compared, only those outside the signature's largest
    group being looked up, and each link found joins two groups.
    """
    place = ["slot", "rest"]
    signed = signatures(distinct, max_bits).repartition(*place)
    leaders = signed.groupBy(*place).agg(F.max_by("bits", "copies").alias("common"), F.min("bits").alias("least"),
                                         F.max("bits").alias("last"), F.count("*").alias("n"))
    # two strangers that meet by chance need no further look
    leaders = leaders.where((F.col("n") > 2) | (F.col("n") == 2) & _near("least", "last", max_bits)).drop("last", "n")
    # keeps all columns, so that the join reads the shuffle from which the leaders were taken
    shared = stored(signed.join(leaders, place), "simhash")
    linked = shared.groupBy("bits").agg(*(F.min(F.when(_near("bits", c, max_bits) & (F.col("bits") != F.col(c)), F.col(c))).alias(c)
                                          for c in ("common", "least")))
    to_leaders = linked.select("bits", F.explode(F.array("common", "least")).alias("leader")).where("leader is not null")
    first = component_labels(to_leaders.select(
        F.least("bits", "leader").alias("a"), F.greatest("bits", "leader").alias("b")).distinct(), "simhash")

    sized = first.join(first.groupBy("component").agg(F.count("*").alias("size")), "component")
    members = stored(shared.select("bits", *place).join(sized, F.col("bits") == F.col("node"), "left").select(
        "bits", *place, F.coalesce("component", "bits").alias("component"), F.coalesce("size", F.lit(0)).alias("size")), "simhash")
    mixed = members.groupBy(*place).agg(F.max_by("component", "size").alias("largest"), F.min("component").alias("least"),
                                        F.max("component").alias("last")).where("least < last").select(*place, "largest")
    outside = members.join(mixed, place).where("component != largest").select(
        *place, F.col("bits").alias("other_bits"), F.col("component").alias("other"))
    met = outside.join(members, place).where((F.col("other") != F.col("component")) & _near("other_bits", "bits", max_bits))
    joined = component_labels(met.select(
        F.least("other", "component").alias("a"), F.greatest("other", "component").alias("b")).distinct(), "simhash")

    early = distinct.select("bits").join(first, F.col("bits") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "bits").alias("early"))
    return early.join(joined, F.col("early") == F.col("node"), "left").select("bits", F.coalesce("component", "early").alias("component"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_key, bits, component_id, first_row) for every row; ``first_row`` is the least key of its group."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stored(prints.groupBy("bits").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("least_row"), F.count("*").alias("copies")), "simhash")
    grouped = stored(distinct.join(fingerprint_groups(distinct.select("bits", "copies"), max_bits), "bits"), "simhash")
    smallest = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"), F.min("least_row").alias("first_row"))
    by_bits = grouped.join(smallest, "component").select("bits", "component_id", "first_row")
    return prints.join(by_bits, "bits")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, bits, component_id) for every row: its fingerprint and group.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null, empty and blank texts share the fingerprint 0. Repeated
    rows fall into one group. Rows with a null id take part as links and get
    the smallest known id of their group, or null if it has none. An empty
    table gives an empty result.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select("doc_id", "bits", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Exactly one row of ``docs`` for each near-duplicate group: that with the smallest id.

    As in any ascending order, a null id comes first. Where the id is used for
    several texts of the group, a hash of the text decides; of rows that repeat
    both, any one stays.
    """
    is_first = F.struct("doc_id", "text_key").eqNullSafe(F.col("first_row"))
    rows = stored(_grouped(docs, id_col, text_col, shingle_words, max_bits).select("doc_id", "text_key", is_first.alias("first")), "simhash")
    by_id = rows.groupBy(F.col("doc_id").alias("__id")).agg(F.max("first").alias("shared"), F.count("*").alias("n"))
    # ids of which no row stays, and those of several rows, which are looked at one by one
    taken = stored(by_id.where("not shared or n > 1").select("__id", "shared"), "simhash")
    own_id, own_text = _row_key(id_col, text_col)
    same_id = own_id.eqNullSafe(F.col("__id"))
    single, shared = docs.join(taken.select("__id"), same_id, "left_anti"), taken.where("shared").select("__id")
    if shared.isEmpty():
        return single
    keys = rows.where("first").join(shared, F.col("doc_id").eqNullSafe(F.col("__id"))).select(
        "__id", F.col("text_key").alias("__text_key")).distinct()
    again = docs.join(stored(keys, "simhash"), same_id & (own_text == F.col("__text_key")))
    return single.unionByName(again.dropDuplicates(["__id", "__text_key"]).drop("__id", "__text_key"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
