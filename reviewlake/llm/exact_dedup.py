"""Exact deduplication through an extendible-hash index on shared files.

A document's key is the SHA-256 of its text with every run of ASCII white
space replaced by one space; only keys are shuffled, never texts.  The index
holds one entry per distinct text:

* The first 60 bits of the key pick a slot of the directory.  The directory
  starts with as many slots as the average bucket fill calls for and doubles
  until no bucket is overfull; slots whose common bucket still fits share it.
* Each task owns a range of buckets.  The owner gathers what is known of each text
  and names the document that stays.
* Texts whose 60 bits collide are chained in the same bucket and told apart by all
  bytes of their keys.

A document finds its verdict the same way: its key gives the slot, the directory
gives the bucket, and the bucket's chain gives the entry.

Copies are counted within shares of the documents before they reach their bucket,
so a text that a third of all rows repeat arrives there as a few rows.  Joining the
verdicts back leaves the splitting of such a text to Spark's skew-join handling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored, text_or_empty
from reviewlake.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEY_BITS = 60
BUCKET_ENTRIES = 100_000
SHARES = 16


def normalised(name: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(name), WHITE_SPACE, " ")


def text_key(name: str = "text") -> Column:
    """SHA-256 of the normalised text in lowercase hex: equal for equal texts."""
    return F.sha2(F.encode(normalised(name), "UTF-8"), 256)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and the hash bits that address the directory."""
    return docs.select("doc_id", text_key().alias("text_sha256")).withColumn(
        "hash", F.conv(F.substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    )


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """(slot, bucket, local_depth) for each used slot, and the global depth.

    A bucket is named by its first slot.  A slot's local depth is the first
    depth at which its bucket holds at most ``bucket_entries`` entries.
    """
    start = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_entries)))
    depth = start
    while True:
        slots = entries.groupBy(slot(depth)).agg(F.count("*").alias("n"))
        if depth == KEY_BITS or slots.filter(F.col("n") > bucket_entries).isEmpty():
            break
        depth += 1
    local = F.lit(depth)
    for d in range(depth - 1, start - 1, -1):
        shared = Window.partitionBy(F.shiftright("slot", depth - d))
        local = F.when(F.sum("n").over(shared) <= bucket_entries, d).otherwise(local)
    return (
        slots.withColumn("local_depth", local).select(
            "slot",
            F.expr(f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)").alias("bucket"),
            "local_depth",
        ),
        depth,
    )


def slot(depth: int) -> Column:
    return F.shiftright("hash", KEY_BITS - depth).alias("slot")


@dataclass(frozen=True)
class Index:
    """``slots``: slot, bucket and local_depth.  ``buckets``: bucket, hash,
    text_sha256, keep_id (smallest doc_id) and group_size, one row per text."""

    slots: DataFrame
    depth: int
    buckets: DataFrame


def located(keys: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """``keys`` with the bucket that the directory names for their hash."""
    return keys.withColumn("slot", slot(depth)).join(slots.select("slot", "bucket"), "slot").drop("slot")


def build_index(prints: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> Index:
    """The index of all texts in ``prints``, written to ``path``."""
    slots, depth = directory(stored(prints.select("hash").distinct(), f"{path}/hashes"), bucket_entries)
    slots = stored(slots, f"{path}/directory")
    counted = prints.groupBy("hash", "text_sha256", F.expr(f"pmod(xxhash64(doc_id), {SHARES})").alias("share")).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    owned = located(counted, slots, depth).repartitionByRange("bucket", "hash")
    chained = owned.groupBy("bucket", "hash", "text_sha256").agg(
        F.min("first_id").alias("keep_id"), F.sum("n").alias("group_size")
    )
    return Index(slots, depth, stored(chained, f"{path}/buckets"))


def exact_duplicates(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored.  A null
    text counts as empty, and empty texts are equal to each other.  Of equal
    texts the row with the smallest doc_id stays; if that row itself is
    repeated, exactly one of its copies does.  Rows without a doc_id stay only
    if no row of their group has one (then keep_id is null and one stays).
    An empty table gives an empty result.
    """
    path = work_dir(docs.sparkSession, "exact-dedup")
    prints = stored(fingerprints(docs), f"{path}/fingerprints")
    index = build_index(prints, path, bucket_entries)
    copy = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("hash"))
    return (
        located(prints.withColumn("copy", copy), index.slots, index.depth)
        .join(index.buckets, ["bucket", "hash", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )
