"""Near-duplicate documents by MinHash and exact confirmation.

1. Each text becomes its set of distinct five-word shingles, hashed to 64
   bits.  One-permutation hashing takes the smallest hash in each of ``BINS``
   equal ranges; an empty bin borrows from a used one along the bin's own
   fixed random order (optimal densification), which two documents follow
   alike.
2. ``BAND_ROWS`` bins make one band.  Documents that agree in a band share a
   bucket.  At a similarity of 0.85 two documents miss each other in all
   bands with a probability below 1e-8.
3. A bucket yields stars instead of all pairs: each member is a candidate
   partner of ``CENTRES`` members only, so candidates grow with their number.
4. Centres may all be unlike the members that are alike.  So the documents
   whose buckets still hold several components are joined by the rarest
   shingles of their full sets, which finds every link that is left.
5. A candidate pair is linked only if the full shingle sets agree enough.

Texts with equal sets are one class from the start, so any number of copies
costs one member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored, text_or_empty
from reviewlake.operators.components import connected_components
from reviewlake.session import work_dir

SHINGLE_WORDS = 5
BAND_ROWS = 6
BANDS = 40
BINS = BAND_ROWS * BANDS
CENTRES = 2
POSTINGS = 1000  # holders of one shingle that a join task gets at once
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``LIMIT`` of them."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def shingle_hashes(text: str, words: dict, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer than ``size`` words has its whole word sequence as the only shingle.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    size = min(size, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for k in range(size):
        h = mixed(h + w[k : len(w) - size + 1 + k])
    return np.unique(h)


def probe_order(bins: int = BINS) -> np.ndarray:
    """For each bin, the fixed random order in which it borrows from others."""
    rng = np.random.default_rng(20140629)
    return np.array([rng.permutation(bins) for _ in range(bins)])


def band_keys(hashes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The band keys of a document with at least one shingle."""
    bins = len(probes)
    edges = (np.arange(bins, dtype=np.uint64)) * np.uint64(2**64 // bins)
    at = np.searchsorted(hashes, edges)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    used = np.diff(np.append(at, len(hashes))) > 0
    empty = np.flatnonzero(~used)
    if len(empty):
        order = probes[empty]
        lender = order[np.arange(len(empty)), used[order].argmax(axis=1)]
        least = least.copy()
        least[empty] = least[lender]
    rows = least.reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64) + np.uint64(1)
    for k in range(BAND_ROWS):
        keys = mixed(keys + rows[:, k])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (128 bits naming the shingle set; null if
    empty) and the band keys of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, probes = WordHashes(), probe_order()
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                sizes.append(len(hashes))
                names.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                bands.append(band_keys(hashes, probes) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the full shingle set of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [shingle_hashes(t.as_py(), words).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        sets, "doc_id long, shingles array<long>"
    )


def candidates(members: DataFrame, draw: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of a bucket's members and its centre, as
    far as they belong to different components (``x`` and ``y``) and their sizes
    allow a link.

    ``members`` has bucket, node, size and component.  The first centre
    is the bucket's smallest node; others are drawn in an order of the
    bucket's own.  Minima are combined before the shuffle, whatever the
    bucket's size.
    """
    order = F.xxhash64("bucket", "node", F.lit(draw)) if draw else F.col("node")
    member = F.struct("node", "size", "component")
    centres = members.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), member.alias("c")))["c"].alias("c"))
    return (
        members.join(centres, "bucket")
        .filter("component <> c.component")
        .filter(100 * F.least("size", "c.size") >= percent * F.greatest("size", "c.size"))
        .select(
            F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b"),
            F.least("component", "c.component").alias("x"), F.greatest("component", "c.component").alias("y"),
        )
        .distinct()
    )


def prefixes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node, size, component, shingle and rest: the first shingles of each
    document that shares a bucket with another component.

    All sets are put in one order: shingles held by a single component, then
    the others from rare to common.  Two sets that are similar enough share one
    of their first ``size - least overlap + 1`` shingles.  Those of a single
    component can't link two, so they are counted but not returned.  ``rest``
    is how many of the set's shingles come no earlier than this one.
    """
    span = (F.min("component") < F.max("component")).alias("several")
    mixed = members.groupBy("bucket").agg(span).filter("several").select("bucket")
    open_sets = (
        members.join(mixed, "bucket", "left_semi").select("node", "component").distinct()
        .join(sets.toDF("node", "shingles"), "node")
        .select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    )
    common = open_sets.groupBy("shingle").agg(F.count("*").alias("n"), span).filter("several").select("shingle", "n")
    return (
        open_sets.join(common, "shingle")
        .groupBy("node", "component", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("order"))
        .withColumn("held", F.size("order"))
        .withColumn("length", F.expr(f"held - ({percent} * size + 99) div 100 + 1"))
        .filter("length > 0")
        .select("node", "component", "size", "held", F.posexplode(F.expr("slice(order, 1, int(length))")).alias("at", "s"))
        .select("node", "component", "size", "s.shingle", (F.col("held") - F.col("at")).alias("rest"))
    )


def remaining(first: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of different components (``x`` and ``y``) that
    share one of their ``prefixes`` and may be similar enough.  The holders of a common
    shingle are dealt to several tasks."""
    shared = (
        first.groupBy("shingle")
        .agg(F.count("*").alias("n"), (F.min("component") < F.max("component")).alias("several"))
        .filter("several").select("shingle", F.expr(f"int(n div {POSTINGS} + 1)").alias("parts"))
    )
    held = first.join(shared, "shingle")
    one = held.withColumn("part", F.expr("int(pmod(xxhash64(node), parts))")).alias("x")
    other = held.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).alias("y")
    return (
        one.join(other, ["shingle", "part"])
        .filter("x.node < y.node and x.component <> y.component")
        .filter(f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.size + y.size)")
        .select(
            F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.component").alias("x"), F.col("y.component").alias("y")
        )
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 * |A and B| >= ``percent`` * |A or B| for
    their shingle sets; a component is everything reachable over links and is
    named by its smallest doc_id, whose row is kept.  Takes ``doc_id``
    (integer) and ``text``; other columns are ignored.  A null, empty or blank
    text has no shingles and is linked with nothing.  Rows that repeat a doc_id
    count as one document and share the component; a row without doc_id is
    never linked and stays, with a null component.  An empty table gives an
    empty result.
    """
    path = work_dir(docs.sparkSession, "near-dedup")
    signed = stored(signatures(docs), f"{path}/signatures")
    classes = stored(
        signed.filter("set_key is not null and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size")),
        f"{path}/classes",
    )
    slots = (
        signed.select(F.col("doc_id").alias("node"), "set_key", "bands")
        .join(classes, ["node", "set_key"])
        .select("node", "size", F.explode("bands").alias("bucket")).distinct()
    )
    shared = slots.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = stored(slots.join(shared, "bucket"), f"{path}/members")
    sets = stored(
        shingle_sets(docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"))
        .dropDuplicates(["doc_id"]),
        f"{path}/sets",
    )
    placed = members.withColumn("component", F.col("node"))
    stars = reduce(DataFrame.union, [candidates(placed, draw, percent) for draw in range(CENTRES)]).distinct()
    placed = merged(placed, stored(confirmed(stars, sets, percent), f"{path}/star-links"), f"{path}/stars")
    first = stored(prefixes(placed, sets, percent), f"{path}/prefixes")
    placed = merged(placed, stored(confirmed(remaining(first, percent), sets, percent), f"{path}/last-links"), f"{path}/last")
    named = classes.select("set_key", "node").join(placed.select("node", "component").distinct(), "node", "left")
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def merged(placed: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """``placed`` after joining the components that ``links`` connects.  Only the
    components are looked at again, not their documents."""
    joined = connected_components(links.toDF("a", "b"), path).toDF("component", "now")
    return stored(
        placed.join(joined, "component", "left").withColumn("component", F.coalesce("now", "component")).drop("now"),
        f"{path}/placed",
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The components x and y of the pairs whose full shingle sets are similar enough."""
    both = F.col("both")
    return (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
        .filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
        .select("x", "y").distinct()
    )
