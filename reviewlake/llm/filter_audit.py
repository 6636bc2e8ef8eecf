"""How quality filters interact when they are applied one after another.

Each text is read once by a table-driven transducer over its UTF-8 bytes.  One
table gives each byte's class, another what a byte of that class puts out in each
state: a code point, a capital, a symbol, the start or the end of a word.  The
state (in a word or not) depends on the last byte alone, so both tables are applied
to a whole text at once.  The word spans go into a hash table that compares the
bytes of words with equal hashes.

A document's outcome under any order of filters follows from the set of filters
that it fails.  So documents are counted by that set, and all orders are worked out
on the counts, whatever the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\x0b\x0c\r"

# Byte classes.
SPACE, PLAIN, CAPITAL, SYMBOL, CONTINUATION = range(5)
# What the transducer puts out.
POINT, UPPER, MARK, START, END = 1, 2, 4, 8, 16


def byte_classes() -> np.ndarray:
    classes = np.full(256, PLAIN, np.uint8)
    classes[0x80:0xC0] = CONTINUATION
    classes[ord("A") : ord("Z") + 1] = CAPITAL
    classes[list(SYMBOLS)] = SYMBOL
    classes[list(SPACES)] = SPACE
    return classes


CLASSES = byte_classes()
# Output for a byte's class (column) in the state before it (row: outside a word, in one).
OUTPUT = np.array(
    [
        [POINT, POINT | START, POINT | UPPER | START, POINT | MARK | START, START],
        [POINT | END, POINT, POINT | UPPER, POINT | MARK, 0],
    ],
    np.uint8,
)


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES``; words are runs without ASCII white space."""
    classes = CLASSES[np.frombuffer(text, np.uint8)]
    before = np.zeros(len(classes), np.uint8)
    before[1:] = classes[:-1] != SPACE
    output = OUTPUT[before, classes]
    starts, ends = np.flatnonzero(output & START).tolist(), np.flatnonzero(output & END).tolist()
    if len(ends) < len(starts):
        ends.append(len(text))
    words = {text[start:end] for start, end in zip(starts, ends, strict=True)}
    return len(starts), len(words), *(int(np.count_nonzero(output & sign)) for sign in (UPPER, POINT, MARK))


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, the measures and a digest of each whole text; a null
    text counts as empty."""
    schema = docs.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column("_text")]
            rows = np.array([measure(text) for text in texts], np.int64).reshape(-1, len(MEASURES))
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), *map(pa.array, rows.T), digests], [*keep, *MEASURES, "digest"]
            )

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(*keep, text.alias("_text")).mapInArrow(run, schema.add("digest", "binary"))


def filters() -> dict[str, Column]:
    """What a text fails by: too few words, too few different ones, too many
    capitals, any symbol."""
    return {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }


COPY = "E"  # the filter for texts that a smaller doc_id has too


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (n) by part, the set of filters they fail (bits in the order of
    ``filters()`` and ``COPY``), good and toxic.

    Rows are counted by text digest before copies are told from first ones, so a
    text that very many documents share costs a few rows.
    """
    own = filters()
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(own.values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = (
        measured(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text"), ["doc_id", "part"])
        .select("doc_id", "part", "digest", mask.alias("failed"))
        .join(known, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
    )
    groups = ["digest", "failed", "part", "good", "toxic"]
    # Equal rows of one doc_id are first together or copies together.
    each = rows.groupBy(*groups, "doc_id").agg(F.count("*").alias("n"))
    together = each.groupBy(*groups).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("at_least"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
    )
    first = F.col("least") == F.min("least").over(Window.partitionBy("digest"))
    counted = together.withColumn("stays", F.col("unnamed") + F.when(first, F.col("at_least")).otherwise(0))
    copy = F.explode(F.array(
        F.struct(F.lit(0).alias("bit"), F.col("stays").alias("n")),
        F.struct(F.lit(1 << len(own)).alias("bit"), (F.col("n") - F.col("stays")).alias("n")),
    ))
    return (
        counted.select("part", "failed", "good", "toxic", copy.alias("c"))
        .groupBy("part", (F.col("failed") + F.col("c.bit")).alias("failed"), "good", "toxic").agg(F.sum("c.n").alias("n"))
    )


def outcomes(names: str) -> list[tuple]:
    """For each order of the filters, step and set of failed ones (as bits): what
    happens there to a document that fails these.  The last value is in how many
    orders this step's filter is the one that removes it."""
    rows = []
    orders = ["".join(order) for order in permutations(names)]
    for order in orders:
        for step, name in enumerate(order, 1):
            for failed in range(2 ** len(names)):
                lost = {x for i, x in enumerate(names) if failed >> i & 1}
                here, earlier = name in lost, bool(lost & set(order[: step - 1]))
                rows.append((
                    order, step, failed, int(not here and not earlier), int(here and not earlier), int(here and earlier),
                    int(lost == {name}), len(orders) // len(lost) if here else 0,
                ))
    return rows


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part of the corpus.

    One row per part (lang; null counts as ''), filter_order and step: kept (after
    the step), removed (by it), redundant (fails it, but was removed earlier),
    unique_fails (fails no other filter), good_lost and toxic_lost (removed here and
    labelled so) and shapley (what its filter removes, summed over all orders).

    Takes doc_id, text and lang, and labels with doc_id, quality and toxic; other
    columns are ignored.  A null text counts as empty.  Texts are copies if a smaller
    doc_id has the same; a row without doc_id neither is nor makes a copy.  Repeated
    rows count each.  An empty table gives an empty result.
    """
    names = "".join(filters()) + COPY
    table = docs.sparkSession.createDataFrame(
        outcomes(names),
        "filter_order string, step int, failed int, kept int, removed int, redundant int, alone int, share int",
    )
    n = F.col("n")

    def total(column: str, where: str = "true") -> Column:
        return F.sum(F.when(F.expr(where), n * F.col(column)).otherwise(0)).cast("long")

    return failure_counts(docs, labels).join(table, "failed").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"),
        total("removed").alias("removed"),
        total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"),
        total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
        total("share").alias("shapley"),
    )
