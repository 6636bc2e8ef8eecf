"""Quality rules judged per host.

Each document is measured once.  Failures of each rule are counted per host,
and a host's rate is drawn towards that of all hosts by a beta prior whose two
parameters are estimated from the hosts themselves, so that a host with few
documents is not condemned for one of them.  A host whose rate for some rule
stays above the limit takes all its documents with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.near_dedup import WordHashes, mixed
from reviewlake.llm.tables import stored, text_or_empty
from reviewlake.session import work_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
WINDOW = 3
HOST_LIMIT = 0.5


def rules() -> dict[str, Column]:
    """What a document fails by."""
    words = F.col("n_words")
    return {
        "short": words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * words,
        "symbols": 100 * F.col("n_symbols") > 50 * words,
        "lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    }


def measure(text: str, words: dict) -> tuple[int, ...]:
    """The values of ``MEASURES``.  Words are runs without ASCII white space;
    n_repeat_words counts the words inside three-word windows that the text
    holds at least twice."""
    found = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    repeated = 0
    if len(found) >= WINDOW:
        w = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
        h = np.zeros(len(w) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            h = mixed(h + w[k : len(w) - WINDOW + 1 + k])
        _, which, counts = np.unique(h, return_inverse=True, return_counts=True)
        often = counts[which] > 1
        covered = np.zeros(len(w), bool)
        for k in range(WINDOW):
            covered[k : len(w) - WINDOW + 1 + k] |= often
        repeated = int(covered.sum())
    return (
        len(found), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, len(lines),
    )


def measured(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the measures of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            rows = np.array([measure(t.as_py(), words) for t in batch.column("text")], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *map(pa.array, rows.T)], ["doc_id", "host", *MEASURES]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{m} long" for m in MEASURES)
    return docs.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text_or_empty().alias("text")
    ).mapInArrow(run, f"doc_id {kind}, host string, {columns}")


def beta_prior(mean: float | None, variance: float | None) -> tuple[float, float]:
    """The beta distribution with these moments; a flat one where hosts are
    too few or too alike to tell."""
    if not mean or mean >= 1 or not variance or variance >= mean * (1 - mean):
        return 1.0, 1.0
    weight = mean * (1 - mean) / variance - 1
    return mean * weight, (1 - mean) * weight


def host_verdicts(documents: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """(host, host_kept, and host_<rule>: the shrunken failure rates)."""
    failed = {name: F.sum(F.when(rule, 1).otherwise(0)).alias(name) for name, rule in rules().items()}
    hosts = documents.groupBy("host").agg(F.count("*").alias("n"), *failed.values())
    moments = hosts.agg(*[
        f(F.col(name) / F.col("n")).alias(f"{name}_{label}")
        for name in failed for f, label in ((F.avg, "mean"), (F.var_samp, "variance"))
    ]).first()
    rates = []
    for name in failed:
        a, b = beta_prior(moments[f"{name}_mean"], moments[f"{name}_variance"])
        rates.append(((F.col(name) + a) / (F.col("n") + a + b)).alias(f"host_{name}"))
    return hosts.select("host", *rates).withColumn(
        "host_kept", F.greatest(*[F.col(f"host_{name}") for name in failed], F.lit(0.0)) <= limit
    )


def judged(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """Every document with its measures, whether it fails by itself
    (``base_failed``) and whether it stays (``kept``: neither it nor its host
    fails), plus the host's rates.

    A null text has no words; rows without a host are judged as one host.
    Repeated rows count each.
    """
    path, own = work_dir(docs.sparkSession, "host-rules"), rules()
    documents = stored(measured(docs, host), f"{path}/measures")
    # Stored, the verdicts have a known size: if small, Spark broadcasts them and no document moves.
    verdicts = stored(host_verdicts(documents, limit), f"{path}/verdicts")
    return (
        documents.withColumn("base_failed", own["short"] | own["repetitive"])
        .join(verdicts, "host")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
    )
