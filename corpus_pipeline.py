"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  Rows leave a stage
only by its verdict: low quality, an exact copy, a near copy.  A row without
doc_id is never taken for a copy.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import exact_dedup, near_dedup, packing, private_data, quality_classifier, queries
from reviewlake.llm.tables import stored
from reviewlake.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = queries.table(spark, folder, "labels").filter(~queries.held_out())
    score = quality_classifier.quality_score(quality_classifier.fit_quality_model(docs, labels))
    pa.default_memory_pool().release_unused()  # the sample that the model was fitted on
    return docs.filter(score("text") >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text; one row of each that is
    repeated.  Rows that share a doc_id but not the text are judged apart."""
    dropped = stored(
        exact_dedup.exact_duplicates(docs).filter("not kept and doc_id is not null")
        .select("doc_id", "keep_id", F.col("text_sha256").alias("_text_key")),
        work_dir(spark, "exact-copies"),
    )
    keyed, key = docs.withColumn("_text_key", exact_dedup.text_key()), ["doc_id", "_text_key"]
    others = keyed.join(dropped.select(*key), key, "left_anti").select(*docs.columns)
    repeated = dropped.filter("doc_id = keep_id").select(*key)
    if repeated.isEmpty():
        return others
    return others.union(keyed.join(repeated, key, "left_semi").dropDuplicates(key).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of texts that agree by 80 percent or
    more.  A doc_id goes only if none of its rows is to stay."""
    judged = near_dedup.near_duplicates(docs, percent=80).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(judged.filter("not kept"), "doc_id", "left_anti").select(*docs.columns)


def remove_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = private_data.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents in their training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("private data", remove_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    path, docs = work_dir(spark, "corpus-pipeline"), queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{path}/stage-{number}")
    return docs
