"""The operators applied to the tables of a dataset folder.

Each function takes the session and the folder and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    byte_bpe,
    chat_format,
    conversation_repair,
    exact_dedup,
    filter_audit,
    host_rules,
    near_dedup,
    packing,
    private_data,
    quality_classifier,
    url_rules,
    vector_search,
)

QUALITY_THRESHOLD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stands for all with an equal text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its component of near duplicates."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def held_out() -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from the labelled ones."""
    docs = table(spark, folder, "documents")
    model = quality_classifier.fit_quality_model(docs, table(spark, folder, "labels").filter(~held_out()))
    return docs.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        quality_classifier.quality_score(model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded by the byte-level vocabulary and decoded again,
    as digests of the ids and of the bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or terms that reveal it."""
    found = private_data.with_spans(table(spark, folder, "documents").select("doc_id", "text"))

    def of(kinds: list[str]) -> Column:
        return F.filter("_spans", lambda s: s["kind"].isin(kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = list(private_data.PATTERNS)
    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of(base)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("_spans")).alias("spans"),
    )


def host_judgements(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it and its source pass."""
    return host_rules.judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", *[f"host_{rule}" for rule in ("short", "repetitive", "symbols", "lines")],
    )


URL_RULES = [
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch, by stated rules and by combinations of URL tokens
    that go with low quality in the labelled pages."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    known = table(spark, folder, "labels").filter("doc_id is not null").groupBy(F.col("doc_id").alias("page_id")).agg(
        (F.min("quality") == 0).alias("blocked")
    )
    return url_rules.filtered(pages, URL_RULES, pages.join(known, "page_id").select("url", "blocked")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation's template text and loss mask, read back as digests."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    return chat_format.read_back(chat_format.format_conversations(conversations, vocabulary), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in every order."""
    return filter_audit.filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def conversation_repairs(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation named in ``ids`` (conv_id),
    those without any turn included, with a digest of the repaired turns."""
    report, turns = conversation_repair.repaired(conversations)
    digests = conversation_repair.conversation_digests(turns)
    same = "{0}.conv_id <=> {1}.conv_id"
    counts = ["gaps", *conversation_repair.FAULTS, "illegal", "cost"]
    return (
        ids.distinct().alias("i")
        .join(report.alias("r"), F.expr(same.format("i", "r")), "left")
        .join(digests.alias("d"), F.expr(same.format("i", "d")), "left")
        .select(
            "i.conv_id", *[F.coalesce(f"r.{c}", F.lit(0)).cast("long").alias(c) for c in counts],
            F.coalesce("r.audit", F.lit("")).alias("audit"),
            F.coalesce("d.repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )
