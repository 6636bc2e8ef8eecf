"""Product suggestions from what reviewers rated alike.

A rating is predicted as the sum of four parts: the mean of all ratings, the
product's standing, the reviewer's own leaning, and how much people of the
reviewer's taste like the product.  Tastes come from factorising what the first
parts leave unexplained, then grouping reviewers with similar factors.

The groups keep suggestions affordable.  Scoring every reviewer against every
product would grow with the product of both numbers; here products are ranked once
per group, and a reviewer who rated n products reads the first k + n of that list.
No product further down can be among the k best that the reviewer doesn't know.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.running import running
from reviewlake.session import work_dir
from reviewlake.sources.sinks import write_parquet
from reviewlake.sources.tables import stored

LOWEST, HIGHEST = 1.0, 5.0


@dataclass(frozen=True)
class TasteSettings:
    """``caution`` is the number of average ratings that each product and reviewer
    is credited with, so that a few extreme ones don't decide."""

    tastes: int = 16
    rank: int = 8
    iterations: int = 8
    regularisation: float = 0.1
    caution: float = 5.0
    seed: int = 42


@dataclass(frozen=True)
class TasteModel:
    """``products``: asin, mean (of all ratings), standing and liking (one value per
    taste).  ``reviewers``: user_id, leaning and taste."""

    products: DataFrame
    reviewers: DataFrame


def ratings(silver: DataFrame) -> DataFrame:
    """user_id, asin and rating, one row per pair; several ratings of a pair are
    averaged.  Reviews without a reviewer or product are left out."""
    return (
        silver.where((F.col("user_id") != "") & (F.col("asin") != ""))
        .groupBy("user_id", "asin").agg(F.avg("rating").alias("rating"))
    )


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """The distinct values of ``name`` with ``<name>_number``, counted from 0."""
    counted = running(rows.select(name).distinct(), [], name, {"n": F.lit(1)})
    return counted.select(name, F.col("n_before").cast("int").alias(f"{name}_number"))


def _credited_mean(value: Column, caution: float) -> Column:
    return F.sum(value) / (F.count("*") + F.lit(caution))


def fit_tastes(rated: DataFrame, settings: TasteSettings | None = None) -> TasteModel:
    """Learn from ``rated`` (user_id, asin, rating; one row per pair)."""
    s, path = settings or TasteSettings(), work_dir(rated.sparkSession, "tastes")
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        raise ValueError("There are no ratings to learn from")
    standing = stored(
        rated.groupBy("asin").agg(_credited_mean(F.col("rating") - mean, s.caution).alias("standing"))
        .join(_numbered(rated, "asin"), "asin"),
        f"{path}/standing",
    )
    above = rated.join(standing, "asin").withColumn("rest", F.col("rating") - mean - F.col("standing"))
    leaning = stored(
        above.groupBy("user_id").agg(_credited_mean(F.col("rest"), s.caution).alias("leaning"))
        .join(_numbered(rated, "user_id"), "user_id"),
        f"{path}/leaning",
    )
    unexplained = stored(
        above.join(leaning, "user_id")
        .select("user_id_number", "asin_number", (F.col("rest") - F.col("leaning")).cast("float").alias("rest")),
        f"{path}/unexplained",
    )
    factors = ALS(
        userCol="user_id_number", itemCol="asin_number", ratingCol="rest",
        rank=s.rank, maxIter=s.iterations, regParam=s.regularisation, seed=s.seed,
    ).fit(unexplained)
    people = factors.userFactors.select(F.col("id").alias("user_id_number"), array_to_vector("features").alias("features"))
    groups = KMeans(k=s.tastes, seed=s.seed, predictionCol="taste").fit(people)
    liking = F.array(*[
        F.aggregate(
            F.zip_with("features", F.array(*[F.lit(float(c)) for c in centre]), lambda a, b: a * b),
            F.lit(0.0), lambda total, x: total + x,
        )
        for centre in groups.clusterCenters()
    ])
    return TasteModel(
        standing.join(factors.itemFactors.withColumnRenamed("id", "asin_number"), "asin_number")
        .select("asin", F.lit(mean).alias("mean"), "standing", liking.alias("liking")),
        leaning.join(groups.transform(people), "user_id_number").select("user_id", "leaning", "taste"),
    )


def save_tastes(model: TasteModel, path: str) -> TasteModel:
    """Write the model to ``path`` in place of an earlier one; the model as stored."""
    write_parquet(model.products, f"{path}/products")
    write_parquet(model.reviewers, f"{path}/reviewers")
    return load_tastes(model.products.sparkSession, path)


def load_tastes(spark: SparkSession, path: str) -> TasteModel:
    return TasteModel(spark.read.parquet(f"{path}/products"), spark.read.parquet(f"{path}/reviewers"))


def _within_scale(rating: Column) -> Column:
    return F.least(F.greatest(rating, F.lit(LOWEST)), F.lit(HIGHEST))


def predicted_ratings(model: TasteModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, asin, ...) with ``predicted_rating``.  An unknown reviewer
    counts as an average one; pairs with an unknown product get NULL."""
    return (
        pairs.join(model.products, "asin", "left").join(model.reviewers, "user_id", "left")
        .withColumn("predicted_rating", _within_scale(
            F.col("mean") + F.col("standing") + F.coalesce("leaning", F.lit(0.0))
            + F.coalesce(F.get("liking", F.col("taste")), F.lit(0.0))
        ))
        .select(*pairs.columns, "predicted_rating")
    )


def suggestions(model: TasteModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """For each reviewer the ``k`` products with the greatest predicted rating among
    those they haven't rated: user_id, recommendation_rank, asin, predicted_rating.
    Equal predictions go by asin.

    A taste's list is as long as the busiest reviewer needs it.  Each reviewer's row
    meets the whole list of their taste, so no reading of it is ever shuffled."""
    path = work_dir(rated.sparkSession, "suggestions")
    readers = stored(
        rated.groupBy("user_id").agg(F.collect_list("asin").alias("known")).join(model.reviewers, "user_id"), f"{path}/readers"
    )
    longest = (readers.agg(F.max(F.size("known"))).first()[0] or 0) + k
    scored = model.products.select(
        "asin", (F.col("mean") + F.col("standing")).alias("base"), F.posexplode("liking").alias("taste", "liked")
    ).select("taste", F.struct((-F.col("base") - F.col("liked")).alias("score"), "asin").alias("place"))
    lists = stored(
        running(scored, ["taste"], "place", {"n": F.lit(1)}).where(F.col("n_before") < longest)
        .select("taste", F.col("n_before").cast("bigint").alias("position"), "place.asin", (-F.col("place.score")).alias("score")),
        f"{path}/lists",
    )
    whole = lists.groupBy("taste").agg(F.sort_array(F.collect_list(F.struct("position", "asin")))["asin"].alias("places"))
    unknown = F.array_except(F.slice("places", 1, F.size("known") + k), "known")
    return (
        readers.join(whole, "taste")
        .select("user_id", "taste", "leaning", F.posexplode(F.slice(unknown, 1, k)).alias("at", "asin"))
        .join(lists.select("taste", "asin", "score"), ["taste", "asin"])
        .select(
            "user_id", (F.col("at") + 1).alias("recommendation_rank"), "asin",
            _within_scale(F.col("score") + F.col("leaning")).alias("predicted_rating"),
        )
    )
