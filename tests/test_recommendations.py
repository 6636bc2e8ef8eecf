"""Product suggestions on made-up ratings with two clear tastes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import recommend
from reviewlake.plans import models
from tests.test_plans import plan


@pytest.fixture(scope="module")
def reviews(spark):
    """Half of the reviewers love even products and dislike odd ones, half the
    reverse; one has rated nearly everything, and some rows lack a name."""
    rng = random.Random(3)
    rows = []
    for u in range(120):
        for p in rng.sample(range(40), 37 if u == 0 else 12):
            rows.append((f"u{u}", f"p{p:02}", float(rng.choice([4, 5]) if (u + p) % 2 == 0 else rng.choice([1, 2]))))
    rows += [rows[0], ("", "p01", 5.0), ("u1", "", 5.0)]
    return spark.createDataFrame(rows, "user_id string, asin string, rating double")


def test_suggestions_are_the_best_unrated_products(spark, reviews):
    rated = recommend.ratings(reviews).cache()
    model = recommend.fit_tastes(rated, recommend.TasteSettings(tastes=4))
    found = recommend.suggestions(model, rated, k=5).collect()
    every = rated.select("user_id").distinct().join(rated.select("asin").distinct(), F.lit(True))
    unrated = recommend.predicted_ratings(model, every.join(rated, ["user_id", "asin"], "left_anti")).collect()
    best: dict[str, list[float]] = {}
    for row in unrated:
        best.setdefault(row.user_id, []).append(row.predicted_rating)
    lists: dict[str, list] = {}
    for row in sorted(found, key=lambda r: r.recommendation_rank):
        lists.setdefault(row.user_id, []).append(row)
    assert lists.keys() == best.keys() and len(lists) == 120
    seen = {(r.user_id, r.asin) for r in rated.collect()}
    for user, rows in lists.items():
        assert [r.recommendation_rank for r in rows] == list(range(1, min(5, len(best[user])) + 1))
        assert [r.predicted_rating for r in rows] == pytest.approx(sorted(best[user], reverse=True)[: len(rows)])
        assert len({r.asin for r in rows}) == len(rows) and not seen & {(user, r.asin) for r in rows}
    assert len(lists["u0"]) == 3
    fitting = [(int(r.user_id[1:]) + int(r.asin[1:])) % 2 == 0 for r in found if r.user_id != "u0"]
    assert sum(fitting) > 0.95 * len(fitting)


def test_lists_are_read_where_the_reviewers_are(reviews):
    rated = recommend.ratings(reviews).cache()
    model = recommend.fit_tastes(rated, recommend.TasteSettings(tastes=4))
    text = plan(recommend.suggestions(model, rated, k=5), "simple")
    assert "LeftAnti" not in text and "Window" not in text


def test_job_saves_model_and_error(spark, reviews, tmp_path):
    for _ in range(2):  # the second run replaces the first one's model
        found = models.recommend_products(spark, reviews, str(tmp_path), k=3)
    assert found.groupBy("user_id").count().where("count > 3").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/model/reviewers").count() == 120
    error = spark.read.json(f"{tmp_path}/prediction_error").first()
    assert error.ratings > 50 and error.root_mean_square_error < 0.7 * error.error_of_the_mean


def test_no_ratings(reviews):
    with pytest.raises(ValueError, match="no ratings"):
        recommend.fit_tastes(recommend.ratings(reviews.limit(0)))
