"""Seeded splits and samples: sizes, disjointness and reproducibility."""

from __future__ import annotations

from tests.helpers import bag

import math

import pytest

from reviewlake.operators import sampling


def rows(spark, n):
    return spark.createDataFrame([(f"text {i % 997}", i % 2) for i in range(n)], "text string, sentiment_label int")


def test_split_is_complete_disjoint_and_within_bounds(spark):
    df = rows(spark, 5000)
    tagged = sampling.train_test_split(df, 0.8, 42)
    assert tagged.count() == 5000
    train = tagged.where("side = 'train'").count()
    bound = 3 * math.sqrt(0.8 * 0.2 / 5000)
    assert abs(train / 5000 - 0.8) <= bound
    again = sampling.train_test_split(df.repartition(5), 0.8, 42)
    assert bag(tagged) == bag(again)


def test_identical_rows_share_a_side(spark):
    tagged = sampling.train_test_split(rows(spark, 3000), 0.5, 7)
    per_row = tagged.groupBy("text", "sentiment_label").agg({"side": "max"}).join(
        tagged.groupBy("text", "sentiment_label").agg({"side": "min"}), ["text", "sentiment_label"]
    )
    assert per_row.where("`max(side)` <> `min(side)`").count() == 0


def test_small_or_whole_fraction_keeps_everything_on_both_sides(spark):
    small = sampling.train_test_split(rows(spark, 19), 0.8, 42)
    assert small.where("side = 'train'").count() == 19 and small.where("side = 'test'").count() == 19
    whole = sampling.train_test_split(rows(spark, 50), 1.0, 42)
    assert whole.count() == 100
    with pytest.raises(ValueError):
        sampling.train_test_split(rows(spark, 50), 0.0, 42)


def test_capped_sample_is_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(20000)], "id bigint, s string")
    a = sampling.capped_sample(df, 1234, 42)
    b = sampling.capped_sample(df.repartition(9), 1234, 42)
    assert a.count() == 1234
    assert bag(a) == bag(b)
    assert sampling.capped_sample(df, 0, 42).count() == 20000
    assert sampling.capped_sample(df, 50000, 42).count() == 20000


def test_seeded_sample_respects_multiplicity(spark):
    df = spark.createDataFrame([("a",)] * 3 + [("b",)], "x string")
    got = sampling.seeded_sample(df, 20, 42).collect()
    assert sorted(r.x for r in got) == ["a", "a", "a", "b"]


def test_capped_sample_with_a_dominant_repeated_row(spark):
    rows = [("same text", 1)] * 3000 + [(f"text {i}", i % 2) for i in range(6000)]
    df = spark.createDataFrame(rows, "text string, sentiment_label int")
    got = sampling.capped_sample(df, 2500, 42)
    assert got.count() == 2500
    counts = {r.text: r["count"] for r in got.groupBy("text").count().collect()}
    assert all(c == 1 for t, c in counts.items() if t != "same text")
    assert counts.get("same text", 0) <= 3000
    assert bag(got) == bag(sampling.capped_sample(df.repartition(4), 2500, 42))
