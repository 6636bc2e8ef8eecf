"""Classifier steps, metrics against their formulas, AUC against a
brute-force pair count, and a save/load round trip."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from reviewlake.operators import sentiment

# Review texts made up for the test.
POSITIVE = ["great sturdy stapler", "love it works great", "excellent value great", "works perfectly love"]
NEGATIVE = ["broken on arrival", "terrible flimsy broken", "awful stopped working", "flimsy and broken junk"]


def training_rows(spark, copies=10):
    rows = [(t, 1) for t in POSITIVE] * copies + [(t, 0) for t in NEGATIVE] * copies
    return spark.createDataFrame(rows, "text string, sentiment_label int")


def test_tokenize_and_stop_words(spark):
    df = spark.createDataFrame([("Café 10×15 NOT_bad, it's GREAT!",), (None,)], "text string")
    toks = sentiment.tokenize(df).collect()
    assert toks[0].tokens == ["caf", "10", "15", "not_bad", "it", "s", "great"]
    assert toks[1].tokens == []
    filtered = sentiment.remove_stop_words(
        spark.createDataFrame([("The stapler is not great, but I like it",)], "text string").transform(sentiment.tokenize)
    ).first().filtered
    assert filtered == ["stapler", "great", "like"]


def test_hashed_tf_counts_and_idf_weights(spark):
    df = spark.createDataFrame([("great great stapler",), ("stapler",)], "text string")
    filtered = sentiment.remove_stop_words(sentiment.tokenize(df))
    tf = {r.text: r for r in sentiment.hashed_tf(filtered, 2048).collect()}
    first = tf["great great stapler"]
    assert sorted(first.counts) == [1.0, 2.0] and first.indices == sorted(first.indices)
    weights = {r.text: r for r in sentiment.tf_idf(filtered).collect()}
    stapler_idx = tf["stapler"].indices[0]
    w = dict(zip(weights["stapler"].indices, weights["stapler"].weights))
    assert w[stapler_idx] == 0.0


def test_model_learns_and_metrics_match_formulas(spark):
    train = training_rows(spark)
    model = sentiment.fit_classifier(train, max_iter=10)
    preds = sentiment.score(model, sentiment.with_label(training_rows(spark, 1))).cache()
    m = sentiment.classification_metrics(preds).first()
    assert m.accuracy == 1.0 and m.weighted_recall == m.accuracy
    for metric, name in [("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert abs(ev.evaluate(preds.select("label", "prediction")) - m[name]) < 1e-12
    assert sentiment.roc_auc(preds) == 1.0


def test_metrics_on_fixed_predictions(spark):
    rows = [(1.0, 1.0, 0.9), (1.0, 0.0, 0.4), (0.0, 0.0, 0.2), (0.0, 1.0, 0.6), (1.0, 1.0, 0.6), (0.0, 0.0, 0.6)]
    preds = spark.createDataFrame(rows, "label double, prediction double, probability double")
    m = sentiment.classification_metrics(preds).first()
    assert abs(m.accuracy - 4 / 6) < 1e-12
    p1, r1 = 2 / 3, 2 / 3
    assert abs(m.weighted_precision - (3 * p1 + 3 * (2 / 3)) / 6) < 1e-12
    assert abs(m.weighted_f1 - (3 * (2 * p1 * r1 / (p1 + r1)) + 3 * (2 / 3)) / 6) < 1e-12
    pos = [p for lab, _, p in rows if lab == 1.0]
    neg = [p for lab, _, p in rows if lab == 0.0]
    pairs = [(1.0 if a > b else 0.5 if a == b else 0.0) for a, b in itertools.product(pos, neg)]
    assert abs(sentiment.roc_auc(preds) - sum(pairs) / len(pairs)) < 1e-12
    cm = {(r.label, r.prediction): r["count"] for r in sentiment.confusion_matrix(preds).collect()}
    assert cm == {(1.0, 1.0): 2, (1.0, 0.0): 1, (0.0, 0.0): 2, (0.0, 1.0): 1}


def test_every_row_scores_and_roundtrip_is_exact(spark):
    model = sentiment.fit_classifier(training_rows(spark), max_iter=3)
    df = spark.createDataFrame([("great",), (None,), ("meh okay",), ("great",)], "text string")
    scored = sentiment.score(model, df).collect()
    assert len(scored) == 4
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in scored)
    assert scored[0].probability == scored[3].probability
    path = tempfile.mkdtemp(prefix="reviewlake-model-") + "/model"
    sentiment.save_model(model, path)
    sentiment.save_model(model, path)
    again = sentiment.score(sentiment.load_model(path), df).collect()
    assert [(r.prediction, r.probability) for r in again] == [(r.prediction, r.probability) for r in scored]


def test_label_index_by_frequency(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("d", None)], "text string, sentiment_label int")
    got = {r.text: r.label for r in sentiment.label_index(df).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": 1.0}


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer (a brute-force twin)."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[full:]
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_buckets_follow_murmur3(spark, small):
    from collections import Counter

    from reviewlake.operators import refine
    from reviewlake.sources.tables import read_bronze

    silver = refine.silver_reviews(read_bronze(spark, small))
    filtered = sentiment.remove_stop_words(sentiment.tokenize(silver))
    tokens = {r.text: r.filtered for r in filtered.collect()}
    rows = sentiment.hashed_tf(filtered, 2048).collect()
    assert len(rows) == len(silver.collect())
    for row in rows:
        buckets = Counter(((murmur3_32(t.encode("utf-8")) % 2048) + 2048) % 2048 for t in tokens[row.text])
        assert row.indices == sorted(buckets)
        assert row.counts == [float(buckets[i]) for i in sorted(buckets)]


def test_tokens_and_idf_weights_by_brute_force(spark, small):
    import math
    import re
    from collections import Counter

    from reviewlake.operators import refine
    from reviewlake.sources.tables import read_bronze

    silver = refine.silver_reviews(read_bronze(spark, small))
    for row in sentiment.tokenize(silver).collect():
        assert row.tokens == [t for t in re.split(r"[^A-Za-z0-9_]+", row.text.lower()) if t]
    filtered = sentiment.remove_stop_words(sentiment.tokenize(silver))
    tf = sentiment.hashed_tf(filtered).collect()
    n = len(tf)
    df = Counter(i for r in tf for i in set(r.indices))
    counts = {r.text: dict(zip(r.indices, r.counts)) for r in tf}
    for row in sentiment.tf_idf(filtered).collect():
        expected = [counts[row.text][i] * math.log((n + 1) / (df[i] + 1)) for i in row.indices]
        assert row.indices == sorted(counts[row.text])
        assert all(abs(a - b) < 1e-9 for a, b in zip(row.weights, expected))
