"""Compaction, version comparison, expiry, and the saved model's evaluation."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import quality, refine, sentiment
from reviewlake.plans import jobs, models, storage
from reviewlake.schemas import SILVER_COLUMNS, SILVER_PARTITION_COLUMNS
from reviewlake.sources import sinks
from reviewlake.sources.tables import read_bronze
from tests.helpers import bag


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"reviewlake-{name}-")


def files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/review_year=*/review_month=*/*.parquet")}


def test_compaction_keeps_rows_and_other_months(spark, odd, monkeypatch):
    base = folder("compaction")
    silver = refine.silver_reviews(read_bronze(spark, odd)).where("review_year >= 2021").cache()
    for part in range(3):  # three small loads; one month gets rows by the first one alone
        load = silver.where(f"review_ts % 3 = {part} and ({part} = 0 or review_year > 2021)")
        load.coalesce(1).write.mode("append").partitionBy(*SILVER_PARTITION_COLUMNS).parquet(f"{base}/silver")
    before, old_files = bag(spark.read.parquet(f"{base}/silver")), files(f"{base}/silver")

    # The run breaks off after the merged months are written, before they replace the old ones.
    replace = storage._replace
    monkeypatch.setattr(storage, "_replace", lambda *_: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        storage.compact_months(spark, f"{base}/silver", f"{base}/journal")
    assert files(f"{base}/silver") == old_files
    monkeypatch.setattr(storage, "_replace", replace)
    report = storage.compact_months(spark, f"{base}/silver", f"{base}/journal").collect()
    assert bag(spark.read.parquet(f"{base}/silver")) == before
    assert sum(r.row_count for r in report) == sum(before.values()) and {r.files_after for r in report} == {1}
    assert {f: t for f, t in old_files.items() if "review_year=2021" in f}.items() <= files(f"{base}/silver").items()
    again = storage.compact_months(spark, f"{base}/silver", f"{base}/journal").collect()
    assert not any(r.rewritten for r in again)

    # A smaller target needs several files of the greatest month.
    most = max(os.path.getsize(f) for f in files(f"{base}/silver"))
    sinks.write_parquet(silver.repartition(6), f"{base}/wide", partition_by=SILVER_PARTITION_COLUMNS, rebalance=False)
    wide = {(r.review_year, r.review_month): r for r in storage.month_files(spark, f"{base}/wide").collect()}
    for r in storage.compact_months(spark, f"{base}/wide", f"{base}/wide-journal", target=most).collect():
        held = wide[r.review_year, r.review_month]
        needed = -(-held.bytes // most)
        assert r.rewritten == (held.files > needed) and r.files_after == min(held.files, needed)
    assert bag(spark.read.parquet(f"{base}/wide")) == bag(silver.select(*spark.read.parquet(f"{base}/wide").columns))


def test_version_changes_match_brute_force(spark, odd):
    old = refine.silver_reviews(read_bronze(spark, odd)).where("review_year >= 2022").cache()
    kept = old.where("review_ts % 5 <> 0")
    changed = kept.withColumn("helpful_vote", F.when(F.expr("review_ts % 7 = 0 and review_year = 2023"), 99).otherwise(F.col("helpful_vote")))
    extra = old.where("review_ts % 11 = 1").withColumn("user_id", F.lit("new"))
    new = changed.union(extra).union(old.where("review_ts % 13 = 2"))  # some rows twice
    base = folder("versions")
    versions = []
    for name, rows in (("old", old), ("new", new)):
        sinks.write_parquet(rows, f"{base}/{name}", partition_by=SILVER_PARTITION_COLUMNS)
        versions.append(spark.read.parquet(f"{base}/{name}"))
    a, b = (Counter(tuple(r) for r in rows.select(*SILVER_COLUMNS).collect()) for rows in (old, new))
    key = [SILVER_COLUMNS.index(c) for c in storage.REVIEW]
    expected = {}
    for row in {r for r in a | b if a[r] != b[r]}:
        name = tuple(row[i] for i in key)
        n, m = (sum(c for r, c in side.items() if tuple(r[i] for i in key) == name) for side in (a, b))
        expected[name] = ("added" if not n else "removed" if not m else "changed", n, m)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in storage.version_changes(*versions, f"{base}/changes").collect()}
    assert found == expected and {c for c, *_ in expected.values()} == {"added", "removed", "changed"}
    rows = spark.read.parquet(f"{base}/changes/row_changes").collect()
    for r in rows:
        a[tuple(r)[:-2]] += r.new_rows - r.old_rows
    assert +a == b  # the differing rows turn the old version into the new one
    assert storage.version_changes(versions[0], versions[0], f"{base}/none").count() == 0


def test_versions_stored_together_are_like_single_ones(spark, odd):
    held = F.array_compact(F.array(F.lit("old"), F.when(F.crc32("user_id") % 3 > 0, "new")))
    reviews = read_bronze(spark, odd).withColumn("versions", held)
    path, votes = folder("both"), F.when(F.col("version") == "new", F.lit(7)).otherwise(F.col("helpful_vote"))
    jobs.write_silver_versions(reviews, path, {"helpful_vote": votes.cast("long")})
    stored = [spark.read.parquet(f"{path}/version={v}").select(*SILVER_COLUMNS) for v in ("old", "new")]
    # Votes are changed after validation, as they decide which of several copies stays.
    valid = refine.valid_reviews(reviews.where("array_contains(versions, 'new')")).withColumn("helpful_vote", F.lit(7).cast("long"))
    assert bag(stored[0]) == bag(refine.silver_reviews(reviews)) and bag(stored[1]) == bag(refine.silver_reviews(valid))


def test_few_unchanged_rows_are_compared_in_full(spark, odd):
    old = refine.silver_reviews(read_bronze(spark, odd)).cache()
    new = old.withColumn("rating", F.when(F.expr("review_ts % 50 = 0"), 1.5).otherwise(F.col("rating")))
    parts = storage.differing_parts(old, new)
    changed = old.where("review_ts % 50 = 0")
    found = storage.in_parts(old, parts)
    assert 0 < changed.count() <= found.count() < old.count() / 10
    assert not bag(changed) - bag(found)


def test_expired_rejects_go_once(spark):
    end = dt.datetime(2023, 9, 1, 12)
    ages = [0, 89, 90, 90.0001, 91, 200, 200]  # days before the run
    rows = [("bad" if i % 2 else "worse", end - dt.timedelta(days=d), i) for i, d in enumerate(ages)]
    path = f"{folder('quarantine')}/rejected"
    storage.write_dated_quarantine(spark.createDataFrame(rows, "invalid_reason string, landed_at timestamp, n int"), path)
    untouched = set(glob.glob(f"{path}/landed_on=2023-0[89]*/*.parquet"))
    found = {r.invalid_reason: tuple(r)[1:] for r in storage.expire_quarantine(spark, path, end).collect()}
    assert found == {"bad": (3, 2, 1, rows[1][1]), "worse": (4, 2, 2, rows[2][1])}
    assert {r.n for r in spark.read.parquet(path).collect()} == {0, 1, 2}
    assert untouched <= set(glob.glob(f"{path}/landed_on=*/*.parquet"))
    assert {r.expired_rows for r in storage.expire_quarantine(spark, path, end).collect()} == {0}


def test_gate_names_every_failed_check(spark, odd):
    bronze = read_bronze(spark, odd)
    uncleaned = bronze.withColumnRenamed("timestamp", "review_ts")
    failures = quality.gate_failures(bronze, uncleaned).collect()
    with pytest.raises(jobs.QualityGateError) as error:
        jobs.quality_gate(spark, bronze, uncleaned, f"{folder('gate')}/report")
    assert len(failures) > 3 and all(f.message in str(error.value) for f in failures)
    empty = quality.gate_failures(bronze.limit(0), uncleaned.limit(0)).collect()
    assert [tuple(r) for r in empty] == [
        ("empty_bronze", 0, "raw_reviews table is empty"), ("empty_silver", 0, "cleaned_reviews table is empty")
    ]


def test_capped_sample_keeps_its_test_side(spark):
    rows = [("word " * (i % 7) + f"review {i}", i % 2) for i in range(20_000)]
    silver = spark.createDataFrame(rows, "text string, sentiment_label int").withColumn("review_year", F.lit(2023))
    summary = jobs.train_sentiment(spark, silver, jobs.TrainingSettings(max_rows=5000)).summary.first()
    assert summary.sample_rows == summary.train_rows + summary.test_rows == 5000
    assert 850 <= summary.test_rows <= 1150


def test_curve_and_calibration(spark, small):
    silver = refine.silver_reviews(read_bronze(spark, small)).cache()
    base = folder("evaluation")
    result = jobs.training_run(spark, silver, base, jobs.TrainingSettings(min_year=2015))
    points = models.evaluate_model(spark, f"{base}/model", result.test_predictions, f"{base}/report").orderBy(F.desc("threshold")).collect()
    scores = [(r.probability, r.label) for r in result.test_predictions.collect()]
    assert [p.threshold for p in points] == sorted({s for s, _ in scores}, reverse=True)
    area, last = 0.0, (0.0, 0.0)
    for p in points:
        assert p.true_positives == sum(label == 1 for s, label in scores if s >= p.threshold)
        assert p.false_positives == sum(label == 0 for s, label in scores if s >= p.threshold)
        area += (p.false_positive_rate - last[0]) * (p.true_positive_rate + last[1]) / 2
        last = (p.false_positive_rate, p.true_positive_rate)
    assert last == (1.0, 1.0) and abs(area - sentiment.roc_auc(result.test_predictions)) < 1e-9

    rows = models.calibrate_model(spark, silver, f"{base}/calibrated").collect()
    pairs = sorted({(r.probability, r.calibrated_probability) for r in rows})
    assert len({p for p, _ in pairs}) == len(pairs) and all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    (name,) = glob.glob(f"{base}/calibrated/calibration_errors/*.json")
    errors = json.loads(open(name).read())
    for column in ("probability", "calibrated_probability"):
        gaps = [0.0] * 10
        for r in rows:
            gaps[min(9, int(r[column] * 10))] += r[column] - r.sentiment_label
        assert abs(errors[f"{column}_error"] - sum(map(abs, gaps)) / len(rows)) < 1e-9
    reloaded = sentiment.load_model(f"{base}/calibrated/model").transform(silver.select("text").limit(5))
    assert reloaded.where("calibrated_probability between 0 and 1").count() == 5
