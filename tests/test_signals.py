"""Copied texts, drift of lengths and votes, and running totals against brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from reviewlake.operators import drift, history, refine
from reviewlake.operators.running import running
from reviewlake.sources.tables import read_bronze
from tests.helpers import bag


def test_running_totals_cross_partitions(spark):
    # One group holds half of all rows, so it lies in several ranges.
    rows = [("big" if i % 2 else f"g{i % 7}", (i * 37) % 500, i) for i in range(4000)] + [(None, 3, 1), (None, 9, 2)]
    table = spark.createDataFrame(rows, "g string, at long, v long")
    found = {(r.g, r.at): r for r in running(table, ["g"], "at", {"v": F.col("v")}).collect()}
    top = {(r.g, r.at): r.v_before for r in running(table, ["g"], "at", {"v": F.col("v")}, fold="max").collect()}
    assert set(found) == {(g, at) for g, at, _ in rows}
    for (g, at), r in found.items():
        before = [v for g2, at2, v in rows if g2 == g and at2 < at]
        assert (r.v, r.v_before) == (sum(v for g2, at2, v in rows if (g2, at2) == (g, at)), sum(before))
        assert top[g, at] == max(before, default=None)


def test_length_vote_drift_is_within_its_error(spark, odd):
    silver = refine.silver_reviews(read_bronze(spark, odd))
    halves = [drift.month_sketches(silver.where(f"pmod(review_ts, 2) = {i}")) for i in (0, 1)]  # two loads
    values = defaultdict(list)
    for r in silver.select("review_year", "review_month", "word_count", "helpful_vote").collect():
        for measure in drift.SKETCHED:
            values[measure, r.review_year * 12 + r.review_month - 1].append(r[measure])
    found = drift.length_vote_drift(halves[0].union(halves[1])).collect()
    assert len(found) == len(values)

    def fits(estimate, own, share):
        n, wanted = len(own), math.ceil(Fraction(str(share)) * len(own))
        at = [i for i, v in enumerate(sorted(own), start=1) if v == estimate]
        return any(abs(i - wanted) <= 0.01 * n for i in at)

    for r in found:
        month = r.review_year * 12 + r.review_month - 1
        own, base = values[r.measure, month], [v for m in range(month - 12, month) for v in values.get((r.measure, m), [])]
        assert (r.review_count, r.base_count) == (len(own), len(base))
        assert fits(r.p50, own, 0.5) and fits(r.p95, own, 0.95)
        if base:
            assert fits(r.base_p50, base, 0.5) and fits(r.base_p95, base, 0.95)
        else:
            assert r.base_p50 is None and r.base_p95 is None


def test_history_knows_nothing_of_the_future(spark, odd):
    silver = refine.silver_reviews(read_bronze(spark, odd))
    cut = silver.approxQuantile("review_ts", [0.5], 0.0)[0]
    early = history.review_history(silver.where(F.col("review_ts") <= cut))
    whole = history.review_history(silver.repartition(5)).where(F.col("review_ts") <= cut)
    assert bag(early) == bag(whole)
