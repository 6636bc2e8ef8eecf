"""Queries without an exact SQL statement, checked by brute force on the
delivered lines and the odd tables: the line parser against Python's strict
JSON reader, schema profiling against Spark's JSON inference, and the
approximate aggregates against their stated error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from reviewlake.operators import marts, refine, sampling
from reviewlake.plans import reports
from reviewlake.sources import jsonl
from reviewlake.sources.tables import read_bronze, read_table

FIELDS = {
    "rating": "double", "title": "string", "text": "string", "asin": "string", "parent_asin": "string",
    "user_id": "string", "timestamp": "bigint", "helpful_vote": "bigint", "verified_purchase": "boolean",
    "category": "string",
}
T_GEN = dt.datetime(2023, 5, 1, 8, 0, 0)
NON_FINITE = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def _reject_constant(name):
    raise ValueError(name)


def python_parse(line: str):
    """(fields, corrupt) for one line by the scan's rules, or None for a
    blank line."""
    if line.strip(" \t\n\r\x0b\x0c") == "":
        return None
    body = line[1:] if line.startswith("﻿") else line
    try:
        value = json.loads(body, parse_constant=_reject_constant)
        pairs = json.loads(body, object_pairs_hook=lambda kv: kv, parse_constant=_reject_constant)
    except ValueError:
        return {k: None for k in FIELDS}, line
    if not isinstance(value, dict) or len({k for k, _ in pairs}) != len(pairs):
        return {k: None for k in FIELDS}, line
    out, bad = {}, False
    for name, kind in FIELDS.items():
        v = value.get(name)
        ok = None
        if v is None:
            ok = None
        elif kind == "double" and isinstance(v, (int, float)) and not isinstance(v, bool):
            ok = float(v)
        elif kind == "double" and isinstance(v, str) and v in NON_FINITE:
            ok = NON_FINITE[v]
        elif kind == "bigint" and isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
            ok = v
        elif kind == "boolean" and isinstance(v, bool):
            ok = v
        elif kind == "string" and isinstance(v, str):
            ok = v
        else:
            bad = True
        out[name] = ok
    return out, (line if bad else None)


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def check_scan(spark, folder):
    lines = read_table(spark, folder, "landing_lines")
    got = {
        (r.file_name, r.landed_at, r.line_no): r
        for r in jsonl.jsonl_scan(lines).collect()
    }
    expected = {}
    for r in lines.collect():
        parsed = python_parse(r.line)
        if parsed is not None:
            expected[(r.file_name, r.landed_at, r.line_no)] = parsed
    assert set(got) == set(expected)
    for key, (fields, corrupt) in expected.items():
        row = got[key]
        assert {k: norm(row[k]) for k in FIELDS} == {k: norm(v) for k, v in fields.items()}, key
        assert row.corrupt_record == corrupt, key


def test_scan_matches_python_json_on_delivered_lines(spark, small, odd):
    check_scan(spark, small)
    check_scan(spark, odd)


def test_schema_profile_matches_spark_json_inference(spark, small):
    lines = read_table(spark, small, "landing_lines")
    objects = [
        r.line[1:] if r.line.startswith("﻿") else r.line
        for r in lines.collect()
        if r.line.strip(" \t\n\r\x0b\x0c") and _safe_object(r.line) is not None
    ]
    path = tempfile.mkdtemp(prefix="reviewlake-json-") + "/objects.jsonl"
    with open(path, "w") as f:
        f.write("\n".join(objects) + "\n")
    inferred = {f.name: f.dataType.simpleString() for f in spark.read.json(path).schema.fields}
    got = {r.field: r.data_type for r in jsonl.schema_profile(lines).collect()}
    assert got == inferred


def _safe_object(line):
    body = line[1:] if line.startswith("﻿") else line
    try:
        pairs = json.loads(body, object_pairs_hook=lambda kv: kv, parse_constant=_reject_constant)
        value = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    if isinstance(value, dict) and len({k for k, _ in pairs}) == len(pairs):
        return value
    return None


def test_distinct_reviewers_within_bound(spark, odd):
    silver = refine.silver_reviews(read_bronze(spark, odd))
    got = {(r.category, r.review_year): r for r in marts.approx_distinct_reviewers(silver).collect()}
    exact = silver.groupBy("category", "review_year").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("d")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        row = got[(r.category, r.review_year)]
        assert row.review_count == r.n
        assert abs(row.distinct_reviewers - r.d) <= max(2, 0.05 * r.d)


def test_word_count_quantiles_within_rank_bound(spark, odd):
    silver = refine.silver_reviews(read_bronze(spark, odd))
    values = defaultdict(list)
    for r in silver.select("rating_class", "word_count").collect():
        values[r.rating_class].append(r.word_count)
    for row in marts.word_count_quantiles(silver).collect():
        vs = sorted(values[row.rating_class])
        n = len(vs)
        assert row.review_count == n
        for q, est in zip([0.25, 0.5, 0.75, 0.95], [row.p25, row.p50, row.p75, row.p95]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_heavy_hitters_within_bound(spark, odd):
    silver = refine.silver_reviews(read_bronze(spark, odd))
    n = silver.count()
    exact = {r.asin: r["count"] for r in silver.where("asin <> ''").groupBy("asin").count().collect()}
    got = {r.asin: r.approx_reviews for r in marts.approx_top_products(silver).collect()}
    for asin, count in exact.items():
        if count > 0.011 * n:
            assert asin in got
        if count < 0.009 * n:
            assert asin not in got
    for asin, approx in got.items():
        assert abs(approx - exact[asin]) <= 0.001 * n


def test_review_sample_is_reproducible_and_from_silver(spark, odd):
    a = reports.review_sample(spark, odd).collect()
    b = (
        sampling.seeded_sample(refine.silver_reviews(read_bronze(spark, odd).repartition(3)), 20, 42)
        .select("asin", "rating", "rating_class", "verified_purchase", "review_year", "review_month")
        .collect()
    )
    assert len(a) == 20 and sorted(map(repr, a)) == sorted(map(repr, b))


def test_scan_matches_python_json_on_generated_lines(spark):
    import random

    rng = random.Random(11)
    values = [
        "1", "-0", "4.5", "1e3", "12345678901234567890", '"NaN"', '"Infinity"', '"4.0"', '"x"', '""',
        "true", "false", "null", "[]", "[1,2]", '{"a":1}', '"caf\\u00e9"', '"tab\\tquote\\""', "NaN",
    ]
    names = list(FIELDS) + ["images", "Rating", "extra"]

    def obj():
        keys = rng.sample(names, rng.randint(0, 6))
        return "{" + ", ".join(f'"{k}": {rng.choice(values)}' for k in keys) + "}"

    # Lines generated for the test: objects, then some damaged on purpose.
    damages = [
        lambda s: s,
        lambda s: s + ",",
        lambda s: s + " x",
        lambda s: s[:-1],
        lambda s: "[" + s + "]",
        lambda s: s.replace('"', "'"),
        lambda s: "﻿" + s,
        lambda s: "  " + s + " \r",
        lambda s: s + s,
    ]
    lines = [rng.choice(damages)(obj()) for _ in range(3000)] + ["", " ", "null", "7", '"s"']
    df = spark.createDataFrame(
        [("gen.jsonl", T_GEN, i + 1, line) for i, line in enumerate(lines)],
        "file_name string, landed_at timestamp, line_no bigint, line string",
    )
    got = {r.line_no: r for r in jsonl.jsonl_scan(df).collect()}
    for i, line in enumerate(lines, start=1):
        parsed = python_parse(line)
        if parsed is None:
            assert i not in got
            continue
        fields, corrupt = parsed
        row = got[i]
        assert {k: norm(row[k]) for k in FIELDS} == {k: norm(v) for k, v in fields.items()}, line
        assert row.corrupt_record == corrupt, line


def test_user_engagement_matches_brute_force(spark, odd):
    from collections import Counter as Count

    silver = refine.silver_reviews(read_bronze(spark, odd))
    rows = silver.select("user_id", "rating", "helpful_vote", "verified_purchase").collect()
    per_user = Count(r.user_id for r in rows)
    tiers = [("power", 20), ("regular", 5), ("occasional", 2), ("one-time", 1)]

    def tier(n):
        return next(name for name, minimum in tiers if n >= minimum)

    expected = {}
    for r in rows:
        t = tier(per_user[r.user_id])
        e = expected.setdefault(t, {"users": set(), "reviews": 0, "rating": 0.0, "votes": 0, "verified": 0})
        e["users"].add(r.user_id)
        e["reviews"] += 1
        e["rating"] += r.rating
        e["votes"] += r.helpful_vote
        e["verified"] += int(r.verified_purchase)
    got = marts.user_engagement(silver).collect()
    assert [g.engagement_tier for g in got] == [t for t, _ in reversed(tiers) if t in expected]
    for g in got:
        e = expected[g.engagement_tier]
        assert (g.reviewers, g.reviews) == (len(e["users"]), e["reviews"])
        assert abs(g.average_rating - e["rating"] / e["reviews"]) <= 0.005 + 1e-9
        assert abs(g.verified_pct - 100 * e["verified"] / e["reviews"]) <= 0.005 + 1e-9
    assert sum(g.reviews for g in got) == len(rows)


def test_business_answers_match_dataframe_marts(spark, small):
    from reviewlake.plans import jobs
    from reviewlake.sources import catalog

    silver = refine.silver_reviews(read_bronze(spark, small))
    catalog.register_views(spark, business_silver=silver)
    answers = jobs.business_insights(spark, "business_silver", show=False)
    top = [
        (r.key, r.review_count, r.average_rating, r.helpful_votes)
        for r in answers.where("question = 'top_products'").orderBy("rank").collect()
    ]
    expected = [
        (r.asin, r.review_count, r.average_rating, r.helpful_votes) for r in marts.top_products(silver).collect()
    ]
    assert top == expected
    verified = {
        r.key: r.review_count for r in answers.where("question = 'verified_purchase_impact'").collect()
    }
    assert verified == {str(r.verified_purchase).lower(): r.review_count for r in marts.verified_summary(silver).collect()}
