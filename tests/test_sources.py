"""Raw lines: scanning, schema profiling, preflight, manifests, landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from reviewlake.sources import catalog, jsonl, landing

T0 = dt.datetime(2023, 4, 1, 12, 0, 0)
T1 = dt.datetime(2023, 4, 20, 12, 0, 0)

# Lines made up for the test, covering the defects delivered files carry.
LINES = [
    '{"rating": 4, "text": "caf\\u00e9", "timestamp": 1680000000000, "helpful_vote": 2, "verified_purchase": true}',
    '{"rating": "NaN", "text": 5, "asin": "B1"}',
    '{"rating": "4.0", "timestamp": 1.5e12, "verified_purchase": "Y", "title": "t"}',
    '[{"rating": 1}, {"rating": 2}]',
    "null",
    "{'rating': 1}",
    '{"rating": 1},',
    '{"rating": 1} extra',
    '  {"rating": 2.5, "images": [{"u": 1}], "details": {"b": 1}}  \r',
    "﻿" + '{"asin": "B2"}',
    "",
    "   ",
]


def lines_df(spark, lines=LINES, name="reviews_a.jsonl", landed=T0):
    rows = [(name, landed, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no bigint, line string")


def test_scan_types_fields_and_keeps_bad_lines(spark):
    got = {r.line_no: r for r in jsonl.jsonl_scan(lines_df(spark)).collect()}
    assert set(got) == set(range(1, 11))
    first = got[1]
    assert (first.rating, first.text, first.timestamp, first.helpful_vote, first.verified_purchase) == (
        4.0, "café", 1680000000000, 2, True,
    )
    assert first.corrupt_record is None
    assert str(got[2].rating) == "nan" and got[2].text is None and got[2].asin == "B1"
    assert got[2].corrupt_record is not None
    third = got[3]
    assert (third.rating, third.timestamp, third.verified_purchase, third.title) == (None, None, None, "t")
    for bad in (4, 5, 6, 7, 8):
        row = got[bad]
        assert row.corrupt_record == LINES[bad - 1]
        assert all(row[c] is None for c in ("rating", "title", "text", "asin", "timestamp"))
    assert got[9].rating == 2.5 and got[9].corrupt_record is None
    assert got[10].asin == "B2" and got[10].corrupt_record is None


def test_schema_profile_unifies_types(spark):
    got = {r.field: (r.data_type, r.row_count) for r in jsonl.schema_profile(lines_df(spark)).collect()}
    assert got["rating"][0] == "string"
    assert got["timestamp"][0] == "double"
    assert got["images"][0] == "array<struct<u:bigint>>"
    assert got["details"][0] == "struct<b:bigint>"
    assert got["verified_purchase"][0] == "string"
    assert {count for _, count in got.values()} == {10}


def test_schema_profile_of_lines_without_fields(spark):
    odd = [None, "", "{}", "[]", "[{}]", "5", '"a"', '{"a": 1} {"b": 1}', '{"a": ', "null"]
    assert jsonl.schema_profile(lines_df(spark, odd)).collect() == []
    fields = ['{"a": 5.0}', '{"a": 5.0}', '{"b": null}', '{"a": 1, "": true}']
    got = {tuple(r) for r in jsonl.schema_profile(lines_df(spark, odd + fields)).collect()}
    assert got == {("a", "double", 12), ("b", "string", 12), ("", "boolean", 12)}


def test_preflight_order_of_checks(spark):
    good = ['{"rating": 5, "text": "", "asin": null}', '{"rating": 4, "text": "x", "asin": "B", "user_id": "U", "timestamp": 1}']
    df = (
        lines_df(spark, good, "a.jsonl")
        .unionByName(lines_df(spark, ["", ""], "empty.jsonl"))
        .unionByName(lines_df(spark, good, "b.json"))
        .unionByName(lines_df(spark, good + ["[1]"], "c.jsonl.gz"))
        .unionByName(lines_df(spark, good + ["", "{"], "d.json.gz"))
        .unionByName(lines_df(spark, ["﻿" + good[0]], "e.jsonl"))
    )
    got = {r.file_name: r for r in landing.preflight(df).collect()}
    a = got["a.jsonl"]
    assert (a.status, a.failure_reason, a.failed_line, a.sampled_rows) == ("passed", None, None, 2)
    assert (a.missing_rating, a.missing_text, a.missing_asin, a.missing_user_id, a.missing_timestamp) == (0, 1, 1, 1, 1)
    assert got["empty.jsonl"].failure_reason == "empty_file"
    assert got["b.json"].failure_reason == "bad_extension"
    assert (got["c.jsonl.gz"].failure_reason, got["c.jsonl.gz"].failed_line) == ("not_object", 3)
    assert (got["d.json.gz"].failure_reason, got["d.json.gz"].failed_line) == ("invalid_json", 3)
    assert got["e.jsonl"].failure_reason == "invalid_json"
    assert got["c.jsonl.gz"].sampled_rows is None


def test_sample_size_limits_checked_lines(spark):
    lines = ['{"rating": 1}'] * 3 + ["broken"]
    got = landing.preflight(lines_df(spark, lines), sample_size=3).first()
    assert (got.status, got.sampled_rows) == ("passed", 3)


def test_manifest_fingerprint_depends_on_multiset_only(spark):
    base = ["a", "b", "b", ""]
    def fp(lines):
        return landing.manifest(lines_df(spark, lines)).first()

    one, shuffled = fp(base), fp(["b", "", "a", "b"])
    assert one.fingerprint == shuffled.fingerprint
    assert one.fingerprint != fp(["a", "b", ""]).fingerprint
    assert one.fingerprint != fp(base + ["b"]).fingerprint
    assert (one.line_count, one.byte_size, one.dataset) == (4, 7, "reviews_a")


def test_land_latest_delivery_and_replace_only_its_folder(spark):
    zone = tempfile.mkdtemp(prefix="reviewlake-zone-")
    first = lines_df(spark, ['{"rating": 1}', '{"rating": 2}'], "x.jsonl", T0).unionByName(
        lines_df(spark, ['{"rating": 3}'], "y.jsonl.gz", T0)
    )
    landing.write_landed(landing.lines_to_land(first), zone)
    later = lines_df(spark, ['{"rating": 5}'], "x.jsonl", T1).unionByName(lines_df(spark, ["z"], "z.txt", T1))
    chosen = landing.lines_to_land(first.unionByName(later))
    assert sorted((r.file_name, r.line) for r in chosen.collect()) == [
        ("x.jsonl", '{"rating": 5}'), ("y.jsonl.gz", '{"rating": 3}'),
    ]
    landing.write_landed(landing.lines_to_land(later), zone)
    landed = spark.read.option("recursiveFileLookup", "false").text(zone)
    assert sorted((r.source_file, r.value) for r in landed.collect()) == [
        ("x.jsonl", '{"rating": 5}'), ("y.jsonl.gz", '{"rating": 3}'),
    ]
    assert not any(d.startswith("source_file=z") for d in os.listdir(zone))


def test_landed_lines_may_hold_a_carriage_return(spark, tmp_path):
    lines = ['{"rating": 5,\r "asin": "A"}', '{"rating": 4}\r']
    landing.write_landed(lines_df(spark, lines), str(tmp_path / "zone"))
    landed = landing.read_landed(spark, str(tmp_path / "zone"))
    assert sorted(r.line for r in landed.collect()) == sorted(lines)
    assert {(r.rating, r.asin) for r in jsonl.parse_review_lines(landed).collect()} == {(5.0, "A"), (4.0, None)}


def test_landed_parts_keep_the_order_of_lines(spark):
    zone = tempfile.mkdtemp(prefix="reviewlake-zone-")
    texts = [str(i) for i in range(3000)]
    both = lines_df(spark, texts, "x.jsonl", T0).unionByName(lines_df(spark, texts, "y.jsonl", T0))
    landing.write_landed(both.orderBy(F.xxhash64("line", "file_name")), zone)
    parts = [os.path.join(d, f) for d, _, files in os.walk(zone) for f in files if f.startswith("part-")]
    found = [[int(line) for line in open(part)] for part in parts]
    assert sum(map(len, found)) == 6000 and all(lines == sorted(lines) for lines in found)


def test_ingest_keeps_earlier_passing_delivery(spark):
    good = lines_df(spark, ['{"rating": 1}'], "x.jsonl", T0)
    bad = lines_df(spark, ["{"], "x.jsonl", T1)
    report, landed, manifests = landing.ingest_report(good.unionByName(bad))
    by_time = {r.landed_at: r for r in report.collect()}
    assert by_time[T0].landed and not by_time[T1].landed
    assert by_time[T1].failure_reason == "invalid_json"
    assert [r.line for r in landed.collect()] == ['{"rating": 1}']
    assert manifests.count() == 1


def test_register_tables_lists_columns(spark):
    base = tempfile.mkdtemp(prefix="reviewlake-catalog-")
    zone = f"{base}/zone"
    landing.write_landed(landing.lines_to_land(lines_df(spark)), zone)
    cols = catalog.register_tables(spark, zone, f"{base}/silver", database_dir=f"{base}/db", database="test_reviews")
    rows = cols.collect()
    raw = [r for r in rows if r.table_name == "raw_reviews"]
    silver = [r for r in rows if r.table_name == "cleaned_reviews"]
    assert [r.column_name for r in raw][:3] == ["rating", "title", "text"] and len(raw) == 10
    assert [r.column_name for r in silver if r.is_partition] == ["review_year", "review_month"]
    assert spark.table("test_reviews.raw_reviews").where(F.col("rating").isNotNull()).count() >= 1


def test_views_answer_like_dataframes(spark, small):
    from reviewlake.operators import marts, refine
    from reviewlake.sources.tables import read_bronze

    silver = refine.silver_reviews(read_bronze(spark, small))
    catalog.register_views(spark, cleaned_reviews_view=silver)
    by_sql = spark.sql("SELECT rating, COUNT(*) AS count FROM cleaned_reviews_view GROUP BY rating ORDER BY rating")
    assert by_sql.collect() == marts.rating_distribution(silver).collect()


def test_has_duplicates(spark):
    from reviewlake.operators import quality

    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    assert quality.has_duplicates(df, ["k", "v"]) and not quality.has_duplicates(df.distinct(), ["k", "v"])


def test_read_jsonl_reads_plain_and_gzip_files(spark):
    import gzip

    folder = tempfile.mkdtemp(prefix="reviewlake-files-")
    # Review lines made up for the test.
    with open(f"{folder}/a.jsonl", "w") as f:
        f.write('{"rating": 5, "text": "good"}\n\n{"rating": "bad"}')
    with gzip.open(f"{folder}/b.jsonl.gz", "wt") as f:
        f.write('{"rating": 1, "asin": "B9"}\nnot json\n')
    rows = jsonl.read_jsonl(spark, folder).collect()
    assert len(rows) == 4
    assert sorted((r.rating or 0.0, r.corrupt_record is not None) for r in rows) == [
        (0.0, True), (0.0, True), (1.0, False), (5.0, False),
    ]
    assert all(r.file_name.endswith((".jsonl", ".jsonl.gz")) for r in rows)


def test_require_columns_and_list_tables(spark):
    import pytest

    from reviewlake.schemas import BRONZE_SCHEMA, require_columns

    require_columns(spark.createDataFrame([], BRONZE_SCHEMA), BRONZE_SCHEMA, "bronze")
    with pytest.raises(ValueError, match="text, asin"):
        require_columns(spark.createDataFrame([], "rating double"), ["rating", "text", "asin"], "bronze")
    base = tempfile.mkdtemp(prefix="reviewlake-catalog-")
    catalog.create_database(spark, "listing_reviews", f"{base}/db")
    catalog.create_raw_table(spark, f"{base}/zone", database="listing_reviews")
    tables = catalog.list_tables(spark, "listing_reviews").collect()
    assert [r.table_name for r in tables if not r.is_temporary] == ["raw_reviews"]
