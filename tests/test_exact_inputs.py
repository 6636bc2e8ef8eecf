"""Odd texts and lines that once were misjudged; all of them are made up."""

from __future__ import annotations

import pytest

from reviewlake.functions.text import cleans_to_empty
from reviewlake.operators import refine, sentiment
from reviewlake.sources import jsonl, sinks


def texts(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "text string")


def test_validation_of_long_runs(spark):
    df = texts(spark, "\n" * 200_000 + "x", "\n" * 200_000, "<br />" * 60_000, " ", "<br />\u0085")
    assert [r[0] for r in df.select(cleans_to_empty("text")).collect()] == [False, True, True, False, False]


@pytest.mark.parametrize("line", ['{"rating":1.0}],[{"a":2}', '{"rating":1.0}]', "5]", '{"rating":1.0}],[0'])
def test_line_that_closes_the_bracket_is_corrupt(spark, line):
    row = jsonl.parse_review_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.corrupt_record == line and row.rating is None


def test_repeated_field_name_keeps_the_last_value(spark):
    row = jsonl.parse_review_lines(
        spark.createDataFrame([('{"rating":1.0,"text":"[a]","rating":2.0}',)], "line string")
    ).first()
    assert (row.rating, row.text, row.corrupt_record) == (2.0, "[a]", None)


def test_whole_valued_fractions_are_double(spark):
    lines = [
        '{"rating": 5.0, "n": 1, "m": 1, "note": "a, 5.0: \\"7.0", "d": {"x": 1.0}, "e": 1e2, "l": [2.0]}',
        '{"rating": 4.0, "n": 2, "m": 2.0, "note": "3", "d": {"x": 3.0}, "e": 2E+1, "l": [1]}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    types = {r.field: r.data_type for r in jsonl.schema_profile(df).collect()}
    assert types == {
        "rating": "double", "n": "bigint", "m": "double", "note": "string", "d": "struct<x:double>", "e": "double",
        "l": "array<double>",
    }


def test_csv_keeps_control_characters(spark, tmp_path):
    values = ["\x01 edge \x02", "\ttab\t"]
    sinks.write_single_csv(texts(spark, *values), str(tmp_path / "out"))
    back = spark.read.options(header=True, multiLine=True, **sinks.KEEP_SPACE).csv(str(tmp_path / "out"))
    assert [r.text for r in back.collect()] == values


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_do_not_shuffle_texts(spark, small):
    from reviewlake.operators import marts
    from reviewlake.sources.tables import read_bronze

    trends = marts.monthly_trends(refine.silver_reviews(read_bronze(spark, small)))
    assert "min(text" not in plan(trends) and "min(text" in plan(refine.silver_reviews(read_bronze(spark, small)))


def test_label_index_moves_no_texts(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("d", None)], "text string, sentiment_label int")
    indexed = sentiment.label_index(rows)
    assert sorted((r.text, r.label) for r in indexed.collect()) == [("a", 0.0), ("b", 0.0), ("c", 1.0)]
    assert "Join" not in plan(indexed)
