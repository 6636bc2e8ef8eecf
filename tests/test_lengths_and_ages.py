"""Review lengths per rating and late reviews per delivery, by brute force."""

from __future__ import annotations

import math

from reviewlake.operators import marts
from reviewlake.plans import reports
from reviewlake.sources import landing


def test_quartiles_of_words_are_exact(spark, small):
    groups: dict[float, list[int]] = {}
    silver = reports.silver(spark, small).select("rating", "word_count")
    for r in silver.collect():
        groups.setdefault(r.rating, []).append(r.word_count)
    found = [tuple(r) for r in marts.rating_text_length(silver).collect()]
    expected = []
    for rating, words in sorted(groups.items()):
        words.sort()
        at = [words[math.ceil(k * len(words) / 4) - 1] for k in (1, 2, 3)]
        expected.append((rating, len(words), sum(words) / len(words), *at))
    assert found == expected


def test_ages_of_reviews(spark):
    # Made-up lines: a day before landing, 60 days, 400 days, no usable time, not a review.
    day, landed = 86_400_000, 1_680_000_000_000
    times = [landed - day, landed - 60 * day, landed - 400 * day, 0]
    lines = [("a", n, '{"timestamp": %d}' % t) for n, t in enumerate(times)] + [("a", 9, "broken"), ("b", 1, " ")]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string").selectExpr(
        "file_name", f"timestamp_millis({landed}) as landed_at", "line_no", "line"
    )
    found = {r.file_name: tuple(r)[2:] for r in landing.late_arrivals(frame).collect()}
    assert found == {"a": (3, 2, 1, 1, 400), "b": (0, 0, 0, 0, None)}
