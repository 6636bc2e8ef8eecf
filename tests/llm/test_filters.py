"""Classifier, URL rules, host rules, licences and private data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlake.llm import host_rules, licenses, private_data, quality_classifier, queries, url_rules

# The plain patterns that the linear ones stand for.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, "en", f"s{i % 3}", 0, "x") for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars int, spans string",
    )


def test_private_spans_match_the_plain_patterns(spark):
    rng = random.Random(2)
    # Made up: no address, number or card here belongs to anyone.
    parts = ["a@b.com", "@", ".", " ", "-", "4111111111111111", "4111 1111-1111 1111", "1.2.3.4", "300.1.1.1", "+1 (555) 123-4567",
             "x", "é", "🙂", "_", "0", "12", "+", "\n", "a.b%c@d-e.org.", "0007.1.2.3"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(600)]
    texts += [None, "", "a" * 300_000, "1" * 100_000, "a@b" + ".c" * 50_000, "4111111111111111 x " * 3000]
    found = private_data.with_spans(docs(spark, texts), private_data.Disclosure(threshold=2)).select("doc_id", "_spans")
    for row in found.collect():
        text = texts[row.doc_id] or ""
        if len(text) >= 100_000 and len(set(text)) == 1:  # the plain patterns take quadratic time here
            assert not row._spans
            continue
        expected = [(k, m.start(), m.end()) for k in PLAIN for m in re.finditer(PLAIN[k], text) if valid(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row._spans] == expected, text[:200]


def test_revealing_terms_go(spark):
    # Made up: the nickname stands only beside one address.
    texts = [f"report {i} by zorblax at zed@example.com on day {i}" for i in range(8)]
    texts += [f"plain report {i} on day {i} at noon" for i in range(60)] + ["ask zorblax about it", None]
    clean = {r.doc_id: r for r in private_data.redacted(docs(spark, texts)).collect()}
    assert clean[0].text == "report 0 by <term> at <email> on day 0"
    assert clean[68].text == "ask <term> about it" and clean[69].text is None and clean[10].text == texts[10]
    assert clean[0].spans == "x"
    assert private_data.redacted(docs(spark, [])).count() == 0


def test_names_of_rare_addresses_go(spark):
    # Made up: one person, named apart from their only address, among common words.
    texts = ["Minutes by Quillon Marsh. " + "and so on " * 30 + "Write to quillon.marsh@example.com"]
    texts += [f"the marsh was wet on day {i}" for i in range(30)] + [f"other{i} text" for i in range(30)]
    clean = {r.doc_id: r.text for r in private_data.redacted(docs(spark, texts)).collect()}
    assert clean[0].startswith("Minutes by <term> Marsh. and so on") and clean[0].endswith("Write to <email>")
    assert all(clean[i] == texts[i] for i in range(1, 61))


def test_disclosure_equals_brute_force(spark, tmp_path):
    # Made up: addresses, names and words are dealt at random, some names to one address only.
    rng = random.Random(8)
    people = [f"{n}{k}" for n in ("anna", "boris", "chen") for k in "abcdefgh"]
    texts = []
    for _ in range(250):
        words = rng.choices(["river", "stone", "walks", "under", "green", "hills"], k=12)
        if rng.random() < 0.4:
            name = rng.choice(people)
            words.insert(rng.randrange(12), f"{name}.{rng.choice('xyz') * 3}@example.com")
            words += [name.title()] * (rng.random() < 0.7) + [f"nick{name}"] * (rng.random() < 0.8)
        words += [rng.choice(people)] * (rng.random() < 0.1)
        texts.append(" ".join(words))
    texts += texts[:40]
    limits = private_data.Disclosure()
    email, split = re.compile(PLAIN["email"]), lambda t: {w for w in re.split(r"[\W_]+", t.lower()) if len(w) >= 3}
    outside = [split(email.sub(" ", t)) for t in texts]
    members, near = {}, {}
    for i, text in enumerate(texts):
        hits = list(email.finditer(text))
        for k, m in enumerate(hits):
            before, after = text[hits[k - 1].end() if k else 0 : m.start()], text[m.end() : hits[k + 1].start() if k + 1 < len(hits) else None]
            around = before[-limits.reach :] + " " + after[: limits.reach]
            pairs = [(m[0], w, 0) for w in split(around)]
            pairs += [("name:" + p, p, limits.spelled) for p in re.findall("[a-z]{3,}", m[0].split("@")[0])]
            for entity, term, credit in pairs:
                members.setdefault(entity, set()).add(i)
                near.setdefault((entity, term, credit), set()).add(around)
    expected = set()
    for (entity, term, credit), seen in near.items():
        n, holders = len(seen) + credit, {i for i, words in enumerate(outside) if term in words}
        both, size = len(holders & members[entity]), len(members[entity])
        if both and n / (n + 1) * math.log(both * len(texts) / (size * len(holders))) / math.log(len(texts) / size) >= limits.threshold:
            expected |= {(i, term) for i in holders}
    found = private_data.disclosing_terms(docs(spark, texts), str(tmp_path), limits)
    assert len({t for _, t in expected}) > 5
    assert {(r.doc_id, r.term) for r in found.collect()} == expected


def test_classifier_separates_held_out_rows():
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "green", "hills"], k=30))
    bad = lambda: " | ".join(rng.choices(["river", "stone", "buy", "now", "!!", "$$$"], k=30))
    seen = np.zeros(1 << quality_classifier.HASH_BITS, bool)
    rows = [(quality_classifier.indicators(good() if i % 3 else bad(), seen), int(i % 3 > 0)) for i in range(300)]
    model = quality_classifier.train([f for f, _ in rows[:200]], np.array([q for _, q in rows[:200]]))
    assert np.mean([(model.score(f) >= 0.7) == q for f, q in rows[200:]]) > 0.97
    assert not seen.any()
    for labels in ([], [1, 1]):
        flat = quality_classifier.train([rows[0][0]] * len(labels), np.array(labels, int))
        assert 0 < flat.score(rows[0][0]) < 1


def test_scores_of_odd_texts(spark, small):
    frame = docs(spark, [None, "", "é" * 200_000, "a"])
    labels = spark.createDataFrame([(0, 1), (1, None), (3, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    score = quality_classifier.quality_score(quality_classifier.fit_quality_model(frame, labels))
    assert all(0 <= r.s <= 1 for r in frame.select(score("text").alias("s")).collect())
    result = queries.quality_scores(spark, small).join(queries.table(spark, small, "labels"), "doc_id")
    held = result.filter("held_out and quality is not null").select((F.col("predicted") == F.col("quality")).alias("right"))
    assert np.mean([r.right for r in held.collect()]) > 0.8


def test_mined_url_rules(spark):
    pages = [(i, f"https://Shop{i}.cheap-{'pills' if i % 2 else 'books'}.com/en/{i}?q") for i in range(400)]
    pages += [(400, None), (401, "no scheme"), (402, "http://a.net"), (403, "http://a.net/"), (404, "http://www.example.net/en/x#y"),
              (404, "http://new.cheap-pills.org/de")]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame([(u, "pills" in u) for _, u in pages[:400]], "url string, blocked boolean")
    rows = url_rules.filtered(frame, queries.URL_RULES, labels).collect()
    found = {(r.page_id, r.host): (r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(pages)
    assert found[1, "shop1.cheap-pills.com"] == ("/en/1", None, "block")
    assert found[2, "shop2.cheap-books.com"] == ("/en/2", None, "allow")
    assert found[400, ""] == found[401, ""] == ("", None, "allow")
    assert found[402, "a.net"] == ("", None, "allow") and found[403, "a.net"] == ("/", "net/", "block")
    assert found[404, "www.example.net"] == ("/en/x", "example.net/en/", "allow")
    assert found[404, "new.cheap-pills.org"] == ("/de", None, "block")
    mined = url_rules.mined_rules(labels.select(url_rules.host().alias("host"), url_rules.path().alias("path"), "blocked"))
    assert [r.tokens for r in mined.collect()] == [["pills"]]


def test_few_bad_pages_make_a_rule_in_a_large_table(spark):
    host = "case when id < 35 then 'bad.org' when id < 75 then 'odd.mix.org' when id < 200 then 'odd.org' when id < 300 then 'mix.org' else 'fine.org' end"
    labelled = spark.range(30_000).selectExpr(f"{host} as host", "'/' as path", "id < 75 as blocked")
    assert sorted(r.tokens for r in url_rules.mined_rules(labelled).collect()) == [["bad"], ["mix", "odd"]]


def test_bad_host_takes_its_documents(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good if i % 10 == 0 else "same line\n" * 60, "bad") for i in range(40)]
    rows += [(100 + i, good if i else "short", f"good{i % 7}") for i in range(70)] + [(200, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_rules.judged(frame).filter("kept").collect()}
    assert kept == set(range(101, 170))
    assert host_rules.judged(frame.limit(0)).count() == 0


def test_measures_equal_brute_force(spark):
    rng = random.Random(6)
    parts = ["a", "b", "cc", " ", "  ", "\n", "\n", "\t", "\x0b", "\u00a0", "é", "🙂", "#", "$x", "a b a b a b", "same line\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " \n ", "word " * 60_000, "\n".join(["x y z"] * 3)]
    frame = docs(spark, texts)
    found = host_rules.judged(frame.union(frame.filter("doc_id < 5"))).collect()  # some rows are repeated
    assert len(found) == len(texts) + 5
    for row in found:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text[:200]
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_licences_are_inherited(spark):
    files = [
        (1, "lib/LICENSE", "MIT License\n\nReleased under the MIT License."), (2, "lib/a/b.py", "code"),
        (3, "lib/a/c.py", "# Licensed under the Apache License, Version 2.0.\ncode"), (4, "other.py", "a driving licence"),
        (5, "lib/a/COPYING", "This work is licensed under the GNU General Public License, version 3."), (6, None, None),
        (7, "library/x.py", ""),
    ]
    found = licenses.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string"))
    assert {r.doc_id: (r.licence, r.origin) for r in found.collect()} == {
        1: ("MIT", "own"), 2: ("GPL-3.0", "inherited"), 3: ("Apache-2.0", "own"), 4: (None, None), 5: ("GPL-3.0", "own"),
        6: (None, None), 7: (None, None),
    }


def test_licence_notices_may_run_over_lines(spark):
    gnu = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    texts = {
        "MIT": """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights""",
        "BSD-3-Clause": """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:""",
        "GPL-3.0": gnu, "GPL-2.0": gnu.replace("version 3", "version 2"),
        "LGPL-3.0": "/* SPDX-License-Identifier: LGPL-3.0-or-later */", "MIT OR ISC": "# SPDX-License-Identifier: MIT OR ISC\ncode",
    }
    files = [(name, "a.c", f"/* Some program\n{text}\n */\nint main() {{}}") for name, text in texts.items()]
    files += [(f"none{i}", "b.c", "these words are about a river\n" * 9) for i in range(20)]
    found = licenses.scan_licences(spark.createDataFrame(files, "doc_id string, path string, text string"))
    assert {r.doc_id: r.licence for r in found.collect() if r.licence} == {name: name for name in texts}


@pytest.mark.parametrize("name", ["small", "odd"])
def test_pipeline(spark, request, name):
    packed = corpus_pipeline.run(spark, request.getfixturevalue(name))
    assert packed.select("doc_id").distinct().count() > 50
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert whole.filter("n <> all").count() == 0


def test_copies_leave_the_pipeline(spark, small):
    text = " ".join(f"word{i}" for i in range(60))
    rows = docs(spark, [text, text, text + " more", "other", None])
    rows = rows.union(rows.filter("doc_id in (0, 3)"))
    once = corpus_pipeline.drop_exact_copies(spark, rows, small)
    assert sorted(r.doc_id for r in once.collect()) == [0, 2, 3, 4]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, once, small).collect()) == [0, 3, 4]


def test_texts_that_agree_by_four_fifths_are_near_copies(spark, small):
    words = [f"word{i}" for i in range(104)]
    rows = docs(spark, [" ".join(words), " ".join(words[:94] + [f"new{i}" for i in range(10)])])  # 90 of 110 shingles
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, rows, small).collect()] == [0]


def test_rows_that_share_an_id_leave_only_by_their_own_text(spark, small):
    long = [" ".join(f"{w}{i}" for i in range(60)) for w in ("first", "second")]
    rows = spark.createDataFrame([(3, long[0]), (5, long[0]), (5, long[1]), (5, long[1].replace(" ", "\n"))], "doc_id long, text string")
    once = corpus_pipeline.drop_exact_copies(spark, rows, small)
    assert sorted((r.doc_id, r.text.split()[0]) for r in once.collect()) == [(3, "first0"), (5, "second0")]
    near = corpus_pipeline.drop_near_copies(spark, rows, small)
    assert near.filter(F.col("text").startswith("second")).count() > 0
