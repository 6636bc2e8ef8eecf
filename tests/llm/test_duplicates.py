"""Exact and near duplicates against brute force on generated rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reviewlake.llm import exact_dedup, near_dedup
from reviewlake.operators.components import connected_components
from reviewlake.session import work_dir

SCHEMA = "doc_id long, text string, kept string, component string"  # the last two only clash with results
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def corpus():
    """Made-up texts: families of edited copies, repeated and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 12, 60, 300]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = base[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0].replace(" ", " \n\t"), "", " ", None, None, "é" * 30_000, "word " * 50_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_exact_duplicates(spark):
    rows = corpus()
    groups: dict[str, list[int]] = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {
        (i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(frame(spark, rows), bucket_entries=7).collect()} == expected


def test_one_copy_of_a_repeated_row_stays(spark):
    rows = [(3, "a"), (3, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]
    found = exact_dedup.exact_duplicates(frame(spark, rows)).filter("kept").collect()
    assert sorted((r.doc_id, r.group_size) for r in found if r.doc_id) == [(3, 4)] and len(found) == 2


def test_directory_splits_overfull_buckets(spark):
    entries = exact_dedup.fingerprints(frame(spark, [(i, str(i)) for i in range(500)]))
    slots, depth = exact_dedup.directory(entries, bucket_entries=20)
    sizes = entries.withColumn("slot", exact_dedup.slot(depth)).join(slots, "slot").groupBy("bucket").count()
    assert depth >= 5 and max(r["count"] for r in sizes.collect()) <= 20
    assert sum(r["count"] for r in sizes.collect()) == 500


def test_documents_are_answered_by_their_bucket(spark, monkeypatch):
    rows = frame(spark, [(i, str(i % 50)) for i in range(200)])
    assert exact_dedup.exact_duplicates(rows, bucket_entries=5).filter("kept and group_size = 4").count() == 50
    build = exact_dedup.build_index

    def misplaced(*args):
        index = build(*args)
        return exact_dedup.Index(index.slots, index.depth, index.buckets.withColumn("bucket", index.buckets["bucket"] + 1))

    monkeypatch.setattr(exact_dedup, "build_index", misplaced)
    assert exact_dedup.exact_duplicates(rows, bucket_entries=5).filter("kept and group_size = 4").count() < 50


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def family():
    """Made-up texts around one long passage: most add much of their own, and
    only those that add little are near duplicates of each other."""
    passage = " ".join(f"common{i}" for i in range(84))
    return [(i, f"{passage} " + " ".join(f"own{i}x{k}" for k in range(16 if i < 175 else 5))) for i in range(200)]


@pytest.mark.parametrize("make", [corpus, family])
def test_near_duplicates(spark, make):
    rows = make()
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}
    def find(i):
        return i if parent[i] == i else find(parent[i])
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                high, low = sorted((find(a), find(b)), reverse=True)
                parent[high] = low
    expected = {(i, len(sets[i]), find(i), find(i) == i) for i in sets}
    assert len({find(i) for i in sets}) < len(sets) - 20
    assert {tuple(r) for r in near_dedup.near_duplicates(frame(spark, rows)).collect()} == expected


@pytest.mark.parametrize("apply", [exact_dedup.exact_duplicates, near_dedup.near_duplicates])
def test_empty_table(spark, apply):
    assert apply(frame(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 9)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"), work_dir(spark, "chain"))
    assert {tuple(r) for r in found.collect()} == {(i, 100) for i in range(100, 161)} | {(3, 3), (7, 3)}
