"""Conversation repair, filter audit and vector search against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np

from reviewlake.llm import conversation_repair, filter_audit, queries, vector_search

TURNS = "conv_id long, turn long, role string, text string, place string"


def cheapest_by_states(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Least (cost, audit) by going through the turns with every partial result,
    and the repaired turns."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    seen: set = set()

    def fault(role, text):
        if not text.strip(" \t\n\x0b\x0c\r"):
            return "blank"
        if (role, text) in seen:
            return "duplicate"
        seen.add((role, text))
        return "" if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated"

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for last, (cost, audit, out) in list(states.items()):
                for role in ("user", "assistant"):
                    if role[0] in follow[last]:
                        new = (cost + 3, audit + "I", out + [(role, "")])
                        states[role[0]] = min(states.get(role[0], new), new)
        return states

    states = inserted({"": (0, "", [])})
    for role, text in turns:
        found, after = fault(role, text), {}
        for last, (cost, audit, out) in states.items():
            options = [(last, (cost + 4, audit + "D", out))]
            if found not in ("blank", "duplicate"):
                extra = 3 * (found == "truncated")
                if role[:1] and role[0] in follow[last]:
                    options.append((role[0], (cost + extra, audit + "K", out + [(role, text)])))
                options += [
                    (r[0], (cost + extra + 3, audit + "R", out + [(r, text)])) for r in ("user", "assistant") if r[0] in follow[last]
                ]
            for state, new in options:
                after[state] = min(after.get(state, new), new)
        states = inserted(after)
    return min(states[s] for s in ("", "a") if s in states)


def test_repairs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE", 3)
    rng = random.Random(4)
    # Made-up turns with every kind of fault.
    rows = []
    for conv in [*range(300), None]:
        turn = 0
        for _ in range(rng.randrange(1, 9)):
            turn += rng.choice([1, 1, 1, 2])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = rng.choice(["One.", "Two! \n", "three", " \t", None, "Four? ", "é."])
            rows += [(conv, turn, role, text, "x")] * rng.choice([1, 1, 1, 2])
    rows += [(500, None, "user", "Hi.", "x"), (500, None, "user", "Hi.", "x"), (500, 7, "assistant", "Yes.", "x")]
    rows += [(501, i, "ua"[i % 2] + "x", f"Text {i}.", "x") for i in range(50)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*range(300), None, 500, 501, 900]], "conv_id long")
    found = {r.conv_id: r for r in queries.conversation_repairs(turns, ids).collect()}
    assert len(found) == 304
    for conv, row in found.items():
        own = [(r[1], " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows if r[0] == conv]
        cost, audit, kept = cheapest_by_states([(role, text) for _, role, text in own])
        assert (row.cost, row.audit) == (cost, audit)
        lines = "\n".join(f"{role}:{text}" for role, text in kept)
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        numbers = {turn for turn, *_ in own} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.blank == sum(not re.search(r"[^\x20\x09-\x0D]", text) for *_, text in own)
    assert queries.conversation_repairs(turns.limit(0), ids.limit(0)).count() == 0


def test_filter_interactions_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["ab", "Cd", "é", "#x", "EFG", "🙂", "h", "i&j"] + [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choices(words[rng.choice([0, 8]) :], k=rng.choice([0, 20, 110, 150]))) for _ in range(60)]
    texts += [" ".join(f"w{i}" for i in range(120)), None, "", "A" * 200_000, "x y " * 60]
    rows = [(i, rng.choice(texts), rng.choice(["en", None, "de"]), -1, True) for i in range(300)]
    rows += [rows[3], rows[3], (None, texts[0], "en", 0, False), (None, texts[0], "en", 0, False)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int, good boolean")
    table = spark.createDataFrame(labels + [(None, 1, 1)], "doc_id long, quality int, toxic int")

    first: dict = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    known, judged = {i: (q, t) for i, q, t in labels}, []
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(own) < 100, "B": 100 * len(set(own)) < 80 * len(own), "D": bool(re.search("[#$%&*|]", text)),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": doc_id is not None and first[text] < doc_id,
        }
        judged.append((lang or "", {name for name, bad in fails.items() if bad}, *known.get(doc_id, (0, 0))))
    expected = {}
    for part in {p for p, *_ in judged}:
        own = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in j[1] for j in own) - len(gone), sum(j[1] == {name} for j in own),
                    sum(j[2] == 1 for j in gone), sum(j[3] == 1 for j in gone),
                ]
    shapley: dict = {}
    for (part, order, step), values in expected.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + values[1]
    found = filter_audit.filter_interactions(docs, table).collect()
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert list(r[3:9]) == expected[tuple(r[:3])], r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.filter_interactions(docs.limit(0), table).count() == 0


def nearest_by_brute_force(rows: dict, query: int, k: int) -> list[tuple[int, float]]:
    apart = [(float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query]
    return [(i, d) for d, i in sorted(apart)[:k]]


def test_search_finds_neighbours_among_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(8).astype(np.float32).astype(float) for i in range(900)}
    for i in range(0, 900, 3):  # one very common vector
        vectors[i] = vectors[0]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [None] + [1.0] * 7), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8),
           (None, [1.0] * 8), (1005, [1.0] * 5), (1006, [])]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(i, v, "x") for i, v in odd] + [(0, vectors[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, leaf string")
    queries_ = table.filter("vec_id % 10 = 0 or vec_id >= 1000")
    small = vector_search.ForestSettings(sample=400, leaf=20, probes=50)
    found: dict = {}
    for r in vector_search.nearest_neighbours(table, queries_, 10, settings=small).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(found[r.query_id]) == r["rank"]
    assert set(found) == set(range(0, 900, 10))
    hits = 0
    for query, near in found.items():
        true = nearest_by_brute_force(vectors, query, 10)
        assert len(near) == 10 and all(np.isclose(d, np.linalg.norm(vectors[i] - vectors[query]), rtol=1e-12) for i, d in near)
        if query % 3 == 0:  # ties go to the smaller ids
            assert near == true
        hits += len({i for i, _ in near} & {i for i, _ in true})
    assert hits >= 9 * len(found)
    few = table.filter("vec_id in (1, 2, 4)")
    assert [r.vec_id for r in vector_search.nearest_neighbours(few, few.filter("vec_id = 1")).collect()] == [
        i for i, _ in nearest_by_brute_force({i: vectors[i] for i in (1, 2, 4)}, 1, 10)
    ]
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0
