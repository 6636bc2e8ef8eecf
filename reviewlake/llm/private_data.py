"""Personal data and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Removing them
is not enough where other words point at the same person, so a second step
measures, over the whole corpus, how much a term discloses about a protected
entity c.  With p the share of documents, the disclosure of term t is

    PMI(c, t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c),

which is 1 if t never occurs without c and 0 if they are independent.  Entities and
the terms that may disclose them are of two kinds:

* A value, such as a phone number, and the words that stand near it.
* All e-mail addresses that share a part of a name, and that part.  Most addresses are
  rare, but their owner's name often stands in the text as well.

Few observations prove little, so an estimate that rests on n different surroundings
is multiplied by n / (n + 1); copies of a text add none.  That an address spells the
term counts like several surroundings.  Terms beyond a threshold are removed wherever
they occur, in any case.

Everything is DataFrame functions.  The patterns are linear in the text: their
repetitions are possessive, and a match may only start where a longer one
could not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored, text_or_empty
from reviewlake.session import work_dir

# Each pattern matches what the plain one in its comment matches.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+, only where it has 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
# What must hold for a match x besides its pattern.
CHECKS = {
    "ip": r"x.value rlike '^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})([.]|$)){4}$'",
    "card": """aggregate(sequence(1, length(x.digits)), 0, (sum, k) -> sum + int(substr(
        if(k % 2 = length(x.digits) % 2, x.digits, translate(x.digits, '0123456789', '0246813579')), k, 1))) % 10 = 0""",
    "phone": "length(x.digits) between 9 and 15",
}
WORD_GAP = r"[^\p{L}\p{N}]+"
BLOCK = 512


NAME_PART = r"\p{L}{3,}"


@dataclass(frozen=True)
class Disclosure:
    """When a term gives a protected entity away."""

    threshold: float = 0.75
    spelled: int = 3  # surroundings that a name part in an address counts for
    reach: int = 80  # characters on either side of a value whose words are examined


def _with_kind(docs: DataFrame, kind: str, pattern: Column, reach: int) -> DataFrame:
    """Adds ``_<kind>``: array<struct<kind, start, end, value, digits, around>>.

    The text between matches gives their positions as running sums of lengths;
    sums per block keep that fast for texts with very many matches.  The inner
    function gets them as one value, so they are computed once for each text.
    """
    text = F.col("_text")
    return (
        docs.withColumn("_hit", F.regexp_extract_all(text, pattern, F.lit(0)))
        .withColumn("_gap", F.when(F.size("_hit") > 0, F.split(text, pattern, -1)))
        .withColumn("_width", F.expr("zip_with(_gap, _hit, (g, h) -> length(g) + coalesce(length(h), 0))"))
        .withColumn("_sum", F.expr(f"""transform(sequence(0, size(_hit) div {BLOCK}),
            b -> aggregate(slice(_width, b * {BLOCK} + 1, {BLOCK}), 0, (s, w) -> s + w))"""))
        .withColumn(f"_{kind}", F.expr(f"""
            filter(transform(array(struct(_gap, _width, _sum)), v -> transform(_hit, (m, i) -> named_struct(
                'kind', '{kind}',
                'start', aggregate(slice(v._sum, 1, i div {BLOCK}), length(v._gap[i]), (s, w) -> s + w)
                    + aggregate(slice(v._width, i div {BLOCK} * {BLOCK} + 1, i % {BLOCK}), 0, (s, w) -> s + w),
                'end', length(m),
                'value', m,
                'digits', regexp_replace(m, '[^0-9]', ''),
                'around', concat(right(v._gap[i], {reach}), ' ', left(v._gap[i + 1], {reach})))))[0],
                x -> {CHECKS.get(kind, 'true')})"""))
        .withColumn(f"_{kind}", F.expr(f"""transform(_{kind}, x -> named_struct('kind', x.kind, 'start', x.start,
            'end', x.start + x.end, 'value', x.value, 'around', x.around))"""))
        .drop("_hit", "_gap", "_width", "_sum")
    )


def _with_values(docs: DataFrame, reach: int) -> DataFrame:
    docs = docs.withColumn("_text", text_or_empty())
    for kind, pattern in PATTERNS.items():
        docs = _with_kind(docs, kind, F.lit(pattern), reach)
    return docs.withColumn("_spans", F.concat(*[f"_{k}" for k in PATTERNS])).drop(*[f"_{k}" for k in PATTERNS])


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), WORD_GAP), lambda w: F.length(w) >= 3))


def _held_terms(docs: DataFrame) -> DataFrame:
    """doc_id and each distinct word of its text that stands outside e-mail addresses."""
    text = text_or_empty()
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return docs.select("doc_id", F.explode_outer(_words(outside)).alias("term")).filter("term is not null")


def _candidates(mentions: DataFrame, limits: Disclosure, path: str) -> tuple[DataFrame, DataFrame]:
    """(entity, doc_id) and (entity, n_entity, term, weight) for all pairs whose
    evidence can reach the threshold."""
    parts = mentions.filter("kind = 'email'").select(
        "doc_id", "around", F.explode(F.array_distinct(
            F.regexp_extract_all(F.lower(F.substring_index("value", "@", 1)), F.lit(NAME_PART), F.lit(0))
        )).alias("term"),
    ).withColumn("entity", F.concat(F.lit("name:"), "term"))
    values = mentions.withColumn("entity", F.concat("kind", F.lit(":"), "value"))
    members = stored(
        values.select("entity", "doc_id").union(parts.select("entity", "doc_id")).distinct(), f"{path}/members"
    )
    enough = F.col("weight") >= limits.threshold
    weight = lambda credit: (F.count_distinct("around") + credit) / (F.count_distinct("around") + credit + 1)
    known = values.groupBy("entity").agg(weight(0).alias("weight")).filter(enough).drop("weight")
    near = values.join(known, "entity").select("entity", "around", F.explode(_words(F.col("around"))).alias("term"))
    pairs = near.groupBy("entity", "term").agg(weight(0).alias("weight")).union(
        parts.groupBy("entity", "term").agg(weight(limits.spelled).alias("weight"))
    )
    sizes = members.groupBy("entity").agg(F.count("*").alias("n_entity"))
    return members, stored(pairs.filter(enough).join(sizes, "entity"), f"{path}/candidates")


def disclosing_terms(docs: DataFrame, path: str, limits: Disclosure) -> DataFrame:
    """(doc_id, term) for every document that holds a disclosing term.  Counts cover
    all of ``docs``."""
    # An outer explode: for a plain one, Spark adds a filter on the array's size,
    # which would run all patterns once more.
    mentions = stored(
        _with_values(docs.select("doc_id", "text"), limits.reach)
        .select("doc_id", F.explode_outer("_spans").alias("s")).filter("s is not null and doc_id is not null")
        .select("doc_id", "s.kind", "s.value", "s.around"),
        f"{path}/mentions",
    )
    members, pairs = _candidates(mentions, limits, path)
    total, held = F.lit(float(docs.count())), _held_terms(docs.filter("doc_id is not null"))

    def disclosure(n_both: Column) -> Column:
        surprise = F.log(n_both * total / (F.col("n_entity") * F.col("n_term")))
        return F.col("weight") * surprise / F.log(total / F.col("n_entity"))

    # Counting words before the join keeps frequent ones from meeting in one task.  The
    # most that entity and term can have in common then rules out nearly all pairs.
    counts = held.groupBy("term").agg(F.count("*").alias("n_term"))
    possible = stored(
        pairs.join(counts, "term").filter(F.col("n_entity") < total)
        .filter(disclosure(F.least("n_entity", "n_term")) >= limits.threshold),
        f"{path}/possible",
    )
    holders = stored(held.join(possible.select("term").distinct(), "term", "left_semi"), f"{path}/holders")
    both = (
        possible.select("entity", "term").join(members, "entity").join(holders, ["doc_id", "term"])
        .groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    )
    found = possible.join(both, ["entity", "term"]).filter(disclosure(F.col("n_both")) >= limits.threshold)
    return stored(holders.join(found.select("term").distinct(), "term", "left_semi"), f"{path}/found")


def with_spans(docs: DataFrame, limits: Disclosure | None = None) -> DataFrame:
    """``docs`` with ``_text`` (never null) and ``_spans``, an
    array<struct<kind, start, end, value, around>> ordered by kind and start.

    Positions count code points and ``end`` is exclusive.  Kinds are email,
    ip, card and phone, then term for disclosing terms; spans of different
    kinds may overlap.  Columns other than doc_id and text stay as they are.
    A null text counts as empty; a row without doc_id gets no terms.
    """
    limits = limits or Disclosure()
    terms = disclosing_terms(docs, work_dir(docs.sparkSession, "private-data"), limits)
    if terms.isEmpty():
        return _with_values(docs, limits.reach)
    held = terms.groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("_terms"))
    found = _with_values(docs.join(held, "doc_id", "left"), limits.reach)
    words = F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.coalesce(F.array_join("_terms", "|"), F.lit("(?!)")), F.lit(r")(?![\p{L}\p{N}])")
    )
    found = _with_kind(found.withColumn("_pattern", words), "term", F.col("_pattern"), limits.reach)
    return found.withColumn("_spans", F.concat("_spans", "_term")).drop("_term", "_terms", "_pattern")


def redacted(docs: DataFrame, limits: Disclosure | None = None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as
    ``<email>``; overlapping spans become one, named by the first and longest.  Texts
    without spans, null ones included, stay as they are."""
    merged = """aggregate(array_sort(transform(_spans, s -> struct(s.start, -s.end as before, s.end, s.kind))),
        cast(array() as array<struct<start: int, end: int, kind: string>>),
        (done, s) -> if(size(done) > 0 and s.start < element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, s.end), 'kind', element_at(done, -1).kind))),
            concat(done, array(named_struct('start', s.start, 'end', s.end, 'kind', s.kind)))))"""
    text = """concat(
        array_join(transform(_merged, (s, i) -> concat(
            substring(_text, if(i = 0, 0, _merged[i - 1].end) + 1, s.start - if(i = 0, 0, _merged[i - 1].end)),
            '<', s.kind, '>')), ''),
        substring(_text, element_at(_merged, -1).end + 1))"""
    return (
        with_spans(docs, limits)
        .withColumn("_merged", F.expr(merged))
        .withColumn("text", F.when(F.size("_merged") > 0, F.expr(text)).otherwise(F.col("text")))
        .select(*docs.columns)
    )
