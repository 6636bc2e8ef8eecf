"""Cheapest repair of a conversation's structure by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  The grammar is in Chomsky normal form: symbol (p, q)
derives what takes the reader from state p to state q, so (p, q) -> (p, r) (r, q)
for every r.  A terminal is a turn under one edit (kept, given another role,
deleted); inserted turns derive from no turn at all, and cells are closed under
them.

A cell holds, for each symbol, the least (cost, audit) over its span of turns,
where the audit has one letter for each edit.  Cells of neighbouring spans combine
into that of both, from single turns up.  Any split of a span gives the same cell,
so a long conversation is parsed in pieces by several tasks and the pieces'
cells are combined.

Equal costs go to the smaller audit.  That is safe from cell to cell: two audits of
one span and symbol with equal cost are never prefixes of each other, since the
longer one would hold more insertions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored
from reviewlake.session import work_dir

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
# States: at the start, after the system turn, after a user's, after an assistant's.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES = range(4)
ENDS = (0, 3)
GIVEN = "ua"  # initials of the roles that a turn may be given or inserted with
FAULTS = ["blank", "duplicate", "truncated"]
PIECE = 4096  # turns of one conversation that are parsed at once, at most

Cell = dict[tuple[int, int], tuple[int, str]]


def better(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = (cost, audit)


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                better(cell, (p, q), cost + more, audit + rest)
    return cell


def insertions() -> Cell:
    """The cell of an empty span: turns that are only inserted."""
    cell: Cell = {(p, p): (0, "") for p in STATES}
    for _ in STATES:
        for (p, r), (cost, audit) in list(cell.items()):
            for role in GIVEN:
                if (r, role) in STEPS:
                    better(cell, (p, STEPS[r, role]), cost + COSTS[INSERT], audit + INSERT)
    return cell


EMPTY = insertions()


@lru_cache
def single(initial: str, fault: str) -> Cell:
    """The cell of one turn, with insertions on both sides."""
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE) for p in STATES}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for (p, role), q in STEPS.items():
            if role == initial:
                better(cell, (p, q), COSTS[KEEP] + extra, KEEP)
            if role in GIVEN:
                better(cell, (p, q), COSTS[REROLE] + extra, REROLE)
    return joined(joined(EMPTY, cell), EMPTY)


def combined(cells: list[Cell]) -> Cell:
    """Neighbouring cells combined in pairs until one spans all."""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0] if cells else EMPTY


@lru_cache(100_000)
def parsed(turns: tuple[tuple[str, str], ...]) -> Cell:
    """The cell of successive turns, given as (role initial, fault)."""
    return combined([single(*turn) for turn in turns])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the whole conversation."""
    return min(cell[0, end] for end in ENDS if (0, end) in cell)


def illegal(one: str, following: str) -> bool:
    return one + following not in ("su", "ua", "au")


FOUND = "first: string, last: string, illegal: bigint, symbols: array<int>, costs: array<bigint>, audits: array<string>"


def piece(turns: list) -> tuple:
    """What successive turns (at, initial, fault) add to their conversation."""
    initials = [turn.initial for turn in turns]
    cell = parsed(tuple((turn.initial, turn.fault) for turn in turns))
    return (
        initials[0], initials[-1], sum(map(illegal, initials, initials[1:])),
        [4 * p + q for p, q in cell], [cost for cost, _ in cell.values()], [audit for _, audit in cell.values()],
    )


def repair(pieces: list) -> tuple:
    """The cheapest repair of a conversation, from its pieces in order."""
    found = [p.found for p in pieces]
    cells = [{divmod(s, 4): (c, a) for s, c, a in zip(f.symbols, f.costs, f.audits, strict=True)} for f in found]
    between = sum(illegal(a.last, b.first) for a, b in zip(found, found[1:]))
    return between + sum(f.illegal for f in found), *cheapest(combined(cells))


def edits(audit: str) -> list:
    """Each turn that stays or is inserted: its place, edit, the role that belongs
    there (the last turn is an assistant's) and its number among the found turns."""
    left, place, number, found = len(audit) - audit.count(DELETE), 0, 0, []
    for edit in audit:
        if edit != DELETE:
            found.append((place, edit, "user" if (left - place) % 2 == 0 else "assistant", None if edit == INSERT else number))
            place += 1
        number += edit != INSERT
    return found


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, digest (of role and text), copy (its number among
    equal turns), initial (of the role) and fault: the first that applies of blank, duplicate (role and text seen
    earlier in the conversation) and truncated (no sentence end), or ''."""
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.to_json(F.struct("role", "text")).cast("binary"), 256))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
        .otherwise("")
    )
    return rows.withColumn("initial", F.substring("role", 1, 1)).withColumn("fault", fault)


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair of each conversation and the repaired turns.

    The first table has one row per conversation: conv_id, gaps (turn numbers
    missing between the least and the greatest), blank, duplicate, truncated and
    illegal (neighbours whose roles can't follow each other) as found, and cost and
    audit of the cheapest repair.  The second has conv_id, place (from 0), edit,
    role and text of each turn that stays or is inserted.

    Takes conv_id, turn, role and text; other columns are ignored.  A null role or
    text counts as one space.  Turns are ordered by number, those without one
    first; where a number is repeated, by role and digest, so that equal turns are
    neighbours.  Rows without conv_id are one conversation.  An empty table gives
    two empty ones.
    """
    path = work_dir(turns.sparkSession, "conversation-repair")
    order = ["conv_id", "turn", "role", "digest", "copy"]
    # Partitions are ranges, so ``at`` grows along each conversation.
    rows = stored(
        with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        f"{path}/turns",
    )
    pieces = stored(
        rows.groupBy("conv_id", F.expr(f"at div {PIECE}").alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "initial", "fault"))).alias("turns"))
        .select("conv_id", "piece", F.udf(piece, f"struct<{FOUND}>", useArrow=False)("turns").alias("found"), "turns.at"),
        f"{path}/pieces",
    )
    repairs = stored(
        pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "found"))).alias("pieces"))
        .select("conv_id", F.udf(repair, "struct<illegal: bigint, cost: bigint, audit: string>", useArrow=False)("pieces").alias("found")).select("conv_id", "found.*"),
        f"{path}/repairs",
    )
    number = F.col("turn").cast("decimal(20,0)")
    gaps = F.max(number) - F.min(number) + 1 - F.count_distinct("turn")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS]
    )
    report = counts.alias("c").join(repairs.alias("r"), F.expr("c.conv_id <=> r.conv_id")).select(
        "c.*", "r.illegal", "r.cost", "r.audit"
    )
    return report, repaired_turns(rows, pieces, repairs)


def repaired_turns(rows: DataFrame, pieces: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id, place, edit, role and text after the repairs."""
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.select(
        "conv_id", "at", F.coalesce(F.sum(F.size("at")).over(before), F.lit(0)).alias("before")
    ).select("conv_id", "before", F.posexplode("at").alias("i", "at"))
    numbered = numbered.select("conv_id", (F.col("before") + F.col("i")).alias("number"), "at")
    step = "array<struct<place: bigint, edit: string, role: string, number: bigint>>"
    steps = repairs.select("conv_id", F.explode(F.udf(edits, step, useArrow=False)("audit")).alias("e")).select("conv_id", "e.*")
    return (
        steps.alias("s")
        .join(numbered.alias("n"), F.expr("s.conv_id <=> n.conv_id and s.number = n.number"), "left")
        .join(rows.alias("r"), F.expr("n.at = r.at"), "left")
        .select(
            "s.conv_id", "s.place", "s.edit",
            F.when(F.col("s.edit") == KEEP, F.col("r.role")).otherwise(F.col("s.role")).alias("role"),
            F.coalesce("r.text", F.lit("")).alias("text"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 (lower-case hex) of its ``role:text`` lines in the
    order of place.  Lines pass one by one, so no conversation is held whole."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, id_type = None, None, None

        def closed(done: list[tuple]) -> pa.RecordBatch:
            ids, digests = zip(*done)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array([d.hexdigest() for d in digests])], ["conv_id", "repaired_sha256"]
            )

        for batch in batches:
            id_type, done = batch.schema.field("conv_id").type, []
            for conv_id, line in zip(*[column.to_pylist() for column in batch.columns]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(f"\n{line}".encode())
            if done:
                yield closed(done)
        if digest is not None:
            yield closed([(current, digest)])

    return (
        turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
        .mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
    )
