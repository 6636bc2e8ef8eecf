"""Reproducible selection: training frames, seeded splits and samples.

Membership is a function of a seed and the row's content (a 64-bit xxhash),
never of partitioning or arrival order, so identical rows share a side and
reruns agree on any cluster layout.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.session import checkpoint_root

UNIT = float(2**53)
MIN_SPLIT_ROWS = 20


def content_hash(seed: int, columns: list[str], purpose: str | None = None) -> Column:
    """Seeded 64-bit hash of the named columns; another ``purpose`` gives an
    independent one."""
    named = [F.lit(purpose)] if purpose else []
    return F.xxhash64(*named, F.lit(seed), *[F.col(f"`{c}`") for c in columns])


def unit_draw(seed: int, columns: list[str], purpose: str | None = None) -> Column:
    """A uniform draw in [0, 1) determined by the seed, the row and the purpose."""
    return F.pmod(content_hash(seed, columns, purpose), F.lit(2**53)).cast("double") / F.lit(UNIT)


def training_frame(silver: DataFrame, include_neutral: bool = False) -> DataFrame:
    """Text and sentiment label with both present; neutral (2) dropped
    unless asked for."""
    rows = silver.select("text", "sentiment_label").dropna(subset=["text", "sentiment_label"])
    return rows if include_neutral else rows.where(F.col("sentiment_label") != 2)


def recent_reviews(silver: DataFrame, min_year: int = 2023) -> DataFrame:
    """Silver rows from ``min_year`` on (0 keeps all); a partition filter on
    stored silver."""
    return silver if not min_year else silver.where(F.col("review_year") >= min_year)


def train_test_split(rows: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Every row tagged ``side`` = 'train' or 'test' by a seeded draw.

    With ``fraction`` 1, or fewer than 20 rows, both sides are the whole
    input: each row appears once per side.  The row count is a scalar
    subquery, so the split stays one lazy plan."""
    if not (0.0 < fraction <= 1.0):
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    cols = rows.columns
    both = F.array(F.lit("train"), F.lit("test"))
    if fraction == 1.0:
        return rows.select(*cols, F.explode(both).alias("side"))
    n = rows.select(F.count(F.lit(1))).scalar()
    one = F.array(F.when(unit_draw(seed, cols) < fraction, F.lit("train")).otherwise(F.lit("test")))
    return rows.select(*cols, F.explode(F.when(n < MIN_SPLIT_ROWS, both).otherwise(one)).alias("side"))


def split_sides(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) from a ``train_test_split`` result."""
    return (
        tagged.where(F.col("side") == "train").drop("side"),
        tagged.where(F.col("side") == "test").drop("side"),
    )


def seeded_sample(rows: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows: those with the smallest seeded hash, ties
    broken by content.  For the small n of a preview; the top-n runs per
    partition, so at most n rows per partition meet in the final step."""
    cols = rows.columns
    return (
        rows.withColumn("_draw", content_hash(seed, cols))
        .orderBy("_draw", *cols)
        .limit(n)
        .drop("_draw")
    )


def capped_sample(
    rows: DataFrame, max_rows: int, seed: int = 42, slack: float = 0.02, total: int | None = None
) -> DataFrame:
    """Exactly min(max_rows, rows) rows chosen by seed and content; 0 keeps
    everything.  ``total`` may pass in a row count already known.

    Identical rows are first collapsed into one row with a copy count (a
    partial aggregate, so a row repeated a billion times costs one row).
    Each distinct row's seeded draw is uniform on [0, 1), so a threshold a
    little above max_rows / rows admits about the right number of copies:
    the admitted copies are counted, and the threshold is raised until they
    reach the cap.  Only the admitted distinct rows (about max_rows of them)
    are then ranked to cut the last one's copies exactly; no global sort of
    the table and no quantile sketch whose size grows with it."""
    if max_rows <= 0:
        return rows
    total = rows.count() if total is None else total
    if total <= max_rows:
        return rows
    cols = rows.columns
    checkpoint_root(rows.sparkSession)
    # A draw of its own: rows chosen by the split's would all fall on its train side.
    drawn = rows.withColumn("_draw", unit_draw(seed, cols, "sample"))
    target = min(1.0, max_rows / total * (1.0 + slack) + 50.0 / total)
    while True:
        admitted = (
            drawn.where(F.col("_draw") < target)
            .groupBy("_draw", *[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        copies = admitted.agg(F.sum("_copies")).first()[0] or 0
        if copies >= max_rows or target >= 1.0:
            break
        admitted.unpersist()
        grow = max(1.0 + 4 * slack, max_rows / max(copies, 1) * (1.0 + slack))
        target = min(1.0, target * grow + 100.0 / total)
    try:
        order = Window.orderBy("_draw", *[F.col(f"`{c}`") for c in cols])
        before = F.coalesce(F.sum("_copies").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        take = F.least(F.col("_copies"), F.lit(max_rows) - before)
        chosen = admitted.select(*cols, take.alias("_take")).where(F.col("_take") > 0)
        result = chosen.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_take").cast("int"))).alias("_copy"))
        return result.drop("_copy").checkpoint(eager=True)
    finally:
        admitted.unpersist()
