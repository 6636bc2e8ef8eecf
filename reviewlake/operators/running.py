"""Running totals over data in order, for groups of any size.

A window over a whole group would send a popular product's reviews, or a whole
table's scores, through one task.  Here the ordered rows are dealt to partitions
that are ranges, so a large group is spread over several.  Each partition totals
its own rows, and what came before is added from a table of one row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import work_dir
from reviewlake.sources.tables import stored

# How two partial results make one.
FOLDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
}


def same(left: str, right: str, columns: list[str]) -> Column:
    """Equality of the columns of two aliased tables, NULL equal to NULL."""
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def running(rows: DataFrame, keys: list[str], order: str, values: dict[str, Column], fold: str = "sum") -> DataFrame:
    """One row per distinct ``keys`` and ``order``, with two columns for each named
    value: ``<name>`` folds it over the rows there, ``<name>_before`` over the rows
    of the same keys with a smaller ``order`` (0 or NULL if there are none).

    ``keys`` may be empty: then the whole table is one group.
    """
    aggregate, both = FOLDS[fold]
    steps = rows.groupBy(*keys, order).agg(*[aggregate(value).alias(name) for name, value in values.items()])
    steps = stored(
        steps.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()),
        f"{work_dir(rows.sparkSession, 'running')}/steps",
    )
    earlier_parts = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        steps.groupBy(*keys, "_part").agg(*[aggregate(name).alias(name) for name in values])
        .select(*keys, "_part", F.count("*").over(earlier_parts).alias("_parts"),
                *[aggregate(name).over(earlier_parts).alias(f"_{name}") for name in values])
        .where("_parts > 0")
    )
    within = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = steps.select("*", *[aggregate(name).over(within).alias(f"{name}_before") for name in values])
    # At most one group enters a partition from the one before it.
    joined = local.alias("l").join(F.broadcast(carried).alias("c"), same("l", "c", [*keys, "_part"]), "left")
    return joined.select(
        *[f"l.{c}" for c in [*keys, order]],
        *[f"l.{name}" for name in values],
        *[both(F.col(f"l.{name}_before"), F.col(f"c._{name}")).alias(f"{name}_before") for name in values],
    )
