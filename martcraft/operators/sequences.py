"""Running totals and previous rows within groups, without gathering a group in one task.

A plain window sorts each whole group in one task, so one that holds a large part of all
rows never gets finished.  Here rows are range-partitioned by group and order, so that a
group may span many partitions.  Windows work within a partition, and what a partition
needs of those before it is its predecessors' last row: one row for each partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.session import checkpoint_root


def in_sequence(
    df: DataFrame, group: Sequence[str], order: Sequence[str], amount: Column | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """``df`` with ``running`` and ``previous``.

    ``running`` is the total of ``amount`` from the group's first row to this one; by
    default it counts rows, so it is the row's number.  ``previous`` is a struct of the
    columns ``carry`` (default: ``order``) of the row before, NULL for the first.  Rows are
    in ascending ``order``, which must have no ties within a group; NULLs come first, and a
    NULL group is a group.  Without ``group`` the whole table is one.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = Window.partitionBy("_part", *group).orderBy(*order)
    carried = F.struct(*(carry or order))
    numbered = (
        df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_sum", F.sum(F.lit(1) if amount is None else amount).over(rows.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_before", F.lag(carried).over(rows))
        .checkpoint()
    )
    # One row for each partition: its last, with the total of that row's group up to here.
    last = F.max(F.struct(*group, *order, F.col("_sum"), carried.alias("_row"))).alias("_last")
    of_group = Window.partitionBy(*[f"_last.{g}" for g in group]).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    ends = numbered.groupBy("_part").agg(last).withColumn("_total", F.sum("_last._sum").over(of_group))
    earlier = ends.select("_part", F.lag(F.struct("_last", "_total")).over(Window.orderBy("_part")).alias("_end"))
    goes_on = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_end._last.{g}")) for g in group], F.col("_end").isNotNull())
    return numbered.join(F.broadcast(earlier), "_part").select(
        *df.columns,
        (F.col("_sum") + F.when(goes_on, F.col("_end._total")).otherwise(0)).alias("running"),
        F.coalesce("_before", F.when(goes_on, F.col("_end._last._row"))).alias("previous"),
    )
