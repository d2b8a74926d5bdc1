"""Exact ranks within groups without gathering any group in one task.

``Window.partitionBy(group).orderBy(...)`` sorts each whole group inside one task,
so a group that grows with the data (every seller of a month, say) eventually
does not fit.  Here the rows are range-partitioned on (group, order) instead --
a group may span many partitions -- and the partition assignment is fixed with a
checkpoint.  Each row is numbered within its (partition, group) chunk, which is
at most one partition, and the chunk's offset is the number of rows of the same
group in earlier partitions, taken from a small table of per-chunk counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcraft.session import checkpoint_root


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``group_rank`` (1-based, in ``order``) and ``group_size``.

    ``order`` must make the order within a group total (end it with a unique key)
    for ranks to be deterministic.  ``partitions`` defaults to the session's
    shuffle partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    placed = (
        df.repartitionByRange(n, *keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    chunk = Window.partitionBy("_part", *group_cols).orderBy(*order)
    local = placed.withColumn("_local_rank", F.row_number().over(chunk))
    counts = placed.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols,
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("group_size"),
    )
    ranked = local.join(offsets, [*group_cols, "_part"], "inner")
    return ranked.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_local_rank")).alias("group_rank"),
        "group_size",
    )
