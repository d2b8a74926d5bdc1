"""Exact order statistics without gathering a column into one task.

Equal values are counted first, so repeats cost nothing.  The distinct values are then
range-partitioned in order and each partition's rows counted; that tells which partition
holds a wanted rank, and only there are counts summed up value by value.  The driver sees
one number for each partition and the values asked for.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.session import checkpoint_root


def _counted(df: DataFrame, column: str) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Counts per distinct value with their range partition, and the rows of each partition in order."""
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    return placed, [(r["part"], r["n"]) for r in sizes]


def _at_ranks(placed: DataFrame, sizes: list[tuple[int, int]], ranks: list[int]) -> list:
    """The values at 0-based ``ranks`` of the ascending column."""
    wanted, before = {}, 0
    for part, n in sizes:
        for rank in ranks:
            if before <= rank < before + n:
                wanted[rank] = (part, rank - before)
        before += n
    if len(wanted) < len(set(ranks)):
        raise ValueError(f"ranks must lie in [0, {before})")
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    running = placed.where(F.col("part").isin(sorted({p for p, _ in wanted.values()}))).withColumn("up_to", up_to)
    hits = [
        F.min(F.when((F.col("part") == part) & (F.col("up_to") > offset), F.col("value")))
        for part, offset in (wanted[r] for r in ranks)
    ]
    return list(running.agg(*hits).first())


def exact_order_statistics(df: DataFrame, column: str, ranks: list[int]) -> list:
    """Values at the given 0-based ranks of the ascending non-NULL ``column``."""
    return _at_ranks(*_counted(df, column), ranks) if ranks else []


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of the non-NULL values (mean of the two middle values for an
    even count); ``None`` when there are none."""
    placed, sizes = _counted(df, column)
    n = sum(size for _, size in sizes)
    if n == 0:
        return None
    low, high = _at_ranks(placed, sizes, [(n - 1) // 2, n // 2])
    return (float(low) + float(high)) / 2.0


def rows_below(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``(value, below)``: how many rows lie below each distinct non-NULL value; and the number of such rows."""
    placed, sizes = _counted(df, column)
    up_to_part = list(accumulate(n for _, n in sizes))
    earlier = df.sparkSession.createDataFrame(
        [(part, total - n) for (part, n), total in zip(sizes, up_to_part)], "part int, earlier long"
    )
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    # One row for each shuffle partition is broadcast.
    below = placed.withColumn("up_to", up_to).join(F.broadcast(earlier), "part").select(
        "value", (F.col("earlier") + F.col("up_to") - F.col("n")).alias("below")
    )
    return below, up_to_part[-1] if sizes else 0
