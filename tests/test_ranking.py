"""Distributed ranks within groups equal a sort of each whole group."""

import random

from pyspark.sql import functions as F

from martcraft.operators.ranking import rank_within_groups


def test_ranks_match_a_whole_group_sort(spark):
    rng = random.Random(3)
    # one group holds most rows and spans many partitions; values repeat (ties)
    rows = [("big", rng.randint(0, 50), f"k{i:05d}") for i in range(3000)]
    rows += [(f"g{g}", rng.randint(0, 5), f"k{g}_{i}") for g in range(20) for i in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "grp string, v int, k string")
    out = rank_within_groups(df, ["grp"], [F.col("v").desc(), F.col("k").asc()], partitions=7)
    got = {(r["grp"], r["k"]): (r["group_rank"], r["group_size"]) for r in out.collect()}
    expected = {}
    for grp in {g for g, _, _ in rows}:
        members = sorted((r for r in rows if r[0] == grp), key=lambda r: (-r[1], r[2]))
        for rank, (g, _, k) in enumerate(members, start=1):
            expected[(g, k)] = (rank, len(members))
    assert got == expected
