"""Full refresh from raw tables that may hold repeated and faulty rows.

Repeated rows are dropped and rows that would break a rule of the marts are set aside,
with every fault found, in tables named ``quarantined_<raw table>``.  The marts are built
from the rows that are left.  Rows that refer to an order set aside are set aside too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.functions import short_id
from martcraft.operators.joins import union_all
from martcraft.operators.quality import MART_RULES, quality_report
from martcraft.plans.build import default_location, store_category_lookup, store_marts
from martcraft.plans.model import MartSet
from martcraft.session import scratch_path
from martcraft.sources.storage import materialize

_TABLES = (
    "shoppers", "merchants", "product_catalog", "purchases", "order_lines", "order_payments", "order_reviews",
)


def _kept_aside(df: DataFrame) -> DataFrame:
    """``df`` as written to scratch, so Spark knows its size and broadcasts it in joins if it is small."""
    path = scratch_path(df.sparkSession, "checked")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _distinct(raw: DataFrame) -> DataFrame:
    """The distinct rows of ``raw``; only rows whose hash occurs more than once are moved and compared."""
    # A hash skips NULLs, so where they are is hashed as well.
    of_row = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])
    hashes = raw.groupBy(of_row.alias("_hash")).agg(F.count(F.lit(1)).alias("n"))
    shared, same = _kept_aside(hashes.where(F.col("n") > 1).select("_hash")), of_row == F.col("_hash")
    compared = _kept_aside(raw.join(shared, same, "left_semi").distinct())
    return raw.join(shared, same, "left_anti").unionByName(compared)


def _unknown(child: DataFrame, parent: DataFrame, column: str, name: str) -> DataFrame:
    """The ids in ``column`` of ``child``, in their short form, that ``parent`` lacks."""
    ids = child.where(F.col(column).isNotNull()).select(short_id(column).alias(name)).distinct()
    return _kept_aside(ids.join(parent.select(short_id(column).alias(name)), name, "left_anti"))


def _checked(
    raw: DataFrame, faults: Mapping[str, Column], parents: Mapping[str, DataFrame], required: tuple[str, ...]
) -> DataFrame:
    """The distinct rows of ``raw`` with an array of their ``faults``.

    ``faults`` maps a fault to its condition, ``parents`` an id column to the table
    that must have the id.  Only ids in ``required`` may not be NULL.

    Repeats and unknown ids are looked for once and written down, so reading the result
    again moves no rows unless those are too many to broadcast.
    """
    rows, found = _distinct(raw), [F.when(broken, F.lit(fault)) for fault, broken in faults.items()]
    for column, parent in parents.items():
        name = f"_unknown_{column}"
        rows = rows.join(_unknown(raw, parent, column, name), short_id(column) == F.col(name), "left")
        unknown = F.col(name).isNotNull()
        if column in required:
            unknown |= F.col(column).isNull()
        found.append(F.when(unknown, F.lit(f"{column} is missing or unknown")))
    listed = F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")
    return rows.select(*[F.col(c) for c in raw.columns], listed.alias("faults"))


def build_clean_marts(models: MartSet, location: str | None = None) -> DataFrame:
    """Clean the raw tables of ``models``, store the marts of what is left and run their rules.

    Returns ``(table, rows_read, repeats_removed, rows_quarantined, rows_kept)`` per raw
    table.  The outcome of the rules is stored as table ``clean_mart_rules``.  Every
    table replaces its previous version.
    """
    spark = models.spark
    location = location or default_location(spark)
    kept: dict[str, DataFrame] = {}
    checked: dict[str, DataFrame] = {}

    def check(table: str, faults: Mapping[str, Column] = {}, parents: Mapping[str, DataFrame] = {},
              required: tuple[str, ...] = ()) -> None:
        checked[table] = _checked(models.raw(table), faults, parents, required)
        kept[table] = checked[table].where(F.size("faults") == 0).drop("faults")

    for table in ("shoppers", "merchants", "product_catalog"):
        check(table)
    check(
        "purchases", {"order_status is missing": F.col("order_status").isNull()},
        {"customer_id": kept["shoppers"]}, ("customer_id",),
    )
    order = {"order_id": kept["purchases"]}
    check(
        "order_lines", {},
        {**order, "product_id": kept["product_catalog"], "seller_id": kept["merchants"]}, ("order_id",),
    )
    check("order_payments", {}, order, ("order_id",))
    score = F.col("review_score").cast("int")
    check(
        "order_reviews", {"review_score is not from 1 to 5": score.isNull() | ~score.between(1, 5)}, order, ("order_id",)
    )
    for table in ("purchases", "order_lines", "order_payments", "order_reviews"):
        materialize(checked[table].where(F.size("faults") > 0), f"quarantined_{table}", location)

    clean = MartSet(spark, raw={**kept, "category_lookup": models.raw("category_lookup")})
    lookup = store_category_lookup(spark, clean.category_lookup, location)
    stored = store_marts(clean, location)
    materialize(quality_report({**stored, "category_lookup": lookup}, MART_RULES), "clean_mart_rules", location)

    counts = []
    for position, table in enumerate(_TABLES):
        name, none = [F.lit(position).alias("position"), F.lit(table).alias("table")], F.lit(0).cast("long")
        rows, faulty = F.count(F.lit(1)), F.count_if(F.size("faults") > 0)
        counts.append(models.raw(table).agg(rows.alias("read")).select(*name, "read", none.alias("unlike"), none.alias("faulty")))
        counts.append(checked[table].agg(rows.alias("unlike"), faulty.alias("faulty")).select(
            *name, none.alias("read"), "unlike", "faulty"
        ))
    return (
        union_all(counts).groupBy("position", "table")
        .agg(*[F.sum(c).alias(c) for c in ("read", "unlike", "faulty")])
        .orderBy("position")
        .select(
            "table", F.col("read").alias("rows_read"), (F.col("read") - F.col("unlike")).alias("repeats_removed"),
            F.col("faulty").alias("rows_quarantined"), (F.col("unlike") - F.col("faulty")).alias("rows_kept"),
        )
    )
