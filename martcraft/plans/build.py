"""Full refresh of the warehouse: store the lookup and the marts, then check them.

``build_marts`` is the one-job equivalent of seeding, running and testing a
model project: it stores the category lookup, builds and stores the eight marts
(``dim_customers_unique`` from the *stored* ``dim_customers`` and ``fct_orders``,
so its lineage is cut there), runs the mart rules over the stored tables and
reports per table.  Every store replaces the previous version, so a rerun gives
the same tables.  Rule failures are reported, not raised (unless ``strict``),
and every mart is built even when an upstream rule fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.operators import marts as M
from martcraft.operators.joins import union_all
from martcraft.operators.quality import EXAMPLE_RULES, MART_RULES, example_models, quality_report
from martcraft.plans.model import MART_NAMES, MartSet
from martcraft.session import warehouse_root
from martcraft.sources.storage import JdbcConfig, materialize, snapshot_marts, write_jdbc_table


def default_location(spark: SparkSession) -> str:
    """Where stored marts live unless told otherwise."""
    return f"{warehouse_root(spark)}/martcraft"


def store_category_lookup(
    spark: SparkSession, lookup: DataFrame, location: str | None = None
) -> DataFrame:
    """Store the category lookup as table ``category_lookup`` and read it back."""
    return materialize(lookup, "category_lookup", location or default_location(spark))


def store_marts(
    models: MartSet, location: str | None = None, parallel_jobs: int = 4
) -> dict[str, DataFrame]:
    """Build and store the eight marts; returns the stored tables by name.

    The seven marts built from raw tables are independent, so up to
    ``parallel_jobs`` of them are written at once (Spark runs concurrent jobs
    side by side, filling the slots one job's stragglers leave idle).
    ``dim_customers_unique`` follows, built from the stored ``dim_customers`` and
    ``fct_orders``.
    """
    spark = models.spark
    location = location or default_location(spark)
    first = [name for name in MART_NAMES if name != "dim_customers_unique"]
    frames = {name: models.mart(name) for name in first} | {"fct_orders": models.fct_orders_to_store}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = {name: pool.submit(materialize, frames[name], name, location) for name in first}
        stored = {name: futures[name].result() for name in first}
    people = M.dim_customers_unique(stored["dim_customers"], stored["fct_orders"])
    stored["dim_customers_unique"] = materialize(people, "dim_customers_unique", location)
    return {name: stored[name] for name in MART_NAMES}


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table, position, rows)`` for every table, counted in a single job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(i).alias("position"), "rows"
        )
        for i, (name, df) in enumerate(tables.items())
    ]
    return union_all(parts)


def run_models(spark: SparkSession, raw_root: str, location: str | None = None) -> DataFrame:
    """Build and store the eight marts without rules; ``(table, rows)`` per mart."""
    stored = store_marts(MartSet(spark, raw_root), location)
    return _row_counts(spark, stored).orderBy("position").select("table", "rows")


def build_marts(
    spark: SparkSession, raw_root: str, location: str | None = None, strict: bool = False
) -> DataFrame:
    """Full refresh: store the lookup and the marts, run the 42 rules, report per table.

    Returns ``(table, rows, failed_checks)`` for the eight marts and the lookup.
    With ``strict=True`` a failed rule raises after everything has been stored.
    """
    models = MartSet(spark, raw_root)
    location = location or default_location(spark)
    lookup = store_category_lookup(spark, models.category_lookup, location)
    stored = store_marts(models, location)
    tables = {**stored, "category_lookup": lookup}
    report = quality_report(tables, MART_RULES)
    failed = report.groupBy("table").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    counts = _row_counts(spark, tables)
    result = (
        counts.join(failed, "table", "left")
        .select(
            "table", "rows", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )
    if strict:
        bad = [r["table"] for r in result.where(F.col("failed_checks") > 0).collect()]
        if bad:
            raise RuntimeError(f"data rules failed for: {', '.join(bad)}")
    return result


def test_marts(spark: SparkSession, raw_root: str, location: str | None = None) -> DataFrame:
    """Store the marts and lookup, then run all 46 rules, the example models' included."""
    models = MartSet(spark, raw_root)
    location = location or default_location(spark)
    lookup = store_category_lookup(spark, models.category_lookup, location)
    stored = store_marts(models, location)
    examples = {
        name: materialize(df, name, location) for name, df in example_models(spark).items()
    }
    tables = {**stored, "category_lookup": lookup, **examples}
    return quality_report(tables, MART_RULES + EXAMPLE_RULES)


def snapshot_stored_marts(
    spark: SparkSession, raw_root: str, out_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the stored marts, then write each as a zstd level 9 Parquet snapshot."""
    stored = store_marts(MartSet(spark, raw_root), location)
    return snapshot_marts(stored, out_dir, zstd_level=9)


def publish_marts(marts: dict[str, DataFrame], jdbc: JdbcConfig) -> DataFrame:
    """Write each mart to the database schema named in ``jdbc``, replacing the
    previous table, so tools (and ``load_table`` with that configuration) can
    read the marts from the database.  Returns ``(table, rows)``."""
    if not marts:
        raise ValueError("no marts to publish")
    spark = next(iter(marts.values())).sparkSession
    for name, df in marts.items():
        write_jdbc_table(df, jdbc.url, name, jdbc.schema, jdbc.properties)
    return _row_counts(spark, marts).orderBy("position").select("table", "rows")
