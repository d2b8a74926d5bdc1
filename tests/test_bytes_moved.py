"""Full refreshes move little: short ids, narrow rows, and whole rows only where they differ."""

import glob
import uuid

from pyspark.sql import functions as F

from martcraft.functions import short_id, text_id
from martcraft.operators.comparison import RANGES
from martcraft.operators.marts import dim_customers_unique
from martcraft.plans.clean import _distinct
from martcraft.plans.model import MartSet
from martcraft.sources.storage import materialize

from .test_plans import plan_of
from .worked_example import raw_tables


def test_short_ids_keep_every_text_apart(spark):
    # Ids made up for the test.
    texts = ["0" * 32, "0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "abc", "", " ", "é" * 32, "0" * 31, "a" * 64, "\0" * 16, None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", short_id("id").alias("short"))
    got = rows.select("id", "short", text_id("short").alias("back")).collect()
    assert all(r.back == r.id for r in got)
    assert len({bytes(r.short) for r in got if r.short is not None}) == len(texts) - 1
    assert {len(r.short) for r in got[:2]} == {16}


def test_order_and_person_marts_move_no_row_three_times(spark):
    m = MartSet(spark, raw=raw_tables(spark))
    orders = m.fct_orders_to_store
    assert orders.exceptAll(m.fct_orders).isEmpty() and orders.count() == m.fct_orders.count()
    assert "Expand" not in plan_of(orders)
    assert "Expand" not in plan_of(dim_customers_unique(m.dim_customers, orders))


def test_distinct_rows_are_found_without_moving_the_others(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 1), (None, 1), ("b", 2)], "x string, y int")
    distinct = _distinct(rows)
    assert distinct.exceptAll(rows.distinct()).isEmpty() and distinct.count() == 4
    assert "Exchange hashpartitioning" not in plan_of(distinct)


def test_few_unchanged_rows_share_a_range_with_a_changed_one(spark):
    keys = spark.range(400_000).withColumn("range", F.pmod(F.xxhash64("id"), F.lit(RANGES)))
    changed = keys.where("id % 20 = 0").select("range").distinct()
    assert keys.join(changed, "range", "left_semi").count() < 0.1 * 400_000


def test_stored_tables_are_compressed_with_zstd(spark, scratch_dir):
    folder, name = f"{scratch_dir}/{uuid.uuid4().hex}", "compressed_numbers"
    materialize(spark.range(3), name, folder)
    assert glob.glob(f"{folder}/{name}/*/*.zstd.parquet")
