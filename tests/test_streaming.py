"""Streams over files that land in several batches, late rows and a restart included."""

import os
import uuid

from martcraft.operators import analytics as A
from martcraft.operators import reports as R
from martcraft.streaming import incremental_orders as I
from martcraft.streaming import monthly_revenue as MR
from martcraft.streaming import review_sentiment as RS

from .conftest import data_root
from .worked_example import models

PARTS = 3


def land(spark, folder, table, df, part):
    df.write.mode("append").parquet(f"{folder}/{table}/part{part}")


def split(df, parts):
    """Rows split into ``parts`` slices; the later slices hold rows with earlier ids."""
    from pyspark.sql import functions as F

    key = F.abs(F.xxhash64(*df.columns)) % parts
    return [df.where(key == i) for i in range(parts)]


def test_monthly_revenue_stream_survives_a_restart(spark, scratch_dir):
    m_root = f"{data_root()}/sf0.001"
    from martcraft.plans.model import MartSet

    m = MartSet(spark, m_root)
    work = f"{scratch_dir}/mr-{uuid.uuid4().hex}"
    orders_parts, pay_parts = split(m.raw("purchases"), PARTS), split(m.raw("order_payments"), PARTS)
    for i in range(2):
        land(spark, work, "orders", orders_parts[i], i)
        land(spark, work, "payments", pay_parts[PARTS - 1 - i], i)
    args = dict(checkpoint_location=f"{work}/ckpt", contributions_path=f"{work}/out", max_files_per_trigger=1)
    MR.start_monthly_revenue_stream(spark, f"{work}/orders/*", f"{work}/payments/*", **args).awaitTermination()
    # restart after more files land: nothing lost, nothing counted twice
    land(spark, work, "orders", orders_parts[2], 2)
    land(spark, work, "payments", pay_parts[0], 2)
    MR.start_monthly_revenue_stream(spark, f"{work}/orders/*", f"{work}/payments/*", **args).awaitTermination()
    MR.start_monthly_revenue_stream(spark, f"{work}/orders/*", f"{work}/payments/*", **args).awaitTermination()
    got = MR.read_monthly_revenue(spark, f"{work}/out")
    want = R.monthly_revenue(m.fct_orders)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_sentiment_stream_counts_repeats_once_each(spark, scratch_dir):
    m = models(spark)
    reviews = m.raw("order_reviews")
    work = f"{scratch_dir}/rs-{uuid.uuid4().hex}"
    land(spark, work, "reviews", reviews, 0)
    args = dict(checkpoint_location=f"{work}/ckpt", output_path=f"{work}/out")
    RS.start_daily_sentiment_stream(spark, f"{work}/reviews/*", **args).awaitTermination()
    land(spark, work, "reviews", reviews.limit(1), 1)  # a repeated row arrives later
    RS.start_daily_sentiment_stream(spark, f"{work}/reviews/*", **args).awaitTermination()
    got = RS.read_daily_sentiment(spark, f"{work}/out")
    want = A.daily_review_sentiment(reviews.unionByName(reviews.limit(1)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_fct_orders_equals_batch_after_late_children(spark, scratch_dir):
    m = models(spark)
    work = f"{scratch_dir}/up-{uuid.uuid4().hex}"
    tables = {
        "orders": m.raw("purchases"),
        "order_items": m.raw("order_lines"),
        "payments": m.raw("order_payments"),
        "reviews": m.raw("order_reviews").drop("review_comment_message"),
    }
    # children first, their orders later
    for name in ("order_items", "payments", "reviews"):
        land(spark, work, name, tables[name], 0)
    land(spark, work, "orders", tables["orders"].where("order_id <> 'o1'"), 0)
    paths = {name: f"{work}/{name}/*" for name in tables}
    args = dict(
        checkpoint_location=f"{work}/ckpt", history_path=f"{work}/hist", max_files_per_trigger=1,
    )
    I.start_incremental_fct_orders(spark, paths, **args).awaitTermination()
    assert I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct").count() == 5
    land(spark, work, "orders", tables["orders"].where("order_id = 'o1'"), 1)
    I.start_incremental_fct_orders(spark, paths, **args).awaitTermination()
    got = I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct")
    assert I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct").inputFiles() == got.inputFiles()  # nothing new
    want = m.fct_orders
    assert got.count() == want.count() == 6
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_fct_orders_when_orders_arrive_last(spark, scratch_dir):
    """The first triggers see only child rows; orders come in a later run."""
    m = models(spark)
    work = f"{scratch_dir}/up-{uuid.uuid4().hex}"
    tables = {
        "orders": m.raw("purchases"),
        "order_items": m.raw("order_lines"),
        "payments": m.raw("order_payments"),
        "reviews": m.raw("order_reviews").drop("review_comment_message"),
    }
    for name in ("order_items", "payments", "reviews"):
        land(spark, work, name, tables[name], 0)
    spark.createDataFrame([], tables["orders"].schema).write.mode("append").parquet(f"{work}/orders/part0")
    paths = {name: f"{work}/{name}/*" for name in tables}
    args = dict(
        checkpoint_location=f"{work}/ckpt", history_path=f"{work}/hist",
    )
    I.start_incremental_fct_orders(spark, paths, **args).awaitTermination()
    assert I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct").count() == 0
    land(spark, work, "orders", tables["orders"], 1)
    I.start_incremental_fct_orders(spark, paths, **args).awaitTermination()
    got = I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct")
    assert got.exceptAll(m.fct_orders).count() == 0 and m.fct_orders.exceptAll(got).count() == 0


def test_a_small_batch_of_order_changes_writes_little(spark, scratch_dir):
    from martcraft.plans.model import MartSet

    m = MartSet(spark, f"{data_root()}/sf0.001")
    work = f"{scratch_dir}/up-{uuid.uuid4().hex}"
    tables = {"orders": m.orders, "order_items": m.order_items, "payments": m.payments, "reviews": m.reviews}
    for name, df in tables.items():
        land(spark, work, name, df, 0)
    paths = {name: f"{work}/{name}/*" for name in tables}
    args = dict(checkpoint_location=f"{work}/ckpt", history_path=f"{work}/hist")
    I.start_incremental_fct_orders(spark, paths, **args).awaitTermination()
    before = spark.read.parquet(f"{work}/hist").count()
    assert I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct").count() == m.orders.count()
    known = tables["payments"].join(tables["orders"], "order_id", "left_semi")
    land(spark, work, "payments", known.limit(3), 1)
    I.start_incremental_fct_orders(spark, paths, **args).awaitTermination()
    assert spark.read.parquet(f"{work}/hist").count() - before == 3
    got = I.store_fct_orders(spark, f"{work}/hist", f"{work}/fct")
    assert got.count() == m.orders.count()
    assert got.agg({"payment_count": "sum"}).first()[0] == m.fct_orders.agg({"payment_count": "sum"}).first()[0] + 3


def test_a_batch_that_comes_again_counts_once(spark, scratch_dir):
    reviews, work = models(spark).raw("order_reviews"), f"{scratch_dir}/again-{uuid.uuid4().hex}"
    assert RS.read_daily_sentiment(spark, f"{work}/out").isEmpty()
    land(spark, work, "reviews", reviews, 0)
    args = dict(checkpoint_location=f"{work}/ckpt", output_path=f"{work}/out")
    RS.start_daily_sentiment_stream(spark, f"{work}/reviews/*", **args).awaitTermination()
    # As if the stream had stopped after writing the batch, but before noting it.
    os.remove(f"{work}/ckpt/commits/0")
    os.remove(f"{work}/ckpt/commits/.0.crc")
    RS.start_daily_sentiment_stream(spark, f"{work}/reviews/*", **args).awaitTermination()
    assert RS.read_daily_sentiment(spark, f"{work}/out").agg({"reviews": "sum"}).first()[0] == reviews.count()


def test_salted_monthly_revenue_stream_equals_batch(spark, scratch_dir):
    from martcraft.plans.model import MartSet

    m = MartSet(spark, f"{data_root()}/sf0.001")
    work = f"{scratch_dir}/salted-{uuid.uuid4().hex}"
    land(spark, work, "orders", m.raw("purchases"), 0)
    pays = m.raw("order_payments")
    land(spark, work, "payments", pays.unionByName(pays.limit(0)), 0)
    MR.start_monthly_revenue_stream(
        spark, f"{work}/orders/*", f"{work}/payments/*",
        checkpoint_location=f"{work}/ckpt", contributions_path=f"{work}/out", salt_buckets=4,
    ).awaitTermination()
    got = MR.read_monthly_revenue(spark, f"{work}/out")
    want = R.monthly_revenue(m.fct_orders)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
