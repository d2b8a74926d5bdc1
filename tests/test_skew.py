"""A key holding a third of the rows is split at run time, and results stay whole."""

from decimal import Decimal

from pyspark.sql import functions as F

from martcraft.plans.model import MartSet

from .worked_example import raw_tables


def test_hot_order_is_split_and_counted_exactly(spark):
    base = raw_tables(spark)
    n_normal, n_hot = 20_000, 10_000
    normal = spark.range(n_normal).select(
        F.concat(F.lit("n"), (F.col("id") % 5000).cast("string")).alias("order_id"),
        (F.col("id") % 7).cast("int").alias("order_item_id"),
        F.lit("p1").alias("product_id"),
        F.lit("s1").alias("seller_id"),
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_ts"),
        F.lit(Decimal("1.00")).cast("decimal(12,2)").alias("price"),
        F.lit(Decimal("0.50")).cast("decimal(12,2)").alias("freight_value"),
    )
    hot = spark.range(n_hot).select(
        F.lit("o1").alias("order_id"),
        F.col("id").cast("int").alias("order_item_id"),
        F.concat(F.lit("p"), (F.col("id") % 3).cast("string")).alias("product_id"),
        F.lit("s2").alias("seller_id"),
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_ts"),
        F.lit(Decimal("2.00")).cast("decimal(12,2)").alias("price"),
        F.lit(Decimal("1.00")).cast("decimal(12,2)").alias("freight_value"),
    )
    lines = normal.unionByName(hot).repartition(8)
    m = MartSet(spark, raw={**base, "order_lines": lines})
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        items = m.fct_order_items
        counts = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("item_total").alias("t"))
        hot_row = counts.where(F.col("order_id") == "o1").first()
        plan = items._jdf.queryExecution().executedPlan().toString()
        items.collect()
        final = items._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert hot_row["n"] == n_hot and hot_row["t"] == Decimal("30000.00")
    assert "SortMergeJoin" in plan
    assert "skew=true" in final
    rollup = {r["order_id"]: r for r in m.fct_orders.collect()}
    assert rollup["o1"]["item_count"] == n_hot and rollup["o1"]["distinct_product_count"] == 3
