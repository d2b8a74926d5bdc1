"""Readers and stores: CSV, Parquet snapshots, tables, views and JDBC."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.sources import raw as raw_sources
from martcraft.sources import storage

from .conftest import data_root
from .worked_example import raw_tables, ts


def write_csv(df, path):
    (
        df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def test_raw_csv_keeps_quoted_commas_quotes_and_line_breaks(spark, scratch_dir):
    # Review texts made up for the test: commas, doubled quotes, line breaks, emoji, blanks.
    rows = [
        ("r1", "o1", 5, "ótimo, recomendo", 'Chegou "rápido",\nmuito bom 👍', ts(1, 1), ts(1, 2)),
        ("r2", "o2", 1, " ", "PÉSSIMO\r\nNÃO CHEGOU", ts(1, 3), None),
        ("r3", "o3", None, "", None, ts(1, 4), ts(1, 5)),
        ("r3", "o3", None, "", None, ts(1, 4), ts(1, 5)),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_REVIEWS)
    path = f"{scratch_dir}/csv-{uuid.uuid4().hex}"
    write_csv(df, path)
    back = raw_sources.read_raw_csv(spark, path, schemas.RAW_REVIEWS)
    assert [f.dataType.typeName() for f in back.schema.fields] == ["string"] * 7
    got = sorted(tuple(r) for r in back.collect())
    assert len(got) == 4
    r1 = [r for r in got if r[0] == "r1"][0]
    assert r1[3] == "ótimo, recomendo" and r1[4] == 'Chegou "rápido",\nmuito bom 👍'
    assert r1[5] == "2018-01-01 00:00:00.000000"
    r2 = [r for r in got if r[0] == "r2"][0]
    assert r2[3] == " " and r2[4] == "PÉSSIMO\r\nNÃO CHEGOU" and r2[6] is None
    r3 = [r for r in got if r[0] == "r3"][0]
    assert r3[2] is None and r3[3] is None  # empty fields come back NULL


def test_category_lookup_csv_blank_key_is_null(spark, scratch_dir):
    rows = [(None, "Unknown", "Unknown"), ("casa_conforto", "Home, Comfort & Living", "Home")]
    path = f"{scratch_dir}/lookup-{uuid.uuid4().hex}"
    write_csv(spark.createDataFrame(rows, schemas.CATEGORY_LOOKUP), path)
    back = {tuple(r) for r in raw_sources.read_category_lookup_csv(spark, path).collect()}
    assert back == set(rows)


def test_snapshots_round_trip_and_missing_table_raises(spark, scratch_dir):
    root = f"{scratch_dir}/snap-{uuid.uuid4().hex}"
    df = raw_tables(spark)["purchases"]
    counts = storage.snapshot_marts({"orders_copy": df}, root).collect()
    assert [tuple(r) for r in counts] == [("orders_copy", 6)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):  # never removes an earlier run's files
        storage.snapshot_marts({"orders_copy": df}, root)
    back = storage.read_parquet_mart(spark, root, "orders_copy")
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with pytest.raises(FileNotFoundError, match="no_such_mart"):
        storage.read_parquet_mart(spark, root, "no_such_mart")


def test_a_later_snapshot_run_replaces_the_one_before_for_readers(spark, scratch_dir):
    folder = f"{scratch_dir}/snaps-{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError):
        storage.latest_snapshots(spark, folder)
    sellers = raw_tables(spark)["merchants"]
    storage.snapshot_marts({"sellers": sellers}, f"{folder}/run1")
    storage.snapshot_marts({"sellers": sellers.limit(1)}, f"{folder}/run2")
    sellers.write.parquet(f"{folder}/run3/sellers")  # a run that stopped before its end doesn't count
    assert storage.read_parquet_mart(spark, storage.latest_snapshots(spark, folder), "sellers").count() == 1


def test_materialize_leaves_managed_tables_alone(spark):
    spark.range(3).write.saveAsTable("kept_by_catalog")
    with pytest.raises(ValueError, match="managed"):
        storage.materialize(spark.range(1), "kept_by_catalog")
    assert spark.table("kept_by_catalog").count() == 3


def test_materialize_replaces_and_view_gives_same_rows(spark, scratch_dir):
    location = f"{scratch_dir}/tables-{uuid.uuid4().hex}"
    df = raw_tables(spark)["merchants"]
    storage.materialize(df, "sellers_t", location)
    stored = storage.materialize(df, "sellers_t", location)
    assert stored.count() == 2 and spark.table("sellers_t").count() == 2
    view = storage.materialize(df, "sellers_v", as_="view")
    assert sorted(view.collect()) == sorted(stored.collect())


def test_jdbc_parallel_read_returns_each_row_once(spark):
    # An in-memory embedded database inside this JVM; no port is opened.
    url = f"jdbc:derby:memory:t_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = [(f"{h}{i:03d}", "1", "c", "S") for h in "0123456789abcdef" for i in range(3)] + [
        (None, "2", "c", "S"),
        ("Zed", "3", "c", None),
    ]
    df = spark.createDataFrame(rows, schemas.SELLERS)
    storage.write_jdbc_table(df, url, "sellers", "analytics", props)
    back = storage.read_jdbc_table(
        spark, url, "sellers", "analytics", partition_column="seller_id", num_partitions=4,
        properties=props, compare_as="VARCHAR(64)",
    )
    assert back.rdd.getNumPartitions() >= 4
    assert back.count() == len(rows)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_jdbc_numeric_split(spark):
    url = f"jdbc:derby:memory:n_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.range(100).select(F.col("id").cast("int").alias("k"), (F.col("id") * 2).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, 7)], "k int, v long"))
    storage.write_jdbc_table(df, url, "nums", "analytics", props)
    back = storage.read_jdbc_table(spark, url, "nums", "analytics", partition_column="k", num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4 and back.count() == 101


def test_load_table_uses_snapshots_and_never_falls_back(spark, scratch_dir):
    root = f"{scratch_dir}/snap-{uuid.uuid4().hex}"
    df = raw_tables(spark)["merchants"]
    storage.snapshot_marts({"dim_sellers": df}, root)
    assert storage.load_table(spark, "dim_sellers", snapshot_root=root).count() == 2
    unreachable = storage.JdbcConfig(
        url=f"jdbc:derby:memory:absent_{uuid.uuid4().hex}",
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    with pytest.raises(Exception) as err:
        storage.load_table(spark, "dim_sellers", snapshot_root=root, jdbc=unreachable).count()
    assert not isinstance(err.value, FileNotFoundError)


def test_sql_query_resolves_bare_names(spark):
    tables = raw_tables(spark)
    out = storage.sql_query(spark, "select count(*) as n from purchases p join shoppers s using (customer_id)", tables)
    assert out.first()["n"] == 6


def test_sql_query_can_run_in_the_database(spark):
    url = f"jdbc:derby:memory:q_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.range(10).select(F.col("id").cast("int").alias("k"))
    storage.write_jdbc_table(df, url, "nums", "analytics", props)
    cfg = storage.JdbcConfig(url=url, properties=props)
    out = storage.sql_query(spark, 'SELECT COUNT(*) AS n FROM analytics.nums WHERE "k" >= 5', jdbc=cfg)
    assert out.first()[0] == 5


def test_shuffle_partitions_are_sized_from_input_bytes(spark):
    from martcraft.session import input_bytes, size_shuffle_partitions
    from martcraft.sources.raw import RAW_TABLES, table_path

    root = f"{data_root()}/sf0.1"
    paths = [table_path(root, t) for t in RAW_TABLES]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, paths) > 1_000_000
        assert input_bytes(spark, [f"{root}/no_such_table.parquet"]) == 0
        n = size_shuffle_partitions(spark, paths, target_bytes=1_000_000, minimum=1)
        assert n == int(spark.conf.get("spark.sql.shuffle.partitions")) and n > 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_marts_from_csv_exports_equal_marts_from_parquet(spark, scratch_dir):
    from martcraft.plans.model import MartSet
    from martcraft.sources.raw import RAW_TABLES, read_raw_csv_tables, read_raw_table

    root = f"{data_root()}/sf0.001"
    csv_root = f"{scratch_dir}/csv-landing-{uuid.uuid4().hex}"
    for t in RAW_TABLES:
        write_csv(read_raw_table(spark, root, t), f"{csv_root}/{t}.csv")
    from_csv = MartSet(spark, raw=read_raw_csv_tables(spark, csv_root))
    from_parquet = MartSet(spark, root)

    def blank_as_null(df):
        # a CSV export writes NULL and '' alike, so compare with '' read as NULL
        return df.select(*[
            F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])

    for name in ("fct_orders", "fct_reviews", "dim_products", "dim_customers_unique"):
        a, b = from_csv.mart(name), blank_as_null(from_parquet.mart(name))
        assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_marts_published_to_a_database_load_back(spark):
    from martcraft.plans.build import publish_marts
    from martcraft.plans.model import MartSet

    m = MartSet(spark, raw=raw_tables(spark))
    # An in-memory embedded database inside this JVM; no port is opened.
    cfg = storage.JdbcConfig(
        url=f"jdbc:derby:memory:p_{uuid.uuid4().hex};create=true",
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        compare_as="VARCHAR(128)",
    )
    marts = {"fct_orders": m.fct_orders, "dim_sellers": m.dim_sellers}
    counts = {r["table"]: r["rows"] for r in publish_marts(marts, cfg).collect()}
    assert counts == {"fct_orders": 6, "dim_sellers": 2}
    for name, df in marts.items():
        back = storage.load_table(spark, name, jdbc=cfg)
        assert back.rdd.getNumPartitions() >= 4
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_jobs_run_on_a_csv_landing_folder(spark, scratch_dir):
    from martcraft.plans import jobs
    from martcraft.sources.raw import RAW_TABLES, read_raw_table

    root = f"{data_root()}/sf0.001"
    csv_root = f"{scratch_dir}/csv-jobs-{uuid.uuid4().hex}"
    for t in RAW_TABLES:
        write_csv(read_raw_table(spark, root, t), f"{csv_root}/{t}.csv")
    for job in (jobs.monthly_revenue, jobs.late_buckets, jobs.state_orders):
        a, b = job(spark, csv_root), job(spark, root)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, job.__name__


def test_two_writers_of_one_table_each_get_their_rows(spark, scratch_dir):
    location = f"{scratch_dir}/shared-{uuid.uuid4().hex}"
    frames = [spark.range(n).withColumnRenamed("id", "n") for n in range(1, 9)]
    with ThreadPoolExecutor(8) as pool:
        stored = list(pool.map(lambda df: storage.materialize(df, "contended", location), frames))
    assert [df.count() for df in stored] == list(range(1, 9))
    assert spark.table("contended").count() in range(1, 9)


def test_text_ranges_cover_the_ids_for_any_number_of_partitions():
    for parts in (2, 4, 32, 100):
        bounds = storage._default_text_bounds(parts)
        assert len(set(bounds)) == parts - 1 and bounds == sorted(bounds)
