"""Storing jobs: full refresh, reruns, rule runs, snapshots and pages."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from martcraft.plans import build as B
from martcraft.plans import pages as P
from martcraft.plans.model import MART_NAMES, MartSet

from .conftest import data_root


def test_build_marts_stores_marts_and_reruns_replace(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    location = f"{scratch_dir}/wh-{uuid.uuid4().hex}"
    first = {r["table"]: (r["rows"], r["failed_checks"]) for r in B.build_marts(spark, root, location).collect()}
    second = {r["table"]: (r["rows"], r["failed_checks"]) for r in B.build_marts(spark, root, location).collect()}
    assert first == second
    assert set(first) == set(MART_NAMES) | {"category_lookup"}
    m = MartSet(spark, root)
    for name in MART_NAMES:
        stored = spark.table(name)
        expected = m.mart(name)
        assert first[name][0] == expected.count() == stored.count()
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_test_marts_flags_only_the_example_null(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    rows = B.test_marts(spark, root, f"{scratch_dir}/wh-{uuid.uuid4().hex}").collect()
    assert len(rows) == 46
    examples = {(r["table"], r["check"]): r["failures"] for r in rows if r["table"].startswith("example")}
    assert examples[("example_first", "not_null")] == 1
    assert sum(examples.values()) == 1


def test_snapshots_are_zstd_and_match_the_marts(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    out = f"{scratch_dir}/snap-{uuid.uuid4().hex}"
    counts = {r["table"]: r["rows"] for r in B.snapshot_stored_marts(spark, root, out, f"{scratch_dir}/wh-{uuid.uuid4().hex}").collect()}
    m = MartSet(spark, root)
    assert counts == {name: m.mart(name).count() for name in MART_NAMES}
    files = [f for f in spark.sparkContext._jvm.java.io.File(f"{out}/fct_orders").list() if f.endswith(".parquet")]
    meta = pq.ParquetFile(f"{out}/fct_orders/{files[0]}").metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_pages_have_every_section(spark):
    m = MartSet(spark, f"{data_root()}/sf0.001")
    exec_page = P.executive_overview_page(m).collect()
    sections = {r["section"] for r in exec_page}
    assert sections == {"kpis", "monthly_revenue", "top_categories", "state_orders", "top_state_share"}
    kpis = json.loads([r for r in exec_page if r["section"] == "kpis"][0]["record"])
    assert set(kpis) >= {"total_orders", "total_revenue", "on_time_rate"}
    months = sorted((r["position"], json.loads(r["record"])["month"]) for r in exec_page if r["section"] == "monthly_revenue")
    assert [mth for _, mth in months] == sorted(mth for _, mth in months)
    ops = P.delivery_operations_page(m).collect()
    # worst_sellers is empty here: no seller reaches 50 delivered orders at this size
    assert {r["section"] for r in ops} == {"kpis", "histogram", "tail", "state_performance", "late_buckets"}
    assert len([r for r in ops if r["section"] == "late_buckets"]) == 6


def test_pages_from_snapshots_equal_pages_from_raw(spark, scratch_dir):
    from martcraft.plans.model import StoredMarts
    from martcraft.sources.storage import load_table

    root = f"{data_root()}/sf0.001"
    out = f"{scratch_dir}/snap-{uuid.uuid4().hex}"
    B.snapshot_stored_marts(spark, root, out, f"{scratch_dir}/wh-{uuid.uuid4().hex}")
    stored = StoredMarts(spark, lambda t: load_table(spark, t, snapshot_root=out))
    raw = MartSet(spark, root)
    def records(df):
        return {(r["section"], r["position"]): json.loads(r["record"]) for r in df.collect()}

    for page in (P.executive_overview_page, P.delivery_operations_page):
        a, b = records(page(stored)), records(page(raw))
        assert a.keys() == b.keys()
        for key in a:
            assert a[key].keys() == b[key].keys()
            for field, value in a[key].items():
                if isinstance(value, float):
                    assert value == pytest.approx(b[key][field], rel=1e-9), (key, field)
                else:
                    assert value == b[key][field], (key, field)


def test_facts_keep_their_input_rows(spark):
    m = MartSet(spark, f"{data_root()}/odd")
    assert m.fct_orders.count() == m.raw("purchases").count()
    assert m.fct_order_items.count() == m.raw("order_lines").count()
    assert m.fct_payments.count() == m.raw("order_payments").count()
    assert m.fct_reviews.count() == m.raw("order_reviews").count()
    assert m.dim_customers.count() == m.raw("shoppers").count()


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from martcraft.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "late_buckets" in listed and "orders_stream_monthly_revenue" in listed
    assert main(["late_buckets", f"{data_root()}/sf0.001", "--shuffle-partitions", "8", "--rows", "6"]) == 0
    assert "On-time / early" in capsys.readouterr().out


def test_command_line_explains_a_plan(spark, capsys):
    from martcraft.__main__ import main

    root = f"{data_root()}/sf0.001"
    assert main(["monthly_revenue", root, "--shuffle-partitions", "8", "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out


def test_failed_rules_are_reported_and_strict_raises(spark, scratch_dir):
    from .worked_example import ORDERS, raw_tables

    # A landing folder made up for the test: one order row arrives twice.
    landing = f"{scratch_dir}/landing-{uuid.uuid4().hex}"
    for name, df in raw_tables(spark, purchases=ORDERS + [ORDERS[0]]).items():
        df.write.parquet(f"{landing}/{name}.parquet")
    location = f"{scratch_dir}/wh-{uuid.uuid4().hex}"
    report = {r["table"]: r["failed_checks"] for r in B.build_marts(spark, landing, location).collect()}
    assert report["fct_orders"] == 1  # order_id is no longer unique
    assert report["dim_sellers"] == 0
    assert spark.table("dim_customers_unique").count() == 3  # built despite the failure
    with pytest.raises(RuntimeError, match="fct_orders"):
        B.build_marts(spark, landing, location, strict=True)


def test_reports_from_catalog_tables_after_a_refresh(spark, scratch_dir):
    from martcraft.operators import reports as R
    from martcraft.plans.model import StoredMarts

    root = f"{data_root()}/sf0.001"
    B.build_marts(spark, root, f"{scratch_dir}/wh-{uuid.uuid4().hex}")
    stored = StoredMarts(spark, spark.table)
    raw = MartSet(spark, root)
    a = R.monthly_revenue(stored.fct_orders)
    b = R.monthly_revenue(raw.fct_orders)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert stored.delivered_orders.count() == raw.delivered_orders.count()
