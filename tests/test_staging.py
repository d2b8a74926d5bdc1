"""Staging renames and casts only; values that do not fit become NULL."""

import datetime as dt
from decimal import Decimal

from martcraft import schemas
from martcraft.operators import staging as S


def test_text_rows_are_typed_and_misfits_become_null(spark):
    # Rows made up for the test, as a CSV export would land them: all text.
    rows = [
        ("o1", "1", "p1", "s1", "2018-01-02 10:00:00.123456", "10.50", "1.25"),
        ("o1", "two", "p1", "s1", "not a time", "abc", "1e999"),
        ("o2", "3", None, None, "2018-02-01 00:00:00", "9999999999.99", "99999999999.99"),
    ]
    raw = spark.createDataFrame(rows, schemas.all_text(schemas.ORDER_ITEMS))
    staged = S.stage_order_items(raw)
    assert staged.schema == schemas.ORDER_ITEMS
    got = staged.collect()
    assert got[0]["order_item_id"] == 1 and got[0]["price"] == Decimal("10.50")
    assert got[0]["shipping_limit_ts"] == dt.datetime(2018, 1, 2, 10, 0, 0, 123456)
    assert got[1]["order_item_id"] is None and got[1]["shipping_limit_ts"] is None
    assert got[1]["price"] is None and got[1]["freight_value"] is None
    assert got[2]["price"] == Decimal("9999999999.99") and got[2]["product_id"] is None
    assert got[2]["freight_value"] is None  # eleven integer digits do not fit decimal(12,2)


def test_rename_maps_raw_names_and_keeps_values_unchanged(spark):
    raw = spark.createDataFrame(
        [("c1", "u1", "01234", " São Paulo ", "SP"), ("c1", "u1", "01234", " São Paulo ", "SP")],
        "id string, person string, zip string, city string, state string",
    )
    staged = S.stage_customers(
        raw,
        rename={
            "customer_id": "id", "customer_unique_id": "person",
            "customer_zip_code_prefix": "zip", "customer_city": "city", "customer_state": "state",
        },
    )
    assert staged.columns == [f.name for f in schemas.CUSTOMERS.fields]
    rows = staged.collect()
    assert len(rows) == 2  # repeats stay
    assert rows[0]["customer_zip_code_prefix"] == "01234" and rows[0]["customer_city"] == " São Paulo "
