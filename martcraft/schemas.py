"""Declared schemas of the raw marketplace tables and of their staged forms.

Raw tables are always read against these schemas; nothing is inferred.  Ids,
zip prefixes and labels are text (zip prefixes keep their leading zeros), money is
``decimal(12,2)`` and times are timestamps without a time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Staged (typed) tables: the columns each model reads, in order.
CUSTOMERS = _struct([
    ("customer_id", STR),
    ("customer_unique_id", STR),
    ("customer_zip_code_prefix", STR),
    ("customer_city", STR),
    ("customer_state", STR),
])

SELLERS = _struct([
    ("seller_id", STR),
    ("seller_zip_code_prefix", STR),
    ("seller_city", STR),
    ("seller_state", STR),
])

PRODUCTS = _struct([
    ("product_id", STR),
    ("product_category", STR),
    ("product_name_length", INT),
    ("product_description_length", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
])

ORDERS = _struct([
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_ts", TS),
    ("order_approved_ts", TS),
    ("order_delivered_carrier_ts", TS),
    ("order_delivered_customer_ts", TS),
    ("order_estimated_delivery_ts", TS),
])

ORDER_ITEMS = _struct([
    ("order_id", STR),
    ("order_item_id", INT),
    ("product_id", STR),
    ("seller_id", STR),
    ("shipping_limit_ts", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
])

PAYMENTS = _struct([
    ("order_id", STR),
    ("payment_sequential", INT),
    ("payment_type", STR),
    ("payment_installments", INT),
    ("payment_value", MONEY),
])

REVIEWS = _struct([
    ("review_id", STR),
    ("order_id", STR),
    ("review_score", INT),
    ("review_comment_title", STR),
    ("review_creation_ts", TS),
    ("review_answer_ts", TS),
])

CATEGORY_LOOKUP = _struct([
    ("product_category_raw", STR),
    ("category_clean", STR),
    ("category_group", STR),
])

# Raw tables as they land.  Reviews also carry the free-text message, which no
# model reads but the CSV loader must keep whole.
RAW_REVIEWS = _struct([
    ("review_id", STR),
    ("order_id", STR),
    ("review_score", INT),
    ("review_comment_title", STR),
    ("review_comment_message", STR),
    ("review_creation_ts", TS),
    ("review_answer_ts", TS),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": CUSTOMERS,
    "merchants": SELLERS,
    "product_catalog": PRODUCTS,
    "purchases": ORDERS,
    "order_lines": ORDER_ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": RAW_REVIEWS,
    "category_lookup": CATEGORY_LOOKUP,
}


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names, every one declared as text (for CSV landing)."""
    return _struct([(f.name, STR) for f in schema.fields])
