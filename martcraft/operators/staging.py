"""Typed staging: rename and cast only.

Each stager selects the columns a model reads, casts them to the declared type
with ``try_cast`` (a value that does not fit becomes NULL instead of failing the
job) and renames when the raw column names differ.  Nothing is trimmed, folded,
filtered or de-duplicated here; cleaning rules belong to the marts and checks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcraft import schemas


def _stage(raw: DataFrame, schema: T.StructType, rename: Mapping[str, str] | None) -> DataFrame:
    """``rename`` maps staged column name -> raw column name."""
    rename = dict(rename or {})
    cols = []
    for f in schema.fields:
        src = F.col(rename.get(f.name, f.name))
        cols.append(src.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def stage_customers(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Buyer records: two ids, zip prefix (text), city, state."""
    return _stage(raw, schemas.CUSTOMERS, rename)


def stage_sellers(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Sellers: id, zip prefix (text), city, state."""
    return _stage(raw, schemas.SELLERS, rename)


def stage_products(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Products: id, raw category exactly as given, seven integer attributes."""
    return _stage(raw, schemas.PRODUCTS, rename)


def stage_orders(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Orders: two ids, status and five timestamps without time zone."""
    return _stage(raw, schemas.ORDERS, rename)


def stage_order_items(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Order lines: ids, shipping deadline, price and freight as money."""
    return _stage(raw, schemas.ORDER_ITEMS, rename)


def stage_payments(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Payments: order, sequence, type, installments and value."""
    return _stage(raw, schemas.PAYMENTS, rename)


def stage_reviews(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Reviews: two ids, score, title and two timestamps; the message is not carried."""
    return _stage(raw, schemas.REVIEWS, rename)


def stage_category_lookup(raw: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Category lookup: raw key, clean name and group, as text."""
    return _stage(raw, schemas.CATEGORY_LOOKUP, rename)
