"""The model graph: raw tables -> staged tables -> marts, built lazily.

``MartSet`` builds each staged table and mart at most once per instance, so
every report of one job shares the same plan fragments and Spark can reuse
their exchanges instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martcraft.operators import marts as M
from martcraft.operators import reports as R
from martcraft.operators import staging as S
from martcraft.schemas import RAW_SCHEMAS
from martcraft.session import path_exists
from martcraft.sources.raw import read_raw_csv, read_raw_table, table_path

MART_NAMES: tuple[str, ...] = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "fct_orders",
    "fct_order_items",
    "fct_payments",
    "fct_reviews",
    "dim_customers_unique",
)


class MartSet:
    """Staged tables and marts over one set of raw tables.

    Give either ``raw_root`` (a landing folder holding ``<table>.parquet`` or CSV
    exports ``<table>.csv``) or ``raw`` (already loaded raw DataFrames keyed by
    raw table name).
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_root: str | None = None,
        raw: Mapping[str, DataFrame] | None = None,
    ):
        if raw_root is None and raw is None:
            raise ValueError("give raw_root or raw")
        self.spark = spark
        self.raw_root = raw_root
        self._raw = dict(raw or {})

    def raw(self, table: str) -> DataFrame:
        """A raw table: ``<table>.parquet`` under the landing folder, or, when there is
        none, the CSV export ``<table>.csv`` read as text (staging casts it)."""
        if table not in self._raw:
            parquet = table_path(self.raw_root, table)
            csv = f"{self.raw_root.rstrip('/')}/{table}.csv"
            if not path_exists(self.spark, parquet) and path_exists(self.spark, csv):
                self._raw[table] = read_raw_csv(
                    self.spark, csv, RAW_SCHEMAS[table], multiline=(table == "order_reviews")
                )
            else:
                self._raw[table] = read_raw_table(self.spark, self.raw_root, table)
        return self._raw[table]

    # staged tables
    @cached_property
    def customers(self) -> DataFrame:
        return S.stage_customers(self.raw("shoppers"))

    @cached_property
    def sellers(self) -> DataFrame:
        return S.stage_sellers(self.raw("merchants"))

    @cached_property
    def products(self) -> DataFrame:
        return S.stage_products(self.raw("product_catalog"))

    @cached_property
    def orders(self) -> DataFrame:
        return S.stage_orders(self.raw("purchases"))

    @cached_property
    def order_items(self) -> DataFrame:
        return S.stage_order_items(self.raw("order_lines"))

    @cached_property
    def payments(self) -> DataFrame:
        return S.stage_payments(self.raw("order_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return S.stage_reviews(self.raw("order_reviews"))

    @cached_property
    def category_lookup(self) -> DataFrame:
        return S.stage_category_lookup(self.raw("category_lookup"))

    # marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return M.dim_customers(self.customers)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return M.dim_sellers(self.sellers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return M.dim_products(self.products, self.category_lookup)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return M.fct_orders(self.orders, self.order_items, self.payments, self.reviews)

    @cached_property
    def fct_orders_to_store(self) -> DataFrame:
        return M.fct_orders_to_store(self.orders, self.order_items, self.payments, self.reviews)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return M.fct_order_items(self.order_items, self.orders)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return M.fct_payments(self.payments, self.orders)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return M.fct_reviews(self.reviews, self.orders)

    @cached_property
    def dim_customers_unique(self) -> DataFrame:
        return M.dim_customers_unique(self.dim_customers, self.fct_orders)

    # shared report inputs; all but the last need no join
    @cached_property
    def order_lines(self) -> DataFrame:
        return M.order_lines(self.order_items)

    @cached_property
    def order_payments(self) -> DataFrame:
        return M.order_payments(self.payments)

    @cached_property
    def order_reviews(self) -> DataFrame:
        return M.order_reviews(self.reviews)

    @cached_property
    def deliveries(self) -> DataFrame:
        return R.deliveries(self.fct_orders)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        return R.delivered_orders(self.fct_orders, self.dim_customers)

    def mart(self, name: str) -> DataFrame:
        if name not in MART_NAMES:
            raise KeyError(f"unknown mart {name!r}")
        return getattr(self, name)

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.mart(name) for name in MART_NAMES}


class StoredMarts:
    """The marts as stored, behind the same attributes as ``MartSet``.

    ``loader`` maps a mart name to its DataFrame, for example
    ``lambda t: load_table(spark, t, snapshot_root=...)`` or ``spark.table``.  The
    pages and reports then read the stored tables instead of rebuilding them.
    """

    def __init__(self, spark: SparkSession, loader):
        self.spark = spark
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}

    def mart(self, name: str) -> DataFrame:
        if name not in MART_NAMES:
            raise KeyError(f"unknown mart {name!r}")
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.mart(name) for name in MART_NAMES}

    def __getattr__(self, name: str) -> DataFrame:
        if name in MART_NAMES:
            return self.mart(name)
        raise AttributeError(name)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        return R.delivered_orders(self.mart("fct_orders"), self.mart("dim_customers"))
