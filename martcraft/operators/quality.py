"""Declarative data rules and the checks behind them.

Each check returns its violations; an empty result passes.  ``quality_report``
runs a list of rules and returns one row per rule with its failure count.  The
rules of one table share scans: all not-NULL counts of a table come from one
aggregate, and since the whole report is one plan, Spark reuses the exchanges of
a mart that several rules read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.operators.joins import union_all


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (empty strings and blanks are not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` present in more than one row, with its count ``n``.

    A partial aggregate counts values map-side first, so a value repeated
    millions of times is shuffled as a handful of partial counts.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str | None = None) -> DataFrame:
    """Child rows (repeats included) whose non-NULL ``column`` matches no parent ``field``."""
    field = field or column
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its row count ``n``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass(frozen=True)
class Rule:
    """One declared rule.  ``check`` is not_null, unique, relationships or accepted_values."""

    table: str
    column: str
    check: str
    parent: str | None = None
    values: tuple | None = None


def _rules(table: str, check: str, columns: Iterable[str], **kw) -> list[Rule]:
    return [Rule(table, c, check, **kw) for c in columns]


# The mart and lookup rules, in declaration order.
MART_RULES: tuple[Rule, ...] = tuple(
    _rules("dim_customers", "not_null", ["customer_id", "customer_unique_id"])
    + _rules("dim_customers", "unique", ["customer_id"])
    + _rules("dim_products", "not_null", ["product_id", "product_category", "category_group"])
    + _rules("dim_products", "unique", ["product_id"])
    + _rules("dim_customers_unique", "not_null", ["customer_unique_id", "total_orders"])
    + _rules("dim_customers_unique", "unique", ["customer_unique_id"])
    + _rules("dim_sellers", "not_null", ["seller_id"])
    + _rules("dim_sellers", "unique", ["seller_id"])
    + _rules("fct_order_items", "not_null", ["order_item_key", "order_id", "price"])
    + _rules("fct_order_items", "unique", ["order_item_key"])
    + [
        Rule("fct_order_items", "order_id", "relationships", parent="fct_orders"),
        Rule("fct_order_items", "product_id", "relationships", parent="dim_products"),
        Rule("fct_order_items", "seller_id", "relationships", parent="dim_sellers"),
    ]
    + _rules("fct_orders", "not_null", ["order_id", "customer_id", "order_status"])
    + _rules("fct_orders", "unique", ["order_id"])
    + [Rule("fct_orders", "customer_id", "relationships", parent="dim_customers")]
    + _rules(
        "fct_payments", "not_null",
        ["payment_key", "order_id", "payment_sequential", "payment_type", "payment_value"],
    )
    + _rules("fct_payments", "unique", ["payment_key"])
    + [Rule("fct_payments", "order_id", "relationships", parent="fct_orders")]
    + _rules("fct_reviews", "not_null", ["review_key", "review_id", "order_id", "review_score"])
    + _rules("fct_reviews", "unique", ["review_key"])
    + [
        Rule("fct_reviews", "order_id", "relationships", parent="fct_orders"),
        Rule("fct_reviews", "review_score", "accepted_values", values=(1, 2, 3, 4, 5)),
        Rule(
            "fct_reviews", "review_sentiment", "accepted_values",
            values=("positive", "neutral", "negative"),
        ),
    ]
    + _rules("category_lookup", "unique", ["product_category_raw"])
    + _rules("category_lookup", "not_null", ["category_clean", "category_group"])
)

# The starter example models' rules.
EXAMPLE_RULES: tuple[Rule, ...] = (
    Rule("example_first", "id", "not_null"),
    Rule("example_first", "id", "unique"),
    Rule("example_second", "id", "not_null"),
    Rule("example_second", "id", "unique"),
)

REPORT_SCHEMA = "table string, column string, check string, failures bigint"


def _failures(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[rule.table]
    if rule.check == "unique":
        found = check_unique(df, rule.column)
    elif rule.check == "relationships":
        found = check_relationship(df, rule.column, tables[rule.parent], rule.column)
    elif rule.check == "accepted_values":
        found = check_accepted_values(df, rule.column, rule.values or ())
    else:
        raise ValueError(f"unknown check {rule.check!r}")
    return found.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(rule.table).alias("table"),
        F.lit(rule.column).alias("column"),
        F.lit(rule.check).alias("check"),
        F.col("failures"),
    )


def _not_null_counts(table: str, columns: list[str], df: DataFrame) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.select(
        F.lit(table).alias("table"),
        F.expr(f"stack({len(columns)}, {stacked}) as (column, failures)"),
    ).select("table", "column", F.lit("not_null").alias("check"), F.col("failures").cast("bigint"))


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = MART_RULES) -> DataFrame:
    """One row per rule: ``table, column, check, failures, passed``.

    ``failures`` counts NULL rows (not_null), repeated non-NULL values (unique),
    orphan non-NULL child rows (relationships) or distinct non-NULL values outside
    the list (accepted_values).  Rows follow the order of ``rules``.
    """
    if not rules:
        raise ValueError("no rules")
    spark: SparkSession = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    not_null: dict[str, list[str]] = {}
    for rule in rules:
        if rule.check == "not_null":
            not_null.setdefault(rule.table, []).append(rule.column)
    for table, columns in not_null.items():
        parts.append(_not_null_counts(table, columns, tables[table]))
    for rule in rules:
        if rule.check != "not_null":
            parts.append(_failures(rule, tables))
    report = union_all(parts)
    position = spark.createDataFrame(
        [(r.table, r.column, r.check, i) for i, r in enumerate(rules)],
        "table string, column string, check string, position int",
    )
    return (
        report.join(F.broadcast(position), ["table", "column", "check"], "inner")
        .orderBy("position")
        .select("table", "column", "check", "failures", (F.col("failures") == 0).alias("passed"))
    )


def example_models(spark: SparkSession) -> dict[str, DataFrame]:
    """The two starter models: ``example_first`` holds ids 1 and NULL;
    ``example_second`` keeps the rows of the first whose id is 1."""
    first = spark.createDataFrame([(1,)], "id int").unionByName(
        spark.createDataFrame([(None,)], "id int")
    )
    second = first.where(F.col("id") == 1)
    return {"example_first": first, "example_second": second}
