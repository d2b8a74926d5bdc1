"""DuckDB statements of the data checks and the rule report, over views named
after the raw tables and marts."""

CHECK_NOT_NULL_SQL = "select * from purchases where order_status is null"

CHECK_UNIQUE_SQL = f"""
select order_item_key, count(*) as n
from fct_order_items where order_item_key is not null
group by 1 having count(*) > 1
"""

CHECK_RELATIONSHIP_SQL = """
select l.* from order_lines l
where l.product_id is not null
  and not exists (select 1 from product_catalog p where p.product_id = l.product_id)
"""

CHECK_ACCEPTED_VALUES_SQL = """
select review_score, count(*) as n from order_reviews
where review_score is not null and review_score not in (1, 2, 3, 4, 5)
group by 1
"""

# (table, column, check, parent table or accepted values) in report order.
_RULES = [
    ("dim_customers", "customer_id", "not_null", None),
    ("dim_customers", "customer_unique_id", "not_null", None),
    ("dim_customers", "customer_id", "unique", None),
    ("dim_products", "product_id", "not_null", None),
    ("dim_products", "product_category", "not_null", None),
    ("dim_products", "category_group", "not_null", None),
    ("dim_products", "product_id", "unique", None),
    ("dim_customers_unique", "customer_unique_id", "not_null", None),
    ("dim_customers_unique", "total_orders", "not_null", None),
    ("dim_customers_unique", "customer_unique_id", "unique", None),
    ("dim_sellers", "seller_id", "not_null", None),
    ("dim_sellers", "seller_id", "unique", None),
    ("fct_order_items", "order_item_key", "not_null", None),
    ("fct_order_items", "order_id", "not_null", None),
    ("fct_order_items", "price", "not_null", None),
    ("fct_order_items", "order_item_key", "unique", None),
    ("fct_order_items", "order_id", "relationships", "fct_orders"),
    ("fct_order_items", "product_id", "relationships", "dim_products"),
    ("fct_order_items", "seller_id", "relationships", "dim_sellers"),
    ("fct_orders", "order_id", "not_null", None),
    ("fct_orders", "customer_id", "not_null", None),
    ("fct_orders", "order_status", "not_null", None),
    ("fct_orders", "order_id", "unique", None),
    ("fct_orders", "customer_id", "relationships", "dim_customers"),
    ("fct_payments", "payment_key", "not_null", None),
    ("fct_payments", "order_id", "not_null", None),
    ("fct_payments", "payment_sequential", "not_null", None),
    ("fct_payments", "payment_type", "not_null", None),
    ("fct_payments", "payment_value", "not_null", None),
    ("fct_payments", "payment_key", "unique", None),
    ("fct_payments", "order_id", "relationships", "fct_orders"),
    ("fct_reviews", "review_key", "not_null", None),
    ("fct_reviews", "review_id", "not_null", None),
    ("fct_reviews", "order_id", "not_null", None),
    ("fct_reviews", "review_score", "not_null", None),
    ("fct_reviews", "review_key", "unique", None),
    ("fct_reviews", "order_id", "relationships", "fct_orders"),
    ("fct_reviews", "review_score", "accepted_values", "1, 2, 3, 4, 5"),
    ("fct_reviews", "review_sentiment", "accepted_values", "'positive', 'neutral', 'negative'"),
    ("category_lookup", "product_category_raw", "unique", None),
    ("category_lookup", "category_clean", "not_null", None),
    ("category_lookup", "category_group", "not_null", None),
]

_EXAMPLE_RULES = [
    ("example_first", "id", "not_null", None),
    ("example_first", "id", "unique", None),
    ("example_second", "id", "not_null", None),
    ("example_second", "id", "unique", None),
]

EXAMPLES_CTE = """
example_first as (select 1 as id union all select null as id),
example_second as (select * from example_first where id = 1)"""


def _rule_sql(pos: int, table: str, column: str, check: str, arg) -> str:
    if check == "not_null":
        failures = f"(select count(*) from {table} where {column} is null)"
    elif check == "unique":
        failures = (
            f"(select count(*) from (select {column} from {table} where {column} is not null"
            f" group by 1 having count(*) > 1))"
        )
    elif check == "relationships":
        failures = (
            f"(select count(*) from {table} c where c.{column} is not null and not exists"
            f" (select 1 from {arg} p where p.{column} = c.{column}))"
        )
    else:
        failures = (
            f"(select count(distinct {column}) from {table}"
            f" where {column} is not null and {column} not in ({arg}))"
        )
    return (
        f"select {pos} as pos, '{table}' as \"table\", '{column}' as \"column\","
        f" '{check}' as \"check\", {failures} as failures"
    )


def _report_sql(rules) -> str:
    return "\nunion all\n".join(_rule_sql(i, *r) for i, r in enumerate(rules))


QUALITY_REPORT_SQL = f"""with
rules as ({_report_sql(_RULES)})
select "table", "column", "check", failures, failures = 0 as passed from rules order by pos
"""

TEST_MARTS_SQL = f"""with {EXAMPLES_CTE},
rules as ({_report_sql(_RULES + _EXAMPLE_RULES)})
select "table", "column", "check", failures, failures = 0 as passed from rules order by pos
"""
