"""DuckDB statements of the staged tables, over views named after the raw tables.

Used by the tests as an independent statement of what each stager returns.
"""

STAGE_CUSTOMERS_SQL = """
select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
from shoppers
"""

STAGE_SELLERS_SQL = """
select seller_id, seller_zip_code_prefix, seller_city, seller_state
from merchants
"""

STAGE_PRODUCTS_SQL = """
select product_id, product_category,
       try_cast(product_name_length as integer)        as product_name_length,
       try_cast(product_description_length as integer) as product_description_length,
       try_cast(product_photos_qty as integer)         as product_photos_qty,
       try_cast(product_weight_g as integer)           as product_weight_g,
       try_cast(product_length_cm as integer)          as product_length_cm,
       try_cast(product_height_cm as integer)          as product_height_cm,
       try_cast(product_width_cm as integer)           as product_width_cm
from product_catalog
"""

STAGE_ORDERS_SQL = """
select order_id, customer_id, order_status,
       order_purchase_ts, order_approved_ts, order_delivered_carrier_ts,
       order_delivered_customer_ts, order_estimated_delivery_ts
from purchases
"""

STAGE_ORDER_ITEMS_SQL = """
select order_id, try_cast(order_item_id as integer) as order_item_id, product_id, seller_id,
       shipping_limit_ts,
       try_cast(price as decimal(12,2)) as price,
       try_cast(freight_value as decimal(12,2)) as freight_value
from order_lines
"""

STAGE_PAYMENTS_SQL = """
select order_id, try_cast(payment_sequential as integer) as payment_sequential, payment_type,
       try_cast(payment_installments as integer) as payment_installments,
       try_cast(payment_value as decimal(12,2)) as payment_value
from order_payments
"""

STAGE_REVIEWS_SQL = """
select review_id, order_id, try_cast(review_score as integer) as review_score,
       review_comment_title, review_creation_ts, review_answer_ts
from order_reviews
"""

CATEGORY_LOOKUP_SQL = "select product_category_raw, category_clean, category_group from category_lookup"
