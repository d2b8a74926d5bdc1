"""DuckDB statements of the timelines and rankings, over views named after the raw tables and marts."""

from martcraft.operators.analytics_sql import SELLER_DELIVERY_SCORECARD_SQL

ORDERS_UNDER_WAY_SQL = """
with counted as (
    select order_purchase_ts as bought, order_delivered_customer_ts as delivered from purchases
    where coalesce(order_status, '') not in ('canceled', 'unavailable')
      and not (coalesce(order_status, '') = 'delivered' and order_delivered_customer_ts is null)
      and (order_delivered_customer_ts is null or order_delivered_customer_ts > order_purchase_ts)
),
moments as (
    select bought as moment, 1 as started, 0 as ended from counted
    union all select delivered, 0, 1 from counted where delivered is not null
)
select moment, sum(started) as started, sum(ended) as ended,
       sum(sum(started) - sum(ended)) over (order by moment) as under_way
from moments group by moment
"""

PRODUCT_PRICE_CHANGES_SQL = """
with sales as (
    select distinct l.order_id, l.order_item_id, l.product_id, l.price, p.order_purchase_ts as sold_ts
    from order_lines l join purchases p on l.order_id = p.order_id where l.product_id is not null
)
select *, lag(price) over w as previous_price, lag(sold_ts) over w as previous_sold_ts,
       price - lag(price) over w as price_change
from sales window w as (partition by product_id order by sold_ts, order_id, order_item_id)
"""

PERSONS_ORDERS_SQL = """
select s.*, p.order_id, p.order_purchase_ts from purchases p join shoppers s on p.customer_id = s.customer_id
"""

REORDER_WAITING_CURVE_SQL = f"""
with numbered as (
    select row_number() over w as order_number, order_purchase_ts as start,
           lead(order_purchase_ts) over w as next, max(order_purchase_ts) over () as latest
    from ({PERSONS_ORDERS_SQL}) window w as (partition by customer_unique_id order by order_purchase_ts, order_id
                                              rows between unbounded preceding and unbounded following)
),
waits as (
    select order_number, next is not null as ended,
           cast(floor(epoch_us(coalesce(next, latest) - start) / 86400e6) as int) as days
    from numbered
),
risks as (
    select a.order_number, a.days, count(*) as at_risk, count(*) filter (b.ended and b.days = a.days) as reordered
    from (select distinct order_number, days from waits where ended) a
    join waits b on b.order_number = a.order_number and b.days >= a.days group by 1, 2
)
select order_number, days, at_risk, reordered,
       product(1 - reordered / at_risk) over (partition by order_number order by days) as still_waiting
from risks
"""

PERSON_LOCATION_HISTORY_SQL = f"""
with placed as (
    select *, case when length(customer_zip_code_prefix) < 5 then lpad(customer_zip_code_prefix, 5, '0')
                   else customer_zip_code_prefix end as zip_code_prefix
    from ({PERSONS_ORDERS_SQL})
),
moved as (
    select *, lag(zip_code_prefix) over (partition by customer_unique_id order by order_purchase_ts, order_id)
              is distinct from zip_code_prefix as moved
    from placed
),
runs as (
    select *, sum(cast(moved as int)) over (partition by customer_unique_id order by order_purchase_ts, order_id) as version
    from moved
)
select customer_unique_id, version, any_value(zip_code_prefix) as zip_code_prefix,
       (max(row(order_purchase_ts, order_id, customer_city, customer_state)))[3] as customer_city,
       (max(row(order_purchase_ts, order_id, customer_city, customer_state)))[4] as customer_state,
       min(order_purchase_ts) as valid_from,
       lead(min(order_purchase_ts)) over (partition by customer_unique_id order by version) as valid_to,
       count(*) as orders
from runs group by customer_unique_id, version
"""

FAIR_SELLER_RANKING_SQL = f"""
with sellers as (select seller_id, line_rows, on_time_rate from ({SELLER_DELIVERY_SCORECARD_SQL})),
overall as (
    select count(*) as s, sum(line_rows) as n, sum(line_rows * on_time_rate) / sum(line_rows) as p,
           sum(line_rows * line_rows) as squares from sellers
),
spread as (
    select any_value(p) as p, any_value(p * (1 - p)) as v,
           (sum(line_rows * (on_time_rate - p) ** 2) - any_value((s - 1) * p * (1 - p))) / any_value(n - squares / n) as t
    from sellers, overall
),
rated as (
    select seller_id, line_rows, on_time_rate,
           case when t > 0 then p + (on_time_rate - p) * t / (t + v / line_rows) else p end as fair_rate
    from sellers, spread
)
select *, rank() over (order by round(fair_rate, 9) desc) as rank from rated
"""

UNUSUAL_CATEGORY_MONTHS_SQL = """
with sold as (
    select d.product_category, cast(date_trunc('month', p.order_purchase_ts) as date) as month, count(*) as lines
    from (select distinct order_id, order_item_id, product_id from order_lines) l
    join purchases p on l.order_id = p.order_id join dim_products d on l.product_id = d.product_id
    group by 1, 2
),
calendar as (
    select unnest(generate_series(date_trunc('month', min(order_purchase_ts)), max(order_purchase_ts), interval 1 month)) as m
    from purchases
),
filled as (
    select c.product_category, cast(m as date) as month, coalesce(s.lines, 0) as lines, ln(1 + coalesce(s.lines, 0)) as v
    from (select distinct product_category from sold) c cross join calendar
    left join sold s on s.product_category = c.product_category and s.month = cast(m as date)
),
detrended as (
    select *, v - avg(v) over (partition by product_category order by month rows between 6 preceding and 6 following) as d
    from filled
),
rested as (
    select a.product_category, a.month, a.lines, any_value(a.d) - median(b.d) as rest
    from detrended a left join detrended b
      on a.product_category = b.product_category and month(a.month) = month(b.month) and a.month <> b.month
    group by 1, 2, 3
),
scored as (
    select product_category, month, lines, rest, median(abs(rest)) over (partition by product_category) as spread from rested
)
select product_category, month, lines, case when spread >= 1e-9 then round(0.6745 * rest / spread, 6) end as score,
       coalesce(abs(case when spread >= 1e-9 then round(0.6745 * rest / spread, 6) end) > 3.5, false) as unusual
from scored
"""
