"""DuckDB statements of the further analyses, over views named after the raw tables and marts."""

from martcraft.operators.reports_sql import DELIVERED_ORDERS_SQL

CATEGORY_REVIEW_SCORES_SQL = f"""
with triples as (
    select distinct p.product_category, p.category_group, i.order_id
    from fct_order_items i join dim_products p on i.product_id = p.product_id
)
select t.product_category, t.category_group, count(*) as orders,
       count(o.avg_review_score) as reviewed_orders, avg(o.avg_review_score) as avg_review_score
from triples t left join fct_orders o on t.order_id = o.order_id
group by 1, 2
"""

LATENESS_REVIEW_SENTIMENT_SQL = f"""
with delivered as ({DELIVERED_ORDERS_SQL}),
bands as (
    select * from (values
        ('On-time / early', 1), ('1–3 days late', 2), ('4–7 days late', 3),
        ('8–14 days late', 4), ('15–30 days late', 5), ('30+ days late', 6)
    ) as t(bucket, bucket_order)
),
paired as (
    select r.review_sentiment,
           case when d.days_late_vs_estimate <= 0 then 1
                when d.days_late_vs_estimate <= 3 then 2
                when d.days_late_vs_estimate <= 7 then 3
                when d.days_late_vs_estimate <= 14 then 4
                when d.days_late_vs_estimate <= 30 then 5
                else 6 end as band
    from fct_reviews r join delivered d on r.order_id = d.order_id
    where d.days_late_vs_estimate is not null
)
select b.bucket, b.bucket_order, p.review_sentiment, count(*) as reviews
from paired p join bands b on p.band = b.bucket_order
group by 1, 2, 3
"""

STATE_MONTHLY_REVENUE_SQL = f"""
select cast(date_trunc('month', o.order_purchase_ts) as date) as month, c.customer_state,
       count(*) as orders, coalesce(sum(o.payment_total), 0) as revenue
from fct_orders o join shoppers c on o.customer_id = c.customer_id
where o.order_purchase_ts is not null and o.order_status is distinct from 'canceled'
  and c.customer_state is not null
group by 1, 2
"""

PAYMENT_TYPE_MIX_SQL = f"""
with per_type as (
    select payment_type, count(*) as payments, count(distinct order_id) as orders,
           sum(payment_value) as total_value,
           avg(payment_installments) as avg_installments,
           avg(cast(is_installment_plan as double)) as installment_plan_share
    from fct_payments group by 1
)
select payment_type, payments, orders, total_value,
       100.0 * total_value / nullif(sum(total_value) over (), 0) as value_share_pct,
       avg_installments, installment_plan_share
from per_type
"""

REPEAT_PURCHASE_DISTRIBUTION_SQL = f"""
with people as (select * from dim_customers_unique)
select total_orders, count(*) as persons,
       100.0 * count(*) / sum(count(*)) over () as share_pct
from people group by 1
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
with pairs as (
    select c.customer_unique_id as person,
           cast(date_trunc('month', o.order_purchase_ts) as date) as month
    from fct_orders o join shoppers c on o.customer_id = c.customer_id
    where o.order_purchase_ts is not null
),
cohorts as (select person, min(month) as cohort_month from pairs group by 1),
cells as (
    select h.cohort_month,
           cast(datediff('month', h.cohort_month, p.month) as integer) as months_since,
           count(distinct p.person) as persons
    from pairs p join cohorts h using (person)
    group by 1, 2
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1)
select c.cohort_month, c.months_since, c.persons, s.cohort_size,
       c.persons / s.cohort_size as retention
from cells c join sizes s using (cohort_month)
"""

TOP_CUSTOMERS_BY_VALUE_SQL = f"""
with people as (select * from dim_customers_unique)
select customer_unique_id, total_orders, delivered_orders, lifetime_payment_total,
       latest_customer_state, days_active
from people where lifetime_payment_total is not null
order by lifetime_payment_total desc, customer_unique_id
limit 100
"""

REVIEW_RESPONSE_BY_MONTH_SQL = f"""
select cast(date_trunc('month', review_creation_ts) as date) as month,
       count(*) as reviews,
       avg(cast(has_comment_title as double)) as titled_share,
       avg(hours_to_response) as avg_hours_to_response,
       count(*) filter (where review_sentiment = 'negative') * 1.0
           / nullif(count(review_sentiment), 0) as negative_share
from fct_reviews group by 1 order by 1
"""

DAILY_REVIEW_SENTIMENT_SQL = f"""
select cast(review_creation_ts as date) as review_date, review_sentiment, count(*) as reviews
from fct_reviews group by 1, 2
"""

MART_TOTALS_RECONCILIATION_SQL = f"""
with ids as (select distinct order_id from purchases where order_id is not null),
lines as (select i.*, i.order_id in (select order_id from ids) as matched from fct_order_items i),
pays as (select p.*, p.order_id in (select order_id from ids) as matched from fct_payments p)
select (select coalesce(sum(item_count), 0) from fct_orders) as item_count_total,
       (select count(*) from lines where matched) as matched_line_rows,
       (select count(*) from lines where not coalesce(matched, false)) as unmatched_line_rows,
       (select coalesce(sum(items_subtotal), 0) from fct_orders) as items_subtotal_orders,
       (select coalesce(sum(price), 0) from lines where matched) as items_subtotal_lines,
       (select coalesce(sum(payment_total), 0) from fct_orders) as payment_total_orders,
       (select coalesce(sum(payment_value), 0) from pays where matched) as payment_value_matched,
       (select count(*) from pays where not coalesce(matched, false)) as unmatched_payment_rows
"""

MONTHLY_DELIVERY_TREND_SQL = f"""
with delivered as ({DELIVERED_ORDERS_SQL})
select cast(date_trunc('month', order_purchase_ts) as date) as month, count(*) as orders,
       avg(cast(delivered_on_time as double)) as on_time_rate, avg(days_to_delivery) as avg_days,
       count(*) filter (where days_late_vs_estimate > 0) as late_orders
from delivered group by 1 order by 1
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
with delivered as ({DELIVERED_ORDERS_SQL})
select i.seller_id, s.seller_state, count(distinct i.order_id) as orders, count(*) as line_rows,
       avg(cast(d.delivered_on_time as double)) as on_time_rate, avg(d.days_to_delivery) as avg_days
from fct_order_items i
join delivered d on i.order_id = d.order_id
left join merchants s on i.seller_id = s.seller_id
where i.seller_id is not null
group by i.seller_id, s.seller_state
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
with agg as (
    select cast(date_trunc('month', i.order_purchase_ts) as date) as month, c.customer_state,
           count(*) as lines, count(distinct i.order_id) as orders,
           coalesce(sum(i.price), 0) as price_total, coalesce(sum(i.freight_value), 0) as freight_total
    from fct_order_items i join shoppers c on i.customer_id = c.customer_id
    where i.order_purchase_ts is not null and c.customer_state is not null
    group by 1, 2
)
select *, cast(freight_total as double) / nullif(cast(price_total as double) + cast(freight_total as double), 0)
          as freight_share
from agg
"""

CATEGORY_DELIVERY_LATENESS_SQL = f"""
with delivered as ({DELIVERED_ORDERS_SQL})
select p.category_group, count(*) as lines, count(distinct i.order_id) as orders,
       avg(cast(d.delivered_on_time as double)) as on_time_rate,
       avg(d.days_late_vs_estimate) as avg_days_late,
       count(*) filter (where d.days_late_vs_estimate > 0) * 1.0
           / nullif(count(d.days_late_vs_estimate), 0) as late_line_share
from fct_order_items i
join delivered d on i.order_id = d.order_id
join dim_products p on i.product_id = p.product_id
group by 1
"""

INSTALLMENT_PLAN_MIX_SQL = f"""
select payment_installments, count(*) as payments, count(distinct order_id) as orders,
       sum(payment_value) as total_value, avg(cast(payment_value as double)) as avg_value
from fct_payments group by 1
"""

REVIEW_TEXT_BY_SCORE_SQL = r"""
with r as (
    select review_score, review_comment_message as msg,
           regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g') as stripped
    from order_reviews
)
select review_score, count(*) as reviews,
       count(*) filter (where length(stripped) > 0) as messages,
       avg(length(msg)) filter (where length(stripped) > 0) as avg_message_chars,
       avg(len(string_split_regex(stripped, '\s+'))) filter (where length(stripped) > 0)
           as avg_message_words
from r group by 1
"""

REPEAT_RATE_BY_FIRST_DELIVERY_SQL = f"""
with pairs as (
    select c.customer_unique_id as person, o.order_id, o.order_purchase_ts, o.delivered_on_time
    from fct_orders o join shoppers c on o.customer_id = c.customer_id
    where o.order_purchase_ts is not null
),
ranked as (
    select *, row_number() over (partition by person order by order_purchase_ts, order_id) as rn,
           count(distinct order_id) over (partition by person) as orders
    from pairs
)
select delivered_on_time as first_on_time, count(*) as persons,
       count(*) filter (where orders >= 2) as repeat_persons,
       count(*) filter (where orders >= 2) / count(*) as repeat_rate
from ranked where rn = 1 group by 1
"""

STATE_PAIR_DELIVERY_SQL = f"""
with delivered as ({DELIVERED_ORDERS_SQL})
select s.seller_state, d.customer_state, count(*) as lines, count(distinct i.order_id) as orders,
       avg(d.days_to_delivery) as avg_days, avg(cast(d.delivered_on_time as double)) as on_time_rate
from fct_order_items i
join delivered d on i.order_id = d.order_id
join merchants s on i.seller_id = s.seller_id
where i.seller_id is not null and s.seller_state is not null and d.customer_state is not null
group by 1, 2
"""

SELLER_REVENUE_CONCENTRATION_SQL = f"""
with per_seller as (
    select cast(date_trunc('month', order_purchase_ts) as date) as month, seller_id,
           sum(price) as seller_revenue
    from fct_order_items
    where order_purchase_ts is not null and seller_id is not null
      and order_status is distinct from 'canceled'
    group by 1, 2
),
ranked as (
    select *, row_number() over (partition by month order by seller_revenue desc, seller_id) as rn
    from per_seller
)
select month, count(*) as sellers, sum(seller_revenue) as revenue,
       sum(cast(seller_revenue as double) * cast(seller_revenue as double))
           / nullif(cast(sum(seller_revenue) as double) * cast(sum(seller_revenue) as double), 0) as hhi,
       max(seller_id) filter (where rn = 1) as top_seller_id,
       cast(max(seller_revenue) as double) / nullif(cast(sum(seller_revenue) as double), 0)
           as top_seller_share
from ranked group by 1 order by 1
"""

SELLER_REVENUE_TOP_SHARE_SQL = f"""
with per_seller as (
    select cast(date_trunc('month', order_purchase_ts) as date) as month, seller_id,
           sum(price) as seller_revenue
    from fct_order_items
    where order_purchase_ts is not null and seller_id is not null
      and order_status is distinct from 'canceled'
    group by 1, 2
),
ranked as (
    select *, row_number() over (partition by month order by seller_revenue desc, seller_id) as rn,
           count(*) over (partition by month) as n
    from per_seller
)
select month, count(*) as sellers,
       coalesce(sum(cast(seller_revenue as double)) filter (where rn <= ceil(n * 0.01)), 0)
           / nullif(sum(cast(seller_revenue as double)), 0) as top_1pct_share,
       coalesce(sum(cast(seller_revenue as double)) filter (where rn <= ceil(n * 0.1)), 0)
           / nullif(sum(cast(seller_revenue as double)), 0) as top_10pct_share,
       coalesce(sum(cast(seller_revenue as double)) filter (where rn <= ceil(n * 0.5)), 0)
           / nullif(sum(cast(seller_revenue as double)), 0) as top_50pct_share
from ranked group by 1 order by 1
"""

REPEAT_RATE_BY_FIRST_LATENESS_SQL = f"""
with bands as (
    select * from (values
        ('On-time / early', 1), ('1–3 days late', 2), ('4–7 days late', 3),
        ('8–14 days late', 4), ('15–30 days late', 5), ('30+ days late', 6)
    ) as t(bucket, bucket_order)
),
pairs as (
    select c.customer_unique_id as person, o.order_id, o.order_purchase_ts, o.days_late_vs_estimate
    from fct_orders o join shoppers c on o.customer_id = c.customer_id
    where o.order_purchase_ts is not null
),
ranked as (
    select *, row_number() over (partition by person order by order_purchase_ts, order_id) as rn,
           count(distinct order_id) over (partition by person) as orders
    from pairs
),
firsts as (
    select orders,
           case when days_late_vs_estimate is null then null
                when days_late_vs_estimate <= 0 then 1
                when days_late_vs_estimate <= 3 then 2
                when days_late_vs_estimate <= 7 then 3
                when days_late_vs_estimate <= 14 then 4
                when days_late_vs_estimate <= 30 then 5
                else 6 end as band
    from ranked where rn = 1
)
select b.bucket, f.band as bucket_order, count(*) as persons,
       count(*) filter (where f.orders >= 2) as repeat_persons,
       count(*) filter (where f.orders >= 2) / count(*) as repeat_rate
from firsts f left join bands b on f.band = b.bucket_order
group by 1, 2
"""

SELLER_COHORT_RETENTION_SQL = f"""
with pairs as (
    select distinct seller_id, cast(date_trunc('month', order_purchase_ts) as date) as month
    from fct_order_items
    where order_purchase_ts is not null and seller_id is not null
      and order_status is distinct from 'canceled'
),
cohorts as (select seller_id, min(month) as cohort_month from pairs group by 1),
cells as (
    select c.cohort_month, cast(datediff('month', c.cohort_month, p.month) as integer) as months_since,
           count(*) as sellers
    from pairs p join cohorts c using (seller_id)
    group by 1, 2
),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1)
select c.cohort_month, c.months_since, c.sellers, s.cohort_size, c.sellers / s.cohort_size as retention
from cells c join sizes s using (cohort_month)
"""
