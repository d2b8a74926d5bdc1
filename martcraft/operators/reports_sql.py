"""DuckDB statements of the dashboard reports, over views named after the raw tables and marts."""

EXECUTIVE_KPIS_SQL = f"""
select count(*) as total_orders,
       count(distinct customer_id) as total_customers,
       coalesce(sum(payment_total), 0) as total_revenue,
       avg(cast(payment_total as double)) as avg_order_value,
       avg(cast(delivered_on_time as double)) as on_time_rate,
       avg(days_to_delivery) as avg_days_to_delivery,
       avg(avg_review_score) as avg_review_score
from fct_orders where order_status = 'delivered'
"""

MONTHLY_REVENUE_SQL = f"""
select cast(date_trunc('month', order_purchase_ts) as date) as month,
       count(*) as orders,
       coalesce(sum(payment_total), 0) as revenue
from fct_orders
where order_purchase_ts is not null and order_status is distinct from 'canceled'
group by 1 order by 1
"""

TOP_CATEGORIES_SQL = f"""
select p.product_category, p.category_group,
       count(distinct i.order_id) as orders,
       coalesce(sum(i.item_total), 0) as revenue
from fct_order_items i join dim_products p on i.product_id = p.product_id
group by 1, 2
order by revenue desc, product_category, category_group
limit 10
"""

STATE_ORDERS_SQL = f"""
select c.customer_state, count(distinct o.order_id) as orders,
       coalesce(sum(o.payment_total), 0) as revenue
from fct_orders o left join shoppers c on o.customer_id = c.customer_id
where c.customer_state is not null
group by 1
order by orders desc, customer_state
"""

TOP_STATE_SHARE_SQL = f"""
with s as ({STATE_ORDERS_SQL})
select customer_state, orders, 100.0 * orders / (select sum(orders) from s) as share_pct
from s order by orders desc, customer_state limit 1
"""

DELIVERED_ORDERS_SQL = f"""
select o.*, c.customer_state
from fct_orders o left join shoppers c on o.customer_id = c.customer_id
where o.order_status = 'delivered' and o.days_to_delivery is not null
  and o.delivered_on_time is not null
"""

_WITH_DELIVERED = f"with delivered as ({DELIVERED_ORDERS_SQL})"

DELIVERY_KPIS_SQL = f"""{_WITH_DELIVERED}
select count(*) as delivered_orders,
       avg(cast(delivered_on_time as double)) as on_time_rate,
       avg(days_to_delivery) as avg_days,
       median(days_to_delivery) as median_days,
       count(*) filter (where days_late_vs_estimate > 0) as late_orders,
       100.0 * count(*) filter (where days_late_vs_estimate > 0) / nullif(count(*), 0) as late_pct,
       avg(days_late_vs_estimate) filter (where days_late_vs_estimate > 0) as avg_days_late,
       avg(hours_to_approval) as avg_hours_to_approval
from delivered
"""

DELIVERY_HISTOGRAM_SQL = f"""{_WITH_DELIVERED}
select cast(k as double) as bin_start, cast(k + 1 as double) as bin_end, count(*) as orders
from (select least(floor(days_to_delivery), 59) as k from delivered where days_to_delivery <= 60)
group by k order by k
"""

DELIVERY_TAIL_SQL = f"""{_WITH_DELIVERED}
select count(*) filter (where days_to_delivery > 60) as orders,
       100.0 * count(*) filter (where days_to_delivery > 60) / nullif(count(*), 0) as share_pct
from delivered
"""

STATE_DELIVERY_PERFORMANCE_SQL = f"""{_WITH_DELIVERED}
select customer_state, orders, on_time_rate, avg_days,
       round_even(on_time_rate * 100, 1) as on_time_pct
from (
    select customer_state, count(*) as orders,
           avg(cast(delivered_on_time as double)) as on_time_rate,
           avg(days_to_delivery) as avg_days
    from delivered where customer_state is not null group by 1
)
order by orders desc, customer_state limit 15
"""

_BANDS = """
    select * from (values
        ('On-time / early', 1), ('1–3 days late', 2), ('4–7 days late', 3),
        ('8–14 days late', 4), ('15–30 days late', 5), ('30+ days late', 6)
    ) as t(bucket, bucket_order)
"""

_BANDED = """
    select *, case when days_late_vs_estimate <= 0 then 1
                   when days_late_vs_estimate <= 3 then 2
                   when days_late_vs_estimate <= 7 then 3
                   when days_late_vs_estimate <= 14 then 4
                   when days_late_vs_estimate <= 30 then 5
                   else 6 end as band
    from delivered where days_late_vs_estimate is not null
"""

LATE_BUCKETS_SQL = f"""{_WITH_DELIVERED},
bands as ({_BANDS}),
banded as ({_BANDED}),
counts as (select band, count(*) as n from banded group by band)
select b.bucket, b.bucket_order, coalesce(c.n, 0) as orders,
       100.0 * coalesce(c.n, 0) / nullif((select count(*) from banded), 0) as share
from bands b left join counts c on b.bucket_order = c.band
order by b.bucket_order
"""

WORST_SELLERS_SQL = f"""{_WITH_DELIVERED},
per_seller as (
    select i.seller_id, count(distinct i.order_id) as orders,
           avg(cast(d.delivered_on_time as double)) as rate,
           avg(d.days_to_delivery) as avg_days
    from fct_order_items i join delivered d on i.order_id = d.order_id
    where i.seller_id is not null
    group by 1
)
select seller_id, orders, round_even(rate * 100, 1) as on_time_pct, round_even(avg_days, 1) as avg_days
from per_seller where orders >= 50
order by rate, seller_id limit 15
"""
