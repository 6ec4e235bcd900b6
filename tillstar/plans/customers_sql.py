"""DuckDB reference queries for :mod:`tillstar.plans.customers`."""

from tillstar.plans.common_sql import (
    KPI_CARD_LINES,
    CUSTOMER_LINES,
    cast_money,
    divide_rounded,
    union_all,
)
from tillstar.plans.kpis_sql import CUSTOMER_RFM, customer_rfm

SEGMENT_COMPARISON = f"""
SELECT segment, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
    {cast_money()} AS revenue,
    {divide_rounded("sum(sales)", "count(DISTINCT customer_id)")} AS avg_lifetime_value,
    {divide_rounded("sum(sales)", "count(DISTINCT order_id)")} AS avg_order_value
FROM {CUSTOMER_LINES} GROUP BY segment"""

CUSTOMER_PARETO = f"""
SELECT *, row_number() OVER down AS position,
    {cast_money("sum(lifetime_value) OVER down")} AS cumulative_revenue,
    {divide_rounded("100 * sum(lifetime_value) OVER down", "sum(lifetime_value) OVER ()", 3)}
        AS cumulative_pct,
    position <= ceil(count(*) OVER () / 100) AS vip
FROM (SELECT customer_id, {cast_money()} AS lifetime_value FROM {CUSTOMER_LINES} GROUP BY customer_id)
WINDOW down AS (ORDER BY lifetime_value DESC, customer_id)"""

CUSTOMER_CONCENTRATION = f"""
SELECT *, {divide_rounded("100 * top_revenue", "total_revenue")} AS pct_of_revenue,
    {divide_rounded("100 * top_customers", "total_customers", 8, 26)} AS pct_of_customers
FROM (
    SELECT count(*) FILTER (position <= 5) AS top_customers,
        {cast_money("sum(lifetime_value) FILTER (position <= 5)")} AS top_revenue,
        count(*) AS total_customers, {cast_money("sum(lifetime_value)")} AS total_revenue
    FROM ({CUSTOMER_PARETO}))"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM {CUSTOMER_LINES} GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, {cast_money()} AS revenue,
    {divide_rounded("100 * count(DISTINCT customer_id)", "cohort_size")} AS retention_pct
FROM {CUSTOMER_LINES} JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size"""

WIN_BACK_LIST = f"""
SELECT customer_id, customer_name, segment, recency_days, frequency, monetary,
    last_order_date, last_state, last_city, top_category,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority
FROM ({CUSTOMER_RFM})
JOIN (
    SELECT DISTINCT ON (customer_id)
        customer_id, order_date AS last_order_date, state AS last_state, city AS last_city
    FROM {CUSTOMER_LINES} ORDER BY order_date DESC, order_id DESC) USING (customer_id)
LEFT JOIN (
    SELECT DISTINCT ON (customer_id) customer_id, category AS top_category FROM {KPI_CARD_LINES}
    GROUP BY customer_id, category ORDER BY sum(sales) DESC, category) USING (customer_id)
WHERE rfm_segment = 'At Risk'"""

RFM_HEATMAP = f"""
SELECT r_score, f_score, count(*) AS customers, sum(monetary)::DECIMAL(22,2) AS revenue
FROM ({CUSTOMER_RFM}) GROUP BY ALL"""

RFM_SEGMENT_SUMMARY = f"""
SELECT rfm_segment, count(*) AS customers, sum(monetary)::DECIMAL(22,2) AS revenue,
    {divide_rounded("sum(recency_days)", "count(*)")} AS avg_recency_days,
    {divide_rounded("sum(frequency)", "count(*)")} AS avg_frequency
FROM ({CUSTOMER_RFM}) GROUP BY rfm_segment"""

_CUTOFF_FILTER = "order_date <= (SELECT max(order_date) - 365 FROM star_orders)"

RFM_MIGRATION = f"""
SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, today.rfm_segment AS to_segment,
    count(*) AS customers, {cast_money("coalesce(sum(since), 0)")} AS revenue_since
FROM ({CUSTOMER_RFM}) today
LEFT JOIN (
    {customer_rfm(f"{CUSTOMER_LINES} WHERE {_CUTOFF_FILTER}", f"star_orders WHERE {_CUTOFF_FILTER}")}
) earlier USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(sales) AS since FROM {CUSTOMER_LINES} WHERE NOT {_CUTOFF_FILTER}
    GROUP BY customer_id) USING (customer_id)
GROUP BY from_segment, to_segment"""

_PROJECTION_YEAR_CTES = "".join(
    f""", year_{year + 1} AS (
        SELECT labels.label, coalesce(sum(size * rate), 0) AS size
        FROM labels LEFT JOIN rates ON to_segment = labels.label
        LEFT JOIN year_{year} ON year_{year}.label = from_segment GROUP BY labels.label)"""
    for year in range(5)
)

RFM_SEGMENT_PROJECTION = f"""
WITH moves AS ({RFM_MIGRATION}),
labels AS (SELECT unnest(['Champions', 'Loyal', 'Potential', 'At Risk', 'Hibernating']) AS label),
rates AS (
    SELECT label AS from_segment, coalesce(to_segment, label) AS to_segment,
        coalesce(customers / sum(customers) OVER (PARTITION BY label), 1) AS rate
    FROM labels LEFT JOIN moves ON moves.from_segment = label),
year_0 AS (
    SELECT label, coalesce(sum(customers), 0)::DOUBLE AS size
    FROM labels LEFT JOIN moves ON to_segment = label GROUP BY label)
{_PROJECTION_YEAR_CTES}
""" + union_all(
    f"SELECT {year} AS years_ahead, label AS rfm_segment, size AS expected_customers FROM year_{year}"
    for year in range(6)
)

_GROUP_TOTALS = ", ".join(
    f"""count(*) FILTER ({predicate}) AS {group}_members,
    count(revenue) FILTER ({predicate}) AS {group}_returned,
    {cast_money(f"coalesce(sum(revenue) FILTER ({predicate}), 0)")} AS {group}_revenue"""
    for group, predicate in (
        ("contacted", "NOT control_group"),
        ("control", "control_group"),
    )
)
_RETURN_LIFT_NUMERATOR = (
    "contacted_returned * control_members - control_returned * contacted_members"
)
_REVENUE_LIFT_NUMERATOR = (
    "contacted_revenue * control_members - control_revenue * contacted_members"
)

CAMPAIGN_LIFT = f"""
WITH members AS (
    SELECT *, sum(cost) OVER (PARTITION BY campaign, customer_id) AS all_costs,
        (SELECT sum(sales) FROM {CUSTOMER_LINES} l WHERE l.customer_id = c.customer_id
            AND order_date - contact_date BETWEEN 1 AND 180) AS revenue
    FROM campaign_contacts c JOIN star_customers USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY campaign, customer_id ORDER BY contact_date, contact_id) = 1)
SELECT *,
    {divide_rounded(f"100 * ({_RETURN_LIFT_NUMERATOR})", "contacted_members * control_members")} AS lift_points,
    {divide_rounded(_REVENUE_LIFT_NUMERATOR, "control_members")} AS extra_revenue
FROM (
    SELECT campaign, segment, {_GROUP_TOTALS},
        {cast_money("coalesce(sum(all_costs) FILTER (NOT control_group), 0)")} AS cost
    FROM members WHERE contact_date + 180 <= (SELECT max(order_date) FROM star_orders)
    GROUP BY campaign, segment)"""
