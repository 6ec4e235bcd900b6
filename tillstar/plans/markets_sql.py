"""DuckDB SQL for the results of :mod:`tillstar.plans.markets`."""

from tillstar.plans.common_sql import (
    LINES,
    REGION_LINES,
    cast_money,
    divide_rounded,
    union_all,
)

REVENUE_SHARE = union_all(
    f"""SELECT '{dimension}' AS dimension, {column} AS member, {cast_money()} AS revenue,
        {divide_rounded("100 * sum(sales)", "sum(sum(sales)) OVER ()")} AS pct_of_total
    FROM {LINES} GROUP BY {column}"""
    for dimension, column in (("region", "region_name"), ("category", "category"))
)

SEASONALITY = f"""
SELECT *, rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS rank_in_year,
    {divide_rounded("100 * revenue", "sum(revenue) OVER (PARTITION BY order_year)")} AS pct_of_year
FROM (
    SELECT year(order_date)::INT AS order_year, quarter(order_date)::INT AS order_quarter,
        {cast_money()} AS revenue
    FROM {LINES} GROUP BY ALL)"""

SEASONAL_INDEX = f"""
WITH lines AS (SELECT *, month(order_date) AS calendar_month FROM {LINES}),
months AS (
    SELECT category, sub_category, calendar_month::INT AS calendar_month,
        {cast_money("coalesce(sum(sales), 0)")} AS revenue
    FROM (
        SELECT *, unnest(range(1, 13)) AS calendar_month
        FROM (SELECT DISTINCT category, sub_category FROM lines))
    LEFT JOIN lines USING (category, sub_category, calendar_month) GROUP BY ALL)
SELECT m.*, {divide_rounded("12 * m.revenue", "sum(m.revenue) OVER series", 3)} AS seasonal_index,
    {divide_rounded("100 * (m.revenue - p.revenue)", "p.revenue")} AS change_pct
FROM months m JOIN months p ON (m.category, m.sub_category) = (p.category, p.sub_category)
    AND m.calendar_month = p.calendar_month % 12 + 1
WINDOW series AS (PARTITION BY m.category, m.sub_category)"""

DAILY_REVENUE_TREND = f"""
WITH lines AS {LINES},
days AS (
    SELECT region_name, unnest(generate_series(
        (SELECT min(order_date) FROM lines), (SELECT max(order_date) FROM lines), INTERVAL 1 DAY
    ))::DATE AS day
    FROM (SELECT DISTINCT region_name FROM lines)),
figures AS (
    SELECT days.region_name, day,
        {cast_money("coalesce(sum(sales) FILTER (order_date = day), 0)")} AS revenue,
        {cast_money("coalesce(sum(sales), 0)")} AS revenue_28d,
        count(DISTINCT customer_id) AS active_customers_28d
    FROM days LEFT JOIN lines
        ON days.region_name = lines.region_name AND order_date BETWEEN day - 27 AND day
    GROUP BY days.region_name, day)
SELECT region_name, day AS order_date, revenue,
    {cast_money("sum(revenue) OVER (PARTITION BY region_name, year(day) ORDER BY day)")} AS revenue_ytd,
    revenue_28d, active_customers_28d
FROM figures"""

GEOGRAPHY_DRILLDOWN = f"""
WITH places AS (
    SELECT [name FOR name IN [region_name, state, city] IF name IS NOT NULL] AS path,
        {cast_money()} AS revenue, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS unique_customers
    FROM {REGION_LINES} GROUP BY ROLLUP (region_name, state, city) HAVING count(*) > 0)
SELECT ['nation', 'region', 'state', 'city'][len(p.path) + 1] AS level,
    coalesce(p.path[1], 'All') AS region_name, coalesce(p.path[2], 'All') AS state,
    coalesce(p.path[3], 'All') AS city, p.revenue, p.order_count, p.unique_customers,
    {divide_rounded("100 * p.revenue", "parent.revenue")} AS pct_of_parent
FROM places p LEFT JOIN places parent
    ON parent.path = array_pop_back(p.path) AND len(parent.path) = len(p.path) - 1"""

_GAP = """sum(units) OVER (PARTITION BY region_name, state)
    * sum(units) OVER (PARTITION BY category) - units * sum(units) OVER ()"""

GROWTH_OPPORTUNITIES = f"""
WITH recent AS (
    SELECT *, max(year(order_date)) OVER () - year(order_date) AS age FROM {LINES}
    QUALIFY age <= 1),
cells AS (
    SELECT region_name, state, category,
        {cast_money("coalesce(sum(sales) FILTER (age = 0), 0)")} AS revenue,
        {cast_money("coalesce(sum(sales) FILTER (age = 1), 0)")} AS prev_year_revenue,
        (revenue * 10000)::HUGEINT AS units
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT category) FROM recent)) AS category
        FROM (SELECT DISTINCT region_name, state FROM recent))
    LEFT JOIN recent USING (region_name, state, category)
    GROUP BY region_name, state, category)
SELECT * EXCLUDE (units),
    {divide_rounded("100 * (revenue - prev_year_revenue)", "prev_year_revenue")} AS yoy_growth_pct,
    {divide_rounded(_GAP, "10000 * sum(units) OVER ()")} AS mix_gap
FROM cells"""

SHIPPING_DELAY = f"""
SELECT region_name, ship_mode, count(*) AS order_count,
    {divide_rounded("sum(days)", "count(*)")} AS avg_days, quantile_disc(days, 0.5) AS median_days,
    quantile_disc(days, 0.95) AS p95_days, max(days) AS max_days,
    count(*) FILTER (days < 0) AS shipped_early
FROM (
    SELECT *, (ship_date - order_date)::INT AS days FROM star_orders
    JOIN star_regions USING (region_id) SEMI JOIN star_order_items USING (order_id))
GROUP BY region_name, ship_mode"""
