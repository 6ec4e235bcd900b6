"""DuckDB reference queries for :mod:`tillstar.plans.dashboard`, using its default filters."""

from tillstar.plans import kpis_sql
from tillstar.plans.common_sql import (
    KPI_CARD_LINES,
    LINES,
    cast_money,
    substitute_tables,
    divide_rounded,
    union_all,
)

_WITH_VIEWS = f"""
WITH cards AS ({kpis_sql.KPI_SUMMARY}), months AS ({kpis_sql.MONTHLY_REVENUE}),
states AS ({kpis_sql.REGIONAL_SALES}), categories AS ({kpis_sql.CATEGORY_PERFORMANCE}),
products AS ({kpis_sql.TOP_PRODUCTS_PER_CATEGORY}), customers AS ({kpis_sql.TOP_CUSTOMERS}),
rfm AS ({kpis_sql.CUSTOMER_RFM})
"""

_TILES = (
    ("cards", "'total_revenue'", "total_revenue", "cards"),
    ("cards", "'total_orders'", "total_orders", "cards"),
    ("cards", "'total_customers'", "total_customers", "cards"),
    ("cards", "'avg_order_value'", "avg_order_value", "cards"),
    ("trend", "month_start", "monthly_revenue", "months"),
    ("regions", "region_name", "revenue", "states"),
    ("map", "state", "revenue", "states"),
    ("categories", "category", "revenue", "categories"),
    ("top_products", "product_id", "revenue", "products WHERE rank_in_category <= 10"),
    (
        "top_customers",
        "customer_id",
        "lifetime_value",
        "customers WHERE overall_rank <= 5",
    ),
    ("rfm", "rfm_segment", "1", "rfm"),
)
_RANK_COLUMNS = {"top_products": "rank_in_category", "top_customers": "overall_rank"}
_PAGE = _WITH_VIEWS + union_all(
    f"""SELECT '{tile}' AS tile, {label} AS label, {cast_money(f"sum({value})")} AS value,
        max({_RANK_COLUMNS.get(tile, "NULL")})::BIGINT AS position,
        max({"mom_growth_pct" if tile == "trend" else "NULL"})::DECIMAL(22,2) AS growth_pct
    FROM {source} GROUP BY label"""
    for tile, label, value, source in _TILES
)

REFRESH_DASHBOARD = f"SELECT tile, label, value FROM ({_PAGE})"

_HIGHLIGHTS = union_all(
    f"""SELECT '{view_name}' AS view_name, concat_ws(' / ', {join_keys}) AS member,
        {cast_money(f"any_value({revenue_col})")} AS revenue, {cast_money()} AS selected_revenue
    FROM {cte_name} JOIN selected USING ({join_keys}) GROUP BY {join_keys}"""
    for view_name, cte_name, join_keys, revenue_col in (
        ("v_monthly_revenue", "months", "order_year, order_month", "monthly_revenue"),
        ("v_top_customers", "customers", "customer_id", "lifetime_value"),
        ("v_category_performance", "categories", "category, sub_category", "revenue"),
        ("v_regional_sales", "states", "region_name, state", "revenue"),
        ("v_customer_rfm", "rfm", "customer_id", "monetary"),
        ("v_top_products_per_category", "products", "product_id", "revenue"),
    )
)

VIEW_CROSS_FILTERING = f"""{_WITH_VIEWS},
selected AS (
    SELECT * FROM ({kpis_sql.ORDER_REVENUE}) WHERE region_name = 'West'
        AND customer_id IN (SELECT customer_id FROM rfm WHERE rfm_segment = 'At Risk'))
{_HIGHLIGHTS}"""

_FOCUS_FILTER = """order_date BETWEEN '2023-01-01' AND '2024-06-30' AND region_name IN ('East', 'West')
    AND segment IN ('Consumer', 'Corporate') AND category IN ('Furniture', 'Technology')
    AND ship_mode IN ('Standard Class', 'Second Class')"""
_LOCAL_FILTER = "state IN ('Upper Nevaemere', 'Ulmadell') AND sub_category IN ('Add-ons', 'Seating')"
_SLICEABLE_LINES = f"{KPI_CARD_LINES} LEFT JOIN star_regions USING (region_id)"
_SLICE_FILTERS = {
    "all": "true",
    "focus": _FOCUS_FILTER,
    "local": _LOCAL_FILTER,
    "past": "year(order_date) = 1999",
}

SLICED_KPI_CARDS = union_all(
    f"""SELECT '{name}' AS slice_name, * FROM (
    {kpis_sql.kpi_summary(f"{_SLICEABLE_LINES} WHERE {predicate}")})"""
    for name, predicate in _SLICE_FILTERS.items()
)

SLICED_DASHBOARD_PAGE = union_all(
    f"""(WITH kept_order_items AS (
        SELECT order_item_id, order_id, product_id, sales FROM star_order_items
        LEFT JOIN star_orders USING (order_id) LEFT JOIN star_customers USING (customer_id)
        LEFT JOIN star_products USING (product_id) LEFT JOIN star_regions USING (region_id)
        WHERE {predicate})
    SELECT '{name}' AS slice_name, * FROM ({substitute_tables(_PAGE, "kept_", ["order_items"])}))"""
    for name, predicate in _SLICE_FILTERS.items()
)

SLICED_CUSTOMER_RFM = f"""
WITH kept AS (SELECT * FROM {LINES} WHERE {_FOCUS_FILTER}) {kpis_sql.customer_rfm("kept", "kept")}"""

_SLICER_FILTERS = {
    "order_year": "order_year = 2024",
    "region_name": "region_name IN ('East', 'West')",
    "segment": "segment = 'Corporate'",
    "category": "category = 'Technology'",
}

SLICER_OPTIONS = f"WITH lines AS ({kpis_sql.ORDER_REVENUE})" + union_all(
    f"""SELECT '{slicer}' AS slicer, {slicer}::VARCHAR AS value,
        {_SLICER_FILTERS.get(slicer, "false")} AS selected, {cast_money()} AS revenue,
        count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM lines WHERE {" AND ".join(predicate for name, predicate in _SLICER_FILTERS.items() if name != slicer)}
    GROUP BY {slicer}"""
    for slicer in (*_SLICER_FILTERS, "state", "sub_category", "ship_mode")
)

KPI_CUBE = f"""
SELECT coalesce(l.order_year::VARCHAR, 'All') AS order_year,
    coalesce(l.region_name, 'All') AS region_name, coalesce(l.segment, 'All') AS segment,
    coalesce(l.category, 'All') AS category, {cast_money()} AS revenue,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT product_id) AS total_products,
    {divide_rounded("sum(sales)", "count(DISTINCT order_id)")} AS avg_order_value
FROM ({kpis_sql.ORDER_REVENUE}) l
GROUP BY CUBE (l.order_year, l.region_name, l.segment, l.category) HAVING count(*) > 0"""
