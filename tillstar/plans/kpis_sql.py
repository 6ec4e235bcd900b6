"""DuckDB SQL for the results of :mod:`tillstar.plans.kpis`."""

from tillstar.plans.common_sql import (
    KPI_CARD_LINES,
    CUSTOMER_LINES,
    LINES,
    PRODUCT_LINES,
    REGION_LINES,
    folded,
    cast_money,
    substitute_tables,
    divide_rounded,
    union_all,
)

ORDER_REVENUE = f"""
SELECT order_item_id, order_id, order_date,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    strftime(order_date, '%Y-%m-01') AS order_month_start,
    customer_id, customer_name, segment, product_id, product_name, category, sub_category,
    region_name, state, city, ship_mode, (ship_date - order_date)::INT AS days_to_ship, sales
FROM {LINES}"""


def monthly_revenue(lines: str) -> str:
    growth_numerator = "100 * (monthly_revenue - prev_month_revenue)"
    return f"""
    SELECT order_year, order_month, month_start, monthly_revenue, order_count, active_customers,
        {divide_rounded("monthly_revenue", "order_count", 8, 26)} AS avg_order_value,
        prev_month_revenue, {divide_rounded(growth_numerator, "prev_month_revenue")} AS mom_growth_pct
    FROM (
        SELECT *, lag(monthly_revenue) OVER (ORDER BY month_start) AS prev_month_revenue
        FROM (
            SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
                strftime(order_date, '%Y-%m-01') AS month_start, {cast_money()} AS monthly_revenue,
                count(DISTINCT order_id) AS order_count,
                count(DISTINCT customer_id) AS active_customers
            FROM {lines} GROUP BY ALL))"""


MONTHLY_REVENUE = monthly_revenue(LINES)

TOP_CUSTOMERS = f"""
SELECT customer_id, customer_name, segment, count(DISTINCT order_id) AS total_orders,
    {cast_money()} AS lifetime_value, {divide_rounded("sum(sales)", "count(*)")} AS avg_line_value,
    {divide_rounded("sum(sales)", "count(DISTINCT order_id)")} AS avg_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    rank() OVER (ORDER BY sum(sales) DESC) AS overall_rank,
    dense_rank() OVER (PARTITION BY segment ORDER BY sum(sales) DESC) AS rank_within_segment
FROM {CUSTOMER_LINES} GROUP BY customer_id, customer_name, segment"""


def _category_performance(lines: str) -> str:
    window_spec = "PARTITION BY category ORDER BY sum(sales) DESC, sub_category"
    return f"""
    SELECT category, sub_category, count(DISTINCT order_id) AS orders_containing,
        count(*) AS line_items_sold, {cast_money()} AS revenue,
        {divide_rounded("sum(sales)", "count(*)")} AS avg_line_value,
        {cast_money(f"sum(sum(sales)) OVER ({window_spec})")} AS running_revenue_in_category,
        {divide_rounded("100 * sum(sales)", "sum(sum(sales)) OVER (PARTITION BY category)")}
            AS pct_of_category
    FROM {lines} GROUP BY category, sub_category"""


CATEGORY_PERFORMANCE = _category_performance(PRODUCT_LINES)


def _join_collated(lines: str, parent: str, key: str) -> str:
    """Join each order line to one parent row on the normalized key, preferring an exact match."""
    return f"""(
        SELECT DISTINCT ON (order_item_id) l.* EXCLUDE ({key}), p.*
        FROM {lines} l JOIN {parent} p ON {folded(f"l.{key}")} = {folded(f"p.{key}")}
        ORDER BY l.{key} != p.{key}, p.{key})"""


def _canonicalize_foreign_keys(child: str, **parents: str) -> str:
    """Replace each foreign key with the parent key it matches after normalization, if any."""
    key_exprs = (
        f"""coalesce((SELECT arg_min(p.{key}, (p.{key} != c.{key}, p.{key})) FROM {parent} p
            WHERE {folded(f"p.{key}")} = {folded(f"c.{key}")}), c.{key}) AS {key}"""
        for key, parent in parents.items()
    )
    return f"SELECT * REPLACE ({', '.join(key_exprs)}) FROM {child} c"


_CANONICAL_SUB_CATEGORY = (
    f"min(sub_category) OVER (PARTITION BY {folded('sub_category')})"
)
_PRODUCTS = (
    f"(SELECT * REPLACE ({_CANONICAL_SUB_CATEGORY} AS sub_category) FROM star_products)"
)
_WITH_PRODUCT = _join_collated("star_order_items", _PRODUCTS, "product_id")
_WITH_ORDER = _join_collated(_WITH_PRODUCT, "star_orders", "order_id")
_WITH_CUSTOMER = _join_collated(_WITH_ORDER, "star_customers", "customer_id")

CATEGORY_PERFORMANCE_COLLATED = _category_performance(
    f"""(SELECT l.* REPLACE (coalesce(o.order_id, {folded("l.order_id")}) AS order_id)
        FROM {_WITH_PRODUCT} l LEFT JOIN {_WITH_ORDER} o USING (order_item_id))"""
)

MONTHLY_REVENUE_COLLATED = monthly_revenue(
    f"{_WITH_CUSTOMER} JOIN star_regions USING (region_id)"
)


def _regional_sales(lines: str, compared) -> str:
    return f"""
    SELECT *, {divide_rounded("revenue", "order_count")} AS avg_order_value,
        rank() OVER (PARTITION BY {compared("region_name")} ORDER BY revenue DESC)
            AS state_rank_in_region,
        {divide_rounded("100 * revenue", "sum(revenue) OVER ()", 3)} AS pct_of_national_revenue
    FROM (
        SELECT min(l.region_name) AS region_name, min(l.state) AS state,
            count(DISTINCT {compared("order_id")}) AS order_count,
            count(DISTINCT {compared("customer_id")}) AS unique_customers, {cast_money()} AS revenue
        FROM {lines} l GROUP BY {compared("l.region_name")}, {compared("l.state")})"""


REGIONAL_SALES = _regional_sales(REGION_LINES, compared=str)

REGIONAL_SALES_COLLATED = _regional_sales(
    f"""(SELECT o.*, region_name, sales FROM star_order_items i
        JOIN star_orders o ON {folded("i.order_id")} = {folded("o.order_id")}
        JOIN star_regions USING (region_id))""",
    compared=folded,
)


def customer_rfm(lines: str, orders: str) -> str:
    return f"""
    SELECT *, concat(r_score, f_score, m_score) AS rfm_cell,
        ['Hibernating', 'At Risk', 'Potential', 'Loyal', 'Champions']
            [(r_score + f_score + m_score + 1) // 3] AS rfm_segment
    FROM (
        SELECT * EXCLUDE (spent), CAST(round(spent, 2) AS DECIMAL(22,2)) AS monetary,
            (ntile(5) OVER (ORDER BY recency_days DESC, customer_id))::INT AS r_score,
            (ntile(5) OVER (ORDER BY frequency, customer_id))::INT AS f_score,
            (ntile(5) OVER (ORDER BY spent, customer_id))::INT AS m_score
        FROM (
            SELECT customer_id, customer_name, segment,
                ((SELECT max(order_date) FROM {orders}) - max(order_date))::INT AS recency_days,
                count(DISTINCT order_id) AS frequency, sum(sales) AS spent
            FROM {lines} GROUP BY customer_id, customer_name, segment))"""


CUSTOMER_RFM = customer_rfm(CUSTOMER_LINES, "star_orders")

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, sub_category, product_id, product_name, count(*) AS line_items_sold,
    {cast_money()} AS revenue,
    row_number() OVER (PARTITION BY category ORDER BY sum(sales) DESC, product_id)
        AS rank_in_category
FROM {PRODUCT_LINES} GROUP BY category, sub_category, product_id, product_name"""


def kpi_summary(lines: str) -> str:
    return f"""
    SELECT CAST(round(sum(sales), 2) AS DECIMAL(22,2)) AS total_revenue,
        count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT product_id) AS total_products,
        {divide_rounded("sum(sales)", "count(DISTINCT order_id)")} AS avg_order_value,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM {lines}"""


KPI_SUMMARY = kpi_summary(KPI_CARD_LINES)

COLLATED_KPI_VIEWS = f"""
WITH respelled_order_items AS (
    {_canonicalize_foreign_keys("star_order_items", order_id="star_orders", product_id="star_products")}),
respelled_orders AS ({_canonicalize_foreign_keys("star_orders", customer_id="star_customers")})
""" + union_all(
    f"""SELECT '{name}' AS view_name, {member}::VARCHAR AS member, {cast_money(revenue)} AS revenue,
        {count}::BIGINT AS counted, {rank}::BIGINT AS position, {rfm_cell}::VARCHAR AS rfm_cell
    FROM ({substitute_tables(view_sql, "respelled_", ["orders", "order_items"])})"""
    for name, view_sql, columns in (
        ("v_order_revenue", ORDER_REVENUE, "order_item_id sales 1 NULL NULL"),
        (
            "v_top_customers",
            TOP_CUSTOMERS,
            "customer_id lifetime_value total_orders overall_rank NULL",
        ),
        (
            "v_customer_rfm",
            CUSTOMER_RFM,
            "customer_id monetary frequency NULL rfm_cell",
        ),
        (
            "v_top_products_per_category",
            TOP_PRODUCTS_PER_CATEGORY,
            "product_id revenue line_items_sold rank_in_category NULL",
        ),
        ("v_kpi_summary", KPI_SUMMARY, "'All' total_revenue total_orders NULL NULL"),
    )
    for member, revenue, count, rank, rfm_cell in [columns.split()]
)

PUBLISH_KPI_VIEWS = union_all(
    f"""SELECT '{name}' AS view_name, {column_count} AS column_count, count(*) AS row_count,
        {cast_money(f"sum({revenue})")} AS revenue_total FROM ({view_sql})"""
    for name, view_sql, column_count, revenue in (
        ("v_order_revenue", ORDER_REVENUE, 19, "sales"),
        ("v_monthly_revenue", MONTHLY_REVENUE, 9, "monthly_revenue"),
        ("v_top_customers", TOP_CUSTOMERS, 11, "lifetime_value"),
        ("v_category_performance", CATEGORY_PERFORMANCE, 8, "revenue"),
        ("v_regional_sales", REGIONAL_SALES, 8, "revenue"),
        ("v_customer_rfm", CUSTOMER_RFM, 11, "monetary"),
        ("v_top_products_per_category", TOP_PRODUCTS_PER_CATEGORY, 7, "revenue"),
        ("v_kpi_summary", KPI_SUMMARY, 7, "total_revenue"),
    )
)
