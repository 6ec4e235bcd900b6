"""DuckDB SQL for the results of :mod:`tillstar.plans.integrity`."""

from tillstar.plans.common_sql import folded, cast_money, divide_rounded, union_all
from tillstar.schema import FOREIGN_KEYS

CHECK_REFERENCES = union_all(
    f"""SELECT 'star_{child}' AS child_table, '{key}' AS key_column, {key}::VARCHAR AS key_value,
        count(*) AS orphan_rows
    FROM star_{child} ANTI JOIN star_{parent} USING ({key}) GROUP BY {key}"""
    for child, key, parent in FOREIGN_KEYS
)

ORPHAN_REPAIRS = union_all(
    f"""SELECT child_table, key_column, key_value, min({key}) AS parent_key, orphan_rows
    FROM ({CHECK_REFERENCES}) JOIN star_{parent} ON {folded("key_value")} = {folded(key)}
    WHERE key_column = '{key}' GROUP BY ALL"""
    for _, key, parent in FOREIGN_KEYS
    if parent != "regions"
)

ORPHAN_REVENUE_RECONCILIATION = f"""
SELECT order_date IS NOT NULL AS has_order, segment IS NOT NULL AS has_customer,
    region_name IS NOT NULL AS has_region, category IS NOT NULL AS has_product,
    count(*) AS line_count, {cast_money()} AS revenue
FROM star_order_items LEFT JOIN star_orders USING (order_id)
LEFT JOIN star_customers USING (customer_id) LEFT JOIN star_regions USING (region_id)
LEFT JOIN star_products USING (product_id)
GROUP BY ALL"""

ENTITIES_WITHOUT_SALES = """
SELECT 'order' AS entity, order_id AS entity_id, order_date::VARCHAR AS detail
FROM star_orders ANTI JOIN star_order_items USING (order_id)
UNION ALL
SELECT 'product', product_id, product_name
FROM star_products ANTI JOIN star_order_items USING (product_id)
UNION ALL
SELECT 'customer', customer_id, customer_name FROM star_customers
ANTI JOIN (SELECT * FROM star_orders JOIN star_order_items USING (order_id)) USING (customer_id)"""

CUSTOMER_GEOGRAPHY_SPREAD = f"""
SELECT state_count, region_count, count(*) AS customers, sum(n)::BIGINT AS orders,
    {divide_rounded("100 * count(*)", "sum(count(*)) OVER ()")} AS pct_of_customers
FROM (
    SELECT count(DISTINCT state) AS state_count, count(DISTINCT region_id) AS region_count,
        count(*) AS n
    FROM star_orders GROUP BY customer_id)
GROUP BY state_count, region_count"""
