"""DuckDB SQL for the results of :mod:`tillstar.plans.products`."""

from tillstar.plans.common_sql import PRODUCT_LINES
from tillstar.plans.extract_sql import CLEAN_SALES
from tillstar.plans.kpis_sql import TOP_PRODUCTS_PER_CATEGORY

TOP_N_PRODUCTS = (
    f"SELECT * FROM ({TOP_PRODUCTS_PER_CATEGORY}) WHERE rank_in_category <= 10"
)

_ITEMS = f"""(
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM {PRODUCT_LINES}))"""
_BASKETS = "(SELECT count(DISTINCT order_id) FROM items)"

PRODUCT_PAIRS = f"""
WITH items AS {_ITEMS}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.support AS orders_a, b.support AS orders_b, count(*) / a.support AS confidence,
    count(*) * {_BASKETS} / (a.support * b.support) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 3"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE items AS {_ITEMS},
common AS (
    SELECT * FROM (SELECT *, greatest(5, ({_BASKETS} + 999) // 1000) AS needed FROM items)
    WHERE support >= needed),
sets AS (
    SELECT order_id, [product_id] AS members FROM common
    UNION ALL
    SELECT order_id, list_append(members, product_id) FROM sets JOIN common USING (order_id)
    WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= needed)
SELECT array_to_string(members, '|') AS product_ids, len(members)::INT AS set_size,
    count(*) AS order_count
FROM sets GROUP BY members"""

PRODUCT_ALIAS_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT product_id, product_name FROM ({CLEAN_SALES}) WHERE product_id IS NOT NULL),
reach AS (
    SELECT product_id, product_id AS other FROM named
    UNION
    SELECT reach.product_id, b.product_id FROM reach
    JOIN named a ON a.product_id = other JOIN named b ON a.product_name = b.product_name)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id"""
