"""DuckDB SQL for the results of :mod:`tillstar.plans.updates`."""

from tillstar.plans.common_sql import join_complete_lines, union_all
from tillstar.plans.extract_sql import WITH_FEED, split
from tillstar.plans.kpis_sql import MONTHLY_REVENUE, monthly_revenue
from tillstar.schema import PRIMARY_KEYS, LOADED_TABLES

_APPEND_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM star_{table}) AS stored,
        count(*) AS offered,
        count(*) FILTER ({PRIMARY_KEYS[table]} IN (SELECT {PRIMARY_KEYS[table]} FROM star_{table})) AS clashes
    FROM ({query})""" for table, query in split("accepted").items()
)

APPEND_EXTRACT_TO_STAR = f"""{WITH_FEED},
offers AS (SELECT *, sum(clashes) OVER () = 0 AS taken FROM ({_APPEND_COUNTS}))
SELECT 1 AS attempt, table_name, stored AS rows_before, offered AS rows_offered,
    clashes AS key_clashes, taken AS committed, stored + if(taken, offered, 0) AS rows_after
FROM offers
UNION ALL
SELECT 2, table_name, stored + if(taken, offered, 0), if(taken, 0, offered - clashes), 0, true,
    stored + offered - clashes
FROM offers"""

WITH_MERGE = WITH_FEED + "".join(
    f""", latest_{table} AS ({query}),
    merged_{table} AS (
        SELECT * FROM latest_{table}
        UNION ALL SELECT * FROM star_{table} ANTI JOIN latest_{table} USING ({PRIMARY_KEYS[table]}))"""
    for table, query in split("valid", "DESC").items()
)

MERGE_EXTRACT_INTO_STAR = WITH_MERGE + union_all(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (s.{PRIMARY_KEYS[table]} IS NULL) AS inserted,
        count(*) FILTER (s.{PRIMARY_KEYS[table]} = n.{PRIMARY_KEYS[table]} AND s IS DISTINCT FROM n) AS updated,
        count(*) FILTER (s IS NOT DISTINCT FROM n) AS unchanged,
        count(*) FILTER (n.{PRIMARY_KEYS[table]} IS NULL) AS untouched, count(*) AS rows_after
    FROM star_{table} s FULL JOIN latest_{table} n ON s.{PRIMARY_KEYS[table]} = n.{PRIMARY_KEYS[table]}"""
    for table in LOADED_TABLES
)

UPSERT_ORDER_ITEMS = f"""{WITH_MERGE}
SELECT m.*, s.sales AS previous_sales,
    CASE WHEN n.sales IS NULL THEN 'untouched' WHEN s.sales IS NULL THEN 'inserted'
        WHEN s = n THEN 'unchanged' ELSE 'updated' END AS action
FROM merged_order_items m
LEFT JOIN star_order_items s ON m.order_item_id = s.order_item_id
LEFT JOIN latest_order_items n ON m.order_item_id = n.order_item_id"""

REFRESH_MONTHLY_REVENUE = f"""{WITH_MERGE}
SELECT fresh.*, earlier.monthly_revenue AS revenue_before
FROM ({monthly_revenue(join_complete_lines("merged_"))}) fresh
LEFT JOIN ({MONTHLY_REVENUE}) earlier ON fresh.month_start = earlier.month_start"""
