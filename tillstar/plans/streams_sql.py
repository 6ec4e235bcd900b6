"""DuckDB SQL for the final results of :mod:`tillstar.plans.streams`."""

from tillstar.plans.common_sql import CUSTOMER_LINES, cast_money, divide_rounded
from tillstar.plans.extract_sql import (
    WITH_FEED,
    build_cleaning_sql,
    build_validation_sql,
    split,
)
from tillstar.plans.kpis_sql import KPI_SUMMARY, MONTHLY_REVENUE
from tillstar.plans.loads_sql import READ_SALES_CSV

_RECEIVED_DATE = "make_timestamp(epoch_us(received_at))::DATE"

STREAM_CSV_INTAKE = f"""
SELECT file_id, count(*) AS record_count, count(*) FILTER (malformed) AS malformed_records,
    count(fault) FILTER (NOT malformed) AS invalid_records,
    count(*) FILTER (fault IS NULL) AS valid_records,
    {cast_money("coalesce(sum(sales) FILTER (fault IS NULL), 0)")} AS valid_sales
FROM {build_validation_sql(build_cleaning_sql(f"({READ_SALES_CSV})", "file_id, malformed, record_pos AS record_no"))}
GROUP BY file_id"""

STREAM_UPSERT_ORDERS = f"""{WITH_FEED}
SELECT * FROM ({split("valid", "DESC")["orders"]})
JOIN (SELECT order_id, max(record_no) AS source_record_no FROM valid GROUP BY ALL) USING (order_id)
UNION ALL
SELECT *, NULL FROM star_orders ANTI JOIN valid USING (order_id)"""

STREAM_PRODUCT_NAMES = f"""{WITH_FEED}
SELECT product_id, first(product_name ORDER BY n DESC, first_seen) AS product_name,
    max(n) AS name_rows, sum(n)::BIGINT AS total_rows, count(*) AS name_variants
FROM (
    SELECT product_id, product_name, count(DISTINCT record_no) AS n, min(record_no) AS first_seen
    FROM clean WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
GROUP BY product_id"""

STREAM_DAILY_REVENUE = f"""{WITH_FEED}
SELECT order_date, region_name, count(*) AS line_count, {cast_money()} AS revenue,
    count(*) FILTER ({_RECEIVED_DATE} - order_date > 7) AS late_lines
FROM (SELECT DISTINCT ON (order_item_id) * FROM valid ORDER BY record_no DESC)
GROUP BY order_date, region_name"""

STREAM_QUALITY_MONITOR = f"""{WITH_FEED}
SELECT received_day, count(*) AS row_count,
    count(*) FILTER (fault = 'unreadable') AS unreadable_rows,
    count(*) FILTER (fault = 'missing') AS missing_rows,
    count(*) FILTER (fault = 'domain') AS domain_rows,
    count(*) FILTER (fault = 'too_long') AS too_long_rows,
    count(*) FILTER (fault IS NULL) AS valid_rows,
    {divide_rounded("100 * count(fault)", "count(*)")} AS reject_pct
FROM (SELECT DISTINCT record_no, {_RECEIVED_DATE} AS received_day, fault FROM screened)
GROUP BY received_day"""

STREAM_MONTHLY_REVENUE = MONTHLY_REVENUE

STREAM_KPI_CARDS = KPI_SUMMARY

STREAM_CUSTOMER_VALUE = f"""
SELECT customer_id, segment, count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
    {cast_money()} AS lifetime_value, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM {CUSTOMER_LINES} GROUP BY ALL"""

STREAM_ORDER_TOTALS = f"""
SELECT order_id, customer_id, order_date, count(sales) AS line_count,
    {cast_money("coalesce(sum(sales), 0)")} AS order_total,
    CASE WHEN order_date IS NULL THEN 'no_header' WHEN count(sales) = 0 THEN 'no_lines'
        ELSE 'matched' END AS status
FROM star_orders FULL JOIN star_order_items USING (order_id)
GROUP BY order_id, customer_id, order_date"""
