"""DuckDB SQL for the results of :mod:`tillstar.plans.loads`."""

from tillstar.plans.common_sql import (
    join_complete_lines,
    folded,
    cast_money,
    substitute_tables,
    union_all,
)
from tillstar.plans.extract_sql import (
    LOAD_COUNTS,
    build_cleaning_sql,
    build_validation_sql,
    split,
)
from tillstar.plans.kpis_sql import PUBLISH_KPI_VIEWS, monthly_revenue
from tillstar.plans.updates_sql import WITH_MERGE
from tillstar.schema import CSV_HEADERS, PRIMARY_KEYS, LOADED_TABLES, TABLES

_CELLS = ", ".join(
    f"if(malformed, NULL, nullif(fields[list_position(header, '{header}')], '')) AS {column}"
    for column, header in CSV_HEADERS.items()
)

READ_SALES_CSV = rf"""
SELECT file_id, record_pos, len(fields) > len(header) AS malformed, {_CELLS}
FROM (
    SELECT file_id, records[1] AS header, unnest(records[2:]) AS fields,
        unnest(range(1, len(records))) AS record_pos
    FROM (
        SELECT file_id, [
            [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)]
            FOR record IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
        FROM extract_files))"""

_TABLE_CTES = ", ".join(
    f"new_{table} AS ({sql})" for table, sql in split("accepted").items()
)
_WITH_LOAD = f"""
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY file_id, record_pos) AS record_no
    FROM ({READ_SALES_CSV})),
clean AS {build_cleaning_sql("records", "file_id, record_no")},
screened AS {build_validation_sql("clean")},
accepted AS (SELECT * FROM screened WHERE verdict = 'accepted'),
{_TABLE_CTES}
"""

LOAD_CSV_TO_STAR = _WITH_LOAD + LOAD_COUNTS

STRICT_CSV_LOAD = f"""{_WITH_LOAD},
alone AS {build_validation_sql("clean", line="file_id, order_item_id")},
clashes AS (
    SELECT file_id FROM (
        SELECT file_id, unnest([1, 2, 3]) AS kind, unnest([customer_id, product_id, order_id]) AS id
        FROM alone WHERE verdict = 'accepted')
    GROUP BY file_id, kind, {folded("id")} HAVING count(DISTINCT id) > 1)
SELECT file_id, count(verdict) AS record_count,
    count(*) FILTER (verdict != 'accepted') AS rejected_records,
    coalesce(any_value(n), 0) AS id_clashes, rejected_records + id_clashes = 0 AS loaded,
    if(loaded, count(DISTINCT customer_id), 0) AS customers,
    if(loaded, count(DISTINCT product_id), 0) AS products,
    if(loaded, count(DISTINCT order_id), 0) AS orders, if(loaded, record_count, 0) AS order_items
FROM extract_files LEFT JOIN alone USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM clashes GROUP BY file_id) USING (file_id)
GROUP BY file_id"""


def _to_sql_literal(column: str, data_type: str) -> str:
    if data_type == "bigint":
        return f"{column}::VARCHAR"
    if column == "sales":
        return "rtrim(sales::VARCHAR, '0') || if(sales = trunc(sales), '0', '')"
    escaped = f"replace(replace({column}::VARCHAR, '\\', '\\\\'), '''', '''''')"
    return f"coalesce('''' || {escaped} || '''', 'NULL')"


def _build_insert_batches(table: str, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, (position - 1) // 500 + 1 AS batch_no,
        count(*) AS row_count,
        'INSERT INTO `{table}` (`{"`, `".join(TABLES[table])}`) VALUES'
            || string_agg(chr(10) || '    (' || text || ')', ',' ORDER BY position) || ';'
            AS statement
    FROM (
        SELECT row_number() OVER (ORDER BY {PRIMARY_KEYS[table]}) AS position,
            concat_ws(', ', {", ".join(_to_sql_literal(*c) for c in TABLES[table].items())}) AS text
        FROM {source})
    GROUP BY batch_no"""


CSV_TO_INSERT_SCRIPT = _WITH_LOAD + union_all(
    _build_insert_batches(t, f"new_{t}") for t in LOADED_TABLES
)

# Only the INSERTs of a full database script: the exact text of its other statements is unspecified.
DATABASE_INSERTS = union_all(
    _build_insert_batches(table, f"star_{table}") for table in TABLES
)

LOAD_INSERT_SCRIPT = union_all(
    f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]}::VARCHAR AS row_key,
        concat_ws('|', {", ".join(f"coalesce({c}::VARCHAR, '<null>')" for c in columns)})
            AS row_text
    FROM star_{table}""" for table, columns in TABLES.items()
)

LASTING_KPI_VIEWS = f"""{WITH_MERGE}
SELECT 'before' AS stage, *, true AS permanent FROM ({PUBLISH_KPI_VIEWS})
UNION ALL
SELECT 'after', *, true FROM ({substitute_tables(PUBLISH_KPI_VIEWS, "merged_", LOADED_TABLES)})"""

CSV_TO_DATABASE = f"""{_WITH_LOAD}
SELECT order_id, customer_id, customer_name, order_date, ship_date, postal_code, region_name,
    count(*) AS line_count, {cast_money()} AS order_total,
    arg_min(product_name, order_item_id) AS first_product_name
FROM {join_complete_lines("new_")} GROUP BY ALL"""

RESUME_CSV_LOAD = f"""{_WITH_LOAD}
SELECT order_item_id, order_id, product_id, sales, order_date, state, postal_code, customer_id,
    customer_name, segment, product_name, category, region_name
FROM {join_complete_lines("new_")}"""

REBUILD_FROM_CSV = _WITH_LOAD + monthly_revenue(join_complete_lines("new_"))

CREATE_STAR_SCHEMA = union_all(
    f"""SELECT '{table}' AS table_name, column_name, ordinal_position::INT AS position,
        replace(lower(data_type), 'varchar', 'string') AS data_type,
        (SELECT count(*) FROM star_regions WHERE '{table}' = 'regions') AS table_rows
    FROM information_schema.columns c WHERE c.table_name = 'star_{table}'"""
    for table in TABLES
)

WRITE_STAR_TABLES = union_all(
    f"""SELECT '{table}' AS table_name, {group_expr} AS group_value, count(*) AS row_count,
        {cast_money(sales_expr)} AS sales_total FROM star_{table} {join_clause} GROUP BY group_value"""
    for table, group_expr, sales_expr, join_clause in (
        ("regions", "region_name", "NULL", ""),
        ("customers", "segment", "NULL", ""),
        ("products", "category", "NULL", ""),
        ("orders", "strftime(order_date, '%Y-%m')", "NULL", ""),
        (
            "order_items",
            "coalesce(strftime(order_date, '%Y-%m'), 'no order')",
            "sum(sales)",
            "LEFT JOIN star_orders USING (order_id)",
        ),
    )
)
