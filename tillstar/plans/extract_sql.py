"""DuckDB SQL for the results of :mod:`tillstar.plans.extract`."""

from tillstar.plans.common_sql import folded, cast_money, union_all
from tillstar.schema import (
    CELLS,
    MAX_LENGTHS,
    MAX_LINE_ID,
    MISSING_TOKENS,
    ALLOWED_VALUES,
)

_REQUIRED = [column for column in CELLS if column != "postal_code"]
_ORDER_HEADER_COLUMNS = (
    "customer_id, order_date, ship_date, ship_mode, country, city, state, postal_code"
)


def _null_if_missing(column: str) -> str:
    return f"CASE WHEN raw.{column} NOT IN {MISSING_TOKENS} THEN raw.{column} END"


def _parse_cell(column: str) -> str:
    trimmed = f"trim(raw.{column}, ' ')"
    parsed_date = f"try_strptime({trimmed}, '%d/%m/%Y')::DATE"
    digits = f"ltrim(split_part({trimmed}, '.', 1), '0')"
    amount = f"TRY_CAST({trimmed} AS DECIMAL(18,4))"
    date_rule = (
        r"\d\d?/\d\d?/\d{4}",
        f"CASE WHEN year({parsed_date}) BETWEEN 1678 AND 2261 THEN {parsed_date} END",
    )
    parse_rules = {
        "row_id": (r"\d{1,18}", f"TRY_CAST({trimmed} AS BIGINT)"),
        "order_date": date_rule,
        "ship_date": date_rule,
        "postal_code": (
            r"\d+(\.0)?",
            f"lpad({digits}, greatest(5, length({digits}))::INT, '0')",
        ),
        "sales": (r"-?\d+(\.\d+)?", f"TRY_CAST({amount} AS DECIMAL(12,4))"),
    }
    if column not in parse_rules:
        return _null_if_missing(column)
    return "CASE WHEN regexp_full_match({}, '{}') THEN {} END".format(
        trimmed, *parse_rules[column]
    )


_PARSE_FAILURE_CONDITIONS = {
    column: f"({_null_if_missing(column)} IS NOT NULL AND {_parse_cell(column)} IS NULL)"
    for column in ("row_id", "order_date", "ship_date", "postal_code", "sales")
}
_DOMAINS = {**ALLOWED_VALUES, "region_name": "(SELECT region_name FROM star_regions)"}


def build_cleaning_sql(source: str, passthrough_columns: str) -> str:
    parsed_columns = ", ".join(
        f"{_parse_cell(c)} AS {c.replace('row_id', 'order_item_id')}" for c in CELLS
    )
    failure_count = " + ".join(
        f"{condition}::INT" for condition in _PARSE_FAILURE_CONDITIONS.values()
    )
    return f"(SELECT {passthrough_columns}, {parsed_columns}, {failure_count} AS bad_cells FROM {source} raw)"


def build_validation_sql(source: str, line: str = "order_item_id") -> str:
    missing = " OR ".join(
        f"{column} IS NULL" for column in ["order_item_id", *_REQUIRED[1:]]
    )
    out_of_domain = " OR ".join(
        f"{column} NOT IN {values}" for column, values in _DOMAINS.items()
    )
    too_long = " OR ".join(
        f"length({column}) > {max_length}" for column, max_length in MAX_LENGTHS.items()
    )
    return f"""(
        SELECT *, coalesce(fault, if(
            row_number() OVER (PARTITION BY {line}, fault ORDER BY record_no) = 1,
            'accepted', 'duplicate')) AS verdict
        FROM (
            SELECT *, CASE WHEN bad_cells > 0 THEN 'unreadable' WHEN {missing} THEN 'missing'
                WHEN {out_of_domain} OR order_item_id > {MAX_LINE_ID} THEN 'domain'
                WHEN {too_long} THEN 'too_long' END AS fault
            FROM {source}))"""


def _deduplicate_by_key(key: str, source: str, direction: str) -> str:
    return f"""(SELECT * FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY record_no {direction}) = 1)"""


def split(source: str, direction: str = "ASC") -> dict[str, str]:
    """Return the queries that normalize ``source`` into four tables, keyed by table name.

    Deduplication keeps the first record per key, or the latest if ``direction`` is 'DESC'.
    """
    return {
        "customers": f"""SELECT customer_id, customer_name, segment
            FROM {_deduplicate_by_key("customer_id", source, direction)}""",
        "products": f"""SELECT product_id, usual.product_name, category, sub_category
            FROM {_deduplicate_by_key("product_id", source, direction)} LEFT JOIN (
                SELECT product_id, product_name FROM {source} WHERE product_name IS NOT NULL
                GROUP BY product_id, product_name
                QUALIFY row_number() OVER (
                    PARTITION BY product_id ORDER BY count(*) DESC, min(record_no)) = 1
            ) usual USING (product_id)""",
        "orders": f"""SELECT order_id, {_ORDER_HEADER_COLUMNS}, region_id
            FROM {_deduplicate_by_key("order_id", source, direction)}
            LEFT JOIN star_regions USING (region_name)""",
        "order_items": f"""SELECT order_item_id, order_id, product_id, sales
            FROM {_deduplicate_by_key("order_item_id", source, direction)}""",
    }


# Query prefix that defines the `clean`, `screened`, `valid` and `accepted` CTEs.
WITH_FEED = f"""
WITH clean AS {build_cleaning_sql("order_extract", "record_no, received_at")},
screened AS {build_validation_sql("clean")},
valid AS (SELECT * FROM screened WHERE fault IS NULL),
accepted AS (SELECT * FROM screened WHERE verdict = 'accepted')"""

CLEAN_SALES = f"{WITH_FEED} SELECT * EXCLUDE (received_at) FROM clean"
SCREEN_EXTRACT = f"{WITH_FEED} SELECT record_no, order_item_id, verdict FROM screened"
CUSTOMER_DIM = f"{WITH_FEED} {split('clean')['customers']}"
PRODUCT_DIM = f"{WITH_FEED} {split('clean')['products']}"
ORDER_HEADERS = f"{WITH_FEED} {split('clean')['orders']}"
ORDER_LINES = (
    f"{WITH_FEED} SELECT order_item_id, order_id, product_id, sales FROM clean"
)

# Row counts for a load. Requires the `screened` and `accepted` CTEs.
LOAD_COUNTS = union_all(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count,
        {cast_money("sum(sales)" if name == "order_items" else "NULL")} AS sales_total FROM ({query})"""
    for name, query in (
        ("records_read", "FROM screened"),
        ("records_quarantined", "FROM screened WHERE verdict != 'accepted'"),
        ("regions", "FROM star_regions"),
        *split("accepted").items(),
    )
)

PREVIEW_LOAD = WITH_FEED + LOAD_COUNTS

CHECK_UNIQUE_KEYS = WITH_FEED + union_all(
    f"""SELECT '{key}' AS key_column, min({key}::VARCHAR) AS key_value, count(*) AS n
    FROM (SELECT {quantifier} {key} FROM {table} WHERE {key} IS NOT NULL)
    GROUP BY {folded(f"{key}::VARCHAR")} HAVING n > 1"""
    for key, quantifier, table in (
        ("customer_id", "DISTINCT", "clean"),
        ("product_id", "DISTINCT", "clean"),
        ("order_id", "DISTINCT", "clean"),
        ("order_item_id", "ALL", "clean"),
        ("region_id", "ALL", "star_regions"),
        ("region_name", "ALL", "star_regions"),
    )
)

CHECK_NOT_NULL = union_all(
    f"""SELECT '{column}' AS column_name, count(*) AS null_rows, min(record_no) AS first_record_no
    FROM order_extract raw WHERE {_null_if_missing(column)} IS NULL"""
    for column in _REQUIRED
)

CHECK_DOMAINS = union_all(
    f"""SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS bad_rows
    FROM order_extract raw WHERE {violation}"""
    for column, rule, violation in (
        *(
            (column, "format", condition)
            for column, condition in _PARSE_FAILURE_CONDITIONS.items()
        ),
        ("row_id", "range", f"{_parse_cell('row_id')} > {MAX_LINE_ID}"),
        *(
            (column, "list", f"{_parse_cell(column)} NOT IN {values}")
            for column, values in _DOMAINS.items()
        ),
        *(
            (column, "length", f"length({_parse_cell(column)}) > {n}")
            for column, n in MAX_LENGTHS.items()
        ),
    )
)

CHECK_DEPENDENCIES = WITH_FEED + union_all(
    f"""SELECT '{key}' AS key_column, {key} AS key_value,
        count(DISTINCT row({attributes})) AS variants, count(*) AS row_count
    FROM clean WHERE {key} IS NOT NULL GROUP BY {key} HAVING variants > 1"""
    for key, attributes in (
        ("customer_id", "customer_name, segment"),
        ("product_id", "category, sub_category"),
        ("order_id", f"{_ORDER_HEADER_COLUMNS}, region_name"),
    )
)

PROFILE_EXTRACT = union_all(
    f"""SELECT '{column}' AS column_name,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
        count(value) AS distinct_values,
        min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
        first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
        max(n) FILTER (value IS NOT NULL) AS top_rows
    FROM (SELECT {_null_if_missing(column)} AS value, count(*) AS n FROM order_extract raw GROUP BY ALL)"""
    for column in CELLS
)
