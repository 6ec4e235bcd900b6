"""Shared SQL fragments and helpers for the plans' DuckDB reference queries."""

CUSTOMER_LINES = """(
    SELECT * FROM star_order_items
    JOIN star_orders USING (order_id)
    JOIN star_customers USING (customer_id))"""
REGION_LINES = """(
    SELECT * FROM star_order_items
    JOIN star_orders USING (order_id)
    JOIN star_regions USING (region_id))"""
PRODUCT_LINES = "(SELECT * FROM star_order_items JOIN star_products USING (product_id))"
KPI_CARD_LINES = (
    f"(SELECT * FROM {CUSTOMER_LINES} JOIN star_products USING (product_id))"
)


def join_complete_lines(prefix: str) -> str:
    """Return a subquery joining the five star schema tables whose names start with ``prefix``."""
    return f"""(
        SELECT * FROM {prefix}order_items
        JOIN {prefix}orders USING (order_id)
        JOIN {prefix}customers USING (customer_id)
        JOIN {prefix}products USING (product_id)
        JOIN star_regions USING (region_id))"""


LINES = join_complete_lines("star_")


def cast_money(amount: str = "sum(sales)") -> str:
    return f"CAST({amount} AS DECIMAL(22,4))"


def divide_rounded(
    dividend: str, divisor: str, places: int = 2, precision: int = 22
) -> str:
    """Return SQL for a quotient rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as floats.
    """
    numerator, denominator = (
        f"(({x})::DECIMAL(32,4) * 10000)::HUGEINT" for x in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**places} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    unscaled_value = f"CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(28,0))"
    return f"CAST({unscaled_value} * 0.{'0' * (places - 1)}1 AS DECIMAL({precision},{places}))"


def folded(text: str) -> str:
    return f"lower(strip_accents(rtrim({text}, ' ')))"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def substitute_tables(sql: str, prefix: str, tables) -> str:
    """Rewrite a query, replacing the ``star_`` prefix with ``prefix`` for the given tables."""
    for table in tables:
        sql = sql.replace(f"star_{table}", f"{prefix}{table}")
    return sql
