"""Build the full dashboard page with slicers applied, in a single pass over the order lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import (
    CENTS_TYPE,
    MONEY_TYPE,
    average,
    percent_change,
    total,
)
from tillstar.functions.text import quote_sql
from tillstar.operators.dashboard import CARDS
from tillstar.operators.ranking import with_ntiles
from tillstar.operators.rfm import MAX_SCORE, label
from tillstar.operators.rows import union_all
from tillstar.operators.slicing import SLICE, Slicers, lines_by_slice, slice_names
from tillstar.sources.scratch import materialize
from tillstar.star import Star

_ORDER_GRAIN_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "region_name",
    "state",
    "has_customer",
)
_PRODUCT_GRAIN_COLUMNS = ("product_id", "category")


def dashboard_page(
    star: Star, slicers: Slicers = Slicers(), **limits: int
) -> DataFrame:
    """Compute every dashboard tile for one set of slicers. See :func:`dashboard_pages`."""
    return dashboard_pages(star, {"page": slicers}, **limits).drop(SLICE)


def dashboard_pages(
    star: Star,
    slices: Mapping[str, Slicers],
    top_products: int = 10,
    top_customers: int = 5,
) -> DataFrame:
    """Compute the ``value`` of each ``tile`` and ``label`` for each named set of slicers.

    Each tile matches its view evaluated on only the slice's lines, so top-N lists and RFM segments
    are computed within the slice. Top-N lists have a ``position``, and the trend has
    ``growth_pct``. An empty slice returns only its KPI cards.
    """
    common_cols = [SLICE, "has_product"]
    grouping_sets = [
        [*common_cols, *_ORDER_GRAIN_COLUMNS],
        [*common_cols, *_PRODUCT_GRAIN_COLUMNS],
    ]
    totals = materialize(
        lines_by_slice(star, slices, "left")
        .withColumn("has_customer", F.isnotnull("segment"))
        .withColumn("has_product", F.isnotnull("category"))
        .groupingSets(
            grouping_sets, *common_cols, *_ORDER_GRAIN_COLUMNS, *_PRODUCT_GRAIN_COLUMNS
        )
        .agg(total("sales").alias("value"))
    )
    orders = totals.filter("order_date IS NOT NULL")
    orders_with_region = orders.dropna(subset="region_name")
    products = totals.dropna(subset="category")
    customers = materialize(
        orders.filter("has_customer")
        .groupBy(SLICE, "customer_id")
        .agg(
            total("value").alias("value"),
            F.count_distinct("order_id").alias("frequency"),
            F.unix_date(F.max("order_date")).alias("last_day"),
        )
    )

    category_window = Window.partitionBy(SLICE, "category").orderBy(
        F.desc("value"), "product_id"
    )
    product_rank = F.row_number().over(category_window)
    customer_rank = F.rank().over(Window.partitionBy(SLICE).orderBy(F.desc("value")))
    tiles = {
        "cards": _build_kpi_cards(
            orders.filter("has_customer AND has_product"), slice_names(star, slices)
        ),
        "trend": _build_monthly_trend(
            orders_with_region.filter("has_customer AND has_product")
        ),
        "regions": _sum_by_label(orders_with_region, F.col("region_name")),
        "map": _sum_by_label(orders_with_region, F.col("state")),
        "categories": _sum_by_label(products, F.col("category")),
        "top_products": _select_top_n(
            products, "product_id", product_rank, top_products
        ),
        "top_customers": _select_top_n(
            customers, "customer_id", customer_rank, top_customers
        ),
        "rfm": _build_rfm_segments(customers, list(slices)),
    }
    page = union_all(
        tile_df.withColumn("tile", F.lit(name)) for name, tile_df in tiles.items()
    )
    return page.selectExpr(
        SLICE,
        "tile",
        "label",
        f"CAST(value AS {MONEY_TYPE}) AS value",
        "position",
        "growth_pct",
    )


def _sum_by_label(df: DataFrame, label_col: Column) -> DataFrame:
    return df.groupBy(SLICE, label_col.alias("label")).agg(
        total("value").alias("value")
    )


def _build_kpi_cards(orders: DataFrame, slice_names_df: DataFrame) -> DataFrame:
    metrics = [
        F.sum("value").cast(CENTS_TYPE),
        F.count_distinct("order_id"),
        F.count_distinct("customer_id"),
        average("sum(value)", "count(DISTINCT order_id)"),
    ]
    return (
        union_all([orders, slice_names_df])
        .groupBy(SLICE)
        .agg(*(metric.alias(name) for name, metric in zip(CARDS, metrics)))
        .unpivot(SLICE, list(CARDS), "label", "value")
    )


def _build_monthly_trend(orders: DataFrame) -> DataFrame:
    prev_revenue = F.lag("value").over(Window.partitionBy(SLICE).orderBy("label"))
    monthly_totals = _sum_by_label(orders, truncate_to_month("order_date")).withColumn(
        "previous", prev_revenue
    )
    growth_pct = percent_change("value", "previous").alias("growth_pct")
    return monthly_totals.select(
        SLICE, F.col("label").cast("string"), "value", growth_pct
    )


def _select_top_n(df: DataFrame, key: str, rank: Column, limit: int) -> DataFrame:
    """Keep rows ranked up to ``limit``. Spark applies the limit in each task before the shuffle."""
    top_n_df = df.withColumn("position", rank).filter(F.col("position") <= limit)
    return top_n_df.selectExpr(
        SLICE, f"{key} AS label", "value", "bigint(position) AS position"
    )


def _build_rfm_segments(customers: DataFrame, slices: list[str]) -> DataFrame:
    """Count customers per RFM segment, ranking each measure independently within each slice."""
    sort_exprs = {
        f"{measure}_{i}": f"if({SLICE} = {quote_sql(slice_name)}, {measure}, NULL)"
        for i, slice_name in enumerate(slices)
        for measure in ("last_day", "frequency", "value")
    }
    scored = with_ntiles(customers, sort_exprs, "customer_id", MAX_SCORE)
    total_score_sql = " + ".join(f"nvl({score_col}, 0)" for score_col in sort_exprs)
    return _sum_by_label(scored.withColumn("value", F.lit(1)), label(total_score_sql))
