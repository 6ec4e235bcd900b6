"""Product recommendations based on the purchases of similar customers.

Customers are clustered into groups (the ``taste`` column) by label propagation on the purchase
graph, then recommended their group's best-selling products. The cost is linear in the number of
purchases, as there are no pairwise customer or product comparisons.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.facts import latest_order_date
from tillstar.operators.kpis import join_kpi_card_lines
from tillstar.operators.ranking import with_row_number
from tillstar.operators.rows import union_all
from tillstar.operators.skew import hot_key_salt, lookup_join
from tillstar.sources.scratch import materialize, materialize_all
from tillstar.star import Star

# Smooth each group's scores with a prior of this many average customers to stabilise small groups.
PRIOR_CUSTOMERS = 20
# Group id of the global ranking, the fallback when a customer's group has too few new products.
_GLOBAL_GROUP_ID = "0L"
# Rankings are joined to customers in pages of this many products.
_PAGE_SIZE = 8


def product_recommendations(
    star: Star, count: int = 10, days_ago: int = 0, passes: int = 2
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products as of the ``days_ago`` cutoff."""
    raw_purchases = materialize(
        join_kpi_card_lines(star)
        .filter(F.datediff(latest_order_date(star), "order_date") >= days_ago)
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("lines"))
    )
    purchases, customer_ids, product_ids = _encode_ids(raw_purchases)
    products = materialize(
        product_ids.select(
            "product_id",
            "buyers",
            F.xxhash64("product").alias("seed"),
            (F.col("buyers") / customer_ids.agg(F.count("*")).scalar()).alias("reach"),
            (F.col("buyers") / purchases.agg(F.count("*")).scalar()).alias("share"),
        )
    )
    memberships = _initialize_groups(purchases, products)
    for _ in range(passes):
        memberships = _reassign_groups(purchases, products, memberships)
    rankings = _rank_products_by_group(purchases, products, memberships)
    recommendations = materialize(
        _recommend_top_products(purchases, memberships, rankings, count)
    )
    decoded = lookup_join(recommendations, product_ids, "product_id", "customer_id")
    return decoded.join(customer_ids, "customer_id").selectExpr(
        "customer AS customer_id", "position", "product AS product_id"
    )


def _encode_ids(raw_purchases: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return purchases with integer ids, plus the ``customer`` and ``product`` lookup tables.

    Every pass shuffles the purchases, and integers take half the space of strings. Product encoding
    preserves the order of the original ids, so tie-breaking is unchanged.
    """
    customers, buyer_counts = materialize_all(
        raw_purchases.selectExpr("customer_id AS customer")
        .distinct()
        .withColumn("customer_id", F.monotonically_increasing_id()),
        raw_purchases.groupBy(F.col("product_id").alias("product")).agg(
            F.count("*").alias("buyers")
        ),
    )
    products = materialize(with_row_number(buyer_counts, ["product"], "product_id"))
    renamed = raw_purchases.withColumnsRenamed(
        {"customer_id": "customer", "product_id": "product"}
    )
    purchases = lookup_join(renamed, products, "product", "customer").drop("product")
    by_customer = raw_purchases.withColumnRenamed("customer_id", "customer")
    purchases = lookup_join(
        purchases, customers, "customer", "product_id", source=by_customer
    )
    return materialize(purchases.select(*raw_purchases.columns)), customers, products


def _initialize_groups(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Assign initial groups by each customer's top product under a TF-IDF-style score.

    The score favours repeat purchases and downweights both rare and very popular products.
    """
    sort_key = "struct(-lines * log1p(buyers) * ln(reach), product_id)"
    return materialize(
        lookup_join(purchases, products, "product_id", "customer_id")
        .groupBy("customer_id")
        .agg(
            F.expr(f"max_by(seed, {sort_key})").alias("taste"),
            F.count("*").alias("owned"),
        )
    )


def _count_group_buyers(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    return materialize(
        lookup_join(purchases, memberships, "customer_id", "product_id")
        .groupBy("taste", "product_id")
        .agg(F.count("*").alias("fans"))
        .sortWithinPartitions("taste", "product_id")
    )


def _group_sales(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return buyer counts per group and product, with group volumes and product statistics.

    Products are joined last so that rows stay colocated by product for the downstream aggregation.
    """
    buyer_counts = _count_group_buyers(purchases, memberships)
    volumes = materialize(
        memberships.groupBy("taste").agg(F.sum("owned").alias("volume"))
    )
    sales = lookup_join(buyer_counts, volumes, "taste", "product_id")
    return lookup_join(sales, products, "product_id", "taste", source=buyer_counts)


def _reassign_groups(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Run one iteration of label propagation.

    Each product is assigned to the group whose buyer count most exceeds the expected count.
    Customers are then reassigned by a weighted vote over their purchases.
    """
    product_groups = materialize(
        _group_sales(purchases, products, memberships)
        .withColumn("pull", F.expr("(fans - share * volume) / buyers"))
        .groupBy("product_id")
        .agg(
            F.expr("max_by(taste, struct(pull, taste))").alias("taste"),
            # Integer sums are order-independent, which keeps tie-breaking deterministic.
            F.expr("bigint(1000 * max(pull))").alias("pull"),
        )
    )
    return materialize(
        lookup_join(purchases, product_groups, "product_id", "customer_id")
        .groupBy("customer_id", "taste")
        .agg(F.expr("sum(lines * pull)").alias("pull"), F.count("*").alias("owned"))
        .groupBy("customer_id")
        .agg(
            F.expr("max_by(taste, struct(pull, taste))").alias("taste"),
            F.sum("owned").alias("owned"),
        )
    )


def _rank_products_by_group(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    global_group = products.selectExpr(
        "*", f"{_GLOBAL_GROUP_ID} AS taste", "0L AS fans"
    )
    sales = lookup_join(
        _count_group_buyers(purchases, memberships), products, "product_id", "taste"
    )
    scores = union_all([sales, global_group]).selectExpr(
        "taste", "product_id", f"fans + {PRIOR_CUSTOMERS} * reach AS score"
    )
    return with_row_number(
        materialize(scores), ["-score", "product_id"], "place", within=["taste"]
    )


def _recommend_top_products(
    purchases: DataFrame, memberships: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products.

    Only the first ``owned + count`` entries of each ranking are needed for an exact result.
    """
    pages = memberships.selectExpr(
        "customer_id", "owned", f"explode(array(taste, {_GLOBAL_GROUP_ID})) AS taste"
    ).withColumn(
        "page",
        F.expr(f"explode(sequence(0, (owned + {count - 1:d}) div {_PAGE_SIZE}))"),
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    paged_rankings = materialize(
        rankings.withColumn("page", F.expr(f"(place - 1) div {_PAGE_SIZE}"))
    )
    # Customers with many purchases need many pages. Repartition before expanding pages into
    # candidates to avoid skew. Each task keeps only its local top N for the final ranking.
    repartitioned = pages.repartition("customer_id", "page")
    candidates = (
        lookup_join(
            repartitioned,
            paged_rankings,
            ["taste", "page"],
            "customer_id",
            source=pages,
        )
        .filter(F.col("place") <= F.col("owned") + count)
        .select("customer_id", "product_id", "score")
    )
    # Purchases are unioned in with a null score, which marks those products for exclusion.
    return (
        union_all([candidates, purchases.select("customer_id", "product_id")])
        .withColumn("salt", hot_key_salt(purchases, "customer_id", "product_id"))
        .repartition("customer_id", "salt")
        .groupBy("customer_id", "salt", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.expr("every(score IS NOT NULL)").alias("is_new"),
        )
        .filter("is_new")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .filter(F.col("position") <= count)
    )
