"""Products: which are bought together, and which to recommend to a customer.

Recommendations come from item-based collaborative filtering. Two products are
similar if the same customers buy both; a customer's candidates are the
products most similar to what they bought. Work per customer is limited by
the number of products, never by the number of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlake.operators.marketing import attributable_orders
from custlake.sources import inputs
from custlake.sources.storage import checkpoint_root

RECOMMENDATIONS = 10
RECOMMENDATION_CUTOFF = "2025-04-01 00:00:00"
#: Similar products kept for each product.
NEIGHBOURS = 50
#: Added to the buyers of each product, so that a few chance buyers do not make products similar.
CHANCE_BUYERS = 5
#: One task scores the offers of about so many purchases, which bounds its memory.
PURCHASES_PER_TASK = 40_000


def _pairs(products: str) -> Column:
    """All pairs ``(product_a, product_b)`` of a sorted array, the smaller id first."""
    return F.flatten(F.transform(products, lambda a, place: F.transform(
        F.slice(products, place + 2, F.size(products)), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))


def product_affinity(lines: DataFrame) -> DataFrame:
    """Product pairs that share a basket: how many do, both confidences and the lift.

    A basket is the set of an order's products. Equal baskets are counted
    before their pairs are listed, and pair counts combine in every task before
    they are shuffled. Counts of single products are few: one row a product.
    """
    sold = lines.where("product_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    baskets = sold.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    together = baskets.select("orders", F.inline(_pairs("basket"))).groupBy("product_a", "product_b") \
        .agg(F.sum("orders").alias("together"))
    single = baskets.select("orders", F.explode("basket").alias("product")).groupBy("product").agg(F.sum("orders").alias("held"))
    total = baskets.agg(F.sum("orders").alias("baskets"))
    held_a, held_b = single.toDF("product_a", "_a"), single.toDF("product_b", "_b")
    return together.join(held_a, "product_a").join(held_b, "product_b").withColumn("_all", total.scalar()).select(
        "product_a", "product_b", "together",
        (F.col("together") / F.col("_a")).alias("confidence_ab"), (F.col("together") / F.col("_b")).alias("confidence_ba"),
        (F.col("together").cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


def purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``(customer_id, product_id, bought_at)``: when each customer first bought each product."""
    sold = lines.where("product_id is not null").select("order_id", "product_id").distinct()
    placed = attributable_orders(orders).select("order_id", "customer_id", "placed_at")
    return sold.join(placed, "order_id").groupBy("customer_id", "product_id").agg(F.min("placed_at").alias("bought_at"))


def similar_products(bought: DataFrame) -> DataFrame:
    """``(product_id, other, weight)``: for each product the most similar ones, by the customers they share."""
    sets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    shared = sets.select(F.inline(_pairs("products"))).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_both"))
    buyers = bought.groupBy("product_id").agg((F.count(F.lit(1)) + CHANCE_BUYERS).alias("_buyers"))
    cosine = F.col("_both") / F.sqrt(F.col("_a").cast("double") * F.col("_b"))
    # Whole numbers add up to the same score in any order.
    weighed = shared.join(buyers.toDF("product_a", "_a"), "product_a").join(buyers.toDF("product_b", "_b"), "product_b") \
        .select("product_a", "product_b", F.floor(cosine * 1_000_000).alias("weight"))
    both_ways = weighed.toDF("product_id", "other", "weight").unionAll(weighed.select("product_b", "product_a", "weight"))
    best = Window.partitionBy("product_id").orderBy(F.desc("weight"), "other")
    return both_ways.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= NEIGHBOURS).drop("_place")


def recommend_products(bought: DataFrame, count: int = RECOMMENDATIONS) -> DataFrame:
    """For each customer, ``count`` products they have not bought, with their ``rank``.

    Where similar products do not suffice, the products with the most buyers
    follow. Only a customer who has bought nearly everything gets fewer.

    Every purchase brings up to ``NEIGHBOURS`` offers, hardly any of them twice
    for a customer. They go to as many tasks as the purchases ask for, all of a
    customer to one, and are added up only there.
    """
    checkpoint_root(bought.sparkSession)
    bought = bought.select("customer_id", "product_id").checkpoint()
    tasks = 1 + bought.count() // PURCHASES_PER_TASK
    owned = bought.select("customer_id", "product_id", F.lit(None).cast("bigint").alias("weight"))
    offers = bought.join(similar_products(bought), "product_id").select("customer_id", F.col("other").alias("product_id"), "weight")
    scores = offers.unionAll(owned).repartition(tasks, "customer_id").groupBy("customer_id", "product_id").agg(
        F.sum("weight").alias("score"), F.bool_or(F.col("weight").isNull()).alias("owned"))
    entry = F.when(~F.col("owned"), F.struct((-F.col("score")).alias("order"), "product_id"))
    ranked = scores.groupBy("customer_id").agg(
        F.slice(F.sort_array(F.collect_list(entry)), 1, count)["product_id"].alias("similar"),
        F.collect_list(F.when(F.col("owned"), F.col("product_id"))).alias("owned"))
    # One array of products, at most the whole catalogue, the most bought first.
    popular = bought.groupBy("product_id").agg((-F.count(F.lit(1))).alias("order")).agg(
        F.sort_array(F.collect_list(F.struct("order", "product_id")))["product_id"].alias("popular"))
    # So many of them hold ``count`` that are neither owned nor offered already.
    first = F.slice("popular", F.lit(1), F.size("owned") + F.size("similar") + count)
    others = F.array_except(first, F.concat("owned", "similar"))
    return ranked.withColumn("popular", popular.scalar()).select(
        "customer_id", F.posexplode(F.slice(F.concat("similar", others), 1, count)).alias("_place", "product_id")) \
        .select("customer_id", (F.col("_place") + 1).alias("rank"), "product_id")


def product_recommendations(lines: DataFrame, orders: DataFrame, cutoff: str = RECOMMENDATION_CUTOFF) -> DataFrame:
    """Recommendations as of ``cutoff``, learned from what was bought before it."""
    return recommend_products(purchases(lines, orders).where(F.col("bought_at") < F.lit(cutoff).cast("timestamp_ntz")))


def product_recommendations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_recommendations(inputs.order_lines(spark, tables_dir), inputs.orders(spark, tables_dir))


def product_affinity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_affinity(inputs.order_lines(spark, tables_dir))


# The same result stated in DuckDB SQL, for the tests -----------------------------------

PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_lines WHERE product_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together,
       count(*) / any_value(a.n) AS confidence_ab, count(*) / any_value(h.n) AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(a.n) * any_value(h.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN held a ON a.product_id = x.product_id JOIN held h ON h.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""
