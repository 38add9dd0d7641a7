"""Market-basket analysis of commodities bought together.

A basket is the set of commodities of its lines' products ('UNKNOWN' left out).
Baskets with no known commodity still count in the total B.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.cleaning import UNKNOWN
from basketry.operators.itemsets import basket_sets, frequent_items, frequent_itemsets, frequent_pairs
from basketry.plans.build import published_warehouse
from basketry.plans.warehouse import Warehouse
from basketry.session import stored


def commodity_baskets(wh: Warehouse) -> DataFrame:
    """One row per basket with its sorted set of known commodities, stored for repeated reading."""
    commodities = wh.dim_product.select(
        "product_id", F.when(F.col("commodity_desc") != UNKNOWN, F.col("commodity_desc")).alias("commodity")
    )
    lines = wh.sales.select("basket_id", "product_id").join(commodities, "product_id", "left")
    return stored(basket_sets(lines, "basket_id", "commodity"), "baskets")


def frequent_commodity_sets(wh: Warehouse, min_support: float = 0.01) -> DataFrame:
    """Every commodity set in at least ``min_support`` of baskets, with count and support."""
    baskets = commodity_baskets(wh)
    total = baskets.count()
    sets = frequent_itemsets(baskets, min_support)
    return sets.select("items", "size", "baskets", (F.col("baskets") / total).cast("double").alias("support")).orderBy(
        "size", "items"
    )


def commodity_pair_affinity(wh: Warehouse, min_support: float = 0.005) -> DataFrame:
    """Commodity pairs bought together in at least ``min_support`` of baskets.

    Commodities too rare for any such pair are left out before the pairs of each basket
    are counted. At most (commodities per basket / ``min_support``) remain.
    """
    baskets = commodity_baskets(wh)
    total = baskets.count()
    minimum = max(1, math.ceil(min_support * total))
    singles = frequent_items(baskets, minimum)
    pairs = frequent_pairs(baskets, [r["item"] for r in singles.collect()], minimum)
    a = singles.select(F.col("item").alias("a"), F.col("baskets").alias("n_a"))
    b = singles.select(F.col("item").alias("b"), F.col("baskets").alias("n_b"))
    n = F.col("baskets")
    return pairs.join(a, "a").join(b, "b").select(
        F.col("a").alias("commodity_a"),
        F.col("b").alias("commodity_b"),
        n.alias("baskets_ab"),
        (n / F.lit(total)).cast("double").alias("support"),
        (n / F.col("n_a")).cast("double").alias("confidence_ab"),
        (n / F.col("n_b")).cast("double").alias("confidence_ba"),
        (n * F.lit(1.0) * F.lit(total) / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"),
    ).orderBy("commodity_a", "commodity_b")


def run_frequent_commodity_sets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Commodity sets in at least one percent of baskets."""
    return frequent_commodity_sets(published_warehouse(spark, feed_dir))


def run_commodity_pair_affinity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Commodity pairs in at least half a percent of baskets, with confidence and lift."""
    return commodity_pair_affinity(published_warehouse(spark, feed_dir))
