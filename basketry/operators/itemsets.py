"""Frequent itemsets of basket contents: pairs counted first, larger sets by parallel FP-growth.

A set of three or more items is frequent only if all its pairs are. So items and pairs are
counted directly, and ``pyspark.ml.fpm.FPGrowth`` gets only the baskets with three or more
items that have at least two frequent partners each. Support is relative to all baskets,
empty ones included.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pairs that a task gathers before it adds up equal ones.
_PAIRS_AT_ONCE = 4_000_000


def basket_sets(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """One row per basket with the sorted set of its non-null items (possibly empty)."""
    return lines.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))


def frequent_items(baskets: DataFrame, minimum: int) -> DataFrame:
    """``item, baskets``: every item in at least ``minimum`` baskets."""
    items = baskets.select(F.explode("items").alias("item"))
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= minimum)


def frequent_pairs(baskets: DataFrame, items: list[str], minimum: int) -> DataFrame:
    """``a, b, baskets``: every pair of ``items`` (a < b) in at least ``minimum`` baskets.

    ``items`` are the frequent ones. However many baskets there are, these are at most the
    items of an average basket divided by the support.
    """
    names = pa.array(sorted(items), pa.string())

    def added_up(keys: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
        a, b = np.divmod(pairs, len(names))
        return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(counts)], ["a", "b", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, gathered = [], 0
        for batch in batches:
            column = batch.column("items")
            code = pc.index_in(column.flatten(), names)
            known = np.asarray(code.is_valid())
            code = np.asarray(code.fill_null(0), np.int64)[known]
            basket = np.asarray(pc.list_parent_indices(column))[known]
            # Each item with the one after it in its basket, then with the second one after it, and so on.
            first, step = np.arange(len(code)), 1
            while True:
                first = first[first + step < len(code)]
                first = first[basket[first] == basket[first + step]]
                if not len(first):
                    break
                x, y = code[first], code[first + step]
                keys.append(np.minimum(x, y) * len(names) + np.maximum(x, y))
                gathered, step = gathered + len(first), step + 1
                if gathered >= _PAIRS_AT_ONCE:
                    yield added_up(keys)
                    keys, gathered = [], 0
        if keys:
            yield added_up(keys)

    counted = baskets.select("items").mapInArrow(count, "a string, b string, n bigint")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("baskets")).where(F.col("baskets") >= minimum)


def frequent_itemsets(baskets: DataFrame, min_support: float, partitions: int | None = None) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets: items (sorted), size, baskets.

    ``baskets`` is read several times, so it should be a stored table.
    """
    minimum = max(1, math.ceil(min_support * baskets.count()))
    items = [(r["item"], r["baskets"]) for r in frequent_items(baskets, minimum).collect()]
    pairs = [tuple(r) for r in frequent_pairs(baskets, [item for item, _ in items], minimum).collect()]
    small = [([item], 1, n) for item, n in items] + [([a, b], 2, n) for a, b, n in pairs]
    sets = baskets.sparkSession.createDataFrame(small, "items array<string>, size int, baskets bigint")

    partners = Counter(item for a, b, _ in pairs for item in (a, b))
    linked = [item for item, n in partners.items() if n >= 2]
    candidates = baskets.select(F.filter("items", lambda item: item.isin(linked)).alias("items")).where(F.size("items") >= 3)
    rows = candidates.count() if linked else 0
    if rows < minimum:
        return sets
    # Half a basket less, so that rounding in the product of support and rows cannot raise the minimum.
    fp = FPGrowth(itemsCol="items", minSupport=(minimum - 0.5) / rows, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    larger = fp.fit(candidates).freqItemsets.where(F.size("items") >= 3)
    return sets.unionByName(larger.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("baskets")
    ))
