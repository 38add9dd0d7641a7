"""Exact quantiles with linear interpolation, computed without gathering a column in one task.

Values are reduced to a frequency table (value, count) per column by partial
aggregation, running counts over that table come from a distributed sort, and only the
few rows whose rank range holds a requested rank are kept. For sorted values
v0..v(n-1) the q quantile sits at position q(n-1) between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import running_total


def exact_quantiles(long_df: DataFrame, key: str, value: str, qs: Sequence[float], weight: str | None = None) -> DataFrame:
    """Per ``key``: one row per q with the interpolated quantile of the non-null ``value``s.

    With ``weight``, a row stands for that many equal values.

    Output columns: key, q, quantile.
    """
    vals = long_df.where(F.col(value).isNotNull())
    freq = vals.groupBy(key, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__cnt"))
    cum = running_total(freq, [F.asc(key), F.asc(value)], "__cnt", "__through")
    totals = freq.groupBy(key).agg(F.sum("__cnt").alias("__n"))
    # Rows before each key in the same (key, value) order; one row per key.
    prior = totals.select(
        key, "__n",
        F.coalesce(F.sum("__n").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__prior"),
    )
    ranged = cum.join(F.broadcast(prior), key).select(
        key, value,
        (F.col("__through") - F.col("__cnt") - F.col("__prior")).alias("__start"),
        (F.col("__through") - F.col("__prior")).alias("__end"),
    )
    q_rows = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    targets = prior.select(key, "__n", q_rows).select(
        key, "q", (F.col("q") * (F.col("__n") - 1)).alias("__h")
    ).select(
        key, "q", "__h", F.floor("__h").cast("bigint").alias("__lo"), F.ceil("__h").cast("bigint").alias("__hi")
    )
    def pick(rank_col: str, out: str) -> DataFrame:
        t = targets.select(F.col(key).alias("__tk"), F.col("q").alias("__tq"), F.col(rank_col).alias("__r"))
        r = ranged.select(F.col(key).alias("__rk"), F.col(value).alias("__v"), "__start", "__end")
        hit = r.join(
            F.broadcast(t),
            (F.col("__rk") == F.col("__tk")) & (F.col("__r") >= F.col("__start")) & (F.col("__r") < F.col("__end")),
        )
        return hit.select(F.col("__tk").alias(key), F.col("__tq").alias("q"), F.col("__v").cast("double").alias(out))

    lo = pick("__lo", "__vlo")
    hi = pick("__hi", "__vhi")
    joined = targets.join(lo, [key, "q"]).join(hi, [key, "q"])
    result = F.col("__vlo") + (F.col("__h") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))
    return joined.select(key, "q", result.alias("quantile"))

