"""Lines of transaction uploads that arrived since the sales fact was last rebuilt.

They lie in one table, partitioned by delivery and month. The small published table
``sales_deliveries`` says which delivery of each upload counts. An upload that is sent again
is a new delivery, so nothing is rewritten, and a lookup by date reads its months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans.gold import GOLD_SCHEMAS
from basketry.session import path_join

# Column that names the month partition of the sales lines.
MONTH_PARTITION = "year_month"

DELIVERIES = "sales_deliveries"


def _folder(store) -> str:
    return path_join(store.layer_dir("gold"), "uploaded_sales")


def month_of(date: str):
    return F.date_format(date, "yyyy-MM")


def write_delivery(store, delivery: str, lines: DataFrame) -> None:
    """Add the lines of one delivery; they do not count until its entry is published."""
    parted = lines.withColumns({"delivery": F.lit(delivery), MONTH_PARTITION: month_of("date_key")})
    parted.write.mode("append").partitionBy("delivery", MONTH_PARTITION).parquet(_folder(store))


def read_deliveries(store, deliveries: list[str]) -> DataFrame:
    """Lines of some deliveries, with their month. Other deliveries' folders are not read."""
    schema = GOLD_SCHEMAS["fact_sales"] + f", delivery string, {MONTH_PARTITION} string"
    return store.spark.read.schema(schema).parquet(_folder(store)).where(F.col("delivery").isin(deliveries)).drop("delivery")


def current_deliveries(store, versions: dict[str, str]) -> dict[str, tuple[str, int]]:
    """Delivery and number of lines of each upload merged since the last rebuild of the fact."""
    if versions.get(DELIVERIES, "") < versions.get("fact_sales", ""):
        return {}
    rows = store.read("gold", DELIVERIES, versions[DELIVERIES]).collect() if DELIVERIES in versions else []
    return {r["upload"]: (r["delivery"], r["lines"]) for r in rows}


def with_deliveries(store, base: DataFrame, deliveries: dict[str, tuple[str, int]]) -> DataFrame:
    """The rows of ``base`` and those of the deliveries, with the columns of ``base``."""
    filled = [delivery for delivery, lines in deliveries.values() if lines]
    return base.unionByName(read_deliveries(store, filled).select(*base.columns)) if filled else base


def published_sales(store, versions: dict[str, str]) -> DataFrame:
    """The sales fact: its last rebuild and the uploads merged since."""
    return with_deliveries(store, store.read("gold", "fact_sales", versions["fact_sales"]), current_deliveries(store, versions))
