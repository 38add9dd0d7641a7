"""Shared fixtures: one local Spark session and helpers to build tiny feeds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.warehouse import Warehouse
from basketry.session import configure
from basketry.sources.feeds import FEED_COLUMNS, text_schema


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("basketry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-ckpt-"))
    configure(session)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 feed folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def warehouse_dir(spark, tmp_path) -> str:
    path = str(tmp_path / "warehouse")
    spark.conf.set("spark.basketry.warehouse.dir", path)
    return path


def text_frame(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """A raw feed from dictionaries; missing columns are null, values are text."""
    cols = FEED_COLUMNS[feed]
    data = [tuple(None if r.get(c) is None else str(r.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, text_schema(cols))


# Minimal valid rows of each feed, for tests that only vary one feed.
DEFAULT_ROWS: dict[str, list[dict]] = {
    "transaction_data": [
        dict(household_key=1, BASKET_ID=10, DAY=1, PRODUCT_ID=100, QUANTITY=1, SALES_VALUE="2.5", STORE_ID=7,
             RETAIL_DISC="0", TRANS_TIME=900, WEEK_NO=1, COUPON_DISC="0", COUPON_MATCH_DISC="0"),
    ],
    "product": [
        dict(PRODUCT_ID=100, MANUFACTURER=5, DEPARTMENT="GROCERY", BRAND="National", COMMODITY_DESC="SOUP",
             SUB_COMMODITY_DESC="SOUP - CAN", CURR_SIZE_OF_PRODUCT="16 OZ"),
    ],
    "hh_demographic": [dict(household_key=1, AGE_DESC="35-44", MARITAL_STATUS_CODE="A", INCOME_DESC="50-74K",
                            HOMEOWNER_DESC="Homeowner", HH_COMP_DESC="Single", HOUSEHOLD_SIZE_DESC="1", KID_CATEGORY_DESC="None")],
    "campaign_desc": [dict(CAMPAIGN=1, DESCRIPTION="TypeA", START_DAY=1, END_DAY=30)],
    "campaign_table": [dict(household_key=1, DESCRIPTION="TypeA", CAMPAIGN=1)],
    "coupon": [dict(COUPON_UPC=5000, PRODUCT_ID=100, CAMPAIGN=1)],
    "coupon_redempt": [dict(household_key=1, DAY=3, COUPON_UPC=5000, CAMPAIGN=1)],
}


def tiny_warehouse(spark: SparkSession, **feeds: list[dict]) -> Warehouse:
    """A warehouse over in-memory feeds; feeds not given use ``DEFAULT_ROWS``."""
    frames = {name: text_frame(spark, name, feeds.get(name, DEFAULT_ROWS[name])) for name in FEED_COLUMNS}

    def bronze(name: str) -> DataFrame:
        return frames[name].withColumns({"_source_file": F.lit(f"{name}.csv"), "_loaded_at": F.lit("2024-01-01")})

    return Warehouse(spark, bronze, processed_at="2024-01-02")


def published(store, table: str) -> DataFrame:
    """A table of the model that a store has published."""
    return Warehouse.from_store(store.spark, store).gold_table(table)
