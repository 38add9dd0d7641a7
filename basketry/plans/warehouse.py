"""Lazy access to every layer of the warehouse built from one folder of raw feeds.

``Warehouse.from_feeds`` derives bronze, silver and gold as DataFrames straight from
the feed files, so a report only reads the columns it needs and Catalyst plans the
whole chain at once. ``Warehouse.from_store`` reads the same layers from tables written
by the build jobs. Report functions take a ``Warehouse`` and do not care which.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.cleaning import DAY_ONE
from basketry.plans import gold, silver
from basketry.plans.uploads import published_sales
from basketry.session import configure, run_date
from basketry.sources.feeds import read_feed


class Warehouse:
    """Bronze, silver and gold DataFrames over one set of raw feeds."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_reader: Callable[[str], DataFrame],
        processed_at: str | None = None,
        anchor: str = DAY_ONE,
        silver_reader: Callable[[str], DataFrame] | None = None,
        gold_reader: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = configure(spark)
        self._bronze_reader = bronze_reader
        self._silver_reader = silver_reader
        self._gold_reader = gold_reader
        self.processed_at = processed_at or run_date()
        self.anchor = anchor

    @classmethod
    def from_feeds(
        cls, spark: SparkSession, feed_dir: str, fmt: str = "parquet", loaded_at: str | None = None, **kwargs
    ) -> Warehouse:
        """Layers derived on the fly from the raw feeds in ``feed_dir``."""
        stamp = loaded_at or run_date()

        def bronze(name: str) -> DataFrame:
            return read_feed(spark, feed_dir, name, fmt, "_source_file").withColumn("_loaded_at", F.lit(stamp))

        return cls(spark, bronze, processed_at=kwargs.pop("processed_at", stamp), **kwargs)

    @classmethod
    def from_store(
        cls, spark: SparkSession, store, versions: dict[str, str] | None = None, version: str | None = None, **kwargs
    ) -> Warehouse:
        """Layers read from tables published by the build jobs in a ``LayerStore``.

        The versions of the gold tables are fixed when the warehouse is opened, so all of
        them fit together even if a new build or merge is published meanwhile. With
        ``version``, the gold tables are those that a build wrote as that version, whether
        they were published or not.
        """
        versions = versions or store.versions("gold")

        def read_gold(table: str) -> DataFrame:
            if version is not None:
                return store.read("gold", table, version)
            return published_sales(store, versions) if table == "fact_sales" else store.read("gold", table, versions[table])

        return cls(
            spark,
            lambda name: store.read("bronze", name),
            silver_reader=lambda name: store.read("silver", name),
            gold_reader=read_gold,
            **kwargs,
        )

    # Bronze ---------------------------------------------------------------
    def bronze(self, feed: str) -> DataFrame:
        """The feed as landed text with ``_source_file`` and ``_loaded_at``."""
        return self._bronze_reader(feed)

    # Silver ---------------------------------------------------------------
    def _silver(self, feed: str) -> DataFrame:
        if self._silver_reader is not None:
            return self._silver_reader(silver.SILVER_TABLES[feed])
        cleaner = silver.CLEANERS[feed]
        kwargs = {"anchor": self.anchor} if feed in ("transaction_data", "campaign_desc", "coupon_redempt") else {}
        return cleaner(self.bronze(feed), self.processed_at, **kwargs)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._silver("transaction_data")

    @cached_property
    def products(self) -> DataFrame:
        return self._silver("product")

    @cached_property
    def households(self) -> DataFrame:
        return self._silver("hh_demographic")

    @cached_property
    def campaign_desc(self) -> DataFrame:
        return self._silver("campaign_desc")

    @cached_property
    def campaign_table(self) -> DataFrame:
        return self._silver("campaign_table")

    @cached_property
    def coupon(self) -> DataFrame:
        return self._silver("coupon")

    @cached_property
    def coupon_redempt(self) -> DataFrame:
        return self._silver("coupon_redempt")

    def silver_table(self, table: str) -> DataFrame:
        """A silver table by its silver name (transactions, products, ...)."""
        feed = {v: k for k, v in silver.SILVER_TABLES.items()}[table]
        return getattr(self, {
            "transaction_data": "transactions", "product": "products", "hh_demographic": "households",
        }.get(feed, feed))

    # Gold -----------------------------------------------------------------
    def _gold(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self._gold_reader is not None:
            return self._gold_reader(table)
        return build()

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._gold("dim_date", lambda: gold.dim_date(self.transactions, self.coupon_redempt))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._gold("dim_product", lambda: gold.dim_product(self.products))

    @cached_property
    def dim_household(self) -> DataFrame:
        return self._gold(
            "dim_household",
            lambda: gold.dim_household(self.transactions, self.campaign_table, self.coupon_redempt, self.households),
        )

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._gold("dim_store", lambda: gold.dim_store(self.transactions))

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return self._gold("dim_campaign", lambda: gold.dim_campaign(self.campaign_desc))

    @cached_property
    def dim_coupon(self) -> DataFrame:
        return self._gold("dim_coupon", lambda: gold.dim_coupon(self.coupon, self.coupon_redempt))

    @cached_property
    def sales(self) -> DataFrame:
        """Sales fact lines without ``sale_id``: what every report reads."""
        if self._gold_reader is not None:
            return self._gold_reader("fact_sales").drop("sale_id")
        return gold.fact_sales_lines(self.transactions)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._gold("fact_sales", lambda: gold.fact_sales(self.transactions, self._silver_reader is not None))

    @cached_property
    def redemptions(self) -> DataFrame:
        """Redemption fact rows without ``redemption_id``."""
        if self._gold_reader is not None:
            return self._gold_reader("fact_coupon_redemption").drop("redemption_id")
        return gold.fact_coupon_redemption_rows(self.coupon_redempt)

    @cached_property
    def fact_coupon_redemption(self) -> DataFrame:
        stored = self._silver_reader is not None
        return self._gold("fact_coupon_redemption", lambda: gold.fact_coupon_redemption(self.coupon_redempt, stored))

    @cached_property
    def enrolments(self) -> DataFrame:
        """Distinct (campaign, household_key) enrolment pairs without the bridge id."""
        if self._gold_reader is not None:
            return self._gold_reader("bridge_campaign_household").drop("campaign_household_id")
        return gold.bridge_campaign_household_pairs(self.campaign_table)

    @cached_property
    def bridge_campaign_household(self) -> DataFrame:
        return self._gold("bridge_campaign_household", lambda: gold.bridge_campaign_household(self.campaign_table))

    @cached_property
    def coupon_products(self) -> DataFrame:
        """Distinct catalogued (coupon_upc, product_id, campaign) triples without the bridge id."""
        if self._gold_reader is not None:
            return self._gold_reader("bridge_coupon_product").drop("coupon_product_id")
        return gold.bridge_coupon_product_triples(self.coupon, self.dim_product)

    @cached_property
    def bridge_coupon_product(self) -> DataFrame:
        return self._gold("bridge_coupon_product", lambda: gold.bridge_coupon_product(self.coupon, self.dim_product))

    def household_attributes(self, *columns: str) -> DataFrame:
        """Descriptors of ``dim_household`` for joining from households known to be active.

        Any household named by a sale, enrolment or redemption is in ``dim_household``
        with its demographics or 'Unknown', so for those keys a left join to the cleaned
        demographics gives the same values without rebuilding the set of active
        households. A published model is read directly.
        """
        if self._gold_reader is not None:
            return self.dim_household.select("household_key", *columns)
        return self.households.select(
            "household_key", *[F.coalesce(F.col(c), F.lit(gold.UNKNOWN_HOUSEHOLD)).alias(c) for c in columns]
        )

    def gold_table(self, table: str) -> DataFrame:
        """A gold table by name, with its surrogate id where it has one."""
        return getattr(self, table)
