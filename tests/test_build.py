import pytest
from pyspark.sql import functions as F

from basketry.plans import gold, measures, quality, validation
from basketry.plans.build import gold_build, silver_build
from basketry.plans.validation import ModelInvalid
from basketry.sources.bronze import EmptyFeed, land_bronze
from basketry.sources.feeds import FEEDS, read_feed
from basketry.sources.store import LayerStore
from tests.conftest import published


def copy_feeds(spark, src, dst, product_rows=None, empty=None):
    """Copy the feeds of ``src`` to ``dst``, optionally with extra product rows or one feed emptied."""
    for name in FEEDS:
        df = read_feed(spark, src, name)
        if name == "product" and product_rows is not None:
            df = df.unionByName(spark.createDataFrame(product_rows, df.schema))
        if name == empty:
            df = df.limit(0)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_failed_gold_build_keeps_previous_model(spark, data_dir, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    copy_feeds(spark, f"{data_dir}/sf0.001", good)
    store = LayerStore(spark, str(tmp_path / "wh"))
    land_bronze(store, good, "2024-01-01")
    silver_build(store, "2024-01-01")
    first = gold_build(store).collect()
    before = store.current_version("gold")
    sales_before = published(store, "fact_sales").count()

    # A duplicated catalogue key must reject the next build.
    dup = store.read("bronze", "product").drop("_source_file", "_loaded_at").limit(1).collect()
    copy_feeds(spark, f"{data_dir}/sf0.001", bad, product_rows=[tuple(dup[0])])
    land_bronze(store, bad, "2024-01-02")
    silver_build(store, "2024-01-02")
    with pytest.raises(ModelInvalid):
        gold_build(store)
    assert store.current_version("gold") == before
    assert published(store, "fact_sales").count() == sales_before
    assert dict((r.table_name, r.rows) for r in first)["fact_sales"] == sales_before


def test_rerun_gives_same_tables(spark, data_dir, tmp_path):
    store = LayerStore(spark, str(tmp_path / "wh"))
    feeds = f"{data_dir}/sf0.001"
    tables = []
    for _ in range(2):
        land_bronze(store, feeds, "2024-01-01")
        silver_build(store, "2024-01-01")
        gold_build(store)
        tables.append(published(store, "bridge_coupon_product"))
    assert tables[0].exceptAll(tables[1]).count() == 0 and tables[0].count() == tables[1].count()
    facts = [store.read("gold", "fact_sales", v) for v in [store.current_version("gold")]]
    ids = facts[0].agg(F.min("sale_id"), F.max("sale_id"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[2]


def test_empty_feed_fails_the_landing(spark, data_dir, tmp_path):
    feeds = str(tmp_path / "feeds")
    copy_feeds(spark, f"{data_dir}/sf0.001", feeds, empty="coupon")
    store = LayerStore(spark, str(tmp_path / "wh"))
    with pytest.raises(EmptyFeed):
        land_bronze(store, feeds, "2024-01-01")
    assert not store.has("bronze")


def test_checks_count_the_defects_of_a_refused_model(spark, data_dir, tmp_path, warehouse_dir):
    good, bad = f"{data_dir}/sf0.001", str(tmp_path / "bad")
    sold = read_feed(spark, good, "transaction_data").groupBy("PRODUCT_ID").count().orderBy("count", "PRODUCT_ID").first()
    for name in FEEDS:
        df = read_feed(spark, good, name)
        if name == "product":
            # One product is listed twice, and one that was sold is not listed.
            df = df.unionByName(df.where(F.col("PRODUCT_ID") != sold["PRODUCT_ID"]).limit(1)).where(F.col("PRODUCT_ID") != sold["PRODUCT_ID"])
        df.write.parquet(f"{bad}/{name}.parquet")
    keys = {r.table_name: r.duplicate_keys for r in validation.run_check_primary_key(spark, bad).collect()}
    assert {t for t, n in keys.items() if n} == {"dim_product"} and keys["dim_product"] == 1
    orphans = {(r.child_table, r.column_name): r.orphan_rows for r in validation.run_check_foreign_keys(spark, bad).collect()}
    assert {k for k, n in orphans.items() if n} == {("fact_sales", "product_id")}
    assert orphans["fact_sales", "product_id"] <= sold["count"]
    report = {r.check_name: r.issues for r in quality.run_dq_gold_report(spark, bad).collect()}
    assert report["orphan_product_fk"] == orphans["fact_sales", "product_id"] > 0
    # Reports on sales still refuse a model that is not valid.
    with pytest.raises(ModelInvalid):
        measures.run_revenue_kpis(spark, bad)


def test_a_build_that_lost_rows_is_refused(spark, data_dir, tmp_path, monkeypatch):
    store = LayerStore(spark, str(tmp_path / "wh"))
    land_bronze(store, f"{data_dir}/sf0.001", "2024-01-01")
    silver_build(store, "2024-01-01")
    whole = gold.fact_sales
    monkeypatch.setattr(gold, "fact_sales", lambda lines, stored=False: whole(lines, stored).where("sale_id != 3"))
    with pytest.raises(ModelInvalid, match="rows written"):
        gold_build(store)
    assert not store.has("gold")
