"""Feeds as folders and CSV files, missing columns, re-sent uploads and failing storage."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketry.functions.cleaning import strict_double
from basketry.plans import build, gold, measures, quality
from basketry.plans.incremental import ForeignKeyViolation, merge_upload, upsert_households
from basketry.plans.validation import assert_valid
from basketry.plans.warehouse import Warehouse
from basketry.session import configure
from basketry.sources.bronze import bronze_tables
from basketry.sources.feeds import FEED_COLUMNS, read_feed
from basketry.sources.store import LayerStore
from basketry.streaming import jobs
from tests.conftest import DEFAULT_ROWS, published, text_frame, tiny_warehouse


def _write_feeds(spark, folder: str, price: str = "2.5", files: int = 1) -> None:
    for name, rows in DEFAULT_ROWS.items():
        if name == "transaction_data":
            rows = [dict(rows[0], DAY=289, SALES_VALUE=price, BASKET_ID=10 + k) for k in range(3)]
        text_frame(spark, name, rows).repartition(files).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_feed_folder_gives_true_file_names_and_streams(spark, tmp_path, warehouse_dir):
    _write_feeds(spark, str(tmp_path / "feeds"), files=3)
    lines = bronze_tables(spark, str(tmp_path / "feeds"), "2024-01-01")["transaction_data"]
    names = {r["_source_file"] for r in lines.collect()}
    assert names <= set(os.listdir(tmp_path / "feeds" / "transaction_data.parquet")) and names
    assert jobs.run_stream_land_transactions(spark, str(tmp_path / "feeds")).count() == 3


def test_reports_follow_replaced_feeds_for_uris(spark, tmp_path, warehouse_dir):
    folder = f"file://{tmp_path}/feeds"
    for price, total in (("2.5", 7.5), ("4", 12.0)):
        _write_feeds(spark, folder, price)
        assert float(measures.run_revenue_kpis(spark, folder).first()[0]) == total
        assert float(build.run_single_day_revenue(spark, folder).first()[0]) == total


def test_layout_follows_a_rebuilt_model(spark, tmp_path, warehouse_dir):
    store = LayerStore(spark, str(tmp_path / "store"))
    for price, total in (("2", 2.0), ("3", 3.0)):
        wh = tiny_warehouse(spark, transaction_data=[dict(DEFAULT_ROWS["transaction_data"][0], DAY=289, SALES_VALUE=price)])
        store.write_version("gold", {"fact_sales": wh.fact_sales})
        build.ensure_layout(store, "unused")
        assert float(build.single_day_revenue(store).first()[0]) == total


def test_missing_column_fails(spark, tmp_path):
    text_frame(spark, "coupon", DEFAULT_ROWS["coupon"]).drop("CAMPAIGN").write.parquet(str(tmp_path / "coupon.parquet"))
    with pytest.raises(AnalysisException):
        read_feed(spark, str(tmp_path), "coupon")


def test_csv_keeps_empty_fields_and_line_breaks(spark, tmp_path):
    header = ",".join(FEED_COLUMNS["product"])
    (tmp_path / "product.csv").write_text(f'{header}\n1,2,"A\nB",National,,null," 16 OZ"\n')
    row = tuple(read_feed(spark, str(tmp_path), "product", "csv").first())
    assert row == ("1", "2", "A\nB", "National", "", "null", " 16 OZ")


def _published_model(spark, folder: str, **feeds) -> LayerStore:
    store = LayerStore(spark, folder)
    wh = tiny_warehouse(spark, **feeds)
    store.write_version("silver", {"households": wh.households})
    store.write_version("gold", build.gold_tables(wh))
    return store


def _upload(spark, **changes):
    upload = text_frame(spark, "transaction_data", [dict(DEFAULT_ROWS["transaction_data"][0], **changes)])
    return upload.withColumns({"_source_file": F.lit("u"), "_loaded_at": F.lit("2024-01-01")})


def test_resent_upload_without_lines_removes_the_earlier_ones(spark, tmp_path):
    store = _published_model(spark, str(tmp_path), transaction_data=[])
    merge_upload(store, _upload(spark), "u1")
    assert published(store, "fact_sales").count() == 1
    merge_upload(store, _upload(spark, QUANTITY=0, SALES_VALUE="0"), "u1")
    assert published(store, "fact_sales").count() == 0 and published(store, "dim_store").count() == 0


def test_reports_follow_a_merge_and_a_rejected_merge_changes_nothing(spark, tmp_path):
    store = _published_model(spark, str(tmp_path))
    merge_upload(store, _upload(spark, household_key=9, STORE_ID=8, DAY=20, SALES_VALUE="4"), "u1")

    def state():
        wh = Warehouse.from_store(spark, store)
        assert_valid(wh.gold_table)
        return float(measures.revenue_kpis(wh).first()[0]), *[wh.gold_table(t).count() for t in gold.GOLD_TABLES]

    before = state()
    assert before[0] == 6.5 and {r[0] for r in published(store, "fact_sales").select("sale_id").collect()} == {1, 2}
    with pytest.raises(ForeignKeyViolation):
        merge_upload(store, _upload(spark, PRODUCT_ID=999, STORE_ID=11), "u2")
    assert state() == before


def test_demographics_update_households_in_place(spark, tmp_path):
    store = _published_model(spark, str(tmp_path), hh_demographic=[])
    late = tiny_warehouse(spark, hh_demographic=[dict(DEFAULT_ROWS["hh_demographic"][0], household_key=h) for h in (1, 2)])
    upsert_households(store, demographics=late.households)
    rows = upsert_households(store, active=spark.createDataFrame([(1,), (2,), (3,)], "household_key bigint"))
    assert {(r.household_key, r.age_desc) for r in rows.collect()} == {(1, "35-44"), (2, "35-44"), (3, "Unknown")}


def test_storage_errors_are_not_taken_for_an_empty_layer(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    assert store.current_version("gold") is None
    with pytest.raises(Exception, match="nosuchscheme|No FileSystem"):
        LayerStore(spark, "nosuchscheme://host/path").current_version("gold")


@pytest.mark.parametrize("text", ["2.5d", "1f", "0x1p3", "NaN", ""])
def test_only_decimal_text_is_money(spark, text):
    with pytest.raises(Exception, match="cannot parse"):
        spark.createDataFrame([(text,)], "v string").select(strict_double("v")).collect()


def test_source_files_keep_their_names(spark, tmp_path):
    folder = tmp_path / "coupon.parquet"
    text_frame(spark, "coupon", DEFAULT_ROWS["coupon"]).coalesce(1).write.parquet(str(folder))
    name = "may upload+50% #1.parquet"
    next(folder.glob("part-*")).rename(folder / name)
    assert read_feed(spark, str(tmp_path), "coupon", source_file="f").first()["f"] == name


def test_plain_csv_is_split_over_tasks(spark, tmp_path):
    rows = "".join(f"{i},{i % 7},1\n" for i in range(50_000))
    (tmp_path / "coupon.csv").write_text("COUPON_UPC,PRODUCT_ID,CAMPAIGN\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100KB")
    try:
        whole, split = (read_feed(spark, str(tmp_path), "coupon", "csv", line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert split.exceptAll(whole).count() == 0 and split.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_audit_and_discounts_of_odd_feeds(spark):
    coupon = text_frame(spark, "coupon", DEFAULT_ROWS["coupon"] * 2)
    files = [coupon.withColumns({"_source_file": F.lit(f), "_loaded_at": F.lit("2024-01-01")}) for f in "ab"]
    wh = tiny_warehouse(spark)
    wh._bronze_reader = lambda name, read=wh._bronze_reader: files[0].union(files[1]) if name == "coupon" else read(name)
    audit = {r.table_name: (r.rows_before, r.rows_after) for r in quality.load_audit(wh).collect()}
    assert audit["coupon"] == (4, wh.coupon.count()) == (4, 1)
    lines = text_frame(spark, "transaction_data", [dict(RETAIL_DISC=d) for d in ("1e-19", "0", "-1", "0.5", None)])
    assert tuple(map(float, quality.dq_bronze_positive_discount(lines).first())) == (2, 0.5)


def test_uploads_keep_the_layout_and_write_only_their_month(spark, tmp_path):
    store = _published_model(spark, str(tmp_path))
    build.ensure_layout(store, "unused")
    before = store.current_version("layout")
    merge_upload(store, _upload(spark, DAY=289, SALES_VALUE="4"), "u1")
    merge_upload(store, _upload(spark, DAY=289, SALES_VALUE="3"), "u1")
    build.ensure_layout(store, "unused")
    assert store.current_version("layout") == before
    assert float(build.single_day_revenue(store).first()[0]) == 3.0
    months = [p.name for p in (tmp_path / "gold" / "uploaded_sales").glob("delivery=*/*=*")]
    assert months == ["year_month=2012-10"] * 2


def test_partitioned_writes_do_not_sort_their_rows(spark, tmp_path):
    configure(spark)
    spark.sql(f"CREATE TABLE parted_lines (line LONG, month LONG) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO parted_lines SELECT id, id % 3 FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE parted_lines")
    assert "WriteFiles" in plan and "Sort" not in plan
