import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import checks, itemsets
from basketry.operators.itemsets import frequent_itemsets
from basketry.operators.keys import number_stored_rows
from basketry.operators.ordering import rank_by, running_total
from basketry.operators.profile import TableProfile, value_counts
from basketry.operators.quantiles import exact_quantiles


def test_running_total_matches_cumulative_sum(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, w int").repartition(7)
    got = {r.k: r.c for r in running_total(df, ["k"], "w", "c").collect()}
    total = 0
    for k, w in rows:
        total += w
        assert got[k] == total


def test_rank_by_equals_brute_force(spark):
    rng = random.Random(5)
    # Many ties, including one value held by a third of the rows.
    values = [7] * 100 + [rng.randint(0, 50) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r.id: r.rnk for r in rank_by(df, "v", "rnk").collect()}
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for x in values if x > v)


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(11)
    groups = {"a": [1, 2, 3, 10], "b": [rng.uniform(-5, 5) for _ in range(301)] + [2.5] * 50, "c": [4.0]}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {(r.k, r.q): r.quantile for r in exact_quantiles(df, "k", "v", [0.25, 0.5, 0.75]).collect()}
    for k, vs in groups.items():
        for q in (0.25, 0.5, 0.75):
            assert got[(k, q)] == pytest.approx(float(np.quantile(vs, q)))
    assert [got[("a", q)] for q in (0.25, 0.5, 0.75)] == [1.75, 2.5, 4.75]


def test_profile_inference_and_text_values(spark):
    rows = [(str(i % 51), "07" if i % 2 else "7", f"{i}.5", " ") for i in range(102)] + [("", None, "x", "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    prof = TableProfile(df, "t")
    assert prof.types == {"a": "bigint", "b": "bigint", "c": "string", "d": "string"}
    distinct = {r.column_name: r.n_distinct for r in prof.distinct().collect()}
    assert distinct["b"] == 1 and distinct["a"] == 51 and distinct["d"] == 1
    values = prof.text_values().collect()
    c_rows = [r for r in values if r.column_name == "c"]
    # 103 distinct values in c: the five most frequent, ties broken by value.
    assert len(c_rows) == 5 and all(r.n_distinct == 103 for r in c_rows)
    assert [r.value for r in c_rows] == sorted(r.value for r in c_rows)
    d_rows = [r for r in values if r.column_name == "d"]
    assert [(r["value"], r["count"]) for r in d_rows] == [(" ", 102)]
    missing = {r.column_name: r.missing for r in prof.missing().collect()}
    assert missing == {"a": 1, "b": 1, "c": 0, "d": 103}


def test_profile_lists_all_values_up_to_fifty(spark):
    rows = [(f"v{i:02d}",) for i in range(50)] + [("v00",)]
    values = TableProfile(spark.createDataFrame(rows, "s string"), "t").text_values().collect()
    assert len(values) == 50


def test_frequent_itemsets_equal_brute_force(spark):
    rng = random.Random(2)
    items = list("abcdefg")
    baskets = [sorted(set(rng.sample(items, rng.randint(0, 4)))) for _ in range(300)]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "basket int, items array<string>")
    got = {tuple(r.items): r.baskets for r in frequent_itemsets(df, 0.05).collect()}
    want = {}
    for size in range(1, 5):
        for combo in combinations(items, size):
            n = sum(1 for b in baskets if set(combo) <= set(b))
            if n >= 0.05 * len(baskets):
                want[combo] = n
    assert got == want


def test_profiles_count_values_without_copying_rows(spark):
    rng = random.Random(8)
    rows = [(str(rng.randint(0, 9)), rng.choice(["x", "y", "", None, "NA"]), f"{rng.randint(-3, 3)}.0", str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").repartition(6)
    want = Counter((c, v) for row in rows for c, v in zip("abcd", row))
    for most_held in (10, 2000, 1 << 20):
        counted = value_counts(df, most_held)
        assert {(r.column_name, r.value): r.n for r in counted.collect()} == want
        plan = counted._jdf.queryExecution().toString()
        assert "Expand" not in plan and "Generate" not in plan

    numbers = {r.column_name: r for r in TableProfile(df, "t").numeric().collect()}
    c = np.array([float(r[2]) for r in rows])
    assert (numbers["c"]["count"], numbers["c"].min, numbers["c"].max) == (3000, c.min(), c.max())
    assert [numbers["c"].mean, numbers["c"].std, numbers["c"].p50] == pytest.approx([c.mean(), c.std(ddof=1), np.median(c)])


def test_numeric_profile_reads_the_table_once(spark):
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(str(i), f"{i}.5") for i in range(40)], "a string, b string")
    numbers = TableProfile(rows.mapInArrow(passed, rows.schema), "t").numeric().collect()
    assert {r.column_name: (r["count"], r.min) for r in numbers} == {"a": (40, 0.0), "b": (40, 0.5)}
    assert read.value == 40


def test_profile_of_a_table_without_rows(spark):
    empty = TableProfile(spark.createDataFrame([], "a string, b string"), "t")
    assert [(r.column_name, r.data_type, r.non_null, r.rows) for r in empty.shape().collect()] == [("a", "string", 0, 0), ("b", "string", 0, 0)]
    assert empty.numeric() is None and empty.approx_quartiles() is None


def test_approximate_quartiles_parse_each_value_once(spark):
    profile = TableProfile(spark.createDataFrame([(str(i),) for i in range(101)], "a string"), "t")
    quartiles = profile.approx_quartiles()
    assert [tuple(r)[2:] for r in quartiles.collect()] == [(101, 0.0, 25.0, 50.0, 75.0, 100.0)]
    assert quartiles._jdf.queryExecution().optimizedPlan().toString().count("cast(a") == 1


def test_tokens_count_as_missing_only_when_asked_for(spark):
    df = spark.createDataFrame([("1", "NA"), ("NA", "x"), ("", None)], "a string, b string")
    plain, asked = TableProfile(df, "t"), TableProfile(df, "t", missing=["NA"])
    assert (plain.types["a"], asked.types["a"]) == ("string", "bigint")
    assert [{r.column_name: r.missing for r in p.missing().collect()} for p in (plain, asked)] == [{"a": 1, "b": 1}, {"a": 2, "b": 2}]
    assert {r.column_name: r.n_distinct for r in asked.distinct().collect()} == {"a": 1, "b": 1}


def test_stored_rows_keep_their_numbers_when_tasks_change(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(100_000).repartition(3).write.option("parquet.block.size", 1 << 16).parquet(path)
    before, numbered = spark.conf.get("spark.sql.files.maxPartitionBytes"), {}
    try:
        for size in ("128MB", "60KB"):
            # Files are cut into other tasks, as when cores join or leave between two reads.
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            numbered[size] = {r.id: r.row_id for r in number_stored_rows(spark.read.parquet(path), "row_id").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert numbered["128MB"] == numbered["60KB"]
    assert sorted(numbered["60KB"].values()) == list(range(1, 100_001))


def test_sets_of_two_are_found_without_growing_trees(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "FPGrowth", None)
    df = spark.createDataFrame([(["a", "b"],), (["b", "c"],), (["a", "b", "x"],), ([],)], "items array<string>")
    got = {tuple(r.items): r.baskets for r in frequent_itemsets(df, 0.5).collect()}
    assert got == {("a",): 2, ("b",): 3, ("a", "b"): 2}


def test_pairs_are_added_up_in_parts(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_PAIRS_AT_ONCE", 10)
    rng = random.Random(5)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(0, 8))) for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    want = Counter(pair for b in baskets for pair in combinations([i for i in b if i != "h"], 2))
    got = {(r.a, r.b): r.baskets for r in itemsets.frequent_pairs(df, list("gfedcba"), 60).collect()}
    assert got == {pair: n for pair, n in want.items() if n >= 60}


def test_repeated_surrogate_ids_are_counted(spark):
    ids = [*range(1, 100_001), 7, 7, 70_000, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for check in (checks.primary_key_violations, checks.surrogate_key_violations):
        assert tuple(check(df, "t", "id").first()) == ("t", "id", 2, 2)
    assert checks.id_blocks(df, "id").count() == 1563


def test_unique_surrogate_ids_are_not_joined(spark, capsys):
    df = spark.range(1, 1001)
    found = checks.surrogate_key_violations(df, "t", "id")
    assert tuple(found.first()) == ("t", "id", 0, 0)
    found.explain()
    assert "Join" not in capsys.readouterr().out
