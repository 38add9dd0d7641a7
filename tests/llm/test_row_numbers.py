"""Steps that match rows find the same ones however the table is cut into partitions."""

from __future__ import annotations

from functools import partial

import pytest

from basketry.llm.mixing import mixed_documents
from basketry.llm.repeats import remove_repeats, removal_digests
from basketry.llm.shingle_join import keep_one_of_each

IN_FILES = [partial(job, in_files=True) for job in (remove_repeats, keep_one_of_each, mixed_documents)]


@pytest.mark.parametrize("job", [remove_repeats, removal_digests, keep_one_of_each, mixed_documents, *IN_FILES])
def test_rows_match_after_the_cores_change(spark, tmp_path, job):
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(20 + i % 7))
    rows = [(i, text(i % 30), "ab"[i % 3 == 0]) for i in range(48)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8, "doc_id").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    # Unless it is set, this number follows the cores that are registered when a table is read.
    cores = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(cores, 1)
        expected = sorted(map(str, job(docs).collect()))
        later = job(docs)
        spark.conf.set(cores, 64)
        assert sorted(map(str, later.collect())) == expected
    finally:
        spark.conf.unset(cores)


@pytest.mark.parametrize("job", IN_FILES)
def test_a_written_table_is_not_written_once_more(spark, tmp_path, monkeypatch, job):
    rows = [(i, " ".join(f"word{i}x{k}" for k in range(30)), "ab"[i % 2]) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(str(tmp_path / "d"))
    copied = []
    monkeypatch.setattr("basketry.llm.storage.stored", lambda df, name: copied.append(name) or df)
    assert job(spark.read.parquet(str(tmp_path / "d"))).count() > 0
    assert not copied
