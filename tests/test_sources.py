"""Files that arrive in several parts read as one table."""

from __future__ import annotations

import pytest

from mixwright.plans import sales
from mixwright.sources import tables
from mixwright.streaming import pos_sales


def test_csv_files_are_appended_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("k,v\n1,10\n")
    (tmp_path / "b.csv").write_text("v,k\n20,2\n")
    paths = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    for schema in (None, spark.createDataFrame([], "k int, v int").schema):
        for given in (paths, str(tmp_path), f"{tmp_path}/*.csv"):
            assert sorted((r["k"], r["v"]) for r in tables.read_csv(spark, given, schema).collect()) == [(1, 10), (2, 20)]


def test_csv_feed_keeps_texts_and_skips_files_with_other_columns(spark, tmp_path):
    texts = [None, "", " a ", 'say "so"', "x,y", "two\nlines", "\r\n", "back\\slash\\", "é"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, n int")
    writer = lambda df: df.coalesce(1).write.options(**{**tables.CSV_TEXT, "quoteAll": True})
    writer(rows.where("n < 4")).csv(f"{tmp_path}/feed-1")
    writer(rows.where("n >= 4").select("n", "t")).csv(f"{tmp_path}/feed-2")
    writer(rows.select("t")).csv(f"{tmp_path}/feed-3")
    found, skipped = tables.load_csv_feed(spark, f"{tmp_path}/feed-*", rows.schema, skip=True)
    assert [r["t"] for r in sorted(found.collect(), key=lambda r: r["n"])] == texts
    assert len(skipped) == 1 and "feed-3" in skipped[0]
    with pytest.raises(ValueError, match="feed-3"):
        tables.load_csv_feed(spark, f"{tmp_path}/feed-*", rows.schema)


def test_sales_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/pos_sales.parquet").repartition(3).write.parquet(str(tmp_path / "pos_sales.parquet"))
    key = lambda df: sorted(map(str, df.selectExpr("product_id", "lines", "round(units, 3)", "round(dollars, 2)").collect()))
    assert key(pos_sales.pos_sales_stream_weekly(spark, str(tmp_path))) == key(pos_sales.pos_sales_stream_weekly(spark, sf001))


def test_partition_slice_needs_its_parameters(spark, sf001):
    with pytest.raises(KeyError):
        sales.sales_partition_slice(spark, sf001, {})
