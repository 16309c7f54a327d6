"""General table operators on small frames built here (with nulls, blanks, NaN and
repeated keys), checked against brute-force Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mixwright.operators import tables as T


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(1, "a", 1.0, " "), (2, None, float("nan"), "x"), (3, "b", float("inf"), ""), (3, "b", 2.0, "y"),
            (4, "c", None, "z")]
    return spark.createDataFrame(rows, "id int, s string, v double, t string")


def test_select_by_type(frame):
    assert T.select_by_type(frame, "numeric").columns == ["id", "v"]
    assert T.select_by_type(frame, "string", keep=["id"]).columns == ["id", "s", "t"]


def test_normalize_missing_and_drop_null_columns(frame):
    n = T.normalize_missing(frame)
    got = [(r["v"], r["t"]) for r in n.orderBy("id", "t").collect()]
    assert got == [(1.0, None), (None, "x"), (None, None), (2.0, "y"), (None, "z")]
    assert T.drop_null_columns(n).columns == ["id"]


def test_exclude_rows_keeps_null_predicate(frame):
    out = T.exclude_rows(frame, F.col("s") == "b")
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 4]


def test_dedup_by_key(frame):
    last = T.dedup_by_key(frame.where("id = 3"), ["id"], ["v"], keep="last").collect()
    first = T.dedup_by_key(frame.where("id = 3"), ["id"], ["v"], keep="first").collect()
    assert last[0]["v"] == float("inf") and first[0]["v"] == 2.0


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("k", 2)], "key string, x int")
    b = spark.createDataFrame([(None, 10), ("k", 20), ("m", 30)], "key string, y int")
    got = sorted((r["x"], r["y"]) for r in T.join_null_safe(a, b, ["key"]).collect())
    assert got == [(1, 10), (2, 20)]


def test_outer_join_prefers_left(spark):
    a = spark.createDataFrame([(1, "L1"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(2, "R2", 5), (3, "R3", 6)], "k int, v string, w int")
    got = sorted(tuple(r) for r in T.join_outer_coalesce(a, b, ["k"]).collect())
    assert got == [(1, "L1", None), (2, "R2", 5), (3, "R3", 6)]


def test_join_shape_audit(spark, frame):
    other = spark.createDataFrame([(3, 1)], "id int, z int")
    shape = {r["table"]: (r["rows"], r["columns"]) for r in
             T.join_shape_audit(frame, other, frame.join(other, "id")).collect()}
    assert shape == {"left": (5, 4), "right": (1, 2), "result": (2, 5)}


def test_value_set_compare(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "y int")
    r = T.value_set_compare(a, b).collect()[0]
    assert (r["a_minus_b"], r["b_minus_a"], r["union"], r["intersection"]) == (1, 1, 3, 1)


def test_split_random_exact_size_and_repeatable(spark):
    df = spark.range(1003).withColumnRenamed("id", "k")
    s1 = T.split_random(df, 0.2, 7, ["k"])
    s2 = T.split_random(df.repartition(5), 0.2, 7, ["k"])
    t1 = {r["k"] for r in s1.where("split = 'test'").collect()}
    t2 = {r["k"] for r in s2.where("split = 'test'").collect()}
    assert len(t1) == math.ceil(0.2 * 1003) and t1 == t2


def test_sample_fraction_is_stable(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"] for r in T.sample_fraction(df, 0.1, 3, ["k"]).collect()}
    b = {r["k"] for r in T.sample_fraction(df.repartition(7), 0.1, 3, ["k"]).collect()}
    assert a == b and 120 < len(a) < 280


def test_rolling_origin_folds(spark):
    df = spark.createDataFrame([("s", i) for i in range(10)], "g string, t int")
    out = T.split_rolling_origin(df, ["g"], "t", n_splits=2, test_len=2)
    got = {(r["fold"], r["role"], r["t"]) for r in out.collect()}
    assert {t for f, role, t in got if f == 2 and role == "test"} == {8, 9}
    assert {t for f, role, t in got if f == 1 and role == "test"} == {6, 7}
    assert max(t for f, role, t in got if f == 1 and role == "train") == 5


def test_sort_offset_and_logs(spark):
    df = spark.createDataFrame([("s", i, float(i)) for i in range(5)], "g string, t int, x double")
    assert [r["t"] for r in T.sort_offset(df, ["g"], "t", 2).orderBy("t").collect()] == [2, 3, 4]
    back = T.inverse_log_transform(T.log_transform(df, ["x"]), ["x"])
    assert [r["x"] for r in back.orderBy("t").collect()] == pytest.approx([0, 1, 2, 3, 4])


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2016-01-01",)], "d string").withColumn("d", F.to_date("d"))
    r = T.calendar_parts(df, "d").collect()[0]
    assert (r["year"], r["iso_week"], r["iso_year"], r["month_label"], r["quarter_label"]) == \
        (2016, 53, 2015, "2016-1", "2016-Q1")


def test_pivot_and_count_distinct(spark):
    df = spark.createDataFrame([(1, "A", 2.0), (1, "A", 4.0), (1, "B", 1.0), (2, "B", 5.0)], "p int, v string, x double")
    piv = {r["p"]: (r["x_A"], r["x_B"]) for r in T.pivot_mean(df, ["p"], "v", ["x"], ["A", "B"]).collect()}
    assert piv == {1: (3.0, 1.0), 2: (None, 5.0)}
    assert [r["p"] for r in T.count_distinct_having(df, "p", "v", 2).collect()] == [1]


def test_clean_names_snake_case(spark):
    from mixwright.operators.clean import clean_names
    df = spark.createDataFrame([(1, 2, 3)], "`Theme Id` int, searchVolume int, `Unnamed: 2` int")
    assert clean_names(df).columns == ["theme_id", "search_volume", "unnamed_2"]
    with pytest.raises(ValueError):
        clean_names(spark.createDataFrame([(1, 2)], "`A b` int, a_b int"))


def test_parse_date_formats_never_raise(spark):
    from mixwright.operators.clean import parse_date_formats
    # Made-up date strings, including invalid ones.
    df = spark.createDataFrame([("2019-07-01",), ("01-07-2019",), ("2017-13-05",), ("n/a",)], "s string")
    out = [r["d"] for r in df.select(parse_date_formats("s", ["yyyy-MM-dd", "dd-MM-yyyy"]).alias("d")).collect()]
    assert [str(d) if d else None for d in out] == ["2019-07-01", "2019-07-01", None, None]


def test_union_files_requires_equal_columns(spark):
    from mixwright.sources.tables import union_files
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k int")
    assert sorted(tuple(r) for r in union_files([a, b]).collect()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        union_files([a, spark.createDataFrame([(1,)], "k int")])
