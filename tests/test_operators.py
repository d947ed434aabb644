"""Operators on small hand-built inputs, including empty, single-row, NULL and NaN cases."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tessera.functions import format_stat, parse_decimal, parse_float
from tessera.operators import evaluation as ev
from tessera.operators import features as fe
from tessera.operators import profile as pr
from tessera.sources import csv_export, csv_scan, exact_csv_scan


def test_csv_binds_by_position_and_nulls_bad_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "in.csv")
    # Made-up CSV for the test, deliberately malformed: a text field, a short and a long line.
    with open(path, "w") as fh:
        fh.write("b,a\n1,2\nx,3\n4\n5,6,7\n1.0,8\n")
    schema = StructType([StructField("a", IntegerType()), StructField("b", IntegerType())])
    rows = [tuple(r) for r in csv_scan(spark, path, schema).collect()]
    assert sorted(rows, key=str) == sorted([(1, 2), (None, 3), (4, None), (5, 6), (None, 8)], key=str)


def test_guarded_number_parsing(spark):
    # Made-up price texts for the test, several deliberately malformed.
    texts = ["1.225e+006", "2.5", "x", "12345678901", " 538000 ", "538000.4", "N/A", "$538,000", "538.0K", "",
             "two", "1.5d", "NaN", "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.f) for r in df.select(parse_decimal("t").alias("d"), parse_float("t", "double").alias("f")).collect()]
    decimals = [None if d is None else int(d) for d, _ in got]
    assert decimals == [1225000, 3, None, None, 538000, 538000] + [None] * 9
    floats = [f for _, f in got]
    assert floats[:2] == [1225000.0, 2.5] and floats[4] == 538000.0
    assert all(f is None for f in floats[6:])


def test_format_stat(spark):
    df = spark.createDataFrame([(100000.0,), (0.125,), (-1234.5,), (None,)], "x double")
    assert [r[0] for r in df.select(format_stat("x")).collect()] == ["100,000.00", "0.12", "-1,234.50", None]


def test_describe_small_and_empty(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    r = pr.describe(df, ["x"]).first()
    assert (r["count"], r.mean, r.stddev, r.min, r.max) == (3, 2.0, 1.0, 1.0, 3.0)
    one = pr.describe(df.limit(1), ["x"]).first()
    assert one["count"] == 1 and one.stddev is None
    empty = pr.describe(df.filter("x > 10"), ["x"]).first()
    assert empty["count"] == 0 and empty.mean is None and empty.min is None


def test_describe_skips_nan_only_when_asked(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert pr.describe(df, ["x"], skip_nan=True).first()["count"] == 1
    assert pr.describe(df, ["x"]).first()["count"] == 2


def test_null_counts_treat_nan_and_blank_as_values(spark):
    df = spark.createDataFrame([(float("nan"), "", None), (None, " ", None)], "a double, b string, c int")
    got = [tuple(r) for r in pr.null_counts(df).collect()]
    assert got == [("c", 2), ("a", 1), ("b", 0)]


def test_duplicates_group_nulls_and_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), (1, 1.0)], "k int, v double")
    groups = pr.duplicate_groups(df, ["k", "v"]).collect()
    assert len(groups) == 1 and groups[0].n_rows == 2
    summary = pr.duplicate_summary(df, ["k", "v"]).first()
    assert (summary.n_groups, summary.n_surplus_rows) == (1, 1)
    none = pr.duplicate_summary(df.limit(0), ["k", "v"]).first()
    assert (none.n_groups, none.n_surplus_rows) == (0, 0)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    rows = pr.histogram(df, ["x"], bins=5).orderBy("bin").collect()
    assert [r.n_rows for r in rows] == [2, 2, 0, 0, 1]
    assert rows[-1].bin_hi == 10.0 and rows[0].bin_lo == 0.0
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    one = pr.histogram(const, ["x"], bins=5).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r.n_rows) for r in one] == [(1, 4.0, 4.0, 2)]
    assert pr.histogram(spark.createDataFrame([(None,)], "x double"), ["x"]).count() == 0


def test_kernel_density_values(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    rows = pr.kernel_density(df, ["x"], points=3).orderBy("point").collect()
    assert [r.x for r in rows] == [0.0, 5.0, 10.0]
    assert [round(r.density, 6) for r in rows] == [0.091897, 0.060638, 0.030051]
    assert pr.scott_bandwidth(5, df.agg(F.stddev("x")).first()[0]) == pytest.approx(2.871811, abs=1e-6)
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert pr.kernel_density(const, ["x"]).count() == 0


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in pr.correlation_matrix(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): 1.0, ("b", "b"): 1.0, ("a", "b"): None, ("b", "a"): None}
    assert pr.correlation_matrix(df.limit(0), ["a", "b"]).count() == 0


def test_category_codes_rank_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("C",)], "v string")
    codes = {r.value: r.code for r in fe.category_codes(df, ["v"]).collect()}
    assert codes == {"c": 0.0, "C": 1.0, "a": 2.0, "b": 3.0}
    coded = fe.apply_codes(df, fe.category_codes(df, ["v"]), ["v"])
    assert sorted((r.v or "", r.v_num) for r in coded.collect()) == sorted(
        [("b", 3.0), ("a", 2.0), ("c", 0.0), ("c", 0.0), ("", None), ("C", 1.0)])


def test_scaling_does_not_centre(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    factors = fe.scale_factors(df, ["a", "b"])
    rows = df.select(*fe.scale_columns(df, factors)).collect()
    assert [(r.a_scaled, r.b_scaled) for r in rows] == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]
    single = fe.scale_factors(df.limit(1), ["a"])
    assert single["a"] == (None, 0.0)


def test_hash_split_is_keyed_and_stable(spark):
    df = spark.range(20000).withColumn("k", F.col("id") % 5000)
    split = fe.hash_split(df, ["k"], 0.8, 42)
    share = split.filter(F.col("split_name") == "train").count() / 20000
    assert abs(share - 0.8) < 0.03
    assert split.groupBy("k").agg(F.countDistinct("split_name").alias("n")).filter("n > 1").count() == 0
    again = fe.hash_split(df.repartition(7), ["k"], 0.8, 42)
    assert split.exceptAll(again).isEmpty()


def test_vector_expand_and_scalar_columns(spark):
    from pyspark.ml.feature import VectorAssembler

    from tessera.functions import class_probability, expand_array, scalar_columns, vector_as_array

    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double, e double")
    vec = VectorAssembler(inputCols=list("abcde"), outputCol="v").transform(df)
    arr = vec.select(vector_as_array("v").alias("arr"))
    assert arr.first().arr == [0.0, 0.0, 0.0, 0.0, 1.0]
    wide = arr.select(*expand_array("arr", list("abcde"), "_scaled"))
    assert wide.columns == [f"{c}_scaled" for c in "abcde"] and wide.first().e_scaled == 1.0
    probs = vec.select(class_probability("v", vec.schema["v"].dataType, 4).alias("p"))
    assert probs.first().p == 1.0
    assert scalar_columns(vec).columns == list("abcde")


def test_stage_table_replaces_and_keeps_committed_version(spark):
    from tessera.sources import read_stage_table, replace_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = replace_table(spark.range(5), "t", root)
    assert first.count() == 5
    second = replace_table(spark.range(3), "t", root)
    assert second.count() == 3
    assert read_stage_table(spark, "t", root).count() == 3
    # A write that never committed (no _SUCCESS marker) is ignored by readers.
    os.makedirs(os.path.join(root, "t", "version=99999999999999999999-unfinished"))
    assert read_stage_table(spark, "t", root).count() == 3


def test_partitioned_jdbc_read_needs_bounds(spark):
    from tessera.sources import jdbc_scan

    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none://localhost/db", "t", partition_column="id", num_partitions=4)


def test_correlation_of_one_complete_row(spark):
    from tessera.operators.profile import correlation_matrix

    one = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "x double, y double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(one, ["x", "y"]).collect()}
    assert got == {("x", "x"): 1.0, ("y", "y"): 1.0, ("x", "y"): None, ("y", "x"): None}


def test_auc_of_billions_of_rows_and_of_none(spark):
    from tessera.operators.evaluation import _auc_roc_from

    schema = "pos long, neg long, tp long, fp long, total_tp long, total_fp long"
    n = 4_000_000_000  # rows per class, given as counts per threshold
    counts = [(n, 0, n, 0, n, n), (0, n, n, n, n, n)]
    assert tuple(_auc_roc_from(spark.createDataFrame(counts, schema), []).first()) == (n, n, 1.0)
    assert tuple(_auc_roc_from(spark.createDataFrame([], schema), []).first()) == (0, 0, None)


def test_exact_csv_keeps_every_value(spark, tmp_path):
    # Made up for the test: text that CSV readers often change.
    texts = ["", None, " a ", "a,b", 'say "hi"', '"', '""', "\\", 'a\\"b', "line\nbreak", "cr\rhere", "dos\r\nend",
             "\n", "É ß 漢", "null", "#x", "\t", "'", "NaN"]
    floats = [1.1, float("nan"), float("inf"), float("-inf"), None, 3.4e38, 1e-45]
    rows = [(text, floats[i % len(floats)], None if i % 3 else i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:2], "a string, b float, c int, d string")
    csv_export(df, f"{tmp_path}/out")
    back = exact_csv_scan(spark, f"{tmp_path}/out", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_best_f1_threshold_against_every_cut(spark):
    def weighted_f1(rows, cut):
        total = 0
        for c in (0, 1):
            size = sum(y == c for _, y in rows)
            hits = sum(y == c and (s > cut) == c for s, y in rows)
            called = sum((s > cut) == c for s, _ in rows)
            total += size * (2 * hits / (called + size) if hits else 0)
        return total / len(rows)

    for rows in ([(0.1, 0), (0.2, 1), (0.2, 0), (0.35, 1), (0.7, 0), (0.9, 1)], [(0.4, 1)], [(0.8, 0), (0.8, 0)],
                 [(0.6, 1), (0.7, 1), (0.3, 0)]):
        got = ev.best_f1_threshold(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
        best = min({0.0, 0.5, *[s for s, _ in rows]}, key=lambda t: (-round(weighted_f1(rows, t), 12), abs(t - 0.5), t))
        assert (got.n_rows, got.threshold) == (len(rows), best)
        assert got.weighted_f1 == pytest.approx(weighted_f1(rows, best))
        assert got.weighted_f1_at_half == pytest.approx(weighted_f1(rows, 0.5))
    none = ev.best_f1_threshold(spark.createDataFrame([], "s double, y int"), "s", "y").first()
    assert tuple(none) == (0, 0.5, None, None)


def test_category_codes_do_not_depend_on_the_join(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        coded = fe.apply_codes(df, fe.category_codes(df, ["v"]), ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.v or "", r.v_num) for r in coded) == [("", None), ("a", 1.0), ("b", 2.0), ("c", 0.0), ("c", 0.0)]
