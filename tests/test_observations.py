"""Cleaning, best year and range statistics on small hand-built rows."""

from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from statsync.functions.text import normalized_names
from statsync.operators import observations as O
from statsync.operators import reports as R
from statsync.operators.clean import normalize_headers, trim_strings
from statsync.plans import observations as PO

RAW = "series_id string, year string, period string, value string, footnote_codes string, load_id bigint"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_best_year_example(spark):
    rows = [
        ("PRS30006011", "1995", "Q01", "1", None, 1), ("PRS30006011", "1995", "Q02", "2", None, 1),
        ("PRS30006011", "1996", "Q01", "3", None, 1), ("PRS30006011", "1996", "Q02", "4", None, 1),
        ("PRS30006012", "2000", "Q01", "0", None, 1), ("PRS30006012", "2000", "Q02", "8", None, 1),
        ("PRS30006012", "2001", "Q01", "2", None, 1), ("PRS30006012", "2001", "Q02", "3", None, 1),
    ]
    got = {r.series_id: (r.best_year, r.max_value) for r in R.best_year(O.clean(raw(spark, rows))).collect()}
    assert got == {"PRS30006011": (1996, 7.0), "PRS30006012": (2000, 8.0)}


def test_best_year_ties_nulls_and_null_years(spark):
    rows = [
        ("TIE", "2001", "Q01", "5", None, 1), ("TIE", "2002", "Q01", "5", None, 1),
        ("NEG", "2001", "Q01", "-1", None, 1), ("NEG", "2002", "Q01", "-", None, 1),
        ("ALLNULL", "2001", "Q01", "(NA)", None, 1), ("ALLNULL", "2002", "Q01", None, None, 1),
        # a NULL year is its own group and ranks below every year on equal sums
        ("NULLYEAR", "n/a", "Q01", "5", None, 1), ("NULLYEAR", "1990", "Q01", "5", None, 1),
        ("ONLYNULLYEAR", "19x7", "Q01", "3", None, 1),
    ]
    got = {r.series_id: (r.best_year, r.max_value) for r in R.best_year(O.clean(raw(spark, rows))).collect()}
    assert got == {
        "TIE": (2002, 5.0), "NEG": (2001, -1.0), "ALLNULL": (2002, None),
        "NULLYEAR": (1990, 5.0), "ONLYNULLYEAR": (None, 3.0),
    }


def test_best_year_matches_window_form(spark, odd_tables):
    obs = O.clean(spark.read.parquet(f"{odd_tables}/series_obs.parquet"))
    sums = R.yearly_sums(obs)
    w = Window.partitionBy("series_id").orderBy(F.col("yearly_sum").desc_nulls_last(), F.col("year").desc_nulls_last())
    expected = (sums.withColumn("rn", F.row_number().over(w)).where("rn = 1")
                .select("series_id", F.col("year").alias("best_year"), F.col("yearly_sum").alias("max_value")))
    assert sorted(R.best_year(obs).collect(), key=str) == sorted(expected.collect(), key=str)


def test_quarters_only_leaves_out_annual_and_odd_codes(spark):
    rows = [("A", "2001", "Q01", "1", None, 1), ("A", "2001", "Q05", "100", None, 1),
            ("A", "2002", "Q1", "50", None, 1), ("A", "2002", " Q02", "2", None, 1)]
    got = R.best_year(O.clean(raw(spark, rows)), periods=O.QUARTERS).collect()
    assert [(r.best_year, r.max_value) for r in got] == [(2002, 2.0)]


def test_lenient_cast_rules(spark):
    rows = [
        ("  A  ", " 2013 ", "Q01", " 1.5 ", "", 1), (" A ", "2013.0", "Q01", "-", "P", 1),
        (" B\t", "", "Q01", "(NA)", None, 1), ("   ", "19x7", "Q01", "1.5e+05", "  ", 1),
        ("C", "+2014", "Q01", " 1.5", None, 1), ("C", "99999999999", "Q01", "-2", None, 1),
        (None, None, None, None, None, 1),
    ]
    got = [(r.series_id, r.year, r.value, r.footnote_codes) for r in O.clean(raw(spark, rows)).collect()]
    assert got == [
        ("A", 2013, 1.5, ""), (" A ", None, None, "P"), ("B\t", None, None, None),
        ("", None, 150000.0, ""), ("C", 2014, None, None), ("C", None, -2.0, None), (None, None, None, None),
    ]


def test_trim_is_idempotent_and_keeps_other_white_space(spark):
    df = spark.createDataFrame([(" \ta\t ", 1), ("   ", 2), (None, 3), (" a b ", 4)], "s string, n int")
    once = trim_strings(df)
    assert [r.s for r in once.collect()] == ["\ta\t", "", None, "a b"]
    assert trim_strings(once).collect() == once.collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \ta1.-eE+ x", max_size=8), min_size=1, max_size=6))
def test_cleaning_is_idempotent_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    once = trim_strings(df)
    assert trim_strings(once).collect() == once.collect()
    parsed = [r.v for r in df.select(O.lenient_double("value").alias("v")).collect()]
    for text, v in zip(values, parsed):
        t = text.strip(" ")
        ok = bool(t) and t.lstrip("+-")[:1].isdigit() and all(c in "0123456789.eE+-" for c in t)
        if v is not None:
            assert ok and math.isclose(v, float(t))


def test_header_normalization_and_collisions(spark):
    assert normalized_names(["series_id        ", "year", " \t value\n"]) == ["series_id", "year", "value"]
    assert normalized_names([" a \t b\n"]) == ["a b"]
    with pytest.raises(ValueError):
        normalized_names(["a ", " a"])
    with pytest.raises(ValueError):
        normalized_names(["a", "  "])
    df = spark.createDataFrame([(1, 2)], "`x  y` int, ` z` int")
    assert normalize_headers(df).columns == ["x y", "z"]


def test_range_stats(spark):
    for year_type in ("int", "string"):
        df = spark.createDataFrame(
            [(2012, 999), (2013, 10), (2015, 20), (2016, None), (2018, 30), (2019, 999)], "year int, value bigint"
        ).withColumn("year", F.col("year").cast(year_type).cast("int"))
        r = R.range_stats(df, 2013, 2018).collect()
        assert len(r) == 1 and r[0].mean_population == 20.0 and r[0].stddev_population == 10.0
        one = R.range_stats(df, 2013, 2013).collect()[0]
        assert one.mean_population == 10.0 and one.stddev_population is None
        none = R.range_stats(df, 1900, 1901).collect()
        assert len(none) == 1 and none[0].mean_population is None and none[0].stddev_population is None


def test_combined_report_left_join(spark):
    obs = O.clean(raw(spark, [
        ("PRS30006032     ", "2018", "Q01", "1.9", None, 1), ("PRS30006032", "2017", "Q01", "2.0", None, 1),
        ("PRS30006032", "2018", "Q02", "9.9", None, 1), ("OTHER", "2018", "Q01", "5", None, 1),
        ("PRS30006032", "x", "Q01", "3.0", None, 1),
    ]))
    ind = spark.createDataFrame([("US", 327167439, 2018), ("US", 1, 2016), ("US2", 2, 2018)],
                                "country string, value bigint, year int")
    got = sorted(R.combined_report(obs, ind, "PRS30006032", "Q01").collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([
        ("PRS30006032", 2018, "Q01", 1.9, 327167439), ("PRS30006032", 2018, "Q01", 1.9, 2),
        ("PRS30006032", 2017, "Q01", 2.0, None), ("PRS30006032", None, "Q01", 3.0, None),
    ], key=str)
    salted = R.combined_report(obs, ind, "PRS30006032", "Q01", max_broadcast_rows=0)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, got), key=str)


def test_upsert_keeps_newest_load_and_is_idempotent(spark):
    cols = "series_id string, year string, period string, value string, footnote_codes string, load_id bigint, loaded_at timestamp"
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("A", "2001", "Q01", "1", None, 1, t2), ("A", "2001", "Q01", "2", None, 2, t1),  # late load
            ("A", "2002", "Q01", "3", None, 1, t1), ("A", "2002", "Q01", "4", None, 2, t1),
            ("A", "bad", "Q01", "5", None, 3, t2)]
    obs = O.clean(spark.createDataFrame(rows, cols))
    cur = O.newest_per_key(obs)
    got = {(r.year): (r.value, r.load_id) for r in cur.collect()}
    assert got == {2001: (1.0, 1), 2002: (4.0, 2)}
    again = O.merge_current(cur, obs)
    assert sorted(again.collect(), key=str) == sorted(cur.collect(), key=str)
    shuffled = O.newest_per_key(cur.unionByName(obs.select(*cur.columns)))
    assert sorted(shuffled.collect(), key=str) == sorted(cur.collect(), key=str)
    # a NULL period is still a key: it must be replaced, not duplicated
    nullkey = O.clean(spark.createDataFrame([("A", "2003", None, "1", None, 1, t1)], cols))
    first = O.merge_current(cur, nullkey)
    later = O.clean(spark.createDataFrame([("A", "2003", None, "7", None, 3, t2)], cols))
    merged = O.merge_current(first, later).where("year = 2003").collect()
    assert [(r.value, r.load_id) for r in merged] == [(7.0, 3)]


def test_quarantine_reasons_in_order(spark):
    rows = [("A", "x", "Q9", "bad", None, 1), ("A", "2001", "Q9", "bad", None, 1), ("A", "2001", "Q01", "bad", None, 1),
            ("A", "2001", "Q01", "-", None, 1), ("A", "2001", " Q05", "(NA)", None, 1), ("A", "2001", "Q01", None, None, 1),
            ("A", "2001", None, "1", None, 1)]
    got = [r.reason for r in O.quarantined(raw(spark, rows)).collect()]
    assert got == ["bad_year", "bad_period", "bad_value", "bad_period"]


def test_approximate_profiles_are_within_bounds(spark, tables):
    obs = O.clean(spark.read.parquet(f"{tables}/series_obs.parquet"))
    exact = {r.load_id: r.n for r in obs.groupBy("load_id").agg(F.count_distinct("series_id").alias("n")).collect()}
    for r in O.approx_series_per_load(obs).collect():
        assert abs(r.approx_series - exact[r.load_id]) <= 0.05 * exact[r.load_id]
    values = {}
    for r in obs.where("value IS NOT NULL").select("series_id", "value").collect():
        values.setdefault(r.series_id, []).append(r.value)
    for r in O.approx_median_per_series(obs).collect():
        vs = sorted(values[r.series_id])
        n = len(vs)
        assert r.n_values == n
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.approx_median]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)


def test_upsert_job_merges_only_new_loads(spark, workdir):
    import datetime as dt

    from statsync.plans.observations import merge_into_current

    cols = ("series_id string, year string, period string, value string, footnote_codes string, "
            "load_id bigint, loaded_at timestamp")
    first = O.clean(spark.createDataFrame(
        [("A", "2001", "Q01", "1", None, 1, dt.datetime(2024, 1, 1))], cols))
    cur = merge_into_current(spark, workdir, first)
    assert [(r.value, r.load_id) for r in cur.collect()] == [(1.0, 1)]
    again = merge_into_current(spark, workdir, first)
    assert os.listdir(workdir) == ["version=1"]
    assert again.collect() == cur.collect()
    late = O.clean(spark.createDataFrame(
        [("A", "2001", "Q01", "1", None, 1, dt.datetime(2024, 1, 1)),
         ("A", "2001", "Q01", "9", None, 2, dt.datetime(2023, 1, 1)),   # a late load: stamped earlier
         ("A", "2002", "Q01", "5", None, 2, dt.datetime(2023, 1, 1))], cols))
    cur = merge_into_current(spark, workdir, late)
    assert sorted((r.year, r.value, r.load_id) for r in cur.collect()) == [(2001, 1.0, 1), (2002, 5.0, 2)]


def test_upsert_takes_a_load_that_arrives_in_parts(spark, workdir):
    import datetime as dt

    from statsync.plans.observations import merge_into_current

    cols = ("series_id string, year string, period string, value string, footnote_codes string, "
            "load_id bigint, loaded_at timestamp")
    for series in ("A", "B"):
        part = spark.createDataFrame([(series, "2001", "Q01", "1", None, 1, dt.datetime(2024, 1, 1))], cols)
        current = merge_into_current(spark, workdir, O.clean(part))
    assert {r.series_id for r in current.collect()} == {"A", "B"}


def test_year_over_year_needs_the_year_before(spark):
    from statsync.operators import reports as R

    rows = [("A", 2001, "Q01", 4.0), ("A", 2002, "Q01", 5.0), ("A", 2004, "Q01", 9.0), ("A", 2005, "Q01", None),
            ("A", 2002, "Q02", 1.0), ("B", 2001, "Q01", 0.0), ("B", 2002, "Q01", 3.0), (None, 2001, "Q01", 1.0)]
    found = R.year_over_year(spark.createDataFrame(rows, "series_id string, year int, period string, value double"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", 2002, "Q01", 5.0, 4.0, 25.0), ("B", 2002, "Q01", 3.0, 0.0, None)]


def test_population_correlation_is_null_without_variation(spark):
    from statsync.operators import reports as R

    rows = [("A", 1.0, 10), ("A", 2.0, 20), ("A", 4.0, 40), ("B", 1.0, 10), ("C", 1.0, 10), ("C", 1.0, 20),
            ("D", None, 10), (None, 1.0, 10)]
    found = R.population_correlation(spark.createDataFrame(rows, "series_id string, value double, Population bigint"))
    got = {r.series_id: (r.n_pairs, r.correlation and round(r.correlation, 9)) for r in found.collect()}
    assert got == {"A": (3, 1.0), "B": (1, None), "C": (2, None)}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revisions_shuffle_the_rows_twice_at_most(spark, tables):
    assert physical_plan(PO.observation_revisions(spark, tables)).count("Exchange hashpartitioning") <= 2


def test_load_profile_sorts_no_rows_before_they_are_counted(spark, tables):
    final, found, rows = physical_plan(PO.load_profile(spark, tables)).partition("Union")
    assert found and "Sort" in final and "Sort" not in rows


def test_saved_rows_are_sorted_in_parts_of_bounded_size(spark, tables, workdir):
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for setting in sizes:
        spark.conf.set(setting, "50k")
    try:
        saved = PO.save_cleaned(spark, tables, os.path.join(workdir, "saved"))
    finally:
        for setting in sizes:
            spark.conf.unset(setting)
    per_file = [row["count"] for row in saved.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == PO.raw_observations(spark, tables).count()
    assert max(per_file) < sum(per_file) / 2
