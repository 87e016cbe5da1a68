"""Physical plans: what each job shuffles, broadcasts and evaluates, checked with explain."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
from pyspark.sql import functions as F

from statsync.operators import mirror as M
from statsync.operators import observations as O
from statsync.operators import reports as R
from statsync.plans import mirror as MJ
from statsync.plans import observations as PO
from statsync.plans import reports as PR

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(plan: str) -> list[str]:
    """The Input lists of every shuffle exchange in a formatted plan."""
    sections = re.split(r"\n\(\d+\) ", plan)
    return [s for s in sections if s.startswith("Exchange")]


def test_reports_stay_in_the_jvm_and_combine_map_side(spark, tables):
    best = PR.best_year_report(spark, tables)
    plan = formatted(best)
    assert not any(n in plan for n in PYTHON_NODES)
    assert "partial_sum" in plan and "Window" not in plan
    assert "ReadSchema: struct<series_id:string,year:string,value:string>" in plan


def test_population_join_broadcasts_the_country_rows(spark, tables):
    plan = formatted(PR.population_year_join(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(snapshot_key), EqualTo(snapshot_key," in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_reports_share_one_load_and_prune_it(spark, tables):
    reports = PR.all_reports(spark, tables)
    plans = {name: formatted(df) for name, df in reports.items()}
    assert not any("series_obs" in plan or "pop_snapshots" in plan for plan in plans.values())
    assert "EqualTo(series_id," in plans["combined_report"]
    single = {
        "range_stats": PR.population_range_stats(spark, tables),
        "best_year": PR.best_year_report(spark, tables),
        "combined_report": PR.combined_series_report(spark, tables),
    }
    expected = {(name, tuple(row)) for name, df in single.items() for row in rounded(df)}
    assert {(name, tuple(row)) for name, df in reports.items() for row in rounded(df)} == expected
    names = {name: [*df.columns] for name, df in single.items()}
    rows = PR.run_all_reports(spark, tables).collect()
    assert len(rows) == sum(df.count() for df in single.values())
    assert all([*json.loads(r.row)] == names[r.report] for r in rows)


def rounded(df):
    """Rows with doubles rounded, since the order of a sum may differ."""
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes]).collect()


def test_lookups_read_the_saved_clean_table(spark, tables, workdir):
    cleaned = PO.save_cleaned(spark, tables, f"{workdir}/cleaned")
    for job in (PO.series_lookup, PO.series_period_slice):
        saved = job(spark, tables, cleaned=cleaned)
        assert "EqualTo(series_id," in formatted(saved)
        assert sorted(saved.collect(), key=str) == sorted(job(spark, tables).collect(), key=str)


def test_mirror_plan_never_reads_contents(spark, tables, workdir):
    i = MJ.load_inputs(spark, tables)
    digests = MJ.stored_digests(spark, i.fetches, f"{workdir}/digests")
    plan = formatted(M.plan_sync(M.filtered_listing(i.pages), digests, i.objects, i.states))
    assert exchange_inputs(plan)
    assert "content" not in plan


def test_hot_series_results_equal_brute_force(spark):
    """One series holds a third of all rows, spread over many loads; results match plain pandas."""
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for load in range(1, 31):
        for k in range(60):
            rows.append(("HOT", str(2000 + k % 6), f"Q0{1 + k % 4}", str(load * 1.5 + k), None, load,
                         t0 + dt.timedelta(days=(load * 7) % 31)))
        for s in range(40):
            for k in range(3):
                rows.append((f"S{s:03d}", str(2000 + k), "Q01", str(s + k + load), None, load,
                             t0 + dt.timedelta(days=(load * 7) % 31)))
    cols = ("series_id string, year string, period string, value string, footnote_codes string, "
            "load_id bigint, loaded_at timestamp")
    obs = O.clean(spark.createDataFrame(rows, cols))
    pdf = pd.DataFrame(rows, columns=["series_id", "year", "period", "value", "fc", "load_id", "loaded_at"])
    pdf["year"] = pdf["year"].astype(int)
    pdf["value"] = pdf["value"].astype(float)

    sums = pdf.groupby(["series_id", "year"])["value"].sum().reset_index()
    best = sums.sort_values(["series_id", "value", "year"]).groupby("series_id").tail(1)
    expected = {r.series_id: (r.year, r.value) for r in best.itertuples()}
    got = {r.series_id: (r.best_year, r.max_value) for r in R.best_year(obs).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-6 for k in got)

    newest = (pdf.sort_values(["loaded_at", "load_id", "value"])
              .groupby(["series_id", "year", "period"]).tail(1))
    expected_cur = {(r.series_id, r.year, r.period): (r.load_id, r.value) for r in newest.itertuples()}
    got_cur = {(r.series_id, r.year, r.period): (r.load_id, r.value) for r in O.newest_per_key(obs).collect()}
    assert got_cur == expected_cur

    per_load = pdf.groupby(["series_id", "year", "period", "load_id"]).agg(
        loaded_at=("loaded_at", "max"), value=("value", "max")).reset_index()
    changes = set()
    for key, g in per_load.sort_values(["loaded_at", "load_id"]).groupby(["series_id", "year", "period"]):
        prev = None
        for r in g.itertuples():
            if prev is not None and prev != r.value:
                changes.add((*key, r.load_id, prev, r.value))
            prev = r.value
    for seconds in (86_400, 7 * 86_400, 10**9):
        got_rev = {tuple(r) for r in O.revisions(obs, seconds).collect()}
        assert got_rev == changes


def test_merge_splits_current_table_by_broadcast_keys(spark, workdir):
    cols = ("series_id string, year string, period string, value string, footnote_codes string, "
            "load_id bigint, loaded_at timestamp")
    t = dt.datetime(2024, 1, 1)
    cur = O.newest_per_key(O.clean(spark.createDataFrame([("A", "2001", "Q01", "1", None, 1, t)], cols)))
    new = O.clean(spark.createDataFrame([("A", "2001", "Q01", "2", None, 2, t)], cols))
    for name, rows in (("cur", cur), ("new", new)):  # Spark knows the size of tables on storage
        rows.write.parquet(f"{workdir}/{name}")
    cur, new = spark.read.parquet(f"{workdir}/cur"), spark.read.parquet(f"{workdir}/new")
    plan = formatted(O.merge_current(cur, new))
    assert "BroadcastHashJoin LeftSemi" in plan and "BroadcastHashJoin LeftAnti" in plan
