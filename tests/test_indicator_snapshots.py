"""Indicator envelopes, ingest and snapshots on small hand-built responses."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from statsync.operators import indicator as I
from statsync.operators import population as P
from statsync.plans import indicator as PI
from statsync.sources import snapshots as S

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)
GOOD = ('[{"page": 1, "pages": 1},'
        ' [{"date": "2001", "value": 10, "country": {"id": "X", "value": "Xland"}},'
        '  {"date": "2002", "value": null, "country": {"id": "X", "value": "Xland"}}, 7]]')
RESPONSES = [
    (1, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, 200, GOOD),
    (2, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, 200, '[{"message": [{"id": "120", "value": "bad"}]}]'),
    (3, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, 200, '[{"page": 0}, null]'),
    (4, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, 200, "oops"),
    (5, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, 200, '[{"page": 1}, [{"date": "2001", "value": 1'),
    (6, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, 503, "<html>Service Unavailable</html>"),
    (7, "XLD", "DEMO.POP.TOT", "2001:2002", 1, T0, None, None),
    (8, "XLD", "DEMO.POP.TOT", "2001:2002", 2, T0 + dt.timedelta(1), 404, GOOD),
]
SCHEMA = ("response_id bigint, country_code string, indicator string, date_range string, page int, "
          "requested_at timestamp, status int, body string")


@pytest.fixture()
def responses(spark):
    return spark.createDataFrame(RESPONSES, SCHEMA)


def test_flatten_ignores_status_and_skips_non_objects(responses):
    got = sorted((r.response_id, r.country, r.year, r.value) for r in I.flatten_envelopes(responses).collect())
    assert got == [(1, "Xland", "2001", 10), (1, "Xland", "2002", None),
                   (8, "Xland", "2001", 10), (8, "Xland", "2002", None)]


def test_error_reasons(responses):
    got = {r.response_id: r.reason for r in I.error_responses(responses).collect()}
    assert got == {2: "api_message", 3: "bad_envelope", 4: "not_json", 5: "not_json",
                   6: "http_status", 7: "http_status", 8: "http_status"}


def test_request_urls(responses):
    got = {r.response_id: r.url for r in I.request_urls(responses).collect()}
    assert got[8] == "https://api.example.org/v2/country/XLD/indicator/DEMO.POP.TOT?format=json&date=2001:2002&page=2"


def test_ingest_writes_one_snapshot_and_refuses_to_overwrite(spark, responses, workdir):
    written = PI.ingest_responses(responses, workdir, T0)
    rows = sorted((tuple(r) for r in spark.read.schema(PI.INGEST_SCHEMA).json(written["snapshot"]).collect()), key=str)
    assert rows == sorted([(1, "XLD", "Xland", 2001, 10), (1, "XLD", "Xland", 2002, None)], key=str)
    assert os.path.basename(written["snapshot"]) == "snapshot_ts=20240301_100000"
    assert written["n_rows"] == 2
    with open([os.path.join(written["snapshot"], f) for f in os.listdir(written["snapshot"])
               if f.endswith(".json")][0]) as f:
        assert '"value":null' in f.read()
    assert spark.read.parquet(written["quarantine"]).count() == 7
    with pytest.raises(FileExistsError):
        PI.ingest_responses(responses, workdir, T0)


def test_ingest_fails_before_writing_without_valid_response(spark, workdir):
    bad = spark.createDataFrame([r for r in RESPONSES if r[0] != 1], SCHEMA)
    with pytest.raises(PI.NoValidResponseError):
        PI.ingest_responses(bad, workdir, T0)
    assert os.listdir(workdir) == []


def test_latest_values_newest_request_wins_and_null_replaces(spark):
    rows = spark.createDataFrame(
        [(1, "X", "Xland", 2001, 10, T0), (2, "X", "Xland", 2001, None, T0 + dt.timedelta(1)),
         (3, "X", "Xland", 2002, 5, T0), (3, "X", "Xland", 2002, 6, T0), (4, "X", "Xland", 2002, 1, T0)],
        "response_id bigint, country_code string, country string, year int, value bigint, requested_at timestamp")
    got = {r.year: (r.value, r.response_id) for r in I.latest_values(rows).collect()}
    assert got == {2001: (None, 2), 2002: (1, 4)}


def test_snapshot_roundtrip_latest_and_empty(spark, workdir):
    rows = spark.createDataFrame([("Xland", 10, 2001), ("Xland", None, 2002)], "country string, value bigint, year int")
    S.write_snapshot(rows, workdir, T0)
    S.write_snapshot(rows.limit(1), workdir, T0 + dt.timedelta(seconds=1))
    assert S.complete_stamps(workdir) == ["20240301_100000", "20240301_100001"]
    assert S.read_latest_snapshot(spark, workdir).count() == 1
    back = sorted((tuple(r) for r in S.read_snapshot(spark, workdir, "20240301_100000").collect()), key=str)
    assert back == sorted([("Xland", 10, 2001), ("Xland", None, 2002)], key=str)
    with pytest.raises(FileNotFoundError):
        S.read_latest_snapshot(spark, os.path.join(workdir, "nothing"))


def test_latest_snapshot_pick_tie_goes_to_greater_key(spark):
    snaps = spark.createDataFrame(
        [("population_data/f/a.json", T0, " Xland ", 1, " 2013"), ("population_data/f/b.json", T0, "Xland", 2, "2013"),
         ("population_data/g/c.json", T0 - dt.timedelta(1), "Xland", 3, "2013.0")],
        "snapshot_key string, modified_at timestamp, country string, value bigint, year string")
    assert P.latest_snapshot_key(snaps) == "population_data/f/b.json"
    feeds = {r.feed: r.snapshot_key for r in P.latest_per_feed(snaps).collect()}
    assert feeds == {"f": "population_data/f/b.json", "g": "population_data/g/c.json"}
    cleaned = P.clean_snapshot_rows(snaps).collect()
    assert [(r.country, r.year) for r in cleaned] == [("Xland", 2013), ("Xland", 2013), ("Xland", None)]
    with pytest.raises(P.NoSnapshotError):
        P.latest_snapshot_key(snaps.limit(0))


def test_json_array_files_are_read_by_element(spark, workdir):
    path = os.path.join(workdir, "population_data_20240301_100000.json")
    with open(path, "w") as f:
        f.write('[\n  {"country": "Xland", "value": 10, "year": " 2001"},\n  {"country": "Xland", "value": null, "year": "2002"}\n]\n')
    got = sorted((tuple(r) for r in S.read_json_arrays(spark, workdir).collect()), key=str)
    assert got == sorted([("Xland", 10, " 2001"), ("Xland", None, "2002")], key=str)
    listed = S.list_files(spark, workdir).collect()
    assert len(listed) == 1 and listed[0].path.endswith(".json")


def test_revisions(spark):
    snaps = spark.createDataFrame(
        [("k1", T0, "X", 1, "2001"), ("k2", T0 + dt.timedelta(1), "X", 1, "2001"),
         ("k3", T0 + dt.timedelta(2), "X", None, "2001"), ("k4", T0 + dt.timedelta(3), "X", 2, "2001"),
         ("k4", T0 + dt.timedelta(3), "X", 3, "2001")],
        "snapshot_key string, modified_at timestamp, country string, value bigint, year string")
    got = sorted((r.snapshot_key, r.old_value, r.new_value) for r in P.revisions(snaps).collect())
    assert got == [("k3", 1, None), ("k4", None, 3)]


def test_bucketed_revisions_equal_one_window(spark, odd_tables):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    snaps = spark.read.parquet(f"{odd_tables}/pop_snapshots.parquet")
    per = P.snapshot_values(snaps)
    w = Window.partitionBy("country", "year").orderBy("modified_at", "snapshot_key")
    one = (per.withColumns({"old_value": F.lag("value").over(w), "n": F.row_number().over(w)})
           .where((F.col("n") > 1) & ~F.col("old_value").eqNullSafe(F.col("value")))
           .select("country", "year", "snapshot_key", "old_value", F.col("value").alias("new_value")))
    expected = sorted(map(tuple, one.collect()), key=str)
    for seconds in (60, 3600, 86_400, 10**9):
        assert sorted(map(tuple, P.revisions(snaps, seconds).collect()), key=str) == expected


def test_fetch_responses_feed_the_ingest(spark, workdir):
    def transport(url, headers, timeout):  # made up for the test: a canned API answer per page
        if url.endswith("page=2"):
            return 500, b"<html>error</html>", None
        return 200, GOOD.encode(), None

    requests = spark.createDataFrame([("XLD", "DEMO.POP.TOT", "2001:2002", 1), ("XLD", "DEMO.POP.TOT", "2001:2002", 2)],
                                     "country_code string, indicator string, date_range string, page int")
    answers = PI.fetch_responses(requests, os.path.join(workdir, "answers"), transport, contact="team@example.org")
    assert sorted(r.status for r in answers.collect()) == [200, 500]
    assert answers.columns == ["response_id", "country_code", "indicator", "date_range", "page",
                               "requested_at", "status", "body", "url", "error"]
    rows = I.population_rows(answers).collect()
    assert sorted((r.year, r.value) for r in rows if r.value is not None) == [(2001, 10)]
    assert [r.reason for r in I.error_responses(answers).collect()] == ["http_status"]


def test_listing_fails_on_an_empty_prefix(spark):
    snaps = spark.createDataFrame(
        [("population_data/f/a.json", T0, "X", 1, "2013"), ("other/b.json", T0, "X", 2, "2013")],
        "snapshot_key string, modified_at timestamp, country string, value bigint, year string")
    listed = P.require_rows(P.snapshot_listing(snaps, "population_data/"), "snapshot")
    assert [r.snapshot_key for r in listed.collect()] == ["population_data/f/a.json"]
    with pytest.raises(P.NoSnapshotError):
        P.require_rows(P.snapshot_listing(snaps, "Population_data/"), "snapshot")


def test_half_written_snapshots_are_invisible(spark, workdir):
    rows = spark.createDataFrame([("Xland", 10, 2001)], "country string, value bigint, year int")
    rows.write.json(os.path.join(workdir, "snapshot_ts=20240301_100000"))
    os.remove(os.path.join(workdir, "snapshot_ts=20240301_100000", "_SUCCESS"))  # made up: a crashed writer
    assert S.complete_stamps(workdir) == []
    with pytest.raises(FileNotFoundError):
        S.read_latest_snapshot(spark, workdir)


def test_only_whole_strict_json_counts(spark):
    from pyspark.sql import functions as F

    from statsync.functions.jsonenv import elements, members, parsed

    arrays, objects = ["[1, [2]]"], [' {"a": "]"}\n']
    others = ["null", '"[]"', '"{}"', "7"]
    broken = ["[1] trailing", "[1]]", '{"a": 1}{"b": 2}', '{"a": 1}, 2', '{"a": 1}}', "", " ", "[1, 2", "{'a': 1}",
              '["\t"]', '{"a": 1, "a": 2}', None]
    df = spark.createDataFrame([(t,) for t in arrays + objects + others + broken], "t string").withColumn("v", parsed("t"))
    found = df.select("t", F.isnotnull("v").alias("json"), F.isnotnull(elements("v")).alias("array"),
                      F.isnotnull(members("v")).alias("object")).collect()
    assert {r.t for r in found if not r.json} == set(broken)
    assert [r.t for r in found if r.array] == arrays and [r.t for r in found if r.object] == objects


def test_texts_that_look_like_records_are_no_records(spark):
    bodies = ['[{}, "[{\\"date\\":\\"2015\\",\\"value\\":5}]"]', '[{}, ["{\\"date\\":\\"2015\\"}", {"date": "2016", "value": 6}]]',
              '["{\\"message\\": 1}", null]']
    rows = spark.createDataFrame([(i, "X", "P", "2015:2016", 1, T0, 200, b) for i, b in enumerate(bodies)], SCHEMA)
    assert [(r.response_id, r.year, r.value) for r in I.flatten_envelopes(rows).collect()] == [(1, "2016", 6)]
    assert {r.response_id: r.reason for r in I.error_responses(rows).collect()} == {0: "bad_envelope", 2: "bad_envelope"}


def test_absurd_page_counts_fail_and_others_are_followed(spark, workdir):
    answers = {"AAA": b'[{"pages": 2}, [{"date": "2015", "value": 5}]]',  # made up for the test
               "BBB": b'[{"pages": 99999999999}, [{"date": "2015", "value": 6}]]'}

    def transport(url, headers, timeout):
        assert "team@example.org" in headers["User-Agent"]
        return 200, next(body for code, body in answers.items() if code in url), None

    root = os.path.join(workdir, "tables")
    asked = [(1, c, "P", "2015:2015", 1, T0, 200, None) for c in answers]
    spark.createDataFrame(asked, SCHEMA).write.parquet(os.path.join(root, "api_responses.parquet"))
    rows = PI.fetch_indicator(spark, root, transport, os.path.join(workdir, "out"), contact="team@example.org").collect()
    assert sorted((r.url[-6:], r.value) for r in rows) == [("page=1", 5), ("page=2", 5)]
    failed = spark.read.parquet(os.path.join(workdir, "out", "failed")).collect()
    assert [("BBB" in r.url, r.reason) for r in failed] == [(True, "page_count")]


def test_a_range_of_absurdly_many_years_asks_for_none(spark):
    rows = [(1, "X", "P", "0:2000000000", 1, T0, 200, None), (2, "X", "P", "2015:2015", 1, T0, 200, None)]
    assert [r.year for r in I.backlog(spark.createDataFrame(rows, SCHEMA)).collect()] == [2015]


def test_backlog_lists_asked_years_without_a_population(spark):
    import datetime as dt
    import json

    from statsync.operators import indicator as I

    def body(*records):
        return json.dumps([{"page": 1}, [{"date": y, "value": v, "country": {"id": "X", "value": "Xa"}} for y, v in records]])

    rows = [(1, "XXX", "P", "2001:2003", 1, dt.datetime(2024, 1, 1), 200, body(("2001", 5), ("2002", None))),
            (2, "XXX", "P", "2003:2003", 1, dt.datetime(2024, 1, 2), 500, "oops"),
            (3, "YYY", "P", "all", 1, dt.datetime(2024, 1, 2), 200, None)]
    schema = ("response_id bigint, country_code string, indicator string, date_range string, page int, "
              "requested_at timestamp, status int, body string")
    found = sorted((r.country_code, r.year, r.state, r.last_requested_at.day) for r in I.backlog(spark.createDataFrame(rows, schema)).collect())
    assert found == [("XXX", 2002, "unpublished", 1), ("XXX", 2003, "missing", 2)]
