"""Tables kept in parts by year: merges rewrite only what they change."""

from __future__ import annotations

import datetime as dt

from statsync.operators import observations as O
from statsync.plans import indicator
from statsync.plans.observations import merge_into_current
from statsync.sources import parts, storage, versioned

OBS = ("series_id string, year string, period string, value string, footnote_codes string, "
       "load_id bigint, loaded_at timestamp")
RESPONSES = "response_id bigint, country_code string, requested_at timestamp, status int, body string"
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def load(spark, rows, load_id, at):
    return O.clean(spark.createDataFrame([(s, y, "Q01", v, None, load_id, at) for s, y, v in rows], OBS))


def values(table):
    return {(r.series_id, r.year): r.value for r in table.collect()}


def test_merge_rewrites_only_changed_years(spark, workdir):
    assert values(merge_into_current(spark, workdir, load(spark, [], 0, T1))) == {}
    first = load(spark, [("A", "2001", "1"), ("A", "2002", "2"), ("B", "2065", "3"), ("C", "-3", "4"), ("D", "x", "5")], 1, T1)
    merge_into_current(spark, workdir, first)
    before = parts.current_parts(workdir)
    merged = merge_into_current(spark, workdir, load(spark, [("A", "2001", "1.5"), ("B", "2001", "9")], 2, T2))
    # 2065 is 64 years after 2001 and shares its part, so it is carried along.
    assert values(merged) == {("A", 2001): 1.5, ("B", 2001): 9.0, ("A", 2002): 2.0, ("B", 2065): 3.0, ("C", -3): 4.0}
    after = parts.current_parts(workdir)
    assert {p for p in after if after[p] != before.get(p)} == {2001 % parts.PARTS}


def test_merge_without_changes_writes_nothing(spark, workdir):
    rows = load(spark, [("A", "2001", "1")], 1, T2)
    merge_into_current(spark, workdir, rows)
    merge_into_current(spark, workdir, rows)
    late = merge_into_current(spark, workdir, load(spark, [("A", "2001", "7")], 2, T1))
    assert values(late) == {("A", 2001): 1.0}
    assert versioned.versions(workdir) == [1]


def answer(year, value):
    """A made-up answer of the indicator service."""
    return f'[{{"page": 1}}, [{{"date": "{year}", "value": {value}, "country": {{"id": "X", "value": "Xland"}}}}]]'


def test_later_responses_replace_values_of_their_years(spark, workdir):
    def merge(*rows):
        return indicator.merge_responses(spark, workdir, spark.createDataFrame(list(rows), RESPONSES))

    merge((1, "X", T1, 200, answer(2001, 5)), (2, "X", T1, 200, answer(2002, 6)))
    merge((3, "X", T2, 200, answer(2001, 7)), (4, "X", T2, 500, answer(2002, 8)))
    table = merge((5, "X", T1, 200, answer(2001, 1)))
    assert {r.year: (r.value, r.response_id) for r in table.collect()} == {2001: (7, 3), 2002: (6, 2)}


def test_only_marked_folders_right_below_the_root_are_complete(workdir):
    for name in ("whole", "open/inner", "whole/part=1"):
        storage.make_dirs(f"{workdir}/{name}")
    for name in ("whole", "open/inner"):
        with open(f"{workdir}/{name}/_SUCCESS", "w"):
            pass
    assert storage.complete_folders(workdir) == ["whole"]
    assert storage.complete_folders(f"{workdir}/missing") == []
