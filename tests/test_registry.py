"""Registry answers: flattening, current answer, lookups and misses."""

import datetime as dt
import json

from staffcast.operators.registry import flatten_responses, latest_answers, registry_lookup


def answer(number, basic, taxonomies):
    return json.dumps({"result_count": 1, "results": [{"number": number, "basic": basic, "taxonomies": taxonomies}]})


def test_lookup_fixture(spark):
    t = dt.datetime(2019, 7, 1)
    full = answer(1000000001, {"enumeration_date": "2009-01-02", "last_updated": "2018-01-01", "sole_proprietor": "YES"},
                  [{"desc": "Pediatrics", "primary": True}])
    no_sole = answer(1000000002, {"enumeration_date": "2010-01-02", "last_updated": "2018-02-01"},
                     [{"desc": "Oncology", "primary": True}])
    second_primary = answer(1000000003, {"enumeration_date": "2011-01-02", "last_updated": "2018-03-01", "sole_proprietor": "NO"},
                            [{"desc": "Surgery", "primary": False}, {"desc": "Anesthesia", "primary": True}])
    empty = json.dumps({"result_count": 0, "results": []})
    # made up for the test: a truncated answer
    broken = full[:40]
    responses = spark.createDataFrame(
        [(1000000001, t, full), (1000000002, t, no_sole), (1000000003, t, second_primary),
         (1000000004, t, empty), (1000000005, t, broken)],
        "npi bigint, fetched_at timestamp_ntz, body string",
    )
    ids = spark.createDataFrame([(i,) for i in range(1000000001, 1000000007)], "npi bigint")
    found, misses = registry_lookup(ids, responses)
    dim = {r.npi: r for r in found.collect()}
    assert sorted(dim) == [1000000001, 1000000002, 1000000003]
    assert dim[1000000002].sole_proprietor is None
    assert dim[1000000003].specialty_desc == "Surgery" and dim[1000000003].primary is False
    reasons = {r.npi: r.reason for r in misses.collect()}
    assert reasons == {1000000004: "no_results", 1000000005: "malformed", 1000000006: "not_fetched"}


def test_latest_answer_wins_and_ties_take_smaller_body(spark):
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 6, 1)
    rows = [(1, t1, "old"), (1, t2, "b"), (1, t2, "a"), (2, t2, None), (2, t2, "x"), (3, t1, "only")]
    df = spark.createDataFrame(rows, "npi bigint, fetched_at timestamp_ntz, body string")
    got = {r.npi: (r.fetched_at, r.body) for r in latest_answers(df).collect()}
    assert got == {1: (t2, "a"), 2: (t2, None), 3: (t1, "only")}
    again = {r.npi: (r.fetched_at, r.body) for r in latest_answers(latest_answers(df)).collect()}
    assert again == got


def test_flatten_marks_unusable_rows(spark):
    t = dt.datetime(2019, 7, 1)
    # made up for the test: an HTML error page stored instead of an answer
    rows = [(1, t, "<html><body>503</body></html>"), (2, t, None), (3, t, "{}")]
    df = spark.createDataFrame(rows, "npi bigint, fetched_at timestamp_ntz, body string")
    out = flatten_responses(df).collect()
    assert [r.usable for r in sorted(out)] == [False, False, False]
