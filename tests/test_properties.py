"""Laws the operators must obey, checked on generated inputs."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffcast.operators.activity import current_activity
from staffcast.operators.ranking import cumulative_before, exact_quantiles, value_bucket

values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, -0.0, 1.5, -1.5])),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values)
def test_exact_quantiles_match_numpy(spark, vals):
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    probs = (0.05, 0.25, 0.5, 0.75, 0.95)
    got = exact_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d", "e"]).collect()
    known = np.array([v for v in vals if v is not None])
    if len(known) == 0:
        assert got == [] or all(x is None for x in got[0][1:])
        return
    want = np.quantile(known, probs)
    assert np.allclose([got[0][i + 1] for i in range(5)], want, rtol=1e-9, atol=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-1e4, 1e4, allow_nan=False), st.integers(0, 3), st.integers(0, 3)),
                min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_bucketed_and_plain_running_sums_agree(spark, rows):
    df = spark.createDataFrame([("g", x, p, q) for x, p, q in rows], "g string, x double, p long, q long")
    a = sorted(cumulative_before(df, ["g"], "x", ["p", "q"]).collect())
    b = sorted(cumulative_before(df, ["g"], "x", ["p", "q"], digits=None).collect())
    assert a == b


def test_buckets_ordered_at_powers_of_ten(spark):
    edges = []
    for k in range(-6, 7):
        t = 10.0 ** k
        edges += [np.nextafter(t, 0), t, np.nextafter(t, np.inf), t * 0.952, t * 9.99999999999, t * 1.5]
    edges += [0.09999999999999998, 0.1, 0.0952, 0.30000000000000004, 5e-324, 1e300, 0.0]
    vals = sorted({float(v) for v in edges} | {-float(v) for v in edges})
    df = spark.createDataFrame([("g", v, 1, i % 3) for i, v in enumerate(vals)], "g string, x double, p long, q long")
    keys = [r[0] for r in df.orderBy("x").select(value_bucket(F.col("x"))).collect()]
    assert all(a <= b for a, b in zip(keys, keys[1:]))
    a = sorted(cumulative_before(df, ["g"], "x", ["p", "q"]).collect())
    b = sorted(cumulative_before(df, ["g"], "x", ["p", "q"], digits=None).collect())
    assert a == b


def _activity(spark, rows):
    schema = "provider_number bigint, icce_name string, post_pd int, wrvus double, loaded_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["A", None]), st.sampled_from([201701, None]),
                          st.sampled_from([1.0, 2.0, float("nan")]), st.integers(0, 3)), min_size=1, max_size=25))
def test_current_rows_laws(spark, raw):
    rows = [(p, i, m, w, dt.datetime(2019, 1, 1 + d)) for p, i, m, w, d in raw]
    cur = current_activity(_activity(spark, rows))

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    once = sorted(cur.collect(), key=key)
    twice = sorted(current_activity(cur).collect(), key=key)
    shuffled = sorted(current_activity(_activity(spark, list(reversed(rows))).repartition(3)).collect(), key=key)
    assert [tuple(map(str, r)) for r in once] == [tuple(map(str, r)) for r in twice] == [tuple(map(str, r)) for r in shuffled]
    old = rows + [(rows[0][0], rows[0][1], rows[0][2], 9.0, dt.datetime(2018, 1, 1))]
    with_old = sorted(current_activity(_activity(spark, old)).collect(), key=key)
    assert [tuple(map(str, r)) for r in with_old] == [tuple(map(str, r)) for r in once]
