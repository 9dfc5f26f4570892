"""Worked examples with known answers for the operators' edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from staffcast.functions.columns import numeric_text, safe_ratio, stable_round
from staffcast.operators.labels import forward_labels, request_label_panel
from staffcast.operators.profile import (describe_by_class, feature_profile, histogram_by_class,
                                         shared_bin_histogram)
from staffcast.operators.rollup import department_month_rollup


def close(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


def test_label_panel_and_shifts(spark):
    ts = dt.datetime
    reqs = spark.createDataFrame(
        [(ts(2017, 1, 5), "A", "Y"), (ts(2017, 1, 20), "A", None), (ts(2017, 3, 2), "A", None),
         (ts(2017, 2, 11), "B", "Y"), (ts(2017, 2, 12), None, "Y")],
        "date_created timestamp_ntz, icce string, replacement string",
    )
    panel = request_label_panel(reqs, 201701, 201704, extra=("UNKNOWN", "A"))
    assert panel.count() == 12
    a = panel.where("icce = 'A'").orderBy("post_pd").collect()
    assert [r.target for r in a] == [1, 0, 1, 0]
    assert [r.target_30 for r in a] == [None, 1, 0, 1]
    lead = forward_labels(panel, before=201799).where("icce = 'A'").orderBy("post_pd").collect()
    assert [r.lead_1 for r in lead] == [0, 1, 0, None]


def test_text_counts_and_ratios(spark):
    vals = ["12", " 3.5 ", "1e2", "n/a", "", "1,200", "1d", "NaN", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(numeric_text("t")).collect()]
    assert got == [12.0, 3.5, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    r = spark.createDataFrame([(1.0, 0.0)], "a double, b double").select(safe_ratio("a", "b")).first()[0]
    assert r is None


def test_stable_round_recipe(spark):
    def recipe(x):
        if x is None or x == 0 or math.isnan(x):
            return x
        scale = 11 - math.floor(math.log10(abs(x)))
        up, down = 10.0 ** max(scale, 0), 10.0 ** max(-scale, 0)
        return math.floor(x * up / down + 0.5) / up * down

    rnd = __import__("random").Random(5)
    vals = [rnd.uniform(-1, 1) * 10 ** rnd.uniform(-9, 14) for _ in range(2000)]
    vals += [None, float("nan"), 0.0, -0.0, 1e-30, 2e16, 1 / 3, 0.1 + 0.2, 2.5, -2.5, 999.9999999999999]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(stable_round("x")).collect()]
    for v, g in zip(vals, got):
        want = recipe(v)
        assert (g is None and want is None) or (math.isnan(g) and math.isnan(want)) or g == want, (v, g, want)
    assert recipe(0.1 + 0.2) == 0.3 and recipe(1 / 3) == 0.333333333333
    # the same relative precision at every size
    wide = [1.23456789012345 * 10.0**e for e in (-200, -40, -12, 15, 18, 40, 200)]
    kept = spark.createDataFrame([(v,) for v in wide], "x double").select(stable_round("x")).collect()
    assert all(abs(r[0] / v - 1.23456789012 / 1.23456789012345) < 1e-14 for r, v in zip(kept, wide))
    # twice equals once
    twice = [r[0] for r in df.select(stable_round(stable_round("x"))).collect()]
    assert all(a == b or (a is None and b is None) or (math.isnan(a) and math.isnan(b)) for a, b in zip(got, twice))


def test_rollup_statistics(spark):
    rows = [("g1", 201701, v) for v in (1.0, 2.0, 6.0)] + [("g2", 201701, 5.0)] + [("g3", 201701, None)] * 2
    df = spark.createDataFrame(rows, "icce string, post_pd int, m double").withColumn("f", F.lit(1))
    out = {r.icce: r for r in department_month_rollup(df, measures=("m",), flags=("f",)).collect()}
    assert [out[g].post_pd_count for g in ("g1", "g2", "g3")] == [3, 1, 2]
    assert [out[g].m_sum for g in ("g1", "g2", "g3")] == [9.0, 5.0, 0.0]
    assert [out[g].m_median for g in ("g1", "g2", "g3")] == [2.0, 5.0, None]
    assert close(out["g1"].m_std, 2.645751) and out["g2"].m_std is None and out["g3"].m_std is None


def test_large_cells_get_the_same_rollup(spark):
    rows = [("A", 201701 + i % 2, None if i % 5 == 0 else float((i * 7) % 11 - 5) / 4, i % 2) for i in range(40)] + [("B", 201701, -0.0, 1), ("B", 201701, 0.0, 1), ("C", 201701, None, 0)]
    df = spark.createDataFrame(rows, "icce string, post_pd int, m double, f int")
    in_place = department_month_rollup(df, ["m"], ["f"])
    spread = department_month_rollup(df, ["m"], ["f"], large=1)
    assert sorted(map(str, in_place.collect())) == sorted(map(str, spread.collect()))
    assert in_place.count() == 4


def test_profile_moments_and_quantiles(spark):
    df = spark.createDataFrame([("f", float(v)) for v in (1, 2, 3, 4, 10)], "feature string, value double")
    r = feature_profile(df).first()
    assert close(r.mean, 4) and close(r.stddev, 3.535534)
    assert [round(getattr(r, p), 6) for p in ("p5", "p25", "p50", "p75", "p95")] == [1.2, 2, 3, 4, 8.8]
    assert close(r.skew, 1.697056) and close(r.kurtosis, 3.152)
    const = spark.createDataFrame([("c", 0.1)] * 5, "feature string, value double")
    c = feature_profile(const).first()
    assert c.skew == 0 and c.kurtosis == 0 and c.cardinality == 1


def test_histograms(spark):
    rows = [(float(v), 0) for v in (0, 5, 10)] + [(float(v), 1) for v in (-1, 0, 9.9, 10, 11)]
    df = spark.createDataFrame(rows, "x double, label int")
    shared = {(r.label, r.bin): r["count"] for r in shared_bin_histogram(df).collect()}
    assert len(shared) == 20
    assert [b for b in range(1, 11) if shared[(0, b)]] == [1, 6, 10]
    assert shared[(1, 1)] == 1 and shared[(1, 10)] == 2 and sum(shared[(1, b)] for b in range(1, 11)) == 3
    own = histogram_by_class(df).collect()
    assert sum(r["count"] for r in own if r.label == 1) == 5
    desc = {r.label: r for r in describe_by_class(df).collect()}
    assert desc[0]["count"] == 3 and close(desc[0].p50, 5.0)


def _pairs(spark):
    xs = [1, 1, 1, 1, 2, 2, 2, 2]
    ys = [0, 0, 0, 1, 0, 1, 1, 1]
    return spark.createDataFrame(
        [(f"d{i}", 201701 + i, "f", "target", float(x), y) for i, (x, y) in enumerate(zip(xs, ys))],
        "icce string, post_pd int, feature string, target string, x double, y int",
    )
