"""Reports against reference SQL, hand-computed cases and their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffcast.operators.events import request_rate_after_threshold
from staffcast.operators.logistic import fit_logistic
from staffcast.operators.names import department_name_map, with_canonical_names
from staffcast.plans import backtest
from staffcast.plans.panel import Inputs
from staffcast.plans.reports_sql import REPORTS_SQL


def test_spellings_share_one_name(spark):
    requests = spark.createDataFrame([("Heart", 1), ("Heart", 1), ("HEART ", 2), ("Élan", 3), (" ", 4), (None, 5), ("Lung", 6)], "icce string, request_id long")
    current = spark.createDataFrame([("heart",), ("heart",), ("Heart",), (" Elan",), ("élan",)], "icce_name string")
    names = department_name_map(requests, current)
    assert {r.name: (r.canonical, r.requests, r.activity_rows, r.matched) for r in names.collect()} == {
        "Heart": ("heart", 1, 1, True), "heart": ("heart", 0, 2, True), "HEART ": ("heart", 1, 0, True),
        "Élan": ("élan", 1, 0, True), "élan": ("élan", 0, 1, True), " Elan": (" Elan", 0, 1, False), "Lung": ("Lung", 1, 0, False)}
    renamed = with_canonical_names(requests, names, "icce")
    assert sorted((r.request_id, r.icce or "") for r in renamed.distinct().collect()) == [(1, "heart"), (2, "heart"), (3, "élan"), (4, " "), (5, ""), (6, "Lung")]


def test_requests_after_a_crossing(spark):
    months = [201701 + i for i in range(8)]
    series = [1.0, 1.0, 5.0, 5.0, None, 5.0, 1.0, 9.0]
    target = [0, 0, 0, 0, 1, 0, 0, 1]
    values = spark.createDataFrame([("a", m, "x", v) for m, v in zip(months, series)] + [("a", m, "none", None) for m in months], "icce string, post_pd int, feature string, value double")
    leads = spark.createDataFrame([("a", m, *[target[i + k] if i + k < 8 else None for k in (1, 2, 3)]) for i, m in enumerate(months)], "icce string, post_pd int, lead_1 int, lead_2 int, lead_3 int")
    out = {(r.feature, r.level): tuple(r)[2:] for r in request_rate_after_threshold(values, leads).collect()}
    # The median is 5.  It is passed in the third month, two months before a request; four months count.
    assert out["x", "p50"] == (1, 0.0, 1.0, 1.0, 0.25, 0.5, 0.75)
    assert out["none", "p95"] == (0, None, None, None, None, None, None)
    assert len(out) == 6


def test_forecasts_do_not_look_ahead(spark, sf01):
    inputs = Inputs.read(spark, sf01)
    scores = backtest.walk_forward_scores(inputs)
    quality = backtest.forecast_quality(scores).collect()
    assert len(quality) == 36
    assert sum(r.auc for r in quality if r.horizon == 1) / 12 >= 0.55
    # Everything dated after the first origin is changed: activity doubled, requests moved, a department added.
    late = F.col("date_created") >= F.lit(dt.datetime(2018, 9, 1))
    requests = inputs.requests.withColumn("icce", F.when(late & (F.col("request_id") % 2 == 0), F.lit("Newly Founded")).otherwise(F.col("icce")))
    activity = inputs.activity.withColumn("wrvus", F.when(F.col("post_pd") > 201808, F.col("wrvus") * 2).otherwise(F.col("wrvus")))
    changed = backtest.walk_forward_scores(Inputs(requests, activity, inputs.responses))
    before, after = ({(r.horizon, r.icce): r.probability for r in s.where("origin = 201808").collect()} for s in (scores, changed))
    known = before.keys() & after.keys()
    assert len(known) > 100
    assert all(abs(before[k] - after[k]) < 1e-9 for k in known)


def test_models_share_their_examples(spark):
    rows = [(0, 1, [1.0, x], y) for x, y in ((0.0, 0), (1.0, 1), (2.0, 0), (3.0, 1))] + [(1, 1, [1.0, 4.0], 1)]
    shared = fit_logistic(spark.createDataFrame(rows, "first int, last int, x array<double>, y int"), 2, 2)
    for model, mine in ((0, rows[:4]), (1, rows)):
        alone = fit_logistic(spark.createDataFrame([(0, 0, x, y) for *_, x, y in mine], "first int, last int, x array<double>, y int"), 1, 2)
        assert abs(shared[model] - alone[0]).max() < 1e-9
