"""Physical plans: pruned scans, pushed filters, no Python evaluation on the panel path."""

import os

from pyspark.sql import functions as F

from staffcast.operators.activity import current_activity, restatements
from staffcast.operators.events import request_rate_after_threshold
from staffcast.operators.labels import monthly_request_labels
from staffcast.operators.profile import approx_distinct_providers, feature_extremes, feature_profile
from staffcast.operators.rollup import department_month_rollup
from staffcast.plans.panel import Inputs, features_long, monthly_panel, written_panel
from staffcast.sources.tables import read_activity


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    df = read_activity(spark, sf001).where("post_pd = 201801").select("icce_name", "wrvus")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(post_pd), EqualTo(post_pd,201801)]" in p
    assert "ReadSchema: struct<icce_name:string,post_pd:int,wrvus:double>" in p


def test_label_scan_prunes_request_columns(spark, sf001):
    p = plan(monthly_request_labels(Inputs.read(spark, sf001).requests))
    assert "justification" not in p.split("ReadSchema")[1].split("\n")[0]


def test_panel_path_has_no_python_nodes(spark, sf001):
    inputs = Inputs.read(spark, sf001)
    p = plan(features_long(monthly_panel(inputs)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_windows_are_partitioned(spark, sf001):
    inputs = Inputs.read(spark, sf001)
    p = plan(features_long(monthly_panel(inputs)))
    for line in p.splitlines():
        if "Window [" in line:
            assert "[icce" in line.split("Window [")[1] or "icce#" in line, line


def test_current_rows_use_aggregate_not_sort_window(spark, sf001):
    p = plan(current_activity(read_activity(spark, sf001)))
    assert "HashAggregate" in p and "Window [" not in p


def test_current_rows_shuffle_whole_rows_once(spark, sf001):
    p = plan(current_activity(read_activity(spark, sf001)))
    nodes = [line.split("- ", 1)[-1].strip() for line in p.splitlines()]
    # Below an exchange by key lie whole rows or, for the latest times, an aggregate of the key columns.
    whole = [i for i, n in enumerate(nodes) if n.startswith("Exchange ") and not nodes[i + 1].startswith("HashAggregate")]
    assert len(whole) == 1 and p.count(" Exchange ") == 2


def test_rows_loaded_once_are_not_shuffled(spark, sf001):
    p = plan(current_activity(read_activity(spark, sf001)))
    # The rows of keys loaded once are the first part of the union.
    assert "provider_activity" in p.split("Union")[1].split(" Exchange ")[0]


def test_features_leave_the_windows_sorted_by_feature(spark, sf001):
    p = plan(features_long(monthly_panel(Inputs.read(spark, sf001))))
    last = next(line for line in p.splitlines() if "Sort [" in line)
    assert last.split("Sort [")[1].startswith("feature#")


def test_only_panel_rows_are_shuffled_for_the_features(spark, sf001):
    p = plan(features_long(written_panel(Inputs.read(spark, sf001))))
    assert p.count(" Exchange ") == 1 and "feature#" not in p.split(" Exchange ")[1]


def test_chosen_features_equal_those_of_the_whole_table(spark, sf001):
    panel = written_panel(Inputs.read(spark, sf001))
    names = ["wrvus_sum", "completed_appts_mean_mav_3_trend", "unknown"]
    whole, chosen = features_long(panel).where(F.col("feature").isin(names)), features_long(panel, names)
    assert sorted(map(repr, chosen.collect())) == sorted(map(repr, whole.collect()))
    assert {r.feature for r in chosen.select("feature").distinct().collect()} == set(names[:2])
    assert features_long(panel, ["unknown"]).isEmpty()


def test_rollup_shuffles_its_rows_once(spark):
    df = spark.createDataFrame([("A", 201701, 1.0, 1)], "icce string, post_pd int, m double, f int")
    assert plan(department_month_rollup(df, ["m"], ["f"])).count("Exchange hashpartitioning") == 1


def test_values_meet_future_labels_where_they_lie(spark):
    values = spark.createDataFrame([("A", 201701, "x", 1.0)], "icce string, post_pd int, feature string, value double")
    leads = spark.createDataFrame([("A", 201701, 0, 0, 1)], "icce string, post_pd int, lead_1 int, lead_2 int, lead_3 int")
    p = plan(request_rate_after_threshold(values.repartition(4, "icce").hint("merge"), leads))
    by = [line.split("hashpartitioning(")[1] for line in p.splitlines() if "Exchange hashpartitioning(" in line]
    assert "SortMergeJoin" in p and not any("post_pd#" in keys for keys in by)
    assert sum(keys.startswith("icce#") for keys in by) == 2


def test_moments_are_combined_per_feature(spark):
    long = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "feature string, value double")
    moments = [line for line in plan(feature_profile(long)).splitlines() if "skewness(" in line]
    assert moments and all("value#" not in line.split("keys=[")[1].split("]")[0] for line in moments)


def test_odd_tables_run(spark, data_root):
    inputs = Inputs.read(spark, os.path.join(data_root, "odd"))
    panel = monthly_panel(inputs)
    assert panel.select("icce", "post_pd").distinct().count() == panel.count()


def test_extremes_do_not_sort_feature_rows(spark):
    cells = spark.createDataFrame([(0, "A", 201701), (1, "A", 201702), (2, "B", 201701), (3, "B", 201702)], "cell long, icce string, post_pd int")
    long = cells.select("cell", F.lit("f").alias("feature"), (F.col("cell") % 2).cast("double").alias("value"))
    found = feature_extremes(long, cells)
    assert "SortAggregate" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("f", 1.0, "A", 201702, 0.0, "A", 201701)]


def test_provider_sketches_have_no_fixed_width(spark, sf001):
    p = plan(approx_distinct_providers(read_activity(spark, sf001)))
    assert "ObjectHashAggregate" in p and " HashAggregate" not in p


def test_restatements_compare_only_repeated_keys(spark, sf001):
    p = plan(restatements(read_activity(spark, sf001)))
    # Whole rows are compared right above the filter that keeps repeated keys.
    compared = [line for line in p.splitlines() if "HashAggregate(keys=[" in line and "cost_center" in line]
    assert compared and "getbit" in p.split(compared[-1])[1].split("Scan parquet")[0]
