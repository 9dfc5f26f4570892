"""Request panel, activity roll-up and the long feature table.

The flow is: requests -> dense labelled panel; activity -> current rows ->
cleaned -> registry-enriched -> department-month roll-up; the two meet in
the 79-column monthly panel, cut before November 2019.  Gap filling and the
window features then turn its 73 base features into 1,022 long features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators.activity import clean_activity, current_activity
from staffcast.operators.labels import LABELS, period_cutoff, request_label_panel
from staffcast.operators.registry import enrich_activity, registry_dimension
from staffcast.operators.rollup import BASE_FEATURES, department_month_rollup, measure_statistics
from staffcast.operators.timeseries import by_entity, derived_names, expand_features, interpolate_linear, to_long
from staffcast.session import written
from staffcast.sources.tables import read_activity, read_requests, read_responses

# Departments dropped before feature expansion: catch-all and merged units.
EXCLUDED_DEPARTMENTS = (
    "UNKNOWN",
    "Path & Lab",
    "Interdisciplinary Hospital Staff",
    "Digestive Health, Endocrine & Metabolism",
    "Children's & Women's",
    "Acute, Critical & Trauma",
)

KEYS = ("icce", "post_pd")
PANEL_IDS = (*KEYS, *LABELS)


@dataclass
class Inputs:
    """The three raw tables of one data folder."""

    requests: DataFrame
    activity: DataFrame
    responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(read_requests(spark, folder), read_activity(spark, folder), read_responses(spark, folder))


def cleaned_activity(activity: DataFrame) -> DataFrame:
    return clean_activity(current_activity(activity))


def enriched_activity(activity: DataFrame, responses: DataFrame) -> DataFrame:
    dim, _ = registry_dimension(activity, responses)
    return enrich_activity(cleaned_activity(activity), dim)


def rollup_from_inputs(inputs: Inputs) -> DataFrame:
    return department_month_rollup(enriched_activity(inputs.activity, inputs.responses))


def attach_rollup(panel: DataFrame, rollup: DataFrame) -> DataFrame:
    """One-to-one left join; a month without activity has all features null."""
    return panel.join(rollup, list(KEYS), "left").select(*panel.columns, *[c for c in rollup.columns if c not in KEYS])


def monthly_panel(inputs: Inputs) -> DataFrame:
    """79 columns: keys, four labels and 73 base features, months before 201911.

    The cutoff is applied before the roll-up join so that it also prunes the
    joined rows; the lags were taken on the full 36-month panel.
    """
    labels = period_cutoff(request_label_panel(inputs.requests))
    return attach_rollup(labels, rollup_from_inputs(inputs))


def written_panel(inputs: Inputs) -> DataFrame:
    """:func:`monthly_panel` written once, for the steps that follow its months."""
    return written(monthly_panel(inputs), "monthly_panel")


def exclude_departments(df: DataFrame, names=EXCLUDED_DEPARTMENTS) -> DataFrame:
    return df.where(~F.col("icce").isin(list(names)) | F.col("icce").isNull())


def filled_long(panel: DataFrame, ids=PANEL_IDS, features=BASE_FEATURES, by_feature: bool = False) -> DataFrame:
    """The 73 base features of a written panel, or some of them, in long form after gap filling.

    A partition holds all features of some departments or, ``by_feature``, all departments of
    some features.  The latter shuffles the long rows, for results that are large in each
    partition that has the feature.
    """
    if by_feature:
        return interpolate_linear(to_long(panel, list(ids), list(features)).repartition("feature"))
    return interpolate_linear(to_long(by_entity(panel), list(ids), list(features)))


def features_long(panel: DataFrame, names: Sequence[str] | None = None, more: Sequence[str] = LABELS, by_feature: bool = False) -> DataFrame:
    """1,022 features per department-month with the cell's labels, or its columns ``more``, long form.

    With ``names`` only those features are made, from the base features and windows they need.
    """
    made = [(f, s) for f in BASE_FEATURES for s in derived_names() if names is None or f + s in names]
    # Without any known name, one feature is made and dropped again.
    base, suffixes = (list(dict.fromkeys(x)) for x in zip(*made or [(BASE_FEATURES[0], "")]))
    filled = filled_long(exclude_departments(panel), [*KEYS, *more], base, by_feature)
    expanded = expand_features(filled, [*KEYS, *more], suffixes=suffixes).select(*KEYS, "feature", "value", *more)
    return expanded if names is None else expanded.where(F.col("feature").isin(*names))


def write_feature_table(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table as parquet and return it read back.

    Rows come from the windows sorted by base feature, each followed by the
    features made of it, so a scan for a few features skips most of a file and
    the table needs no sort of its own.  Reading the written table back cuts the
    lineage: a lost executor recomputes from the files, not from raw input.
    """
    features.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return features.sparkSession.read.parquet(path)


def fte_deviation_panel(inputs: Inputs) -> DataFrame:
    """Request label and recent clinical staffing against its long-run average.

    The panel path for ``provider_clinical_fte_sum`` alone, every department kept.
    """
    from staffcast.operators.timeseries import window_features

    labels = period_cutoff(request_label_panel(inputs.requests))
    cleaned = cleaned_activity(inputs.activity)
    keyed = cleaned.where(F.col("icce").isNotNull() & F.col("post_pd").isNotNull())
    fte = measure_statistics(keyed, ["provider_clinical_fte"], []).select(*KEYS, "provider_clinical_fte_sum")
    panel = attach_rollup(labels.select(*KEYS, "target", "target_30"), fte)
    long = to_long(panel, [*KEYS, "target", "target_30"], ["provider_clinical_fte_sum"])
    framed = window_features(interpolate_linear(long), windows=(3,))
    return framed.select(
        *KEYS, "target", "target_30",
        F.col("value").alias("fte_sum"),
        F.col("total").alias("fte_total"),
        F.col("mav_3").alias("fte_mav_3"),
        F.col("mav_3_vs_total").alias("fte_mav_3_vs_total"),
        F.col("mav_3_trend").alias("fte_mav_3_trend"),
    )
