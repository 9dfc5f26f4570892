"""Distribution profiles of the long feature table and of the panel.

Every statistic is a grouped aggregate combined map-side, or an exact
quantile from :mod:`staffcast.operators.ranking`; nothing holds a whole
group in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.operators.ranking import exact_quantiles, quantiles_from_counts
from staffcast.session import written

PROFILE_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)
PROFILE_NAMES = ("p5", "p25", "p50", "p75", "p95")


def corrected_skew(n, g1, sd):
    """Bias-corrected sample skewness from the population one; null below 3 values."""
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(sd == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def corrected_kurtosis(n, g2, sd):
    """Bias-corrected excess kurtosis from the population one; null below 4 values."""
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(sd == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))


def feature_profile(long: DataFrame, key: str = "feature", value: str = "value") -> DataFrame:
    """Distinct count, mean, sample std, extremes, quantiles, skew and kurtosis per feature.

    The distinct values and their counts are written once and serve both the distinct count
    and the quantiles; all moments are combined before the shuffle.
    """
    vals = long.where(F.col(value).isNotNull()).select(key, value)
    counts = written(vals.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")), "value_counts")
    distinct = counts.groupBy(key).agg(F.count(F.lit(1)).alias("cardinality"))
    moments = vals.groupBy(key).agg(
        F.count(value).alias("_n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.stddev_pop(value).alias("_sd"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.skewness(value).alias("_g1"),
        F.kurtosis(value).alias("_g2"),
    )
    q = quantiles_from_counts(counts.where(~F.isnan(value)), [key], value, "_c", PROFILE_PROBS, PROFILE_NAMES)
    n, sd = F.col("_n").cast("double"), F.col("_sd")
    return moments.join(distinct, key).join(q, key, "left").select(
        key, "cardinality", "mean", "stddev", "min", *PROFILE_NAMES, "max",
        corrected_kurtosis(n, F.col("_g2"), sd).alias("kurtosis"),
        corrected_skew(n, F.col("_g1"), sd).alias("skew"),
    )


def approx_feature_quantiles(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p5 to p95 per feature in one pass; rank error at most ``1 / accuracy`` of n."""
    probs = list(PROFILE_PROBS)
    agg = long.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("_q")
    )
    return agg.select("feature", *[F.col("_q")[i].alias(n) for i, n in enumerate(PROFILE_NAMES)])


def feature_extremes(long: DataFrame, cells: DataFrame) -> DataFrame:
    """Largest and smallest value per feature and the first cell holding each.

    ``cells`` numbers the cells in order as ``cell, icce, post_pd``, and the rows of ``long``
    name theirs by that number.  Numbers are aggregated in place, while names would have
    all rows sorted first.  So the values are read twice: for the extremes, then for their cells.
    """
    vals = long.where(F.col("value").isNotNull())
    extremes = written(vals.groupBy("feature").agg(F.max("value").alias("max_value"), F.min("value").alias("min_value")), "feature_extremes")
    ends = ("max", "min")
    found = vals.join(F.broadcast(extremes), "feature").groupBy("feature", "max_value", "min_value").agg(
        *[F.min(F.when(F.col("value") == F.col(f"{end}_value"), F.col("cell"))).alias(f"{end}_cell") for end in ends])
    for end in ends:
        named = cells.select(F.col("cell").alias(f"{end}_cell"), F.col("icce").alias(f"{end}_icce"), F.col("post_pd").alias(f"{end}_post_pd"))
        found = found.join(named, f"{end}_cell")
    return found.select("feature", *[f"{end}_{c}" for end in ends for c in ("value", "icce", "post_pd")])


def feature_rows(long: DataFrame, feature: str, label: str) -> DataFrame:
    """``(x, label)`` rows of one feature where both are present."""
    return (
        long.where((F.col("feature") == feature) & F.col("value").isNotNull() & F.col(label).isNotNull())
        .select(F.col("value").alias("x"), F.col(label).cast("int").alias("label"))
    )


def describe_by_class(rows: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of ``x`` per label value."""
    stats = rows.groupBy("label").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    q = exact_quantiles(rows, ["label"], "x", (0.25, 0.5, 0.75), ("p25", "p50", "p75"))
    return stats.join(q, "label", "left").select("label", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _bin_table(spark, bins: int, classes=(0, 1)) -> DataFrame:
    """Every (class, bin) pair: a fixed table of ``len(classes) * bins`` rows."""
    return spark.createDataFrame([(c, b) for c in classes for b in range(1, bins + 1)], "label int, bin int")


def _binned(values: DataFrame, lo, hi, bins: int) -> tuple:
    zero = hi == lo
    lo2 = F.when(zero, lo - 0.5).otherwise(lo)
    hi2 = F.when(zero, hi + 0.5).otherwise(hi)
    width = (hi2 - lo2) / bins
    b = F.least(F.floor((F.col("x") - lo2) / width).cast("int") + 1, F.lit(bins))
    return lo2, hi2, width, b


def shared_bin_histogram(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Counts per class on ``bins`` equal-width bins of class 0's range.

    Class 0's range enters as two scalar subqueries, evaluated once; class 1
    values outside it are dropped.  Empty bins appear with count 0.
    """
    neg = rows.where(F.col("label") == 0)
    lo = neg.select(F.min("x")).scalar()
    hi = neg.select(F.max("x")).scalar()
    lo2, hi2, width, b = _binned(rows, lo, hi, bins)
    counted = (
        rows.where(F.col("x").between(lo2, hi2))
        .groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    grid = _bin_table(rows.sparkSession, bins)
    return grid.join(counted, ["label", "bin"], "left").select(
        "label", "bin",
        (lo2 + (F.col("bin") - 1) * width).alias("lower"),
        (lo2 + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def histogram_by_class(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Counts per class on ``bins`` equal-width bins of that class's own range."""
    ranges = rows.groupBy("label").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    lo2, hi2, width, b = _binned(rows, F.col("_lo"), F.col("_hi"), bins)
    counted = (
        rows.join(ranges, "label")
        .groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    grid = _bin_table(rows.sparkSession, bins).join(ranges, "label")
    return grid.join(counted, ["label", "bin"], "left").select(
        "label", "bin",
        (lo2 + (F.col("bin") - 1) * width).alias("lower"),
        (lo2 + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def null_audit(before: DataFrame, after_long: DataFrame, unchanged: Sequence[str]) -> DataFrame:
    """Rows and nulls per panel column, before and after gap filling.

    ``before`` is the wide panel; ``after_long`` the gap-filled features in long
    form.  Keys and labels are never filled, so their counts carry over.
    """
    cols = before.columns
    wide = before.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    before_long = wide.unpivot(["_rows"], cols, "column", "nulls").select(
        "column", F.lit("before").alias("stage"), F.col("_rows").alias("rows"), "nulls"
    )
    filled = after_long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls")
    ).select(F.col("feature").alias("column"), F.lit("after").alias("stage"), "rows", "nulls")
    kept = before_long.where(F.col("column").isin(list(unchanged))).withColumn("stage", F.lit("after"))
    return before_long.unionByName(kept).unionByName(filled)


def distinct_counts(filled_long: DataFrame, feature: str = "post_pd_count") -> DataFrame:
    """Distinct non-null values of one filled feature per department."""
    return (
        filled_long.where(F.col("feature") == feature)
        .groupBy("icce").agg(F.count_distinct("value").alias("distinct_values"))
    )


def label_prevalence(cells: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Mean and non-null count of each label."""
    agg = cells.agg(*[F.struct(F.count(c).alias("rows"), F.avg(c).alias("prevalence")).alias(c) for c in labels])
    return agg.unpivot([], list(labels), "label", "s").select("label", "s.rows", "s.prevalence")


def positives_by_entity(cells: DataFrame, entity: str = "icce", label: str = "target") -> DataFrame:
    return cells.groupBy(entity).agg(F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("positives"))


def approx_distinct_providers(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct providers per department and month, with a relative error of about ``rsd``.

    Counted with HyperLogLog sketches that grow with what they hold, as most
    department-months have few providers.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        activity.where(F.col("icce_name").isNotNull() & F.col("post_pd").isNotNull())
        .groupBy("icce_name", "post_pd")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("provider_number", registers)).alias("providers"))
    )


def review_outputs(rows: DataFrame) -> DataFrame:
    """Summary and both histograms of ``rows(x, label)`` as ``view, label, bin, measure, value``.

    The summary has bin 0, the bins of the histograms count from 1.
    """
    def numbers(df: DataFrame, view: str, measures: Sequence[str]) -> DataFrame:
        items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return df.select(F.lit(view).alias("view"), F.col("label").cast("int").alias("label"), "bin", F.inline(items))

    summary = describe_by_class(rows).withColumn("bin", F.lit(0))
    out = numbers(summary, "summary", ("count", "mean", "std", "min", "p25", "p50", "p75", "max"))
    for view, histogram in (("shared_bins", shared_bin_histogram), ("own_bins", histogram_by_class)):
        out = out.unionByName(numbers(histogram(rows), view, ("lower", "upper", "count")))
    return out
