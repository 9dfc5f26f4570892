"""Event timing on the panel: how soon a request follows a workload uptrend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import month_index


def uptrend_to_request(features: DataFrame, trend_feature: str = "wrvus_sum_mav_3_trend") -> DataFrame:
    """Months from each uptrend onset to the first request at or after it.

    An onset is a month whose trend is 1 while the previous month's is not
    (or the department's first month).  The search for a request stops at the
    next onset; without one the lag is null.  Windows run per department, at
    most one row per month.
    """
    rows = features.where(F.col("feature") == trend_feature).select("icce", "post_pd", F.col("value").alias("trend"), "target")
    w = Window.partitionBy("icce").orderBy("post_pd")
    prev = F.lag("trend").over(w)
    onset = ((F.col("trend") == 1) & (prev.isNull() | (prev != 1))).cast("int")
    marked = rows.withColumn("_onset", onset)
    seg = marked.withColumn("_seg", F.sum("_onset").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = seg.where(F.col("_seg") > 0).groupBy("icce", "_seg").agg(
        F.min(F.when(F.col("_onset") == 1, F.col("post_pd"))).alias("onset"),
        F.min(F.when(F.col("target") == 1, F.col("post_pd"))).alias("_hit"),
    )
    return per.select("icce", "onset", (month_index("_hit") - month_index("onset")).alias("lag"))


LEVELS = {"p50": 0.5, "p75": 0.75, "p95": 0.95}


def request_rate_after_threshold(values: DataFrame, leads: DataFrame) -> DataFrame:
    """How often requests follow within 1, 2 and 3 months of a feature passing a threshold.

    ``values(icce, post_pd, feature, value)`` is dense by month; ``leads(icce, post_pd, lead_1, lead_2,
    lead_3)`` holds the labels of the next months.  A threshold is a quantile of a department's own values.
    A crossing is a month that reaches it after one that did not.  ``base_n`` are the same shares
    over all months with a value, and only months whose next three labels are known count.

    A department's labels meet its values as one row, so values that lie together by department
    are not shuffled.
    """
    series = Window.partitionBy("icce", "feature")
    names = ["lead_1", "lead_2", "lead_3"]
    months = leads.where(F.col("post_pd").isNotNull()).groupBy("icce").agg(
        F.map_from_entries(F.collect_list(F.struct("post_pd", F.struct(*names)))).alias("_leads"))
    known = F.try_element_at("_leads", F.col("post_pd"))
    joined = values.join(months, "icce", "left").select(*values.columns, *[known[n].alias(n) for n in names])
    quantiles = F.percentile("value", F.array(*map(F.lit, LEVELS.values()))).over(series)
    previous = F.lag("value").over(series.orderBy("post_pd"))
    rows = joined.select("feature", "value", "lead_1", "lead_2", "lead_3", previous.alias("previous"), quantiles.alias("thresholds"))
    levels = F.array(*[F.struct(F.lit(name).alias("level"), F.get("thresholds", F.lit(i)).alias("threshold")) for i, name in enumerate(LEVELS)])
    rows = rows.select("feature", "value", "previous", "lead_1", "lead_2", "lead_3", F.inline(levels))
    limit = F.col("threshold") - 1e-9 * F.greatest(F.lit(1.0), F.abs("threshold"))
    counts = F.col("lead_3").isNotNull() & F.col("value").isNotNull()
    crossing = counts & (F.col("value") >= limit) & (F.col("previous") < limit)
    within = {k: F.greatest(*[F.col(f"lead_{i}") for i in range(1, k + 1)], F.lit(0)).cast("double") for k in (1, 2, 3)}
    return rows.groupBy("feature", "level").agg(
        F.count_if(crossing).alias("crossings"),
        *[F.avg(F.when(crossing, within[k])).alias(f"rate_{k}") for k in within],
        *[F.avg(F.when(counts, within[k])).alias(f"base_{k}") for k in within],
    )
