"""Monthly summaries of provider activity that can be merged for any range of months.

A summary holds, for each measure, the number and sum of its values, a quantile sketch of them and
a sketch of the providers who reported one.  Its size does not grow with the activity, so a question
about years of it reads a few kilobytes a month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.operators.activity import MEASURES, clean_activity, current_activity
from staffcast.sources.merged import MergedTable

#: Size of the quantile sketches: ranks are off by less than 0.5% in 99 of 100 answers.
QUANTILE_SIZE = 1000
#: Binary logarithm of the provider sketches' size: counts are off by about 0.8%.
PROVIDER_SIZE = 14
QUANTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("post_pd", T.IntegerType()),
        T.StructField("measure", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("values", T.BinaryType()),
        T.StructField("providers", T.BinaryType()),
    ]
)


def summary_table(spark: SparkSession, path: str) -> MergedTable:
    """The table of monthly summaries, in one part for each month."""
    return MergedTable(spark, path, SUMMARY_SCHEMA, F.col("post_pd"))


def month_summaries(activity: DataFrame) -> DataFrame:
    """One summary per month and measure of raw activity rows.

    Restated rows count in their current version.  Rows of all departments count, also those without
    one; rows without a month don't.  A month's rows must be complete, as a summary can't be corrected
    row by row.
    """
    cleaned = clean_activity(current_activity(activity.where(F.col("post_pd").isNotNull())).withColumn("provider", F.col("provider_number")))
    cells = cleaned.select("post_pd", "provider", *MEASURES).unpivot(["post_pd", "provider"], list(MEASURES), "measure", "value")
    return cells.groupBy("post_pd", "measure").agg(
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("values"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.col("provider")), PROVIDER_SIZE).alias("providers"),
    )


def range_profile(summaries: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Profile of every measure over each range ``(first month, last month)``, both ends included.

    Ranges may overlap.  One without any summary gives no row; a measure without values has the
    counts 0 and null for the rest.
    """
    asked = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in ranges])
    holding = F.filter(asked, lambda r: F.col("post_pd").between(r["first_month"], r["last_month"]))
    merged = summaries.select(F.inline(holding), "measure", "n", "total", "values", "providers").groupBy("first_month", "last_month", "measure").agg(
        F.sum("n").alias("count"),
        F.sum("total").alias("total"),
        # Months without values have nothing to merge.
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("values"))).alias("values"),
        F.hll_union_agg("providers").alias("providers"),
    )
    some = F.col("count") > 0
    return merged.select(
        "first_month", "last_month", "measure", "count",
        F.when(some, F.col("total") / F.col("count")).alias("mean"),
        F.when(some, F.hll_sketch_estimate("providers")).otherwise(F.lit(0)).alias("providers"),
        *[F.when(some, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )
