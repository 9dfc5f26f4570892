"""Roll-up of enriched provider activity onto the department-month panel.

Each department-month gets 73 base features: the activity row count, six
statistics of each of the eleven measures and two of each of three 0/1
flags, named ``<column>_<statistic>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.columns import nan_to_null, stable_round
from staffcast.operators.activity import MEASURES
from staffcast.operators.ranking import quantiles_from_counts
from staffcast.session import cut_lineage, written

MEASURE_STATS = ("mean", "sum", "min", "max", "median", "std")
FLAGS = ("is_sole_prop", "is_primary", "is_male")
FLAG_STATS = ("sum", "mean")
KEYS = ("icce", "post_pd")

# Rows of a department-month above which its work is spread over tasks.
LARGE_CELL = 100_000

BASE_FEATURES = (
    "post_pd_count",
    *[f"{m}_{s}" for m in MEASURES for s in MEASURE_STATS],
    *[f"{f}_{s}" for f in FLAGS for s in FLAG_STATS],
)


def measure_statistics(keyed: DataFrame, measures=MEASURES, flags=FLAGS, keys=KEYS, more: Sequence[Column] = ()) -> DataFrame:
    """Row count, mean, sum, extremes and sample spread of each measure, and
    sum and mean of each flag, per key: one aggregate with map-side partial
    results, so a hot department-month is pre-reduced in every task.  The named
    aggregates ``more`` are taken in the same pass.

    Means, sums and spreads are rounded with :func:`stable_round`, so that a
    rerun over other partitions gives the same features to the last bit.  All of
    them pass through it as one array behind the aggregate: written out for each
    statistic, the rounding would outgrow what Spark can compile.
    """
    aggs = [F.count(F.lit(1)).alias("post_pd_count")]
    for m in measures:
        x = F.col(m)
        aggs += [
            F.avg(x).alias(f"{m}_mean"),
            F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{m}_sum"),
            F.min(x).alias(f"{m}_min"),
            F.max(x).alias(f"{m}_max"),
            F.stddev_samp(x).alias(f"{m}_std"),
        ]
    for f in flags:
        x = F.col(f)
        aggs += [F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(f"{f}_sum"),
                 F.avg(x).alias(f"{f}_mean")]
    stats = keyed.groupBy(*keys).agg(*aggs, *more)
    inexact = [f"{m}_{s}" for m in measures for s in ("mean", "sum", "std")] + [f"{f}_mean" for f in flags]
    place = {name: i for i, name in enumerate(inexact)}
    rounded = stats.withColumn("_rounded", F.transform(F.array(*inexact), lambda x: stable_round(x)))
    return rounded.select(*[F.get("_rounded", F.lit(place[c])).alias(c) if c in place else F.col(c) for c in stats.columns])


def compact_measures(keyed: DataFrame, columns, keys=KEYS) -> DataFrame:
    """``(keys, measure, v) -> c``: the non-null values of each measure, counted.

    Combined map-side, it shrinks the many repeated values (counts, FTE
    fractions) before the shuffle.
    """
    items = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in columns])
    long = keyed.select(*keys, F.inline(items)).where(F.col("v").isNotNull() & ~F.isnan("v"))
    return long.groupBy(*keys, "measure", "v").agg(F.count(F.lit(1)).alias("c"))


def measure_medians(keyed: DataFrame, measures=MEASURES, keys=KEYS) -> DataFrame:
    """Exact median of each measure per key, from the compacted values.

    The compacted table is checkpointed: ranking reads it twice (bucket totals
    and running sums), and a lost executor recomputes from the written table.
    A hot department-month is spread over tasks by value.
    """
    keys = list(keys)
    counts = cut_lineage(compact_measures(keyed, measures, keys))
    med = quantiles_from_counts(counts, [*keys, "measure"], "v", "c", [0.5], ["median"])
    return (
        med.groupBy(*keys)
        .pivot("measure", list(measures))
        .agg(F.first("median"))
        .select(*keys, *[F.col(m).alias(f"{m}_median") for m in measures])
    )


def medians_in_place(measures=MEASURES) -> list[Column]:
    """:func:`measure_medians` as aggregates, for keys of few rows, whose values fit into one task."""
    # Adding 0 turns -0.0 into 0.0, which are one value.
    return [F.percentile(nan_to_null(F.col(m).cast("double")) + F.lit(0.0), F.lit(0.5)).alias(f"{m}_median") for m in measures]


def department_month_rollup(enriched: DataFrame, measures=MEASURES, flags=FLAGS, large: int = LARGE_CELL) -> DataFrame:
    """73 base features per department-month; rows with a null key are dropped.

    Most department-months have few rows, so combining them before a shuffle would
    only replace rows by wider partial results.  Their rows are brought together
    first and summed up in place, medians in the same pass, so that they are
    shuffled once.  Department-months of more than ``large`` rows
    are combined in every task instead, and their medians spread over tasks by
    value (:func:`measure_medians`).
    """
    keys = list(KEYS)
    keyed = enriched.where(F.col("icce").isNotNull() & F.col("post_pd").isNotNull()).select(*keys, *measures, *flags)
    keyed = written(keyed, "rollup_rows")
    # At most one row for each ``large`` rows of activity.
    hot = F.broadcast(written(keyed.groupBy(*keys).count().where(F.col("count") > large).select(*keys), "large_cells"))
    few, many = keyed.join(hot, keys, "left_anti").repartition(*keys), keyed.join(hot, keys, "left_semi")
    cells = measure_statistics(few, measures, flags, more=medians_in_place(measures))
    if not hot.isEmpty():
        cells = cells.unionByName(measure_statistics(many, measures, flags).join(measure_medians(many, measures), keys, "left"))
    names = ["post_pd_count"]
    for m in measures:
        names += [f"{m}_{s}" for s in MEASURE_STATS]
    for f in flags:
        names += [f"{f}_{s}" for s in FLAG_STATS]
    return cells.select(*keys, *names)
