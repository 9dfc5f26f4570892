"""Exact ranks, quantiles and cumulative counts without one task per group.

Order statistics need each group's values in order.  A plain window over
the group would put a hot group (one department holding a third of the
rows, one model split holding most scores) into a single task.  Instead:

1. values are compacted to ``(group, value, weight)``, combined map-side;
2. each value falls in an ordered bucket by sign, decade and a few leading
   digits (a monotone key computed per row, no extra pass);
3. per-bucket totals (a few hundred rows per group at most) give each
   bucket's offset, so the running sums inside a bucket only see the
   group's values sharing those leading digits.

The result is exact; the buckets only decide how a group's values are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DIGITS = 2


def value_bucket(v, digits: int = DEFAULT_DIGITS):
    """Ordered bucket of ``v`` by sign, decade and leading ``digits`` digits.

    Non-decreasing in ``v`` by construction, so buckets are ordered ranges of
    values: the decade ``e`` is checked against the thresholds ``10^e`` (a
    rounded ``log10`` alone can put a value just below a power of ten in the
    decade above), and the leading digits are clamped to the decade's range.
    Sign, decade and digits are then folded into one number.
    """
    a = F.abs(v)
    e0 = F.floor(F.log10(a))
    ten = F.lit(10.0)
    e = (e0 - F.when(a < F.pow(ten, e0), 1).otherwise(0)
         + F.when(a >= F.pow(ten, e0 + 1), 1).otherwise(0))
    low, high = F.lit(10 ** (digits - 1)), F.lit(10 ** digits - 1)
    # below 1e-300 the digit unit would underflow to 0: one bucket per decade
    lead = F.when(e < -300, low).otherwise(F.least(F.greatest(F.floor(a / F.pow(ten, e - (digits - 1))), low), high))
    # decades run from -324 to 308; the offset keeps every positive key above 0
    key = ((e + 400) * (10 ** digits) + lead).cast("double")
    return F.when(a == 0, F.lit(0.0)).otherwise(F.signum(v) * key)


def cumulative_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    digits: int | None = DEFAULT_DIGITS,
) -> DataFrame:
    """Add ``<w>_before`` (sum of ``w`` over strictly smaller ``order`` within
    ``keys``) and ``<w>_total`` for each weight column.

    ``df`` must hold one row per ``keys`` and ``order`` value.  With
    ``digits=None`` one window per group does the work, for callers whose
    groups are small by construction.
    """
    keys = list(keys)
    if digits is None:
        w = Window.partitionBy(*keys).orderBy(order)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        return df.select(
            *df.columns,
            *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in weights],
            *[F.sum(x).over(Window.partitionBy(*keys)).alias(f"{x}_total") for x in weights],
        )
    bucketed = df.withColumn("_bucket", value_bucket(F.col(order).cast("double"), digits))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weights])
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    wall = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{w}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_o_{w}") for w in weights],
        *[F.sum(f"_b_{w}").over(wall).alias(f"{w}_total") for w in weights],
    )
    wi = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.join(offsets, [*keys, "_bucket"]).select(
        *df.columns,
        *[(F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(wi), F.lit(0))).alias(f"{w}_before") for w in weights],
        *[F.col(f"{w}_total") for w in weights],
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    digits: int | None = DEFAULT_DIGITS,
) -> DataFrame:
    """Quantiles per group with linear interpolation between order statistics.

    For ``n`` non-null values sorted ``x[0..n-1]``, quantile ``q`` is read at
    position ``h = q (n - 1)``: ``x[floor h] + (h - floor h)(x[ceil h] - x[floor h])``,
    as pandas and DuckDB's ``quantile_cont`` do.  NaN counts as missing.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return quantiles_from_counts(counts, keys, value, "_c", probs, names, digits)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    probs: Sequence[float],
    names: Sequence[str],
    digits: int | None = DEFAULT_DIGITS,
) -> DataFrame:
    """:func:`exact_quantiles` over rows already compacted to ``(keys, value, weight)``
    with non-null values."""
    keys = list(keys)
    counts = counts.select(*keys, value, F.col(weight).alias("_c"))
    ranked = cumulative_before(counts, keys, value, ["_c"], digits)
    n = F.col("_c_total")
    aggs = [F.max(n).alias("_n")]
    for i, q in enumerate(probs):
        h = F.lit(float(q)) * (n - 1)
        for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("_c_before") <= pos) & (pos < F.col("_c_before") + F.col("_c"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for i, (q, name) in enumerate(zip(probs, names)):
        h = F.lit(float(q)) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        # the midpoint of the two middle values is taken as (lo + hi) / 2, the
        # usual median rule; other fractions interpolate from the lower value
        between = F.when(frac == 0.5, (lo + hi) / 2).otherwise(lo + frac * (hi - lo))
        out.append(F.when(frac == 0, lo).otherwise(between).alias(name))
    return picked.select(*keys, *out)
