"""Request labels: the department domain, the month spine and the label panel.

A department-month is *positive* when at least one hiring request of that
department was created in that month.  The panel is dense: every domain
department gets one row per month of the span, and shifted copies of the
label give the one-, two- and three-month horizons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import date_parts, month_sequence, period_key

# Catch-all department names that always get panel rows.
CATCH_ALL_DEPARTMENTS = (
    "No ICCE Attribution",
    "UNKNOWN",
    "Interdisciplinary Hospital Staff",
    "Regional Health Network",
)

FIRST_MONTH = 201701
LAST_MONTH = 201912
CUTOFF_MONTH = 201911

# Horizon suffixes of the shifted labels, by months of shift.
LAG_NAMES = {1: "target_30", 2: "target_60", 3: "target_90"}
LABELS = ("target", "target_30", "target_60", "target_90")


def period_spine(spark: SparkSession, first: int = FIRST_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """Every calendar month from ``first`` to ``last`` as ``yyyyMM`` integers."""
    return spark.range(1).select(F.explode(month_sequence(first, last)).alias("post_pd"))


def placeable_requests(requests: DataFrame) -> DataFrame:
    """Requests that name a department and a creation time."""
    return requests.where(F.col("icce").isNotNull() & F.col("date_created").isNotNull())


def department_domain(requests: DataFrame, extra: Sequence[str] = CATCH_ALL_DEPARTMENTS) -> DataFrame:
    """Distinct non-null request departments plus the catch-all names, each once.

    Names compare as exact text.  The literals are unioned before the single
    ``distinct``, so a literal that also occurs in the requests appears once.
    """
    spark = requests.sparkSession
    named = requests.where(F.col("icce").isNotNull()).select("icce")
    literals = spark.createDataFrame([(n,) for n in extra], "icce string")
    return named.unionByName(literals).distinct()


def monthly_request_labels(requests: DataFrame) -> DataFrame:
    """One row with ``target = 1`` per department-month having any request."""
    return (
        placeable_requests(requests)
        .select("icce", period_key("date_created").alias("post_pd"))
        .distinct()
        .withColumn("target", F.lit(1))
    )


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Requests with a non-null replacement value per calendar day and department."""
    d, y, m = date_parts("date_created")
    return (
        placeable_requests(requests)
        .groupBy(d.alias("date"), "icce")
        .agg(F.count("replacement").alias("replacement_counts"))
        .select("date", F.date_format("date", "yyyy").alias("year"),
                F.date_format("date", "MM").alias("month"), "icce", "replacement_counts")
    )


def department_months(domain: DataFrame, first: int = FIRST_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """Dense grid: each department with every month of the span.

    Generated by exploding a fixed month sequence per department, which keeps
    the grid partitioned like the domain and needs no join.
    """
    return domain.select("icce", F.explode(month_sequence(first, last)).alias("post_pd"))


def shift_labels(
    panel: DataFrame,
    label: str = "target",
    steps: Sequence[int] = (1, 2, 3),
    direction: str = "lag",
    names: Sequence[str] | None = None,
    entity: str = "icce",
    period: str = "post_pd",
) -> DataFrame:
    """Add copies of ``label`` shifted ``steps`` rows back (``lag``) or ahead (``lead``).

    Rows are ordered by period within each entity; the first (or last) rows
    of an entity get null.  All shifts share one window, so one sort.
    """
    if names is None:
        names = [LAG_NAMES.get(k, f"{label}_{direction}_{k}") for k in steps]
    w = Window.partitionBy(entity).orderBy(period)
    fn = F.lag if direction == "lag" else F.lead
    return panel.select("*", *[fn(label, k).over(w).alias(n) for k, n in zip(steps, names)])


def request_label_panel(
    requests: DataFrame,
    first: int = FIRST_MONTH,
    last: int = LAST_MONTH,
    extra: Sequence[str] = CATCH_ALL_DEPARTMENTS,
) -> DataFrame:
    """Dense department-by-month panel with the label and its 1-3 month lags."""
    labels = monthly_request_labels(requests).where(F.col("post_pd").between(first, last))
    grid = department_months(department_domain(requests, extra), first, last)
    panel = (
        grid.join(labels, ["icce", "post_pd"], "left")
        .select("icce", "post_pd", F.coalesce("target", F.lit(0)).alias("target"))
    )
    return shift_labels(panel)


def period_cutoff(df: DataFrame, before: int = CUTOFF_MONTH, period: str = "post_pd") -> DataFrame:
    """Keep months strictly before ``before``."""
    return df.where(F.col(period) < before)


def forward_labels(panel: DataFrame, before: int = CUTOFF_MONTH) -> DataFrame:
    """Labels of the next 1, 2 and 3 kept months, for forecasting.

    The cut comes before the shift, so months after the cut never turn into
    false zeros: the last kept months get null instead.
    """
    kept = period_cutoff(panel.select("icce", "post_pd", "target"), before)
    return shift_labels(kept, steps=(1, 2, 3), direction="lead", names=("lead_1", "lead_2", "lead_3"))


def department_label_history(cells: DataFrame, department: str) -> DataFrame:
    """One department's monthly labels, compared as exact text."""
    return cells.where(F.col("icce") == F.lit(department)).select("post_pd", "target")
