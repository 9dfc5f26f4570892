"""Could requests have been foreseen?  A forecast test that walks forward month by month.

For each origin month and horizon a model learns only from what was known by then and scores every
department.  All inputs of a department-month look back, never ahead: gaps in activity are filled
with the last value known, unlike the interpolation of the feature table.  So one table of inputs
serves all origins, and the models are fitted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.functions.columns import month_index, month_sequence, period_key
from staffcast.operators.labels import CATCH_ALL_DEPARTMENTS, request_label_panel
from staffcast.operators.logistic import fit_logistic
from staffcast.operators.metrics import auc_from_counts, compact_scores
from staffcast.operators.rollup import measure_statistics
from staffcast.plans.panel import KEYS, Inputs, attach_rollup, cleaned_activity, exclude_departments
from staffcast.session import run_folder, written

FIRST_ORIGIN, LAST_ORIGIN = 201808, 201907
HORIZONS = (1, 2, 3)
MEASURES = ("provider_clinical_fte", "wrvus", "completed_appts")
SERIES = ("post_pd_count", *(f"{m}_sum" for m in MEASURES))
GROUP = ["origin", "horizon"]


def known_since(requests: DataFrame) -> DataFrame:
    """``icce, known``: the month from which a department is known by its requests; 0 if always."""
    first = requests.where(F.col("icce").isNotNull()).groupBy("icce").agg(F.min(F.coalesce(period_key("date_created"), F.lit(0))).alias("known"))
    return first.withColumn("known", F.when(F.col("icce").isin(*CATCH_ALL_DEPARTMENTS), 0).otherwise(F.col("known")))


def backward_inputs(panel: DataFrame) -> DataFrame:
    """``icce, post_pd, x, request_rate, lead_1..3`` of a panel with labels and activity series.

    ``x`` holds a constant, recent requests, the share of months with requests so far, and for each
    series its size, its recent level against its long-run mean, and whether it is known at all.
    """
    month = Window.partitionBy("icce").orderBy("post_pd")
    past = month.rowsBetween(Window.unboundedPreceding, 0)
    filled = panel.select(*KEYS, "target", *[F.last(s, ignorenulls=True).over(past).alias(s) for s in SERIES])
    rate = F.avg("target").over(past)
    inputs = [F.lit(1.0), F.col("target"), *[F.coalesce(F.lag("target", k).over(month), F.lit(0)) for k in (1, 2)], rate, F.avg("target").over(month.rowsBetween(-5, 0))]
    for s in SERIES:
        recent, usual = F.avg(s).over(month.rowsBetween(-2, 0)), F.avg(s).over(past)
        inputs += [F.log1p(F.greatest(F.col(s), F.lit(0.0))) / 10, F.try_divide(recent - usual, F.abs(recent) + F.abs(usual)), F.col(s).isNotNull().cast("double")]
    x = F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in inputs])
    return filled.select(*KEYS, x.alias("x"), rate.alias("request_rate"), *[F.lead("target", h).over(month).alias(f"lead_{h}") for h in HORIZONS])


def walk_forward_scores(inputs: Inputs) -> DataFrame:
    """``origin, horizon, icce, probability, request_rate, target`` of every department and origin."""
    keyed = cleaned_activity(inputs.activity).where(F.col("icce").isNotNull() & F.col("post_pd").isNotNull())
    activity = measure_statistics(keyed, MEASURES, ()).select(*KEYS, *[F.col(s).cast("double").alias(s) for s in SERIES])
    labels = exclude_departments(request_label_panel(inputs.requests)).select(*KEYS, "target")
    table = backward_inputs(attach_rollup(labels, activity)).join(known_since(inputs.requests), "icce", "left")
    leads = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"lead_{h}").alias("y")) for h in HORIZONS])
    table = table.select(*KEYS, "x", "request_rate", F.coalesce("known", F.lit(0)).alias("known"), F.inline(leads)).where("y is not null")
    table = written(table, "forecast_inputs")

    width = len(table.select("x").first()[0])
    origins = table.sparkSession.range(1).select(F.size(month_sequence(FIRST_ORIGIN, LAST_ORIGIN))).first()[0]
    start, models = month_index(F.lit(FIRST_ORIGIN)), (F.col("horizon") - 1) * origins
    # An example counts from the month on in which its outcome, and its department, is known.
    since = F.greatest(month_index("post_pd") + F.col("horizon") - start, month_index("known") - start, F.lit(0))
    learnt = table.where(since < origins).select((models + since).alias("first"), (models + origins - 1).alias("last"), "x", "y")
    weights = fit_logistic(written(learnt, "forecast_examples"), origins * len(HORIZONS), width)

    fitted = table.sparkSession.createDataFrame([(m, w.tolist()) for m, w in enumerate(weights)], "model int, w array<double>")
    asked = table.where(F.col("post_pd").between(FIRST_ORIGIN, LAST_ORIGIN)).withColumnRenamed("post_pd", "origin")
    logit = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part)
    scored = asked.withColumn("model", models + month_index("origin") - start).join(fitted, "model").withColumn("probability", 1 / (1 + F.exp(-logit)))
    return scored.select(*GROUP, "icce", "probability", "request_rate", F.col("y").alias("target"))


def forecast_quality(scores: DataFrame) -> DataFrame:
    """``origin, horizon, rows, positives, auc, baseline_auc`` of scored departments."""
    def auc(score: str) -> DataFrame:
        return auc_from_counts(compact_scores(scores, GROUP, score, "target"), GROUP, score)

    sizes = scores.groupBy(*GROUP).agg(F.count("*").alias("rows"), F.sum("target").cast("long").alias("positives"))
    return sizes.join(auc("probability"), GROUP).join(auc("request_rate").withColumnRenamed("auc", "baseline_auc"), GROUP)


def rolling_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well requests one to three months ahead were foreseen from each of twelve months.

    ``baseline_auc`` ranks departments by their own share of months with requests instead.  Every
    department's scores are written below the checkpoint folder.
    """
    out = f"{run_folder(spark, 'rolling_forecast_backtest')}/scores"
    walk_forward_scores(Inputs.read(spark, folder)).write.parquet(out)
    return forecast_quality(spark.read.parquet(out))
