"""Provider activity: current version, cleaning and default filling.

Activity arrives in load order.  A restatement repeats a provider,
department and month with a later ``loaded_at``; the latest load of a key
is its current version.  Some loads arrive twice as exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.functions.columns import nan_to_null, numeric_text, safe_ratio
from staffcast.session import written

ACTIVITY_KEY = ("provider_number", "icce_name", "post_pd")

# Places that tell keys loaded once from others: enough for some ten million repeated keys.
KEY_PLACES = 1 << 26

# Appointment counts delivered as text.
TEXT_COUNTS = (
    "new_patient_appts_14_days",
    "new_patient_appts_scheduled",
    "new_patient_appts_total_lag",
    "completed_appts",
    "possible_scheduled_appts",
    "slots_available",
)

# The eleven numeric measures of cleaned activity.
MEASURES = (
    "provider_clinical_fte",
    "wrvus",
    "uhcwrvus",
    *TEXT_COUNTS,
    "percentage_completed_appts_available",
    "percentage_completed_slots_available",
)

# Replacement values for missing activity fields, applied only on request.
ACTIVITY_DEFAULTS = {
    "provider_name": "UNKNOWN",
    "gender": "UNKNOWN",
    "provider_type": "Not Provided",
    "provider_specialty": "Not Provided",
    "provider_reporting_specialty": "Not Provided",
    "provider_clinical_fte": 0.0,
    "wrvus": 0.0,
    "uhcwrvus": 0.0,
    "new_patient_appts_14_days": 0.0,
    "new_patient_appts_scheduled": 0.0,
    "new_patient_appts_total_lag": 0.0,
    "completed_appts": 0.0,
    "possible_scheduled_appts": 0.0,
    "slots_available": 0.0,
    "npi": 0,
}


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """``_word, _bits``: the places that keys found more than once have among ``KEY_PLACES``.

    A key's place follows from its hash, so other keys may share it.  The table has at most
    a row for each 64 places, however many rows and keys there are.
    """
    hashes = rows.groupBy(F.xxhash64(*key).alias("_hash")).count().where(F.col("count") > 1)
    word, bit = _place(F.col("_hash"))
    return hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))


def _place(key_hash: Column) -> tuple[Column, Column]:
    place = F.pmod(key_hash, F.lit(KEY_PLACES))
    return F.shiftright(place, 6), (place % 64).cast("int")


def split_by_loads(activity: DataFrame, key: Sequence[str] = ACTIVITY_KEY) -> tuple[DataFrame, DataFrame]:
    """Rows whose key was loaded once, and the far fewer whose key may have others (:func:`repeated_keys`)."""
    word, bit = _place(F.xxhash64(*key))
    places = F.broadcast(written(repeated_keys(activity, key), "repeated_keys"))
    marked = activity.withColumn("_word", word).join(places, "_word", "left")
    repeated = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return marked.where(~repeated).select(*activity.columns), marked.where(repeated).select(*activity.columns)


def current_activity(activity: DataFrame, key: Sequence[str] = ACTIVITY_KEY, ts: str = "loaded_at") -> DataFrame:
    """Current version of each provider, department and month; exact copies once.

    Idempotent, independent of input order, and an older load of a key never
    changes the result.  Two different rows sharing a key's latest load both stay.
    Null key parts match each other.

    Most keys were loaded once, and their rows stay where they are.  Only rows whose key
    may have others (:func:`split_by_loads`) are shuffled, once and by key: copies and older
    loads are then dropped where they lie.  The latest time of each such key comes from an
    aggregate over the key columns alone.
    """
    once, versions = split_by_loads(activity, key)
    kinds = dict(activity.dtypes)
    parts = {}
    for i, k in enumerate(key):
        # A null part is told apart by its flag, so plain equality matches it.
        parts[f"_key{i}"] = F.coalesce(F.col(k), F.lit("" if kinds[k] == "string" else 0).cast(kinds[k]))
        parts[f"_null{i}"] = F.col(k).isNull()
    latest = versions.withColumns(parts).groupBy(*parts).agg(F.max(ts).alias("_latest"))
    rows = versions.repartition(*parts.values()).withColumns(parts).dropDuplicates()
    same_key = [rows[p] == latest[p] for p in parts]
    return once.unionAll(rows.join(latest, [*same_key, rows[ts] >= latest["_latest"]], "left_semi").select(*activity.columns))


def clean_activity(current: DataFrame) -> DataFrame:
    """Rename keys, drop the internal number, parse text counts, add two ratios.

    NaN in a double column becomes null, so that averages skip it.
    """
    doubles = {f.name for f in current.schema.fields if isinstance(f.dataType, T.DoubleType)}
    parsed = {c: numeric_text(c) for c in TEXT_COUNTS}
    out = []
    for f in current.schema.fields:
        name = f.name
        if name == "provider_number":
            continue
        if name == "icce_name":
            out.append(F.col(name).alias("icce"))
        elif name == "provider_npi":
            out.append(F.col(name).alias("npi"))
        elif name in parsed:
            out.append(parsed[name].alias(name))
        elif name in doubles:
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
        if name == "slots_available":
            out.append(safe_ratio(parsed["completed_appts"], parsed["possible_scheduled_appts"])
                       .alias("percentage_completed_appts_available"))
            out.append(safe_ratio(parsed["completed_appts"], parsed["slots_available"])
                       .alias("percentage_completed_slots_available"))
    cleaned = current.select(*out)
    return cleaned.toDF(*[c.lower() for c in cleaned.columns])


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls per column; empty strings and non-null values stay."""
    defaults = ACTIVITY_DEFAULTS if defaults is None else defaults
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.select(
        *[F.coalesce(F.col(c), F.lit(present[c])).alias(c) if c in present else F.col(c) for c in df.columns]
    )


def restatements(activity: DataFrame) -> DataFrame:
    """First reported against current staffing and workload of each department-month.

    Rows of a key that were loaded together count together, exact copies once.  Each
    key is reduced to its sums per load time and those to the earliest and the latest,
    all by aggregates that are combined before the shuffle.  A key that was loaded once needs
    none of this: its row is both the first and the current one.  Null and NaN count as 0.
    """
    numbers = {c: F.coalesce(nan_to_null(c), F.lit(0.0)) for c in ("provider_clinical_fte", "wrvus")}
    once, versions = split_by_loads(activity.where(F.col("icce_name").isNotNull() & F.col("post_pd").isNotNull()))
    loads = versions.dropDuplicates().groupBy(*ACTIVITY_KEY, "loaded_at").agg(*[F.sum(x).alias(c) for c, x in numbers.items()])
    values = F.struct(*numbers)
    keys = loads.groupBy(*ACTIVITY_KEY).agg(
        F.count(F.lit(1)).alias("loads"), F.min_by(values, "loaded_at").alias("first"), F.max_by(values, "loaded_at").alias("current"), F.max("loaded_at").alias("loaded_at")
    )
    row = F.struct(*[x.alias(c) for c, x in numbers.items()])
    single = once.select(*ACTIVITY_KEY, F.lit(1).cast("bigint").alias("loads"), row.alias("first"), row.alias("current"), "loaded_at")
    return keys.unionByName(single).groupBy("icce_name", "post_pd").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("loads") > 1).alias("restated"),
        F.sum("first.provider_clinical_fte").alias("first_fte"),
        F.sum("current.provider_clinical_fte").alias("current_fte"),
        F.sum("first.wrvus").alias("first_wrvus"),
        F.sum("current.wrvus").alias("current_wrvus"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def provider_turnover(activity: DataFrame, months: DataFrame, first: int) -> DataFrame:
    """``icce, post_pd, providers, joined, departed`` for the rows of ``months(icce, post_pd)``.

    ``months`` is dense from ``first`` on.  A provider belongs to a department from the first to the
    last month reported there.  Arrivals and departures are counted by month and summed up, so no
    provider is spread over the months in between.
    """
    reported = activity.join(months.select(F.col("icce").alias("icce_name"), "post_pd"), ["icce_name", "post_pd"], "left_semi")
    spans = reported.groupBy("icce_name", "provider_number").agg(F.min("post_pd").alias("start"), F.max("post_pd").alias("stop"))
    moves = spans.select(F.col("icce_name").alias("icce"), F.inline(F.array(F.struct(F.col("start").alias("post_pd"), F.lit(1).alias("came"), F.lit(0).alias("left")),
                                                                         F.struct(F.col("stop").alias("post_pd"), F.lit(0).alias("came"), F.lit(1).alias("left")))))
    moves = moves.groupBy("icce", "post_pd").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    series = Window.partitionBy("icce").orderBy("post_pd")
    counted = months.join(moves, ["icce", "post_pd"], "left").fillna(0, ["came", "left"]).withColumn("departed", F.coalesce(F.lag("left").over(series), F.lit(0)))
    known = F.col("post_pd") > first
    return counted.select(
        "icce", "post_pd",
        F.sum(F.col("came") - F.col("departed")).over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("providers"),
        F.when(known, F.col("came")).cast("long").alias("joined"),
        F.when(known, F.col("departed")).cast("long").alias("departed"),
    )
