"""Provider registry: lookup ids, current answers, flattening and enrichment.

The registry is looked up once per valid provider id and the answers are
stored as JSON text.  Here the lookup is a join of the ids with the stored
answers: a failed lookup is a miss and never borrows another id's answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.columns import flag, ntz_micros
from staffcast.sources.tables import RESPONSE_SCHEMA

# Smallest ten-digit registry number.
MIN_VALID_NPI = 1_000_000_000

# Parts of the current-answer table; refetched answers rewrite those they fall into.
ANSWER_PARTS = 64

# The parts of a stored answer the jobs read.
ANSWER_SCHEMA = (
    "result_count int, results array<struct<number: bigint, "
    "basic: struct<enumeration_date: string, last_updated: string, sole_proprietor: string>, "
    "taxonomies: array<struct<desc: string, primary: boolean>>>>"
)

DIMENSION_COLUMNS = ("npi", "enumeration_date", "last_updated", "sole_proprietor", "specialty_desc", "primary")


def valid_lookup_ids(activity: DataFrame, col: str = "provider_npi") -> DataFrame:
    """Distinct non-null provider ids with at least ten digits."""
    return activity.where(F.col(col) >= MIN_VALID_NPI).select(F.col(col).alias("npi")).distinct()


def latest_answers(responses: DataFrame) -> DataFrame:
    """The current answer per registry number.

    The latest ``fetched_at`` wins; among answers fetched at the same time the
    smaller body text wins, null first.  One aggregate, combined map-side:
    the minimum of (negated fetch time, body) orders exactly that way because
    struct comparison puts nulls first.
    """
    pick = F.min(F.struct((-ntz_micros("fetched_at")).alias("k"),
                          F.col("body").alias("body"),
                          F.col("fetched_at").alias("fetched_at")))
    return responses.groupBy("npi").agg(pick.alias("_a")).select(
        "npi", F.col("_a.fetched_at").alias("fetched_at"), F.col("_a.body").alias("body")
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per stored answer with its six registry fields.

    ``usable`` marks valid JSON with a non-empty ``results`` array; fields come
    from the first result and its first taxonomy, primary or not.
    """
    parsed = F.from_json("body", ANSWER_SCHEMA)
    # Inside brackets, text before or after the value makes the whole invalid.
    valid_json = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1, F.lit(False))
    first = F.get(parsed["results"], 0)
    usable = valid_json & F.coalesce(F.size(parsed["results"]) > 0, F.lit(False))
    tax = F.get(first["taxonomies"], 0)

    def keep(c):
        return F.when(usable, c)

    return responses.select(
        "npi",
        "fetched_at",
        usable.alias("usable"),
        keep(first["number"]).alias("number"),
        keep(first["basic"]["enumeration_date"]).alias("enumeration_date"),
        keep(first["basic"]["last_updated"]).alias("last_updated"),
        keep(first["basic"]["sole_proprietor"]).alias("sole_proprietor"),
        keep(tax["desc"]).alias("specialty_desc"),
        keep(tax["primary"]).alias("primary"),
        F.when(F.col("body").isNull() | ~valid_json, F.lit("malformed"))
        .when(~usable, F.lit("no_results")).alias("_miss"),
    )


def resolve_ids(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Every lookup id with its current stored answer, or nulls where none is stored."""
    return ids.join(flatten_responses(latest_answers(responses)), "npi", "left")


def split_lookup(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension rows, misses) of resolved ids.

    The misses carry a reason: ``not_fetched``, ``malformed`` or ``no_results``.
    """
    found = joined.where(F.col("usable")).select(
        F.col("number").alias("npi"), *DIMENSION_COLUMNS[1:]
    )
    misses = joined.where(~F.coalesce(F.col("usable"), F.lit(False))).select(
        "npi", F.coalesce(F.col("_miss"), F.lit("not_fetched")).alias("reason")
    )
    return found, misses


def registry_lookup(ids: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension rows, misses) for the lookup ids against the stored answers."""
    return split_lookup(resolve_ids(ids, responses))


def registry_dimension(activity: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry dimension for the valid ids of ``activity``, and the missed ids."""
    return registry_lookup(valid_lookup_ids(activity), responses)


def enrich_activity(cleaned: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join cleaned activity to the registry and derive three 0/1 flags.

    The dimension has one row per id, so every activity row stays once.  Rows
    without an id get negative numbers, which no provider has, so that they
    spread over all join partitions.
    """
    dim = dimension.select(F.col("npi").alias("_id"), *DIMENSION_COLUMNS[1:])
    nobody = -1 - F.pmod(F.xxhash64(*[c for c in cleaned.columns if c != "npi"]), F.lit(1_000_000))
    return cleaned.withColumn("_id", F.coalesce(F.col("npi").cast("bigint"), nobody)).join(dim, "_id", "left").select(
        *cleaned.columns,
        *DIMENSION_COLUMNS[1:],
        flag(F.col("sole_proprietor") == "YES").alias("is_sole_prop"),
        flag(F.col("primary")).alias("is_primary"),
        flag(F.col("gender") == "M").alias("is_male"),
    )
