"""Ingest validation: rows no panel job can place go to a quarantine.

Rows are never dropped silently.  Each quarantined row carries the first
rule it fails, in order of precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.columns import blank
from staffcast.operators.labels import FIRST_MONTH, LAST_MONTH


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in reversed(rules):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def split_by_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", _first_failure(rules))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def activity_rules(first: int = FIRST_MONTH, last: int = LAST_MONTH) -> list[tuple[str, Column]]:
    p = F.col("post_pd")
    valid_month = (p % 100).between(1, 12) & p.between(first, last)
    return [
        ("missing_department", blank("icce_name")),
        ("bad_month", p.isNull() | ~valid_month),
    ]


def validate_activity(raw: DataFrame, first: int = FIRST_MONTH, last: int = LAST_MONTH):
    """Split raw activity into placeable rows and a quarantine."""
    return split_by_rules(raw, activity_rules(first, last))


def request_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_department", blank("icce")),
        ("missing_date", F.col("date_created").isNull()),
    ]


def validate_requests(raw: DataFrame):
    """Remove exact copies, then split requests into good rows and a quarantine."""
    return split_by_rules(raw.dropDuplicates(), request_rules())


def reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
