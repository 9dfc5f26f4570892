"""Department spellings that mean one department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space of any Unicode kind at either end.
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def name_key(name: Column) -> Column:
    """What spellings of one department have in common: letter case and outer white space removed."""
    return F.lower(F.regexp_replace(name, OUTER_SPACE, ""))


def department_name_map(requests: DataFrame, current: DataFrame) -> DataFrame:
    """``name, canonical, requests, activity_rows, matched`` for every spelling in either table.

    ``current`` is current activity.  The spelling with the most activity rows stands for its group,
    then the one with the most requests, then the first in byte order.  Null and blank names have no row.
    """
    asked = requests.groupBy(F.col("icce").alias("name")).agg(F.count_distinct("request_id").alias("requests")).withColumn("activity_rows", F.lit(0).cast("long"))
    active = current.groupBy(F.col("icce_name").alias("name")).agg(F.count("*").alias("activity_rows")).withColumn("requests", F.lit(0).cast("long"))
    names = asked.unionByName(active).groupBy("name").agg(F.sum("requests").alias("requests"), F.sum("activity_rows").alias("activity_rows"))
    names = names.withColumn("key", name_key(F.col("name"))).where("key <> ''")
    first = F.min(F.struct(-F.col("activity_rows"), -F.col("requests"), F.col("name").alias("name")))
    groups = names.groupBy("key").agg(first["name"].alias("canonical"), ((F.max("requests") > 0) & (F.max("activity_rows") > 0)).alias("matched"))
    return names.join(groups, "key").select("name", "canonical", "requests", "activity_rows", "matched")


def with_canonical_names(df: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``df`` with the spellings in ``column`` replaced by canonical ones; blank names stay as they are."""
    known = names.select(F.col("name").alias(column), F.col("canonical").alias("_canonical"))
    return df.join(known, column, "left").select(*[F.coalesce("_canonical", c).alias(c) if c == column else F.col(c) for c in df.columns])
