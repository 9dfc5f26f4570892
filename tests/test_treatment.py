"""Treatment tables and indicators, the registry join and results kept for a session."""

import shutil

from pyspark.sql import functions as F
from staffcast.operators.registry import DIMENSION_COLUMNS, enrich_activity

SCHEMA = "icce string, post_pd int, npi long, provider_type string, m double, full double, label int"


def test_rows_without_provider_keep_null_flags(spark):
    cleaned = spark.createDataFrame([(None, "x"), (None, "x"), (1000000001, "y"), (1000000002, "z")], "npi long, note string")
    answer = spark.createDataFrame([(1000000001,)], "npi long").select("npi", *[F.lit("YES" if c == "sole_proprietor" else None).alias(c) for c in DIMENSION_COLUMNS[1:]])
    out = enrich_activity(cleaned.withColumn("gender", F.lit("M")), answer.withColumn("primary", F.lit(True)))
    assert sorted((str(r.npi), r.is_sole_prop, r.is_primary) for r in out.select("npi", "is_sole_prop", "is_primary").collect()) == [
        ("1000000001", 1, 1), ("1000000002", 0, 0), ("None", 0, 0), ("None", 0, 0)]
