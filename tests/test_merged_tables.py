"""Merges rewrite only what they touch, and stopped or repeated ones change nothing."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from staffcast.operators.registry import flatten_responses
from staffcast.sources.tables import ACTIVITY_SCHEMA, read_csv_gz, write_csv_gz


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def files(table, month):
    return sorted(f for f in table.read().inputFiles() if f"_part={month}/" in f)


def activity(spark, cells):
    """Activity rows of ``(provider, month, day loaded, wrvus)``, everything else null."""
    small = spark.createDataFrame([(p, m, dt.datetime(2019, 1, d), w) for p, m, d, w in cells], "provider_number long, post_pd int, loaded_at timestamp_ntz, wrvus double")
    return small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA])


def values(table):
    return sorted((r.provider_number, r.post_pd, r.wrvus) for r in table.read().collect())


def test_text_around_an_answer_makes_it_invalid(spark):
    good = '{"result_count": 1, "results": [{"number": 1}]}'
    bodies = {1: good, 2: good + " xyz", 3: good + "," + good, 4: "", 5: None, 6: "[1]", 7: f" {good}\n"}
    # made up for the test: answers with text behind them, two at once, none, and no object
    frame = spark.createDataFrame([(k, None, v) for k, v in bodies.items()], "npi long, fetched_at timestamp_ntz, body string")
    assert {r.npi: (r.usable, r._miss) for r in flatten_responses(frame).collect()} == {
        1: (True, None), 2: (False, "malformed"), 3: (False, "malformed"), 4: (False, "malformed"), 5: (False, "malformed"), 6: (False, "no_results"), 7: (True, None)}


def test_csv_keeps_empty_strings_and_nulls_apart(spark, tmp_path):
    texts = ["", None, " x ", '""', 'q"uote', "a,b", "line\nbreak", "null", "\\N", "é"]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("after", T.StringType())])
    frame = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], schema)
    write_csv_gz(frame, str(tmp_path / "csv"))
    assert [(r.text, r.after) for r in read_csv_gz(spark, str(tmp_path / "csv"), schema).orderBy("id").collect()] == [(t, t) for t in texts]
