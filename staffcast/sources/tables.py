"""The three raw inputs with their declared schemas, and file formats.

``provider_activity``
    one row per provider, department and month as loaded; restated rows
    repeat a key with a later ``loaded_at``.
``hiring_requests``
    one row per headcount request.
``registry_responses``
    one stored provider-registry answer (JSON text) per lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("icce_name", T.StringType()),
        T.StructField("post_pd", T.IntegerType()),
        T.StructField("provider_npi", T.LongType()),
        T.StructField("provider_number", T.LongType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("provider_type", T.StringType()),
        T.StructField("provider_specialty", T.StringType()),
        T.StructField("provider_reporting_specialty", T.StringType()),
        T.StructField("provider_clinical_fte", T.DoubleType()),
        T.StructField("wrvus", T.DoubleType()),
        T.StructField("uhcwrvus", T.DoubleType()),
        T.StructField("new_patient_appts_14_days", T.StringType()),
        T.StructField("new_patient_appts_scheduled", T.StringType()),
        T.StructField("new_patient_appts_total_lag", T.StringType()),
        T.StructField("completed_appts", T.StringType()),
        T.StructField("possible_scheduled_appts", T.StringType()),
        T.StructField("slots_available", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("date_created", T.TimestampNTZType()),
        T.StructField("icce", T.StringType()),
        T.StructField("replacement", T.StringType()),
        T.StructField("position_title", T.StringType()),
        T.StructField("requested_fte", T.DoubleType()),
        T.StructField("justification", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("npi", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "provider_activity": ACTIVITY_SCHEMA,
    "hiring_requests": REQUEST_SCHEMA,
    "registry_responses": RESPONSE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw inputs from ``folder`` with its declared schema.

    Parquet is columnar, so later projections and filters reach the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_activity")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hiring_requests")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_responses")


# What an empty field is read as before it turns into null: a text that no name or note equals.
NULL_MARK = "\uffff null \uffff"


def write_csv_gz(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as gzip CSV with a header; nulls become empty fields.

    Values holding commas, quotes or line breaks are quoted with double
    quotes and inner quotes are doubled, so any text survives a read-back.
    An empty string is written as ``""`` so that it stays distinct from null,
    and surrounding white space is kept: ``'X '`` and ``'X'`` are two names.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("compression", "gzip")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_gz(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read gzip CSV written by :func:`write_csv_gz` with a declared schema.

    An empty field is null and a quoted one, ``""``, an empty string.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
