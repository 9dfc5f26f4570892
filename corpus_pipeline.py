"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``, works on all documents
that the stage before it kept, and returns documents with the columns it got; the last returns
packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm import decontaminate, neardup, packing, pii, queries, toxicity
from staffcast.llm.storage import Steps


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = queries.read(spark, folder, "labels").where(~queries.held_out())
    rejected = toxicity.score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.contaminated(docs, queries.read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the table between them."""
    steps = Steps(spark, "corpus")
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = steps.write(stage(spark, docs, folder), name)
    return docs
