"""The operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm import alignment, chat, collocations, decontaminate, html, linededup, neardup, packing, pii, quality, repeats, toxicity, urls

#: Host and path prefixes whose URLs are allowed or blocked outright.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learnt from: a third, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality cascade for every document."""
    return quality.judge_quality(read(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return neardup.near_duplicates(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: place and checksum of every piece."""
    packed = packing.pack(read(spark, folder, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of known entities and all places."""
    return pii.span_report(pii.find_personal_data(read(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the labels of a held-out third."""
    labels = read(spark, folder, "labels").where(~held_out())
    return toxicity.score_toxicity(read(spark, folder, "documents"), labels).withColumn("held_out", held_out())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_text(read(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page's URL, by rule or by its path template."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of what repeats earlier text in every document, and a digest of the rest."""
    cut = repeats.remove_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    return alignment.alignment_report(read(spark, folder, "documents"), tokenizer_path(), tokenizer_path(PIECE_MODEL))


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines that every document loses because many share them, and a digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = linededup.apply_bitmaps(docs, linededup.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", F.col("n_lost").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, folder, "documents"))


def conversation_transcripts(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their rendered transcripts."""
    return chat.transcript_digests(chat.render_conversations(chat.message_events(conversations)))
