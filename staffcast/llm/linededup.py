"""Lines that many documents share: headers, footers, notices.

Lines travel as 128-bit hashes with their place.  The hashes are range-partitioned together with the
document, so a line that a third of all documents share still spreads over many tasks, and each
range is sorted by hash, document and position.  Streaming over that order, the first occurrence in
each document counts it once.  What comes back is not text but a bitmap of kept lines for each
document that loses any, run-length encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.native import BLANKS, lower_ascii
from staffcast.llm.storage import Steps

#: A line goes when at least so many documents hold it.
MIN_DOCUMENTS = 10
HASH = ["hash_a", "hash_b"]


def lines_of(text: Column) -> Column:
    """The lines of a text; one empty line for a null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_places(docs: DataFrame) -> DataFrame:
    """``hash_a, hash_b, doc_id, position, n_lines`` of every line that holds more than white space."""
    keys = F.transform(lines_of(lower_ascii(F.col("text"))), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashes = F.transform(keys, lambda key: F.when(key != "", F.struct(F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"))))
    lines = docs.select("doc_id", hashes.alias("hashes")).select("doc_id", F.size("hashes").alias("n_lines"), F.posexplode("hashes").alias("position", "hash"))
    return lines.where("hash is not null").select("hash.hash_a", "hash.hash_b", "doc_id", "position", "n_lines")


def kept_runs(lost: Column, n_lines: Column) -> Column:
    """Runs of kept lines ``(first, n)`` between the sorted positions of lost ones."""
    before, after = F.concat(F.array(F.lit(-1)), lost), F.concat(lost, F.array(n_lines))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("n")))
    return F.filter(runs, lambda run: run["n"] > 0)


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, n_lost, keep`` for every document that loses lines.

    ``keep`` is the bitmap of its kept lines as runs of ones: the first line (from 0) and how many
    follow each other.  A line's key is the line without white space at both ends, with A-Z
    lower-cased; a key of at least one character that ``min_documents`` documents or more hold is
    lost wherever it stands, also where one document repeats it.  ``docs(doc_id, text)`` may hold
    null and empty texts, which lose nothing; ``doc_id`` must be unique and not null.
    """
    steps = Steps(docs.sparkSession, "line_dedup")
    lines = steps.write(line_places(docs), "lines")
    place = [*HASH, "doc_id"]
    ordered = lines.select(*place, "position").repartitionByRange(*place).sortWithinPartitions(*place, "position")
    earlier = F.lag("position").over(Window.partitionBy(*place).orderBy("position"))
    firsts = ordered.withColumn("earlier", earlier).where("earlier is null")
    common = steps.write(firsts.groupBy(*HASH).agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select(*HASH), "common")
    lost = lines.join(common, HASH, "left_semi").groupBy("doc_id").agg(F.array_sort(F.collect_list("position")).alias("lost"), F.first("n_lines").alias("n_lines"))
    return steps.write(lost.select("doc_id", F.size("lost").alias("n_lost"), kept_runs(F.col("lost"), F.col("n_lines")).alias("keep")), "bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, and ``n_lines`` and ``n_lost`` added.

    A document without a bitmap keeps its text; a null text counts as one empty line and becomes
    an empty text.  Columns called ``n_lines`` or ``n_lost`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_lost")]
    # Bitmaps grow with the documents, so they always meet by a shuffle, and texts need no sorting for it.
    bitmaps = bitmaps.select(F.col("doc_id"), F.struct("n_lost", "keep").alias("line_bitmap")).hint("shuffle_hash")
    # The lines are bound to a lambda variable, so that the text is split once and not for each run.
    kept = F.get(F.transform(F.array(lines_of(F.col("text"))), lambda lines: F.flatten(F.transform("line_bitmap.keep", lambda run: F.slice(lines, run["first"] + 1, run["n"])))), 0)
    text = F.when(F.col("line_bitmap").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return docs.select(*others).join(bitmaps, "doc_id", "left").select(
        *(text.alias("text") if c == "text" else F.col(c) for c in others),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("line_bitmap.n_lost", F.lit(0)).cast("long").alias("n_lost"),
    )
