"""Quality rules as a short-circuit cascade.

Every text gets its counts.  The remaining rules look at one trait each, and a text is rejected by
the first one it breaks, so their order decides how much is computed: each rule's cost and share of
rejections are measured on a sample, and rules run by rejections per cost.  The order changes no
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.llm.native import BLANKS, words_of
from staffcast.llm.storage import Steps

#: Texts on which costs and rejections are measured.
SAMPLE_ROWS = 2_000
FEWEST_WORDS = 50
#: A text fails when more than this percentage of its words lies in repeated 3-word windows.
MOST_REPEATED = 50

#: Rules that reject a text, over its counts and the text itself.
RULES: Mapping[str, Column | str] = {
    "symbols": "n_symbols > 0.1 * n_words",
    "duplicate_lines": "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2.5 * n_words or word_chars > 15 * n_words",
    "capitals": r"regexp_count(text, r'\p{Lu}') > 0.3 * word_chars",
    "exclamations": "length(text) - length(replace(text, '!', '')) > 0.2 * n_words",
    "digits": "regexp_count(text, '[0-9]') > 0.2 * word_chars",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Add word, character, symbol, line and repetition counts to ``docs(doc_id, text)``."""
    docs = docs.withColumn("words", words_of(F.col("text")))
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    docs = docs.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size("words") > 3, F.sort_array(hashes)).alias("grams"),
    )
    repeated = F.filter(
        "grams", lambda g, k: (g["h"] == F.get("grams", k + 1)["h"]) | ((k > 0) & (g["h"] == F.get("grams", F.greatest(k - 1, F.lit(0)))["h"]))
    )
    covered = F.flatten(F.transform(repeated, lambda g: F.array(g["i"], g["i"] + 1, g["i"] + 2)))
    return docs.select(
        "doc_id",
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _rule(rule: Column | str) -> Column:
    return F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))


def cascade_order(counted: DataFrame, rules: Mapping[str, Column | str]) -> list[str]:
    """Rule names by rejections per second on ``counted``, a small written table."""

    def timed(fails: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = counted.agg(F.avg(fails.cast("double"))).first()[0] or 0.0
        return share, time.perf_counter() - began

    timed(F.lit(False))  # the first run also reads the file for the first time
    idle = timed(F.lit(False))[1]
    worth = {}
    for name, rule in rules.items():
        share, seconds = timed(_rule(rule))
        worth[name] = share / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: (-worth[name], name))


def judge_quality(docs: DataFrame, rules: Mapping[str, Column | str] = RULES) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs(doc_id, text)``.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` words inside 3-word windows that occur twice or more.
    A text fails the base with fewer than 50 words or more than half of them repeated, and is kept
    if it passes the base and breaks no rule.  A null or empty text has no words and fails.
    Repeated rows are all judged; other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "quality")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = docs.count()
    sample = docs.sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=11)
    order = cascade_order(steps.write(text_counts(sample), "sample"), rules)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    verdict = F.when(failed, False)
    for name in order:
        verdict = verdict.when(_rule(rules[name]), False)
    return text_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), verdict.otherwise(True).alias("kept")
    )
