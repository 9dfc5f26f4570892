"""Toxicity scores from boosted trees over a few dense features.

Words typical of toxic texts are learnt from labelled examples, as whole words and as word
beginnings, which also catches inflected forms.  A text is then described by how densely it uses
them, how often next to a second-person word, and by its shares of capitals, exclamation marks and
obfuscated words.  Gradient-boosted trees turn that into a raw score, and an isotonic regression on
examples held back from the trees makes it a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps

#: Most labelled texts used to fit; beyond it, a sample by the hash of their ids.
TRAINING_ROWS = 20_000
#: Most entries of the lexicon; the clearest ones stay.
LEXICON_SIZE = 5_000
STEMS = (4, 5, 6)
REJECT_FROM = 0.7
#: Words that address the reader, in English, German, Spanish and French.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tú tu ti te tus usted ustedes vosotros vous votre vos toi ton ta tes".split()
)
#: Words on either side of a lexicon word in which a second-person word counts.
NEAR = 3
#: Letters that digits and signs stand for in obfuscated words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil", "*._-")
FEATURES = ["hits", "density", "aimed", "capitals", "exclaimed", "obfuscated"]
_OBFUSCATED = re.compile(r"[^\W\d_][*@$!|._0-9]+[^\W\d_]")
_TRIM = re.compile(r"^[\W_]+|[\W_]+$")
_LISTED, _PERSON, _CAPITAL, _EXCLAIMED, _DISGUISED = 1, 2, 4, 8, 16
_CACHE = 300_000


def word_units(word: str) -> list[str]:
    """The word and its beginnings as lexicon entries; a beginning ends in ``*``."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def plain_word(word: str) -> str:
    bare = _TRIM.sub("", word)
    return (bare.translate(DISGUISES) if _OBFUSCATED.search(bare) else bare).lower()


class WordKinds(dict):
    """Maps a word as written to its kinds as bits, remembering those seen."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain = plain_word(word)
        kinds = _LISTED * any(unit in self.lexicon for unit in word_units(plain)) | _PERSON * (plain in SECOND_PERSON)
        kinds |= _CAPITAL * (len(plain) > 1 and word.isupper()) | _EXCLAIMED * ("!" in word) | _DISGUISED * bool(_OBFUSCATED.search(_TRIM.sub("", word)))
        if len(self) >= _CACHE:
            self.clear()
        self[word] = kinds
        return kinds


def text_features(text: str, kinds: WordKinds) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    flags = np.frombuffer(bytes(map(kinds.__getitem__, words)), np.uint8)
    hits = np.flatnonzero(flags & _LISTED)
    persons = np.concatenate([[0], np.cumsum((flags & _PERSON) > 0)])
    aimed = persons[np.minimum(hits + NEAR + 1, len(flags))] > persons[np.maximum(hits - NEAR, 0)]
    shares = [np.count_nonzero(flags & kind) / len(flags) for kind in (_CAPITAL, _EXCLAIMED, _DISGUISED)]
    return [math.log1p(len(hits)), len(hits) / len(flags), np.count_nonzero(aimed) / len(flags), *shares]


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id`` and the features of every ``docs(doc_id, text)``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(lexicon)
        for batch in batches:
            table = np.array([text_features(t.as_py() or "", kinds) for t in batch.column(1)], float).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column(0), *(pa.array(table[:, k]) for k in range(len(FEATURES)))], ["doc_id", *FEATURES])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each unit occurs, summed for a partition."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({u for word in set((text or "").split()) if (plain := plain_word(word)) for u in word_units(plain)})
    units = list(counts[1])  # others can never enter the lexicon
    yield pa.record_batch(
        [pa.array(units, pa.string()), pa.array([counts[1][u] for u in units], pa.int64()), pa.array([counts[0][u] for u in units], pa.int64())],
        ["unit", "toxic_texts", "other_texts"],
    )
    rest = [u for u in counts[0] if u not in counts[1]]
    yield pa.record_batch([pa.array(rest, pa.string()), pa.array([0] * len(rest), pa.int64()), pa.array([counts[0][u] for u in rest], pa.int64())], ["unit", "toxic_texts", "other_texts"])


def learn_lexicon(examples: DataFrame) -> frozenset[str]:
    """Units of ``examples(text, toxic)`` found mostly in toxic texts, and more often than chance.

    The chance of such counts, by the Chernoff bound, must be below one in the number of units.
    """
    counts = examples.select("text", "toxic").mapInArrow(_unit_counts, "unit string, toxic_texts long, other_texts long")
    counts = counts.groupBy("unit").agg(F.sum("toxic_texts").alias("t"), F.sum("other_texts").alias("c"))
    base = examples.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return frozenset()
    n = F.col("t") + F.col("c")
    surprise = F.col("t") * F.log(F.col("t") / n / base) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / n / (1 - base))).otherwise(0)
    counts = counts.withColumn("units", F.lit(counts.count())).where("t > c").withColumn("surprise", surprise)
    clear = counts.where("surprise > ln(units)").orderBy(F.desc("surprise"), "unit").limit(LEXICON_SIZE)
    return frozenset(r["unit"] for r in clear.select("unit").collect())


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` are the examples to learn from; rows with a null are ignored.
    ``score`` is the probability of the label 1, and ``predicted`` is 1 from 0.7 on.  A null text
    counts as empty, has no conspicuous words and is scored like any text without them.  Without
    examples of both classes every score is 0.  Repeated rows are all scored; other columns are
    ignored.
    """
    steps = Steps(docs.sparkSession, "toxicity")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    examples = docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
    examples = steps.write(examples.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))), "examples")
    if {r[0] for r in examples.select("toxic").distinct().collect()} != {0, 1}:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    # An example's own words must not have put themselves into the lexicon that describes it.
    halves = [examples.where("part % 2 = 0"), examples.where("part % 2 = 1")]
    described = [with_features(half, learn_lexicon(other)) for half, other in (halves, halves[::-1])]
    described = described[0].union(described[1]).join(examples.select("doc_id", "toxic", "part"), "doc_id")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    described = steps.write(vectors.transform(described).select("features", F.col("toxic").cast("double").alias("toxic"), "part"), "described")
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=12, stepSize=0.3, seed=5).fit(described.where("part < 7"))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    scale = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw(described.where("part >= 7")).select("raw", "toxic"))
    features = vectors.transform(with_features(docs, learn_lexicon(examples)))
    scored = scale.transform(raw(features).select("doc_id", "raw"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
