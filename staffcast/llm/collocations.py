"""Phrases whose words belong together, from a suffix tree cut off at four words.

The tree of all word sequences is never built as a whole.  Its suffixes, each cut off after
``DEPTH`` words, are partitioned vertically by the words they start with: by their first word, or,
where that word alone has more occurrences than a group may hold, by as many further words as it
takes to reach one that has not.  So every prefix fits into a group, groups fill up with many prefixes, and no table of prefixes is
needed beyond the few words above it.  Every group's subtree is built independently by sorting its
suffixes, and the count of a phrase is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps
from staffcast.llm.words import CHUNK, CODE, mix, prefix_sums, row_groups, span_hashes, text_buffers

#: Most words of a phrase, and fewest occurrences.
DEPTH, MIN_COUNT = 4, 30
TOP = 2000
#: A phrase goes when a longer one around it has at least this share (in percent) of its occurrences.
COVERED = 80
#: Occurrences in a group of prefixes, and the most that one prefix has.  The latter grows with the
#: largest corpora, so that no more than ``FREQUENT`` words ever exceed it.
GROUP, PREFIX, FREQUENT = 1 << 20, 1 << 20, 1 << 20
#: Parts in which the best phrases of a language are found before they meet.
PARTS = 64
_BREAK, _BLANK = ".,;:!?\n\x0b\x0c\r", " \t"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE, _ENDS_WORD = np.zeros(256, bool), np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in _BREAK]] = True
_ENDS_WORD[[ord(c) for c in _BREAK + _BLANK]] = True
_MIXERS = [np.uint64(pow(0x9E3779B97F4A7C15, 2 * k + 1, 1 << 64)) for k in range(DEPTH)]
WORDS = [f"w{k}" for k in range(DEPTH)]


def _chunks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of about ``CHUNK`` bytes that no word crosses."""
    start = 0
    while start < len(data):
        stop = min(start + CHUNK, len(data))
        while stop < len(data) and not _ENDS_WORD[data[stop]]:
            ends = np.flatnonzero(_ENDS_WORD[data[stop : stop + CHUNK]])
            stop = stop + int(ends[0]) if len(ends) else min(stop + CHUNK, len(data))
        yield data[start:stop]
        start = stop


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For parts of a batch ``(lang, text)``: lower-cased bytes, start, end and id of every word,
    the number of the piece it lies in, and the row the part starts at.

    An id stands for a word in one language.  Pieces are numbered through the batch.
    """
    langs = pc.fill_null(batch.column(0), "und").dictionary_encode()
    names, codes = text_buffers(langs.dictionary)
    names = np.array([span_hashes(prefix_sums(codes[a:b]), np.array([0]), np.array([b - a]))[0] for a, b in zip(names[:-1], names[1:])], np.uint64)
    tongue = mix(names)[langs.indices.to_numpy()] if batch.num_rows else names
    offsets, data = text_buffers(batch.column(1))
    piece = 0
    for row, stop in row_groups(offsets):
        group = data[offsets[row] : offsets[stop]]
        for text in [group] if len(group) <= CHUNK else _chunks(group):
            if not len(text):
                continue
            text = _LOWER[text]
            bounds = offsets[row : stop + 1] - offsets[row] if len(group) <= CHUNK else np.array([0, len(text)])
            inside = ~_ENDS_WORD[text]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            cuts = bounds[(bounds > 0) & (bounds < len(text))]
            first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
            start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
            owner = np.searchsorted(bounds, start, "right") - 1
            ids = np.maximum(mix(span_hashes(prefix_sums(text), start, end) ^ tongue[row + owner]), np.uint64(1))
            breaks = np.cumsum(_ENDS_PIECE[text])
            yield text, start, end, ids, piece + breaks[start] + owner, row
            # Parts of one long text go on with the piece that the last part ended in.
            piece += int(breaks[-1]) + len(bounds) - 2
        piece += 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = pc.fill_null(batch.column(0), "und").to_pylist()
        offsets, _ = text_buffers(batch.column(1))
        for text, start, end, ids, number, row in _words(batch):
            found, at, n = np.unique(ids, return_index=True, return_counts=True)
            data = text.tobytes()
            spelled = [data[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())]
            rows = row + np.searchsorted(offsets[row:] - offsets[row], start[at], "right") - 1
            yield pa.record_batch(
                [pa.array(found.view(np.int64)), pa.array([langs[r] for r in rows.tolist()], pa.string()), pa.array(spelled, pa.string()), pa.array(n)],
                ["id", "lang", "word", "n"],
            )


def _suffixes(ids: np.ndarray, number: np.ndarray, stop: int, heavy: np.ndarray) -> pa.RecordBatch:
    """Distinct suffixes of two words or more that start before ``stop``, each with its count and
    with how many of its words name its group."""
    columns, same = [ids], np.arange(len(ids)) < stop
    for k in range(1, DEPTH):
        same[-k:] = False
        same[:-k] &= number[k:] == number[:-k]
        after = np.zeros(len(ids), np.uint64)
        after[:-k] = np.where(same[:-k], ids[k:], np.uint64(0))
        columns.append(after)
    keep = columns[1] != 0
    columns = [c[keep] for c in columns]
    # The order only has to bring equal suffixes together, and suffixes with equal first words near each other.
    key = (columns[0] >> np.uint64(44) << np.uint64(44)) | (columns[1] >> np.uint64(44) << np.uint64(24)) | (mix(columns[2] * _MIXERS[0] + columns[3] * _MIXERS[1]) >> np.uint64(40))
    order = np.argsort(key)
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    columns = [c[first] for c in columns]
    named, light = np.full(len(first), DEPTH), np.zeros(len(first), bool)
    for k, column in enumerate(columns):
        place = np.minimum(np.searchsorted(heavy, column), max(len(heavy) - 1, 0))
        now = ~light & (heavy[place] != column if len(heavy) else True)
        named[now] = k + 1
        light |= now
    n = np.diff(np.append(first, len(order)))
    return pa.record_batch([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n * 8 + named)], [*WORDS, "n"])


def _cut_suffixes(batches: Iterator[pa.RecordBatch], heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids, number, shift = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in batches:
        following = shift
        for _, _, _, part, pieces, _ in _words(batch):
            if len(part):
                ids.append(part)
                number.append(pieces + shift)
                following = int(number[-1][-1]) + 1
            if sum(map(len, ids)) >= GROUP:
                ids, number = [np.concatenate(ids)], [np.concatenate(number)]
                stop = len(ids[0]) - DEPTH + 1
                yield _suffixes(ids[0], number[0], stop, heavy)
                ids, number = [ids[0][stop:]], [number[0][stop:]]
        shift = following
    ids, number = np.concatenate(ids), np.concatenate(number)
    if len(ids) >= DEPTH:
        yield _suffixes(ids, number, len(ids), heavy)
    elif len(ids):
        # Words of no piece fill up what is too short to cut suffixes from.
        fill = DEPTH - len(ids)
        yield _suffixes(np.append(ids, np.zeros(fill, np.uint64)), np.append(number, np.full(fill, -1)), len(ids), heavy)


def _subtree_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases and their leaf totals, from suffixes in order.

    A phrase is left out when it is whole here and rarer than asked for.  One that other groups, or
    the next batch, may go on counting comes with what it has so far.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        words = [batch.column(k).to_numpy() for k in range(DEPTH)]
        n, named = np.divmod(batch.column(DEPTH).to_numpy(), 8)
        new = np.zeros(len(n), bool)
        new[0] = True
        new[1:] = words[0][1:] != words[0][:-1]
        for depth in range(2, DEPTH + 1):
            new[1:] |= words[depth - 1][1:] != words[depth - 1][:-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            keep = (total >= MIN_COUNT) | (np.maximum.reduceat(named, first) > depth)
            keep[[0, -1]] = True
            keep &= words[depth - 1][first] != 0
            first = first[keep]
            columns = [w[first] if k < depth else np.zeros(len(first), np.int64) for k, w in enumerate(words)]
            yield pa.record_batch([*map(pa.array, columns), pa.array(total[keep])], [*WORDS, "n"])


def phrase_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``phrase, f``: every sequence of 2 to ``DEPTH`` word ids with at least ``MIN_COUNT`` occurrences."""
    total = words.agg(F.sum("n")).first()[0] or 0
    heavy = np.sort(np.array([r[0] for r in words.where(F.col("n") > max(PREFIX, total // FREQUENT)).select("id").collect()], np.int64).view(np.uint64))
    schema = ", ".join(f"{w} long" for w in WORDS) + ", n long"
    suffixes = docs.mapInArrow(lambda batches: _cut_suffixes(batches, heavy), schema)
    group = F.xxhash64("w0", *(F.when(F.col("n") % 8 > k, F.col(w)) for k, w in enumerate(WORDS) if k))
    suffixes = suffixes.repartition(total // GROUP + 1, group).sortWithinPartitions(*WORDS)
    counts = suffixes.mapInArrow(_subtree_counts, schema).groupBy(*WORDS).agg(F.sum("n").alias("f")).where(F.col("f") >= MIN_COUNT)
    return counts.select(F.filter(F.array(*WORDS), lambda w: w != 0).alias("phrase"), "f")


def _cuts(phrase: Column) -> Column:
    """All ways to cut a phrase in two."""
    return F.transform(F.sequence(F.lit(1), F.size(phrase) - 1), lambda k: F.struct(k.alias("k"), F.slice(phrase, F.lit(1), k).alias("head"), F.slice(phrase, k + 1, F.size(phrase) - k).alias("tail")))


def _inner(phrase: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    sizes = F.sequence(F.lit(2), F.size(phrase) - 1)
    return F.array_distinct(F.flatten(F.transform(sizes, lambda m: F.transform(F.sequence(F.lit(1), F.size(phrase) - m + 1), lambda i: F.slice(phrase, i, m)))))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of 2 to 4 words.

    ``docs(lang, text)`` is cut into pieces at ``.,;:!?`` and line breaks and those into words at
    blanks and tabs, with A-Z lower-cased.  A phrase occurs ``a`` times within pieces, at least 30,
    in ``n`` words of its language.  Cut in two, its parts occur ``l`` and ``r`` times, and the cut
    with the lowest ``floor(2000000 a / (l + r))`` gives its score.  A phrase inside a longer one
    that has 80 % of its occurrences is left out.  Ties go to more occurrences, then to the phrase
    in byte order.  A null language counts as ``und``; null and empty texts add nothing; repeated
    rows count again; other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "collocations")
    docs = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    words = docs.mapInArrow(_count_words, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    words = steps.write(words, "words")
    phrases = steps.write(phrase_counts(docs, words), "phrases")
    single = words.where(F.col("n") >= MIN_COUNT)
    counts = steps.write(phrases.union(single.select(F.array("id"), "n")), "counts")

    covered = phrases.where(F.size("phrase") > 2).select(F.explode(_inner(F.col("phrase"))).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("longer"))
    free = phrases.join(covered, "phrase", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("f"))).select("phrase", F.col("f").alias("a"))
    parts = free.select("phrase", "a", F.explode(_cuts(F.col("phrase"))).alias("cut")).select("phrase", "a", "cut.*")
    parts = parts.join(counts.select(F.col("phrase").alias("head"), F.col("f").alias("l")), "head").join(counts.select(F.col("phrase").alias("tail"), F.col("f").alias("r")), "tail")
    score = F.expr("cast(2000000 * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r) as long)")
    best = parts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    spelled = best.select("phrase", "a", "best", F.posexplode("phrase").alias("place", "id")).join(single.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("phrase", "a", "best").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rows = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for groups in (["lang", part], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return rows.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
