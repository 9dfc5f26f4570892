"""Repeated passages: a depth-limited radix sort over sampled suffixes.

A passage of ``DEPTH`` bytes is removed wherever it also starts earlier.  Finding those passages
means sorting suffixes by their first ``DEPTH`` bytes, most significant digit first, and only
groups that still hold several suffixes need their next digit:

* first digit: ``DIGIT`` bytes at sampled positions.  In every window of ``DEPTH`` bytes the
  position with the smallest hash of its next ``DIGIT`` bytes is sampled, so equal windows sample
  the same place, and about one position in thirty is sorted;
* second digit: all bytes covered by the windows that share the sampled position.  Suffixes that
  agree on it repeat each of those windows, and the first one stands for all;
* last digit: for first digits followed by different second ones (the edges of shared passages),
  the windows themselves.

Groups of equal windows at the end are exactly the repeated ones.  Groups are aggregates joined
back on their keys, and the members of a large one are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps
from staffcast.llm.words import CHUNK, CODE, mix, prefix_sums, row_groups, span_hashes, text_buffers

DEPTH = 100
DIGIT = 40
#: Positions in one window where the first digit can start.
CHOICES = DEPTH - DIGIT + 1
#: Groups with more than one in ``HOT`` samples are dealt over ``SPREAD`` tasks.
HOT, SPREAD = 500, 64
_PLACE = np.uint64((1 << 21) - 1)
_STEP = [np.uint64(pow(0x9E3779B97F4A7C15, 1 << k, 1 << 64)) for k in range(6)]


def _first_digits(data: np.ndarray) -> np.ndarray:
    """Hashes of the ``DIGIT`` bytes from each position on, by doubling: 40 = 32 + 8."""
    runs = CODE[data]
    short = runs
    for k in range(5):
        runs = runs[: -(1 << k)] * _STEP[k] + runs[1 << k :]
        if k == 2:
            short = runs
    n = len(data) - DIGIT + 1
    return mix(runs[:n] * _STEP[3] + short[32 : 32 + n])


def _sampled(data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First digit, first and last window start of each sampled position.

    ``room`` holds the bytes left in its text from each position on.
    """
    if len(data) < DEPTH:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    digits = _first_digits(data)
    low = (digits & ~_PLACE) | np.arange(len(digits), dtype=np.uint64)
    width = 1
    while width * 2 <= CHOICES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    n = len(data) - DEPTH + 1
    place = (np.minimum(low[:n], low[CHOICES - width : CHOICES - width + n]) & _PLACE).astype(np.int64)
    starts = np.flatnonzero(room[:n] >= DEPTH)
    if not len(starts):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    place = place[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return digits[place[first]], starts[first], starts[last]


def _chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Bytes, the row of each text, text bounds, and the place of the first byte in its text.

    A text longer than a chunk comes in pieces that overlap by one window less a byte, so each
    window lies in exactly one piece.
    """
    offsets, data = text_buffers(column)
    for row, stop in row_groups(offsets):
        text = data[offsets[row] : offsets[stop]]
        if len(text) <= CHUNK:
            yield text, np.arange(row, stop), offsets[row : stop + 1] - offsets[row], 0
        else:
            for start in range(0, len(text) - DEPTH + 1, CHUNK):
                piece = text[start : start + CHUNK + DEPTH - 1]
                yield piece, np.array([row]), np.array([0, len(piece)]), start


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for data, rows, bounds, shift in _chunks(batch.column(1)):
            sizes = np.diff(bounds)
            room = np.repeat(bounds[1:], sizes) - np.arange(len(data))
            digit, first, last = _sampled(data, room)
            if len(first):
                owner = rows[np.searchsorted(bounds, first, "right") - 1]
                begin = bounds[np.searchsorted(bounds, first, "right") - 1]
                rest = span_hashes(prefix_sums(data), first, last + DEPTH)
                yield pa.record_batch(
                    [
                        pa.array(digit.view(np.int64)),
                        pa.array(rest.view(np.int64)),
                        pa.array(ids[owner]),
                        pa.array(((first - begin + shift) << 8) | (last - first)),
                    ],
                    ["digit", "rest", "doc_id", "place"],
                )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of edge samples, of whose places each row lists those of one text."""
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        for row in range(batch.num_rows):
            places = np.array(batch.column(2)[row].values)
            first, count = places >> 8, (places & 255) + 1
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            text = data[offsets[row] : offsets[row + 1]]
            for low in range(0, len(text), CHUNK):
                inside = (start >= low) & (start < low + CHUNK)
                if inside.any():
                    at = start[inside]
                    window = span_hashes(prefix_sums(text[low : low + CHUNK + DEPTH]), at - low, at - low + DEPTH)
                    owner = np.full(len(at), batch.column(0)[row].as_py())
                    yield pa.record_batch([pa.array(window.view(np.int64)), pa.array(owner), pa.array(at << 8)], ["window", "doc_id", "place"])


def _join_groups(samples: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Samples with what is known about their group, from a written table ``groups(*keys, n, ...)``.

    A group that holds more than one in ``HOT`` samples, of which there are fewer than ``HOT``, is
    dealt over ``SPREAD`` tasks.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    name = F.xxhash64(*keys)
    hot = name.isin([r[0] for r in groups.where(F.col("n") * HOT > total).select(name).collect()])
    share = F.when(hot, F.pmod(F.xxhash64("doc_id", "place"), F.lit(SPREAD))).otherwise(F.lit(0)).cast("int")
    shares = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return samples.withColumn("share", share).join(groups.drop("n").withColumn("share", F.explode(shares)), [*keys, "share"]).drop("share")


def _shared(samples: DataFrame, digit: str, steps: Steps, name: str) -> DataFrame:
    """The samples whose digit occurs more than once."""
    counts = samples.groupBy(digit).agg(F.count("*").alias("n")).where("n > 1")
    return _join_groups(samples, steps.write(counts, name), [digit])


def _groups(samples: DataFrame, digits: list[str]) -> DataFrame:
    """First place and size of each group of samples that agree on all digits."""
    return samples.groupBy(*digits).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))


def _later(samples: DataFrame, groups: DataFrame, digits: list[str]) -> DataFrame:
    """Place of each sample that is not the first of its group."""
    rows = _join_groups(samples, groups.where("n > 1"), digits)
    return rows.where(F.struct("doc_id", "place") > F.col("first")).select("doc_id", "place")


def repeated_spans(docs: DataFrame, steps: Steps) -> DataFrame:
    """``doc_id, places``: stretches of window starts whose windows also start earlier.

    A place packs the first start (above the low 8 bits) and how many starts follow it.
    """
    samples = docs.mapInArrow(_samples, "digit long, rest long, doc_id long, place long")
    samples = steps.write(_shared(samples, "digit", steps, "digits"), "samples")
    groups = steps.write(_groups(samples, ["digit", "rest"]), "groups")
    later = steps.write(_later(samples, groups, ["digit", "rest"]), "repeats")

    edges = _shared(groups.select("digit", "first.doc_id", "first.place"), "digit", steps, "edge_digits")
    edges = steps.write(edges.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "edges")
    windows = docs.join(edges, "doc_id").select("doc_id", "text", "places")
    windows = steps.write(windows.mapInArrow(_windows, "window long, doc_id long, place long"), "windows")
    shared = steps.write(_groups(windows, ["window"]).where("n > 1"), "shared_windows")
    return later.union(_later(windows, shared, ["window"])).groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        out: dict[str, list] = {"n_bytes": [], "spans": [], "kept": []}
        for row in range(batch.num_rows):
            text = data[offsets[row] : offsets[row + 1]]
            places = batch.column(2)[row]
            places = np.sort(np.array(places.values)) if places.is_valid else np.zeros(0, np.int64)
            start = places >> 8
            end = np.maximum.accumulate(start + (places & 255) + DEPTH) if len(places) else start
            new = np.ones(len(start), bool)
            new[1:] = start[1:] > end[:-1]
            first = np.flatnonzero(new)
            start, end = start[first], end[np.append(first[1:], len(end)) - 1] if len(first) else end
            kept = [text[a:b].tobytes() for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)])]
            out["n_bytes"].append(len(text))
            out["spans"].append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
            out["kept"].append(b"".join(kept))
        spans = pa.array(out["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.record_batch([batch.column(0), pa.array(out["n_bytes"], pa.int64()), spans, pa.array(out["kept"], pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs(doc_id, text)``.

    ``spans`` are the maximal removed byte ranges ``(start, end)`` in order, and ``kept`` holds the
    remaining bytes.  A byte goes when some string of 100 bytes that covers it also starts at an
    earlier place: in a document with a smaller id, or earlier in the same one.  Strings are judged
    on the texts as given, may overlap, and never cross documents.  Null and empty texts and texts
    under 100 bytes lose nothing.  Other columns are ignored.  ``doc_id`` must be unique and not
    null.
    """
    steps = Steps(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = steps.write(repeated_spans(docs, steps), "spans")
    both = docs.join(spans, "doc_id", "left").select("doc_id", "text", "places")
    return both.mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
