"""Packing documents into fixed-length training sequences.

Only the lengths of pieces matter for a packing, and they are integers up to the capacity, so the
whole corpus is planned on its histogram of lengths: a table of at most ``capacity`` rows whatever
the corpus holds.  The plan is a list of bin types, each a set of lengths and how many bins of it
to fill.  A best-fit start is improved by a local search that moves a piece, swaps one for one or
two for one between underfull bins whenever that raises the sum of squared fills, which empties
the least filled bins.  Spark counts the lengths, ranks the pieces of each length and looks up the
place that the plan has for each rank; the token ids themselves stay with their pieces and are
joined to the places at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps
from staffcast.llm.tokens import load_tokenizer

CAPACITY = 1024
END_OF_TEXT = 2
#: About how many pieces of one length are ranked in one group.
RANKED_TOGETHER = 20_000
#: About how many pieces, each with its ids, leave the tokenizer in one batch.
WRITTEN_TOGETHER = 4_096

Bins = Counter  # sorted tuple of lengths -> number of bins


def best_fit(histogram: dict[int, int], capacity: int) -> Bins:
    """Pack the longest lengths first, each into the fullest bin that still takes it."""
    bins: Bins = Counter()
    by_room: dict[int, list[tuple[int, ...]]] = {}
    rooms: list[int] = []

    def add(content: tuple[int, ...], count: int) -> None:
        room = capacity - sum(content)
        if content not in bins:
            if not by_room.setdefault(room, []):
                insort(rooms, room)
            by_room[room].append(content)
        bins[content] += count

    def take(content: tuple[int, ...], count: int) -> None:
        bins[content] -= count
        if not bins[content]:
            room = capacity - sum(content)
            del bins[content]
            by_room[room].remove(content)
            if not by_room[room]:
                rooms.remove(room)

    for length, left in sorted(histogram.items(), reverse=True):
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                add((length,) * each, left // each)
                left %= each
                continue
            content = by_room[rooms[at]][-1]
            each = min((capacity - sum(content)) // length, left)
            count = min(bins[content], left // each)
            take(content, count)
            add(content + (length,) * each, count)
            left -= each * count
    return bins


def _without(content: tuple[int, ...], *lengths: int) -> tuple[int, ...]:
    rest = list(content)
    for length in lengths:
        rest.remove(length)
    return tuple(rest)


class _Underfull:
    """Underfull bin types by what can be taken from them: one piece or two of a given total length."""

    def __init__(self, bins: Bins, capacity: int) -> None:
        self.bins, self.capacity = bins, capacity
        #: For one piece and for two: heaps of ``fill, bin, pieces`` by total length, and the least fill of each heap.
        self.heaps: tuple[dict, dict] = ({}, {})
        self.least = np.full((2, 2 * capacity + 1), capacity, np.int64)
        for content in bins:
            self.add(content)

    def add(self, content: tuple[int, ...]) -> None:
        fill = sum(content)
        if fill >= self.capacity:
            return
        counts = Counter(content)
        pairs = [(x, y) for x in counts for y in counts if x > y or (x == y and counts[x] > 1)]
        for kind, takes in enumerate(([(x,) for x in counts], pairs)):
            for take in takes:
                heappush(self.heaps[kind].setdefault(sum(take), []), (fill, content, take))
                self.least[kind, sum(take)] = min(self.least[kind, sum(take)], fill)

    def emptiest(self, kind: int, total: int, fuller: tuple[int, ...]) -> tuple | None:
        """The least filled bin that can give ``total`` to ``fuller`` and is no fuller itself."""
        heap, own, found = self.heaps[kind].get(total, []), [], None
        while heap and not found:
            if heap[0][1] not in self.bins:
                heappop(heap)
            elif heap[0][1] == fuller and self.bins[fuller] == 1:
                own.append(heappop(heap))
            else:
                found = heap[0]
        for entry in own:
            heappush(heap, entry)
        self.least[kind, total] = heap[0][0] if heap else self.capacity
        return found if found and found[0] <= sum(fuller) else None

    def exchange(self, fuller: tuple[int, ...]) -> tuple | None:
        """``gain, give, take, emptier`` of the move or swap that fills the bin most, or None if none does."""
        fill, best = sum(fuller), None
        room = self.capacity - fill
        for give in [(), *((x,) for x in sorted(set(fuller)))]:
            out = sum(give)
            for kind in (0, 1) if give else (0,):
                at = out + 1 + (best[0] if best else 0)
                for gain in np.flatnonzero(self.least[kind, at : out + room + 1] <= fill)[::-1] + at - out:
                    if found := self.emptiest(kind, out + int(gain), fuller):
                        best = int(gain), give, found[2], found[1]
                        break
        return best


def improve(bins: Bins, capacity: int) -> Bins:
    """Raise the sum of squared fills by exchanges between underfull bins until none helps.

    Stops as soon as no packing could have fewer bins.
    """
    bins = Counter(bins)
    fewest = -(-sum(sum(content) * n for content, n in bins.items()) // capacity)
    number = sum(bins.values())
    underfull = _Underfull(bins, capacity)
    changed = True
    while changed:
        changed = False
        for fuller in sorted((c for c in bins if sum(c) < capacity), key=sum, reverse=True):
            while number > fewest and fuller in bins and (found := underfull.exchange(fuller)):
                _, give, take, emptier = found
                count = bins[fuller] // 2 if fuller == emptier else min(bins[fuller], bins[emptier])
                for old in (fuller, emptier):
                    bins[old] -= count
                    if not bins[old]:
                        del bins[old]
                filled, rest = (tuple(sorted(c, reverse=True)) for c in (_without(fuller, *give) + take, _without(emptier, *take) + give))
                for new in filter(None, (filled, rest)):
                    if new not in bins:
                        underfull.add(new)
                    bins[new] += count
                number -= count * (not rest)
                fuller, changed = filled, True
    return bins


def slots(bins: Bins) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset``, sorted: where each rank of a length goes."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for content, count in sorted(bins.items(), reverse=True):
        offset = 0
        for length in content:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _tokenized(path: str, capacity: int, end: int):
    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end)).astype("<u4")
                n = len(ids)
                start = 0
                for piece, stop in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                    start = stop
                if len(rows) >= WRITTEN_TOGETHER:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)
                    rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and an end id, cut to size."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_tokenized(tokenizer, capacity, end), "doc_id long, piece int, start long, length long, ids binary")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into as few sequences of ``capacity`` tokens as the search finds.

    One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.  A document
    longer than a sequence is cut into full sequences and one shorter first piece; others stay
    whole.  A null text is an empty one and still takes its end id.  ``ids`` holds a piece's token
    ids as little-endian unsigned 32-bit integers, so a sequence is the ``ids`` of its pieces joined
    in the order of ``offset``.  Sequences are filled without gaps from offset 0.  Other columns are
    ignored; no rows give no rows.
    """
    steps = Steps(docs.sparkSession, "packing")
    pieces = tokenized_pieces(docs, tokenizer, capacity, end).withColumn("row", F.monotonically_increasing_id())
    pieces = steps.write(pieces, "pieces", compression="zstd")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = slots(improve(best_fit(histogram, capacity), capacity))

    groups = sum(histogram.values()) // RANKED_TOGETHER + 1
    keys = pieces.select("row", "doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = keys.withColumn("rank", rank).join(offsets, ["length", "part"])
    ranked = ranked.select("row", "length", (F.col("rank") + F.col("before")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            slot = table[np.searchsorted(starts, length << 44 | rank, "right") - 1]
            yield pa.record_batch([batch.column(0), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], ["row", "sequence_id", "offset"])

    # Only the places are hashed, which are small; a sort merge join would sort all ids.
    places = ranked.mapInArrow(placed, "row long, sequence_id long, offset long").hint("shuffle_hash")
    return pieces.join(places, "row").drop("row")
