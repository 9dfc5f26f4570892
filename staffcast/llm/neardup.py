"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

Two documents are linked when their sets of word 5-grams have a Jaccard similarity of 0.75 or
more.  Documents with equal sets form one class and only its first member is compared:

1. every class gets a MinHash signature, cut into bands; classes that agree on a band are
   candidates;
2. a first pass compares each candidate with the first class of its bucket only, which settles
   large groups of copies in linear work;
3. signatures are compared a few values at a time, and a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below a chosen miss probability;
4. the pairs left are verified on their full shingle sets;
5. while buckets still mix components, they compare their members with another leader each, picked
   at random: one row a member and round;
6. what is left outside the largest component of a bucket is compared with all of the bucket, in
   blocks of bounded size.

No pair that shares a bucket stays undecided.  What can be missed is a pair that shares no band
(about 5 in a million at exactly the threshold, fewer above) or that is pruned (at most the miss
probability for each step).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.llm.components import connected_components
from staffcast.llm.groups import sorted_groups
from staffcast.llm.native import small_side
from staffcast.llm.storage import Steps
from staffcast.llm.words import mix, word_hashes

SHINGLE = 5
THRESHOLD = 0.75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Signature values compared between two looks at the posterior.
BATCH = 16
MISS_PROBABILITY = 1e-6
#: Rounds of further leaders at most.  They end once a leader is linked with less than this share of
#: those it is compared with, as the last pass is the shorter way then.
LEADER_ROUNDS, LINKED_SHARE = 5, 0.1
#: About how many members, and how many shingles, a block of the last pass holds at most.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_PLACES = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For groups of rows: the first row and each row's sorted set of shingle hashes."""
    for row, words, first in word_hashes(column):
        n = len(words)
        grams = np.zeros(0, np.uint64)
        if n >= SHINGLE:
            grams = words[: n - SHINGLE + 1] * _PLACES[0]
            for k in range(1, SHINGLE):
                grams = grams + words[k : n - SHINGLE + 1 + k] * _PLACES[k]
            grams = mix(grams)
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE:
                sets.append(np.unique(grams[a : b - SHINGLE + 1]))
            elif b > a:
                whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([whole], np.uint64)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield row, sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` minima for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(x) for x in sets], np.int64)
            full = [x for x in sets if len(x)]
            keys = np.zeros((len(sets), 2), np.uint64)
            signatures: list[bytes | None] = [None] * len(sets)
            if full:
                places = np.flatnonzero(sizes)
                flat, starts = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
                keys[places, 0] = np.add.reduceat(mix(flat), starts)
                keys[places, 1] = np.add.reduceat(mix(flat ^ np.uint64(BANDS)), starts)
                for place, signature in zip(places.tolist(), _signatures(full)):
                    signatures[place] = signature.tobytes()
            yield pa.record_batch(
                [batch.column(0).slice(row, len(sets)), pa.array(sizes), *(pa.array(keys[:, k].view(np.int64)) for k in (0, 1)), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "key_a", "key_b", "signature"],
            )


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _matrix(batch.column(2)).astype(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for k in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        ids, sizes = (pa.array(np.repeat(batch.column(k).to_numpy(), BANDS)) for k in (0, 1))
        yield pa.record_batch([pa.array(keys.reshape(-1).view(np.int64)), ids, sizes], ["band", "doc_id", "n_shingles"])


@lru_cache
def fewest_matches(compared: int, threshold: float = THRESHOLD, miss: float = MISS_PROBABILITY) -> int:
    """Fewest equal values among ``compared`` that leave a pair in the race.

    With a uniform prior, the posterior probability of a similarity of at least t after m matches
    in n is the probability of at most m successes in n + 1 trials of chance t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _promising(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a[left], b[right]`` survive every look at the posterior."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for start in range(0, HASHES, BATCH):
        part = slice(start, start + BATCH)
        matches = matches + (a[left[alive], part] == b[right[alive], part]).sum(axis=1)
        keep = matches >= fewest_matches(start + BATCH)
        alive, matches = alive[keep], matches[keep]
    return alive


def _pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            every = np.arange(batch.num_rows)
            keep = _promising(_matrix(batch.column(2)), _matrix(batch.column(3)), every, every)
            yield batch.select([0, 1]).take(pa.array(keep))


def _crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each pair of blocks that form a promising pair across components.

    Rows marked ``apart`` are compared with all others.
    """
    for group in sorted_groups(batches, ["band", "x", "y"]):
        component, apart = group["component"].to_numpy(), group["apart"].to_numpy()
        rows, columns = np.flatnonzero(apart), np.flatnonzero(~apart)
        matrix, found = _matrix(group["signature"]), np.zeros(len(component), bool)
        for start in range(0, len(rows), 64):
            part = rows[start : start + 64]
            left, right = np.nonzero(component[part][:, None] != component[columns][None, :])
            left, right = part[left], columns[right]
            keep = _promising(matrix, matrix, left, right)
            found[left[keep]] = found[right[keep]] = True
        if found.any():
            yield from group.select(["band", "x", "y", "apart", "doc_id", "component"]).filter(pa.array(found)).combine_chunks().to_batches()


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the components of each pair of blocks, on full sets; one for each merger.

    All sets of a group are numbered together, so one pass over the numbers counts what a document
    has in common with every other.
    """
    for group in sorted_groups(batches, ["band", "x", "y"]):
        ids, component = group["doc_id"].to_numpy(), group["component"].to_numpy().copy()
        sets = [found for _, part in shingle_sets(group["text"]) for found in part]
        sizes = np.array([len(found) for found in sets])
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        own = np.zeros(len(number), np.int64)
        links = []
        for i in np.flatnonzero(group["apart"].to_numpy()):
            mine = number[starts[i] : starts[i + 1]]
            own[mine] = 1
            common = np.add.reduceat(own[number], starts[:-1])
            own[mine] = 0
            near = 100 * common >= round(100 * THRESHOLD) * (sizes[i] + sizes - common)
            for j in np.flatnonzero(near & (component != component[i])):
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    links.append((ids[i], ids[j]))
        if links:
            a, b = np.array(links).T
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [[s for _, part in shingle_sets(batch.column(k)) for s in part] for k in (2, 3)]
        keep = []
        for a, b in zip(*sets):
            common = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * common >= round(100 * THRESHOLD) * (len(a) + len(b) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _texts(docs: DataFrame, ids: DataFrame, steps: Steps, name: str) -> DataFrame:
    """The documents named in ``ids(doc_id)``, written."""
    ids = steps.write(ids.distinct(), f"{name}_ids")
    return steps.write(docs.join(small_side(ids), "doc_id", "left_semi"), f"{name}_texts")


def _mixed(placed: DataFrame) -> DataFrame:
    """The rows of buckets whose members lie in more than one component."""
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("band"), "band", "left_semi")


def _against_rest(placed: DataFrame) -> DataFrame:
    """Rows for comparing members apart from their bucket's largest component with all of the bucket.

    Members apart form blocks ``x``, all members blocks ``y``, and each pair of blocks is one group.
    A member is copied once for each block of members apart, so few of them cost one row a member.
    """
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    bands = sizes.groupBy("band").agg(F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES)).cast("int")

    bands = bands.select(
        "band", F.col("main.component").alias("main"), blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("xs"), blocks(F.col("n"), F.col("size")).alias("ys")
    )
    rows = placed.join(bands, "band")
    place = F.xxhash64("doc_id", "band")
    x, y = F.pmod(place, F.col("xs")).cast("int"), F.pmod(place, F.col("ys")).cast("int")
    everyone = rows.select("band", F.explode(F.sequence(F.lit(0), F.col("xs") - 1)).alias("x"), y.alias("y"), F.lit(False).alias("apart"), "doc_id", "component")
    apart = rows.where("component <> main").select("band", x.alias("x"), F.explode(F.sequence(F.lit(0), F.col("ys") - 1)).alias("y"), F.lit(True).alias("apart"), "doc_id", "component")
    return everyone.union(apart)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks that document.
    Words are lower-cased (A-Z) runs of anything but ASCII white space; a text of one to four
    words is one shingle.  A null text, or one without words, has no shingles, links with nothing
    and is kept.  Other columns are ignored.  ``doc_id`` must be unique and not null.
    """
    steps = Steps(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = steps.write(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, key_a long, key_b long, signature binary"), "sketches"
    )
    classes = steps.write(
        sketches.where("n_shingles > 0").groupBy("n_shingles", "key_a", "key_b").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    firsts = steps.write(
        sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "n_shingles", "signature"), "firsts"
    )

    def signed(pairs: DataFrame) -> DataFrame:
        a = firsts.select(F.col("doc_id").alias("a"), F.col("signature").alias("signature_a"))
        b = firsts.select(F.col("doc_id").alias("b"), F.col("signature").alias("signature_b"))
        return pairs.join(a, "a").join(b, "b").select("a", "b", "signature_a", "signature_b")

    bands = firsts.mapInArrow(_bands, "band long, doc_id long, n_shingles long")
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    buckets = steps.write(bands.join(leaders, "band"), "buckets")
    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are near copies."""
        pairs = steps.write(signed(pairs).mapInArrow(_pruned, "a long, b long"), f"{name}_pairs")
        texts = _texts(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), steps, name)
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return steps.write(both.mapInArrow(_verified, "a long, b long"), f"{name}_links")

    links = linked(buckets.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct(), "first")
    found = connected_components(links, steps, "first")
    placed = buckets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    placed, stars = steps.write(_mixed(placed), "placed_0"), found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    more = []
    for turn in range(LEADER_ROUNDS):
        leader = F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", F.lit(turn))).alias("leader")
        pairs = placed.join(placed.groupBy("band").agg(leader), "band").where("component <> leader.component")
        pairs = steps.write(pairs.select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"), "component", "leader.component").toDF("a", "b", "old", "new").distinct(), f"leaders_{turn}")
        links = linked(pairs.select("a", "b"), f"round_{turn}")
        more.append(links)
        # A component moves to one it is linked to.  That keeps equal names connected, which is all
        # that the next rounds need; the links themselves are joined up at the end.
        moves = pairs.join(links, ["a", "b"]).groupBy(F.col("old").alias("component")).agg(F.min("new").alias("new"))
        moves = steps.write(moves, f"moves_{turn}")
        placed = placed.join(moves, "component", "left").select("band", "doc_id", "n_shingles", F.coalesce("new", "component").alias("component"))
        placed = steps.write(_mixed(placed), f"placed_{turn + 1}")
        if links.count() <= LINKED_SHARE * pairs.count():
            break

    members = _against_rest(placed).join(firsts.select("doc_id", "signature"), "doc_id").select("band", "x", "y", "apart", "doc_id", "component", "signature")
    blocks = ["band", "x", "y"]
    members = members.repartition(*blocks).sortWithinPartitions(*blocks)
    members = steps.write(members.mapInArrow(_crossing, "band long, x int, y int, apart boolean, doc_id long, component long"), "members")
    if not members.isEmpty():
        members = members.join(_texts(docs, members.select("doc_id"), steps, "rest"), "doc_id").select(*blocks, "apart", "doc_id", "component", "text")
        members = members.repartition(*blocks).sortWithinPartitions(*blocks)
        more.append(steps.write(members.mapInArrow(_linked, "a long, b long"), "rest_links"))
    if more:
        found = connected_components(reduce(DataFrame.union, more, stars), steps, "all")

    classes = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "n_shingles", "key_a", "key_b", F.coalesce("component", "first_id").alias("component_id")
    )
    out = sketches.drop("signature").join(classes, ["n_shingles", "key_a", "key_b"], "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
