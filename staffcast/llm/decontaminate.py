"""Benchmark passages in documents: SimHash over item-sized windows.

Both sides are read as word 5-grams.  A window can only resemble an item if it shares a 5-gram with
one, so windows are placed where a document's 5-gram lines up with a benchmark's, and everywhere
between two such places that one item can span; each is as long as the item it lines up with.  A window's SimHash is compared with those of all items of its length
through a multi-index: the fingerprint is cut into 16 blocks of 4 bits, and by the pigeonhole
principle two fingerprints within the radius of each other have a block that differs in at most one
bit.  Candidates found that way are verified by the exact weighted similarity of their 5-grams,
each weighing as often as it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.native import lower_ascii, small_side, words_of
from staffcast.llm.storage import Steps

SHINGLE = 5
THRESHOLD = 0.75
BITS, BLOCK_BITS = 64, 4
#: At the threshold fingerprints differ in 11 of 64 bits on average; 24 is over four deviations more.
RADIUS = 24
#: Errors that the least damaged block of a pair within the radius can have.
BLOCK_ERRORS = RADIUS // (BITS // BLOCK_BITS)


def word_grams(words: Column, size: Column) -> Column:
    """Hashes of all runs of ``size`` words in order; none for a shorter text.

    The words are bound once to a lambda variable, so that no optimizer rule can move the splitting
    of the text into the loop.
    """

    def grams(w: Column) -> Column:
        last = F.size(w) - size
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.when(F.lit(k) < size, F.get(w, i + k)) for k in range(SHINGLE))))
        return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(F.array(words), grams), 0)


def _grams(df: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """``key, size, grams`` for each gram size."""
    df = df.select(key, words_of(lower_ascii(F.col("text"))).alias("words"))
    return reduce(DataFrame.union, (df.select(key, F.lit(n).alias("size"), word_grams(F.col("words"), F.lit(n)).alias("grams")) for n in sizes))


def simhash(gram: Column) -> Column:
    """Aggregate: bit j is set when most grams of the group have it set.

    Two counters share each sum, in its upper and lower half.
    """
    half, low = BITS // 2, (1 << 32) - 1
    sums = [F.sum(F.shiftrightunsigned(gram, j).bitwiseAND(F.lit((1 << 32) + 1))) for j in range(half)]
    bits = [F.when(2 * s.bitwiseAND(F.lit(low)) > F.count(gram), 1 << j).otherwise(0).cast("long") for j, s in enumerate(sums)]
    upper = [F.shiftleft(F.when(2 * F.shiftrightunsigned(s, 32) > F.count(gram), 1).otherwise(0).cast("long"), j + half) for j, s in enumerate(sums)]
    return reduce(Column.bitwiseOR, bits + upper)


def _profiles(grams: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint and weighted gram set of each key, of one row per gram.

    The n-th occurrence of a gram is an element of its own, so set sizes are sums of weights.
    """
    nth = F.row_number().over(Window.partitionBy(*keys, "gram").orderBy("gram"))
    return grams.withColumn("element", F.xxhash64("gram", nth)).groupBy(*keys).agg(simhash(F.col("gram")).alias("print"), F.collect_list("element").alias("elements"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, similarity``: the best match of each item in each document.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``.  Words are lower-cased (A-Z) runs of
    anything but ASCII white space.  A match has a weighted similarity of 0.75 or more to the whole
    item.  An item of one to four words is a single shingle of that size.  Null texts, and texts
    without words, match nothing; repeated items are all reported; other columns are ignored.
    ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "decontamination")
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).withColumn("words", words_of(lower_ascii(F.col("text"))))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    items = items.select(F.monotonically_increasing_id().alias("row"), "item_id", "size", word_grams(F.col("words"), F.col("size")).alias("grams"))
    items = steps.write(items.withColumn("length", F.size("grams")), "items")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    if not sizes:
        kind = benchmark.schema["item_id"].dataType.simpleString()
        return docs.select("doc_id").limit(0).selectExpr("doc_id", f"cast(null as {kind}) item_id", "0 start_word", "0 n_words", "0D similarity")

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lined = items.select("size", "length", F.posexplode("grams").alias("place", "gram"))
    lined = steps.write(lined.groupBy("size", "gram").agg(F.collect_set(F.struct("length", "place")).alias("places")), "grams")
    # The count comes first, so that no exploded row drags the whole array along, and the outer form
    # keeps Spark from filtering on the array's size, which would compute it twice.
    counted = _grams(docs, "doc_id", sizes).select("doc_id", "size", F.size("grams").alias("n"), "grams")
    hits = counted.select("doc_id", "size", "n", F.posexplode_outer("grams").alias("at", "gram"))
    hits = hits.join(small_side(lined), ["size", "gram"]).select("doc_id", "size", "n", "at", F.explode("places").alias("p"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("p.place"), F.col("n") - F.col("p.length")))
    starts = hits.select("doc_id", "size", F.col("p.length").alias("length"), start.alias("start")).distinct()
    following = F.lead("start").over(Window.partitionBy("doc_id", "size", "length").orderBy("start"))
    close = following - F.col("start") < F.col("length") + F.col("size") - 1
    starts = starts.withColumn("last", F.when(close, following - 1).otherwise(F.col("start")))
    starts = starts.select("doc_id", "size", "length", F.explode(F.sequence("start", "last")).alias("start"))
    starts = steps.write(starts, "starts")

    touched = docs.join(starts.select("doc_id").distinct(), "doc_id", "left_semi")
    windows = _grams(touched, "doc_id", sizes).join(starts, ["doc_id", "size"])
    windows = windows.select("doc_id", "size", "length", "start", F.explode_outer(F.slice("grams", F.col("start") + 1, F.col("length"))).alias("gram"))
    windows = steps.write(_profiles(windows, ["doc_id", "size", "length", "start"]), "windows")
    whole = _profiles(items.select("row", "item_id", "size", "length", F.explode("grams").alias("gram")), ["row", "item_id", "size", "length"])

    numbers = F.sequence(F.lit(0), F.lit(BITS // BLOCK_BITS - 1))
    near = [0, *(1 << k for k in range(BLOCK_BITS))] if BLOCK_ERRORS else [0]
    value = F.expr(f"cast(shiftrightunsigned(print, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} as int)")
    whole = steps.write(whole, "items_whole")
    index = whole.withColumn("block", F.explode(numbers)).withColumn("error", F.explode(F.array(*map(F.lit, near))))
    index = index.select("row", "size", "length", "block", value.bitwiseXOR(F.col("error")).alias("value"), F.col("print").alias("item_print"))
    window = ["doc_id", "size", "length", "start"]
    pairs = windows.select(*window, "print", F.explode(numbers).alias("block")).withColumn("value", value)
    pairs = pairs.join(small_side(steps.write(index, "index")), ["size", "length", "block", "value"])
    # A pair can meet in several blocks.  Its gram sets are fetched once, and only within the radius.
    pairs = pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*window, "row").distinct()
    pairs = steps.write(pairs, "pairs").join(windows.select(*window, "elements"), window)
    pairs = pairs.join(whole.select("row", "item_id", F.col("elements").alias("item_elements")), "row")
    common = F.size(F.array_intersect("elements", "item_elements"))
    similarity = common / (F.size("elements") + F.size("item_elements") - common)
    matches = pairs.withColumn("similarity", similarity).where(F.col("similarity") >= THRESHOLD)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), (F.col("length") + F.col("size") - 1).alias("n_words"))).alias("best")
    matches = matches.groupBy("doc_id", "row", "item_id").agg(best)
    return matches.select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.similarity")
