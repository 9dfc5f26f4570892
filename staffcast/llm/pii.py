"""Personal data: patterns for known kinds, and identifiers discovered from their contexts.

Known kinds are matched by pattern and validated.  Those matches are the seeds of a bootstrap over
the corpus: the words or labels in front of seeds become lexical patterns, and whatever else looks
like an identifier behind the same patterns becomes a candidate.  Patterns and candidates score
each other over a graph for a few rounds, and all mentions behind a pattern of high confidence are
reported as further spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.native import bound, running
from staffcast.llm.storage import Steps

#: A match starts where the run of its first characters starts, or where the last match ended:
#: other starts inside a run fail with it, and skipping them keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters without which a kind cannot occur; texts lacking them are not searched.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
FOUND = "other"
#: Something written like an identifier: an international number, or a run with a digit or an @.
VALUE = r"[\"']?(?:\+[0-9][\x20().0-9-]+[0-9]|(?=\S*[0-9@])[A-Za-z0-9._+/@-]{6,}+)"
#: A word, or a label such as ``name=``, with such a value behind it.
MENTION = r"(?<!\S)(?:[^\s0-9=:]{1,30}[=:]|[^\s0-9]{2,30}[\x20\t]{1,3})" + VALUE
#: Code points in a block of text.
BLOCK = 256
#: Digits a candidate needs to look like an identifier rather than a word, a year or a version.
DIGITS = 5
ROUNDS = 5
CONFIDENT = 0.9
#: Distinct seeds or confident instances that a pattern needs, and doubtful instances added to each by smoothing.
SUPPORT, DOUBT = 5, 0.5


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right as ``start, end`` (code points) and ``match``."""
    empty = F.array().cast("array<struct<start: int, end: int, match: string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    # A match starts behind all earlier matches and all gaps up to its own.
    sizes = F.zip_with(gaps, found, lambda gap, match: gap + F.coalesce(F.length(match), F.lit(0)))

    def spans(pair: Column) -> Column:
        ends = F.zip_with(running(pair["sizes"], lambda a, b: a + b), pair["sizes"], lambda before, size: before + size)
        ends = F.slice(ends, F.lit(1), F.size(pair["found"]))
        return F.zip_with(ends, pair["found"], lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    return F.when(text.rlike(pattern), bound(F.struct(sizes.alias("sizes"), found.alias("found")), spans)).otherwise(empty)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda span: _valid(kind, span["match"]))


def _tagged(kind: str) -> Column:
    return F.transform(kind, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def _listed(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def known_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, an array of spans per known kind, and ``mentions`` of possible identifiers."""
    text = F.coalesce("text", F.lit(""))
    columns = []
    for kind, pattern in PATTERNS.items():
        spans = located(text, pattern)
        if kind in NEEDED:
            spans = F.when(F.contains(text, F.lit(NEEDED[kind])), spans)
        columns.append(F.coalesce(spans, F.array()).alias(kind))
    docs = docs.select("doc_id", *columns, F.when(text.rlike("[0-9@]"), located(text, MENTION)).alias("mentions"))
    return docs.select("doc_id", *(_checked(k).alias(k) for k in PATTERNS), "mentions")


def _contexts(found: DataFrame, steps: Steps) -> DataFrame:
    """``pattern, value, seed`` and place of every mention; a mention of a known entity is a seed."""
    mentions = found.select("doc_id", F.explode("mentions").alias("m"))
    value = F.regexp_extract("m.match", f"{VALUE}$", 0)
    rows = mentions.select("doc_id", F.col("m.end").alias("end"), value.alias("value"), F.expr("m.match").alias("match"))
    rows = rows.withColumn("start", F.col("end") - F.length("value"))
    rows = rows.withColumn("pattern", F.lower(F.btrim(F.expr("left(match, length(match) - length(value))"), F.lit(" \t")))).drop("match")
    known = found.select("doc_id", F.explode(F.concat(*PATTERNS)).alias("k")).select("doc_id", F.col("k.start").alias("start"), F.col("k.end").alias("end"))
    # Read in order, a mention overlaps a known entity if one before it ends later than it starts,
    # or one behind it starts before it ends.
    text, is_known = Window.partitionBy("doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow), F.col("pattern").isNull()
    reached = F.max(F.when(is_known, F.col("end"))).over(text.orderBy("start"))
    ahead = F.min(F.when(is_known, F.col("start"))).over(text.orderBy(F.desc("start")))
    both = rows.unionByName(known, allowMissingColumns=True).withColumn("reached", reached).withColumn("ahead", ahead).where("pattern is not null")
    both = both.withColumn("seed", F.coalesce(F.col("reached") > F.col("start"), F.lit(False)) | F.coalesce(F.col("ahead") < F.col("end"), F.lit(False)))
    both = both.where(F.col("seed") | (F.length(_digits(F.col("value"))) >= DIGITS))
    return steps.write(both.select("doc_id", "start", "end", "pattern", "value", "seed"), "contexts")


def confident_patterns(contexts: DataFrame, steps: Steps, rounds: int = ROUNDS) -> DataFrame:
    """Patterns whose instances are identifiers, by scores passed between patterns and instances.

    An instance's confidence is 1 for seeds, else that of at least one of its patterns being right;
    a pattern's is the smoothed mean over its distinct instances.  Instances of high confidence
    support further patterns in the next round just as seeds do, so patterns are learnt from found
    identifiers too.
    """
    edges = steps.write(contexts.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "edges")
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    for turn in range(rounds):
        support = F.count_if(F.col("trust") >= CONFIDENT)
        patterns = scored.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + DOUBT)).alias("confidence"), support.alias("support"))
        patterns = steps.write(patterns.where(F.col("support") >= SUPPORT), f"patterns_{turn}")
        doubts = F.sum(F.log(1 - F.least("confidence", F.lit(0.999))))
        values = edges.join(patterns, "pattern").groupBy("value").agg((1 - F.exp(doubts)).alias("belief"))
        scored = edges.join(values, "value", "left").withColumn("trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0))))
    return patterns.where(F.col("confidence") >= CONFIDENT).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, spans per kind (``email, ip, card, phone, other``) for every row of ``docs(doc_id, text)``.

    Spans are ``start, end, match`` in code points, end exclusive, sorted.  Matches of a known kind
    are leftmost and do not overlap; one that fails its check (octets up to 255, Luhn, number of
    digits) is dropped.  ``other`` holds discovered identifiers, none of which overlaps a known one.
    A null text has no spans; other columns are ignored.  ``doc_id`` must be unique and not null.
    """
    steps = Steps(docs.sparkSession, "personal_data")
    found = steps.write(known_entities(docs.select("doc_id", F.col("text").cast("string").alias("text"))), "known")
    contexts = _contexts(found, steps)
    trusted = confident_patterns(contexts, steps)
    others = contexts.where("not seed").join(trusted, "pattern").groupBy("doc_id")
    others = others.agg(F.sort_array(F.collect_set(F.struct("start", "end", F.col("value").alias("match")))).alias(FOUND))
    return found.drop("mentions").join(others, "doc_id", "left").withColumn(FOUND, F.coalesce(FOUND, F.array()))


def span_report(found: DataFrame) -> DataFrame:
    """Counts of known entities, a digest of their places, and all places as text."""
    base = F.concat(*(_listed(F.col(k), k) for k in PATTERNS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, _listed(F.col(FOUND), FOUND)), ",").alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[email]``.

    Overlapping spans of several kinds are replaced as one, named after the first.  Null texts stay
    null and all columns are kept.
    """
    spans = find_personal_data(docs).select("doc_id", F.sort_array(F.concat(*map(_tagged, (*PATTERNS, FOUND)))).alias("spans")).where(F.size("spans") > 0)
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(spans, "doc_id", "left")
    # The text is read in blocks, as a place in a long text is slow to reach from its start.
    blocks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def part(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        return F.substring(F.array_join(F.slice("blocks", first + 1, F.ceil(end / BLOCK).cast("int") - first), ""), start % BLOCK + 1, end - start)

    rows = rows.withColumn("blocks", F.when(F.col("spans").isNotNull(), blocks))
    reached = running(F.transform("spans", lambda span: span["end"]), lambda a, b: F.greatest(a, b))
    rows = rows.withColumn("spans", F.zip_with("spans", reached, lambda span, before: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), before.alias("before"))))
    fresh = F.transform(F.filter("spans", lambda s: s["start"] >= s["before"]), lambda s: F.concat(part(s["before"], s["start"]), F.lit("["), s["kind"], F.lit("]")))
    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    text = F.concat(F.array_join(fresh, ""), bound(last, lambda end: part(end, F.length("row.text"))))
    return rows.select(*[F.coalesce(text, "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
