"""URL filtering by rules and by a tree of path templates.

Rules decide the URLs they fit.  Those decisions are labelled examples for all others: each host's
paths form a tree, and segments that vary from URL to URL become wildcards.  From the root down,
sibling branches whose labelled shares do not differ significantly are merged, and every branch's
share of allowed examples is smoothed towards that of the branch above it.  So a template without
examples is judged like what surrounds it, and one is rejected when its smoothed share is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps

#: A node's children are variable when at least this share of its URLs has a segment of its own.
VARIABLE_SHARE = 0.3
#: Siblings are merged while the difference of their shares stays under this many standard errors.
MERGE_ERRORS = 2.0
#: Smoothing: as many examples with the share of the branch above are added to every branch.
PRIOR_WEIGHT = 4.0
REJECT_BELOW = 0.25


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and the path up to a query or fragment; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting ``(verdict, host, path)`` rule as a struct of ``rule, verdict``, or null.

    A rule fits its host and its subdomains when the URL's path starts with the rule's.
    """
    cases = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule: string, verdict: string>")


def path_templates(urls: DataFrame, steps: Steps) -> DataFrame:
    """Add ``template`` to ``urls(host, path, ...)``: the segments of the path, variable ones as ``*``.

    A level is generalised in one pass over all hosts.  What follows a place that only one distinct
    path reaches tells nothing, so it stays as it is and the passes end where paths stop branching.
    """
    urls = urls.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.array().cast("array<string>"))
    level = 0
    while True:
        segment = F.get("segments", F.lit(level))
        paths = urls.where(segment.isNotNull()).groupBy("host", "template", "segments").agg(F.count("*").alias("n"))
        branches = paths.groupBy("host", "template", segment.alias("segment")).agg(F.sum("n").alias("n"), F.count("*").alias("paths"))
        branches = branches.groupBy("host", "template").agg(F.count("*").alias("children"), F.sum("n").alias("n"), F.sum("paths").alias("paths")).where("paths > 1")
        branches = steps.write(branches.select("host", "template", (F.col("children") > 1) & (F.col("children") >= VARIABLE_SHARE * F.col("n"))).toDF("host", "template", "varies"), f"branches_{level}")
        if branches.isEmpty():
            break
        # A path that goes on alone takes its own segments along.
        following = F.when(F.col("varies"), F.lit("*")).otherwise(segment)
        urls = urls.join(branches, ["host", "template"], "left").withColumn("template", F.when(segment.isNull(), F.col("template")).otherwise(F.array_append("template", F.coalesce(following, segment)))).drop("varies")
        urls = steps.write(urls, f"level_{level}")
        level += 1
    rest = F.slice("segments", level + 1, F.greatest(F.size("segments") - level, F.lit(0)))
    return urls.withColumn("template", F.concat("template", rest)).drop("segments")


def template_verdicts(urls: DataFrame, steps: Steps) -> DataFrame:
    """``host, template, purity, learnt`` of ``urls(host, template, allowed)``; unlabelled rows have null.

    Siblings that are mostly allowed are compared with each other, and so are those mostly blocked.
    Those whose share lies within the merging distance of the common share are one branch with
    common counts.  The share of a host is smoothed towards that of all examples.
    """
    leaves = urls.groupBy("host", "template").agg(F.count("allowed").alias("n"), F.coalesce(F.sum(F.col("allowed").cast("long")), F.lit(0)).alias("good"))
    depths = F.sequence(F.lit(0), F.size("template"))
    nodes = steps.write(leaves, "leaves").select("host", "n", "good", F.explode(F.transform(depths, lambda d: F.slice("template", F.lit(1), d))).alias("node"))
    nodes = nodes.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    siblings = ["host", "parent", "mostly"]
    nodes = steps.write(nodes.withColumn("parent", F.slice("node", F.lit(1), F.greatest(F.size("node") - 1, F.lit(0)))), "nodes")
    inner = nodes.where(F.size("node") > 0).withColumn("mostly", 2 * F.col("good") >= F.col("n"))
    shared = inner.groupBy(*siblings).agg((F.sum("good") / F.nullif(F.sum("n"), F.lit(0))).alias("shared"))
    spread = F.sqrt(F.col("shared") * (1 - F.col("shared")) / F.col("n"))
    alike = (F.col("n") > 0) & (F.abs(F.try_divide("good", "n") - F.col("shared")) <= MERGE_ERRORS * F.when(F.col("n") > 0, spread))
    inner = inner.join(shared, siblings).withColumn("merged", F.coalesce(alike, F.lit(False)))
    pools = inner.where("merged").groupBy(*siblings).agg(F.sum("n").alias("pool_n"), F.sum("good").alias("pool_good"))
    inner = inner.join(pools, siblings, "left").select(
        "host", "node", *[F.when(F.col("merged"), F.col(f"pool_{c}")).otherwise(F.col(c)).alias(c) for c in ("n", "good")]
    )
    roots = nodes.where(F.size("node") == 0).select("host", "node", "n", "good")
    counts = steps.write(inner.unionByName(roots), "counts")
    base = roots.select(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("base"))

    # Each leaf reads the counts of the branches on its way and smooths from the root down.
    way = leaves.select("host", "template", F.explode(F.transform(depths, lambda d: F.slice("template", F.lit(1), d))).alias("node"))
    way = way.join(counts, ["host", "node"]).groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct(F.size("node").alias("depth"), "n", "good"))).alias("way"))
    way = way.join(F.broadcast(base))
    purity = F.aggregate("way", F.col("base"), lambda above, branch: (branch["good"] + PRIOR_WEIGHT * above) / (branch["n"] + PRIOR_WEIGHT))
    return way.select("host", "template", purity.alias("purity"), F.when(purity < REJECT_BELOW, "block").otherwise("allow").alias("learnt"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of ``pages(page_id, url)``.

    ``verdict`` is that of the longest fitting rule, else of the URL's template.  A null URL, or one
    without ``://``, has an empty host and path and is judged like any other host without examples:
    by the share of all examples that are allowed.
    Repeated rows are judged alike and all returned; other columns are ignored.
    """
    steps = Steps(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
    urls = steps.write(path_templates(urls.withColumn("allowed", F.col("decided.verdict") == "allow"), steps), "templates")
    out = urls.join(template_verdicts(urls, steps), ["host", "template"], "left")
    return out.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", "learnt").alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity"
    )
