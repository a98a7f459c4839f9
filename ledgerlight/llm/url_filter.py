"""URL filter: host rules first, then a path-template tree learned from what the rules decide.

URLs are reduced to templates host by host.  Digits in a segment become ``#``.
Then the tree of segments is walked from the root, and a branch is folded into
``*`` where its share of blocked pages can't be told from that of its siblings.
Branches that rules decide for few pages or none are folded into ``*`` too if
most of their siblings are surely blocked, going by the lower bound of that
share.  Otherwise those that no rule decides become ``?``, so that a few blocked
sections say nothing about all others, however many there are.  A
template is rejected when its blocked share, smoothed towards ``prior``, reaches
``purity``.  Pages that no rule decides add to no share.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.components import cut_lineage

# Verdict, host and path of the rules that hold before anything learned.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of ``url``; both empty for NULL and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, URL, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, URL, 2))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its verdict and text; NULL where none fits."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                               F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"))) for v, h, p in ordered])


def path_templates(paths: DataFrame, depth: int, least_labelled: int) -> DataFrame:
    """Add ``template`` to rows of ``(host, shape, blocked, allowed)``, one per host and shape.

    ``shape`` is the list of segments; those beyond ``depth`` make up one last segment.
    """
    segments = F.filter(F.col("shape"), lambda s: s != "")
    tree = paths.select("host", "shape", "blocked", "allowed", F.lit("").alias("template"),
                        F.concat(F.slice(segments, 1, depth),
                                 F.when(F.size(segments) > depth, F.array(F.lit("*"))).otherwise(F.array())).alias("left"))
    for _ in range(depth + 1):
        tree = tree.withColumn("name", F.try_element_at("left", F.lit(1)))
        branches = tree.groupBy("host", "template", "name").agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a"))
        parents = branches.groupBy("host", "template").agg(
            F.count("name").alias("names"), F.count(F.when(F.col("b") > F.col("a"), F.col("name"))).alias("blocked_names"),
            F.sum("b").alias("all_b"), F.sum(F.col("a") + F.col("b")).alias("all_n"))
        n, share = F.col("a") + F.col("b"), F.col("all_b") / F.greatest("all_n", F.lit(1))
        # Two standard errors, with one page of either kind added so that it is never zero.
        error = F.sqrt((F.col("all_b") + 1) * (F.col("all_n") - F.col("all_b") + 1) / F.pow(F.col("all_n") + 2, 2) / F.greatest(n, F.lit(1)))
        alike = (n >= least_labelled) & (F.col("all_n") > n) & (F.abs(F.col("b") / F.greatest(n, F.lit(1)) - share) <= 2 * error)
        # The lower end of the share of blocked branches, again two standard errors away (Wilson's interval).
        k, names = F.col("blocked_names"), F.greatest("names", F.lit(1))
        surely = (k + 2 - 2 * F.sqrt(k * (names - k) / names + 1)) / (names + 4)
        named = branches.join(parents, ["host", "template"]).select(
            "host", "template", "name", F.when(alike | ((surely > 0.5) & (n < least_labelled)), F.lit("*")).when(
                n == 0, F.lit("?")).otherwise(F.col("name")).alias("new"))
        joined = tree.alias("t").join(cut_lineage(named).alias("n"), (F.col("t.host") == F.col("n.host")) & (
            F.col("t.template") == F.col("n.template")) & F.col("t.name").eqNullSafe(F.col("n.name")))
        tree = cut_lineage(joined.select(
            "t.host", "shape", "blocked", "allowed", F.concat("t.template", F.when(F.col("t.name").isNotNull(), F.concat(
                F.lit("/"), F.col("new"))).otherwise(F.lit(""))).alias("template"),
            F.when(F.size("left") > 1, F.slice("left", 2, depth + 1)).otherwise(F.array().cast("array<string>")).alias("left")))
    return tree.drop("left")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
               purity: float = 0.9, prior: float = 0.2, weight: float = 5.0, depth: int = 4, least_labelled: int = 20) -> DataFrame:
    """``(id_col, host, path, rule, verdict, template, blocked_share)`` for every row of ``pages``.

    ``verdict`` is that of the longest fitting rule; where none fits, ``block``
    if the template's smoothed share of blocked pages reaches ``purity``, else
    ``allow``.  NULL, empty and malformed URLs have empty host and path; they
    are allowed unless a rule says otherwise.  Repeated rows are judged alike,
    each on its own row.
    """
    host, path = split_url(F.col(f"`{url_col}`"))
    judged = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumns({
        "found": longest_rule(F.col("host"), F.col("path"), rules),
        "shape": F.split(F.regexp_replace("path", "[0-9]+", "#"), "/")})
    blocked = F.col("found.verdict") == "block"
    shapes = cut_lineage(judged.groupBy("host", "shape").agg(
        F.count(F.when(blocked, 1)).alias("blocked"), F.count(F.when(~blocked, 1)).alias("allowed")))
    tree = path_templates(shapes, depth, least_labelled)
    templates = tree.groupBy("host", "template").agg(
        ((F.sum("blocked") + prior * weight) / (F.sum(F.col("blocked") + F.col("allowed")) + weight)).alias("blocked_share"))
    shares = cut_lineage(tree.select("host", "shape", "template").join(templates, ["host", "template"]))
    learned = F.when(F.col("blocked_share") >= purity, "block").otherwise("allow")
    return judged.join(shares, ["host", "shape"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "template", "blocked_share")
