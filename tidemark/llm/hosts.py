"""URL filtering by rules, and by trust that spreads over links between hosts.

Rules decide the pages they fit. For all others, hosts are judged by the links
between them: trust flows from hosts that rules allow to those they link to,
distrust from hosts that rules block back to those that link there, both as
personalised PageRank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

LINK = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or NULL.

    A rule is a verdict and a host with a path, such as ``net/es/``; it fits the
    host and its subdomains where the page's path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, least: float = 1e-4) -> DataFrame:
    """Personalised PageRank over weighted links between hosts.

    ``links`` has (source, target, weight), ``seeds`` (host, trust, distrust).
    A host passes its trust on along its links and its distrust back along the
    links to it, each in proportion to their weights. Ends when at most ``least``
    of all that the seeds gave is still moving and no more hosts are reached, so
    that every host linked to a seed has a score. ``damping`` is below 1.
    """
    total = lambda side: links.groupBy(F.col(side).alias("host")).agg(F.sum("weight").alias("total"))
    ways = [links.join(total(side), links[side] == F.col("host")).select(
        F.lit(kind).alias("kind"), F.col(side).alias("from"), F.col(other).alias("to"), (F.col("weight") / F.col("total")).alias("share"))
        for kind, side, other in (("trust", "source", "target"), ("distrust", "target", "source"))]
    ways = stored(ways[0].union(ways[1]))
    moving = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0")
    moving = stored(moving.withColumn("score", F.col("score").cast("double")))
    # Each round moves on what arrived in the last; a host's score is all that it got.
    every, started = moving, moving.count()
    while started:
        moving = stored(moving.withColumnsRenamed({"host": "from"}).join(ways, ["kind", "from"])
                        .groupBy(F.col("to").alias("host"), "kind").agg((damping * F.sum(F.col("score") * F.col("share"))).alias("score")))
        left = moving.agg(F.sum("score")).first()[0] or 0
        if not left or (left <= least * started and moving.join(every, ["host", "kind"], "left_anti").isEmpty()):
            break
        every = every.unionByName(moving)
    return every.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")])


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.0) -> DataFrame:
    """Allow or block each of ``pages`` (url, html).

    Returns ``row`` (the page, all its columns), ``host``, ``path``, ``rule``
    (NULL if none fits) and ``verdict``. Hosts most of whose pages rules allow,
    or block, seed trust and distrust. A page that no rule fits is blocked if
    its host's distrust exceeds its trust by more than ``threshold``; hosts that
    links do not reach, and pages without a host, have neither and are allowed.
    NULL urls and those without ``://`` have an empty host and path.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    judged = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    targets = F.array_distinct(F.transform(F.regexp_extract_all(F.col("html"), F.lit(LINK), F.lit(1)), _lower))
    found = stored(pages.select(host.alias("source"), path.alias("path"), targets.alias("targets"))
                   .withColumn("verdict", fitting_rule(F.col("source"), F.col("path"), rules)["verdict"])
                   .select("source", "verdict", "targets").where("source <> ''"))
    links = stored(found.select("source", F.explode("targets").alias("target")).where("source <> target")
                   .groupBy("source", "target").agg(F.count("*").alias("weight")))
    seeds = found.groupBy(F.col("source").alias("host")).agg(
        *[(2 * F.count_if(F.col("verdict") == verdict) > F.count("*")).cast("int").alias(kind)
          for kind, verdict in (("trust", "allow"), ("distrust", "block"))])
    blocked = stored(spread_trust(links, stored(seeds)).where(F.col("distrust") - F.col("trust") > threshold)
                     .select(F.col("host").alias("blocked")))
    return (judged.join(blocked, judged["host"] == blocked["blocked"], "left")
            .select("row", "host", "path", "fit.rule",
                    F.coalesce("fit.verdict", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")).alias("verdict")))
