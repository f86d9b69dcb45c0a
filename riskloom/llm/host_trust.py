"""URL filtering by rules and, where no rule speaks, by what the link graph says of a host.

Trust starts at hosts with allowed pages and flows along links: good sites rarely link to
bad ones. Distrust starts at hosts with blocked pages and flows against them: who links
to bad sites is suspect. Both are personalised PageRanks over weighted host edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpointed, stored

DAMPING = 0.85
ITERATIONS = 20
CHECKPOINT_EVERY = 5
#: A host is blocked once this share of its trust and distrust is distrust.
BLOCK_SHARE = 0.5


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], damping: float = DAMPING,
               iterations: int = ITERATIONS, block_share: float = BLOCK_SHARE) -> DataFrame:
    """A verdict on the ``url`` of every row of ``pages(page_id, url, html)``.

    A rule is ``host/path``: it fits the host, its subdomains and all paths that start so.
    Of the rules that fit, the longest decides. The lists are policies that people write;
    each rule becomes part of the query. Returns ``page_id, host, path, rule, verdict``
    (``allow`` or ``block``), ``trust`` and ``distrust`` of the host.

    Without a rule, a host is blocked when distrust makes up more than ``block_share`` of
    its trust and distrust. Hosts that neither reaches, and null or relative URLs (host and
    path are then empty), are allowed. Null ``html`` has no links.
    """
    host, path = url_parts(F.col("url"))
    rule = _longest_rule(allow + block)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule)
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    judged = judged.withColumn("ruled", by_rule)
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    links = stored(host_links(pages), "host-links")  # read several times below
    ranks = host_ranks(links, seeds, damping, iterations)
    blocked = F.col("distrust") > F.lit(block_share) * (F.col("trust") + F.col("distrust"))
    return (judged.join(ranks, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an absolute URL; both empty for any other."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), upper, lower), part(2)


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)``: how often pages of one host link to another."""
    targets = F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)"), F.lit(1))
    links = pages.select(url_parts(F.col("url"))[0].alias("source"), F.explode(targets).alias("link"))
    # A link may leave out the scheme, //host/path, and then takes that of its page.
    link = F.regexp_replace("link", "^//", "http://")
    return (links.select("source", url_parts(link)[0].alias("target"))
            .where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def host_ranks(links: DataFrame, seeds: DataFrame, damping: float = DAMPING,
               iterations: int = ITERATIONS) -> DataFrame:
    """``(host, trust, distrust)`` for every host of ``links`` and ``seeds(host, allowed, blocked)``.

    Seeds count by their pages. Each rank adds up to 1 at most; what reaches a host
    without further links ends there. Without seeds of a kind its ranks are 0.
    """
    trust = links.select("source", "target", "links", F.lit("trust").alias("kind"))
    distrust = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links",
                            F.lit("distrust").alias("kind"))
    edges = trust.unionByName(distrust)
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    edges = checkpointed(edges.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("out")).alias("share")))
    starts = seeds.select("host", F.explode(F.map_from_arrays(
        F.array(F.lit("trust"), F.lit("distrust")), F.array("allowed", "blocked"))).alias("kind", "pages"))
    total = starts.groupBy("kind").agg(F.sum("pages").alias("total"))
    everyone = edges.select("kind", F.col("target").alias("host")).unionByName(
        edges.select("kind", F.col("source").alias("host"))).unionByName(starts.select("kind", "host")).distinct()
    starts = checkpointed(
        everyone.join(starts.join(total, "kind").where("total > 0"), ["kind", "host"], "left")
        .select("kind", "host", F.coalesce(F.col("pages") / F.col("total"), F.lit(0.0)).alias("start")))
    ranks = starts.withColumn("rank", F.col("start"))
    for step in range(1, iterations + 1):
        flow = (ranks.select("kind", F.col("host").alias("source"), "rank").join(edges, ["kind", "source"])
                .groupBy("kind", F.col("target").alias("host"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("flow")))
        ranks = starts.join(flow, ["kind", "host"], "left").select(
            "kind", "host", (F.col("start") * (1 - damping)
                             + F.coalesce("flow", F.lit(0.0)) * damping).alias("rank"))
        if step % CHECKPOINT_EVERY == 0:
            ranks = checkpointed(ranks)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def _longest_rule(rules: list[str]) -> Column:
    """The longest rule that fits ``host`` and ``path``; of equally long ones, that with the longer host."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.find("/"))):
        host, _, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.when(fits & F.col("path").startswith("/" + path), rule).otherwise(found)
    return found
