"""Allow or block web pages by their url, with a verdict for hosts that no rule names.

Rules name a host and a path.  Pages that no rule fits are judged by the company
their host keeps: trust flows from hosts with allowed pages along links between
hosts, distrust flows from hosts with blocked pages against them, both as
personalised PageRank.  A host that gets more distrust than trust is blocked, each
measured as a share of its kind: rank is lost where links end, which differs by kind.

Odd input: a null url and one without ``://`` have an empty host and path; no rule
fits them, and they are allowed like any host that neither trust nor distrust
reaches.  Repeated pages are judged each on its own; links from or to an empty host,
or within one host, count for nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import look_up, stored

ALLOW, BLOCK = "allow", "block"
FOLLOWED = 0.85  # share of a host's rank that it passes on over its links
STEPS_AT_ONCE = 4
# Propagation ends when a few steps move less than this share of all rank.
SETTLED = 0.001
# A host is blocked if distrust makes up more than this share of what reaches it.
MOST_DISTRUST = 0.5


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """(page_id, host, path, rule, ruled): the longest rule that fits each page, and what it says."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fitting = F.coalesce(
        F.lit(None).cast("struct<rule:string,ruled:string>"),
        *[F.when(r.fits(F.col("host"), F.col("path")),
                 F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("ruled"))) for r in longest_first])
    return parts.withColumn("fitting", fitting).select("page_id", "host", "path", "fitting.rule", "fitting.ruled")


def links_in(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of every absolute link in the pages' HTML."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    return pages.select(F.col("url").alias("from_url"), F.explode(targets).alias("to_url"))


def _flows(links: DataFrame) -> DataFrame:
    """(kind, host, to, share): where each host's trust and distrust goes, in shares of one."""
    hosts = links.select(host_of(F.col("from_url")).alias("a"), host_of(F.col("to_url")).alias("b"))
    edges = hosts.where("a != b and a != '' and b != ''").groupBy("a", "b").agg(F.count("*").alias("n"))
    ways = F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to")),
        F.struct(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("to"))))
    flows = stored(edges.select("n", ways), "host-links")
    totals = flows.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    return stored(
        look_up(flows, totals, ["kind", "host"], F.col("to")).select(
            "kind", "host", "to", (F.col("n") / F.col("total")).alias("share")),
        "host-flows")


def _step(ranks: DataFrame, flows: DataFrame) -> DataFrame:
    """Pass rank on once; every host starts again from its seed."""
    passed = (
        look_up(flows, ranks.where("rank > 0").select("kind", "host", "rank"), ["kind", "host"], F.col("to"))
        .select("kind", F.col("to").alias("host"), F.lit(0.0).alias("seed"), (F.col("share") * F.col("rank")).alias("came"))
    )
    own = ranks.select("kind", "host", "seed", F.lit(0.0).alias("came"))
    return own.unionByName(passed).groupBy("kind", "host").agg(
        F.sum("seed").alias("seed"), ((1 - FOLLOWED) * F.sum("seed") + FOLLOWED * F.sum("came")).alias("rank"))


def host_ranks(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that rank reaches.

    ``seeds``: (kind, host, seed), where the seeds of ``trust`` and of ``distrust``
    sum up to one each; ``links``: (from_url, to_url).
    """
    flows = _flows(links)
    ranks = stored(seeds.withColumn("rank", F.col("seed")), "host-ranks")
    while True:
        nexts = reduce(lambda r, _: _step(r, flows), range(STEPS_AT_ONCE), ranks)
        nexts = stored(nexts, "host-ranks")
        change = (
            nexts.select("kind", "host", "rank")
            .unionByName(ranks.select("kind", "host", (-F.col("rank")).alias("rank")))
            .groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("moved")).agg(F.sum("moved")).first()[0]
        )
        ranks = nexts
        if (change or 0.0) < SETTLED:
            break
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(part("trust"), part("distrust"))


def judged(pages: DataFrame, links: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust) of every page of (page_id, url).

    ``distrust`` is the host's share of distrust in all rank that reaches it; null where none does.
    """
    ruled = with_rules(pages, rules)
    counts = ruled.where("ruled is not null and host != ''").groupBy("ruled", "host").agg(F.count("*").alias("n"))
    totals = counts.groupBy("ruled").agg(F.sum("n").alias("total"))
    seeds = counts.join(F.broadcast(totals), "ruled").select(
        F.when(F.col("ruled") == ALLOW, "trust").otherwise("distrust").alias("kind"), "host",
        (F.col("n") / F.col("total")).alias("seed"))
    ranks = host_ranks(seeds, links)
    sums = ranks.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    shares = {kind: F.col(kind) / F.lit(sums[kind] or 1.0) for kind in ("trust", "distrust")}
    hosts = ranks.withColumns(shares).where("trust + distrust > 0").select(
        "host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust"))
    by_company = F.when(F.col("distrust") > MOST_DISTRUST, BLOCK).otherwise(ALLOW)
    return look_up(ruled, hosts, ["host"], F.struct("page_id", "path"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_company).alias("verdict"), "distrust")
