"""Allow or block web pages by URL rules, and by their host's place in the link graph.

Rules decide where one fits. For all other pages, trust spreads from hosts with
allowed pages along links (personalised PageRank), because good hosts link to good
hosts. Distrust spreads from hosts with blocked pages against the links, because a
host answers for what it links to. A host and its parent domain count as linked
both ways. A host is blocked if its distrust is above average and outweighs its trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.common import read_documents
from pulsegrid.session import materialize

DAMPING = 0.85

# After this many steps, what is still to spread is under 0.85^20, or 4 percent, of the total.
STEPS = 20

# Steps planned together before their result is stored.
STORE_EVERY = 4

# Longest host name that the DNS allows. A longer one counts as linked to its last
# TAIL_LABELS labels, and not to every domain between, so that its rows stay small.
MAX_HOST = 253
TAIL_LABELS = 4

# A host is blocked if its distrust exceeds this many times its trust.
THRESHOLD = 1.0


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, where a URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path without query; both empty for null or where ``://`` is missing."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(rules: list[Rule]) -> Column:
    """Index of the longest rule that fits the columns ``host`` and ``path``, else null."""
    found = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: len(rules[i].host + rules[i].path)):
        fits = (F.col("host") == rules[i].host) | F.endswith("host", F.lit(f".{rules[i].host}"))
        found = F.when(fits & F.startswith("path", F.lit(rules[i].path)), F.lit(i)).otherwise(found)
    return found


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """``(source, target, links)``: links between different hosts, from pages with a column ``host``."""
    targets = F.regexp_extract_all(html, F.lit(r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    links = pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER)).where("source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def parent_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)`` between each host and its parent domain, up to the last two labels."""
    labels = F.split("host", r"\.")
    hosts = pages.where("host <> ''").select("host").distinct().select("host", labels.alias("l")).where(F.size("l") > 2)
    last = F.size("l") - 1
    tail = F.array_distinct(F.concat(F.array(F.lit(1)), F.sequence(F.greatest(F.lit(1), last + 2 - TAIL_LABELS), last)))
    starts = F.when(F.length("host") <= MAX_HOST, F.sequence(F.lit(1), last)).otherwise(tail)
    steps = hosts.select("l", starts.alias("starts")).select("l", F.explode(F.arrays_zip("starts", F.slice("starts", 2, F.size("starts")).alias("next"))).alias("s"))
    domain = lambda start: F.array_join(F.slice("l", start, F.size("l")), ".")
    up = steps.where("s.next is not null").select(domain(F.col("s.starts")).alias("source"), domain(F.col("s.next")).alias("target")).distinct()
    return up.unionByName(up.select(F.col("target").alias("source"), F.col("source").alias("target"))).withColumn("links", F.lit(1).cast("long"))


def spread(seeds: DataFrame, links: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(kind, host, score)`` after personalised PageRank from ``seeds(kind, host, seed)``.

    ``kind`` is ``trust``, which follows links, or ``distrust``, which goes against
    them. Seeds of a kind should sum to 1.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links")
    )
    totals = ways.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    ways = materialize(ways.join(totals, ["kind", "host"]).withColumn("share", F.col("links") / F.col("total")), "host-links")
    scores = seeds.withColumnRenamed("seed", "score")
    if ways.isEmpty():
        return scores
    for step in range(1, steps + 1):
        passed = scores.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        own = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("score"))
        scores = passed.unionByName(own).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STORE_EVERY == 0:
            scores = materialize(scores, "scores")
    return scores


def judge_pages(
    pages: DataFrame, rules: list[Rule] = RULES, key: str = "page_id", url: str = "url", html: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """``(key, host, path, rule, verdict, trust, distrust)`` for each row of ``pages``.

    A page that no rule fits gets its host's verdict: block if distrust exceeds
    ``threshold`` times trust and the average host's, else allow. Hosts that no seed reaches, and pages
    without a host, are allowed. Null pages of a host link nowhere.
    """
    host, path = host_and_path(url)
    parsed = pages.select(F.col(key).alias("key"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(rules))
    verdicts = F.array(*[F.lit(r.verdict) for r in rules])
    verdict = F.get(verdicts, F.col("rule"))

    kind = F.when(verdict == "allow", "trust").otherwise("distrust")
    judged = parsed.where("rule is not null and host <> ''").groupBy(kind.alias("kind"), "host").agg(F.count("*").alias("pages"))
    totals = judged.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = materialize(judged.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("seed")), "seeds")

    graph = host_links(parsed).unionByName(parent_links(parsed))
    scores = spread(seeds, graph.groupBy("source", "target").agg(F.sum("links").alias("links"))).groupBy(F.col("host").alias("of"))
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    hosts = materialize(scores.agg(score("trust"), score("distrust")), "hosts")
    average = hosts.agg(F.avg("distrust")).first()[0] or 0.0
    bad = (F.col("distrust") > threshold * F.col("trust")) & (F.col("distrust") > average)
    names = F.array(*[F.lit(f"{r.host}{r.path}") for r in rules])
    return (
        parsed.drop("html").join(hosts, F.col("host") == F.col("of"), "left")
        .select(
            F.col("key").alias(key), "host", "path", F.get(names, F.col("rule")).alias("rule"),
            F.coalesce(verdict, F.when(bad, "block").otherwise("allow")).alias("verdict"),
            F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        )
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by the rules or else by its host."""
    return judge_pages(read_documents(spark, root, "pages"))
