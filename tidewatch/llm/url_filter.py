"""URL verdicts from a rule list and, beyond its reach, from the link graph of hosts.

Hosts that the rules allow are trusted seeds, hosts that they block are
distrusted ones.  Trust follows links (a personalised PageRank); distrust
follows them backwards, to the hosts that point at bad ones.  A host whose
distrust exceeds its trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.tables import corpus_table, saved

# (host, path, verdict); a rule holds for the host and its subdomains.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DAMPING = 0.85
# The walks end when less than this share of all trust and distrust is still on its way.
TOLERANCE = 1e-4
# Host names in a page's links and text: labels with dots, closed by a top-level domain.
HOST_NAME = r"(?i)((?:[a-z0-9](?:[a-z0-9-]*[a-z0-9])?\.)+[a-z]{2,24})(?![a-z0-9.-])"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://`` or when null."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null when none does."""
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Links (src, dst, share) between different hosts of ``pages`` (host, html).

    A page links to every known host that its HTML names, in an address or in the
    text.  Links are counted per host pair first; ``share`` is the part of the source's
    links that go to the target.
    """
    hosts = pages.where("host <> ''").select(F.col("host").alias("dst")).distinct()
    named = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(HOST_NAME), 1), lower_ascii))
    counted = (
        pages.where("host <> ''").select(F.col("host").alias("src"), F.explode(named).alias("dst"))
        .where("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        .join(hosts, "dst")
    )
    out = counted.groupBy("src").agg(F.sum("n").alias("total"))
    return counted.join(out, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust that reach each host from ``seeds`` (host, kind, score), as rows to be summed.

    ``links`` has (kind, src, dst, share), so both walks advance in the same join.  Each step
    passes on only what arrived in the last one, so what is under way shrinks by the damping at
    least, and the steps end by themselves once it is below ``tolerance``.
    """
    moving = seeds.select("host", "kind", (F.col("score") * (1 - damping)).alias("score"))
    arrived = moving
    while True:
        passed = (
            moving.withColumnRenamed("host", "src").join(links, ["kind", "src"])
            .select(F.col("dst").alias("host"), "kind", (F.col("score") * F.col("share") * damping).alias("score"))
        )
        moving = saved(passed.groupBy("host", "kind").agg(F.sum("score").alias("score")), "host-ranks")
        arrived = arrived.unionByName(moving)
        if (moving.agg(F.sum("score")).first()[0] or 0.0) < tolerance * (1 - damping):
            return arrived


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One verdict per row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule, verdict, trust and distrust.  The longest
    fitting rule decides; without one, a host is blocked when its distrust exceeds its
    trust.  Pages without a host, and hosts that no seed reaches, are allowed.  Repeated
    rows are judged alike; null HTML has no links.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = (
        judged.where("_rule IS NOT NULL AND host <> ''")
        .groupBy("host", F.when(F.col("_rule.verdict") == "allow", "trust").otherwise("distrust").alias("kind"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = seeds.join(totals, "kind").select("host", "kind", (F.col("n") / F.col("total")).alias("score"))
    forward = saved(host_links(judged), "host-links")
    into = forward.groupBy("dst").agg(F.sum("share").alias("total"))
    backward = forward.join(into, "dst").select(
        F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("share") / F.col("total")
    )
    links = saved(forward.select(F.lit("trust").alias("kind"), "src", "dst", "share").union(backward), "host-links")
    scores = spread(saved(seeds, "host-seeds"), links).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )
    trust, distrust = (F.coalesce(F.col(k), F.lit(0.0)) for k in ("trust", "distrust"))
    return judged.drop("html").join(saved(scores, "host-scores"), "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_pages(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"))
