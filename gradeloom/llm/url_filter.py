"""Judge URLs by rules and by their hosts' place in the link graph, in built-in functions only.

Trust is personalised PageRank from trusted hosts along the links (Gyöngyi et al., "Combating Web
Spam with TrustRank", 2004). Distrust is the same walk from blocked hosts against the links, so it
reaches those who point at them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import skew_aware_join
from gradeloom.llm.tables import checkpoint_to_scratch
from gradeloom.llm.text import null_to_empty, lower_ascii

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Comments and scripts are matched so that they are skipped; only anchors fill the group.
_ANCHOR_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*))"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|ugc|sponsored)\b"""

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class PropagationConfig:
    """The walk, and when it blocks a host.

    Attributes:
        block_share: The share of distrust in a host's trust plus distrust that it must exceed.
        min_distrust: What its distrust must reach as well, in units of a blocked seed's own.
    """

    damping: float = 0.85
    steps: int = 15
    block_share: float = 0.5
    min_distrust: float = 0.01


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The distinct pairs of ``source`` and ``target`` host among the pages' anchors.

    Links within a host, and links that their page does not vouch for (``nofollow``), are left out.
    """
    anchors = F.explode(
        F.regexp_extract_all(F.col(html_column), F.lit(_ANCHOR_PATTERN), 1)
    )
    hosted = pages.select(url_host(url_column), F.col(html_column)).toDF(
        "source", html_column
    )
    return (
        hosted.select("source", anchors.alias("anchor"))
        .filter(
            F.col("anchor").contains("//") & ~F.col("anchor").rlike(_NOFOLLOW_PATTERN)
        )
        .select(
            "source",
            lower_ascii(F.regexp_extract("anchor", _HREF_HOST_PATTERN, 1)).alias(
                "target"
            ),
        )
        .filter("source <> '' AND target <> '' AND source <> target")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, walk: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """The ``trust`` and ``distrust`` of every ``host`` that is a seed or is reached from one.

    ``links`` has a source and a target; repeats count once and null ends not at all. ``seeds`` has
    a host and its weights as a trusted and as a blocked seed. Scores are in the seeds' units: a
    seed that nothing else reaches scores its weight. A walk ends at a host without onward links.
    """
    directed = "stack(2, true, source, target, false, target, source) AS (trusting, host, next)"
    ways = links.toDF("source", "target").dropna().distinct().selectExpr(directed)
    place = ["trusting", "host"]
    ways = checkpoint_to_scratch(
        skew_aware_join(ways, ways.groupBy(*place).count(), place, "inner")
    )
    weighted = (
        "stack(2, true, double(trusted), false, double(blocked)) AS (trusting, score)"
    )
    starts = seeds.toDF("host", "trusted", "blocked").selectExpr("host", weighted)
    starts = checkpoint_to_scratch(
        starts.filter("score > 0").groupBy(*place).agg(F.sum("score").alias("score"))
    )

    scores = starts
    for step in range(1, walk.steps + 1):
        passed_on = skew_aware_join(ways, scores, place, "inner").select(
            "trusting", "next", walk.damping * F.col("score") / F.col("count")
        )
        scores = (
            starts.union(passed_on).groupBy(*place).agg(F.sum("score").alias("score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint_to_scratch(scores)
    return scores.groupBy("host").agg(
        F.expr("round(sum(IF(trusting, score, 0)), 9) AS trust"),
        F.expr("round(sum(IF(trusting, 0, score)), 9) AS distrust"),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    walk: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Per input row: its id, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``rules`` has a host, a path and the verdict ``allow`` or ``block``. A rule fits its host and
    all subdomains if the URL's path starts with its own. The longest decides, and ``block`` wins
    a tie. The shares of a host's pages that rules allow and block are its weights as a seed, and
    pages without a rule are judged by their host's reputation over ``links``.

    A null URL or one without ``://`` has an empty host and path, and is allowed like any host
    about which nothing is known. Null and repeated ids are kept; other columns are ignored.
    """
    urls = pages.select(id_column, url_host(url_column), url_path(url_column))
    ruled = checkpoint_to_scratch(
        _with_matching_rule(urls.toDF("id", "host", "path"), rules)
    )
    seeds = ruled.groupBy("host").agg(
        F.expr("avg(int(rule.verdict <=> 'allow'))"),
        F.expr("avg(int(rule.verdict <=> 'block'))"),
    )
    judged = skew_aware_join(
        ruled, compute_host_reputation(links, seeds, walk), ["host"]
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    suspect = (distrust > walk.block_share * (trust + distrust)) & (
        distrust >= walk.min_distrust
    )
    return judged.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(suspect, "block").otherwise("allow")).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up the rules of each distinct host's domains, then pick each URL's by its path."""
    rules = rules.toDF("domain", "path", "verdict").filter(
        "verdict IN ('allow', 'block')"
    )
    rules = rules.filter("domain <> ''").withColumns(
        {"domain": lower_ascii("domain"), "path": null_to_empty("path")}
    )
    name = F.concat("domain", "path")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("name"), "path"
    )
    deepest = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.expr(
        f"transform(sequence(1, {deepest}), n -> substring_index(host, '.', -n))"
    )
    domain = F.explode(F.array_distinct(domains))
    hosts = urls.select("host").distinct().withColumn("domain", domain)
    fitting = (
        skew_aware_join(
            hosts, rules.select("domain", rule.alias("rule")), ["domain"], "inner"
        )
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    longest = F.expr("array_max(filter(rules, rule -> startswith(path, rule.path)))")
    return skew_aware_join(urls, fitting, ["host"]).select(
        "id", "host", "path", longest.alias("rule")
    )
