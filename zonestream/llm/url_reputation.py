"""URL verdicts from policy rules and from the reputation of hosts.

A host's share of bad pages is estimated from its labelled pages and, as far as
these are few, from its registered domain's; the domain leans on its suffix and
the suffix on all pages.  How much each level leans on the next is itself
estimated, from how far the groups of that level differ (beta-binomial moments).
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which names are registered; any other suffix is the last label.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au",
                 "com.br", "com.cn", "com.mx", "com.tr", "com.ua", "gov.uk", "net.au", "org.au", "org.uk")
CERTAINTY = 1.645  # standard deviations of a one-sided 95 % bound
BAD_SHARE = 0.5


def url_host(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else null.

    Rules are ``(verdict, host/path)``.  One fits its host and all hosts under it
    where the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_names(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    suffix = F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(host, ".", -2)) \
        .otherwise(F.substring_index(host, ".", -1))
    return F.when(suffix == F.substring_index(host, ".", -2), F.substring_index(host, ".", -3)) \
        .otherwise(F.substring_index(host, ".", -2)), suffix


def _weight(groups: DataFrame, n: str, bad: str, expected: str) -> float:
    """Labelled pages that the expected share is worth, from how far groups differ from it."""
    p = F.least(F.greatest(F.col(expected), F.lit(1e-3)), F.lit(1 - 1e-3))
    spread = F.pow(F.col(bad) - F.col(n) * p, 2) / (F.col(n) * p * (1 - p))
    found = groups.filter(f"{n} > 1").agg(F.sum(spread - 1), F.sum(F.col(n) - 1)).first()
    alike = (found[0] or 0) / found[1] if found[1] else 0
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 1e-3 else 1000.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, share, bound`` for every host: expected share of bad pages, and its lower 95 % bound.

    ``outcomes`` has a ``host`` and ``bad`` (boolean) for each labelled page; rows
    with a null count for nothing.  Without any outcome every share is 0.5.
    """
    labelled = outcomes.select("host", "bad").dropna().groupBy("host").agg(
        F.count("*").alias("host_n"), F.sum(F.col("bad").cast("int")).alias("host_bad"))
    domain, suffix = registered_names(F.col("host"))
    known = (hosts.select("host").dropna().distinct().join(labelled, "host", "full").fillna(0)
             .withColumn("domain", domain).withColumn("suffix", suffix))
    total = known.agg(F.sum("host_n"), F.sum("host_bad")).first()
    expected = F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2))
    for level in ("suffix", "domain"):
        sums = known.groupBy(level).agg(F.sum("host_n").alias(f"{level}_n"), F.sum("host_bad").alias(f"{level}_bad"))
        known = known.join(sums, level).withColumn("expected", expected)
        groups = known.select(level, f"{level}_n", f"{level}_bad", "expected").distinct()
        weight = _weight(groups, f"{level}_n", f"{level}_bad", "expected")
        expected = (F.col(f"{level}_bad") + weight * F.col("expected")) / (F.col(f"{level}_n") + weight)
    known = known.withColumn("expected", expected)
    weight = _weight(known, "host_n", "host_bad", "expected")
    n = F.col("host_n") + weight
    share = (F.col("host_bad") + weight * F.col("expected")) / n
    return known.select("host", share.alias("share"),
                        (share - CERTAINTY * F.sqrt(share * (1 - share) / (n + 1))).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
               bad_share: float = BAD_SHARE, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, share, bound`` of every page.

    The longest fitting rule decides; without one a page is blocked where the
    lower bound of its host's share of bad pages is above ``bad_share``.  A null
    URL or one without ``://`` has an empty host and path.
    """
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bound") > bad_share, "block").otherwise("allow")
    return (judged.join(host_reputation(judged, outcomes), "host", "left")
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"),
                    "share", "bound"))
