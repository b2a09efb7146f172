"""Filtering pages by address: explicit rules first, then the host's reputation.

Few hosts have enough labelled pages to judge them alone.  Their share of good
pages is therefore shrunk towards that of their registered domain, the
domain's towards that of its suffix, and the suffix's towards the overall
share, each by a beta-binomial prior whose strength is estimated from how much
the groups of that level differ.  A page is blocked only when even the upper
bound of its host's posterior share is low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``address`` is a host, with its subdomains, and the start of a path, such as ``example.org/news/``."""

    verdict: str
    address: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return "".join(self.address.partition("/")[1:])


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null.  The rules are part of the plan: some hundreds at most."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.address), len(r.host))):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        fits = F.when(on_host & path.startswith(rule.path), F.lit(value(rule))).otherwise(fits)
    return fits


def _strength(groups: DataFrame, good: str, n: str) -> Column:
    """Pseudo-observations of the prior, by the method of moments: few when the groups differ more than chance."""
    total, share = F.sum(n), F.sum(good) / F.sum(n)
    chance = share * (1 - share)
    between = F.sum(F.col(good) * F.col(good) / F.col(n)) / total - share * share
    from_sampling = chance * F.count(F.when(F.col(n) > 0, 1)) / total
    excess = between - from_sampling
    return F.when(excess > 0, F.least(F.lit(1000.0), F.greatest(F.lit(1.0), (chance - between) / excess))).otherwise(1000.0)


def host_reputation(pages: DataFrame, host: str, good: str, z: float = 1.64) -> DataFrame:
    """Posterior share of good pages per host.

    ``good`` is 1 or 0, null for pages without a label.  Returns ``host,
    n_labelled, share, share_low, share_high``, one row for each host, also for
    those without labels, which get the posterior of their domain or suffix.
    Without any label the share is 0.5.
    """
    hosts = pages.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(
        F.count(good).alias("n"), F.coalesce(F.sum(good), F.lit(0)).alias("k")
    )
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("k").alias("domain_k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_k").alias("suffix_k"))

    def overall(df: DataFrame, k: str, n: str, name: str) -> DataFrame:
        labelled = df.filter(F.col(n) > 0)
        return F.broadcast(labelled.agg(F.coalesce(_strength(labelled, k, n), F.lit(1000.0)).alias(name)))  # one row

    top = F.broadcast(suffixes.agg(((F.sum("suffix_k") + 1) / (F.sum("suffix_n") + 2)).alias("mean")))  # one row
    suffixes = suffixes.join(top).join(overall(suffixes, "suffix_k", "suffix_n", "m")).select(
        F.col("suffix").alias("of_suffix"), ((F.col("suffix_k") + F.col("m") * F.col("mean")) / (F.col("suffix_n") + F.col("m"))).alias("suffix_mean")
    )
    domains = domains.join(overall(domains, "domain_k", "domain_n", "m")).join(suffixes, F.col("suffix") == F.col("of_suffix")).select(
        F.col("domain").alias("of_domain"), ((F.col("domain_k") + F.col("m") * F.col("suffix_mean")) / (F.col("domain_n") + F.col("m"))).alias("domain_mean")
    )
    a = F.col("k") + F.col("m") * F.col("domain_mean")
    b = F.col("n") - F.col("k") + F.col("m") * (1 - F.col("domain_mean"))
    spread = z * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return hosts.join(overall(hosts, "k", "n", "m")).join(domains, F.col("domain") == F.col("of_domain")).select(
        "host", F.col("n").alias("n_labelled"), (a / (a + b)).alias("share"),
        F.greatest(F.lit(0.0), a / (a + b) - spread).alias("share_low"), F.least(F.lit(1.0), a / (a + b) + spread).alias("share_high"),
    )


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url", good: str | None = None, least_share: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's posterior ``share`` to ``pages``.

    ``good`` names a column of page labels (1 good, 0 bad, null unknown).
    Without it, pages that a rule fits are the labelled ones.  The longest rule
    that fits decides; other pages are blocked if their host's share of good
    pages lies below ``least_share`` even at its upper bound.  Columns of
    ``pages`` with the names of added ones are replaced.
    """
    address, labels = F.col(url), F.col(good) if good else None
    host, path = url_host(address), url_path(address)
    by_rule = matching_rule(host, path, rules, lambda r: r.verdict)
    if labels is None:
        labels = F.when(by_rule == ALLOW, 1).when(by_rule == BLOCK, 0)
    known = host_reputation(pages.select(host.alias("host"), labels.alias("good")), "host", "good")
    known = known.select(F.col("host").alias("_known_host"), F.col("share").alias("_share"), F.col("share_high").alias("_high"))
    judged = pages.withColumns({"_host": host, "_path": path, "_rule": matching_rule(host, path, rules, lambda r: r.address), "_by_rule": by_rule})
    return (
        judged.join(known, F.col("_host") == F.col("_known_host"), "left")
        .withColumns({
            "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule"), "share": F.col("_share"),
            "verdict": F.coalesce(F.col("_by_rule"), F.when(F.col("_high") < least_share, BLOCK).otherwise(ALLOW)),
        })
        .drop("_host", "_path", "_rule", "_by_rule", "_known_host", "_share", "_high")
    )
