"""URL filtering by explicit rules and by the reputation of hosts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Some common public suffixes of two labels, the default where no fuller list is given.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest of ``rules`` that fits, else null.

    A rule is ``(address, verdict)``, its address a host and a path such as
    ``example.org/en/``.  It fits the host and its subdomains where the path
    starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for address, verdict in sorted(rules, key=lambda rule: len(rule[0])):
        name, slash, rest = address.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(address).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_domains(hosts: DataFrame, suffixes: Iterable[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``(host, domain, suffix)`` for the distinct ``hosts(host)``: the registered domain and the public suffix.

    ``suffixes`` are rules as in the Public Suffix List, which fits in whole:
    ``co.uk``; ``*.ck`` for any label before ``ck``; ``!www.ck`` for an exception from
    that.  An exception wins, then the longest rule; without one the suffix is
    the last label.
    """
    suffixes = sorted(set(suffixes))
    longest = max((rule.count(".") + 1 for rule in suffixes), default=1)
    labels = F.split("host", r"\.")

    def last(size: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - size, F.lit(0)) + 1, size), ".")

    def rules(size: Column) -> Column:
        return F.array(*(
            F.struct(rule.alias("rule"), F.lit(wins).alias("wins"), (size - wins).alias("size"))
            for rule, wins in ((last(size), 0), (F.concat(F.lit("*."), last(size - 1)), 0), (F.concat(F.lit("!"), last(size)), 1))))

    sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest)))
    known = hosts.sparkSession.createDataFrame([(rule,) for rule in suffixes], "rule string").withColumn("known", F.lit(True))
    found = hosts.select("host", F.inline(F.flatten(F.transform(sizes, rules)))).join(F.broadcast(known), "rule", "left")
    found = found.groupBy("host").agg(F.max(F.when(F.col("known"), F.struct("wins", "size"))).alias("best"))
    size = F.coalesce("best.size", F.lit(1))
    return found.select("host", last(size + 1).alias("domain"), last(size).alias("suffix"))


def host_reputations(outcomes: DataFrame, hosts: DataFrame, suffixes: Iterable[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``(host, pages, good, mean, deviation)``: each host's share of good pages, shrunk to its domain's.

    ``hosts(host)`` lists the hosts, ``outcomes(host, good)`` the labelled pages,
    ``good`` being 0 or 1.  A host's share has a beta prior around that of its
    registered domain, the domain's around that of its public suffix, the
    suffix's around the overall share.  How strongly each level clings to the
    one above is estimated from the data: little spread among siblings beyond
    what chance makes gives a strong prior.  A host without labels gets its
    domain's share.  ``mean`` and ``deviation`` describe the posterior.
    """
    counted = outcomes.groupBy("host").agg(F.count("good").alias("pages"), F.sum("good").alias("good"))
    table = host_domains(hosts, suffixes).join(counted, "host", "left").select(
        "host", "domain", "suffix",
        F.coalesce("pages", F.lit(0)).alias("pages"), F.coalesce("good", F.lit(0)).alias("good")).checkpoint()
    overall = table.agg((F.sum("good") + 1) / (F.sum("pages") + 2)).first()[0]
    table = table.withColumn("mean", F.lit(0.5 if overall is None else overall))
    for level in LEVELS:
        groups = table.groupBy(level).agg(F.sum("pages").alias("n"), F.sum("good").alias("x"), F.first("mean").alias("above"))
        noise = F.col("above") * (1 - F.col("above"))
        alike = groups.agg(
            F.sum(F.pow(F.col("x") - F.col("n") * F.col("above"), F.lit(2)) - F.col("n") * noise).alias("spread"),
            F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("most")).first()
        # Correlation of two pages of one group; its inverse less one is the prior's weight in pages.
        alike = min(0.5, max(0.001, (alike.spread or 0) / alike.most if alike.most else 0))
        weight = 1 / alike - 1
        mean = (F.col("x") + weight * F.col("above")) / (F.col("n") + weight)
        groups = groups.select(level, mean.alias("mean"), F.sqrt(mean * (1 - mean) / (F.col("n") + weight + 1)).alias("deviation"))
        table = table.drop("mean", "deviation").join(groups, level)
    return table.select("host", "pages", "good", "mean", "deviation")


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
                least_good: float = 0.5, deviations: float = 2.0, suffixes: Iterable[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, reputation)`` for every row of ``pages(page_id, url, ...)``.

    A rule that fits decides.  Otherwise a page is blocked if its host is bad
    beyond doubt: the upper bound of its share of good pages, ``deviations``
    standard deviations above the mean, is under ``least_good``.  ``outcomes``
    holds ``(page_id, good)`` for the labelled pages; null labels are ignored.
    ``suffixes`` are the public suffixes, as :func:`host_domains` takes them.

    A null url, or one without ``://``, has an empty host and path; such pages
    share one reputation.  Repeated rows are judged alike; an empty table gives
    an empty result.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = parts.join(outcomes.where("good IS NOT NULL").select("page_id", "good"), "page_id")
    known = host_reputations(labelled, parts.select("host").distinct(), suffixes)
    bad = F.col("mean") + deviations * F.col("deviation") < least_good
    return (
        parts.join(known, "host")
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "found.rule",
                F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                F.col("mean").alias("reputation")))
