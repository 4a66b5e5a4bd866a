"""Host reputations and verdicts against the same estimates made page by page in Python."""

import random
from collections import defaultdict
from math import sqrt

import pytest

from reelsmith.llm.reputation import filter_urls, host_reputations

LEVELS = {  # made-up hosts, each with its registered domain and public suffix
    "a.bad.com": ("bad.com", "com"), "b.bad.com": ("bad.com", "com"), "good.com": ("good.com", "com"),
    "www.good.com": ("good.com", "com"), "x.mixed.co.uk": ("mixed.co.uk", "co.uk"), "mixed.co.uk": ("mixed.co.uk", "co.uk"),
    "new.bad.com": ("bad.com", "com"), "lone.org": ("lone.org", "org"), "": ("", "")}
SHARES = {"a.bad.com": 0.05, "b.bad.com": 0.1, "good.com": 0.95, "www.good.com": 0.9, "x.mixed.co.uk": 0.5, "mixed.co.uk": 0.4, "": 0.3}


def brute_force(outcomes):
    """(mean, deviation) per host, from (host, good) of each labelled page."""
    mean = dict.fromkeys(LEVELS, (sum(good for _, good in outcomes) + 1) / (len(outcomes) + 2))
    deviation = {}
    for group_of in (lambda h: LEVELS[h][1], lambda h: LEVELS[h][0], lambda h: h):
        pages = defaultdict(list)
        above = {group_of(host): mean[host] for host in LEVELS}
        for host, good in outcomes:
            pages[group_of(host)].append(good)
        # How much more often two pages of one group agree than chance makes them.
        spread = sum((good - above[g]) * (other - above[g]) for g, held in pages.items()
                     for i, good in enumerate(held) for k, other in enumerate(held) if i != k)
        spread += sum((good - above[g]) ** 2 - above[g] * (1 - above[g]) for g, held in pages.items() for good in held)
        most = sum(len(held) * (len(held) - 1) * above[g] * (1 - above[g]) for g, held in pages.items())
        weight = 1 / min(0.5, max(0.001, spread / most if most else 0)) - 1
        for host in LEVELS:
            held, up = pages[group_of(host)], above[group_of(host)]
            mean[host] = (sum(held) + weight * up) / (len(held) + weight)
            deviation[host] = sqrt(mean[host] * (1 - mean[host]) / (len(held) + weight + 1))
    return {host: (mean[host], deviation[host]) for host in LEVELS}


@pytest.fixture(scope="module")
def outcomes():
    draw = random.Random(4)
    return [(host, int(draw.random() < share)) for host, share in SHARES.items() for _ in range(draw.randint(5, 60))]


def test_reputations_equal_brute_force(spark, outcomes):
    hosts = spark.createDataFrame([(host,) for host in LEVELS], "host string")
    rows = host_reputations(spark.createDataFrame(outcomes, "host string, good int"), hosts).collect()
    want = brute_force(outcomes)
    assert len(rows) == len(want)
    for r in rows:
        assert (r["mean"], r["deviation"]) == pytest.approx(want[r["host"]]), r["host"]


def test_verdicts_follow_the_upper_bound(spark, outcomes):
    urls = [(i, f"https://{host.upper()}/p?{i}" if host else None, good) for i, (host, good) in enumerate(outcomes)]
    urls += [(len(urls) + i, f"http://{host}", None) for i, host in enumerate(LEVELS) if host]
    pages = spark.createDataFrame(urls, "page_id long, url string, good int")
    rows = filter_urls(pages.select("page_id", "url"), pages.select("page_id", "good")).collect()
    want = brute_force(outcomes)
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        mean, deviation = want[r.host]
        assert r.verdict == ("block" if mean + 2 * deviation < 0.5 else "allow") and r.reputation == pytest.approx(mean)
