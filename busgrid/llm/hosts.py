"""URL filtering by rules and by the reputation of hosts.

Rules such as `example.org/es/` allow or block a host, its subdomains and the paths
below theirs. The pages that rules judge are the labelled outcomes from which the others
are judged: the share of blocked pages of a host is shrunk towards that of its
registered domain, which is shrunk towards that of its suffix, each by a beta-binomial
prior whose strength is estimated from how much groups with the same parent differ. A page
without a rule is blocked if even the lower bound of its host's posterior is high, so
hosts of which little is known are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.plans.storage import new_run_id, stage

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels; all others are taken to have one.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "com.cn", "co.in", "co.za")


def host_of(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark or hash, with A to Z in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. rules maps a host and the start of a path to a verdict."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        found = F.when(own & path.startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


def prior_weight(groups: DataFrame, parent: str | None = None) -> float:
    """Weight in pages of the prior for groups (known, bad), by moments.

    Groups that differ from their parent's share no more than chance give a heavy prior,
    very different ones a light one. Without parent all groups have the same.
    """
    n, share = F.col("n"), F.col("bad") / F.col("n")
    within = share * (1 - share)
    freedom = n - F.col("squares") / n - (F.col("groups") - 1)
    t = (groups.where("known > 0").groupBy(*([parent] if parent else [])).agg(
            F.count("*").alias("groups"), F.sum("known").alias("n"), F.sum("bad").alias("bad"),
            F.sum(F.col("known") * F.col("known").cast("double")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("known")).alias("s"))
         .where("n > 0").agg(F.sum(F.col("s") - n * share * share - within * (F.col("groups") - 1)).alias("apart"), F.sum(within * freedom).alias("most")).first())
    if not t.most or t.most <= 0:
        return 10.0
    return min(max(1 / max(t.apart / t.most, 1e-4) - 1, 0.5), 1000.0)


def host_reputation(outcomes: DataFrame, bound_sds: float = 2.0) -> DataFrame:
    """host, known, bad, risk and low for every host in outcomes (host, bad: 1, 0 or null for unknown).

    risk is the posterior mean share of bad pages, low is bound_sds standard deviations less.
    """
    labels = F.split("host", r"\.")
    long = F.concat_ws(".", F.slice(labels, -2, 2)).isin(*LONG_SUFFIXES) & (F.size(labels) > 2)
    last = lambda n: F.when(F.size(labels) > n, F.concat_ws(".", F.slice(labels, -n, n))).otherwise(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .select("*", F.when(long, last(3)).otherwise(last(2)).alias("domain"), F.when(long, last(2)).otherwise(last(1)).alias("suffix")))
    sums = [F.sum("known").alias("known"), F.sum("bad").alias("bad")]
    domains, suffixes = hosts.groupBy("domain", "suffix").agg(*sums), hosts.groupBy("suffix").agg(*sums)
    everything = suffixes.agg(*sums).first()
    overall = everything.bad / everything.known if everything.known else 0.5
    shrunk = lambda prior, w: (F.col("bad") + prior * w) / (F.col("known") + w)
    risks = suffixes.select("suffix", shrunk(F.lit(overall), prior_weight(suffixes)).alias("suffix_risk"))
    domain_risks = domains.join(risks, "suffix").select("domain", shrunk(F.col("suffix_risk"), prior_weight(domains, "suffix")).alias("domain_risk"))
    weight = prior_weight(hosts, "domain")
    risk = F.col("risk")
    return (hosts.join(domain_risks, "domain").withColumn("risk", shrunk(F.col("domain_risk"), weight))
            .select("host", "known", "bad", "risk", (risk - bound_sds * F.sqrt(risk * (1 - risk) / (F.col("known") + weight + 1))).alias("low")))


def judge_pages(pages: DataFrame, rules: dict[str, str], blocked_from: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and risk for each row of pages (page_id, url).

    verdict is the rule's, else block if the lower bound of the host's risk is at least
    blocked_from, else allow. A null url, or one without ://, has an empty host and path
    and is judged as the host "" is. Repeated rows are judged alike, and each counts as an
    outcome; further columns are ignored; an empty table stays empty.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = stage(parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)), "hosts", new_run_id())  # urls are parsed once
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    bad = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*blocking).cast("int"))
    known = host_reputation(ruled.select("host", bad.alias("bad"))).select("host", "risk", "low")
    by_rule = F.when(F.col("rule").isin(*blocking), "block").when(F.col("rule").isNotNull(), "allow")
    by_host = F.when(F.col("low") >= blocked_from, "block").otherwise("allow")
    return ruled.join(known, "host").select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "risk")
