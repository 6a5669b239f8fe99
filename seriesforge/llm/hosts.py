"""URL filtering by written rules and, where none fits, by the reputation of the host.

Pages that a rule or a label decides are outcomes: good or bad.  A host with few
of them is judged mostly by its registered domain, that by its public suffix,
and that by all pages: each level is the beta prior of the next, and how
strongly it holds is estimated from how much the groups of the level differ.
A page is blocked if its host's share of bad pages is high beyond doubt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm import rows


@dataclass(frozen=True)
class Rule:
    """Fits `host` and its subdomains if the url's path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)

#: Public suffixes of two labels; all others are taken to have one.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "gov.uk", "org.au", "org.uk")
#: A host is blocked if its share of bad pages lies above this, by so many standard deviations.
MOST_BAD, DEVIATIONS = 0.5, 1.64
LEVELS = ("suffix", "domain", "name")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to the next ? or #."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (text, verdict), or null.

    The rules are a written policy of at most some hundreds, so they are part
    of the expression.
    """
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    tests = [F.when(fits(r), F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<text:string,verdict:string>")


def levels(host: Column) -> list[Column]:
    """Public suffix, registered domain and name of a host, without user and port."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    long = F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES)
    return [F.when(long, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1)).alias("suffix"),
            F.when(long, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)).alias("domain"), name.alias("name")]


def _prior_strength(groups: DataFrame) -> float:
    """How many pages the prior counts as, by the method of moments over groups (n, bad, prior)."""
    r = F.try_divide("bad", "n") - F.col("prior")
    even = F.col("prior") * (1 - F.col("prior"))
    # Pearson's statistic of groups that all follow the prior is 1 for each; more means that they differ.
    x = groups.where("n > 1").agg(F.sum(F.col("n") * r * r).alias("seen"), F.sum(even).alias("even"), F.sum((F.col("n") - 1) * even).alias("room")).first()
    if not x["room"]:
        return 10.0
    spread = min(max((x["seen"] - x["even"]) / x["room"], 0.001), 0.999)
    return 1 / spread - 1


def reputation(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float]:
    """Posterior share of bad pages at each level, and over all.

    outcomes has (host, bad) for each labelled page, bad 0 or 1.  For each level
    the result has (its name, share, strength): mean and size of the beta posterior.
    """
    counted = rows.stored(outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).select(*levels(F.col("host")), "n", "bad"), "host-outcomes")
    total = counted.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    found: dict[str, DataFrame] = {}
    for i, level in enumerate(LEVELS):
        above = LEVELS[i - 1] if i else None
        groups = counted.groupBy(*([above] if above else []), level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(found[above].select(above, F.col("share").alias("prior")), above) if above else groups.withColumn("prior", F.lit(overall))
        groups = rows.stored(groups, "host-groups")
        strength = _prior_strength(groups)
        size = F.col("n") + strength
        found[level] = rows.stored(groups.select(level, ((F.col("bad") + strength * F.col("prior")) / size).alias("share"), size.alias("strength")), "host-reputation")
    return found, overall


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, labels: DataFrame | None = None,
          id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, host, path, rule, verdict, and the bound that decided.

    labels may add outcomes (host, bad) to those of the rules.  A page without a
    rule is judged by its host, else its domain, else its suffix, whichever has
    outcomes.  A null url, or one without ://, has an empty host and path.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    split = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = split.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    outcomes = ruled.where("fit is not null").select("host", (F.col("fit.verdict") == "block").cast("int").alias("bad"))
    found, overall = reputation(outcomes.unionByName(labels.select("host", "bad")) if labels is not None else outcomes)

    # One row per host that needs a judgement; the pages are joined only with these.
    hosts = ruled.where("fit is null").select("host").distinct().select("host", *levels(F.col("host")))
    for level in LEVELS:
        hosts = hosts.join(found[level].select(level, F.struct("share", "strength").alias(f"by_{level}")), level, "left")
    best = F.coalesce(*[F.col(f"by_{level}") for level in reversed(LEVELS)], F.struct(F.lit(overall).alias("share"), F.lit(1.0).alias("strength")))
    hosts = hosts.select("host", best.alias("r"))
    bound = F.col("r.share") - DEVIATIONS * F.sqrt(F.col("r.share") * (1 - F.col("r.share")) / (F.col("r.strength") + 1))
    hosts = rows.stored(hosts.select("host", bound.alias("bad_share_bound")), "judged-hosts")
    return ruled.join(hosts, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("fit.text").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("bad_share_bound") > MOST_BAD, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("fit").isNull(), F.col("bad_share_bound")).alias("bad_share_bound"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with the rule that fits and the verdict."""
    return judge(rows.read_table(spark, folder, "pages"))
