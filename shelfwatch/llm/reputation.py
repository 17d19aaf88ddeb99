"""Filter URLs using manual rules and learned host reputation.

Each host's bad-page rate is estimated with a hierarchical beta-binomial model. A host's prior mean
is the estimate for its registered domain, whose prior mean is the estimate for its suffix. Prior
strength is derived from the dispersion at each level. Hosts with few labelled pages are therefore
shrunk towards their domain's estimate, while hosts with many are scored mostly on their own labels.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from shelfwatch.llm.corpus import url_host, url_path
from shelfwatch.llm.domains import with_domains
from shelfwatch.runtime import configure, materialize

_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffix_rules: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``), given ``labels`` (``url``, ``bad``).

    The longest matching rule applies, with ties broken by longer host, then in favour of blocking.
    If no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_share`` at
    the given ``confidence``. An unlabelled host falls back to its domain's prior, then to its
    suffix's, as resolved by ``with_domains`` and ``suffix_rules``. Sites under a suffix have
    different owners, so an unlabelled domain is never blocked on suffix reputation alone.

    Returns, for every row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, the host's
    ``labelled_pages``, the posterior mean ``bad_share`` and its lower bound ``bad_share_low``. A
    URL that is null or lacks ``://`` gets an empty host and path, and only the global prior. Labels
    that are null or have no host are ignored, and duplicates are each counted. URLs may have any
    length. Other columns are dropped, and empty input returns no rows.
    """
    configure(pages.sparkSession)
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    hosts = materialize(
        with_reputation(urls.select("host").distinct(), labels, suffix_rules)
    )
    lower_bound = _beta_lower_bound(col("bad_share"), col("evidence"), confidence)
    rule = _best_matching_rule(rules)
    host_verdict = when(
        col("is_known") & (lower_bound > max_bad_share), "block"
    ).otherwise("allow")
    return urls.join(hosts, "host").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], host_verdict).alias("verdict"),
        "labelled_pages",
        "bad_share",
        lower_bound.alias("bad_share_low"),
    )


def with_reputation(
    df: DataFrame, labels: DataFrame, suffix_rules: DataFrame | None = None
) -> DataFrame:
    """Add the beta posterior of each ``host``: its mean ``bad_share`` and strength ``evidence``.

    The prior mean is itself an estimate, so its ``spread``, ``variance / (mean * (1 - mean))``, is
    propagated down the hierarchy by the law of total variance. ``is_known`` indicates whether the
    domain has any labels.
    """
    counts = (
        labels.select(url_host(col("url")).alias("host"), col("bad").cast("boolean"))
        .filter("host != '' and bad is not null")
        .groupBy("host")
        .agg(count("*").alias("pages"), count_if("bad").alias("bad"))
    )
    counts = materialize(with_domains(counts, suffix_rules))
    total_pages, total_bad = counts.agg(F.sum("pages"), F.sum("bad")).first()
    global_prior = lit(((total_bad or 0) + 0.5) / ((total_pages or 0) + 1))
    counts = counts.withColumn("prior", global_prior)
    df = with_domains(df, suffix_rules).withColumns(
        {"bad_share": global_prior, "spread": lit(0)}
    )
    for level in _LEVELS:
        groups = materialize(
            counts.groupBy(level, "prior").agg(
                F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
            )
        )
        strength = _estimate_prior_strength(groups)
        posterior = (col("bad") + strength * col("prior")) / (col("pages") + strength)
        counts = counts.drop("prior").join(
            groups.select(level, posterior.alias("prior")), level
        )
        weight = col("labelled_pages") + strength
        df = (
            df.join(
                groups.select(level, "pages", posterior.alias("posterior")),
                level,
                "left",
            )
            .withColumn("bad_share", coalesce("posterior", "bad_share"))
            .withColumn("labelled_pages", coalesce("pages", lit(0)))
            .withColumn(
                "spread", (1 + col("spread") * strength**2 / weight) / (weight + 1)
            )
            .drop(level, "pages", "posterior")
        )
        if level == "domain":
            df = df.withColumn("is_known", col("labelled_pages") > 0)
    return df.withColumn("evidence", 1 / col("spread") - 1).drop("spread")


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, by the method of moments.

    Under a beta prior of strength ``m``, a group's squared standardised deviation from the prior
    mean has expectation ``1 + (pages - 1) / (m + 1)``. Large groups contribute about equally, so a
    single huge host cannot dominate the estimate.
    """
    squared_deviation = expr(
        "pow(bad - pages * prior, 2) / (pages * prior * (1 - prior))"
    )
    weight = 1 / (col("pages") + _STRONGEST_PRIOR)
    overdispersion, dof = (
        groups.filter("pages > 1 and prior > 0 and prior < 1")
        .agg(
            F.sum(weight * (squared_deviation - 1)), F.sum(weight * (col("pages") - 1))
        )
        .first()
    )
    if not dof or overdispersion <= 0:
        return _STRONGEST_PRIOR
    return round(
        min(max(dof / overdispersion - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 6
    )


def _beta_lower_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Approximate a lower quantile by the Wilson bound, which stays in [0, 1] and reflects skew."""
    shrinkage = NormalDist().inv_cdf(confidence) ** 2 / (weight + 1)
    return (
        mean + shrinkage / 2 - sqrt(shrinkage * (mean * (1 - mean) + shrinkage / 4))
    ) / (1 + shrinkage)


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    def get_precedence(rule: Rule) -> tuple:
        return len(rule.name), len(rule.host), rule.verdict == "block"

    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'.")
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=get_precedence, reverse=True)
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
