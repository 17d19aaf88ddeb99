"""Extract the registered domain and public suffix of each host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

# Second-level labels that usually form a public suffix under a country-code TLD, as in ``co.uk``.
_PUBLIC_SECOND_LEVELS = (
    "ac co com edu go gob gouv gov govt mil ne net or org sch".split()
)
_COUNTRY_SUFFIX = rf"(?:^|\.)(?:{'|'.join(_PUBLIC_SECOND_LEVELS)})\.[a-z]{{2}}\z"


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format, returning one row per ``rule``."""
    lines = spark.read.text(path).select(
        regexp_extract("value", r"^\S*", 0).alias("rule")
    )
    return lines.filter("rule != '' and not startswith(rule, '//')")


def with_domains(hosts: DataFrame, suffix_rules: DataFrame | None = None) -> DataFrame:
    """Add ``site`` (``host`` without userinfo, port or trailing dot), ``domain`` and ``suffix``.

    A ``rule`` is a suffix (``co.uk``), a wildcard (``*.ck``) or an exception (``!www.ck``).
    Exceptions take precedence, then the longest match. If no rule matches, the suffix is the last
    label, or a country code with a common second-level label. An IP address is its own domain.
    """
    site = col("site")
    hosts = hosts.withColumn("site", regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", ""))
    suffix_length = when(site.rlike(_COUNTRY_SUFFIX), 2).otherwise(1)
    if suffix_rules is not None:
        hosts = hosts.join(_suffix_lengths(hosts, suffix_rules), "site", "left")
        suffix_length = coalesce("suffix_labels", suffix_length)
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    suffix, domain = (
        call_function("substring_index", site, lit("."), -suffix_length - extra_labels)
        for extra_labels in (0, 1)
    )
    return hosts.withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(domain),
            "suffix": when(is_ip_address, "[address]").otherwise(suffix),
        }
    ).drop("suffix_labels")


def _suffix_lengths(hosts: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Join candidate suffixes to the rules to get each matching site's ``suffix_labels`` count."""
    rules = suffix_rules.selectExpr(
        "ltrim('!*.', lower(rule)) as ending", "left(rule, 1) as mark"
    )
    max_labels = rules.agg(F.max(expr("size(split(ending, '[.]'))"))).first()[0] or 1
    candidate_suffixes = (
        hosts.selectExpr("site", "size(split(site, '[.]')) as own")
        .selectExpr("*", f"explode(sequence(1, least(own, {max_labels}))) as labels")
        .selectExpr("*", "substring_index(site, '.', -labels) as ending")
    )
    exception_length = expr("if(mark = '!', labels - 1, null)")
    match_length = expr("if(mark = '*', least(labels + 1, own), labels)")
    return (
        candidate_suffixes.join(rules, "ending")
        .groupBy("site")
        .agg(
            coalesce(F.max(exception_length), F.max(match_length)).alias(
                "suffix_labels"
            )
        )
    )
