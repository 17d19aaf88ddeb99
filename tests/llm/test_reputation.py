import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shelfwatch.llm.domains import read_suffix_rules, with_domains
from shelfwatch.llm.queries import URL_RULES, url_verdicts
from shelfwatch.llm.reputation import Rule, classify_urls
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import ascii_lower, read_table_rows, with_conflicting_columns

# Synthetic URLs, both well-formed and malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/a#b?c",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://İ.É.org/fr/\nx",
    "x?u=http://net/a://b",
    "http://example.com/de/" + "x" * 100_000,
]


def collect_url_verdicts(spark, urls, outcomes=(), rules=(), **options):
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string", list(enumerate(urls)))
    )
    labelled = with_conflicting_columns(
        make_df(spark, "url string, bad boolean", list(outcomes))
    )
    return classify_urls(pages, labelled, rules, **options).orderBy("page_id").collect()


def record(host, n_bad, n_good):
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def reference_rule_verdict(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def test_sample_rule_verdicts_match_reference(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir)
    expected = [
        (page["page_id"], *reference_rule_verdict(page["url"]))
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert collect_tuples(actual, "page_id", "host", "path", "rule") == sorted(
        row[:4] for row in expected
    )
    expected_verdicts = sorted((row[0], row[4]) for row in expected if row[3])
    assert (
        collect_tuples(actual.dropna(subset="rule"), "page_id", "verdict")
        == expected_verdicts
    )
    assert actual.filter("labelled_pages > 0").count() > 0
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()


def test_edge_case_urls_without_valid_outcomes(spark):
    invalid_outcomes = [(None, True), ("no host", True), ("http://example.net/", None)]
    actual = collect_url_verdicts(
        spark, EDGE_CASE_URLS * 2, invalid_outcomes, URL_RULES
    )
    assert [row[1:5] for row in actual] == [
        reference_rule_verdict(url) for url in EDGE_CASE_URLS * 2
    ]
    assert {row.labelled_pages for row in actual} == {0}


def test_hosts_with_few_labels_inherit_domain_reputation(spark):
    outcomes = record("honest.farm.co.uk", 2, 198) + record("unlucky.good0.co.uk", 1, 0)
    for i in range(30):
        outcomes += record(f"s{i}.farm.co.uk", 19, 1) + record(
            f"www.good{i}.co.uk", 2, 38
        )
    verdicts = {
        "s1.farm.co.uk": "block",
        "guest@S1.farm.co.uk.:8080": "block",
        "unseen.farm.co.uk": "allow",
        "honest.farm.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    urls = [f"http://{host}/" for host in verdicts] + ["http://s2.farm.co.uk/open/"]
    actual = collect_url_verdicts(
        spark, urls, outcomes, [Rule("allow", "farm.co.uk", "/open/")]
    )
    assert [row.verdict for row in actual] == [*verdicts.values(), "allow"]
    spam, spam_variant, sibling, good, single_label, unseen = (
        row.bad_share for row in actual[:6]
    )
    assert spam == spam_variant > sibling > 0.65 > unseen > good and single_label < 0.3


def test_blocks_unseen_host_of_consistently_bad_domain(spark):
    outcomes = []
    for i in range(30):
        outcomes += record(f"s{i}.farm.example", 18, 2) + record(
            f"good{i}.example", 2, 38
        )
    actual = collect_url_verdicts(
        spark, ["http://new.farm.example/", "http://new.good1.example/"], outcomes
    )
    assert [row.verdict for row in actual] == ["block", "allow"]


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = random.Random(0)
    true_shares = np.array([rng.betavariate(3, 7) for _ in range(800)])
    n_bad = np.array([rng.binomialvariate(8, share) for share in true_shares])
    outcomes = [
        row for i, k in enumerate(n_bad) for row in record(f"h{i}.a.example", k, 8 - k)
    ]
    actual = collect_url_verdicts(
        spark, [f"http://h{i}.a.example/" for i in range(800)], outcomes
    )
    shares, lower_bounds = np.array(
        [(row.bad_share, row.bad_share_low) for row in actual]
    ).T
    assert np.mean((shares - true_shares) ** 2) < 0.6 * np.mean(
        (n_bad / 8 - true_shares) ** 2
    )
    assert 0.9 < np.mean(true_shares >= lower_bounds) < 0.99


def reference_posteriors(host_counts):
    """Return each three-label host's beta posterior (mean, weight) from its (bad, total) counts."""
    bad, pages = map(sum, zip(*host_counts.values()))
    means, dispersions = {(): (bad + 0.5) / (pages + 1)}, {(): 0}
    for depth in (1, 2, 3):
        groups = defaultdict(lambda: np.zeros(2))
        for host, counts in host_counts.items():
            groups[tuple(host.split(".")[-depth:])] += counts
        priors = np.array([means[key[1:]] for key in groups])
        bad, pages = np.array([*groups.values()]).T
        excess = (bad - pages * priors) ** 2 / (pages * priors * (1 - priors)) - 1
        weights = (pages > 1) / (pages + 200)
        strength = np.clip(weights @ (pages - 1) / (weights @ excess) - 1, 2, 200)
        means = dict(zip(groups, (bad + strength * priors) / (pages + strength)))
        inherited = (strength / (pages + strength)) ** 2 * [
            dispersions[key[1:]] for key in groups
        ]
        dispersions = dict(
            zip(groups, inherited + (1 - inherited) / (pages + strength + 1))
        )
    return {".".join(key): (means[key], 1 / dispersions[key] - 1) for key in groups}


def test_posteriors_and_bounds_match_reference(spark):
    rng, host_counts = np.random.default_rng(0), {}
    for suffix, share in (("low", 0.2), ("middle", 0.5), ("high", 0.7)):
        for domain, domain_share in enumerate(rng.beta(8 * share, 8 * (1 - share), 8)):
            for site, site_share in enumerate(
                rng.beta(9 * domain_share, 9 * (1 - domain_share), 5)
            ):
                pages = int(rng.integers(1, 40))
                host_counts[f"s{site}.d{domain}.{suffix}"] = (
                    int(rng.binomial(pages, site_share)),
                    pages,
                )
    outcomes = [
        row
        for host, (bad, n) in host_counts.items()
        for row in record(host, bad, n - bad)
    ]
    actual = collect_url_verdicts(
        spark, [f"x://{host}" for host in host_counts], outcomes
    )
    posteriors = reference_posteriors(host_counts)
    for row in actual:
        mean, weight = posteriors[row.host]
        lower_bound = np.quantile(
            rng.beta(mean * weight, (1 - mean) * weight, 20_000), 0.05
        )
        assert (
            row.bad_share == pytest.approx(mean)
            and abs(row.bad_share_low - lower_bound) < 0.07
        )
        assert abs(lower_bound - 0.5) < 0.02 or (row.verdict == "block") == (
            lower_bound > 0.5
        )
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_sites_under_public_suffix_are_separate_domains(spark):
    # The hosts and their labels are synthetic.
    outcomes = []
    for i in range(30):
        for suffix in ("com.sg", "pages.example"):
            outcomes += record(f"spam{i}.{suffix}", 20, 0)
        outcomes += record(f"good{i}.example", 1, 39) + record(f"bad{i}.example", 39, 1)
    urls = ["x://bank.com.sg", "x://bank.pages.example"]
    suffix_rows = [("pages.example",)]
    assert [row.verdict for row in collect_url_verdicts(spark, urls, outcomes)] == [
        "allow",
        "block",
    ]
    actual = collect_url_verdicts(
        spark, urls, outcomes, suffix_rules=make_df(spark, "rule string", suffix_rows)
    )
    assert [row.verdict for row in actual] == ["allow", "allow"]


def test_one_bad_page_does_not_block_single_host_domain(spark):
    outcomes = record("unlucky.example", 1, 0)
    for i in range(30):
        outcomes += record(f"good{i}.example", 1, 39) + record(f"bad{i}.example", 39, 1)
    actual = collect_url_verdicts(
        spark, ["x://unlucky.example", "x://bad0.example"], outcomes
    )
    assert [row.verdict for row in actual] == ["allow", "block"]


def test_suffix_rules_with_wildcards_and_exceptions(spark, tmp_path):
    (tmp_path / "rules.dat").write_text(
        "// made up\n\nde\nio\nHosted.io\n*.ck\n!www.ck note\n"
    )
    expected = [
        ("a.b.hosted.io", "b.hosted.io", "hosted.io"),
        ("a.b.io", "b.io", "io"),
        ("a.b.c.ck", "b.c.ck", "c.ck"),
        ("a.www.ck", "www.ck", "ck"),
        ("a.co.de", "co.de", "de"),
        ("a.b.gov.uk", "b.gov.uk", "gov.uk"),
        ("ck", "ck", "ck"),
        ("", "", ""),
        ("192.0.2.1", "192.0.2.1", "[address]"),
    ]
    hosts = make_df(spark, "host string", expected)
    actual = with_domains(hosts, read_suffix_rules(spark, str(tmp_path / "rules.dat")))
    assert collect_tuples(actual, "host", "domain", "suffix") == sorted(expected)


def test_tied_rules_block_and_unknown_verdicts_raise(spark):
    rules = [Rule("allow", "a.example"), Rule("block", "a.example")]
    assert (
        collect_url_verdicts(spark, ["http://a.example/"], rules=rules)[0].verdict
        == "block"
    )
    assert collect_url_verdicts(spark, []) == []
    with pytest.raises(ValueError, match="verdict"):
        collect_url_verdicts(spark, [], rules=[Rule("deny", "a.example")])
